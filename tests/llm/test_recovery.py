"""Test idempotency: retrying tasks that fail after doing their work must not change results or output files."""

from __future__ import annotations

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tests.llm.corpora import prose, replace_words
from tillroll.llm import jobs
from tillroll.llm.training_order import read_sequences
from tillroll.session import build_session

JOBS = (
    jobs.benchmark_leaks,
    jobs.embedding_duplicates,
    jobs.repeated_substrings,
    jobs.repeated_chunks,
    jobs.near_duplicates,
)


def write_corpus(output_dir: Path) -> str:
    texts = [prose(n, 200) for n in range(20)]
    benchmark_item = prose("item", 30)
    texts += [
        texts[0],
        replace_words(texts[1], "other", 100),
        f"{prose('a', 50)} {texts[2][:900]} {benchmark_item}",
    ]
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((10, 16)).repeat(3, axis=0) + rng.normal(
        0, 0.01, (30, 16)
    )
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [benchmark_item]}),
        output_dir / "benchmark.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": range(30), "embedding": list(vectors)}),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)


def collect_job_results(
    spark: SparkSession, data_dir: str, shard_dir: str
) -> dict[str, list]:
    results = {job.__name__: sorted(job(spark, data_dir).collect()) for job in JOBS}
    results["index"] = sorted(
        jobs.training_order(spark, data_dir, shard_dir, sequence_length=2).collect()
    )
    results["shards"] = [sequence.tolist() for sequence in read_sequences(shard_dir)]
    return results


def outcomes_with_dying_tasks(
    data_dir: str, shard_dir: str, death_dir: str
) -> dict[str, list]:
    """Collect job results while failing the first attempt of each mapInArrow task.

    Must run in a separate process because the task attempt limit is fixed at session startup.
    """
    spark = build_session(
        "local[4,2]",
        {"spark.sql.shuffle.partitions": "2", "spark.ui.showConsoleProgress": "false"},
    )
    spark.sparkContext.setLogLevel("OFF")
    dataframe_cls = type(spark.range(1))
    map_in_arrow = dataframe_cls.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            task_context = TaskContext.get()
            if task_context.attemptNumber() == 0:
                Path(death_dir, str(task_context.taskAttemptId())).touch()
                raise ConnectionError("This task dies on purpose.")

        return map_in_arrow(df, fail_first_attempt, schema)

    dataframe_cls.mapInArrow = flaky_map_in_arrow
    with spark:
        return collect_job_results(spark, data_dir, shard_dir)


def test_task_retries_are_idempotent(spark, tmp_path, tmp_path_factory):
    data_dir = write_corpus(tmp_path)
    failure_marker_dir = tmp_path_factory.mktemp("deaths")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(
            outcomes_with_dying_tasks,
            data_dir,
            str(tmp_path / "disturbed"),
            str(failure_marker_dir),
        )
        baseline = collect_job_results(spark, data_dir, str(tmp_path / "calm"))
        assert retry_future.result() == baseline
    assert len(list(failure_marker_dir.iterdir())) > len(JOBS)
    assert [row.doc_id for row in baseline["near_duplicates"] if not row.kept] == [
        20,
        21,
    ]
    assert [row.doc_id for row in baseline["benchmark_leaks"] if row.contaminated] == [
        22
    ]
    assert {row.n_links for row in baseline["embedding_duplicates"]} == {2}
    for name in ("repeated_substrings", "repeated_chunks"):
        assert [row.doc_id for row in baseline[name] if row.n_removed] == [20, 21, 22]
