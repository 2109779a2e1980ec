"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    prose,
    with_conflicting_columns,
    replace_words,
)
from tillroll.workspace import materialize


def read(path, column: str) -> dict:
    return {row["doc_id"]: row[column] for row in pq.read_table(path).to_pylist()}


def test_end_to_end_on_generated_documents(
    spark, medium_dir, medium_texts, library_tokenizer, tmp_path
):
    token_rows = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    stage_dirs = [tmp_path / name for name, _ in corpus_pipeline.STAGES[:-1]]
    for stage_dir in stage_dirs:
        assert (
            pq.read_table(stage_dir).column_names
            == pq.read_schema(f"{medium_dir}/documents.parquet").names
        )
    non_toxic, deduplicated, trimmed, decontaminated = (
        read(stage_dir, "text") for stage_dir in stage_dirs
    )

    labels = read(f"{medium_dir}/labels.parquet", "toxic")
    confusion = Counter(
        (label, doc_id in non_toxic) for doc_id, label in labels.items()
    )
    assert (
        confusion[1, False] > 5 * confusion[1, True]
        and confusion[0, True] > 30 * confusion[0, False]
    )
    assert deduplicated.items() < non_toxic.items() < medium_texts.items()
    assert len(set(deduplicated.values())) == len(deduplicated) > 0.8 * len(non_toxic)
    assert (
        0.5
        < sum(text == deduplicated[doc_id] for doc_id, text in trimmed.items())
        / len(deduplicated)
        < 1
    )
    assert read(stage_dirs[2], "n_chars") == {
        doc_id: len(text) for doc_id, text in trimmed.items()
    }
    benchmark_items = pq.read_table(f"{medium_dir}/benchmark.parquet")[
        "text"
    ].to_pylist()
    assert decontaminated.items() < trimmed.items() and not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    assert {
        row.doc_id: library_tokenizer.decode(row.token_ids) for row in token_rows
    } == decontaminated


@pytest.mark.parametrize("is_empty", [False, True])
def test_edge_case_rows_and_empty_input(spark, medium_dir, is_empty):
    benchmark_item = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"][0].as_py()
    text = " ".join(map(str, range(1000, 1300)))
    long_text = " ".join(map(str, range(10_000, 70_000)))
    # The insults are synthetic test data.
    rows = [
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (None, text),
        (4, long_text),
        (5, "the idiot and the stupid moron"),
    ]
    rows += [
        (6, replace_words(text, "0", 150)),
        (7, text[:500]),
        (8, f"{text[600:1100]}the end"),
        (9, f"{prose(0, 3)} {benchmark_item}"),
    ]
    expected = [
        [0, 1, 2, 3, 3, 4, 6, 7, 8, 9],
        [0, 1, 2, 3, 4, 7, 8, 9],
        [0, 1, 2, 3, 4, 8, 9],
        [0, 1, 2, 3, 4, 8],
        [0, 1, 2, 3, 4, 8],
    ]
    docs = with_conflicting_columns(documents(spark, [] if is_empty else rows))
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected, strict=True
    ):
        docs = materialize(stage(spark, docs, medium_dir))
        result = docs.collect()
        assert sorted(row.doc_id or 0 for row in result) == (
            [] if is_empty else expected_ids
        ), name
        if name != "bpe":
            assert_columns_preserved(result)
    assert all(
        row.n_tokens == {1: 0, 2: 0, 8: 2}.get(row.doc_id, len(row.token_ids))
        for row in result
    )
