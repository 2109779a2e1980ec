"""Corpus preprocessing pipeline: filter toxic documents, deduplicate, decontaminate and tokenize.

Every stage takes a Spark session, the output of the previous stage, and the data directory containing the labels
and the benchmark. All stages but the last preserve the input columns. Each result is materialized before the next
stage reads it, so losing an executor never requires recomputing more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tillroll import files
from tillroll.llm import tables
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_dedup import drop_near_duplicates
from tillroll.llm.suffix_dedup import remove_repeated_spans
from tillroll.llm.tokenization import load_codec, with_token_ids
from tillroll.llm.toxicity import ToxicityNetwork, drop_toxic
from tillroll.workspace import resolve_output_folder, materialize_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a network trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    labels = tables.read_training_labels(spark, sf_dir, "toxic")
    return drop_toxic(
        docs, ToxicityNetwork().fit(tables.read_documents(spark, sf_dir), labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, with one row per id.

    Rows with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte span that also occurs earlier in the corpus, and recompute ``n_chars``.

    Documents that become empty are dropped. Texts that were already null or empty are left unchanged.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for every row. Null and empty texts have no tokens."""
    encoded_df = with_token_ids(docs, load_codec(), verify=True)
    return encoded_df.select(
        "doc_id", "token_ids", size("token_ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("suffix_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing a Parquet table named after each under ``output_dir``."""
    output_path = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = tables.read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        docs = materialize_table(
            stage(spark, docs, sf_dir), files.join(output_path, stage_name)
        )
    return docs
