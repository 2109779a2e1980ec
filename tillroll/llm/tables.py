"""Readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillroll.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items that must be excluded from training: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding the holdout set."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~is_label_holdout()).select(
        "doc_id", col(label_col).alias("label")
    )


def is_label_holdout() -> Column:
    """Return whether the document is in the 20% held out from classifier training. False for a null id."""
    return _id_hash_bucket(5).eqNullSafe(0)


def is_language_holdout() -> Column:
    """Return whether the document is in the third held out from language model training. False for a null id."""
    return _id_hash_bucket(3).eqNullSafe(1)


def _id_hash_bucket(num_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_buckets
