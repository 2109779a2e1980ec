"""DataFrame helpers for preparing an operator's input columns and adding its results back to the table."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, make_valid_utf8
from pyspark.sql.types import StructType

from tillroll.llm.kernels.texts import iter_batch_slices


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as binary, with nulls replaced by empty bytes."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(df: DataFrame, key: str, content: Column) -> DataFrame:
    """Return ``key`` and ``content`` with one row per non-null key, keeping the maximum content among duplicates.

    The key column is scanned first, so the content is shuffled only if there are duplicates.
    """
    keyed_df = df.select(col(key).cast("bigint"), content).filter(col(key).isNotNull())
    if not has_duplicate_keys(keyed_df, key):
        return keyed_df
    return keyed_df.groupBy(key).agg(
        F.max(keyed_df.columns[1]).alias(keyed_df.columns[1])
    )


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any two rows have the same non-null ``key``."""
    return (
        not df.groupBy(key)
        .agg(count(key).alias("rows"))
        .filter(col("rows") > 1)
        .isEmpty()
    )


def attach(df: DataFrame, results: DataFrame, key: str) -> DataFrame:
    """Left join ``results``, which has at most one row per ``key``, onto ``df``; unmatched rows get nulls.

    ``results`` grows with ``df`` but is narrow. A shuffle hash join avoids sorting the wide rows.
    """
    join_key = unused_column_name(df, results)
    base_df = df.drop(*[name for name in results.columns if name != key])
    lookup_df = results.withColumnRenamed(key, join_key).hint("shuffle_hash")
    return base_df.join(lookup_df, col(key) == col(join_key), "left").drop(join_key)


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to batches of whole texts, without a shuffle."""
    field_names = StructType.fromDDL(schema).names

    @arrow_udf(schema)
    def compute_columns(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(batch_fn(batch), field_names)
            for _, batch in iter_batch_slices(texts, batch_bytes)
        ]
        return pa.concat_arrays(results)

    struct_col = unused_column_name(docs)
    result_df = docs.withColumn(struct_col, compute_columns(sanitized_text()))
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in field_names}
    ).drop(struct_col)


def unused_column_name(*dfs: DataFrame) -> str:
    """Return a column name that does not collide with any column in ``dfs``."""
    return "_" * (max(len(name) for df in dfs for name in df.columns) + 1)
