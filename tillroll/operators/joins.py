"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, desc, lit

from tillroll.operators.aggregates import group_count
from tillroll.operators.bounded import MAX_LOCAL_ROWS, try_materialize_locally
from tillroll.workspace import materialize

# A key is hot if it has at least this many rows and is among the MAX_HOT_KEYS most frequent. Any other key
# is therefore either below the threshold or accounts for at most 1 / MAX_HOT_KEYS of all rows.
HOT_KEY_ROW_THRESHOLD = 10_000
MAX_HOT_KEYS = 50_000

_GROUP_SIZE_COLUMN = "_group_rows"


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key. ``is_small`` indicates whether it can be broadcast."""

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, *keys: str, max_rows: int = MAX_LOCAL_ROWS) -> Lookup:
        """Materialize ``table`` and check whether it is small enough to broadcast."""
        local_df = try_materialize_locally(table, max_rows)
        return (
            cls(materialize(table), keys, False)
            if local_df is None
            else cls(local_df, keys, True)
        )

    def attach(self, df: DataFrame, expected_rows: str | None = None) -> DataFrame:
        """Left join the lookup table onto ``df``. Unmatched keys get nulls in the added columns.

        A stream can't be counted to detect hot keys, so they are derived from the lookup column ``expected_rows``.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(self.keys), "left")
        if not df.isStreaming:
            key_counts_df = df.groupBy(*self.keys).agg(
                count("*").alias(_GROUP_SIZE_COLUMN)
            )
        elif expected_rows:
            key_counts_df = self.table.withColumn(
                _GROUP_SIZE_COLUMN, col(expected_rows)
            )
        else:
            raise ValueError(
                "Joining a stream to a large table needs the expected rows of each key."
            )
        return _skew_join(df, self.table, self.keys, key_counts_df)


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add the ``aggregates`` of each group to all of its rows.

    A window function would shuffle an entire group into one task, so this uses partial aggregation
    and joins the result back.
    """
    groups_df = materialize(
        df.groupBy(key).agg(count("*").alias(_GROUP_SIZE_COLUMN), *aggregates)
    )
    aggregates_df = groups_df.drop(_GROUP_SIZE_COLUMN)
    return _skew_join(df, aggregates_df, [key], groups_df).select(
        *df.columns, *aggregates_df.drop(key).columns
    )


def with_group_count(df: DataFrame, key: str, column: str, output: str) -> DataFrame:
    """Add the per-group count of non-null ``column`` values to every row."""
    return with_group_aggregates(df, key, count(column).alias(output))


def with_group_mean(df: DataFrame, key: str, column: str, output: str) -> DataFrame:
    """Add the per-group mean of ``column`` to every row."""
    return with_group_aggregates(df, key, avg(column).alias(output))


def count_frequencies(df: DataFrame, column: str) -> Lookup:
    """Build a lookup from each non-null value of ``column`` to its row count, ``<column>_freq``."""
    return Lookup.of(group_count(df, column, column, f"{column}_freq"), column)


def frequency_encode(
    df: DataFrame, column: str, frequencies: Lookup | None = None
) -> DataFrame:
    """Add ``<column>_freq`` with the frequency of each row's value, or 0 for null and unseen values.

    Counts are computed from ``df`` unless precomputed ``frequencies`` are provided.
    """
    output = f"{column}_freq"
    encoded_df = (frequencies or count_frequencies(df, column)).attach(
        df, expected_rows=output
    )
    return encoded_df.select(*df.columns, coalesce(output, lit(0)).alias(output))


def join_feature_blocks(
    base_df: DataFrame, *feature_dfs: DataFrame, key: str = "visit_id"
) -> DataFrame:
    """Left join ``feature_dfs`` onto ``base_df``. Each input must have one row per ``key``."""
    return reduce(
        lambda left, right: left.join(right, key, "left"), feature_dfs, base_df
    )


def filter_new_rows(
    batch_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows of ``batch_df`` whose ``keys`` are not in ``existing_df``.

    An anti join can broadcast only its right side, which here is the table that keeps growing. Filtering it
    to the batch's keys with a semi join first avoids shuffling it whenever Spark can broadcast the batch.
    """
    matched_df = existing_df.join(
        batch_df.select(*keys).distinct(), list(keys), "left_semi"
    )
    return batch_df.distinct().join(matched_df, list(keys), "left_anti")


def _skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], key_counts_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df`` onto ``df``, using a broadcast join for hot keys and shuffling only the other rows."""
    keys = list(keys)
    top_keys_df = (
        key_counts_df.filter(col(_GROUP_SIZE_COLUMN) >= HOT_KEY_ROW_THRESHOLD)
        .orderBy(desc(_GROUP_SIZE_COLUMN), *keys)
        .limit(MAX_HOT_KEYS)
    )
    top_keys_df = top_keys_df.select([col(key).alias(f"_hot_{key}") for key in keys])
    hot_keys_arrow = top_keys_df.toArrow()
    if hot_keys_arrow.num_rows == 0:
        return df.join(lookup_df, keys, "left")
    hot_keys_df = broadcast(
        df.sparkSession.createDataFrame(hot_keys_arrow, top_keys_df.schema)
    )
    is_hot = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    hot_lookup_df = broadcast(lookup_df.join(hot_keys_df, is_hot, "left_semi"))
    hot_joined_df = df.join(hot_keys_df, is_hot, "left_semi").join(
        hot_lookup_df, keys, "left"
    )
    return (
        df.join(hot_keys_df, is_hot, "left_anti")
        .join(lookup_df, keys, "left")
        .unionByName(hot_joined_df)
    )
