"""Grouped counts and means. Partial aggregation before the shuffle makes them robust to key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    grouping,
    struct,
    when,
    xxhash64,
)

# Target rows per task in aggregate_high_cardinality, which also bounds the number of groups per task.
ROWS_PER_TASK = 500_000
_SAMPLED_PER_TASK = 500


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy`` and ``agg`` on high-cardinality keys with bounded memory per task.

    Spark sizes tasks by compressed bytes, a poor estimate of the aggregation hash table's size. Large inputs
    are therefore repartitioned by key first. Hot keys that would fill a task on their own use partial
    aggregation instead. Sampling determines the partition count and the hot keys; it affects only the
    execution plan, never the result.
    """

    def aggregate(input_df: DataFrame) -> DataFrame:
        return input_df.groupBy(*keys).agg(*aggregates)

    if df.isStreaming:
        return aggregate(df)
    key_hash = xxhash64(*keys)
    sample_df = df.select(key_hash.alias("address")).sample(
        _SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0
    )
    hash_if_hot = when(col("count") >= _SAMPLED_PER_TASK, col("address"))
    sample_size, hot_hashes = (
        sample_df.groupBy("address")
        .count()
        .agg(F.sum("count"), collect_list(hash_if_hot))
        .first()
    )
    num_partitions = math.ceil((sample_size or 0) / _SAMPLED_PER_TASK)
    if num_partitions <= 1:
        return aggregate(df)
    is_hot = key_hash.isin(hot_hashes)
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    aggregated_df = aggregate(df.filter(~is_hot).repartition(num_partitions, *keys))
    return (
        aggregated_df.union(aggregate(df.filter(is_hot)))
        if hot_hashes
        else aggregated_df
    )


def group_count(df: DataFrame, key: str, column: str, output: str = "n") -> DataFrame:
    """Count the non-null values of ``column`` for each non-null ``key``."""
    return (
        df.filter(col(key).isNotNull()).groupBy(key).agg(F.count(column).alias(output))
    )


def group_mean(df: DataFrame, key: str, column: str, output: str = "mean") -> DataFrame:
    """Compute the mean of ``column`` for each non-null ``key``."""
    return df.filter(col(key).isNotNull()).groupBy(key).agg(avg(column).alias(output))


def value_counts(df: DataFrame, column: str, output: str = "n") -> DataFrame:
    """Count rows per non-null value, ordered by descending count and then by ascending value."""
    return group_count(df, column, column, output).orderBy(desc(output), column)


def group_value_counts(
    df: DataFrame, keys: Sequence[str], column: str, output: str = "n"
) -> DataFrame:
    """Count rows per group and non-null value of ``column``, in long format."""
    return aggregate_high_cardinality(
        df.filter(col(column).isNotNull()), [*keys, column], F.count("*").alias(output)
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of ``column``, including null."""
    return df.select(column).distinct()


def distinct_count(df: DataFrame, column: str, output: str = "n") -> DataFrame:
    """Count the distinct values of ``column``, treating null as one value."""
    return distinct_values(df, column).agg(F.count("*").alias(output))


def aggregate_by_each_column(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Group by ``within`` plus each of ``columns`` separately, using grouping sets for one scan and one shuffle.

    Each result row represents one value (including null) of the column named in ``column_name``. The
    value keeps its original column and type; the rest of ``columns`` are null. The default aggregate is
    the row count ``n``.
    """
    grouping_column_name = coalesce(
        *[when(grouping(name) == 0, name) for name in columns]
    ).alias("column_name")
    grouped = df.groupingSets([[*within, name] for name in columns], *within, *columns)
    return grouped.agg(grouping_column_name, *(aggregates or [F.count("*").alias("n")]))


def grouping_value_as_string(columns: Sequence[str]) -> Column:
    """Return the grouping value of an :func:`aggregate_by_each_column` result row as a string."""
    return coalesce(*[col(name).cast("string") for name in columns])


def mode_from_counts(column: str, count: str = "n") -> Column:
    """Return an aggregate that selects the non-null value with the highest ``count``, or the smallest on a tie."""
    value = col(column)
    return F.min(
        when(
            value.isNotNull(), struct((-col(count)).alias("rank"), value.alias("value"))
        )
    )["value"]


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with the most frequent non-null value of each column.

    Unlike Spark's built-in ``mode``, this does not collect all distinct values of a column in one task.
    """
    return aggregate_by_each_column(df, columns).agg(
        *[mode_from_counts(name).alias(name) for name in columns]
    )


def collect_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, Any]:
    """Collect :func:`column_modes` into a dict keyed by column name, with None for all-null columns."""
    return column_modes(df, columns).first().asDict()


def position_counts(position_col: str, width: int) -> Column:
    """Return an aggregate that builds an int array of row counts for each ``position_col`` value 0 .. width - 1.

    Unlike ``pivot``, it needs no second shuffle, combines with other aggregates, and supports streaming.
    """
    counts_sql = ", ".join(
        count_at_position_sql(position_col, value) for value in range(width)
    )
    return expr(f"cast(array({counts_sql}) as array<int>)")


def count_at_position_sql(position_col: str, value: int) -> str:
    """Return a SQL aggregate expression that counts the rows where ``position_col`` equals ``value``.

    This form generates the least code. With the alternatives, a wide aggregation exceeds the JVM's
    compilation size limit.
    """
    return f"count(1) FILTER (WHERE `{position_col}` <=> {value})"


def array_sum(column: str, width: int, weight: str | None = None) -> Column:
    """Return an aggregate that sums arrays of length ``width`` element-wise, optionally weighted by ``weight``."""
    weight_sql = f" * `{weight}`" if weight else ""
    return expr(
        "array("
        + ", ".join(
            f"sum(`{column}`[{position}]{weight_sql})" for position in range(width)
        )
        + ")"
    )


def get_category_difference(
    left: DataFrame, right: DataFrame, column: str
) -> DataFrame:
    """Return the distinct non-null values of ``column`` that occur in ``left`` but not in ``right``."""
    left_values_df = distinct_values(left, column).dropna()
    return left_values_df.join(distinct_values(right, column), column, "left_anti")
