"""Approximate aggregates using fixed-size sketches, so shuffle size does not grow with cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
)

# 2**14 HyperLogLog registers give a relative standard error of about 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000

# A frequent-items sketch tracking k values has a count error of at most this factor times row count / k.
_FREQUENT_ITEMS_ERROR = 6

# Per-task frequent-items sketches are merged into this many groups, whose counts are then summed.
_MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(column, _REGISTER_BITS)


def merged_distinct_count(sketch_col: str) -> Column:
    """Merge a group's sketches and estimate its distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_quantiles(
    df: DataFrame, group_col: str, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact row count ``n`` and an approximate ``quantile`` per ``group_col`` and ``pct``.

    Each quantile is a value that occurs in ``column``.
    """
    quantiles = percentile_approx(
        column, [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    summary = df.groupBy(group_col).agg(
        count("*").alias("n"), quantiles.alias("quantile")
    )
    pairs = arrays_zip("pct", "quantile")
    return summary.withColumn("pct", lit(list(percentiles))).select(
        group_col, "n", inline(pairs)
    )


def approx_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the frequent values of ``column`` among its ``total`` non-null rows, in a single scan.

    Every value with a relative frequency of at least ``min_support`` is reported, and none below half that.
    The error of each ``estimate`` is at most ``min_support * total / 4``.
    """
    max_items = math.ceil(_FREQUENT_ITEMS_ERROR * 4 / min_support)
    values = df.select(col(column).alias("item")).filter(col("item").isNotNull())
    # Each group also emits its row count under a null sentinel, which ranks first and provides the total.
    total_counter = struct(
        lit(None).cast(values.schema["item"].dataType).alias("item"),
        count("*").alias("count"),
    )
    counters = array_append(
        expr(f"approx_top_k(item, {max_items}, {max_items})"), total_counter
    )
    return (
        values.groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(counters.alias("counters"))
        .select(inline("counters"))
        .groupBy(col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .orderBy(desc("estimate"))
        # At most this many values can each have a relative frequency of ``min_support / 2``.
        .limit(math.ceil(2 / min_support) + 1)
        .withColumn("total", F.max("estimate").over(Window.partitionBy()))
        .filter(
            col(column).isNotNull()
            & (col("estimate") >= 0.75 * min_support * col("total"))
        )
    )
