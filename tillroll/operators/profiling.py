"""Data profiling: table shape, null counts and value distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, lit, posexplode

from tillroll.functions.arrays import literal_array
from tillroll.operators.aggregates import (
    group_count,
    grouping_value_as_string,
    aggregate_by_each_column,
    value_counts,
)
from tillroll.operators.selection import filter_returns, quote_identifier


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Compute ``null_count`` for each ``column_name`` in a single scan."""
    return aggregate_per_column(
        df,
        {
            name: {"null_count": f"count(*) - count({quote_identifier(name)})"}
            for name in df.columns
        },
    )


def profile_columns(df: DataFrame, unique: Sequence[str] = ()) -> DataFrame:
    """Return each column's ordinal, data type, and non-null, null and distinct counts.

    Null counts as one distinct value. Columns in ``unique`` must be unique and non-null; they are
    not shuffled, because their distinct count equals the row count.
    """
    grouped_columns = [name for name in df.columns if name not in unique]
    row_count = f"coalesce(sum(n), 0) div {len(grouped_columns)}"
    metrics = {}
    for ordinal, (name, data_type) in enumerate(df.dtypes):
        non_null_count = (
            row_count
            if name in unique
            else f"coalesce(sum(n) FILTER (WHERE {quote_identifier(name)} IS NOT NULL), 0)"
        )
        null_count = f"{row_count} - {non_null_count}"
        metrics[name] = {
            "ordinal": str(ordinal),
            "data_type": f"'{data_type}'",
            "non_null_count": non_null_count,
            "null_count": null_count,
            "distinct_count": (
                row_count
                if name in unique
                else f"count({quote_identifier(name)}) + least({null_count}, 1)"
            ),
        }
    return aggregate_per_column(aggregate_by_each_column(df, grouped_columns), metrics)


def aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Run one global aggregation and unpivot the result to one row per ``column_name``.

    ``metrics`` maps each input column to its output column names and their SQL aggregates. SQL strings
    are used because building hundreds of ``Column`` objects requires a JVM call for each one.
    """
    struct_exprs = ", ".join(
        "struct("
        + ", ".join(f"{expr} AS {name}" for name, expr in column_metrics.items())
        + ")"
        for column_metrics in metrics.values()
    )
    return (
        df.agg(F.expr(f"array({struct_exprs})").alias("rows"))
        .select(posexplode("rows").alias("position", "row"))
        .select(
            get(literal_array(metrics, "string"), "position").alias("column_name"),
            "row.*",
        )
    )


def category_distribution(
    df: DataFrame, columns: Sequence[str], output_col: str = "n"
) -> DataFrame:
    """Count rows per ``column_name`` and non-null value (``item``, as a string), for use in bar charts."""
    counts = aggregate_by_each_column(df, columns, count("*").alias(output_col))
    return counts.select(
        "column_name", grouping_value_as_string(columns).alias("item"), output_col
    ).dropna(subset="item")


def bounded_histogram(
    df: DataFrame, column: str, min_value: int, max_value: int
) -> DataFrame:
    """Count rows per value in ``[min_value, max_value]``. Out-of-range values are dropped, not clipped."""
    return group_count(
        df.filter(col(column).between(min_value, max_value)), column, column
    )


def substring_counts(df: DataFrame, column: str, substring: str) -> DataFrame:
    """Count rows per value of ``column`` that contains ``substring`` (a literal, case-sensitive match)."""
    return group_count(df.filter(col(column).contains(substring)), column, column)


def top_values_by_returns(df: DataFrame, column: str, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` values of ``column`` by number of return lines."""
    return value_counts(filter_returns(df), column).limit(limit)
