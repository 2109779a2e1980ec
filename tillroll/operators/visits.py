"""Aggregation of receipt lines into store visits.

Each rollup is a single aggregation by ``visit_id`` with mergeable aggregates, so it needs one shuffle
of partial results, handles visits of any size, and runs unchanged on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, min_by

from tillroll.functions.scalars import weekend_flag
from tillroll.operators.cleaning import filter_complete_lines
from tillroll.operators.joins import Lookup, frequency_encode

BASE_FEATURES = ("scan_count", "is_weekend", "line_count", "mean_fineline_freq")


def first_line_value(column: str) -> Column:
    """Return an aggregate for the value of ``column`` at the lowest ``line_no``, even if it is null."""
    return min_by(column, "line_no").alias(column)


def first_line_weekend_flag() -> Column:
    """Return an aggregate for the first line's weekend flag, aliased as ``is_weekend``."""
    return min_by(weekend_flag(col("weekday")), "line_no").alias("is_weekend")


def label_aggregates(lines: DataFrame) -> list[Column]:
    """Return a list with the ``trip_type`` aggregate, or an empty list for unlabelled lines."""
    return [first_line_value("trip_type")] if "trip_type" in lines.columns else []


def aggregate_labelled_visits(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate complete lines by visit, returning the first one's ``trip_type`` and any extra ``aggregates``."""
    return (
        filter_complete_lines(lines)
        .groupBy("visit_id")
        .agg(first_line_value("trip_type"), *aggregates)
    )


def build_base_features(
    lines: DataFrame, *aggregates: Column, frequencies: Lookup | None = None
) -> DataFrame:
    """Aggregate cleaned ``lines`` to one row per visit, with the base features and any extra ``aggregates``.

    ``scan_count`` and ``is_weekend`` come from the first line. ``mean_fineline_freq`` measures product
    popularity as the mean fineline frequency over the visit's lines. Frequencies are computed from
    ``lines`` unless ``frequencies`` is provided.
    """
    encoded = frequency_encode(lines, "fineline", frequencies)
    return encoded.groupBy("visit_id").agg(*base_aggregates(lines), *aggregates)


def base_aggregates(lines: DataFrame) -> list[Column]:
    """Return the aggregates used by :func:`build_base_features`, for lines that already have ``fineline_freq``."""
    return [
        *label_aggregates(lines),
        first_line_value("scan_count"),
        first_line_weekend_flag(),
        count("*").alias("line_count"),
        avg("fineline_freq").alias("mean_fineline_freq"),
    ]
