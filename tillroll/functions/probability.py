"""Expressions on arrays of class probabilities. A label is a position in the array, from 0."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    get,
    greatest,
    isnan,
    lit,
    log,
    size,
    when,
)

# Log loss treats smaller probabilities as this one, so that one sure mistake stays finite.
MIN_PROBABILITY = 1e-15

# How far the sum of a proper probability vector may lie from 1.
SUM_TOLERANCE = 0.001

# What vector_problem can find.
VECTOR_ERROR_CODES = ("null_vector", "length", "not_a_number", "range", "sum")


def predicted_label(probability: Column) -> Column:
    """The position of the largest entry; the lowest one on a tie."""
    return (array_position(probability, array_max(probability)) - 1).cast("int")


def label_log_loss(probability: Column, label: Column) -> Column:
    """The negative natural logarithm of the probability given to ``label``."""
    return -log(greatest(get(probability, label), lit(MIN_PROBABILITY)))


def probability_vector_error(probability: Column, class_count: int) -> Column:
    """The first thing that keeps an array from being a proper probability vector; null if nothing does."""
    # A null entry makes the sum null, and NaN is larger than every number.
    total = aggregate(probability, lit(0.0), lambda so_far, entry: so_far + entry)
    largest = array_max(probability)
    return (
        when(probability.isNull(), "null_vector")
        .when(size(probability) != class_count, "length")
        .when(total.isNull() | isnan(largest), "not_a_number")
        .when((array_min(probability) < 0) | (largest > 1), "range")
        .when(F.abs(total - 1) > SUM_TOLERANCE, "sum")
    )


def probability_columns(probability: Column, names: Sequence[str]) -> list[Column]:
    """One column per entry, under the given ``names``."""
    return [get(probability, label).alias(name) for label, name in enumerate(names)]
