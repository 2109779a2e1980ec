"""Holdout and cross-validation splits. Assignment depends on the keys, never on partitioning or row order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, when, xxhash64

from tillroll.functions.scalars import integer_divide
from tillroll.operators.ordering import (
    kth_smallest,
    with_group_row_index,
    with_row_index,
)

NUM_FOLDS = 3
HOLDOUT_FRACTION = 0.2


def with_holdout(
    df: DataFrame,
    key: str = "visit_id",
    fraction: float = HOLDOUT_FRACTION,
    seed: int = 0,
) -> DataFrame:
    """Add ``in_holdout``, true for a seeded random ``fraction`` of the rows, rounded up.

    The holdout contains the rows with the smallest hashes of their unique integer ``key``. The hash
    is collision-free for 64-bit keys, so the count is exact. ``df`` is scanned several times but
    never shuffled; pass a materialized table.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The holdout share must lie between 0 and 1, not at {fraction}."
        )
    holdout_size = math.ceil(Fraction(str(fraction)) * df.count())
    if holdout_size == 0:
        return df.withColumn("in_holdout", lit(False))
    key_hash = xxhash64(lit(seed).cast("bigint"), col(key).cast("bigint"))
    return df.withColumn(
        "in_holdout", key_hash <= kth_smallest(df, key_hash, holdout_size)
    )


def with_contiguous_folds(
    df: DataFrame, key: str = "visit_id", num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Add the row index ``pos``, ordered by ``key``, and assign ``fold`` in contiguous, equal-sized blocks.

    Remainder rows get a null fold, so they are included in every training set.
    """
    indexed = with_row_index(df, [key])
    fold_size = indexed.count() // num_folds
    fold = integer_divide(col("pos"), lit(fold_size)).cast("int")
    return indexed.withColumn("fold", when(col("pos") < num_folds * fold_size, fold))


def with_stratified_folds(
    df: DataFrame,
    label: str = "trip_type",
    key: str = "visit_id",
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add the per-class row index ``class_pos``, ordered by ``key``, and a ``fold`` stratified by ``label``."""
    indexed = with_group_row_index(df, label, [key], "class_pos", "_class_size")
    fold = integer_divide(col("class_pos") * num_folds, col("_class_size")).cast("int")
    return indexed.withColumn("fold", fold).drop("_class_size")


def exclude_fold(df: DataFrame, fold: int) -> DataFrame:
    """Return the training rows for validation fold ``fold``, including rows with a null fold."""
    return df.filter(~col("fold").eqNullSafe(fold))


def expand_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Replicate each row once per fold, with ``subset`` set to 'validation' or 'fit' for that fold."""
    exploded = df.withColumnRenamed("fold", "_own_fold").withColumn(
        "fold", explode(lit(list(range(num_folds))))
    )
    subset = when(col("_own_fold") == col("fold"), "validation").otherwise("fit")
    return exploded.withColumn("subset", subset).drop("_own_fold")
