"""Drop and impute missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillroll.operators.aggregates import collect_modes

# Columns that must be non-null in a labelled line item. The product code is omitted because the models don't use it.
REQUIRED_COLUMNS = ("trip_type", "weekday", "scan_count", "department", "fineline")

# Line items can't be dropped at inference time, so nulls in these columns are imputed with the training set modes.
IMPUTED_COLUMNS = ("fineline", "department")


def is_complete(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that is true when all of ``columns`` are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all). Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(is_complete(columns or df.columns))


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Return the labelled line items with no nulls in ``REQUIRED_COLUMNS``."""
    return drop_missing(lines, REQUIRED_COLUMNS)


def fill_constant(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Fill nulls with the value given for each column. A value of None leaves the column unchanged."""
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(df.schema[name].dataType))
            for name, value in fill_values.items()
        }
    )


def impute_mode(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS
) -> DataFrame:
    """Fill nulls in ``columns`` with their modes in ``train_df``, flagging imputed rows in ``<column>_filled``."""
    modes = collect_modes(train_df, columns)
    flags = {
        f"{name}_filled": col(name).isNull() & lit(modes[name] is not None)
        for name in columns
    }
    return fill_constant(df.withColumns(flags), modes)
