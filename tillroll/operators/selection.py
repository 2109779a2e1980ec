"""Column and row selection. Each operator is a projection or a filter that Spark pushes down to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillroll.functions.scalars import is_return


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order. Names are treated literally, including dots and backticks."""
    return df.select([quote_identifier(name) for name in columns])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop ``columns``. Unlike ``DataFrame.drop``, an unknown name raises ``KeyError``."""
    _require_columns(df, columns)
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that two can swap names. The new names must be unique."""
    _require_columns(df, mapping)
    new_names = [mapping.get(name, name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise ValueError(f"Renaming would repeat a column name: {new_names}")
    return df.toDF(*new_names)


def split_features_label(
    df: DataFrame, label: str, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into feature and label DataFrames. Both keep ``key``; the label column may be absent."""
    return df.drop(label), select_columns(
        df, [name for name in df.columns if name in (key, label)]
    )


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` in order, filling missing columns with zero."""
    existing_columns = set(df.columns)
    return df.select(
        [
            (
                col(quote_identifier(field.name))
                if field.name in existing_columns
                else lit(0)
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        ]
    )


def filter_missing(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def filter_missing_pattern(df: DataFrame, missing: str, present: str) -> DataFrame:
    """Keep rows where the ``missing`` column is null and the ``present`` column is not."""
    return df.filter(col(missing).isNull() & col(present).isNotNull())


def filter_present_equal(
    df: DataFrame, present: str, column: str, value: Any
) -> DataFrame:
    """Keep rows where the ``present`` column is not null and ``column`` equals ``value``."""
    return df.filter(col(present).isNotNull() & (col(column) == value))


def filter_returns(df: DataFrame, quantity_col: str = "scan_count") -> DataFrame:
    """Keep rows whose quantity indicates a return."""
    return df.filter(is_return(col(quantity_col)))


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark treats it literally."""
    return "`" + name.replace("`", "``") + "`"


def _require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    missing_columns = sorted(set(columns) - set(df.columns))
    if missing_columns:
        raise KeyError(f"No such columns: {missing_columns}")
