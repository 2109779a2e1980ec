"""Categorical encoding with consistent indices across training and test data."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    sort_array,
    struct,
    when,
)

from tillroll.functions.arrays import literal_array, one_hot
from tillroll.operators.aggregates import group_count, count_at_position_sql
from tillroll.operators.bounded import (
    MAX_LOCAL_ROWS,
    collect_with_limit,
    create_small_dataframe,
)
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import with_row_index

# Each vocabulary value adds one dense array element to every row, which limits the practical size.
# Higher-cardinality columns are indexed with index_values and encoded as sparse vectors.
MAX_VOCABULARY_SIZE = 20_000

_MAX_READABLE_NAME_LENGTH = 40


@dataclass(frozen=True)
class Vocabulary:
    """The distinct non-null values of a column in ascending order, with their row counts.

    Numbers sort numerically (12 before 103) and strings by code point.
    """

    column: str
    data_type: str
    values: tuple
    counts: tuple[int, ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> Vocabulary:
        """Build a vocabulary from the values of ``column``."""
        return cls.from_counts(group_count(df, column, column), column)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, column: str) -> Vocabulary:
        """Build a vocabulary from a DataFrame with one row per value and its count ``n``."""
        rows = sorted(
            collect_with_limit(
                counts_df.select(column, "n"),
                MAX_VOCABULARY_SIZE,
                f"values of {column}",
            )
        )
        data_type = counts_df.schema[column].dataType.simpleString()
        return cls(
            column,
            data_type,
            tuple(row[0] for row in rows),
            tuple(row[1] for row in rows),
        )

    def __len__(self) -> int:
        return len(self.values)

    def position(self) -> Column:
        """Return the zero-based index of the row's value, or null if it is out of vocabulary."""
        one_based_index = array_position(
            literal_array(self.values, self.data_type), col(self.column)
        )
        return (nullif(one_based_index, lit(0)) - 1).cast("int")

    def value_at(self, position: Column) -> Column:
        """Return the vocabulary value at ``position``."""
        return get(literal_array(self.values, self.data_type), position)

    def encode(self, df: DataFrame, output: str) -> DataFrame:
        """Add :meth:`position` as ``output`` using a broadcast hash join, which suits large tables of strings."""
        positions_df = self.table(df.sparkSession, output).drop("n")
        return df.join(broadcast(positions_df), self.column, "left").select(
            *df.columns, output
        )

    def table(self, spark: SparkSession, position_col: str = "position") -> DataFrame:
        """Return one row per value, with its index in ``position_col`` and its count in ``n``."""
        rows = list(zip(self.values, range(len(self)), self.counts))
        return create_small_dataframe(
            spark, rows, f"{self.column} {self.data_type}, {position_col} int, n bigint"
        )


def encode_labels(visits: DataFrame, classes: Vocabulary) -> DataFrame:
    """Add a ``label`` column with the index of each visit's class."""
    return visits.withColumn("label", classes.position())


def with_one_hot_target(visits: DataFrame, classes: Vocabulary) -> DataFrame:
    """Add ``label`` and its one-hot encoding ``target``, which has one element per class."""
    return encode_labels(visits, classes).withColumn(
        "target", one_hot(col("label"), len(classes))
    )


def index_values(
    df: DataFrame, column: str, output: str, max_rows: int = MAX_LOCAL_ROWS
) -> Lookup:
    """Assign zero-based indices to the sorted distinct non-null values of ``column``, at any cardinality."""
    lookup = Lookup.of(df.select(column).dropna().distinct(), column, max_rows=max_rows)
    if lookup.is_small:
        # The size check makes a single partition safe, and within it the generated IDs are consecutive from 0.
        sorted_df = lookup.table.coalesce(1).sortWithinPartitions(column)
        indexed_df = sorted_df.withColumn(output, monotonically_increasing_id())
    else:
        indexed_df = with_row_index(lookup.table, [column], output)
    return Lookup(
        indexed_df.withColumn(output, col(output).cast("int")),
        lookup.keys,
        lookup.is_small,
    )


def pivot_counts(df: DataFrame, key: str, vocabulary: Vocabulary) -> DataFrame:
    """Pivot to one row per ``key`` with a count column per vocabulary value, using 0 for absent values.

    Each column is named by :func:`column_name` and stores the original value in its comment metadata.
    """
    count_columns = [
        expr(count_at_position_sql("_position", position)).alias(
            column_name(value), metadata={"comment": str(value)}
        )
        for position, value in enumerate(vocabulary.values)
    ]
    if not count_columns:
        return df.select(key).distinct()
    return vocabulary.encode(df, "_position").groupBy(key).agg(*count_columns)


def column_name(value: object) -> str:
    """Return a sanitized column name. The hash suffix distinguishes values differing only in case or punctuation."""
    text = str(value)
    slug = re.sub("[^a-z0-9]+", "_", text.lower())[:_MAX_READABLE_NAME_LENGTH]
    return f"{slug}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"


def sparse_counts(df: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return one row per ``key`` with sorted ``indices``, their row ``counts``, and ``unknown_lines``.

    ``unknown_lines`` counts the rows with a null index. Rows are pre-aggregated by index, so the collected
    arrays never exceed the vocabulary size.
    """
    is_known = col(position_col).isNotNull()
    entry = when(
        is_known,
        struct(col(position_col).alias("index"), col("n").cast("int").alias("n")),
    )
    counts_df = df.groupBy(key, position_col).agg(count("*").alias("n"))
    entries_df = counts_df.groupBy(key).agg(
        sort_array(collect_list(entry)).alias("entries"),
        F.sum(when(is_known, 0).otherwise(col("n"))).alias("unknown_lines"),
    )
    array_columns = col("entries.index").alias("indices"), col("entries.n").alias(
        "counts"
    )
    return entries_df.select(key, *array_columns, "unknown_lines")
