"""Transfer small tables between Spark and the Python driver. Every data-dependent collect has a row limit."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOCAL_ROWS = 200_000
MAX_LOCAL_BYTES = 32 * 2**20


class RowLimitExceededError(ValueError):
    """Raised when a table that must be small, such as a vocabulary, exceeds its row limit."""


def collect_with_limit(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``, raising an error instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise RowLimitExceededError(f"Expected at most {limit:,} {description}.")
    return rows


def try_materialize_locally(
    df: DataFrame, max_rows: int = MAX_LOCAL_ROWS
) -> DataFrame | None:
    """Materialize ``df`` as a local relation, or return None if it is too large to broadcast."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_LOCAL_BYTES:
        return None
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few driver-side rows, such as scores or settings."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)
