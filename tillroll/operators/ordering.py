"""Order-dependent operators. DataFrames are unordered, so each operator takes explicit sort columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    get,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tillroll.functions.arrays import literal_array
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits,
# and the partition ID in the upper bits.
_ROW_BITS = 33

# The search for the k-th smallest value narrows its range by this many bits per scan, until few
# enough rows are left to sort.
_BITS_PER_SCAN = 12
_MAX_SORTED_ROWS = 100_000


def head_rows(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows. The leading ``order_by`` column must not be null.

    A single-column scan finds the cutoff, so Parquet statistics can skip most of the remaining data.
    """
    cutoff = _value_at_rank(df, asc(order_by[0]), order_by[0], limit)
    return df.filter(col(order_by[0]) <= cutoff).orderBy(*order_by).limit(limit)


def tail_rows(df: DataFrame, order_by: Sequence[str], limit: int = 5) -> DataFrame:
    """Return the last ``limit`` rows in ascending order. The notes on :func:`head_rows` also apply."""
    cutoff = _value_at_rank(df, desc(order_by[0]), order_by[0], limit)
    return (
        df.filter(col(order_by[0]) >= cutoff)
        .orderBy(*map(desc, order_by))
        .limit(limit)
        .orderBy(*order_by)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key. Partial aggregation reduces the rows before the shuffle."""
    return _select_row_per_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key."""
    return _select_row_per_key(df, keys, order_by, max_by)


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str = "pos"
) -> DataFrame:
    """Add a consecutive, zero-based row index ordered by ``order_by``, which should be unique.

    Rows are range-partitioned, sorted and materialized with their index within the partition. Adding
    the sizes of the preceding partitions gives the global index. No task processes more than one partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=0,
    )
    local_index = col(output_col).bitwiseAND(2**_ROW_BITS - 1)
    return with_ids.withColumn(
        output_col,
        get(literal_array(list(offsets), "bigint"), partition_id) + local_index,
    )


def with_group_row_index(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    size_col: str,
) -> DataFrame:
    """Add a zero-based row index within each non-null ``group_col`` value, and the group size as ``size_col``.

    Unlike a window function, :func:`with_row_index` lets a large group span multiple partitions.
    """
    indexed = with_row_index(df, [group_col, *order_by], output_col)
    group_stats = indexed.groupBy(group_col).agg(
        F.min(output_col).alias("_start"), count("*").alias(size_col)
    )
    joined = Lookup.of(group_stats, group_col).attach(indexed)
    return joined.select(
        *df.columns, (col(output_col) - col("_start")).alias(output_col), size_col
    )


def in_slice(position: Column, start: int, stop: int) -> Column:
    """Return whether ``position`` is in the half-open range ``[start, stop)``."""
    return (position >= start) & (position < stop)


def slice_rows(
    df: DataFrame, start: int, stop: int, index_col: str = "pos"
) -> DataFrame:
    """Return the rows whose index is in ``[start, stop)``."""
    return df.filter(in_slice(col(index_col), start, stop))


def exclude_slice(
    df: DataFrame, start: int, stop: int, index_col: str = "pos"
) -> DataFrame:
    """Return the rows whose index is outside ``[start, stop)``, in a single scan."""
    return df.filter(~in_slice(col(index_col), start, stop))


def kth_smallest(
    df: DataFrame, value: Column, k: int, max_sorted_rows: int = _MAX_SORTED_ROWS
) -> int:
    """Return the exact k-th smallest (1-based) non-null 64-bit ``value`` without a full sort.

    Uses radix selection: each scan buckets the candidates by their leading bits and keeps the bucket
    containing the result. Uniformly distributed values, such as hashes, need two scans for a trillion rows.
    """
    candidates = df.select(value.alias("value"))
    remaining_bits = 64
    while k > max_sorted_rows:
        remaining_bits = max(remaining_bits - _BITS_PER_SCAN, 0)
        leading_bits = shiftright("value", remaining_bits)
        for bucket, size in sorted(candidates.groupBy(leading_bits).count().collect()):
            if k <= size:
                break
            k -= size
        if remaining_bits == 0:
            return bucket
        candidates = candidates.filter(leading_bits == bucket)
    return candidates.orderBy("value").limit(k).agg(F.max("value")).first()[0]


def _value_at_rank(df: DataFrame, sort_expr: Column, column: str, rank: int):
    """Return the value of ``column`` at ``rank``, or the last value if there are fewer rows."""
    top_rows = df.select(column).orderBy(sort_expr).take(rank)
    return top_rows[-1][0] if top_rows else None


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    value_struct = struct(*[name for name in df.columns if name not in keys])
    sort_key = col(order_by[0]) if len(order_by) == 1 else struct(*order_by)
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct, sort_key).alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )
