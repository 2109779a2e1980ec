"""Vectorized processing of many small groups of rows, with helpers to bound group size.

Similarity search assigns IDs to hash *buckets*. A skewed bucket may hold a third of all IDs, so its members are
split into *blocks*, and a task processes one *tile* at a time: a single block or a pair of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillroll.llm.kernels.ragged import lengths_to_offsets, batch_ranges, run_offsets
from tillroll.llm.rows import get_shuffle_partitions
from tillroll.workspace import PersistFn


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    max_load: int,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sized to a total ``load`` of about ``max_load``.

    Unlike ``applyInArrow``, this avoids the overhead of one call per group.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in batches:
            batch = pa.concat_batches([*carryover, batch])
            group_offsets = run_offsets(batch[key].to_numpy())
            cumulative_loads = lengths_to_offsets(batch["load"].to_numpy())[
                group_offsets
            ]
            sub_batches = [
                batch[group_offsets[start] : group_offsets[stop]]
                for start, stop in batch_ranges(cumulative_loads, max_load)
            ]
            # Carry over the last sub-batch, as its final group may continue in the next batch.
            carryover = sub_batches[-1:]
            yield from map(func, sub_batches[:-1])
        yield from map(func, carryover)

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )


def collapse_exact_duplicates(
    df: DataFrame, content_cols: list[str], persist: PersistFn
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows by a 128-bit digest of ``content_cols``, keeping the row with the smallest ``id``.

    Returns the deduplicated rows with their ``copies`` count, and a mapping from every ``id`` to its ``original``.
    """
    digest_cols = {
        "high": xxhash64(lit(1), *content_cols),
        "low": xxhash64(lit(2), *content_cols),
    }
    digests_df = persist(df.withColumns(digest_cols).select("id", *digest_cols))
    groups_df = persist(
        digests_df.groupBy(*digest_cols).agg(
            F.min("id").alias("original"), count("*").alias("copies")
        )
    )
    unique_df = df.join(groups_df.select(col("original").alias("id"), "copies"), "id")
    return unique_df, digests_df.join(groups_df, list(digest_cols)).select(
        "id", "original", "copies"
    )


def find_candidate_buckets(entries_df: DataFrame, persist: PersistFn) -> DataFrame:
    """Filter ``entries_df`` (``bucket``, ``id``, ``load``) to buckets with more than one distinct ID.

    Adds each bucket's ``total_load`` and ``leader`` (its smallest ID). Buckets with identical members are
    deduplicated, keeping the lowest bucket ID.
    """
    bucket_stats_df = entries_df.groupBy("bucket").agg(
        F.min("id").alias("leader"),
        F.max("id").alias("last"),
        F.sum("load").alias("total_load"),
        bit_xor(xxhash64("id")).alias("members"),
    )
    grouped_by_members = bucket_stats_df.filter(col("leader") < col("last")).groupBy(
        "leader", "last", "total_load", "members"
    )
    buckets_df = persist(
        grouped_by_members.agg(F.min("bucket").alias("bucket")).drop("last", "members")
    )
    return entries_df.join(buckets_df, "bucket")


def block_count(load: Column, load_per_block: int) -> Column:
    """Return the number of blocks needed for ``load``."""
    return ceil(load / load_per_block)


def assign_block(num_blocks: Column) -> Column:
    """Assign each row to one of ``num_blocks`` blocks by hashing its ``id``."""
    return pmod(xxhash64("id"), num_blocks)


def replicate_to_tiles(
    members_df: DataFrame, block: Column, num_partner_blocks: Column
) -> DataFrame:
    """Replicate each member to every ``tile`` pairing its ``block`` with one of the first ``num_partner_blocks``."""
    partner = explode(sequence(lit(0), num_partner_blocks - 1)).alias("partner")
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return members_df.select("bucket", "id", block.alias("block"), partner).withColumn(
        "tile", tile
    )
