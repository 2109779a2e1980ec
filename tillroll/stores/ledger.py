"""Running totals per key for a stream, which also serve as an index of its stored batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
)

from tillroll.stores.keyed_table import COMPACT_EVERY, KeyedTable


class IncrementalAggregateStore:
    """Stores, for each non-null ``key``, the running totals of ``measures`` and the batches that contained it.

    A batch upserts only its own keys, and the table is compacted periodically. The number of files a batch
    reads therefore doesn't grow with the age of the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        key_type: str,
        measures: Sequence[str],
        compact_every: int = COMPACT_EVERY,
    ) -> None:
        self._key, self._measures = key, measures
        columns = [
            f"{key} {key_type}",
            *(f"{name} bigint" for name in measures),
            "batches array<int>",
        ]
        self._entries = KeyedTable(
            spark, path, ", ".join(columns), [key], compact_every
        )

    def earlier_batches(self, batch_id: int, df: DataFrame) -> list[int]:
        """Return the sorted ids of the batches before ``batch_id`` that share a key with ``df``."""
        if batch_id == 0:
            return []
        batch_ids_df = self._before(batch_id, df).select(
            explode("batches").alias("batch")
        )
        return sorted(batch_ids_df.agg(collect_set("batch")).first()[0])

    def add(self, batch_id: int, batch_sums: DataFrame) -> None:
        """Add ``batch_sums``, one row per key, to the totals. Retrying the latest batch replaces its contribution."""
        combined_df = batch_sums.withColumn(
            "batches", array(lit(batch_id))
        ).unionByName(self._before(batch_id, batch_sums))
        sum_exprs = [F.sum(name).alias(name) for name in self._measures]
        batch_ids = flatten(collect_list("batches")).alias("batches")
        self._entries.upsert(
            batch_id, combined_df.groupBy(self._key).agg(*sum_exprs, batch_ids)
        )

    def totals(self) -> DataFrame:
        """Return the current totals for every key."""
        return self._entries.read().drop("batches")

    def _before(self, batch_id: int, df: DataFrame) -> DataFrame:
        return self._entries.read(batch_id - 1, only=df.select(self._key).distinct())
