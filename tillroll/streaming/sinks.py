"""Idempotent streaming sinks: the stored result is unchanged when Spark retries a micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll import files
from tillroll.stores.keyed_table import KeyedTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started inside the block, unless the session configures another.

    Spark's default state store holds all state on the JVM heap, which does not scale to one state row per visit.
    """
    unset_keys = [key for key in _ROCKSDB_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_foreach_batch_query(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``, checkpointing under ``folder``."""
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", files.join(folder, "checkpoint")
    )
    return writer.foreachBatch(process_batch).start()


def start_upsert_query(
    aggregated: DataFrame,
    folder: str,
    table: KeyedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch's updated groups and upsert them into ``table`` under the batch ID."""
    return start_foreach_batch_query(
        aggregated,
        folder,
        lambda df, batch_id: table.upsert(batch_id, transform(df)),
        "update",
    )
