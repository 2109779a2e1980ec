"""Incrementally update stored train lines and their visit features from change events (deliveries)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, lit, struct

from tillroll import files
from tillroll.operators.aggregates import group_count
from tillroll.operators.cleaning import filter_complete_lines
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import last_per_key
from tillroll.operators.visits import (
    BASE_FEATURES,
    base_aggregates,
    build_base_features,
)
from tillroll.sources.schemas import LINE_DELIVERIES, TRAIN_LINES
from tillroll.stores.keyed_table import KeyedTable
from tillroll.stores.stages import AppendLog
from tillroll.workspace import materialize

# Last write wins: these columns determine the latest message for a line.
MESSAGE_ORDER_COLUMNS = ("sent_at", "delivery_id")

# Broadcasting the visit ids of this many lines takes a few tens of megabytes.
MAX_PATCHED_LINES = 2_000_000

_FEATURES_SCHEMA = (
    "visit_id bigint, trip_type int, scan_count int, is_weekend int, line_count bigint, "
    "mean_fineline_freq double, fineline_freq_sum double"
)
_FREQUENCIES_SCHEMA = "fineline int, fineline_freq bigint, shift bigint"


class LineStore:
    """Versioned store of receipt lines, each with the message that last updated it.

    A withdrawn line is kept as a tombstone, so that an older message can't restore it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, LINE_DELIVERIES.toDDL(), ["line_no"])

    def version(self) -> int | None:
        """Return the number of merged batches, or None before :meth:`load`."""
        return self._table.version()

    def load(self, lines: DataFrame) -> None:
        """Write the initial snapshot, unless a previous run already did."""
        if self.version() is None:
            null_order_cols = {
                name: lit(None).cast(LINE_DELIVERIES[name].dataType)
                for name in MESSAGE_ORDER_COLUMNS
            }
            self._table.replace(
                0, lines.withColumns({**null_order_cols, "withdrawn": lit(False)})
            )

    def merge(self, messages: DataFrame) -> None:
        """Upsert the messages that are newer than the stored rows. Replaying a batch leaves the lines unchanged."""
        version = self.version()
        if version is None:
            raise RuntimeError("Load the starting lines before merging deliveries.")
        # Any message supersedes a line that was never updated, and Parquet statistics let the scan skip those.
        stored_df = self._table.read().filter(col("delivery_id").isNotNull())
        stored_df = stored_df.select(
            "line_no", struct(*MESSAGE_ORDER_COLUMNS).alias("held")
        )
        incoming_df = last_per_key(messages, ["line_no"], MESSAGE_ORDER_COLUMNS).join(
            stored_df, "line_no", "left"
        )
        self._table.upsert(
            version + 1,
            incoming_df.filter(
                isnull("held") | (struct(*MESSAGE_ORDER_COLUMNS) > col("held"))
            ),
        )

    def lines(self, version: int | None = None) -> DataFrame:
        """Return the active lines as of ``version``; ``delivery_id`` is null for lines that were never updated."""
        return self._existing(self._table.read(version))

    def difference(self, version: int) -> DataFrame:
        """Return the changelog of batch ``version``: added lines with ``weight`` 1 and removed lines with -1."""
        changes = self._table.changes(version)
        removed_df = self._existing(self._table.read(version - 1, only=changes))
        added_df = self._existing(changes)
        return added_df.withColumn("weight", lit(1)).unionByName(
            removed_df.withColumn("weight", lit(-1))
        )

    @staticmethod
    def _existing(stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(~col("withdrawn")).select(
            *TRAIN_LINES.names, "delivery_id"
        )


class VisitFeatureStore:
    """Versioned store of the base features of the visits in a :class:`LineStore`.

    After a batch, only visits with added or removed lines are re-aggregated. Other visits are affected
    only through the fineline frequencies, so their stored frequency sum is adjusted by the frequency
    deltas of their finelines. Unaffected visits are not rewritten.

    A batch with more than ``max_patched_lines`` changelog rows is too large to broadcast. Joining on its
    visits would shuffle every line, so all visits are recomputed instead, which shuffles less.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        source: LineStore,
        max_patched_lines: int = MAX_PATCHED_LINES,
    ) -> None:
        self._source = source
        self._max_patched_lines = max_patched_lines
        self._features = KeyedTable(
            spark, files.join(path, "visits"), _FEATURES_SCHEMA, ["visit_id"]
        )
        self._frequencies = AppendLog(
            spark, files.join(path, "finelines"), "version", _FREQUENCIES_SCHEMA
        )

    def refresh(self) -> None:
        """Apply all pending source versions. Features are written last, so an interrupted step is rerun in full."""
        if self._features.version() is None:
            self._build()
        for version in range(self._features.version() + 1, self._source.version() + 1):
            self._advance(version)

    def features(self) -> DataFrame:
        """Return one feature row per visit that has a complete line."""
        return self._features.read().select("visit_id", "trip_type", *BASE_FEATURES)

    def _build(self) -> None:
        lines = filter_complete_lines(self._source.lines(0))
        counts = group_count(lines, "fineline", "fineline", "fineline_freq")
        frequencies = self._save_frequencies(
            0, counts.withColumn("shift", col("fineline_freq"))
        )
        self._features.replace(0, _aggregate_visit_features(lines, frequencies))

    def _advance(self, version: int) -> None:
        changes = materialize(
            filter_complete_lines(self._source.difference(version)).select(
                "visit_id", "fineline", "weight"
            )
        )
        frequencies = self._save_frequencies(
            version,
            _apply_frequency_deltas(self._frequencies.read([version - 1]), changes),
        )
        lines = filter_complete_lines(self._source.lines(version))
        if changes.count() > self._max_patched_lines:
            self._features.replace(
                version, _aggregate_visit_features(lines, frequencies)
            )
        else:
            self._features.upsert(
                version, self._patch(version - 1, lines, frequencies, changes)
            )

    def _patch(
        self, version: int, lines: DataFrame, frequencies: Lookup, changes: DataFrame
    ) -> DataFrame:
        """Return the feature upserts and deletes to apply on top of ``version``.

        ``changes`` must be small enough to broadcast. Scans ``lines`` once.
        """
        changed_visits = changes.select(
            "visit_id", lit(True).alias("touched")
        ).distinct()
        affected_lines = frequencies.attach(
            lines.join(broadcast(changed_visits), "visit_id", "left")
        ).filter("touched OR shift != 0")
        change_aggs = F.max("touched").alias("touched"), F.sum("shift").alias("shift")
        visits = materialize(
            affected_lines.groupBy("visit_id").agg(
                *base_aggregates(affected_lines), _frequency_sum(), *change_aggs
            )
        )
        recomputed_df = changed_visits.join(
            visits.filter("touched"), "visit_id", "left"
        )
        recomputed_df = recomputed_df.withColumn("deleted", isnull("line_count"))

        deltas = visits.filter("touched IS NULL AND shift != 0").select(
            "visit_id", "shift"
        )
        new_sum = col("fineline_freq_sum") + col("shift")
        updated_cols = {
            "fineline_freq_sum": new_sum,
            "mean_fineline_freq": new_sum / col("line_count"),
            "deleted": lit(False),
        }
        adjusted_df = (
            self._features.read(version, only=deltas)
            .join(deltas, "visit_id")
            .withColumns(updated_cols)
        )
        return recomputed_df.drop("touched").unionByName(adjusted_df)

    def _save_frequencies(self, version: int, counts: DataFrame) -> Lookup:
        self._frequencies.write(version, counts)
        return Lookup.of(self._frequencies.read([version]).drop("version"), "fineline")


def _aggregate_visit_features(lines: DataFrame, frequencies: Lookup) -> DataFrame:
    return build_base_features(lines, _frequency_sum(), frequencies=frequencies)


def _frequency_sum() -> Column:
    return F.sum(col("fineline_freq").cast("double")).alias("fineline_freq_sum")


def _apply_frequency_deltas(
    previous_counts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the fineline frequencies after applying ``changes``, with each delta in ``shift``."""
    baseline_df = previous_counts.select(
        "fineline", col("fineline_freq").alias("lines"), lit(0).alias("weight")
    )
    combined_df = baseline_df.unionByName(
        changes.select("fineline", col("weight").alias("lines"), "weight")
    )
    return combined_df.groupBy("fineline").agg(
        F.sum("lines").alias("fineline_freq"), F.sum("weight").alias("shift")
    )
