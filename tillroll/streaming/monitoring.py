"""Streaming aggregations that monitor the distribution and quality of incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull
from pyspark.sql.streaming import StreamingQuery

from tillroll import files
from tillroll.functions.scalars import is_return, recode
from tillroll.operators.joins import filter_new_rows
from tillroll.operators.profiling import category_distribution
from tillroll.plans.exploration import CHART_CODE_MAPPING
from tillroll.stores.keyed_table import KeyedTable
from tillroll.stores.ledger import IncrementalAggregateStore
from tillroll.stores.stages import AppendLog
from tillroll.streaming.replay import REPLAY_BATCHES, replay
from tillroll.streaming.sinks import start_foreach_batch_query, start_upsert_query
from tillroll.workspace import resolve_output_folder

COUNTED_COLUMNS = ("trip_type", "weekday", "department", "fineline", "scan_count")

_QUALITY_FLAGS = ("withdrawals", "missing_upc", "missing_department", "return_lines")
_DAILY_COUNT_COLUMNS = ("message_count", *_QUALITY_FLAGS)
_MESSAGES_SCHEMA = "sent_date date, delivery_id bigint, " + ", ".join(
    f"{name} boolean" for name in _QUALITY_FLAGS
)


class CategoryCounter:
    """Maintains line counts per value of each counted column in the ``counts`` table under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        schema = "column_name string, item string, line_count bigint"
        self.counts = KeyedTable(
            spark, files.join(folder, "counts"), schema, ["column_name", "item"]
        )

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start or resume counting a stream of training lines. The state holds one counter per distinct value."""
        recoded = lines.withColumn(
            "trip_type", recode(col("trip_type"), CHART_CODE_MAPPING)
        )
        return start_upsert_query(
            category_distribution(recoded, COUNTED_COLUMNS, "line_count"),
            self._folder,
            self.counts,
        )


def stream_category_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the train lines, keeping their counts by trip type, day, department, fineline and quantity current."""
    folder = resolve_output_folder(spark, "stream_category_counts", output_dir)
    counter = CategoryCounter(spark, folder)
    replay(spark, data_dir, "train_lines", counter.start, folder, num_batches)
    return counter.counts.read()


STREAM_CATEGORY_COUNTS_SQL = """
SELECT column_name, item, count(*) AS line_count
FROM (UNPIVOT (SELECT if(trip_type = 999, -1, trip_type)::TEXT AS trip_type, weekday, department,
                      fineline::TEXT AS fineline, scan_count::TEXT AS scan_count FROM train_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE item)
GROUP BY ALL
"""


class DeliveryMonitor:
    """Maintains message counts per sent date in the ``days`` store under ``folder``.

    Each message is counted once, however late it or a duplicate arrives. Duplicates share a sent date, so
    deduplication reads only the earlier batches with a date in common, filtered to the current batch's date range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._seen = AppendLog(
            spark, files.join(folder, "messages"), "batch", _MESSAGES_SCHEMA
        )
        self._days = IncrementalAggregateStore(
            spark, files.join(folder, "days"), "sent_date", "date", _DAILY_COUNT_COLUMNS
        )

    def start(self, messages: DataFrame) -> StreamingQuery:
        """Start or resume monitoring a stream of deliveries."""
        return start_foreach_batch_query(messages, self._folder, self.count_batch)

    def count_batch(self, messages: DataFrame, batch_id: int) -> None:
        """Add previously unseen messages to the daily counts. Reprocessing a batch overwrites its output."""
        not_withdrawn = ~col("withdrawn")
        flagged = messages.select(
            col("sent_at").cast("date").alias("sent_date"),
            "delivery_id",
            col("withdrawn").alias("withdrawals"),
            (not_withdrawn & isnull("upc")).alias("missing_upc"),
            (not_withdrawn & isnull("department")).alias("missing_department"),
            (not_withdrawn & is_return(col("scan_count"))).alias("return_lines"),
        )
        seen = self._seen.read(self._days.earlier_batches(batch_id, flagged))
        min_date, max_date = flagged.agg(F.min("sent_date"), F.max("sent_date")).first()
        new_messages = filter_new_rows(
            flagged,
            seen.filter(col("sent_date").between(min_date, max_date)),
            ["delivery_id"],
        )
        self._seen.write(batch_id, new_messages.sortWithinPartitions("sent_date"))

        count_exprs = [
            count("*").alias("message_count"),
            *[count_if(name).alias(name) for name in _QUALITY_FLAGS],
        ]
        self._days.add(
            batch_id, self._seen.read([batch_id]).groupBy("sent_date").agg(*count_exprs)
        )

    def days(self) -> DataFrame:
        """Return the current counts for each sent date."""
        return self._days.totals()


def stream_delivery_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the deliveries and count withdrawals, missing UPCs, missing departments and returns per sent date."""
    folder = resolve_output_folder(spark, "stream_delivery_quality", output_dir)
    monitor = DeliveryMonitor(spark, folder)
    replay(spark, data_dir, "line_deliveries", monitor.start, folder, num_batches)
    return monitor.days()


STREAM_DELIVERY_QUALITY_SQL = """
SELECT sent_at::DATE AS sent_date, count(*) AS message_count, count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (NOT withdrawn AND upc IS NULL) AS missing_upc,
       count(*) FILTER (NOT withdrawn AND department IS NULL) AS missing_department,
       count(*) FILTER (NOT withdrawn AND scan_count = -1) AS return_lines
FROM (SELECT DISTINCT * FROM line_deliveries) GROUP BY 1
"""
