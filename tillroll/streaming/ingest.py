"""Exactly-once streaming ingestion of raw receipt lines, with a ledger of per-file metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tillroll import files
from tillroll.operators.joins import filter_new_rows
from tillroll.plans.ingest import VALIDATED_LINES_CTE
from tillroll.sources import receipts
from tillroll.stores.ledger import IncrementalAggregateStore
from tillroll.stores.stages import AppendLog
from tillroll.streaming.replay import REPLAY_BATCHES, replay
from tillroll.streaming.sinks import start_foreach_batch_query
from tillroll.workspace import resolve_output_folder

_METRIC_COLUMNS = ("accepted_lines", "rejected_lines", "net_units", "missing_upc_lines")


class ReceiptLoader:
    """Appends each micro-batch's new lines to the typed and quarantine tables under ``folder``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict a key from streaming
    state. Each batch is deduplicated against the stored lines instead. The ledger tracks which earlier
    batches contain lines from the same files, so that only those are read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._lines = AppendLog(
            spark,
            files.join(folder, "lines"),
            "batch",
            receipts.VALIDATED_LINES_SCHEMA.toDDL(),
        )
        self._ledger = IncrementalAggregateStore(
            spark, files.join(folder, "ledger"), "file_name", "string", _METRIC_COLUMNS
        )

    def start(self, raw_lines: DataFrame) -> StreamingQuery:
        """Start or resume ingesting a stream of raw lines."""
        return start_foreach_batch_query(raw_lines, self._folder, self.load_batch)

    def load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate and write the lines not seen in earlier batches. Retrying a batch overwrites its output."""
        file_names = batch_df.select("file_name").distinct()
        earlier_batch_ids = self._ledger.earlier_batches(batch_id, file_names)
        new_lines = filter_new_rows(
            batch_df, self._lines.read(earlier_batch_ids), receipts.POSITION_COLUMNS
        )
        self._lines.write(
            batch_id, receipts.validate_lines(new_lines), folder_per=["outcome"]
        )

        # Union in the file names so that header-only files also get a ledger entry.
        written_df = self._lines.read([batch_id]).unionByName(
            file_names, allowMissingColumns=True
        )
        is_accepted = col("outcome") != receipts.QUARANTINE
        file_metrics = written_df.groupBy("file_name").agg(
            count_if(is_accepted).alias("accepted_lines"),
            count_if(~is_accepted).alias("rejected_lines"),
            coalesce(F.sum("scan_count"), lit(0)).alias("net_units"),
            count_if(is_accepted & isnull("upc")).alias("missing_upc_lines"),
        )
        self._ledger.add(batch_id, file_metrics)

    def lines(self) -> DataFrame:
        """Return all validated lines so far, as input for ``receipts.accepted_lines`` and ``receipts.rejected_lines``."""
        return self._lines.read()

    def ledger(self) -> DataFrame:
        """Return the cumulative ingestion metrics for each file."""
        return self._ledger.totals()


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the raw receipt lines into ``lines`` under ``output_dir``, restarting halfway, and return the ledger."""
    folder = resolve_output_folder(spark, "stream_csv_ingest", output_dir)
    loader = ReceiptLoader(spark, folder)
    replay(spark, data_dir, "receipt_csv", loader.start, folder, batches, restart=True)
    return loader.ledger()


STREAM_CSV_INGEST_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(line_no) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       coalesce(sum(scan_count) FILTER (reason IS NULL), 0)::BIGINT AS net_units,
       count(line_no) FILTER (reason IS NULL AND upc IS NULL) AS missing_upc_lines
FROM (SELECT DISTINCT file_name FROM receipt_csv) LEFT JOIN checked USING (file_name) GROUP BY file_name
"""
