"""Jobs that apply change data capture (CDC) deliveries of line inserts, updates and deletes to stored tables.

Conflicts are resolved per line by last-write-wins on ``sent_at``, with ties broken by the highest ``delivery_id``.
The result is therefore independent of how the change records are batched, ordered or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import files
from tillroll.plans import shared_sql
from tillroll.sources import tables
from tillroll.stores.deliveries import LineStore, VisitFeatureStore
from tillroll.stores.stages import bind_folder_to_run, listing_digest
from tillroll.workspace import resolve_output_folder

NUM_DELIVERY_BATCHES = 3


def merge_line_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERY_BATCHES,
) -> DataFrame:
    """Merge each delivery batch into a stored copy of the train lines and return the merged table.

    The table is stored in ``lines`` under ``output_dir``. Rerunning with more deliveries updates it
    incrementally; rerunning with different train lines is rejected.
    """
    line_store = _open_line_store(
        spark,
        data_dir,
        resolve_output_folder(spark, "merge_line_deliveries", output_dir),
    )
    for batch_df in _read_delivery_batches(spark, data_dir, batches):
        line_store.merge(batch_df)
    return line_store.lines()


_MERGED_LINES_CTE = """winners AS (
    SELECT * FROM line_deliveries
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY sent_at DESC, delivery_id DESC) = 1),
merged AS (
    SELECT * FROM train_lines ANTI JOIN winners USING (line_no)
    UNION ALL BY NAME
    SELECT * EXCLUDE (sent_at, withdrawn) FROM winners WHERE NOT withdrawn)"""

MERGE_LINE_DELIVERIES_SQL = f"WITH {_MERGED_LINES_CTE} SELECT * FROM merged"


def refresh_visit_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = NUM_DELIVERY_BATCHES,
) -> DataFrame:
    """Store the train visits' base features and refresh them after each delivery batch.

    The result matches a full rebuild from the merged lines. The tables are stored in ``lines`` and ``features``
    under ``output_dir``.
    """
    run_dir = resolve_output_folder(spark, "refresh_visit_features", output_dir)
    line_store = _open_line_store(spark, data_dir, run_dir)
    feature_store = VisitFeatureStore(
        spark, files.join(run_dir, "features"), line_store
    )
    feature_store.refresh()
    for batch_df in _read_delivery_batches(spark, data_dir, batches):
        line_store.merge(batch_df)
        feature_store.refresh()
    return feature_store.features()


REFRESH_VISIT_FEATURES_SQL = f"""
WITH {_MERGED_LINES_CTE}, kept AS (SELECT 'train' AS split, * FROM merged WHERE {shared_sql.IS_COMPLETE_EXPR}), {shared_sql.VISITS_CTE}
SELECT * EXCLUDE (split, department) FROM visits
"""


def _open_line_store(spark: SparkSession, data_dir: str, run_dir: str) -> LineStore:
    bind_folder_to_run(
        spark,
        run_dir,
        listing_digest(spark, tables.table_path(data_dir, "train_lines")),
    )
    line_store = LineStore(spark, files.join(run_dir, "lines"))
    line_store.load(tables.read_train_lines(spark, data_dir))
    return line_store


def _read_delivery_batches(
    spark: SparkSession, data_dir: str, batches: int
) -> list[DataFrame]:
    deliveries = tables.with_arrival_batch(
        tables.read_line_deliveries(spark, data_dir), batches
    )
    return [
        deliveries.filter(col("batch") == batch_id).drop("batch")
        for batch_id in range(batches)
    ]
