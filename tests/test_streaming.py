"""Check that streams process rows exactly once, regardless of batch boundaries or interruptions."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tests.comparing import assert_matches_sql
from tests.handmade import EDGE_CASE_TABLES, write_tables
from tillroll.operators.bounded import create_small_dataframe
from tillroll.plans.ingest import CSV_QUARANTINE_SQL, INGEST_RECEIPT_CSV_SQL
from tillroll.plans.maintenance import merge_line_deliveries
from tillroll.sources import receipts, tables
from tillroll.stores.ledger import IncrementalAggregateStore
from tillroll.streaming import ingest, monitoring


def count_committed_batches(output_dir) -> int:
    return len(list((output_dir / "checkpoint" / "commits").glob("[0-9]*")))


def test_aggregate_store_tracks_totals_and_batches_across_replays_and_compaction(
    spark, tmp_path
):
    store = IncrementalAggregateStore(
        spark, str(tmp_path), "name", "string", ["n"], compact_every=2
    )

    def make_counts_df(names: str):
        return create_small_dataframe(
            spark, [(name, 1) for name in names], "name string, n bigint"
        )

    for batch_id, names in [
        (0, "ab"),
        (1, "bc"),
        (1, "bc"),
        (2, ""),
        (3, "a"),
        (4, "c"),
        (4, "c"),
    ]:
        store.add(batch_id, make_counts_df(names))
    assert sorted(store.totals().collect()) == [("a", 2), ("b", 2), ("c", 2)]
    assert store.earlier_batches(5, make_counts_df("az")) == [0, 3]
    assert store.earlier_batches(4, make_counts_df("c")) == [1]
    assert store.earlier_batches(5, make_counts_df("z")) == []
    assert all(
        "snapshots/version=3" in path or "changes/version=4" in path
        for path in store.totals().inputFiles()
    )


def test_streaming_ingest_matches_batch_ingest(spark, small_dir, tmp_path):
    ingest.stream_csv_ingest(spark, small_dir, str(tmp_path), batches=5)
    lines_df = ingest.ReceiptLoader(spark, str(tmp_path)).lines()
    assert_matches_sql(
        receipts.accepted_lines(lines_df), INGEST_RECEIPT_CSV_SQL, small_dir
    )
    assert_matches_sql(receipts.rejected_lines(lines_df), CSV_QUARANTINE_SQL, small_dir)


def test_existing_stream_rejects_different_input(
    spark, awkward_dir, empty_dir, tmp_path
):
    monitoring.stream_category_counts(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="other input"):
        monitoring.stream_category_counts(spark, awkward_dir, str(tmp_path))


@pytest.mark.parametrize("job", [merge_line_deliveries])
def test_rejects_output_dir_built_from_different_train_lines(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "data", **EDGE_CASE_TABLES)
    output_dir = str(tmp_path / "output")
    job(spark, data_dir, output_dir, batches=1)
    train_path = tables.table_path(data_dir, "train_lines")
    pq.write_table(pq.read_table(train_path)[:5], train_path)
    with pytest.raises(ValueError, match="built from other input"):
        job(spark, data_dir, output_dir, batches=1)
