"""Check that stored tables stay consistent under replayed batches, out-of-order delivery and failures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests.comparing import assert_matches_sql
from tests.handmade import delete_message, write_tables
from tillroll.plans import labels, maintenance
from tillroll.sources import schemas, tables
from tillroll.stores.deliveries import LineStore, VisitFeatureStore
from tillroll.stores.stages import run_stage


def test_stage_reruns_after_failure_and_is_skipped_after_success(spark, tmp_path):
    calls = []

    def flaky_write(path):
        calls.append(path)
        if len(calls) == 1:
            raise OSError("lost the cluster")

    with pytest.raises(OSError):
        run_stage(spark, str(tmp_path), flaky_write)
    run_stage(spark, str(tmp_path), flaky_write)
    run_stage(spark, str(tmp_path), flaky_write)
    assert len(calls) == 2


@pytest.fixture(scope="module")
def churn(tmp_path_factory):
    """Generate many CDC messages for few keys to cover visit changes, reinserts after deletes and timestamp ties."""
    rng = random.Random(3)

    def make_line(line_no):
        fineline = rng.choice([None, *range(25)])
        return (
            line_no,
            rng.randint(1, 3),
            rng.randint(1, 30),
            "Friday",
            1,
            rng.randint(-1, 3),
            "A",
            fineline,
        )

    def make_message(message_id):
        sent_at = datetime(2024, 3, 4) + timedelta(days=rng.randint(0, 3))
        line_no = rng.randint(40, 70)
        if rng.random() < 0.3:
            return delete_message(message_id, sent_at, line_no, 1)
        return message_id, sent_at, False, *make_line(line_no)

    messages = [make_message(message_id) for message_id in range(60)]
    data_dir = tmp_path_factory.mktemp("churn")
    return (
        write_tables(
            data_dir,
            train_lines=[make_line(line_no) for line_no in range(60)],
            line_deliveries=messages,
        ),
        messages,
    )


def open_stores(spark, data_dir, store_dir, **options):
    line_store = LineStore(spark, str(store_dir / "lines"))
    line_store.load(tables.read_train_lines(spark, data_dir))
    return line_store, VisitFeatureStore(
        spark, str(store_dir / "features"), line_store, **options
    )


@pytest.mark.parametrize("max_patched_lines", [1_000, 10])
def test_out_of_order_overlapping_batches_match_full_rebuild(
    spark, churn, tmp_path, max_patched_lines
):
    data_dir, messages = churn
    line_store, feature_store = open_stores(
        spark, data_dir, tmp_path, max_patched_lines=max_patched_lines
    )
    for batch in (messages[40:], messages[:3], messages[15:45], messages[:20]):
        line_store.merge(spark.createDataFrame(batch, schemas.LINE_DELIVERIES))
    feature_store.refresh()
    assert_matches_sql(
        line_store.lines(), maintenance.MERGE_LINE_DELIVERIES_SQL, data_dir
    )
    assert_matches_sql(
        feature_store.features(), maintenance.REFRESH_VISIT_FEATURES_SQL, data_dir
    )


def test_fold_datasets_overwrite_previous_output(
    spark, small_dir, awkward_dir, tmp_path
):
    labels.fold_datasets(spark, small_dir, str(tmp_path))
    assert_matches_sql(
        labels.fold_datasets(spark, awkward_dir, str(tmp_path)),
        labels.FOLD_DATASETS_SQL,
        awkward_dir,
    )
