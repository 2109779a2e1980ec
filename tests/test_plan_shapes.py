"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tillroll.models.features import LineStatistics, train_visits, unlabelled_visits
from tillroll.operators.joins import filter_new_rows
from tillroll.plans import (
    audits,
    evaluation,
    exploration,
    features,
    ingest,
    labels,
    maintenance,
    preparation,
    trips,
)
from tillroll.sources import tables
from tillroll.stores.deliveries import LineStore

ROW_WISE_JOBS = [
    features.visit_features,
    features.whole_basket_features,
    features.visit_fineline_vectors,
    features.department_model_matrix,
    preparation.enrich_train_lines,
    preparation.first_line_per_visit,
    labels.holdout_split,
    labels.stratified_folds,
    audits.product_code_conflicts,
    ingest.csv_quarantine,
    evaluation.prediction_validation,
    evaluation.model_head_to_head,
]
HASHED_REPORTS = [
    trips.weekday_trip_mix,
    audits.department_difference,
    evaluation.prediction_validation,
    evaluation.class_bias_report,
]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize("job", ROW_WISE_JOBS, ids=lambda job: job.__name__)
def test_plan_has_no_window_cross_join_single_partition_or_python_udf(
    spark, small_dir, job
):
    assert not re.search(
        "Window|Cartesian|NestedLoop|SinglePartition|Python|InArrow",
        get_query_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "job",
    [features.visit_features, features.whole_basket_features],
    ids=lambda job: job.__name__,
)
def test_each_split_is_aggregated_in_one_shuffle_with_upc_pruned(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["visit_id", "visit_id"]
    assert "upc" not in plan


def test_filters_are_pushed_down_to_scan(spark, small_dir):
    assert re.search(
        r"Pushed.*IsNotNull\(fineline\)",
        get_query_plan(preparation.clean_train_lines(spark, small_dir)),
    )
    assert re.search(
        r"Pushed.*IsNull\(upc\)",
        get_query_plan(exploration.missing_upc_drilldown(spark, small_dir)),
    )


def test_raw_csv_line_is_parsed_only_once(spark, small_dir):
    assert (
        get_query_plan(ingest.csv_quarantine(spark, small_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_department_pairs_avoids_self_join(spark, like_a_cluster, small_dir):
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin|Cartesian",
        get_query_plan(trips.department_pairs(spark, small_dir)),
    )


def test_filter_new_rows_broadcasts_small_batch_instead_of_shuffling_store(spark):
    existing_df = spark.range(10**10).withColumnRenamed("id", "key")
    plan = get_query_plan(
        filter_new_rows(
            spark.range(100).withColumnRenamed("id", "key"), existing_df, ["key"]
        )
    )
    assert "BroadcastHashJoin LeftSemi" in plan


@pytest.mark.parametrize("roll_up", [train_visits, unlabelled_visits])
def test_first_department_is_computed_without_sorting(spark, small_dir, roll_up):
    lines_df = tables.read_train_lines(spark, small_dir)
    assert "Sort" not in get_query_plan(roll_up(lines_df, LineStatistics.fit(lines_df)))


@pytest.mark.parametrize("job", HASHED_REPORTS, ids=lambda job: job.__name__)
def test_reports_avoid_sort_aggregate(spark, small_dir, job):
    assert "SortAggregate" not in get_query_plan(job(spark, small_dir))


def test_eda_report_scans_train_once_each_for_totals_distributions_and_products(
    spark, small_dir
):
    assert (
        len(
            re.findall(
                r"Location: .*train_lines",
                get_query_plan(exploration.eda_report(spark, small_dir)),
            )
        )
        == 3
    )


def test_store_reads_do_not_shuffle_bucketed_snapshot(
    spark, small_dir, like_a_cluster, tmp_path
):
    maintenance.merge_line_deliveries(spark, small_dir, str(tmp_path))
    store = LineStore(spark, str(tmp_path / "lines"))

    def get_snapshot_operators(node) -> list[str]:
        """Return the operator names from ``node`` down to the snapshot scan, or an empty list if there is no such scan."""
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        child_operators = [
            name for child in children for name in get_snapshot_operators(child)
        ]
        is_snapshot = not children and "Bucketed: true" in node.toString()
        return (
            [node.nodeName(), *child_operators]
            if child_operators or is_snapshot
            else []
        )

    for df in (store.lines(), store.difference(3)):
        operators = get_snapshot_operators(
            df._jdf.queryExecution().executedPlan().initialPlan()
        )
        assert "ShuffledHashJoin" in operators and not {"Exchange", "Sort"} & set(
            operators
        )
    assert not spark.catalog.listTables()
