"""Check that partition and file sizes stay bounded as the input grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.handmade import write_tables
from tillroll.operators import aggregates
from tillroll.plans.features import whole_basket_features
from tillroll.plans.preparation import visit_department_counts
from tillroll.plans.steps.lines import export_train_csv
from tillroll.sources import csv_files, tables


@pytest.fixture
def many_visits_dir(tmp_path):
    """Write 2,000 single-line visits and one visit with 1,000 lines, and return the data directory."""
    lines = [
        (i, i % 5, min(i, 2_000), "Monday", 1, 1, "ABC"[i % 3], i % 7)
        for i in range(3_000)
    ]
    return write_tables(
        tmp_path, train_lines=lines, test_lines=[(line[0], *line[2:]) for line in lines]
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def assert_bounded_and_unchanged(job, spark, data_dir, monkeypatch):
    expected = sorted(job(spark, data_dir).collect())
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 200)
    monkeypatch.setattr(aggregates, "_SAMPLED_PER_TASK", 50)
    result_df = job(spark, data_dir)
    assert sorted(result_df.collect()) == expected
    assert max_partition_rows(result_df) <= 2 * 200


def test_basket_aggregation_has_bounded_partition_size(
    spark, many_visits_dir, monkeypatch
):
    assert_bounded_and_unchanged(
        whole_basket_features, spark, many_visits_dir, monkeypatch
    )


def test_department_counts_have_bounded_partition_size(
    spark, many_visits_dir, monkeypatch
):
    assert_bounded_and_unchanged(
        visit_department_counts, spark, many_visits_dir, monkeypatch
    )


def test_single_partition_export_is_read_back_as_multiple_partitions(
    spark, many_visits_dir, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "MAX_FILE_VALUES", 8 * 200)
    configure({"spark.sql.files.maxPartitionBytes": "10000"})
    exported_df = export_train_csv(spark, many_visits_dir)
    assert sorted(exported_df.collect()) == sorted(
        tables.read_train_lines(spark, many_visits_dir).collect()
    )
    assert max_partition_rows(exported_df) == 200


@pytest.mark.parametrize(
    ("text", "is_shared"), [("one, line", True), ("two\nlines", False)]
)
def test_large_csv_is_splittable_unless_records_are_multiline(
    spark, tmp_path, monkeypatch, configure, text, is_shared
):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 2_000)
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    path = tmp_path / "large.csv"
    path.write_text(
        "number,text\n" + "".join(f'{number},"{text}"\n' for number in range(1_000))
    )
    df = csv_files.scan_csv(spark, str(path))
    assert sorted(df.collect()) == [(number, text) for number in range(1_000)]
    assert (max_partition_rows(df) < 200) == is_shared
