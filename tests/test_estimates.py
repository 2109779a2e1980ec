"""Test that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tests.comparing import connect
from tests.scoring import query_expected_visits
from tillroll.operators.sketches import approx_frequent_values
from tillroll.plans import estimates, shared_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def all_lines(data_dir):
    with connect(data_dir) as conn:
        lines = conn.sql(
            f"WITH {shared_sql.ALL_LINES_CTE} SELECT split, department, upc, visit_id FROM all_lines"
        )
        return lines.fetchall()


def test_distinct_counts(spark, data_dir):
    groups = defaultdict(
        list, {(split, "all", ""): [] for split in ("train", "test", "both")}
    )
    for line_split, department, upc, visit_id in all_lines(data_dir):
        for split in (line_split, "both"):
            groups[split, "all", ""].append((upc, visit_id))
            if department is not None:
                groups[split, "department", department].append((upc, visit_id))
    rows = estimates.approx_distinct_counts(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(groups)
    for row in rows:
        lines = groups[row[:3]]
        assert row.line_count == len(lines)
        for position, estimate in enumerate([row.approx_upcs, row.approx_visits]):
            assert estimate == pytest.approx(
                len({line[position] for line in lines}), rel=0.05, abs=2
            )


def test_basket_quantiles(spark, data_dir):
    sizes = defaultdict(list)
    for visit in query_expected_visits(data_dir, "train").values():
        sizes[visit["trip_type"]].append(visit["line_count"])
    rows = sorted(estimates.approx_basket_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (code, pct) for code in sorted(sizes) for pct in estimates.BASKET_PERCENTILES
    ]
    assert rows == sorted(rows, key=lambda row: (row.trip_type, row.approx_size))
    for code, pct, count, estimate in rows:
        assert count == len(sizes[code])
        ranks = [
            rank for rank, size in enumerate(sorted(sizes[code]), 1) if size == estimate
        ]
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.005 * count + 1


def assert_frequent_within_bounds(rows, exact_counts, min_support):
    total = exact_counts.total()
    assert {
        value for value, count in exact_counts.items() if count >= min_support * total
    } <= {row[0] for row in rows}
    for value, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[value] >= min_support * total / 2
        assert abs(estimate - exact_counts[value]) <= min_support * total / 4


def test_frequent_products(spark, data_dir):
    counts = Counter(upc for _, _, upc, _ in all_lines(data_dir) if upc is not None)
    assert_frequent_within_bounds(
        estimates.approx_frequent_products(spark, data_dir).collect(), counts, 0.001
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(
    spark, like_a_cluster
):
    values = list(range(1_000, 60_000)) + [
        value for value in range(40) for _ in range(value * 40)
    ]
    random.Random(0).shuffle(values)
    df = spark.createDataFrame([(value,) for value in values], "code bigint")
    assert_frequent_within_bounds(
        approx_frequent_values(df, "code", 0.01).collect(), Counter(values), 0.01
    )
