"""Jobs that clean and enrich receipt lines before visit-level aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tillroll.functions.scalars import weekend_flag
from tillroll.operators.aggregates import group_value_counts
from tillroll.operators.cleaning import filter_complete_lines, impute_mode
from tillroll.operators.joins import with_group_aggregates, frequency_encode
from tillroll.operators.ordering import first_per_key
from tillroll.plans import shared_sql
from tillroll.sources import tables


def clean_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete train lines and the ``upc`` column, and replace ``weekday`` with a weekend flag."""
    is_weekend = weekend_flag(col("weekday")).alias("is_weekend")
    lines = filter_complete_lines(tables.read_train_lines(spark, data_dir))
    return lines.select(
        "line_no",
        "trip_type",
        "visit_id",
        is_weekend,
        "scan_count",
        "department",
        "fineline",
    )


CLEAN_TRAIN_LINES_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE}
SELECT line_no, trip_type, visit_id, {shared_sql.WEEKEND_FLAG_EXPR} AS is_weekend, scan_count, department, fineline FROM complete
"""


def impute_test_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null finelines and departments in the test lines with the modes of the complete train lines."""
    test_lines = tables.read_test_lines(spark, data_dir).select(
        "line_no", "visit_id", "fineline", "department"
    )
    return impute_mode(
        test_lines, filter_complete_lines(tables.read_train_lines(spark, data_dir))
    )


IMPUTE_TEST_MODES_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE}, {shared_sql.MODES_CTE}
SELECT line_no, visit_id, coalesce(t.fineline, usual_fineline) AS fineline,
       coalesce(t.department, usual_department) AS department,
       t.fineline IS NULL AND usual_fineline IS NOT NULL AS fineline_filled,
       t.department IS NULL AND usual_department IS NOT NULL AS department_filled
FROM test_lines AS t, modes
"""


def enrich_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fineline frequency and the per-visit line count and mean frequency to each complete train line."""
    lines = filter_complete_lines(tables.read_train_lines(spark, data_dir)).select(
        "line_no", "visit_id", "fineline"
    )
    visit_aggs = [
        count("*").alias("line_count"),
        avg("fineline_freq").alias("mean_fineline_freq"),
    ]
    return with_group_aggregates(
        frequency_encode(lines, "fineline"), "visit_id", *visit_aggs
    )


ENRICH_TRAIN_LINES_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE}
SELECT *, count(*) OVER visit AS line_count, avg(fineline_freq) OVER visit AS mean_fineline_freq
FROM (SELECT line_no, visit_id, fineline, count(*) OVER (PARTITION BY fineline) AS fineline_freq FROM complete)
WINDOW visit AS (PARTITION BY visit_id)
"""


def first_line_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the complete train lines by visit, keeping the first line in source order."""
    return first_per_key(
        filter_complete_lines(tables.read_train_lines(spark, data_dir)),
        ["visit_id"],
        ["line_no"],
    )


FIRST_LINE_PER_VISIT_SQL = (
    f"WITH {shared_sql.LABELLED_VISITS_CTE} SELECT * EXCLUDE (line_count) FROM labelled"
)


def visit_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per visit and department, in long format, for the train and test splits."""
    return tables.apply_per_split(
        spark,
        data_dir,
        lambda lines: group_value_counts(
            lines, ["visit_id"], "department", "line_count"
        ),
    )


VISIT_DEPARTMENT_COUNTS_SQL = f"""
WITH {shared_sql.ALL_LINES_CTE}
SELECT split, visit_id, department, count(*) AS line_count FROM all_lines WHERE department IS NOT NULL GROUP BY ALL
"""
