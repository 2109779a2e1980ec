"""Data quality checks for the assumptions behind cleaning and feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tillroll.operators.aggregates import mode_from_counts, aggregate_by_each_column
from tillroll.operators.cleaning import filter_complete_lines, impute_mode, is_complete
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.profiling import aggregate_per_column
from tillroll.operators.visits import first_line_value
from tillroll.plans import shared_sql
from tillroll.sources import tables

_FIRST_LINE_COLUMNS = ("trip_type", "weekday", "scan_count", "department")
_DRIFT_COLUMNS = ("weekday", "upc", "scan_count", "department", "fineline")


def template_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List visits that are missing from the submission template, duplicated in it, or absent from the test set."""
    test_ids = tables.read_test_lines(spark, data_dir).select(
        "visit_id", lit(True).alias("is_line")
    )
    template_ids = tables.read_submission_template(spark, data_dir).select(
        "visit_id", lit(False).alias("is_line")
    )
    problem = (
        when(col("template_rows") == 0, "not_in_template")
        .when(col("line_count") == 0, "not_in_test")
        .when(col("template_rows") > 1, "repeated_in_template")
    )
    return (
        test_ids.unionByName(template_ids)
        .groupBy("visit_id")
        .agg(
            count_if("is_line").alias("line_count"),
            count_if(~col("is_line")).alias("template_rows"),
        )
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


TEMPLATE_COVERAGE_SQL = """
SELECT visit_id, coalesce(lines, 0) AS line_count, coalesce(listed, 0) AS template_rows,
       CASE WHEN listed IS NULL THEN 'not_in_template' WHEN lines IS NULL THEN 'not_in_test'
            ELSE 'repeated_in_template' END AS problem
FROM (SELECT visit_id, count(*) AS lines FROM test_lines GROUP BY 1)
FULL JOIN (SELECT visit_id, count(*) AS listed FROM submission_template GROUP BY 1) USING (visit_id)
WHERE lines IS NULL OR listed IS DISTINCT FROM 1
"""


def visit_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits whose label, weekday, quantity or department varies, making the first line unrepresentative."""

    def audit_split(lines: DataFrame) -> DataFrame:
        columns = [name for name in _FIRST_LINE_COLUMNS if name in lines.columns]
        # True if the column has multiple distinct values, false if it has one, null if all are null.
        variation_flags = [(F.min(name) != F.max(name)).alias(name) for name in columns]
        visits = lines.groupBy("visit_id").agg(
            count("*").alias("line_count"), *variation_flags
        )
        metrics = {
            name: {
                "visit_count": "count(*)",
                "multi_line_visits": "count_if(line_count > 1)",
                "varying_visits": f"count_if({name})",
                "empty_visits": f"count_if({name} IS NULL)",
            }
            for name in columns
        }
        return aggregate_per_column(visits, metrics)

    return tables.apply_per_split(spark, data_dir, audit_split)


VISIT_CONSISTENCY_AUDIT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{split}' AS split, '{name}' AS column_name, count(*) AS visit_count,
    count(*) FILTER (lines > 1) AS multi_line_visits, count(*) FILTER (variety > 1) AS varying_visits,
    count(*) FILTER (variety = 0) AS empty_visits
    FROM (SELECT count(*) AS lines, count(DISTINCT {name}) AS variety FROM {split}_lines GROUP BY visit_id)"""
    for split in ("train", "test")
    for name in _FIRST_LINE_COLUMNS
    if (split, name) != ("test", "trip_type")
)


def product_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List products with more than one fineline or department, along with the mode of each column."""
    lines = tables.read_all_lines(spark, data_dir).filter(col("upc").isNotNull())
    value_counts = aggregate_by_each_column(
        lines, ["fineline", "department"], within=["upc"]
    )
    products = value_counts.groupBy("upc").agg(
        F.sum(when(col("column_name") == "fineline", col("n"))).alias("line_count"),
        count("fineline").alias("fineline_count"),
        count("department").alias("department_count"),
        mode_from_counts("fineline").alias("usual_fineline"),
        mode_from_counts("department").alias("usual_department"),
    )
    return products.filter(greatest("fineline_count", "department_count") > 1)


PRODUCT_CODE_CONFLICTS_SQL = f"""
WITH {shared_sql.ALL_LINES_CTE},
counted AS (
    SELECT *, count(fineline) OVER (PARTITION BY upc, fineline) AS same_fineline,
           count(department) OVER (PARTITION BY upc, department) AS same_department
    FROM all_lines WHERE upc IS NOT NULL)
SELECT upc, count(*) AS line_count, count(DISTINCT fineline) AS fineline_count,
       count(DISTINCT department) AS department_count,
       first(fineline ORDER BY same_fineline DESC, fineline) AS usual_fineline,
       first(department ORDER BY same_department DESC, department) AS usual_department
FROM counted GROUP BY upc HAVING fineline_count > 1 OR department_count > 1
"""


def repeated_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products scanned more than once in a visit, and net their purchases against negative scans."""
    quantity = col("scan_count").cast("bigint")
    units_added = F.sum(greatest(quantity, lit(0)))
    units_removed = F.sum(greatest(-quantity, lit(0)))

    def find_repeated_scans(lines: DataFrame) -> DataFrame:
        lines_with_upc = lines.filter(col("upc").isNotNull())
        products = lines_with_upc.groupBy("visit_id", "upc").agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            units_added.alias("units_added"),
            units_removed.alias("units_removed"),
            (units_added - units_removed).alias("net_units"),
        )
        return products.filter(col("line_count") > 1)

    return tables.apply_per_split(spark, data_dir, find_repeated_scans)


REPEATED_SCANS_SQL = f"""
WITH {shared_sql.ALL_LINES_CTE}
SELECT split, visit_id, upc, count(*) AS line_count, min(line_no) AS first_line_no,
       coalesce(sum(scan_count) FILTER (scan_count > 0), 0)::BIGINT AS units_added,
       coalesce(-sum(scan_count) FILTER (scan_count < 0), 0)::BIGINT AS units_removed,
       units_added - units_removed AS net_units
FROM all_lines WHERE upc IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
"""


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and entire visits lost per trip type when incomplete lines are dropped.

    Each line is counted under its own trip type, so a visit with conflicting labels appears under each.
    """
    lines = tables.read_train_lines(spark, data_dir).filter(
        col("trip_type").isNotNull()
    )
    visits = lines.groupBy("trip_type", "visit_id").agg(
        count("*").alias("lines"), count_if(is_complete()).alias("kept")
    )
    lost_visit_count = count_if(col("kept") == 0)
    return visits.groupBy("trip_type").agg(
        F.sum("lines").alias("line_count"),
        F.sum(col("lines") - col("kept")).alias("dropped_lines"),
        count("*").alias("visit_count"),
        lost_visit_count.alias("lost_visits"),
        count_if(col("kept").between(1, col("lines") - 1)).alias("shortened_visits"),
        (lost_visit_count / count("*")).alias("lost_share"),
    )


CLEANING_LOSS_SQL = f"""
WITH visits AS (
    SELECT trip_type, count(*) AS lines, count(*) FILTER (NOT {shared_sql.IS_COMPLETE_EXPR}) AS dropped
    FROM train_lines WHERE trip_type IS NOT NULL GROUP BY trip_type, visit_id)
SELECT trip_type, sum(lines)::BIGINT AS line_count, sum(dropped)::BIGINT AS dropped_lines, count(*) AS visit_count,
       count(*) FILTER (dropped = lines) AS lost_visits,
       count(*) FILTER (dropped > 0 AND dropped < lines) AS shortened_visits, lost_visits / visit_count AS lost_share
FROM visits GROUP BY trip_type
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between train and test, and count test values unseen in train.

    ``distance`` is the total variation distance between the two distributions of non-null values:
    0 if they are identical, 1 if they are disjoint.
    """
    # Precomputing the totals lets the per-value counts, one per product, be summed in a single pass.
    non_null_counts = [count(name).alias(name) for name in _DRIFT_COLUMNS]
    totals_df = tables.apply_per_split(
        spark, data_dir, lambda lines: lines.agg(*non_null_counts)
    )
    totals = {row.split: row for row in totals_df.collect()}

    def build_drift_metrics(name: str) -> dict[str, str]:
        not_null = f"{name} IS NOT NULL"
        abs_diff = f"abs(try_divide(in_train, {totals['train'][name]}) - try_divide(in_test, {totals['test'][name]}))"
        distance = f"sum({abs_diff}) FILTER (WHERE {not_null}) / 2"
        return {
            "train_values": f"count_if({not_null} AND in_train > 0)",
            "test_values": f"count_if({not_null} AND in_test > 0)",
            "unseen_values": f"count_if({not_null} AND in_train = 0)",
            "unseen_lines": f"coalesce(sum(in_test) FILTER (WHERE {not_null} AND in_train = 0), 0)",
            "distance": f"if({distance} > 1, 1, {distance})",
        }

    split_counts = [
        count_if(col("split") == split).alias(f"in_{split}")
        for split in ("train", "test")
    ]
    value_counts = aggregate_by_each_column(
        tables.read_all_lines(spark, data_dir), _DRIFT_COLUMNS, *split_counts
    )
    return aggregate_per_column(
        value_counts, {name: build_drift_metrics(name) for name in _DRIFT_COLUMNS}
    )


TRAIN_TEST_DRIFT_SQL = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(train.n) AS train_values, count(test.n) AS test_values,
    count(*) FILTER (train.n IS NULL) AS unseen_values,
    coalesce(sum(test.n) FILTER (train.n IS NULL), 0)::BIGINT AS unseen_lines,
    if(train_values * test_values > 0, sum(abs(coalesce(train.part, 0) - coalesce(test.part, 0))) / 2, NULL) AS distance
    FROM (SELECT {name}, count(*) AS n, n / sum(n) OVER () AS part FROM train_lines
          WHERE {name} IS NOT NULL GROUP BY 1) AS train
    FULL JOIN (SELECT {name}, count(*) AS n, n / sum(n) OVER () AS part FROM test_lines
               WHERE {name} IS NOT NULL GROUP BY 1) AS test USING ({name})"""
    for name in _DRIFT_COLUMNS
)


def department_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find departments that would get a feature column in only one of train and test.

    Basis 'all' covers every cleaned line, and basis 'first' only the first line of each visit.
    """
    train = filter_complete_lines(tables.read_train_lines(spark, data_dir))
    lines = tables.union_splits(
        train,
        impute_mode(tables.read_test_lines(spark, data_dir), train, ["department"]),
    )
    # Spark falls back to sort-based aggregation for strings, so encode departments as integers.
    departments = Vocabulary.fit(lines, "department")
    first_lines = (
        departments.encode(lines, "position")
        .groupBy("visit_id", "split")
        .agg(first_line_value("position"))
    )
    train_count = count_if(col("split") == "train")
    only_in = when(train_count == 0, "test").when(train_count == count("*"), "train")
    return (
        lines.select(lit("all").alias("basis"), "split", "department")
        .union(
            first_lines.select(
                lit("first"), "split", departments.value_at(col("position"))
            )
        )
        .groupBy("basis", "department")
        .agg(only_in.alias("only_in"), count("*").alias("line_count"))
        .dropna()
    )


DEPARTMENT_DIFFERENCE_SQL = f"""
WITH {shared_sql.MODE_FILLED_CTE}, {shared_sql.VISITS_CTE}
SELECT basis, department, min(split) AS only_in, count(*) AS line_count
FROM (SELECT 'all' AS basis, split, department FROM kept UNION ALL SELECT 'first', split, department FROM visits)
WHERE department IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT split) = 1
"""
