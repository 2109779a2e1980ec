"""Trip type statistics, computed from labelled visits and their complete lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    count,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    size,
    when,
)

from tillroll.functions.scalars import is_return
from tillroll.operators.cleaning import filter_complete_lines
from tillroll.operators.encoding import Vocabulary
from tillroll.operators.overlap import count_co_occurrences
from tillroll.operators.visits import (
    aggregate_labelled_visits,
    first_line_value,
    first_line_weekend_flag,
)
from tillroll.plans import shared_sql
from tillroll.sources import tables

TOP_DEPARTMENTS_LIMIT = 10


def trip_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visits per trip type: basket size, units, distinct departments, weekend share and return share.

    The exact median is computed from a histogram of basket sizes, so no task holds all of a trip type's visits.
    """
    visits = aggregate_labelled_visits(
        tables.read_train_lines(spark, data_dir),
        count("*").alias("lines"),
        F.sum("scan_count").alias("units"),
        size(collect_set("department")).alias("departments"),
        first_line_weekend_flag(),
        F.max(is_return(col("scan_count")).cast("int")).alias("has_return"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("units", "departments", "is_weekend", "has_return")
    ]
    histogram = visits.groupBy("trip_type", "lines").agg(
        count("*").alias("visits"), *sum_exprs
    )
    type_window = Window.partitionBy("trip_type")
    # Positive once the cumulative visit count up to this basket size exceeds half of the total.
    median_margin = 2 * F.sum("visits").over(type_window.orderBy("lines")) - F.sum(
        "visits"
    ).over(type_window)
    histogram = histogram.withColumn("lead", median_margin)

    def min_basket_size(condition: Column) -> Column:
        return F.min(when(condition, col("lines")))

    def mean_per_visit(total: Column | str) -> Column:
        return F.sum(total) / F.sum("visits")

    return histogram.groupBy("trip_type").agg(
        F.sum("visits").alias("visit_count"),
        mean_per_visit(col("lines") * col("visits")).alias("mean_lines"),
        (
            (min_basket_size(col("lead") >= 0) + min_basket_size(col("lead") > 0)) / 2
        ).alias("median_lines"),
        mean_per_visit("units").alias("mean_units"),
        mean_per_visit("departments").alias("mean_departments"),
        mean_per_visit("is_weekend").alias("weekend_share"),
        mean_per_visit("has_return").alias("return_share"),
    )


TRIP_TYPE_PROFILE_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE},
baskets AS (
    SELECT visit_id, sum(scan_count) AS units, count(DISTINCT department) AS breadth,
           bool_or(scan_count = -1) AS returned
    FROM complete GROUP BY visit_id)
SELECT trip_type, count(*) AS visit_count, avg(line_count) AS mean_lines, median(line_count) AS median_lines,
       avg(units) AS mean_units, avg(breadth) AS mean_departments, avg({shared_sql.WEEKEND_FLAG_EXPR}) AS weekend_share,
       avg(returned::INT) AS return_share
FROM labelled JOIN baskets USING (visit_id) GROUP BY trip_type
"""


def trip_type_top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip type's top ten departments by visit count, with their ``lift`` relative to all visits."""
    visits = aggregate_labelled_visits(
        tables.read_train_lines(spark, data_dir),
        collect_set("department").alias("touched"),
    )
    # Append a null department to every visit as a sentinel, so that its count is the total number of visits.
    exploded = visits.withColumn(
        "department", explode(array_append("touched", lit(None).cast("string")))
    )
    counts = exploded.groupBy("trip_type", "department").agg(
        count("*").alias("visit_count")
    )

    # The windows run over aggregated data: one row per trip type and department.
    visit_total = F.sum(when(isnull("department"), col("visit_count")))
    visit_share = col("visit_count") / visit_total.over(Window.partitionBy("trip_type"))
    overall_share = F.sum("visit_count").over(Window.partitionBy("department")) / col(
        "all_visits"
    )
    rank = row_number().over(
        Window.partitionBy("trip_type").orderBy(desc("visit_count"), "department")
    )
    return (
        counts.withColumn("all_visits", visit_total.over(Window.partitionBy()))
        .withColumns({"visit_share": visit_share, "lift": visit_share / overall_share})
        .filter(col("department").isNotNull())
        .select(
            "trip_type",
            "department",
            rank.alias("department_rank"),
            "visit_count",
            "visit_share",
            "lift",
        )
        .filter(col("department_rank") <= TOP_DEPARTMENTS_LIMIT)
    )


TRIP_TYPE_TOP_DEPARTMENTS_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE},
cells AS (
    SELECT labelled.trip_type, complete.department, count(DISTINCT visit_id) AS visit_count
    FROM complete JOIN labelled USING (visit_id) GROUP BY ALL)
SELECT trip_type, department,
       (row_number() OVER (PARTITION BY trip_type ORDER BY visit_count DESC, department))::INT AS department_rank,
       visit_count, visit_count / class_size AS visit_share,
       visit_share / (sum(visit_count) OVER (PARTITION BY department) / (SELECT count(*) FROM labelled)) AS lift
FROM cells JOIN classes USING (trip_type) QUALIFY department_rank <= 10
"""


def weekday_trip_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip type's share of visits per weekday, with its ``lift`` relative to the whole week."""

    def sum_visits_over(*keys: str) -> Column:
        return F.sum("visit_count").over(Window.partitionBy(*keys))

    lines = tables.read_train_lines(spark, data_dir)
    # Encode weekday names as integers, because aggregating strings makes Spark use a sort-based aggregate.
    weekday_vocab = Vocabulary.fit(lines, "weekday")
    # The windows run over aggregated data: one row per weekday and trip type.
    day_share = col("visit_count") / sum_visits_over("weekday")
    return (
        aggregate_labelled_visits(
            weekday_vocab.encode(lines, "day"), first_line_value("day")
        )
        .groupBy(weekday_vocab.value_at(col("day")).alias("weekday"), "trip_type")
        .agg(count("*").alias("visit_count"))
        .withColumn("all_visits", sum_visits_over())
        .withColumns(
            {
                "day_share": day_share,
                "lift": day_share / (sum_visits_over("trip_type") / col("all_visits")),
            }
        )
        .drop("all_visits")
    )


WEEKDAY_TRIP_MIX_SQL = f"""
WITH {shared_sql.LABELLED_VISITS_CTE}
SELECT weekday, trip_type, count(*) AS visit_count, count(*) / sum(count(*)) OVER (PARTITION BY weekday) AS day_share,
       day_share / (class_size / (SELECT count(*) FROM labelled)) AS lift
FROM labelled JOIN classes USING (trip_type) GROUP BY weekday, trip_type, class_size
"""


def department_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count department pairs that co-occur in a visit; a ``lift`` above 1 means more often than by chance."""
    lines = filter_complete_lines(tables.read_train_lines(spark, data_dir))
    pairs = count_co_occurrences(lines, "visit_id", Vocabulary.fit(lines, "department"))
    return pairs.select(
        col("member_a").alias("department_a"),
        col("member_b").alias("department_b"),
        col("together").alias("visit_count"),
        col("with_a").alias("visits_a"),
        col("with_b").alias("visits_b"),
        (col("together") / col("with_a") * (col("total") / col("with_b"))).alias(
            "lift"
        ),
    )


DEPARTMENT_PAIRS_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE},
touches AS (SELECT visit_id, department, count(*) OVER (PARTITION BY department) AS reach FROM complete GROUP BY 1, 2)
SELECT a.department AS department_a, b.department AS department_b, count(*) AS visit_count,
       a.reach AS visits_a, b.reach AS visits_b,
       count(*) * (SELECT count(DISTINCT visit_id) FROM complete) / (a.reach * b.reach) AS lift
FROM touches AS a JOIN touches AS b ON a.visit_id = b.visit_id AND a.department < b.department
GROUP BY a.department, b.department, a.reach, b.reach
"""
