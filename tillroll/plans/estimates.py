"""Approximate profiling with bounded error, for tables too large to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, lit, when

from tillroll.operators.bounded import create_small_dataframe
from tillroll.operators.sketches import (
    approx_quantiles,
    distinct_sketch,
    approx_frequent_values,
    merged_distinct_count,
)
from tillroll.operators.visits import aggregate_labelled_visits
from tillroll.sources import tables

BASKET_PERCENTILES = (25, 50, 75, 90, 99)
FREQUENT_PRODUCT_SHARE = 0.001


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and visits, typically within 1%, per department and overall.

    Sketches are built once per split and department, then merged for split 'both' and grain 'all'.
    A null UPC counts as one distinct product.
    """

    def build_sketches(lines: DataFrame) -> DataFrame:
        return lines.groupBy("department").agg(
            count("*").alias("line_count"),
            F.max(isnull("upc").cast("int")).alias("lacks_upc"),
            distinct_sketch("upc").alias("upcs"),
            distinct_sketch("visit_id").alias("visits"),
        )

    # Zero-count placeholder rows ensure that an empty table still gets a total row.
    placeholders = create_small_dataframe(
        spark,
        [("train", 0, 0), ("test", 0, 0)],
        "split string, line_count bigint, lacks_upc int",
    )
    sketches = tables.apply_per_split(spark, data_dir, build_sketches).unionByName(
        placeholders, allowMissingColumns=True
    )
    expanded_sketches = (
        sketches.withColumn("split", explode(array("split", lit("both"))))
        .withColumn("grain", explode(lit(["department", "all"])))
        .withColumn(
            "department", when(col("grain") == "all", "").otherwise(col("department"))
        )
        .filter(col("department").isNotNull())
    )
    return expanded_sketches.groupBy("split", "grain", "department").agg(
        F.sum("line_count").alias("line_count"),
        (merged_distinct_count("upcs") + F.max("lacks_upc")).alias("approx_upcs"),
        merged_distinct_count("visits").alias("approx_visits"),
    )


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the number of complete lines per visit, for each trip type."""
    visits = aggregate_labelled_visits(
        tables.read_train_lines(spark, data_dir), count("*").alias("size")
    )
    quantiles = approx_quantiles(visits, "trip_type", "size", BASKET_PERCENTILES)
    return quantiles.select(
        "trip_type",
        "pct",
        col("n").alias("visit_count"),
        col("quantile").alias("approx_size"),
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every product that appears on at least 0.1% of all lines, without keeping a counter per product."""
    products = approx_frequent_values(
        tables.read_all_lines(spark, data_dir), "upc", FREQUENT_PRODUCT_SHARE
    )
    return products.withColumnsRenamed(
        {"estimate": "approx_lines", "total": "total_lines"}
    )
