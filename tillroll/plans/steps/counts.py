"""Standalone steps that aggregate and profile receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import aggregates, profiling
from tillroll.operators.cleaning import IMPUTED_COLUMNS, filter_complete_lines
from tillroll.operators.joins import frequency_encode
from tillroll.plans import shared_sql
from tillroll.plans.exploration import CHART_QUANTITY_RANGE, PHARMACY
from tillroll.plans.steps.lines import lines_with_chart_codes
from tillroll.sources.tables import apply_per_split, read_test_lines, read_train_lines


def line_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the train and test line tables."""
    return apply_per_split(spark, data_dir, profiling.table_shape)


LINE_TABLE_SHAPES_SQL = """
SELECT 'train' AS split, count(*) AS row_count, 8 AS column_count FROM train_lines
UNION ALL SELECT 'test', count(*), 7 FROM test_lines
"""


def train_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the train lines."""
    return profiling.count_nulls(read_train_lines(spark, data_dir))


TRAIN_NULL_COUNTS_SQL = """
UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train_lines) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""


def lines_per_trip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train lines per trip type, in descending order of count."""
    return aggregates.value_counts(read_train_lines(spark, data_dir), "trip_type")


LINES_PER_TRIP_TYPE_SQL = "SELECT trip_type, count(*) AS n FROM train_lines WHERE trip_type IS NOT NULL GROUP BY 1"


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct UPCs in the train lines, treating null as one distinct value."""
    return aggregates.distinct_count(read_train_lines(spark, data_dir), "upc")


PRODUCT_COUNT_SQL = "SELECT count(*) AS n FROM (SELECT DISTINCT upc FROM train_lines)"


def trip_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct trip types in the complete train lines."""
    return aggregates.distinct_values(
        filter_complete_lines(read_train_lines(spark, data_dir)), "trip_type"
    )


TRIP_TYPES_SQL = (
    f"WITH {shared_sql.COMPLETE_LINES_CTE} SELECT DISTINCT trip_type FROM complete"
)


def lines_per_fineline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train lines per fineline."""
    return aggregates.group_count(
        read_train_lines(spark, data_dir), "fineline", "visit_id"
    )


LINES_PER_FINELINE_SQL = "SELECT fineline, count(*) AS n FROM train_lines WHERE fineline IS NOT NULL GROUP BY 1"


def visit_mean_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the fineline frequency over each visit's complete lines."""
    lines = frequency_encode(
        filter_complete_lines(read_train_lines(spark, data_dir)), "fineline"
    )
    return aggregates.group_mean(
        lines, "visit_id", "fineline_freq", "mean_fineline_freq"
    )


VISIT_MEAN_FREQUENCY_SQL = f"""
WITH {shared_sql.ZERO_FILLED_CTE}, {shared_sql.VISITS_CTE} SELECT visit_id, mean_fineline_freq FROM visits WHERE split = 'train'
"""


def train_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modes of ``fineline`` and ``department`` over the complete train lines."""
    return aggregates.column_modes(
        filter_complete_lines(read_train_lines(spark, data_dir)), IMPUTED_COLUMNS
    )


TRAIN_MODES_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE}, {shared_sql.MODES_CTE}
SELECT usual_fineline AS fineline, usual_department AS department FROM modes
"""


def train_department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete train lines per visit and department."""
    return aggregates.group_value_counts(
        filter_complete_lines(read_train_lines(spark, data_dir)),
        ["visit_id"],
        "department",
    )


TRAIN_DEPARTMENT_COUNTS_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE} SELECT visit_id, department, count(*) AS n FROM complete GROUP BY ALL
"""


def bar_chart_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train lines by trip type, by weekday and by fineline for plotting."""
    lines = lines_with_chart_codes(spark, data_dir)
    return profiling.category_distribution(lines, ["trip_type", "weekday", "fineline"])


BAR_CHART_HEIGHTS_SQL = """
SELECT column_name, item, count(*) AS n
FROM (UNPIVOT (SELECT if(trip_type = 999, -1, trip_type)::TEXT AS trip_type, weekday, fineline::TEXT AS fineline
               FROM train_lines)
      ON COLUMNS(*) INTO NAME column_name VALUE item)
GROUP BY ALL
"""


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train lines per ``scan_count`` value within ``CHART_QUANTITY_RANGE``."""
    return profiling.bounded_histogram(
        read_train_lines(spark, data_dir), "scan_count", *CHART_QUANTITY_RANGE
    )


QUANTITY_HISTOGRAM_SQL = """
SELECT scan_count, count(*) AS n FROM train_lines WHERE scan_count BETWEEN -2 AND 7 GROUP BY 1
"""


def pharmacy_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the train lines for each department whose name contains ``PHARMACY``."""
    return profiling.substring_counts(
        read_train_lines(spark, data_dir), "department", PHARMACY
    )


PHARMACY_DEPARTMENTS_SQL = """
SELECT department, count(*) AS n FROM train_lines WHERE contains(department, 'PHARMACY') GROUP BY 1
"""


def top_returned_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departments by number of product return lines."""
    return profiling.top_values_by_returns(
        read_train_lines(spark, data_dir), "department"
    )


TOP_RETURNED_DEPARTMENTS_SQL = """
SELECT department, count(*) AS n FROM train_lines WHERE scan_count = -1 AND department IS NOT NULL
GROUP BY 1 ORDER BY n DESC, department LIMIT 10
"""


def train_only_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments present in the complete train lines but absent from the test lines."""
    train_lines = filter_complete_lines(read_train_lines(spark, data_dir))
    return aggregates.get_category_difference(
        train_lines, read_test_lines(spark, data_dir), "department"
    )


TRAIN_ONLY_DEPARTMENTS_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE} SELECT department FROM complete EXCEPT SELECT department FROM test_lines
"""
