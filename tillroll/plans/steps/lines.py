"""Standalone steps that filter, clean and enrich receipt lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll import files
from tillroll.functions.scalars import recode, weekend_flag
from tillroll.operators import cleaning, joins, ordering, selection
from tillroll.plans import shared_sql
from tillroll.plans.exploration import CHART_CODE_MAPPING, PRESCRIPTION_DEPARTMENT
from tillroll.sources.csv_files import read_written_csv, write_csv
from tillroll.sources.schemas import TRAIN_LINES
from tillroll.sources.tables import (
    read_submission_template,
    read_test_lines,
    read_train_lines,
)
from tillroll.workspace import resolve_output_folder


def export_train_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train lines as CSV to ``train_lines`` under ``output_dir``, and read them back unchanged."""
    path = files.join(
        resolve_output_folder(spark, "export_train_csv", output_dir), "train_lines"
    )
    write_csv(read_train_lines(spark, data_dir), path)
    return read_written_csv(spark, path, TRAIN_LINES)


EXPORT_TRAIN_CSV_SQL = "SELECT * FROM train_lines"


def visit_finelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``visit_id`` and ``fineline`` from the train lines."""
    return selection.select_columns(
        read_train_lines(spark, data_dir), ["visit_id", "fineline"]
    )


VISIT_FINELINES_SQL = "SELECT visit_id, fineline FROM train_lines"


def lines_without_upc_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the ``upc`` column, which adds little predictive signal beyond ``fineline``."""
    return selection.drop_columns(read_train_lines(spark, data_dir), ["upc"])


LINES_WITHOUT_UPC_COLUMN_SQL = "SELECT * EXCLUDE (upc) FROM train_lines"


def lines_with_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace retail-specific column names with generic ones."""
    column_mapping = {
        "upc": "product_code",
        "scan_count": "quantity",
        "fineline": "category_code",
    }
    return selection.rename_columns(read_train_lines(spark, data_dir), column_mapping)


LINES_WITH_PLAIN_NAMES_SQL = """
SELECT * RENAME (upc AS product_code, scan_count AS quantity, fineline AS category_code) FROM train_lines
"""


def lines_missing_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train lines with a null ``upc``."""
    return selection.filter_missing(read_train_lines(spark, data_dir), "upc")


UNCODED_LINES_SQL = "SELECT * FROM train_lines WHERE upc IS NULL"


def lines_missing_upc_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train lines with a null ``upc`` and a non-null ``department``."""
    return selection.filter_missing_pattern(
        read_train_lines(spark, data_dir), missing="upc", present="department"
    )


UNCODED_LINES_WITH_DEPARTMENT_SQL = (
    "SELECT * FROM train_lines WHERE upc IS NULL AND department IS NOT NULL"
)


def prescription_lines_with_upc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescription lines with a non-null ``upc``."""
    return selection.filter_present_equal(
        read_train_lines(spark, data_dir), "upc", "department", PRESCRIPTION_DEPARTMENT
    )


CODED_PRESCRIPTION_LINES_SQL = (
    "SELECT * FROM train_lines WHERE upc IS NOT NULL AND department = 'PHARMACY RX'"
)


def return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the train lines to product returns."""
    return selection.filter_returns(read_train_lines(spark, data_dir))


RETURN_LINES_SQL = "SELECT * FROM train_lines WHERE scan_count = -1"


def lines_without_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the train lines with a null in any column, including ``upc``."""
    return cleaning.drop_missing(read_train_lines(spark, data_dir))


LINES_WITHOUT_GAPS_SQL = "SELECT * FROM train_lines WHERE COLUMNS(*) IS NOT NULL"


def zero_filled_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null ``upc``, ``scan_count`` and ``fineline`` values in the test lines with zero."""
    return cleaning.fill_constant(
        read_test_lines(spark, data_dir), {"upc": 0, "scan_count": 0, "fineline": 0}
    )


ZERO_FILLED_TEST_LINES_SQL = """
SELECT * REPLACE (coalesce(upc, 0) AS upc, coalesce(scan_count, 0) AS scan_count, coalesce(fineline, 0) AS fineline)
FROM test_lines
"""


def mode_filled_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null finelines and departments in the test lines with the train modes, keeping the original columns."""
    test_lines = read_test_lines(spark, data_dir)
    return cleaning.impute_mode(
        test_lines, cleaning.filter_complete_lines(read_train_lines(spark, data_dir))
    ).select(test_lines.columns)


MODE_FILLED_TEST_LINES_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE}, {shared_sql.MODES_CTE}
SELECT test_lines.* REPLACE (coalesce(fineline, usual_fineline) AS fineline,
                             coalesce(department, usual_department) AS department)
FROM test_lines, modes
"""


def lines_with_chart_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the catch-all trip type to the code used in charts."""
    return read_train_lines(spark, data_dir).withColumn(
        "trip_type", recode(col("trip_type"), CHART_CODE_MAPPING)
    )


LINES_WITH_CHART_CODES_SQL = "SELECT * REPLACE (if(trip_type = 999, -1, trip_type) AS trip_type) FROM train_lines"


def lines_with_weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace ``weekday`` with a weekend flag in the test lines."""
    return (
        read_test_lines(spark, data_dir)
        .withColumn("is_weekend", weekend_flag(col("weekday")))
        .drop("weekday")
    )


LINES_WITH_WEEKEND_FLAG_SQL = f"SELECT * EXCLUDE (weekday), {shared_sql.WEEKEND_FLAG_EXPR} AS is_weekend FROM test_lines"


def lines_with_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-visit count of lines with a non-null ``fineline`` to each train line."""
    return joins.with_group_count(
        read_train_lines(spark, data_dir), "visit_id", "fineline", "line_count"
    )


LINES_WITH_BASKET_SIZE_SQL = "SELECT *, count(fineline) OVER (PARTITION BY visit_id) AS line_count FROM train_lines"


def lines_with_fineline_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode ``fineline`` by adding the line count per fineline to each train line."""
    return joins.frequency_encode(read_train_lines(spark, data_dir), "fineline")


LINES_WITH_FINELINE_FREQUENCY_SQL = """
SELECT *, count(fineline) OVER (PARTITION BY fineline) AS fineline_freq FROM train_lines
"""


def lines_with_mean_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the per-visit mean fineline frequency to each train line."""
    lines = lines_with_fineline_frequency(spark, data_dir)
    return joins.with_group_mean(
        lines, "visit_id", "fineline_freq", "mean_fineline_freq"
    )


LINES_WITH_MEAN_FREQUENCY_SQL = f"""
SELECT *, avg(fineline_freq) OVER (PARTITION BY visit_id) AS mean_fineline_freq
FROM ({LINES_WITH_FINELINE_FREQUENCY_SQL})
"""


def first_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line of each test visit, even if it contains nulls."""
    return ordering.first_per_key(
        read_test_lines(spark, data_dir), ["visit_id"], ["line_no"]
    )


FIRST_TEST_LINES_SQL = "SELECT * FROM test_lines QUALIFY line_no = min(line_no) OVER (PARTITION BY visit_id)"


def numbered_complete_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a contiguous, zero-based row index to the complete train lines."""
    return ordering.with_row_index(
        cleaning.filter_complete_lines(read_train_lines(spark, data_dir)), ["line_no"]
    )


NUMBERED_COMPLETE_LINES_SQL = f"""
WITH {shared_sql.COMPLETE_LINES_CTE} SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM complete
"""


def template_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five submission template rows with the lowest visit IDs."""
    template = read_submission_template(spark, data_dir)
    return ordering.head_rows(template, template.columns)


TEMPLATE_HEAD_SQL = "SELECT * FROM submission_template ORDER BY ALL NULLS FIRST LIMIT 5"


def train_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five train lines."""
    return ordering.tail_rows(read_train_lines(spark, data_dir), ["line_no"])


TRAIN_TAIL_SQL = "SELECT * FROM train_lines ORDER BY line_no DESC LIMIT 5"
