"""Exploratory analysis of the receipt data: table sizes, missing values and distributions."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import StructType

from tillroll.functions.scalars import is_return, recode
from tillroll.operators.aggregates import distinct_count
from tillroll.operators.ordering import head_rows, tail_rows
from tillroll.operators.profiling import category_distribution, profile_columns
from tillroll.plans import shared_sql
from tillroll.sources import schemas, tables

# Prescriptions are the only department whose lines usually have no UPC.
PRESCRIPTION_DEPARTMENT = "PHARMACY RX"
PHARMACY = "PHARMACY"

# Recode the catch-all trip type to -1 so that it plots next to the other codes, not as an outlier.
CHART_CODE_MAPPING = {999: -1}

# Inclusive range of quantities shown in the histogram.
CHART_QUANTITY_RANGE = (-2, 7)

TOP_RETURNS_LIMIT = 10

_NULLABLE_COLUMNS = (
    "trip_type",
    "weekday",
    "upc",
    "scan_count",
    "department",
    "fineline",
)


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the EDA report as a long-format table of ``section``, ``item`` and count ``n``.

    The sections are each table's 'rows' and 'columns'; 'train_nulls' and 'test_nulls' by column; train
    lines by 'trip_type', 'weekday', 'fineline' and 'scan_count'; train lines by department for
    'missing_upc_department', 'pharmacy' and the ten 'top_returns'; and three 'upc' metrics.
    """
    train = tables.read_train_lines(spark, data_dir)
    test = tables.read_test_lines(spark, data_dir)
    upc_entries = [
        ("upc", "missing", "count(*) - count(upc)"),
        (
            "upc",
            "rx_present",
            f"count(upc) FILTER (WHERE department = '{PRESCRIPTION_DEPARTMENT}')",
        ),
    ]
    summaries = [
        _summarize_table(
            train,
            "train_lines",
            *_null_count_entries(train, "train_nulls"),
            *upc_entries,
        ),
        _summarize_table(test, "test_lines", *_null_count_entries(test, "test_nulls")),
        _summarize_table(
            tables.read_submission_template(spark, data_dir), "submission_template"
        ),
        _count_distributions(train),
        distinct_count(train, "upc").select(lit("upc"), lit("distinct"), "n"),
    ]
    return reduce(DataFrame.union, summaries)


def _null_count_entries(lines: DataFrame, section: str) -> list[tuple[str, str, str]]:
    return [(section, name, f"count(*) - count({name})") for name in lines.columns]


def _summarize_table(
    df: DataFrame, table_name: str, *entries: tuple[str, str, str]
) -> DataFrame:
    """Compute row and column counts, plus any ``entries`` of (section, item, SQL aggregate), in a single scan."""
    entries = (
        ("rows", table_name, "count(*)"),
        ("columns", table_name, f"{len(df.columns)}L"),
        *entries,
    )
    structs_sql = ", ".join(
        f"struct('{section}' AS section, '{item}' AS item, {agg_expr} AS n)"
        for section, item, agg_expr in entries
    )
    return df.selectExpr(f"array({structs_sql}) AS entries").select(inline("entries"))


def _count_distributions(train: DataFrame) -> DataFrame:
    """Compute the report's value-count sections in a single scan."""
    department = col("department")
    quantity = col("scan_count")
    sections = {
        "trip_type": recode(col("trip_type"), CHART_CODE_MAPPING),
        "weekday": col("weekday"),
        "fineline": col("fineline"),
        "scan_count": when(quantity.between(*CHART_QUANTITY_RANGE), quantity),
        "missing_upc_department": when(isnull("upc"), department),
        "pharmacy": when(department.contains(PHARMACY), department),
        "top_returns": when(is_return(quantity), department),
    }
    counts = category_distribution(train.withColumns(sections), list(sections))
    # The top-N limit only affects 'top_returns'; every other row gets its own window partition and ranks first.
    rank_window = Window.partitionBy(
        "column_name", when(col("column_name") != "top_returns", col("item"))
    )
    ranked = counts.withColumn(
        "place", row_number().over(rank_window.orderBy(desc("n"), "item"))
    )
    return ranked.filter(col("place") <= TOP_RETURNS_LIMIT).drop("place")


EDA_REPORT_SQL = """
WITH entries(section, item, n) AS (
    SELECT 'rows', 'train_lines', count(*) FROM train_lines
    UNION ALL SELECT 'rows', 'test_lines', count(*) FROM test_lines
    UNION ALL SELECT 'rows', 'submission_template', count(*) FROM submission_template
    UNION ALL SELECT 'columns', 'train_lines', count(*) FROM (DESCRIBE train_lines)
    UNION ALL SELECT 'columns', 'test_lines', count(*) FROM (DESCRIBE test_lines)
    UNION ALL SELECT 'columns', 'submission_template', count(*) FROM (DESCRIBE submission_template)
    UNION ALL SELECT 'train_nulls', *
              FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train_lines) ON COLUMNS(*))
    UNION ALL SELECT 'test_nulls', *
              FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM test_lines) ON COLUMNS(*))
    UNION ALL SELECT 'trip_type', if(trip_type = 999, -1, trip_type)::TEXT, count(*) FROM train_lines GROUP BY 2
    UNION ALL SELECT 'weekday', weekday, count(*) FROM train_lines GROUP BY 2
    UNION ALL SELECT 'fineline', fineline::TEXT, count(*) FROM train_lines GROUP BY 2
    UNION ALL SELECT 'scan_count', scan_count::TEXT, count(*) FROM train_lines
              WHERE scan_count BETWEEN -2 AND 7 GROUP BY 2
    UNION ALL SELECT 'missing_upc_department', department, count(*) FROM train_lines WHERE upc IS NULL GROUP BY 2
    UNION ALL SELECT 'pharmacy', department, count(*) FROM train_lines
              WHERE contains(department, 'PHARMACY') GROUP BY 2
    UNION ALL (SELECT 'top_returns', department, count(*) FROM train_lines
               WHERE scan_count = -1 AND department IS NOT NULL GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
    UNION ALL SELECT 'upc', 'distinct', count(*) FROM (SELECT DISTINCT upc FROM train_lines)
    UNION ALL SELECT 'upc', 'missing', count(*) FROM train_lines WHERE upc IS NULL
    UNION ALL SELECT 'upc', 'rx_present', count(upc) FROM train_lines WHERE department = 'PHARMACY RX')
SELECT * FROM entries WHERE item IS NOT NULL
"""


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both line tables: data type and non-null, null and distinct counts."""
    profiles = tables.apply_per_split(
        spark, data_dir, lambda lines: profile_columns(lines, unique=["line_no"])
    )
    return profiles.withColumn(
        "split", concat("split", lit("_lines"))
    ).withColumnRenamed("split", "table_name")


def _column_profile_sql(table_name: str, schema: StructType) -> list[str]:
    return [
        f"""SELECT '{table_name}' AS table_name, '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count({field.name}) AS non_null_count,
        count(*) - non_null_count AS null_count, count(DISTINCT {field.name}) + sign(null_count) AS distinct_count
        FROM {table_name}"""
        for ordinal, field in enumerate(schema)
    ]


SCHEMA_PROFILE_SQL = "\nUNION ALL ".join(
    _column_profile_sql("train_lines", schemas.TRAIN_LINES)
    + _column_profile_sql("test_lines", schemas.TEST_LINES)
)


def head_tail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five lines of each line table, in source order."""

    def select_head_and_tail(lines: DataFrame) -> DataFrame:
        head = head_rows(lines, ["line_no"]).select(lit("head").alias("edge"), "*")
        return head.unionByName(
            tail_rows(lines, ["line_no"]).withColumn("edge", lit("tail"))
        )

    return tables.apply_per_split(spark, data_dir, select_head_and_tail)


HEAD_TAIL_LINES_SQL = f"""
WITH {shared_sql.ALL_LINES_CTE}
SELECT split, edge, all_lines.* EXCLUDE (split)
FROM all_lines, (VALUES ('head', 1), ('tail', -1)) AS edges(edge, direction)
QUALIFY row_number() OVER (PARTITION BY split, edge ORDER BY line_no::HUGEINT * direction) <= 5
"""


def missing_upc_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the train lines without a UPC, and the rare prescription lines that have one."""
    finding = (
        when(isnotnull("upc"), "rx_with_upc")
        .when(isnull("department"), "no_upc_no_department")
        .otherwise("no_upc_with_department")
    )
    lines = tables.read_train_lines(spark, data_dir)
    return lines.filter(
        col("upc").isNull() | (col("department") == PRESCRIPTION_DEPARTMENT)
    ).withColumn("finding", finding)


MISSING_UPC_DRILLDOWN_SQL = """
SELECT *, CASE WHEN upc IS NULL AND department IS NULL THEN 'no_upc_no_department'
               WHEN upc IS NULL THEN 'no_upc_with_department' ELSE 'rx_with_upc' END AS finding
FROM train_lines WHERE upc IS NULL OR department = 'PHARMACY RX'
"""


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines and visits for each combination of null columns."""
    # Group by a null bitmask, so that only the few aggregated rows are decoded to column names.
    column_bits = {
        name: 1 << position for position, name in enumerate(_NULLABLE_COLUMNS)
    }
    null_column_names = [
        when(col("pattern").bitwiseAND(bit) > 0, name)
        for name, bit in column_bits.items()
    ]

    def count_null_patterns(lines: DataFrame) -> DataFrame:
        null_flags = [
            isnull(name).cast("int") * bit
            for name, bit in column_bits.items()
            if name in lines.columns
        ]
        return (
            lines.groupBy(reduce(add, null_flags).alias("pattern"))
            .agg(
                count("*").alias("line_count"),
                count_distinct("visit_id").alias("visit_count"),
            )
            .select(
                concat_ws(",", *null_column_names).alias("missing_columns"),
                "line_count",
                "visit_count",
            )
        )

    return tables.apply_per_split(spark, data_dir, count_null_patterns)


MISSING_PATTERNS_SQL = f"""
WITH {shared_sql.ALL_LINES_CTE}
SELECT split,
       concat_ws(',', if(trip_type IS NULL AND split = 'train', 'trip_type', NULL),
                 if(weekday IS NULL, 'weekday', NULL), if(upc IS NULL, 'upc', NULL),
                 if(scan_count IS NULL, 'scan_count', NULL), if(department IS NULL, 'department', NULL),
                 if(fineline IS NULL, 'fineline', NULL)) AS missing_columns,
       count(*) AS line_count, count(DISTINCT visit_id) AS visit_count
FROM all_lines GROUP BY 1, 2
"""


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by train line count, with their distinct visits, distinct UPCs and return rate."""
    lines = tables.read_train_lines(spark, data_dir).filter(
        col("department").isNotNull()
    )
    departments = lines.groupBy("department").agg(
        count("*").alias("line_count"),
        count_distinct("visit_id").alias("visit_count"),
        count_distinct("upc").alias("upc_count"),
        count_if(is_return(col("scan_count"))).alias("return_lines"),
    )
    # An unpartitioned window is safe here because there is only one row per department.
    rank_window = Window.orderBy(desc("line_count"), "department")
    total_lines = F.sum("line_count").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return departments.select(
        "department",
        "line_count",
        (col("line_count") / total_lines).alias("line_share"),
        row_number().over(rank_window).alias("line_rank"),
        "visit_count",
        "upc_count",
        "return_lines",
        (col("return_lines") / col("line_count")).alias("return_rate"),
    )


DEPARTMENT_PROFILE_SQL = """
SELECT department, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS line_share,
       (row_number() OVER (ORDER BY count(*) DESC, department))::INT AS line_rank,
       count(DISTINCT visit_id) AS visit_count, count(DISTINCT upc) AS upc_count,
       count(*) FILTER (scan_count = -1) AS return_lines, return_lines / line_count AS return_rate
FROM train_lines WHERE department IS NOT NULL GROUP BY department
"""
