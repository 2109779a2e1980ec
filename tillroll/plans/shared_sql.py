"""Common table expressions (CTEs) and SQL fragments shared by the jobs' DuckDB queries."""

WEEKEND_FLAG_EXPR = (
    "CASE WHEN weekday IN ('Friday', 'Saturday', 'Sunday') THEN 1 ELSE 0 END"
)

IS_COMPLETE_EXPR = """(trip_type IS NOT NULL AND weekday IS NOT NULL AND scan_count IS NOT NULL
    AND department IS NOT NULL AND fineline IS NOT NULL)"""

ALL_LINES_CTE = """all_lines AS (
    SELECT 'train' AS split, * FROM train_lines
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM test_lines)"""

COMPLETE_LINES_CTE = f"complete AS (SELECT * FROM train_lines WHERE {IS_COMPLETE_EXPR})"

# ``labelled`` has one row per visit: its first complete line and its number of complete lines.
LABELLED_VISITS_CTE = f"""{COMPLETE_LINES_CTE},
labelled AS (
    SELECT *, count(*) OVER (PARTITION BY visit_id) AS line_count
    FROM complete
    QUALIFY line_no = min(line_no) OVER (PARTITION BY visit_id)),
classes AS (
    SELECT trip_type, (row_number() OVER (ORDER BY trip_type) - 1)::INT AS label, count(*) AS class_size
    FROM labelled GROUP BY trip_type)"""

MODES_CTE = """modes AS (
    SELECT (SELECT fineline FROM complete GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_fineline,
           (SELECT department FROM complete GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_department)"""


def _cleaned_lines_cte(fineline_default: str, department_default: str) -> str:
    return f"""{LABELLED_VISITS_CTE}, {MODES_CTE},
kept AS (
    SELECT 'train' AS split, * FROM complete
    UNION ALL BY NAME
    SELECT 'test' AS split, line_no, visit_id, weekday, coalesce(scan_count, 0) AS scan_count,
           coalesce(fineline, {fineline_default}) AS fineline, coalesce(department, {department_default}) AS department
    FROM test_lines, modes)"""


ZERO_FILLED_CTE = _cleaned_lines_cte("0", "NULL")
MODE_FILLED_CTE = _cleaned_lines_cte("usual_fineline", "usual_department")

# Base features and first-line department for each visit in the ``kept`` CTE.
VISITS_CTE = f"""visits AS (
    SELECT split, visit_id, trip_type, scan_count, {WEEKEND_FLAG_EXPR} AS is_weekend,
           count(*) OVER visit AS line_count, avg(fineline_freq) OVER visit AS mean_fineline_freq, department
    FROM (SELECT *, count(fineline) OVER (PARTITION BY split, fineline) AS fineline_freq FROM kept)
    WINDOW visit AS (PARTITION BY split, visit_id)
    QUALIFY line_no = min(line_no) OVER visit)"""
