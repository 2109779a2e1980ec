"""Ingest raw CSV exports into typed line tables."""

from __future__ import annotations

import csv
import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import IntegerType, StructType

from tillroll import files
from tillroll.concurrency import run_in_parallel
from tillroll.operators.ordering import with_group_row_index
from tillroll.sources import receipts, schemas, tables
from tillroll.sources.csv_records import read_records
from tillroll.workspace import (
    materialize,
    resolve_output_folder,
    materialize_table,
    write_table,
)

# Maps a CSV file name prefix to the kind of records the file contains.
FILE_KINDS = {
    "train": "train",
    "test": "test",
    "template": "template",
    "sample_submission": "template",
}

# The ``checked`` CTE has every distinct non-header line, with its typed values and rejection reason, if any.
VALIDATED_LINES_CTE = r"""
fields AS (
    SELECT *, if(starts_with(file_name, 'train'), 'train', 'test') AS split,
           regexp_extract_all(if(split = 'test', ',', '') || raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted
    FROM (SELECT DISTINCT * FROM receipt_csv WHERE line_no <> 1)),
texts AS (
    SELECT *, [if(t IN ('', 'NULL', 'NA', 'NaN'), NULL, t) FOR t IN
                  [if(starts_with(q, '"'), replace(q[2:-2], '""', '"'), q) FOR q IN quoted]] AS f
    FROM fields),
numbers AS (
    SELECT *, [try_cast(nullif(regexp_extract(t, '^(-?[0-9]+)(\.0)?$', 1), '') AS BIGINT) FOR t IN f] AS n FROM texts),
checked AS (
    SELECT file_name, line_no, raw_line, split, try_cast(n[1] AS INT) AS trip_type, n[2] AS visit_id, f[3] AS weekday,
           n[4] AS upc, try_cast(n[5] AS INT) AS scan_count, f[6] AS department, try_cast(n[7] AS INT) AS fineline,
           CASE WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quoting'
                WHEN len(f) <> 7 THEN 'field_count'
                WHEN list_count([f[1], f[2], f[4], f[5], f[7]])
                     > list_count([trip_type, visit_id, upc, scan_count, fineline]) THEN 'number'
                WHEN visit_id IS NULL THEN 'no_visit' END AS reason
    FROM numbers)"""


def ingest_receipt_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw receipt exports into typed train and test tables, quarantining invalid lines.

    Lines loaded more than once are deduplicated. The ``lines/outcome=train``, ``=test`` and ``=quarantine``
    partitions under ``output_dir`` are overwritten on each run. Returns the accepted lines as stored.
    """
    path = files.join(
        resolve_output_folder(spark, "ingest_receipt_csv", output_dir), "lines"
    )
    receipts.write_validated_lines(
        receipts.validate_lines(tables.read_receipt_csv(spark, data_dir).distinct()),
        path,
    )
    return receipts.accepted_lines(receipts.read_validated_lines(spark, path))


INGEST_RECEIPT_CSV_SQL = f"WITH {VALIDATED_LINES_CTE} SELECT * EXCLUDE (raw_line, reason) FROM checked WHERE reason IS NULL"


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every raw line that fails validation, with the rejection reason, so that it can be fixed upstream."""
    # Validate before deduplicating so that only the few rejected lines are shuffled.
    return receipts.rejected_lines(
        receipts.validate_lines(tables.read_receipt_csv(spark, data_dir))
    ).distinct()


CSV_QUARANTINE_SQL = f"""
WITH {VALIDATED_LINES_CTE} SELECT file_name, line_no, raw_line, reason FROM checked WHERE reason IS NOT NULL
"""


def import_csv_files(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str,
    template_codes: tuple[int, ...] = (),
) -> DataFrame:
    """Convert a folder of CSV files into input tables for the other jobs, and return the accepted records.

    The files ``train*.csv``, ``test*.csv`` and ``template*.csv`` or ``sample_submission*.csv`` become three tables
    under ``output_dir``, and invalid records go to ``quarantine``. All outputs are overwritten on each run.
    ``line_no`` numbers the records of each ``kind`` across its files in name order, skipping headers and empty
    lines, so rejected records leave gaps. Columns are mapped by position, regardless of their header names. The
    template's trip type codes are parsed from its header unless ``template_codes`` is provided.
    """
    file_name = col("file_name")
    kind = coalesce(
        *[
            when(file_name.startswith(prefix), kind)
            for prefix, kind in FILE_KINDS.items()
        ]
    )
    records = read_records(
        spark, csv_dir, f"{{{','.join(FILE_KINDS)}}}*.csv"
    ).withColumn("kind", kind)
    indexed_records = with_group_row_index(
        records.filter(~col("is_header")),
        "kind",
        ["file_name", "line"],
        "rank",
        "records",
    )
    indexed_records = indexed_records.select(
        "kind", (col("rank") + 1).alias("line_no"), "file_name", "raw_line"
    )

    def load_table(
        kind: str, table_name: str, schema: StructType
    ) -> tuple[DataFrame, DataFrame]:
        validated = receipts.validate_records(
            indexed_records.filter(col("kind") == kind), col("raw_line"), schema
        )
        is_rejected = col("reason").isNotNull()
        validated = materialize(
            validated.withColumn("raw_line", when(is_rejected, col("raw_line")))
        )
        accepted = validated.filter(~is_rejected).select(
            "line_no", "file_name", *schema.names
        )
        stored = materialize_table(
            accepted, tables.table_path(output_dir, table_name)
        ).withColumn("kind", lit(kind))
        return stored, validated.filter(is_rejected).select(
            *indexed_records.columns, "reason"
        )

    template_schema = schemas.prediction_schema(
        template_codes or _parse_header_codes(records), IntegerType()
    )
    load_tasks = [
        partial(load_table, "train", "train_lines", schemas.TRAIN_RECORD),
        partial(load_table, "test", "test_lines", schemas.TEST_RECORD),
        partial(load_table, "template", "submission_template", template_schema),
    ]
    accepted_dfs, rejected_dfs = zip(*run_in_parallel(spark, load_tasks))
    write_table(
        reduce(DataFrame.unionByName, rejected_dfs),
        files.join(output_dir, receipts.QUARANTINE),
    )
    all_accepted = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), accepted_dfs
    )
    return all_accepted.select(
        "kind", "line_no", "file_name", *schemas.TRAIN_RECORD.names
    )


def _parse_header_codes(records: DataFrame) -> list[int]:
    """Parse trip type codes from the first template header, skipping the visit column; empty if there is none."""
    header = (
        records.filter("is_header AND kind = 'template'").orderBy("file_name").first()
    )
    if header is None:
        return []
    matches = [
        re.search("[0-9]+$", name) for name in next(csv.reader([header.raw_line]))[1:]
    ]
    if not all(matches):
        raise ValueError(
            f"Every column of {header.file_name} but the first must end in a trip type code."
        )
    return [int(match.group()) for match in matches]
