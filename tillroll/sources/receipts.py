"""Validate raw receipt export lines against the record schemas and store the results.

Spark's CSV reader silently repairs stray quotes and doesn't report why a line is malformed. Receipt lines
need strict validation, so it is implemented here with built-in expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from tillroll.operators.ordering import with_row_index
from tillroll.sources.csv_files import is_missing, parse_value
from tillroll.sources.schemas import RECEIPT_CSV, TEST_LINES, TRAIN_LINES, TRAIN_RECORD
from tillroll.workspace import write_table

QUARANTINE = "quarantine"
POSITION_COLUMNS = ("file_name", "line_no")

# Accepted lines populate the typed columns; rejected lines populate raw_line and reason. The outcome is
# 'train', 'test' or 'quarantine'.
VALIDATED_LINES_SCHEMA = StructType(
    [RECEIPT_CSV[name] for name in POSITION_COLUMNS]
    + TRAIN_RECORD.fields
    + [StructField(name, StringType()) for name in ("raw_line", "reason", "outcome")]
)

# A field is either quoted, with inner quotes doubled, or contains no quote or comma. The possessive
# quantifiers keep matching linear and avoid a stack overflow on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def is_header() -> Column:
    """Return whether the line is the first of its file."""
    return col("line_no") == 1


def validate_lines(raw_df: DataFrame) -> DataFrame:
    """Parse or reject every non-header line, returning rows in ``VALIDATED_LINES_SCHEMA``.

    Files whose name starts with 'train' contain labelled records; all others contain unlabelled records.
    """
    is_train = col("file_name").startswith("train")
    # Prepend an empty field so that unlabelled records match the labelled schema.
    record = when(is_train, col("raw_line")).otherwise(concat(lit(","), "raw_line"))
    is_accepted = col("reason").isNull()
    return validate_records(raw_df.filter(~is_header()), record, TRAIN_RECORD).select(
        *POSITION_COLUMNS,
        *[when(is_accepted, col(name)).alias(name) for name in TRAIN_RECORD.names],
        when(~is_accepted, col("raw_line")).alias("raw_line"),
        "reason",
        when(~is_accepted, QUARANTINE)
        .when(is_train, "train")
        .otherwise("test")
        .alias("outcome"),
    )


def validate_records(df: DataFrame, record: Column, schema: StructType) -> DataFrame:
    """Parse the CSV string ``record`` into the columns of ``schema`` and add a rejection ``reason``, null if valid.

    The reason is the first check that fails: 'quoting', 'field_count', 'number' (not an integer, or out of
    range for its type) or 'no_visit'.
    """
    lines = _evaluate_once(
        _evaluate_once(df, record=record), fields=_split_fields(col("record"))
    )
    text_cols = {name: col(f"{name}_text") for name in schema.names}
    lines = _evaluate_once(
        lines,
        **{
            f"{name}_text": _unquote(get("fields", i))
            for i, name in enumerate(text_cols)
        },
    )
    lines = _evaluate_once(
        lines,
        **{
            field.name: parse_value(text_cols[field.name], field.dataType)
            for field in schema
        },
    )

    integer_cols = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    has_invalid_number = reduce(
        or_,
        [col(name).isNull() & ~is_missing(text_cols[name]) for name in integer_cols],
    )
    reason = (
        when(col("fields").isNull(), "quoting")
        .when(size("fields") != len(schema), "field_count")
        .when(has_invalid_number, "number")
        .when(col("visit_id").isNull(), "no_visit")
    )
    return lines.select(*df.columns, *schema.names, reason.alias("reason"))


def write_validated_lines(validated_df: DataFrame, path: str) -> None:
    """Write the train, test and quarantine tables in one pass, as ``outcome=<name>`` partitions under ``path``."""
    write_table(validated_df, path, folder_per=["outcome"])


def read_validated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of :func:`write_validated_lines`."""
    return spark.read.schema(VALIDATED_LINES_SCHEMA).parquet(path)


def accepted_lines(validated_df: DataFrame) -> DataFrame:
    """Return the valid, parsed lines with their position and ``split``."""
    accepted_df = validated_df.filter(col("outcome") != QUARANTINE)
    return accepted_df.select(
        *POSITION_COLUMNS, col("outcome").alias("split"), *TRAIN_RECORD.names
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined lines with their position, raw text and ``reason``."""
    return validated_df.filter(col("outcome") == QUARANTINE).select(
        *POSITION_COLUMNS, "raw_line", "reason"
    )


def build_line_tables(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split accepted lines into train and test tables, renumbering ``line_no`` across all files in name order."""
    numbered_df = with_row_index(
        accepted_lines(validated_df), POSITION_COLUMNS
    ).withColumn("line_no", col("pos") + 1)
    is_train = col("split") == "train"
    return numbered_df.filter(is_train).select(TRAIN_LINES.names), numbered_df.filter(
        ~is_train
    ).select(TEST_LINES.names)


def _split_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",", -1)).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote(field: Column) -> Column:
    inner_text = field.substr(lit(2), length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` through a single-row generator so that each is evaluated only once.

    With a plain projection, predicate pushdown would inline each expression into every filter that uses it,
    splitting each line dozens of times.
    """
    row = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", inline(array(row)))
