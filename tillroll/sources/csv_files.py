"""Read and write CSV files with Spark's built-in CSV data source."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    raise_error,
    replace,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tillroll.operators.selection import quote_identifier

# Strings that represent null in the exports.
NULL_TOKENS = ("", "NULL", "NA", "NaN")

# A header line, quotes escaped by doubling, and no whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maximum values (rows x columns) per output file, because a multiline CSV file is read by a single task.
MAX_FILE_VALUES = 4_000_000

# Above this size, an extra pass to check whether a file is splittable is worth the cost.
LARGE_FILE_BYTES = 128 * 2**20

# Tools that store nullable integers as floats export 7316 as 7316.0.
_WHOLE_NUMBER = r"\A-?[0-9]+(?:\.0)?\z"


def is_missing(text: Column) -> Column:
    """Return whether an unquoted field is a null token."""
    return text.isin(*NULL_TOKENS)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Cast an unquoted field to ``data_type``, returning null if it is missing or invalid."""
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast(data_type)
        )
    return when(~is_missing(text), text.try_cast(data_type))


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read well-formed CSV files with a header. Without ``schema``, an extra pass infers the numeric columns.

    A value that can't be cast to its declared type fails the read. Files without quoted line breaks can be
    split across tasks; large files are checked for this unless you pass ``line_breaks=False``.
    :mod:`tillroll.sources.csv_records` can also split multiline files, and :mod:`tillroll.sources.receipts`
    quarantines malformed records.
    """
    multiline = line_breaks and not _is_large_and_splittable(spark, path)
    # Spark's reader supports only one nullValue, so all fields are read as strings first.
    string_schema = schema and StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    raw_df = spark.read.options(
        **CSV_DIALECT, mode="FAILFAST", multiLine=multiline
    ).csv(path, schema=string_schema)

    def cast_or_raise(field: StructField) -> Column:
        text = col(quote_identifier(field.name))
        error_message = concat(
            lit(f"{field.name} must be {field.dataType.simpleString()} but is "), text
        )
        cast_error = when(~is_missing(text), raise_error(error_message))
        return coalesce(parse_value(text, field.dataType), cast_error).alias(field.name)

    return raw_df.select(
        [cast_or_raise(field) for field in schema or _infer_schema(raw_df)]
    )


def _is_large_and_splittable(spark: SparkSession, path: str) -> bool:
    """Return whether any file is large and all files can safely be read line by line.

    No line may end inside quotes or be whitespace-only, since the line-based reader drops whitespace-only lines.
    """
    lines = spark.read.text(path)
    text = col("value")
    if lines.filter(col("_metadata.file_size") > LARGE_FILE_BYTES).isEmpty():
        return False
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return lines.filter(
        (quote_count % 2 == 1) | text.rlike(r"\A[\x00-\x20]+\z")
    ).isEmpty()


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer each string column's type as the first of bigint, double and string that fits all its values."""
    candidate_types = (LongType(), DoubleType(), StringType())

    def required_type_rank(text: Column) -> Column:
        matches = [
            when(parse_value(text, data_type).isNotNull(), rank)
            for rank, data_type in enumerate(candidate_types)
        ]
        return F.max(coalesce(*matches))

    ranks = raw_df.agg(
        *[required_type_rank(col(quote_identifier(name))) for name in raw_df.columns]
    ).first()
    return StructType(
        [
            StructField(name, candidate_types[rank or 0])
            for name, rank in zip(raw_df.columns, ranks)
        ]
    )


def write_csv(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Overwrite ``path`` with CSV files that have a header and no index column, partitioned by ``folder_per``.

    Null is written as an empty field, and an empty string as a pair of quotes. Rows per file are capped, so a
    larger table produces more files.
    """
    writer = df.write.mode("overwrite").options(
        **CSV_DIALECT, lineSep="\n", partitionOverwriteMode="static"
    )
    writer.option(
        "maxRecordsPerFile", max(MAX_FILE_VALUES // len(df.columns), 1)
    ).partitionBy(*folder_per).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read :func:`write_csv` output losslessly: only unquoted empty fields are null, and line breaks are preserved."""
    # The reader replaces an empty field with nullValue and then maps that to null; a UUID won't collide with data.
    reader = spark.read.options(
        **CSV_DIALECT, nullValue=uuid.uuid4().hex, multiLine=True, lineSep="\n"
    )
    return reader.csv(path, schema, mode="FAILFAST", enforceSchema=False)
