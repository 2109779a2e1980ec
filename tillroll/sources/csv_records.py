"""Split CSV files into records, including multiline records, with multiple tasks per file.

A line break ends a record unless an odd number of quotes precedes it in its file. Spark's reader therefore
needs one task per file. Here each task computes a running count within its own file block, and a prefix sum
over the preceding blocks supplies the offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

# Length of the leading byte order mark, which the text reader strips.
_BOM_BYTES = 3


def read_records(
    spark: SparkSession, folder: str, glob_pattern: str = "*.csv"
) -> DataFrame:
    """Read the non-empty records of the files in ``folder`` that match ``glob_pattern``.

    The columns are ``file_name``, the 1-based ``line`` on which the record starts, its text ``raw_line`` without
    the trailing LF or CRLF, and ``is_header``, which marks the first record of each file.
    """
    lines = materialize(
        _number_lines(
            spark.read.options(lineSep="\n", pathGlobFilter=glob_pattern).text(folder)
        )
    )
    # Lines with an odd number of quotes alternately open and close a multiline record.
    is_single_line = (col("odd") == 0) & (col("odd_before") % 2 == 0)
    parts = sort_array(collect_list(struct("line", "text")))["text"]
    multiline_records = (
        lines.filter(~is_single_line)
        .groupBy("file_name", shiftright("odd_before", 1))
        .agg(
            F.min("line").alias("line"),
            array_join(parts, "\n").alias("text"),
            F.min("has_end").alias("has_end"),
        )
    )
    text_without_cr = when(
        col("has_end") & col("text").endswith("\r"), left("text", length("text") - 1)
    )
    columns = ["file_name", "line", coalesce(text_without_cr, "text").alias("raw_line")]
    records = (
        lines.filter(is_single_line)
        .select(columns)
        .union(multiline_records.select(columns))
        .filter(col("raw_line") != "")
    )
    headers = Lookup.of(
        records.groupBy("file_name").agg(F.min("line").alias("header_line")),
        "file_name",
    )
    return (
        headers.attach(records)
        .withColumn("is_header", col("line") == col("header_line"))
        .drop("header_line")
    )


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Return each line with its line number and quote parity.

    ``odd`` is 1 if the line has an odd number of quotes, ``odd_before`` counts the preceding such lines in the
    file, and ``has_end`` is true if the line is terminated by an LF.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    indexed_lines = materialize(
        text_df.select(
            "_metadata.file_name",
            "_metadata.file_size",
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("stamp"),
            col("value").alias("text"),
            (octet_length("value") + 1).alias("bytes"),
            (quote_count % 2).alias("odd"),
        )
    )
    block_totals = indexed_lines.groupBy("file_name", "file_size", "block").agg(
        count("*").alias("lines"),
        F.sum("odd").alias("odd"),
        F.sum("bytes").alias("bytes"),
    )
    file_window = Window.partitionBy("file_name")
    lacks_trailing_newline = (col("file_size") - F.sum("bytes").over(file_window)).isin(
        -1, _BOM_BYTES - 1
    )
    block_offsets = block_totals.select(
        "file_name",
        "block",
        *[
            (F.sum(name).over(file_window.orderBy("block")) - col(name)).alias(
                f"earlier_{name}"
            )
            for name in ("lines", "odd")
        ],
        (F.sum("lines").over(file_window) - lacks_trailing_newline.cast("int")).alias(
            "ended_lines"
        ),
    )
    # Each window partition is one file block, so it is no larger than a task's input split.
    block_window = (
        Window.partitionBy("file_name", "block")
        .orderBy("stamp")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_counts = indexed_lines.withColumns(
        {
            "lines": count("*").over(block_window),
            "odd_so_far": F.sum("odd").over(block_window),
        }
    )
    line_no = col("earlier_lines") + col("lines")
    odd_before = col("earlier_odd") + col("odd_so_far") - col("odd")
    position_cols = [
        line_no.alias("line"),
        odd_before.alias("odd_before"),
        (line_no <= col("ended_lines")).alias("has_end"),
    ]
    return (
        Lookup.of(block_offsets, "file_name", "block")
        .attach(running_counts)
        .select("file_name", "text", "odd", *position_cols)
    )
