"""Readers for the input tables in a data directory. Each is a Parquet file or folder named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import IntegerType

from tillroll import files
from tillroll.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_train_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled receipt lines, one per item scan. ``line_no`` is unique and gives the source order."""
    return read_table(spark, data_dir, "train_lines")


def read_test_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the receipt lines of the visits to classify."""
    return read_table(spark, data_dir, "test_lines")


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of the train and test lines, with a ``split`` column."""
    return union_splits(
        read_train_lines(spark, data_dir), read_test_lines(spark, data_dir)
    )


def read_receipt_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV exports, one row per text line."""
    return read_table(spark, data_dir, "receipt_csv")


def read_line_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change events that insert, update or delete train lines."""
    return read_table(spark, data_dir, "line_deliveries")


def read_past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the class probabilities predicted by earlier models, with each visit's true label."""
    return read_table(spark, data_dir, "past_predictions")


def read_template_codes(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the trip type codes that a prediction file must cover. Reads only the template's Parquet footer."""
    return schemas.class_codes(
        spark.read.parquet(table_path(data_dir, "submission_template")).columns
    )


def read_submission_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the prediction file template: the visits to score and a placeholder column per trip type."""
    schema = schemas.prediction_schema(
        read_template_codes(spark, data_dir), IntegerType()
    )
    return spark.read.schema(schema).parquet(
        table_path(data_dir, "submission_template")
    )


def apply_per_split(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the train and test lines separately and union the results with a ``split`` column."""
    return union_splits(
        transform(read_train_lines(spark, data_dir)),
        transform(read_test_lines(spark, data_dir)),
    )


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union train and test rows with a leading ``split`` column. Train-only columns are null in test rows."""
    return train_df.select(lit("train").alias("split"), "*").unionByName(
        test_df.select(lit("test").alias("split"), "*"), allowMissingColumns=True
    )


def with_arrival_batch(df: DataFrame, num_batches: int) -> DataFrame:
    """Add a 0-based ``batch`` column that splits each file into contiguous row ranges.

    ``df`` must come directly from a file scan.
    """
    row_index = col("_metadata.row_index")
    max_file_rows = (df.select(row_index).agg(F.max("row_index")).first()[0] or 0) + 1
    return df.withColumn(
        "batch", floor(row_index * num_batches / max_file_rows).cast("int")
    )
