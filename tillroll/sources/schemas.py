"""Schemas of the input tables, and column names of prediction files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CLASS_COLUMN_PREFIX = "trip_type_"


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The fields of one item scan, in CSV export column order.
TRAIN_RECORD = StructType(
    _struct_fields(
        trip_type=IntegerType(),
        visit_id=LongType(),
        weekday=StringType(),
        upc=LongType(),
        scan_count=IntegerType(),
        department=StringType(),
        fineline=IntegerType(),
    )
)
TEST_RECORD = StructType([field for field in TRAIN_RECORD if field.name != "trip_type"])

TRAIN_LINES = StructType(_struct_fields(line_no=LongType()) + TRAIN_RECORD.fields)
TEST_LINES = StructType(_struct_fields(line_no=LongType()) + TEST_RECORD.fields)
RECEIPT_CSV = StructType(
    _struct_fields(file_name=StringType(), line_no=LongType(), raw_line=StringType())
)
LINE_DELIVERIES = StructType(
    _struct_fields(
        delivery_id=LongType(), sent_at=TimestampNTZType(), withdrawn=BooleanType()
    )
    + TRAIN_LINES.fields
)
PAST_PREDICTIONS = StructType(
    _struct_fields(
        visit_id=LongType(),
        model_name=StringType(),
        true_label=IntegerType(),
        probability=ArrayType(DoubleType()),
    )
)

# The submission template is omitted because its columns depend on the trip types; see prediction_schema.
TABLE_SCHEMAS = {
    "train_lines": TRAIN_LINES,
    "test_lines": TEST_LINES,
    "receipt_csv": RECEIPT_CSV,
    "line_deliveries": LINE_DELIVERIES,
    "past_predictions": PAST_PREDICTIONS,
}


def class_columns(codes: Iterable[int]) -> list[str]:
    """Return the prediction file column name for each trip type code."""
    return [f"{CLASS_COLUMN_PREFIX}{code}" for code in codes]


def class_codes(columns: Iterable[str]) -> list[int]:
    """Parse the trip type codes from a prediction file's column names, in ascending order."""
    class_cols = (name for name in columns if name.startswith(CLASS_COLUMN_PREFIX))
    return sorted(int(name.removeprefix(CLASS_COLUMN_PREFIX)) for name in class_cols)


def prediction_schema(codes: Iterable[int], value_type: DataType) -> StructType:
    """Build a schema with ``visit_id`` and one column per trip type."""
    return StructType(
        _struct_fields(
            visit_id=LongType(), **dict.fromkeys(class_columns(codes), value_type)
        )
    )
