"""Small handwritten test tables, including deliberately invalid values."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from tillroll.sources import schemas

TRIP_TYPES = [*range(2, 39), 999]
INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

_SCHEMAS = schemas.TABLE_SCHEMAS | {
    "submission_template": schemas.prediction_schema(TRIP_TYPES, IntegerType())
}


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name, schema in _SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def vector(**probabilities: float | None) -> list[float | None]:
    """Build a vector of 38 class probabilities, all zero except those passed as ``p0``, ``p1`` and so on."""
    return [probabilities.get(f"p{label}", 0.0) for label in range(len(TRIP_TYPES))]


def delete_message(
    delivery_id: int, sent_at: datetime, line_no: int, visit_id: int
) -> tuple:
    """Build a ``line_deliveries`` row that deletes a receipt line."""
    return (
        delivery_id,
        sent_at,
        True,
        line_no,
        None,
        visit_id,
        None,
        None,
        None,
        None,
        None,
    )


_COMPOSED, _DECOMPOSED = "CAFÉ", "CAFÉ"
# These two sort in the opposite order under UTF-16.
_HIGH_LETTER, _ASTRAL_LETTER = "Ａ", "\U0001d400"
_LONG_NAME = 'BAY "1", ' * 400
_MONDAY = datetime(2024, 3, 4, 23, 59, 59, 999999)
_TUESDAY = datetime(2024, 3, 5)
_FRIDAY = datetime(2024, 3, 8, 12)

EDGE_CASE_TABLES = {
    "train_lines": [
        (30, 12, 1, "Monday", 10, 2, "A.B`C", 7),
        (4, 103, 1, "Friday", None, 1, _COMPOSED, 0),
        (2, None, 1, "Sunday", 10, 1, "A.B`C", 7),
        (31, 12, 1, "Monday", 10, -1, "a.b`c", 8),
        (32, 12, 1, "Monday", 10, None, None, None),
        (5, 999, 2, "friday", 11, -1, _DECOMPOSED, 0),
        (6, 999, 2, "Friday ", 11, INT_MIN, "", 7),
        (7, 999, 2, "", 11, INT_MAX, "", -3),
        (8, 40, 3, None, None, 1, None, None),
        (9, 40, 3, "Sunday", None, 1, "PHARMACY RX", None),
        (10, 12, LONG_MAX, "Saturday", 12, 7, "PHARMACY RX", 9),
        (11, 12, LONG_MAX, "Saturday", 12, 7, "PHARMACY RX ", 9),
        (LONG_MIN, 2, LONG_MIN, "Tuesday", 13, -2, _HIGH_LETTER, 1),
        (LONG_MAX, 2, LONG_MIN, "Tuesday", 13, 8, _ASTRAL_LETTER, 2),
        (12, 12, 0, "Sunday", 14, 0, _LONG_NAME, 3),
        (13, 12, 4, "Sunday", 14, -1, _ASTRAL_LETTER, 3),
        (14, -1, 4, "Sunday", 15, 1, "NULL", 4),
        (15, 12, 5, "Sunday", None, 1, "", 4),
        (16, None, 6, None, None, None, None, None),
    ],
    "test_lines": [
        (3, 1, None, None, None, None, None),
        (9, 1, "Friday", 10, 5, "UNSEEN", 777),
        (1, 20, "Saturday", 10, 1, _COMPOSED, 0),
        (2, 20, "Monday", 10, 1, _DECOMPOSED, 0),
        (5, 21, "SUNDAY", 99, -4, "UNSEEN", 778),
        (6, 22, "Sunday", 99, None, "", None),
        *[(100 + line, 23, "Tuesday", 16, 1, "A.B`C", 7) for line in range(9)],
    ],
    "submission_template": [
        (visit_id, *[0] * len(TRIP_TYPES)) for visit_id in (1, 20, 20, 23, 50, 51, 51)
    ],
    "receipt_csv": [
        (
            "train_b.csv",
            1,
            "﻿trip_type,visit_id,weekday,upc,scan_count,department,fineline",
        ),
        ("train_b.csv", 2, '5,1,"Friday",10.0,-1,"A, ""B""",7.0'),
        ("train_b.csv", 3, "5,1,Friday,NA,1,NULL,NaN"),
        ("train_b.csv", 4, "5,1,Friday,NA,1,NULL,NaN"),
        ("train_b.csv", 5, ""),
        ("train_b.csv", 6, '5,1,"Friday,10,1,A,7'),
        ("train_b.csv", 7, "5,1,Friday,10,1e3,A,7"),
        ("train_b.csv", 8, '5,"",Friday,10,1,A,7'),
        ("train_b.csv", 9, "5,1,Friday,10,2147483648,A,7"),
        ("test_a.csv", 1, "visit_id,weekday,upc,scan_count,department,fineline"),
        ("test_a.csv", 2, "2, Monday ,,,na,"),
        ("test_a.csv", 3, "5,2,Monday,1,1,A,7"),
        ("Train.csv", 2, "3,Monday,1,4,A,7"),
        ("only_header.csv", 1, "visit_id"),
        ("train_b.csv", 2, '5,1,"Friday",10.0,-1,"A, ""B""",7.0'),
        ("train_b.csv", 5, ""),
    ],
    "line_deliveries": [
        delete_message(9, _FRIDAY, 4, 1),
        (3, _TUESDAY, False, 12, 12, 2, "Sunday", 14, 3, "MOVED", 0),
        (5, _MONDAY, False, 500, 7, 70, "Friday", None, -1, None, 7),
        delete_message(6, _MONDAY, 13, 4),
        (10, _MONDAY, False, 4, 12, 1, "Monday", 10, 1, "TOO OLD", 7),
        (2, _TUESDAY, False, 12, 12, 0, "Sunday", 14, 3, "LOSES THE TIE", 3),
        delete_message(11, _TUESDAY, 12345, 9),
        (12, _TUESDAY, False, 501, 7, 71, "Friday", 1, None, "A.B`C", 7),
        (7, _FRIDAY, False, 13, 40, 4, "Monday", 14, 2, "BACK AGAIN", 9),
        (5, _MONDAY, False, 500, 7, 70, "Friday", None, -1, None, 7),
        (13, _FRIDAY, False, 501, 7, 71, "Friday", 1, 1, "A.B`C", 55),
        delete_message(14, _FRIDAY, 15, 999),
    ],
    "past_predictions": [
        (1, "net", 0, vector(p0=0.5, p1=0.5)),
        (1, "net", 0, vector(p0=0.5, p1=0.5)),
        (1, "Net", 1, vector(p0=1.0)),
        (1, "a/b=c%é", 0, vector(p37=1.0)),
        (2, "net", 37, vector(p37=0.9995)),
        (2, "Net", 37, vector(p37=0.99)),
        (2, "", 37, vector(p3=0.75, p37=0.25)),
        (3, "net", None, vector(p1=1.0)),
        (3, "Net", 38, vector(p1=1.0)),
        (3, "", -1, vector(p1=1.0)),
        (4, "net", 1, None),
        (4, "Net", 1, [1.0]),
        (4, "007", 1, []),
        (5, "net", 1, vector(p0=None, p1=1.0)),
        (5, "Net", 1, vector(p0=float("nan"), p1=2.0)),
        (5, "", 1, vector(p0=float("inf"), p1=float("-inf"))),
        (6, "net", 1, vector(p0=-0.5, p1=0.75, p2=0.75)),
        (6, "Net", 1, vector(p1=100.0)),
        (6, "Net", 1, vector(p1=100.0)),
    ],
}
