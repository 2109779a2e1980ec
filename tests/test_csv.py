"""Test CSV reading and writing. All input lines are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import csv
import io
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, connect
from tests.handmade import (
    INT_MAX,
    INT_MIN,
    LONG_MAX,
    LONG_MIN,
    TRIP_TYPES,
    vector,
    write_tables,
)
from tillroll.plans import evaluation, features, ingest
from tillroll.plans.steps.lines import export_train_csv
from tillroll.plans.steps.models import stored_probability_columns
from tillroll.sources import receipts, schemas, tables
from tillroll.sources.csv_files import scan_csv
from tillroll.sources.csv_records import read_records

REJECT_REASON_BY_LINE = {
    "1,2,Friday,3,4,A,5": None,
    '"1","2.0","Friday","-0","-4","A,""B""","005"': None,
    ",2,,,,,": None,
    f"{INT_MIN},{LONG_MIN},x,{LONG_MAX}.0,{INT_MAX},x,{'0' * 30}7": None,
    '1,2,Friday,3,4,"' + 'long, ""name"" ' * 20_000 + '",5': None,
    '1,2,Fri"day,3,4,A,5': "quoting",
    '1,2,"Friday" ,3,4,A,5': "quoting",
    '1,2,"Friday,3,4,A,5': "quoting",
    '"': "quoting",
    "": "field_count",
    "1,2,Friday,3,4,A": "field_count",
    "1,2,Friday,3,4,A,5,": "field_count",
    "trip_type,visit_id,weekday,upc,scan_count,department,fineline": "number",
    f"{INT_MAX + 1},2,Friday,3,4,A,5": "number",
    f"1,{LONG_MAX + 1},Friday,3,4,A,5": "number",
    "1,,Friday,3,x,A,5": "number",
    "1,NULL,Friday,3,4,A,5": "no_visit",
    '1,"NA",Friday,3,4,A,5': "no_visit",
} | {
    f"1,2,Friday,3,4,A,{text}": "number"
    for text in ("5.5", "5.00", "5.", "+5", " 5", "5\n", "1e3", "null", "٥")
}


def validate_csv_lines(spark, lines):
    rows = [("train.csv", line_no, line) for line_no, line in enumerate(lines, 2)]
    return sorted(
        receipts.validate_lines(
            spark.createDataFrame(rows, schemas.RECEIPT_CSV)
        ).collect()
    )


def test_malformed_lines_get_first_matching_reject_reason(spark):
    assert (
        dict(
            zip(
                REJECT_REASON_BY_LINE,
                (
                    row.reason
                    for row in validate_csv_lines(spark, REJECT_REASON_BY_LINE)
                ),
            )
        )
        == REJECT_REASON_BY_LINE
    )


ints = st.none() | st.integers(INT_MIN, INT_MAX)
longs = st.integers(LONG_MIN, LONG_MAX)
texts = st.none() | st.text('ab ,"\\\n\r\x00é\U0001d400', min_size=1, max_size=8)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.tuples(ints, longs, texts, st.none() | longs, ints, texts, ints),
        min_size=10,
        max_size=30,
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_writer_output_round_trips(spark, records, quoting):
    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(record)
        return buffer.getvalue()

    validated_rows = validate_csv_lines(spark, map(to_csv_line, records))
    assert [
        tuple(row[name] for name in schemas.TRAIN_RECORD.names)
        for row in validated_rows
    ] == records


def test_reingest_overwrites_all_three_tables(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    ingest.ingest_receipt_csv(spark, awkward_dir, output_dir)
    quarantine_df = spark.read.parquet(f"{output_dir}/lines/outcome=quarantine")
    rejected_df = ingest.csv_quarantine(spark, awkward_dir)
    assert_same_rows(
        quarantine_df.select(rejected_df.columns).collect(), rejected_df.collect()
    )

    new_data_dir = write_tables(
        tmp_path / "later", receipt_csv=[("test.csv", 2, "9,Monday,1,1,A,1")]
    )
    assert [
        row.visit_id
        for row in ingest.ingest_receipt_csv(spark, new_data_dir, output_dir).collect()
    ] == [9]
    assert receipts.read_validated_lines(spark, f"{output_dir}/lines").count() == 1


def test_multiline_records_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    sample_records = [
        "plain",
        '"a, ""b"""',
        '"two\nlines"',
        '1,"a\r\n\r\n1,2\n","b\n"',
        '"' + "long\n" * 500 + '"',
    ]
    records_by_file = {
        "a.csv": [sample_records[i % 4] for i in range(900)] + sample_records[::-1],
        "b.csv": ["one", "two"],
    }
    expected = []
    for (name, records), line_ending in zip(records_by_file.items(), ["\r\n", "\n"]):
        (tmp_path / name).write_bytes(
            ("\ufeff" + line_ending + line_ending.join(records) + line_ending).encode()
        )
        line_numbers = accumulate(
            (record.count("\n") + 1 for record in records), initial=2
        )
        expected += [
            (name, line_no, record, line_no == 2)
            for line_no, record in zip(line_numbers, records)
        ]
    assert_same_rows(read_records(spark, str(tmp_path)).collect(), expected)


def test_train_csv_export_round_trips(spark, tmp_path):
    names = [
        None,
        "",
        "NA",
        "NULL",
        '"',
        '""',
        " padded ",
        "a\nb",
        "a\r\nb\r",
        "\n",
        "back\\",
        '\\"',
        "#,",
        "\ufeff",
    ]
    lines = [(i, None, 1, name, None, 1, name, None) for i, name in enumerate(names)]
    assert_same_rows(
        export_train_csv(spark, write_tables(tmp_path, train_lines=lines)).collect(),
        lines,
    )


def test_import_csv_files_creates_data_directory(spark, tmp_path):
    source_dir = tmp_path / "csv"
    output_dir = str(tmp_path / "tables")
    source_dir.mkdir()
    header = "Visit,Day,Code,Count,Department,Fineline"
    (source_dir / "train_2.csv").write_text(
        f"Type,{header}\r\n7,1,Friday,5,9,A,3\r\nbroken\r\n"
    )
    (source_dir / "train_1.csv").write_text(
        f"Type,{header}\n\n7,1,Monday,NULL,2,A,3.0\n"
    )
    (source_dir / "test.csv").write_text(f'{header}\n2,"Sunday",5,1,"B, C",\n')
    (source_dir / "sample_submission.csv").write_text(
        '"Visit","Type_7","Type_999"\n2,0,0\n'
    )

    records_df = ingest.import_csv_files(spark, str(source_dir), output_dir).select(
        "kind", "line_no", "weekday"
    )
    expected = [
        ("train", 1, "Monday"),
        ("train", 2, "Friday"),
        ("test", 1, "Sunday"),
        ("template", 1, None),
    ]
    assert_same_rows(records_df.collect(), expected)
    assert spark.read.parquet(f"{output_dir}/quarantine").collect() == [
        ("train", 3, "train_2.csv", "broken", "field_count")
    ]
    expected = [("train", 1, 7, 2, 0, 2, 2.0), ("test", 2, None, 1, 1, 1, 1.0)]
    assert_same_rows(features.visit_features(spark, output_dir).collect(), expected)
    assert tables.read_template_codes(spark, output_dir) == [7, 999]


def test_scan_csv_parses_null_markers_and_rejects_type_mismatches(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("a,b,c,d,e,f\n1,NA,7316.0,NaN,NULL,\n")
    assert scan_csv(spark, str(path), schemas.TEST_RECORD).collect() == [
        (1, None, 7316, None, None, None)
    ]
    path.write_text('a,b,c,d,e,f\n1,,,,"two\nlines",\n')
    assert (
        scan_csv(spark, str(path), schemas.TEST_RECORD).first().department
        == "two\nlines"
    )
    path.write_text("a,b,c,d,e,f\n1,Monday,1.5,1,A,1\n")
    with pytest.raises(PySparkException, match="upc must be bigint"):
        scan_csv(spark, str(path), schemas.TEST_RECORD).collect()


def test_scan_csv_infers_schema_ignoring_null_markers(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("count,price,name\n1,NA,x\nNULL,2.5,NA\n")
    df = scan_csv(spark, str(path))
    assert df.dtypes == [("count", "bigint"), ("price", "double"), ("name", "string")]
    assert df.collect() == [(1, None, "x"), (None, 2.5, None)]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_probability_csv_export_round_trips(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    exported_df = evaluation.export_probability_csv(spark, data_dir, str(tmp_path))
    with connect(data_dir) as conn:
        valid_predictions = conn.sql(
            f"WITH {evaluation.VALIDATED_PREDICTIONS_CTE} FROM judged WHERE flaw IS NULL"
        )
        expected = valid_predictions.select(
            "model_name, visit_id, probability"
        ).fetchall()
        header = conn.table("submission_template").columns
    assert exported_df.columns == ["model_name", *header]
    assert sorted(exported_df.collect()) == sorted(
        (model, visit_id, *values) for model, visit_id, values in expected
    )
    part_files = list((tmp_path / "predictions").glob("model=*/*.csv"))
    assert len({path.parent for path in part_files}) == len(
        {model for model, _, _ in expected}
    )
    assert all(
        path.read_text().startswith(",".join(header) + "\n") for path in part_files
    )


def test_reexport_removes_stale_model_partitions(spark, awkward_dir, tmp_path):
    evaluation.export_probability_csv(spark, awkward_dir, str(tmp_path / "output"))
    new_data_dir = write_tables(
        tmp_path / "later", past_predictions=[(1, "new", 0, vector(p0=1.0))]
    )
    assert (
        evaluation.export_probability_csv(
            spark, new_data_dir, str(tmp_path / "output")
        ).count()
        == 1
    )


def test_short_probability_vectors_are_padded_with_nulls(spark, tmp_path):
    data_dir = write_tables(tmp_path, past_predictions=[(1, "net", 0, [0.25, 0.75])])
    wide_df = stored_probability_columns(spark, data_dir)
    assert wide_df.columns == [
        "model_name",
        "visit_id",
        *schemas.class_columns(TRIP_TYPES),
    ]
    assert wide_df.collect() == [("net", 1, 0.25, 0.75, *[None] * 36)]
