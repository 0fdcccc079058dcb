"""Tests for the CSV readers. All exports, valid or malformed, are synthetic."""

from burdenhouse.sources.exports import (
    COLUMNS,
    packed_export_lines,
    read_export_lines,
    with_typed_columns,
)
from burdenhouse.sources.tables import SCHEMAS
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, collect_sorted_tuples


def packed(spark, *contents):
    files = [
        (file_id, "total", "", content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return packed_export_lines(spark.createDataFrame(files, SCHEMAS["csv_files"]))


def collect_typed_columns(lines, *columns):
    return collect_sorted_tuples(
        with_typed_columns(lines.filter("line_no > 0"), *columns),
        "file_id",
        "line_no",
        *columns,
    )


def test_each_file_uses_its_own_header(spark):
    with_bom = "\N{BYTE ORDER MARK}year,val\r\n\r\n2017,1.5\r\n"
    lines = packed(spark, with_bom, '\nval,Year,"year"\n2,1,2018', "year", "")
    assert collect_typed_columns(lines, "year", "val") == [
        (1, 1, 2017, 1.5),
        (2, 1, 2018, 2.0),
    ]


def test_parses_quotes_blanks_and_nulls(spark):
    content = 'age_name,cause_name\n"a, ""b""", c \n,"NA"\nNULL\n"",x,extra\n \n5" tall,"cut, off'
    assert [
        row[2:]
        for row in collect_typed_columns(
            packed(spark, content), "age_name", "cause_name"
        )
    ] == [
        ('a, "b"', " c "),
        (None, None),
        (None, None),
        (None, "x"),
        (" ", None),
        ('5" tall', "cut, off"),
    ]


def test_falls_back_to_risk_id_only_when_rei_id_column_is_missing(spark):
    lines = packed(spark, "risk_id,rei_id\n1,2\n1,", "risk_id\n3")
    assert collect_typed_columns(lines, "risk_id") == [
        (1, 1, 2),
        (1, 2, None),
        (2, 1, 3),
    ]


def test_input_splits_do_not_change_lines(spark, tmp_path):
    contents = [
        file["content"] for file in generate_edge_case_tables(seed=2)["csv_files"][:12]
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index:02d}.csv").write_bytes(content.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 8000}):
        actual = collect_typed_columns(
            read_export_lines(spark, {"total": str(tmp_path / "*.csv")}), *COLUMNS
        )
    assert len(actual) > 500
    assert actual == collect_typed_columns(packed(spark, *contents), *COLUMNS)
