"""Tests for the SQL dump readers. All dumps, valid or malformed, are synthetic."""

import random
import re

import pytest

from burdenhouse.errors import MissingSource
from burdenhouse.functions.text import WHITESPACE
from burdenhouse.sources.dumps import (
    all_fields,
    packed_dump_rows,
    read_dump_rows,
    split_fields,
)
from burdenhouse.sources.tables import SCHEMAS
from tests.support import settings, collect_sorted_tuples

VALUES_CLAUSE_CASES = {
    "(1, 'a,b',NULL)": [["1", "a,b", "NULL"]],
    "(2,'it''s',3.5)": [["2", "it''s", "3.5"]],
    "(3,'x)y','')": [["3", "x)y", ""]],
    "(4,'p),q',1)": [["4", "p"]],
    r"(5,'it\'s, ok')": [["5", r"it\'s, ok"]],
    "(1,'s'),(2,'a;b')": [["1", "s"]],
    "(1,2,),(1,2, ),(),(,),(,1)": [["1", "2"], ["1", "2", ""], [], [""], ["", "1"]],
    "(1,'open, x,2)": [["1", "open, x,2"]],
    r"(1,'a\\',2)": [["1", r"a\\',2"]],
    r"(1,\'a,b)": [["1", r"\'a", "b"]],
    "(8,1) ,(9,1)": [["8", "1)", "(9", "1"]],
    "( 10 ,\t'  x  ' ,\r\n7 )\r\n": [["10", "  x  ", "7"]],
    "(1),(2": [["1"]],
    "(1) ON CONFLICT DO NOTHING": [],
}


def parsed(rows_df, needed=None):
    fields_df = split_fields(rows_df, needed).withColumn("fields", all_fields())
    return collect_sorted_tuples(fields_df, "file_id", "row_no", "table_name", "fields")


def packed(spark, contents):
    files = [
        (file_id, "USA", "", content)
        for file_id, content in enumerate(contents, start=1)
    ]
    return packed_dump_rows(spark.createDataFrame(files, SCHEMAS["dump_files"]))


def reference_parse_rows(content: bytes) -> list[tuple[str, list[str]]]:
    """Parse a dump sequentially in plain Python, as a reference for the Spark readers."""
    inserts = []
    for statement in content.decode(errors="ignore").split(";"):
        insert = re.search(r"(?ai)insert into (`\w+`|(?:public\.)?\w+)", statement)
        values = insert and re.compile("(?ai)values").search(statement, insert.end())
        if values:
            inserts.append(
                (insert[1].lower().removeprefix("public."), statement[values.end() :])
            )
    targets = {target for target, _ in inserts}
    rows = []
    for target, body in inserts:
        body = body.rstrip(WHITESPACE) + ","
        while f"`{target}`" not in targets:
            row, terminator, body = body.partition("(")[2].partition("),")
            if not terminator:
                break
            rows.append((target.strip("`"), reference_split_fields(row)))
    return rows


def reference_split_fields(row: str) -> list[str]:
    delimiter_positions = [
        pos
        for pos, character in enumerate(row)
        if character == ","
        and (row.count("'", 0, pos) - row.count("\\'", 0, pos)) % 2 == 0
    ]
    spans = zip(
        [-1, *delimiter_positions], [*delimiter_positions, len(row)], strict=True
    )
    fields = [row[left + 1 : right] for left, right in spans if left + 1 < len(row)]
    return [field.strip(WHITESPACE).strip("'") for field in fields]


@pytest.fixture(scope="module")
def random_dumps():
    prefixes = [
        "INSERT INTO ",
        "insert into public.",
        "Insert Into  ",
        "INSERT INTO public.`",
    ]
    table_names = ["`t`", "t", "T", "t_values", "`U`", "u", "`t", "public"]
    tokens = [
        *"((())),,,,,'''\\ \t\n\x0b1234aå\ufffd\x7f",
        "),(",
        "),(",
        "NULL",
        "\\'",
        ", ",
    ]
    rng = random.Random(4)

    def generate_statement():
        prefix = "".join(
            map(rng.choice, [prefixes, table_names, [" VALUES ", " values", ""]])
        )
        body = "".join(rng.choices(tokens, k=rng.randrange(40)))
        text = f"{prefix}({body}{rng.choice([')', ') ', ''])}{rng.choice(';;;; ')}".encode()
        pos = rng.randrange(len(text))
        return text[:pos] + rng.choice([b"", b"", b"\xff"]) + text[pos:]

    contents = [
        b"".join(generate_statement() for _ in range(rng.choice([2, 5, 300])))
        for _ in range(24)
    ]
    return [b"INSERT INTO first VALUES (1);" + content for content in contents]


def expected_rows(contents):
    return [
        (file_id, row_no, *row)
        for file_id, content in enumerate(contents, start=1)
        for row_no, row in enumerate(reference_parse_rows(content), start=1)
    ]


def test_parses_rows_and_fields(spark):
    contents = [
        f"INSERT INTO t VALUES {text};".encode() for text in VALUES_CLAUSE_CASES
    ]
    rows = parsed(packed(spark, contents))
    for file_id, (text, expected) in enumerate(VALUES_CLAUSE_CASES.items(), start=1):
        assert [row[3] for row in rows if row[0] == file_id] == expected, text


def test_backtick_quoted_inserts_override_unquoted_for_same_table_and_file(spark):
    mixed_dump = b"""insert into public.t (a) values (1);
        INSERT INTO `T` VALUES (2);
        INSERT INTO t_risk VALUES (3)"""
    assert parsed(packed(spark, [mixed_dump, b"INSERT INTO t VALUES (4);"])) == [
        (1, 1, "t", ["2"]),
        (1, 2, "t_risk", ["3"]),
        (2, 1, "t", ["4"]),
    ]


def test_random_dumps_match_reference_parser(spark, random_dumps):
    expected = expected_rows(random_dumps)
    assert len(expected) > 500
    assert parsed(packed(spark, random_dumps)) == expected


def test_field_limit_preserves_leading_fields(spark, random_dumps):
    actual = parsed(packed(spark, random_dumps), needed=2)
    assert [row[3][:2] for row in actual] == [
        row[3][:2] for row in expected_rows(random_dumps)
    ]


def test_long_fields_and_statements_are_not_truncated(spark):
    bodies = [
        "(1,'a" + "''" * 100_000 + "b',2)",
        "(1,'" + "\\'," * 100_000 + "x',2)",
        "(" + "x) " * 100_000 + ")",
        "(1)," + "(" * 300_000,
    ]
    contents = [f"INSERT INTO t VALUES {body}".encode() for body in bodies]
    rows = parsed(packed(spark, [*contents, b"INSERT INTO t " * 50_000]))
    lengths = [list(map(len, row[3])) for row in rows]
    assert lengths == [[1, 200_002, 1], [1, 300_001, 1], [299_999], [1]]


def test_parses_file_with_many_statements(spark):
    assert packed(spark, [b"INSERT INTO t VALUES (1);\n" * 100_000]).count() == 100_000


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_input_splits_do_not_change_rows(spark, random_dumps, tmp_path, broadcast_rows):
    for index, content in enumerate(random_dumps):
        (tmp_path / f"dump {index:02d}.sql").write_bytes(content)
    options = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.burdenhouse.broadcastRows": broadcast_rows,
    }
    with settings(spark, options):
        assert parsed(read_dump_rows(spark, {"USA": str(tmp_path)})) == expected_rows(
            random_dumps
        )


def test_input_splits_can_change_between_passes(spark, random_dumps, tmp_path):
    content = b";".join(random_dumps)
    (tmp_path / "dump.sql").write_bytes(content)
    rows_df = read_dump_rows(spark, {"USA": str(tmp_path)}, numbered=False)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        actual = collect_sorted_tuples(
            split_fields(rows_df), "place", "table_name", all_fields()
        )
    assert [row[1:] for row in actual] == reference_parse_rows(content)


@pytest.mark.parametrize("path", ["absent.sql", "*.sql", ""])
def test_path_without_files_raises_missing_source(spark, tmp_path, path):
    with pytest.raises(MissingSource, match="DEU"):
        read_dump_rows(spark, {"DEU": str(tmp_path / path)})
