"""Test helpers for writing small input tables and comparing results."""

import io
import math
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from burdenhouse.definitions import build_sql_definition
from burdenhouse.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS_CONF
from burdenhouse.session import session_settings as settings
from burdenhouse.sources.packed import LARGE_FILE_BYTES_KEY
from burdenhouse.sources.tables import SCHEMAS

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_ROWS_CONF: 0,
    HOT_KEY_ROWS_CONF: 1,
    LARGE_FILE_BYTES_KEY: 2_000,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(15,2)": pa.decimal128(15, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def add_parquet_file(data_dir, table: str, rows) -> None:
    """Append a Parquet file to a table. Rows are dicts; missing columns are written as null."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path = Path(data_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema), path / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(data_dir, **tables) -> str:
    """Write all input tables and return their directory. Unspecified tables are empty."""
    for table in SCHEMAS:
        add_parquet_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{files}')")
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_dicts(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def collect_sorted_tuples(df, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(df, expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for doubles."""
    double_columns = {name for name, dtype in df.dtypes if dtype == "double"}

    def exact_values(row):
        return [str(value) for name, value in row.items() if name not in double_columns]

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = collect_dicts(df)
    assert sorted(map(exact_values, actual)) == sorted(map(exact_values, expected))
    for row, expected_row in zip(
        sorted(actual, key=exact_values), sorted(expected, key=exact_values)
    ):
        assert list(row) == list(expected_row)
        assert all(map(values_match, row.values(), expected_row.values())), (
            row,
            expected_row,
        )


def assert_matches_definition(df, name: str, data_dir) -> int:
    """Assert that a result matches its SQL definition and return the number of rows compared."""
    expected = run_sql(data_dir, build_sql_definition(name))
    assert_same_rows(df, expected)
    return len(expected)


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        df.collect()
        with redirect_stdout(io.StringIO()) as output:
            df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]
