"""Helpers for building small test corpora. All text is synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from burdenhouse.definitions import build_sql_definition
from burdenhouse.llm.corpus import SCHEMAS
from tests.support import assert_same_rows

_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_SYLLABLES = [
    consonant + vowel for consonant in "bdfgklmnprstvzñ" for vowel in "aeiouü"
]

# Column names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "Key_",
    "row",
    "decision",
    "lines",
    "size",
    "score",
    "host",
    "root",
    "a.b",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate deterministic synthetic words that rarely overlap between seeds."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(str(seed)).sample(range(len(words)), num_edits):
        words[index] = generate_text((seed, index), 1)
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n\n\x0b\r ", None),
    (4, "Word", None),
    (5, "ÉCOLE\u00a0école 😀😀 \x00 #a* <b>\r\nsame\nsame\n \nsame \n", "é"),
    (6, "a b c a b c a b x " * 3, "b"),
    (7, generate_text("long", 30_000) + " Under the MIT license", "b"),
    (8, "x" * 100_000, "Z"),
    (
        9,
        "CC-BY-NC cc by nc\nApache License, Version 2.0; apache license version 20",
        "b",
    ),
    (10, generate_text("repeated row", 60), "c"),
    (10, generate_text("repeated row", 60), "c"),
    (10, generate_text("repeated id", 60), "c"),
    (11, generate_text("repeated row", 60), "c"),
    (None, generate_text("no id", 60), "c"),
    (-(2**63), "mit the license under", "c"),
]


def table(name: str, rows) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(n, _TYPES[dtype]) for n, dtype in columns])
    )


def as_documents(rows) -> list[dict]:
    return [dict(zip(("doc_id", "text", "source"), row)) for row in rows]


def documents(spark, rows, clashing: bool = False):
    """Build a DataFrame from texts (assigned IDs from 0) or (doc_id, text, source) tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    arrow_table = table("documents", as_documents(rows))
    for name in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(2)


def write_corpus(corpus_dir, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), Path(corpus_dir, f"{name}.parquet")
        )
    return str(corpus_dir)


def assert_matches_definition(df, name: str, data_dir: str) -> None:
    """Assert that `df` matches the SQL definition run in DuckDB, on the columns it returns."""

    def crc32(text: str) -> int:
        return zlib.crc32(text.encode())

    with duckdb.connect() as connection:
        connection.create_function("crc32", crc32, ["VARCHAR"], "BIGINT")
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        result = connection.sql(build_sql_definition(name))
        columns, rows = result.columns, result.fetchall()
    expected = sorted(
        (dict(zip(columns, row, strict=True)) for row in rows), key=_last_value
    )
    assert_same_rows(df.select(*columns).orderBy(columns[-1]), expected)


def _last_value(row: dict) -> object:
    return [*row.values()][-1]


def components(items: list, is_linked) -> list[int]:
    """Label each item with the lowest index in its connected component, comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if labels[j] != labels[i] and is_linked(items[j], item):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
