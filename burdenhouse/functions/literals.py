"""Helpers that inline constants and code mappings into the query plan to avoid joins."""

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Codes in this range are looked up by array index, which is faster than a map lookup.
_SMALL_CODE_RANGE = range(1024)


def sql_literal(value: object) -> str:
    """Render a number, string, or nested list or dict of them as a Spark SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value}D" if math.isfinite(value) else f"double('{value}')"
    if isinstance(value, Mapping):
        return f"map({_to_sql_list(part for entry in value.items() for part in entry)})"
    if isinstance(value, Iterable):
        return f"array({_to_sql_list(value)})"
    return str(value)


def _to_sql_list(values: Iterable) -> str:
    return ", ".join(map(sql_literal, values))


def constant(value: object) -> Column:
    return F.expr(sql_literal(value))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **schema: str
) -> DataFrame:
    """Create a DataFrame from one or more literal rows; keywords map column names to types."""
    values = ", ".join(f"({_to_sql_list(row)})" for row in rows)
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    df = spark.sql(f"SELECT {columns} FROM VALUES {values} AS t({', '.join(schema)})")
    # Use one partition; otherwise Spark creates a task, and an output file on write, per row.
    return df.coalesce(1)


def lookup_code(code: Column | str, mapping: Mapping) -> Column:
    """Look up a code in `mapping`, returning null if the code is null or unmapped."""
    if all(key in _SMALL_CODE_RANGE for key in mapping):
        return F.get(constant(map(mapping.get, range(max(mapping) + 1))), code)
    return F.try_element_at(constant(mapping), code)


def code_to_label(code: Column | str, codes_by_label: Mapping) -> Column:
    """Return a code's label, or null if unmapped. Each label maps to one or more codes."""
    labels = {}
    for label, codes in codes_by_label.items():
        labels.update(
            dict.fromkeys([codes] if isinstance(codes, int | str) else codes, label)
        )
    return lookup_code(code, labels)
