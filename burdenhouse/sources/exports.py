"""Read CSV exports whose columns vary between files, using each file's own header.

Spark's CSV reader applies one column order to all files, which would silently misalign
the columns here. The format: an optional byte-order mark; LF or CRLF line endings; empty
lines are skipped; fields may be double-quoted and are not trimmed.

Both readers return `file_id`, `export_kind`, `path`, `line_no`, the line's `text`, and the
`positions` of the known columns in its file. The header is line 0.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.functions.literals import constant, sql_literal
from burdenhouse.functions.text import read_integer, read_number
from burdenhouse.operators.ordering import with_row_number
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.sources.packed import unpack_evenly
from burdenhouse.sources.split_text import (
    FILE_KEY,
    CHUNK_ORDER,
    build_file_lookup,
    read_text_chunks,
)

TOTAL_KIND = "total"
ATTRIBUTABLE_KIND = "attributable"
ESTIMATE_KINDS = (TOTAL_KIND, ATTRIBUTABLE_KIND)

COLUMNS = {
    "location_name": "string",
    "measure_name": "string",
    "metric_name": "string",
    "sex_id": "int",
    "sex_name": "string",
    "age_id": "int",
    "age_name": "string",
    "cause_id": "int",
    "cause_name": "string",
    "risk_id": "int",
    "rei_name": "string",
    "year": "int",
    "val": "double",
}

# Header aliases that take precedence over the canonical column name when present.
_PREFERRED_NAMES = {"risk_id": "rei_id"}
_NULL_TEXTS = ("", "NA", "NULL")
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_IN_QUOTES = r'[^"]*(?:""[^"]*)*+'
_FIELD_AFTER_COMMA = rf',((?:"{_IN_QUOTES})?[^,]*)'
_QUOTED_START = rf'\A"({_IN_QUOTES})"?'


def _split_csv_line(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def _unquote_sql(raw_field: str) -> str:
    """Build SQL that strips a field's enclosing quotes and unescapes each `""` inside them."""
    unquoted = f"regexp_replace({raw_field}, {sql_literal(_QUOTED_START)}, '$1')"
    return f"""if(startswith({raw_field}, '"'), replace({unquoted}, '""', '"'), {raw_field})"""


def _with_header_positions(files: DataFrame, header: Column) -> DataFrame:
    """Add the one-based header position of each column in `COLUMNS`; null if it is missing."""

    def find_position(candidates: Column) -> Column:
        positions = F.transform(
            candidates, lambda name: F.array_position("_names", name).cast("int")
        )
        return F.get(F.array_remove(positions, 0), 0)

    candidate_names = constant(
        [[_PREFERRED_NAMES.get(name, name), name] for name in COLUMNS]
    )
    return (
        files.withColumn("_raw", _split_csv_line(header))
        .select(
            "*",
            evaluate_once(
                _names=F.expr(f"transform(_raw, raw -> {_unquote_sql('raw')})")
            ),
        )
        .select(
            "*", evaluate_once(positions=F.transform(candidate_names, find_position))
        )
        .drop("_raw", "_names")
    )


def packed_export_lines(files: DataFrame) -> DataFrame:
    """Extract lines from a batch or streaming DataFrame with one whole CSV file per row."""
    return unpack_evenly(files, _unpack_lines, position="line_no")


def _unpack_lines(files: DataFrame) -> DataFrame:
    content, text = F.col("content"), F.col("text")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    # Splitting on a single character is much faster than splitting on a regex.
    lines = F.when(text.contains("\r"), F.split(text, "\r?\n")).otherwise(
        F.split(text, "\n")
    )
    id_columns = ("file_id", "export_kind", "path")
    file_lines = files.withColumn("text", without_bom.otherwise(content)).select(
        *id_columns, evaluate_once(lines=F.array_remove(lines, ""))
    )
    return _with_header_positions(file_lines, F.get("lines", 0)).select(
        *id_columns, "positions", F.posexplode("lines").alias("line_no", "text")
    )


def read_export_lines(
    spark: SparkSession, paths: Mapping[str, str], numbered: bool = True
) -> DataFrame:
    """Read lines from CSVs of any size; `paths` maps each export kind to a file, directory or glob.

    A first pass finds each file's header. Computing `line_no` requires a sort; if `numbered` is
    false, the column is omitted and no text is shuffled.
    """
    text = F.col("text")
    without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    lines = (
        read_text_chunks(spark, paths, "\n")
        .filter(~text.isin("", "\r"))
        .withColumn("text", without_cr)
    )
    headers = lines.groupBy(*FILE_KEY).agg(
        F.min_by(text, F.struct(*CHUNK_ORDER)).alias("header")
    )
    files = _with_header_positions(headers, F.col("header")).drop("header")
    joined_df = (
        build_file_lookup(files)
        .join_to(lines)
        .withColumnRenamed("source", "export_kind")
    )
    if numbered:
        joined_df = with_row_number(joined_df, ["file_id"], CHUNK_ORDER, "line_no")
        joined_df = joined_df.withColumn("line_no", F.col("line_no") - 1)
    return joined_df.drop(*CHUNK_ORDER)


def _column_position_sql(name: str) -> str:
    return f"positions[{list(COLUMNS).index(name)}]"


def has_column(name: str) -> Column:
    """Check whether the header of a line's file contains the given column from `COLUMNS`."""
    return F.expr(f"{_column_position_sql(name)} IS NOT NULL")


def with_typed_columns(lines: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, parsed to the types declared in `COLUMNS`.

    Missing, empty, `NA`, `NULL` and unparseable values become null.
    """
    parsers = {
        "string": lambda text: F.when(~text.isin(*_NULL_TEXTS), text),
        "int": read_integer,
        "double": read_number,
    }
    text_exprs = [
        f"{_unquote_sql(f'get(_fields, {_column_position_sql(name)} - 1)')} AS _{name}"
        for name in names
    ]
    typed_columns = {name: parsers[COLUMNS[name]](F.col(f"_{name}")) for name in names}
    return (
        lines.withColumn("_fields", _split_csv_line(F.col("text")))
        .selectExpr("*", *text_exprs)
        .select(*lines.columns, evaluate_once(**typed_columns))
    )
