"""Parse MySQL and PostgreSQL dumps into rows of positional fields.

The published figures depend on these parsing rules:

* Invalid UTF-8 bytes are dropped. Every `;` ends a statement, even inside quotes.
* An INSERT's table name is either in backticks or unquoted, with an optional `public.` prefix.
  A file that uses both forms for one table has duplicate rows, so the unquoted form is ignored.
* A row runs from `(` to the first `)` followed by a comma or the end, even inside quotes.
* Commas outside single quotes separate fields. Nothing is unescaped and `NULL` stays a string.

Both readers return `file_id`, `country_code`, `row_no`, `table_name`, the row's `text`, and
`place`: a sort key of two numbers, `major` and `minor`, that puts all rows in read order.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.functions.literals import sql_literal
from burdenhouse.functions.text import WHITESPACE, ascii_lower, drop_invalid_bytes
from burdenhouse.operators.ordering import with_row_number
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.sources.packed import unpack_evenly
from burdenhouse.sources.split_text import FILE_KEY, build_file_lookup, read_text_chunks

# Repeated groups in these patterns are possessive, so no input can overflow the JVM stack.

# A statement up to the VALUES of its first INSERT. Group 1 is the table name as written.
_INSERT_HEAD = r"(?is:\A(?>.*?INSERT INTO (?:public\.(?=\w))?(`\w+`|\w+)).*?VALUES)"
# The next row after the INSERT head or the previous row. Group 2 is the text in its parentheses.
_INNER_PAREN = r"\)(?!,|\s*\z)"
_ROW = rf"(?>{_INSERT_HEAD}|\G(?!\A))[^(]*\(([^)]*(?:{_INNER_PAREN}[^)]*)*+)\)"
# A lone escaped quote, or a quoted string up to the next unescaped quote or the end of the row.
_QUOTED = r"'(?:(?<=\\')|[^']*(?:(?<=\\)'[^']*)*+'?)"
_FIELD = rf"(?!\z)([^,']*(?:{_QUOTED}[^,']*)*+),?"
# The complete fields before the first quote, tab or line break.
_PLAIN_FIELDS = r"\A([ (-~]*)(?:,|(?<!,)\z)"

# Sort key: the file and split offset in KiB, then the statement within its task and the row index.
_SPLIT_POSITION = f"file_id * {2**40} + split_start DIV 1024"
_POSITION_IN_SPLIT = f"step % {2**33} * {2**30} + index"


def _extract_target_table(statement: Column) -> Column:
    """Extract an INSERT's lowercased table name, keeping backticks; empty for other statements."""
    return ascii_lower(F.regexp_extract(statement, _INSERT_HEAD, 1))


def _extract_row_texts(statement: Column) -> Column:
    return F.regexp_extract_all(statement, F.lit(_ROW), 2)


def _parse_statement(statement: Column) -> Column:
    is_complete = statement.endswith(")") | F.btrim(
        statement, F.lit(WHITESPACE)
    ).endswith(")")
    return F.struct(
        _extract_target_table(statement).alias("target"),
        _extract_row_texts(statement).alias("texts"),
        is_complete.alias("is_whole"),
    )


def _counts(target: str) -> str:
    """Build a SQL predicate that keeps an INSERT unless it is an unquoted duplicate.

    An INSERT is a duplicate if its file's `targets` also contain its table name in backticks.
    """
    return f"NOT array_contains(targets, '`' || {target} || '`')"


def packed_inserts(files: DataFrame) -> DataFrame:
    """Parse a table of dump files into one row per file, with its retained `inserts`.

    Also returns `size_bytes`, `valid_bytes` and `found_inserts`, which counts ignored INSERTs too.
    """
    statements = F.transform(F.split("text", ";"), _parse_statement)
    return (
        files.withColumn("text", drop_invalid_bytes(F.col("content")))
        .select(
            "file_id",
            "country_code",
            F.expr("octet_length(content) AS size_bytes"),
            F.expr("octet_length(text) AS valid_bytes"),
            F.filter(statements, lambda statement: statement["target"] != "").alias(
                "found"
            ),
        )
        .select("*", evaluate_once(targets=F.array_distinct("found.target")))
        .selectExpr(
            "* EXCEPT (found, targets)",
            "size(found) AS found_inserts",
            f"filter(found, i -> {_counts('i.target')}) AS inserts",
        )
    )


def packed_dump_rows(files: DataFrame) -> DataFrame:
    """Extract dump rows from a batch or streaming DataFrame with one whole dump file per row.

    All per-file logic is evaluated within the file's row, so no window or join is needed.
    """
    return unpack_evenly(files, _unpack_rows, position="row_no")


def _unpack_rows(files: DataFrame) -> DataFrame:
    table_names_sql = "flatten(transform(inserts, i -> array_repeat(btrim(i.target, '`'), size(i.texts))))"
    rows = F.arrays_zip(
        F.expr(table_names_sql).alias("table_name"),
        F.flatten("inserts.texts").alias("text"),
    )
    return (
        packed_inserts(files)
        .select("file_id", "country_code", F.posexplode(rows).alias("index", "row"))
        .selectExpr(
            "file_id",
            "country_code",
            "index + 1L AS row_no",
            "row.*",
            "named_struct('major', file_id, 'minor', bigint(index)) AS place",
        )
    )


def read_dump_rows(
    spark: SparkSession, paths: Mapping[str, str], numbered: bool = True
) -> DataFrame:
    """Read rows from dumps of any size; `paths` maps each country to a file, directory or glob.

    Files are split at statement boundaries, so many tasks can read a single dump. A first pass
    collects each file's target tables. Computing `row_no` requires a sort; if `numbered` is
    false, the column is omitted and no text is shuffled.
    """
    inserts = (
        read_text_chunks(spark, paths, ";")
        .select("*", evaluate_once(statement=drop_invalid_bytes(F.col("text"))))
        .select("*", evaluate_once(target=_extract_target_table(F.col("statement"))))
        .filter("target != ''")
    )
    distinct_targets = inserts.select(*FILE_KEY, "target").distinct()
    files = distinct_targets.groupBy(*FILE_KEY).agg(
        F.collect_list("target").alias("targets")
    )
    rows = (
        build_file_lookup(files)
        .join_to(inserts)
        .filter(_counts("target"))
        .select(
            "*",
            F.posexplode(_extract_row_texts(F.col("statement"))).alias("index", "row"),
        )
        .selectExpr(
            "file_id",
            "source AS country_code",
            "btrim(target, '`') AS table_name",
            "row AS text",
            f"named_struct('major', {_SPLIT_POSITION}, 'minor', {_POSITION_IN_SPLIT}) AS place",
        )
    )
    return with_row_number(rows, ["file_id"], ["place"], "row_no") if numbered else rows


def split_fields(df: DataFrame, needed: int | None = None) -> DataFrame:
    """Split each row's text into fields, for `field_count`, `field_at` and `all_fields`.

    An empty trailing field is dropped, and fields after the first `needed` may be omitted.
    Plain leading fields are the common case and use a simple comma split.
    """
    remainder_sql = "if(_prefix = '', text, substr(text, octet_length(_prefix) + 2))"
    remaining_fields_sql = f"regexp_extract_all({remainder_sql}, {sql_literal(_FIELD)})"
    has_needed_fields = "_prefix = text" + (
        f" OR size(_plain) >= {needed}" if needed else ""
    )
    return (
        df.withColumn("_prefix", F.regexp_extract("text", _PLAIN_FIELDS, 1))
        .selectExpr("*", "if(_prefix = '', array(), split(_prefix, ',')) AS _plain")
        .selectExpr(
            "* EXCEPT (text, _prefix, _plain)",
            "size(_plain) AS plain_fields",
            f"if({has_needed_fields}, _plain, concat(_plain, {remaining_fields_sql})) AS raw_fields",
        )
    )


def _clean_field_sql(raw_field: str, index: str) -> str:
    """Build SQL that strips a field's surrounding whitespace, then its surrounding quotes."""
    unquoted = f"btrim(btrim({raw_field}, {sql_literal(WHITESPACE)}), '\\'')"
    return f"if({index} < plain_fields, trim({raw_field}), {unquoted})"


def field_count() -> Column:
    return F.size("raw_fields")


def field_at(index: str) -> Column:
    """Return the field at a zero-based index, given as a SQL expression; null if out of range."""
    return F.expr(_clean_field_sql(f"get(raw_fields, {index})", index))


def all_fields() -> Column:
    return F.expr(
        f"transform(raw_fields, (raw, index) -> {_clean_field_sql('raw', 'index')})"
    )
