"""Land the raw files as typed tables so downstream jobs do not have to parse them again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.numbers import zero_if_null, sum_where
from burdenhouse.operators.staging import open_store
from burdenhouse.plans.extraction.readability import is_unparseable
from burdenhouse.sinks.store import TableStore
from burdenhouse.sources import exports
from burdenhouse.sources.dump_layouts import LAYOUTS, source_rows, typed_field
from burdenhouse.sources.dumps import all_fields, packed_dump_rows, split_fields
from burdenhouse.sources.tables import read_table

EXPORTS_TABLE = "che_exports"
QUARANTINE_TABLE = "set_aside_rows"

_SOURCE_ROW_KEY = ("file_id", "row_no")
_QUARANTINE_COLUMNS = (*_SOURCE_ROW_KEY, "country_code", "table_name", "fate")


def publish_dump_tables(rows: DataFrame, store: TableStore) -> DataFrame:
    """Publish one typed table per source table, such as `usa_fact_disease`, in a single pass.

    Landed rows keep `file_id` and `row_no` to preserve source order. The locations of short and
    unparseable rows go to the quarantine table, `set_aside_rows`. Returns row counts per table:
    parsed, short, unreadable and landed.
    """
    reject_reason = F.when(F.col("is_short"), "short").when(
        is_unparseable(), "unreadable"
    )
    is_landed = F.col("fate") == "landed"
    landing_table = F.concat_ws("_", F.lower("country_code"), "table_name")
    destination = F.when(is_landed, landing_table).otherwise(QUARANTINE_TABLE)
    field_names = dict.fromkeys(name for layout in LAYOUTS for name in layout.fields)
    typed = (
        source_rows(rows)
        .withColumn("fate", reject_reason.otherwise("landed"))
        .select(
            *_QUARANTINE_COLUMNS,
            *map(typed_field, field_names),
            destination.alias("destination"),
        )
    )
    columns_by_table = {
        f"{layout.country_code.lower()}_{layout.table_name}": (
            *_SOURCE_ROW_KEY,
            *layout.fields,
        )
        for layout in LAYOUTS
    }
    columns_by_table[QUARANTINE_TABLE] = _QUARANTINE_COLUMNS
    with store.publishing() as draft:
        written = draft.replace_split(typed, "destination", columns_by_table)

    measure_layouts = [layout for layout in LAYOUTS if layout.measure]
    measure = F.coalesce(*dict.fromkeys(layout.measure for layout in measure_layouts))
    has_measure = F.col("table_name").isin(
        [layout.table_name for layout in measure_layouts]
    )
    return (
        written.withColumn("measure", measure)
        .groupBy("country_code", "table_name")
        .agg(
            F.count("*").alias("parsed_rows"),
            *[
                F.count_if(F.col("fate") == status).alias(f"{status}_rows")
                for status in ("short", "unreadable", "landed")
            ],
            F.when(has_measure, zero_if_null(sum_where(is_landed, "measure"))).alias(
                "measure_sum"
            ),
        )
    )


def publish_export_table(lines: DataFrame, store: TableStore) -> DataFrame:
    """Publish the data lines of all exports as one typed table, and return it."""
    typed = exports.with_typed_columns(
        lines.filter("line_no > 0"), *exports.COLUMNS
    ).select("file_id", F.col("line_no").cast("bigint"), *exports.COLUMNS)
    with store.publishing() as draft:
        return draft.replace(EXPORTS_TABLE, typed)


@query
def dump_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of every table in the SQL dumps as an array of string fields."""
    rows = split_fields(packed_dump_rows(read_table(spark, data_dir, "dump_files")))
    return rows.select("file_id", "row_no", "table_name", all_fields().alias("fields"))


@query
def dump_landing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Land the SQL dumps as one typed table per source table, and return row counts by status."""
    rows = packed_dump_rows(read_table(spark, data_dir, "dump_files"))
    return publish_dump_tables(rows, open_store(spark, output, "dump_landing"))


@query
def csv_landing(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Land all CSV exports in one typed table, regardless of header differences."""
    lines = exports.packed_export_lines(read_table(spark, data_dir, "csv_files"))
    return publish_export_table(lines, open_store(spark, output, "csv_landing"))
