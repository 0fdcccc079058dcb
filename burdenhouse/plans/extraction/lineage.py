"""File-level lineage of national records, for impact analysis of faulty or withdrawn files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import DEU_POPULATION_TABLE, DEU_RATE_TABLES
from burdenhouse.model import RECORD_KEY
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize, open_store, scratch_scope
from burdenhouse.plans.extraction.swe import decode_registry_years
from burdenhouse.plans.extraction.tally import (
    merge_aggregates,
    aggregate_dumps,
    aggregate_exports,
)
from burdenhouse.sinks.store import TableStore
from burdenhouse.sources.dump_layouts import (
    DUMP_COUNTRIES,
    USA_ATTRIBUTABLE,
    USA_TOTALS,
)
from burdenhouse.sources.dumps import packed_dump_rows
from burdenhouse.sources.exports import (
    ATTRIBUTABLE_KIND,
    ESTIMATE_KINDS,
    TOTAL_KIND,
    packed_export_lines,
)
from burdenhouse.sources.tables import read_tables

LINEAGE_TABLE = "record_lineage"

_AGGREGATE_KEY = ["country_code", "source", "cell"]


@scratch_scope()
def publish_lineage(
    dumps: DataFrame, exports: DataFrame, store: TableStore
) -> DataFrame:
    """Publish and return the source row count and value sum per record, `role` and file.

    The files are parsed once, into per-file extraction aggregates. Merging these across files
    gives a small table, which is used to map cells to records.
    """
    lines = packed_export_lines(
        exports.filter(F.col("export_kind").isin(*ESTIMATE_KINDS))
    )
    dump_aggregates = aggregate_dumps(
        packed_dump_rows(dumps), DUMP_COUNTRIES, by=["file_id"]
    )
    export_aggregates = aggregate_exports(lines, by=["file_id"])
    by_file = materialize(
        dump_aggregates.unionByName(export_aggregates).filter("cell IS NOT NULL")
    )
    cells = materialize(merge_aggregates(by_file)).select("*", "cell.*")
    paths = dumps.selectExpr("false AS is_export", "file_id", "path").union(
        exports.selectExpr("true", "file_id", "path")
    )
    lineage = (
        Lookup.of(materialize(_map_cells_to_records(cells)), *_AGGREGATE_KEY)
        .join_to(by_file)
        .filter("role != 'rate' OR source_order = last_in_order")
        .groupBy(*RECORD_KEY, "role", "file_id")
        .agg(
            F.expr("sum(if(role = 'rate', 1, row_count)) AS source_rows"),
            F.expr(
                "sum(coalesce(if(role = 'rate', last_value, value_sum), 0)) AS value_sum"
            ),
        )
        .withColumn("is_export", F.col("country_code") == "CHE")
        .join(paths, ["is_export", "file_id"])
        .select(*RECORD_KEY, "role", "file_id", "path", "source_rows", "value_sum")
    )
    with store.publishing() as draft:
        return draft.replace(LINEAGE_TABLE, lineage)


def _map_cells_to_records(cells: DataFrame) -> DataFrame:
    """Return one row per aggregated cell and record it contributes to."""

    def cells_from(*sources: str) -> DataFrame:
        return cells.filter(F.col("source").isin(*sources))

    usa_attributable = cells_from(USA_ATTRIBUTABLE.table_name)
    rates = cells_from(*DEU_RATE_TABLES.values())
    rate_keys = rates.select("pair", "sex_code", "year")
    cells_by_role = [
        ("attributable", usa_attributable),
        (
            "total",
            cells_from(USA_TOTALS.table_name).join(
                usa_attributable, "cell", "left_semi"
            ),
        ),
        ("rate", rates),
        (
            "population",
            cells_from(DEU_POPULATION_TABLE)
            .drop("pair")
            .join(rate_keys, ["sex_code", "year"]),
        ),
        ("total", decode_registry_years(cells)),
        ("total", cells_from(TOTAL_KIND)),
        (
            "attributable",
            cells_from(ATTRIBUTABLE_KIND).join(
                cells_from(TOTAL_KIND), "cell", "left_semi"
            ),
        ),
    ]
    columns = ("source", "cell", *RECORD_KEY, "source_order AS last_in_order")
    mappings = [
        df.selectExpr(*columns, f"'{role}' AS role") for role, df in cells_by_role
    ]
    return reduce(DataFrame.union, mappings)


@query
def record_lineage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Trace every conformed record to the raw files that it came from."""
    files = read_tables(spark, data_dir, "dump_files", "csv_files")
    return publish_lineage(*files, open_store(spark, output, "record_lineage"))
