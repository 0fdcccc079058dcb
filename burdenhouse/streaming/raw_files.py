"""Incrementally update conformed records as dump files and CSV exports arrive.

Each file is assumed to arrive once, complete and with a unique ID. Identical content under a new
ID is not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burdenhouse.catalog import query
from burdenhouse.model import MEASURES, RECORD_KEY
from burdenhouse.operators.attribution import aggregate_with_totals
from burdenhouse.operators.staging import open_store
from burdenhouse.plans.extraction import che
from burdenhouse.plans.extraction.tally import (
    merge_aggregates,
    build_conformed_records,
    aggregate_dumps,
)
from burdenhouse.sinks.store import Draft, TableStore
from burdenhouse.sources.dump_layouts import DUMP_COUNTRIES
from burdenhouse.sources.dumps import packed_dump_rows
from burdenhouse.sources.exports import ESTIMATE_KINDS, packed_export_lines
from burdenhouse.sources.tables import stream_table
from burdenhouse.streaming.batches import publish_batches
from burdenhouse.streaming.tables import UpsertTable

_LOCATION_KEY = ("location_name", "pair", "sex_code", "age_group_code", "year")

AGGREGATES_TABLE = "tally"
RECORDS_TABLE = "records"
LOCATION_DEATHS = UpsertTable("location_deaths", _LOCATION_KEY)


def start_dump_ingest(
    files_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain conformed records for USA, DEU and SWE, regardless of dump file arrival order.

    The only state is the small aggregate table from batch extraction, which is published with
    the records. Records are recomputed from it on every micro-batch, so a late total, population
    or year lookup corrects earlier results.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        agg_df = aggregate_dumps(packed_dump_rows(batch_df), DUMP_COUNTRIES)
        if AGGREGATES_TABLE in draft:
            previous_df = draft.read(AGGREGATES_TABLE)
            agg_df = merge_aggregates(
                agg_df.unionByName(previous_df, allowMissingColumns=True)
            )
        records_df = build_conformed_records(
            draft.replace(AGGREGATES_TABLE, agg_df), DUMP_COUNTRIES
        )
        sum_exprs = [F.sum(name).alias(name) for name in MEASURES]
        draft.replace(RECORDS_TABLE, records_df.groupBy(*RECORD_KEY).agg(*sum_exprs))

    return publish_batches(files_df, store, write_batch, every=every)


def start_export_ingest(
    files_df: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Sum deaths per CHE location. Attributable deaths are emitted once their total arrives."""
    lines_df = packed_export_lines(
        files_df.filter(F.col("export_kind").isin(*ESTIMATE_KINDS))
    )
    estimates_df = che.extract_death_counts(lines_df).filter(
        che.is_mapped() & F.isnotnull("location_name")
    )
    sums_df = aggregate_with_totals(
        estimates_df.withColumnRenamed("val", "deaths"), _LOCATION_KEY
    )
    return publish_batches(
        sums_df,
        store,
        lambda df, draft: LOCATION_DEATHS.add(draft, df),
        "update",
        every,
    )


@query
def stream_dump_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest new dump files and return the conformed records for USA, DEU and SWE."""
    store = open_store(spark, output, "stream_dump_ingest")
    start_dump_ingest(
        stream_table(spark, data_dir, "dump_files"), store
    ).awaitTermination()
    return store.current().read(RECORDS_TABLE)


@query
def stream_csv_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest new CSV exports and return total and attributable deaths per CHE location."""
    store = open_store(spark, output, "stream_csv_ingest")
    start_export_ingest(
        stream_table(spark, data_dir, "csv_files"), store
    ).awaitTermination()
    return LOCATION_DEATHS.read(store.current())
