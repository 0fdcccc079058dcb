"""Streaming jobs for the record feed. There is no watermark, so late records are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import calendar_year
from burdenhouse.functions.numbers import sum_measures
from burdenhouse.operators.staging import evaluate_once, open_store
from burdenhouse.plans.feed.records import (
    REJECTS_TABLE,
    current_records,
    is_valid,
    latest_per_cell,
    rejected_records,
    resolve_dimensions,
)
from burdenhouse.sinks.store import Draft, TableStore, Version
from burdenhouse.sources.tables import read_tables, stream_table
from burdenhouse.streaming.batches import publish_batches
from burdenhouse.streaming.tables import AppendOnlyTable, IncrementalTable

FACTS = IncrementalTable("facts", latest_per_cell)
REJECTS = AppendOnlyTable(REJECTS_TABLE)
COUNTS_TABLE = "daily_counts"

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"


def start_fact_upsert(
    records_df: DataFrame,
    countries_df: DataFrame,
    regions_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each cell's latest record into `FACTS` and append deduplicated rejects to `REJECTS`.

    The most recently issued record is kept regardless of arrival order, so duplicates and stale
    records have no effect and valid records need no state. Only rejected IDs are kept in state.
    """

    def write_batch(batch_df: DataFrame, draft: Draft) -> None:
        batch_df.persist()
        try:
            FACTS.add(draft, current_records(batch_df))
            REJECTS.add(draft, rejected_records(batch_df))
        finally:
            batch_df.unpersist()

    resolved_df = resolve_dimensions(records_df, countries_df, regions_df)
    new_rejects_df = resolved_df.filter(~is_valid()).dropDuplicates(["record_id"])
    output_df = resolved_df.filter(is_valid()).unionByName(new_rejects_df)
    return publish_batches(output_df, store, write_batch, every=every)


def country_report(version: Version, countries_df: DataFrame) -> DataFrame:
    """Return cell counts, deaths and latest issue time per pair, country and year from `FACTS`."""
    aggregates = F.struct(
        F.count("*").alias("cells"),
        *sum_measures(),
        F.max("issued_at").alias("last_issued_at"),
    )
    return (
        FACTS.read(version)
        .groupBy("pair", "country_id", calendar_year())
        .agg(aggregates.alias("sums"))
        .join(countries_df, "country_id")
        .select("pair", "country_code", "year", "sums.*")
    )


def start_load_monitor(
    records_df: DataFrame,
    countries_df: DataFrame,
    regions_df: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of records, duplicates, rejects and late arrivals per issue date and pair.

    Duplicates can arrive arbitrarily late, so every record ID is kept in state. The duplicate
    count is the total row count minus the number of first occurrences.
    """
    flagged_df = resolve_dimensions(records_df, countries_df, regions_df).select(
        "record_id",
        F.col("issued_at").cast("date").alias("issue_day"),
        "pair",
        F.expr(f"received_at > issued_at + {LATENESS_THRESHOLD} AS late"),
        evaluate_once(rejected=~is_valid()),
    )
    deduplicated_df = flagged_df.dropDuplicates(["record_id"])
    all_rows_df = records_df.select(
        F.col("issued_at").cast("date").alias("issue_day"), "pair"
    )
    counts_df = (
        deduplicated_df.withColumn("is_first", F.lit(True))
        .unionByName(all_rows_df, allowMissingColumns=True)
        .groupBy("issue_day", "pair")
        .agg(
            F.count("is_first").alias("records"),
            F.expr("sum(if(is_first, -1, 1)) AS copies"),
            F.count_if("rejected").alias("rejected"),
            F.count_if("late").alias("late"),
        )
    )
    return publish_batches(
        counts_df,
        store,
        lambda df, draft: draft.replace(COUNTS_TABLE, df),
        "complete",
        every,
    )


@query
def stream_fact_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert facts from the record stream and return the country report."""
    countries_df, regions_df = read_tables(spark, data_dir, "dim_country", "dim_region")
    store = open_store(spark, output, "stream_fact_upsert")
    records_df = stream_table(spark, data_dir, "burden_records")
    start_fact_upsert(records_df, countries_df, regions_df, store).awaitTermination()
    return country_report(store.current(), countries_df)


@query
def stream_load_monitor(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count the stream's records, duplicates, rejects and late arrivals by issue date and pair."""
    countries_df, regions_df = read_tables(spark, data_dir, "dim_country", "dim_region")
    store = open_store(spark, output, "stream_load_monitor")
    records_df = stream_table(spark, data_dir, "burden_records")
    start_load_monitor(records_df, countries_df, regions_df, store).awaitTermination()
    return store.current().read(COUNTS_TABLE)
