"""Load the feed into the fact tables as a full refresh, and report rejected records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.text import read_integer
from burdenhouse.model import CELL_KEY, MEASURES
from burdenhouse.operators.constraints import find_duplicate_keys, require_no_violations
from burdenhouse.operators.ordering import top_n_per_group, with_row_number
from burdenhouse.operators.staging import evaluate_once, open_store, scratch_scope
from burdenhouse.plans.feed.records import (
    REJECTS_TABLE,
    split_current_and_rejected,
    is_valid,
    read_resolved_feed,
    rejected_records,
    resolve_dimensions,
    sift,
)
from burdenhouse.plans.warehouse.star import build_dimension_tables, replace_facts
from burdenhouse.sinks.store import TableStore, Version
from burdenhouse.sources.tables import read_checked_table, read_tables, read_all_facts

log = logging.getLogger(__name__)


@scratch_scope()
def load_facts(
    records: DataFrame, countries: DataFrame, regions: DataFrame, store: TableStore
) -> DataFrame:
    """Publish a warehouse version, overwriting the facts with each cell's current record.

    Invalid records go to the reject table of the same version. Returns the facts as written.
    """
    validated = sift(resolve_dimensions(records, countries, regions))
    pair_masked = validated.withColumn(
        "pair", F.when(F.isnull("rejected"), F.col("pair"))
    )
    numbered = with_row_number(
        pair_masked, group=["pair"], order=["record_id"], name="fact_id"
    )
    current, rejected = split_current_and_rejected(numbered)
    facts = current.select("fact_id", "record_id", *CELL_KEY, *MEASURES, "issued_at")
    with store.publishing() as draft:
        dimensions = build_dimension_tables(countries, regions)
        replace_facts(draft, facts, {**dimensions, REJECTS_TABLE: rejected})
        written = read_all_facts(draft)
        require_no_violations({"repeated cell": find_duplicate_keys(written, CELL_KEY)})
    log_rejects(draft)
    return written


def log_rejects(version: Version) -> None:
    if count := version.read(REJECTS_TABLE).count():
        log.warning(
            "%d records rejected, see %s in %s", count, REJECTS_TABLE, version.store
        )


def summarize_load(
    resolved: DataFrame, failures_shown: int = 3, sample_size: int = 10
) -> DataFrame:
    """Summarize each pair: record counts, the first failed ids and the first records' years."""
    records = resolved.select(
        "pair", "record_id", "year", evaluate_once(valid=is_valid())
    )
    records = records.distinct()
    valid = F.col("valid")
    counts = records.groupBy("pair").agg(
        F.count("*").alias("records"),
        F.count_if(valid).alias("valid_records"),
        F.count_if(~valid).alias("failed_records"),
    )
    failed_ids = F.sort_array(F.collect_list(F.when(~valid, F.col("record_id"))))
    sorted_records = F.sort_array(F.collect_list(F.struct("record_id", "year")))
    years = F.transform(
        F.slice(sorted_records, 1, sample_size),
        lambda record: read_integer(record["year"]),
    )
    samples = (
        top_n_per_group(
            records, ["pair", "valid"], ["record_id"], max(failures_shown, sample_size)
        )
        .groupBy("pair")
        .agg(
            F.slice(failed_ids, 1, failures_shown).alias("first_failures"),
            F.sort_array(F.array_distinct(F.array_compact(years))).alias(
                "sample_years"
            ),
        )
    )
    return counts.join(samples, "pair")


@query
def fact_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the four fact tables from the feed, rejecting records that cannot be resolved."""
    records = read_checked_table(spark, data_dir, "burden_records")
    dimensions = read_tables(spark, data_dir, "dim_country", "dim_region")
    store = open_store(spark, output, "fact_load")
    return load_facts(records, *dimensions, store).drop("issued_at")


@query
def record_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write invalid records to a reject table, and return their rejection reasons."""
    rejected = rejected_records(read_resolved_feed(spark, data_dir))
    with open_store(spark, output, "record_rejects").publishing() as draft:
        return draft.replace(REJECTS_TABLE, rejected).select(
            "record_id", "batch_id", "reasons"
        )


@query
def load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's record counts, first three failures and years of its first ten records."""
    return summarize_load(read_resolved_feed(spark, data_dir))
