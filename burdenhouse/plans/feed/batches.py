"""Commit each batch of the feed atomically."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.numbers import zero_if_null, sum_where
from burdenhouse.model import CELL_KEY, MEASURES
from burdenhouse.operators.constraints import any_true
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import (
    evaluate_once,
    materialize,
    open_store,
    release_scratch_tables,
)
from burdenhouse.plans.feed.records import failed_lookups, read_resolved_feed
from burdenhouse.plans.warehouse.resolution import overflows, rounded_measures
from burdenhouse.sinks.store import Draft, TableStore

log = logging.getLogger(__name__)

RECORDS_TABLE = "committed_records"
LEDGER_TABLE = "committed_batches"

_LEDGER_COLUMNS = ["batch_id", "inserted", "digest"]


def commit_batches(resolved: DataFrame, store: TableStore) -> DataFrame:
    """Append the resolved records of every valid batch, and return the status of each batch.

    A duplicate cell key or a measure overflow rolls its batch back; records with an unknown
    code are only skipped. The ledger of committed batches is published together with their
    records, so reruns are idempotent. It stores a digest of each batch's record ids: a batch
    that has grown since its commit is revalidated, and its rows are replaced or removed.
    """
    flags = evaluate_once(
        is_resolved=~any_true(failed_lookups()), is_overflow=overflows()
    )
    columns = ("record_id", "batch_id", "issued_at", *CELL_KEY, *MEASURES)
    records = materialize(resolved.select(*columns, flags).distinct())
    batch_results = materialize(_validate_batches(records))
    new_batches = batch_results.filter("status = 'committed'").select(*_LEDGER_COLUMNS)
    with store.publishing() as draft:
        if LEDGER_TABLE in draft:
            _remove_changed_batches(draft, batch_results)
            new_batches = new_batches.join(
                draft.read(LEDGER_TABLE), "batch_id", "left_anti"
            )
        batch_lookup = Lookup.of(draft.append(LEDGER_TABLE, new_batches), "batch_id")
        accepted = batch_lookup.join_to(
            records.filter("is_resolved").select(*columns), "left_semi"
        )
        draft.append(RECORDS_TABLE, accepted.withColumns(rounded_measures()))
    release_scratch_tables(records)
    return batch_results.drop("digest")


def _remove_changed_batches(draft: Draft, batch_results: DataFrame) -> None:
    """Delete committed batches that were redelivered with a different insert count or digest."""
    ledger = draft.read(LEDGER_TABLE)
    redelivered = ledger.join(batch_results, "batch_id", "left_semi")
    changed = Lookup.of(
        redelivered.join(batch_results, _LEDGER_COLUMNS, "left_anti"), "batch_id"
    )
    if changed.size:
        log.warning(
            "%d committed batches have changed and are judged anew", changed.size
        )
        tables = (LEDGER_TABLE, RECORDS_TABLE)
        draft.replace_all(
            {name: changed.join_to(draft.read(name), "left_anti") for name in tables}
        )


def _validate_batches(records: DataFrame) -> DataFrame:
    is_resolved = F.col("is_resolved")
    cell_stats = records.groupBy("batch_id", "is_resolved", *CELL_KEY).agg(
        F.count("*").alias("in_cell"),
        F.count_if("is_overflow").alias("too_large"),
        F.bit_xor(F.when(is_resolved, F.xxhash64("record_id")).otherwise(0)).alias(
            "digest"
        ),
    )
    is_valid_batch = F.col("overflows") + F.col("repeated_cells") == 0
    insert_count = F.col("records") - F.col("unresolved")
    return (
        cell_stats.groupBy("batch_id")
        .agg(
            F.sum("in_cell").alias("records"),
            zero_if_null(sum_where(~is_resolved, "in_cell")).alias("unresolved"),
            zero_if_null(sum_where(is_resolved, "too_large")).alias("overflows"),
            F.count_if(is_resolved & (F.col("in_cell") > 1)).alias("repeated_cells"),
            F.bit_xor("digest").alias("digest"),
        )
        .withColumn(
            "status", F.when(is_valid_batch, "committed").otherwise("rolled_back")
        )
        .withColumn("inserted", F.when(is_valid_batch, insert_count).otherwise(0))
    )


@query
def batch_commit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Commit each delivery of the feed whole, or roll it back on a repeated cell or overflow."""
    store = open_store(spark, output, "batch_commit")
    return commit_batches(read_resolved_feed(spark, data_dir), store)
