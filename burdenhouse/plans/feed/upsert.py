"""Incremental upsert of the feed into a warehouse, avoiding a full reload.

Each merged fact stores the `issued_at` and `record_id` of its source record. Replayed records
and late-arriving older versions are therefore no-ops.

Feed records are joined to the facts with a shuffle join. They are never broadcast, because
over successive runs that would route the entire feed through the driver.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.errors import StoreError
from burdenhouse.functions.dimensions import is_known_pair
from burdenhouse.functions.literals import create_literal_df
from burdenhouse.functions.numbers import zero_if_null, sum_deaths
from burdenhouse.model import CELL_KEY, MEASURES, PAIR_NAMES, SMOKING, SUM_TYPE
from burdenhouse.operators.ordering import with_row_number
from burdenhouse.operators.skew import salted_join
from burdenhouse.operators.staging import (
    shuffle_cleanup,
    materialize,
    open_store,
    scratch_scope,
    concurrent_output_writers,
)
from burdenhouse.plans.feed.records import (
    REJECTS_TABLE,
    VERSION_ORDER,
    split_current_and_rejected,
    resolve_dimensions,
    sift,
)
from burdenhouse.plans.warehouse.star import (
    FILE_SORT_COLUMNS,
    append_facts,
    build_dimension_tables,
    replace_facts,
)
from burdenhouse.session import return_freed_memory
from burdenhouse.sinks.store import Draft, TableStore, Version
from burdenhouse.sources.tables import (
    OTHER_FACTS,
    read_checked_table,
    read_tables,
    read_all_facts,
)

RUNS_TABLE = "load_runs"
FIRST_RUN = "initial"

_UPDATE_COLUMNS = (*MEASURES, *VERSION_ORDER)
_COLUMNS = ("fact_id", *CELL_KEY, *_UPDATE_COLUMNS, "action")
_CHANGE_ACTIONS = ("inserted", "updated")
_RUN_METRIC_TYPES = {
    **dict.fromkeys(("facts", *_CHANGE_ACTIONS), "bigint"),
    **dict.fromkeys(MEASURES, SUM_TYPE),
}


def has_facts(warehouse: Version) -> bool:
    return SMOKING.fact_table in warehouse


def initialize_warehouse(
    facts: DataFrame, countries: DataFrame, regions: DataFrame, store: TableStore
) -> None:
    """Publish the four pairs' facts as the initial load, unless the store already has facts."""
    if not has_facts(store.current()):
        initial_facts = (
            _with_version_columns(facts)
            .withColumn("action", F.lit("inserted"))
            .select(*_COLUMNS)
        )
        with store.publishing() as draft:
            replace_facts(
                draft, initial_facts, build_dimension_tables(countries, regions)
            )
            _log_run(draft, FIRST_RUN, _collect_run_metrics(read_all_facts(draft)))


def upsert_records(records: DataFrame, store: TableStore, run_name: str) -> Version:
    """Upsert records into the warehouse and publish all its tables as one new version.

    Run metrics are appended to `load_runs`, unless a run with that name is already logged.
    """
    with store.publishing() as draft:
        metrics = _merge_facts(draft, read_all_facts(draft), records)
        _log_run(draft, run_name, metrics)
    return draft


@scratch_scope()
def _merge_facts(draft: Draft, facts: DataFrame, records: DataFrame) -> list[Row]:
    """Write the merged facts, tagged with this merge's `action`, and append new rejects.

    Existing facts are written first. The same join identifies the matched records, and the
    unmatched ones are then inserted. Returns the run metrics of both writes.
    """
    if "region_id" not in facts.columns:
        raise StoreError(
            f"{draft.store} holds national facts, but the feed is by region"
        )
    resolved = resolve_dimensions(
        records, draft.read("dim_country"), draft.read("dim_region")
    )
    current_records, rejected = split_current_and_rejected(materialize(sift(resolved)))
    revisions = current_records.select(
        *CELL_KEY, F.struct(*_UPDATE_COLUMNS).alias("revision")
    ).hint("shuffle_hash")
    joined = salted_join(_with_version_columns(facts), revisions, CELL_KEY, "left")
    # When the facts come from a warehouse, this filter prunes all four fact table scans.
    unknown_pair_facts = facts.filter(~is_known_pair() | F.isnull("pair"))
    max_unknown_pair_id, has_other_facts = unknown_pair_facts.agg(
        F.max("fact_id"), F.bool_or(~is_known_pair())
    ).first()
    updated_facts = _apply_updates(joined)
    extra_tables = (
        {OTHER_FACTS: updated_facts.filter(~is_known_pair()).drop("offered_id")}
        if has_other_facts
        else {}
    )
    with shuffle_cleanup(draft.store.spark), concurrent_output_writers(
        draft.store.spark
    ):
        matched_dfs = replace_facts(
            draft, updated_facts, extra_tables, mark="offered_id", in_file_order=True
        )
    existing_metrics = _collect_run_metrics(read_all_facts(draft))
    max_ids = [max_unknown_pair_id, *(row.highest_id for row in existing_metrics)]
    max_fact_id = max(
        (fact_id for fact_id in max_ids if fact_id is not None), default=0
    )
    inserted_facts = append_facts(
        draft,
        _build_inserts(
            current_records, reduce(DataFrame.union, matched_dfs), max_fact_id
        ),
    )
    if REJECTS_TABLE in draft:
        existing_rejects = draft.read(REJECTS_TABLE).hint("shuffle_hash")
        rejected = rejected.join(existing_rejects, "record_id", "left_anti")
    draft.append(REJECTS_TABLE, rejected)
    return existing_metrics + _collect_run_metrics(inserted_facts)


def _with_version_columns(facts: DataFrame) -> DataFrame:
    """Add missing version columns as nulls, which compare as older than any other version."""
    column_types = {"issued_at": "timestamp_ntz", "record_id": "bigint"}
    missing_columns = [name for name in column_types if name not in facts.columns]
    return facts.withColumns(
        {name: F.lit(None).cast(column_types[name]) for name in missing_columns}
    )


def _apply_updates(joined: DataFrame) -> DataFrame:
    """Apply newer revisions to the facts. `offered_id` is the matched record's id, newer or not."""

    def revision_struct(names: tuple[str, ...]) -> Column:
        return F.struct(*(f"revision.{name}" for name in names))

    is_newer = F.isnotnull("revision") & (
        revision_struct(VERSION_ORDER) > F.struct(*VERSION_ORDER)
    )
    measures_changed = revision_struct(MEASURES) != F.struct(*MEASURES)
    latest_values = F.when(is_newer, F.col("revision")).otherwise(
        F.struct(*_UPDATE_COLUMNS)
    )
    matched_record_id = F.col("revision.record_id").alias("offered_id")
    # The pre-write sort buffers every fact, so derive the action string only after sorting.
    return (
        joined.withColumns(
            {"held": latest_values, "is_updated": is_newer & measures_changed}
        )
        .select("fact_id", *CELL_KEY, "held.*", "is_updated", matched_record_id)
        .sortWithinPartitions(*FILE_SORT_COLUMNS)
        .withColumn(
            "action", F.when(F.col("is_updated"), "updated").otherwise("unchanged")
        )
        .drop("is_updated")
    )


def _build_inserts(
    current_records: DataFrame, matched: DataFrame, max_fact_id: int
) -> DataFrame:
    matched_ids = matched.selectExpr("offered_id AS record_id").distinct()
    unmatched = current_records.join(
        matched_ids.hint("shuffle_hash"), "record_id", "left_anti"
    )
    return (
        with_row_number(unmatched, group=[], order=["record_id"], name="number")
        .withColumns(
            {"fact_id": F.col("number") + max_fact_id, "action": F.lit("inserted")}
        )
        .select(*_COLUMNS)
    )


def _collect_run_metrics(facts: DataFrame) -> list[Row]:
    """Collect the run metrics and maximum fact id for each of the four pairs in one scan."""
    aggregations = {
        "facts": F.count("*"),
        **{action: F.count_if(F.col("action") == action) for action in _CHANGE_ACTIONS},
        **{name: zero_if_null(sum_deaths(name)) for name in MEASURES},
        "highest_id": F.max("fact_id"),
    }
    by_pair = facts.filter(is_known_pair()).groupBy("pair")
    return by_pair.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    ).collect()


def _log_run(draft: Draft, run_name: str, metrics: list[Row]) -> None:
    log_rows = [
        (
            run_name,
            pair,
            *(
                sum(row[name] for row in metrics if row.pair == pair)
                for name in _RUN_METRIC_TYPES
            ),
        )
        for pair in PAIR_NAMES
    ]
    run_log = create_literal_df(
        draft.store.spark, log_rows, run="string", pair="string", **_RUN_METRIC_TYPES
    )
    if RUNS_TABLE in draft:
        run_log = run_log.join(draft.read(RUNS_TABLE), "run", "left_anti")
    draft.append(RUNS_TABLE, run_log)


@query
def fact_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert revised and new records into the existing facts as a new warehouse version.

    Existing facts are read from the warehouse at `output`, or from `fact_burden` if it has none.
    """
    records = read_checked_table(spark, data_dir, "burden_records")
    facts, *dimensions = read_tables(
        spark, data_dir, "fact_burden", "dim_country", "dim_region"
    )
    with open_store(spark, output, "fact_upsert").publishing() as draft:
        draft.replace_all(build_dimension_tables(*dimensions))
        _merge_facts(
            draft, read_all_facts(draft) if has_facts(draft) else facts, records
        )
    return read_all_facts(draft).select("fact_id", *CELL_KEY, *MEASURES, "action")


@query
def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Initialize a warehouse, upsert the feed in monthly batches, and return the run log."""
    records = read_checked_table(spark, data_dir, "burden_records")
    store = open_store(spark, output, "warehouse")
    tables = read_tables(spark, data_dir, "fact_burden", "dim_country", "dim_region")
    initialize_warehouse(*tables, store)
    with scratch_scope():
        # Parquet has no filter pushdown for timestamp_ntz, so split by month to avoid full scans.
        records_with_month = records.withColumn(
            "month", F.trunc("received_at", "month")
        )
        with concurrent_output_writers(spark):
            by_month = materialize(records_with_month, split_by="month")
        for (month,) in sorted(by_month.select("month").distinct().collect()):
            batch = by_month.filter(F.col("month") == month).drop("month")
            upsert_records(batch, store, month.isoformat()[:7])
            return_freed_memory(spark)
    return store.current().read(RUNS_TABLE)
