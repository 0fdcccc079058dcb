"""Main ETL job: load the raw files of four countries and publish the warehouse."""

import logging
import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.errors import ConstraintViolationError, RejectedLoadWarning
from burdenhouse.functions.dimensions import (
    is_known_age_group,
    is_known_pair,
    is_known_sex,
    is_known_year,
)
from burdenhouse.functions.literals import constant
from burdenhouse.model import NATIONAL_CELL_KEY, PAIRS, RECORD_COLUMNS
from burdenhouse.operators.constraints import (
    any_true,
    find_foreign_key_violations,
    true_condition_names,
    find_duplicate_keys,
    require_no_violations,
)
from burdenhouse.operators.staging import materialize, open_store, scratch_scope
from burdenhouse.plans.extraction.records import ALL_COUNTRIES, extract_records
from burdenhouse.plans.reports.countries import (
    row_counts,
    pivot_totals_by_pair,
    build_wide_report,
)
from burdenhouse.plans.warehouse import star
from burdenhouse.plans.warehouse.resolution import (
    overflows,
    rounded_measures,
    with_dimension_ids,
)
from burdenhouse.sinks.store import TableStore, Version
from burdenhouse.sources.raw_files import PackedFiles, RawFiles
from burdenhouse.sources.tables import read_all_facts

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTS = 3


@dataclass(frozen=True)
class Warehouse:
    """A warehouse's unioned fact tables and country dimension, with reports derived from them."""

    facts: DataFrame
    countries: DataFrame

    @classmethod
    def of(cls, version: Version) -> "Warehouse":
        return cls(read_all_facts(version), version.read("dim_country"))

    @property
    def report(self) -> DataFrame:
        return build_wide_report(self.facts, self.countries).drop("country_code")

    @property
    def row_counts(self) -> DataFrame:
        return row_counts(self.facts)

    @property
    def verification(self) -> DataFrame:
        return pivot_totals_by_pair(self.facts, self.countries)


@scratch_scope()
def load_warehouse(
    files: RawFiles, store: TableStore, strict: bool = False
) -> Warehouse:
    """Run a full refresh of the facts from the raw files, creating the warehouse if needed.

    Safe to rerun at any time: readers see no changes until all tables are written.
    Raises `MissingSource`, `MalformedRowsError` (if `strict`) or `ConstraintViolationError`.
    """
    return publish_records(extract_records(files, strict=strict), store)


@scratch_scope()
def publish_records(records: DataFrame, store: TableStore) -> Warehouse:
    """Atomically replace all four fact tables with the given national records.

    Records with an unknown code are rejected and logged. A duplicate cell key or a measure
    overflow raises `ConstraintViolationError` and leaves the existing facts unchanged.
    """
    with store.publishing() as draft:
        is_initial_load = "dim_country" not in draft
        countries = (
            star.build_country_dimension(store.spark)
            if is_initial_load
            else draft.read("dim_country")
        )
        dimensions = star.build_dimension_tables(countries) if is_initial_load else {}
        resolved = materialize(
            with_dimension_ids(
                records.select(*RECORD_COLUMNS), countries, F.col("year")
            )
        ).coalesce(1)
        accepted = resolved.filter(~any_true(_unknown_code_checks()))
        stats = _collect_load_stats(resolved)
        if stats.rejected:
            _log_rejects(resolved, stats.rejected)
        if stats.offending:
            require_no_violations(
                {
                    "repeated cell": find_duplicate_keys(accepted, NATIONAL_CELL_KEY),
                    "measure does not fit": accepted.filter(overflows()),
                    "null or unknown id": find_foreign_key_violations(
                        accepted, countries
                    ),
                }
            )
        star.replace_facts(draft, _assign_fact_ids(accepted), dimensions)
    inserted_counts = {pair.fact_table: stats[pair.name] for pair in PAIRS}
    for table, count in {
        **inserted_counts,
        "TOTAL": sum(inserted_counts.values()),
    }.items():
        log.info("inserted %d rows: %s", count, table)
    return Warehouse.of(draft)


def _unknown_code_checks() -> dict[str, Column]:
    null_id_checks = {name: F.isnull(name) for name in NATIONAL_CELL_KEY[1:]}
    return {"pair": ~is_known_pair().eqNullSafe(True), **null_id_checks}


def _collect_load_stats(resolved: DataFrame) -> Row:
    """Count `rejected` records, invalid (`offending`) cells and cells per pair in one pass."""
    is_rejected = any_true(_unknown_code_checks())
    is_valid = (
        F.expr("records = 1 AND fits")
        & is_known_sex()
        & is_known_age_group()
        & is_known_year()
    )
    cell_stats = resolved.groupBy(*NATIONAL_CELL_KEY).agg(
        F.count("*").alias("records"), F.bool_and(~overflows()).alias("fits")
    )
    return cell_stats.agg(
        F.sum(F.when(is_rejected, F.col("records"))).alias("rejected"),
        F.count_if(~is_rejected & ~is_valid).alias("offending"),
        *[
            F.count_if(~is_rejected & (F.col("pair") == p.name)).alias(p.name)
            for p in PAIRS
        ],
    ).first()


def _log_rejects(resolved: DataFrame, count: int) -> None:
    checks = _unknown_code_checks()
    rejected = resolved.filter(any_true(checks))
    reject_details = rejected.select(
        *RECORD_COLUMNS, true_condition_names(checks).alias("unresolved")
    )
    sample_rows = reject_details.orderBy(*RECORD_COLUMNS).take(_MAX_LOGGED_REJECTS)
    log.warning(
        "%d records rejected, first: %s", count, [row.asDict() for row in sample_rows]
    )


def _assign_fact_ids(accepted: DataFrame) -> DataFrame:
    """Assign a sequential `fact_id` within each fact table and round the measures.

    Cell keys are unique, so dimension cardinality bounds table size and a plain window suffices.
    """
    load_order = F.array_position(constant(ALL_COUNTRIES), F.col("country_code"))
    pair_window = Window.partitionBy("pair").orderBy(load_order, *NATIONAL_CELL_KEY)
    return accepted.withColumns(
        {
            "fact_id": F.row_number().over(pair_window).cast("bigint"),
            **rounded_measures(),
        }
    ).select("pair", *star.FACT_COLUMNS)


def load_or_warn(
    spark: SparkSession, data_dir: str, output: str | None, strict: bool
) -> Warehouse:
    """Load from packed files. If the load is rejected, warn and return a warehouse with no facts."""
    try:
        store = open_store(spark, output, "warehouse")
        return load_warehouse(PackedFiles(spark, data_dir), store, strict)
    except ConstraintViolationError as violation:
        warning = RejectedLoadWarning(f"nothing was published: {violation}")
        log.error("%s", warning)
        # Unlike `warn`, this does not deduplicate warnings, so every rejected load is reported.
        warnings.warn_explicit(warning, RejectedLoadWarning, __file__, 0, __name__)
        return Warehouse(
            star.create_empty_facts(spark), star.build_country_dimension(spark)
        )


@query
def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Extract all four countries and publish the four fact tables atomically.

    Returns the written facts. On a constraint violation, emits a `RejectedLoadWarning` and
    returns no rows.
    """
    facts = load_or_warn(spark, data_dir, output, strict).facts
    return facts.withColumn("country_id", F.col("country_id").cast("int")).select(
        F.concat(F.lit("fact_"), "pair").alias("fact_table"), *star.FACT_COLUMNS
    )


@query
def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Reload the warehouse from the raw files, log its row counts and return the wide report.

    A load that violates a constraint is rejected: the existing facts are kept, the report is
    empty, and a `RejectedLoadWarning` is emitted. `load_warehouse` raises instead.
    """
    return load_or_warn(spark, data_dir, output, strict).report
