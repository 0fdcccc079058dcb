"""Migrate unconstrained tables into a warehouse that enforces all constraints."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import (
    is_known_age_group,
    is_known_pair,
    is_known_sex,
    is_known_year,
)
from burdenhouse.model import CELL_KEY
from burdenhouse.operators.constraints import (
    first_true_condition_name,
    dimension_member_checks,
    find_duplicate_keys,
    with_region_known,
)
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize, open_store, scratch_scope
from burdenhouse.plans.warehouse.star import build_dimension_tables, replace_facts
from burdenhouse.sinks.store import TableStore, Version
from burdenhouse.sources.tables import read_tables, read_all_facts

log = logging.getLogger(__name__)

_ID_COLUMNS = {
    "dim_country": "country_id",
    "dim_region": "region_id",
    "fact_burden": "fact_id",
}


@scratch_scope()
def migrate(
    countries: DataFrame, regions: DataFrame, facts: DataFrame, store: TableStore
) -> Version:
    """Publish the valid rows unchanged, replacing any existing warehouse.

    Invalid rows, and rows that reference them, are written in full to `quarantined_<table>` with
    the first failed check as `reason`. Duplicates on a code or cell key are quarantined too,
    except for the row with the lowest id.
    """
    countries = _validate_countries(countries)
    regions = _validate_regions(regions, _filter_valid(countries))
    facts = _validate_facts(facts, _filter_valid(countries), _filter_valid(regions))
    quarantine_tables = {
        f"quarantined_{table}": df.filter("reason IS NOT NULL")
        for table, df in zip(_ID_COLUMNS, (countries, regions, facts), strict=True)
    }
    dimensions = build_dimension_tables(
        _filter_valid(countries), _filter_valid(regions)
    )
    with store.publishing(keep_tables=False) as draft:
        replace_facts(draft, _filter_valid(facts), {**dimensions, **quarantine_tables})
    return draft


def read_migration_outcomes(warehouse: Version) -> DataFrame:
    """Return `source_table`, `row_id` and any quarantine `reason` for every migrated row."""
    outcomes = []
    for table, id_column in _ID_COLUMNS.items():
        published = (
            read_all_facts(warehouse)
            if table == "fact_burden"
            else warehouse.read(table)
        )
        select_exprs = (f"'{table}' AS source_table", f"{id_column} AS row_id")
        outcomes.append(
            warehouse.read(f"quarantined_{table}").selectExpr(*select_exprs, "reason")
        )
        outcomes.append(published.selectExpr(*select_exprs, "NULL"))
    return reduce(DataFrame.union, outcomes)


def _filter_valid(flagged: DataFrame) -> DataFrame:
    return flagged.filter("reason IS NULL").drop("reason")


def _with_country_known(df: DataFrame, countries: DataFrame) -> DataFrame:
    country_lookup = Lookup.of(
        countries.selectExpr("country_id", "true AS country_known"), "country_id"
    )
    return country_lookup.join_to(df, "left").fillna(False, "country_known")


def _validate_countries(countries: DataFrame) -> DataFrame:
    flagged = countries.withColumn(
        "reason", first_true_condition_name(dimension_member_checks("country"))
    )
    return _flag_duplicates(
        flagged, countries.columns, ["country_code"], "code_repeated"
    )


def _validate_regions(regions: DataFrame, countries: DataFrame) -> DataFrame:
    reason = first_true_condition_name(
        {**dimension_member_checks("region"), "country": ~F.col("country_known")}
    )
    flagged = _with_country_known(regions, countries).withColumn("reason", reason)
    return _flag_duplicates(flagged, regions.columns, ["region_code"], "code_repeated")


def _validate_facts(
    facts: DataFrame, countries: DataFrame, regions: DataFrame
) -> DataFrame:
    checks = {
        "pair": is_known_pair(),
        "country": F.col("country_known"),
        "region": F.col("region_known"),
        "sex": is_known_sex(),
        "age": is_known_age_group(),
        "year": is_known_year(),
    }
    reason = first_true_condition_name(
        {name: ~is_valid.eqNullSafe(True) for name, is_valid in checks.items()}
    )
    joined = with_region_known(_with_country_known(facts, countries), regions)
    return _flag_duplicates(
        joined.withColumn("reason", reason), facts.columns, CELL_KEY, "cell_repeated"
    )


def _flag_duplicates(
    flagged: DataFrame, columns: Sequence[str], key: Sequence[str], reason: str
) -> DataFrame:
    """Set `reason` on otherwise valid rows that share `key` with a valid row that has a lower id."""
    row_id = F.col(columns[0])
    duplicate_keys = materialize(
        find_duplicate_keys(
            _filter_valid(flagged), key, F.min(row_id).alias("first_id")
        )
    )
    final_reason = F.coalesce(
        "reason", F.when(row_id > F.col("first_id"), reason)
    ).alias("reason")
    return materialize(
        Lookup.of(duplicate_keys, *key)
        .join_to(flagged, "left")
        .select(*columns, final_reason)
    )


@query
def warehouse_migration(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Migrate dimensions and facts into a warehouse, quarantining rows that violate constraints."""
    store = open_store(spark, output, "warehouse")
    outcomes = read_migration_outcomes(
        migrate(*read_tables(spark, data_dir, *_ID_COLUMNS), store)
    )
    counts = outcomes.groupBy("source_table").agg(
        F.count_if(F.isnull("reason")), F.count("reason")
    )
    for table, published, quarantined in sorted(counts.collect()):
        log.info("%s: %d rows published, %d quarantined", table, published, quarantined)
    return outcomes
