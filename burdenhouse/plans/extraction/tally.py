"""Compute every aggregate the national records need in a single pass over the raw files.

The result has one row per country, source (a dump table or an export kind) and cell, so its
size is bounded by the code lists rather than the data volume. Excluded rows are grouped under
a null cell. All aggregates are associative and commutative, so they can be merged map-side
before the only shuffle, and across streaming micro-batches.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.functions.text import read_code
from burdenhouse.operators.constraints import any_true
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.plans.extraction import che, deu, swe, usa
from burdenhouse.plans.extraction.readability import (
    is_unparseable,
    unparseable_field_checks,
)
from burdenhouse.sources.dump_layouts import DEU_RATES, SWE_YEARS, with_named_fields

# Per-country rules, in load order: `cell` keys a source row, `records` builds records from cells.
COUNTRY_RULES = {"USA": usa, "DEU": deu, "SWE": swe, "CHE": che}

_CODE_COLUMNS = (
    "measure_id",
    "metric_id",
    "sex_id",
    "age_id",
    "cause_id",
    "risk_id",
    "disease_id",
    "gender_id",
)
_LAST_ROW_WINS_TABLES = [layout.table_name for layout in (*DEU_RATES, SWE_YEARS)]

# Encode the row position as one number: ordering by the struct would force a sort aggregation.
_SOURCE_ORDER = f"CAST(place.major AS decimal(19,0)) * {10**19} + place.minor"


def aggregate_dumps(
    rows: DataFrame, countries: Collection[str], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the given countries' dump rows, with `by` as extra grouping columns."""
    named_rows = with_named_fields(rows, countries)
    parsed_rows = named_rows.withColumns(
        {
            "is_set_aside": is_unparseable(),
            "stops_strict": any_true(unparseable_field_checks(named_rows)),
            **{
                name: read_code(F.col(name))
                for name in _CODE_COLUMNS
                if name in named_rows.columns
            },
        }
    )
    cell_keys = [
        F.when(F.col("country_code") == code, COUNTRY_RULES[code].cell())
        for code in countries
    ]
    return _aggregate_rows(
        parsed_rows,
        by,
        source=F.col("table_name"),
        cell=F.when(~F.col("is_short"), F.coalesce(*cell_keys)),
        value=F.nvl2("measure_text", "measure", "year"),
        place=F.when(
            F.col("table_name").isin(_LAST_ROW_WINS_TABLES), F.expr(_SOURCE_ORDER)
        ),
    )


def aggregate_exports(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the CHE export lines that contain death counts."""
    constants = (
        "'CHE' AS country_code",
        "false AS is_set_aside",
        "false AS stops_strict",
    )
    return _aggregate_rows(
        che.extract_death_counts(lines).selectExpr("*", *constants),
        by,
        source=F.col("export_kind"),
        cell=che.cell(),
        value=F.col("val"),
        place=F.lit(None).cast("decimal(38,0)"),
    )


def _aggregate_rows(
    rows: DataFrame,
    by: Sequence[str],
    source: Column,
    cell: Column,
    value: Column,
    place: Column,
) -> DataFrame:
    """Convert each row to a single-row partial aggregate, then merge them."""
    partial_aggregates = rows.select(
        *by,
        "country_code",
        source.alias("source"),
        evaluate_once(cell=cell),
        F.lit(1).alias("row_count"),
        F.expr("if(is_set_aside, 1, 0) AS set_aside"),
        F.expr("if(stops_strict, 1, 0) AS stops_strict"),
        value.alias("value_sum"),
        value.alias("last_value"),
        place.alias("source_order"),
    )
    return merge_aggregates(partial_aggregates, by)


def merge_aggregates(
    partial_aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Merge partial aggregates, grouping on the `by` columns, country, source and cell."""
    return partial_aggregates.groupBy(*by, "country_code", "source", "cell").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("set_aside").alias("set_aside"),
        F.sum("stops_strict").alias("stops_strict"),
        F.sum("value_sum").alias("value_sum"),
        F.max_by("last_value", "source_order").alias("last_value"),
        F.max("source_order").alias("source_order"),
    )


def build_conformed_records(
    aggregates: DataFrame, countries: Collection[str]
) -> DataFrame:
    """Build the given countries' conformed records, with `source_year_id` if SWE is included."""
    cells = aggregates.filter("cell IS NOT NULL").select("*", "cell.*")
    country_dfs = [
        COUNTRY_RULES[code].records(cells.filter(F.col("country_code") == code))
        for code in countries
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        country_dfs,
    )
