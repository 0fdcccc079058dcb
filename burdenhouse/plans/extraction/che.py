"""CHE extraction: direct attribution from two types of CSV export, driven by the totals export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse import codebooks
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import code_to_label, lookup_code
from burdenhouse.functions.text import contains_ignore_case
from burdenhouse.model import ALL_AGES, RECORD_KEY, YEARS
from burdenhouse.operators.attribution import aggregate_with_totals, resolve_pair
from burdenhouse.operators.staging import evaluate_once
from burdenhouse.plans.extraction.cells import cell_key_when
from burdenhouse.sources.exports import TOTAL_KIND, with_typed_columns

_COLUMNS = (
    "location_name",
    "measure_name",
    "metric_name",
    "sex_name",
    "age_name",
    "cause_name",
    "rei_name",
    "year",
    "val",
)


def extract_death_counts(lines: DataFrame) -> DataFrame:
    """Filter export lines to male and female death counts and add conformed codes.

    `pair` and `age_group_code` are null where the line cannot be mapped.
    """
    is_total = F.col("export_kind") == TOTAL_KIND
    age_name = F.col("age_name")
    all_ages = F.when(
        contains_ignore_case(age_name, codebooks.CHE_ALL_AGES_TEXT), ALL_AGES
    )
    codes = evaluate_once(
        is_total=is_total,
        pair=resolve_pair(
            "cause_name",
            F.col("rei_name"),
            is_total,
            codebooks.CHE_CAUSES,
            codebooks.CHE_RISKS,
        ),
        sex_code=lookup_code("sex_name", codebooks.CHE_SEX_BY_NAME),
        age_group_code=F.coalesce(
            code_to_label(age_name, codebooks.CHE_AGE_NAMES), all_ages
        ),
    )
    return (
        with_typed_columns(lines, *_COLUMNS)
        .filter(F.col("measure_name") == codebooks.CHE_DEATHS_MEASURE)
        .filter(F.col("metric_name") == codebooks.CHE_NUMBER_METRIC)
        .filter(
            F.col("sex_name").isin(*codebooks.CHE_SEX_BY_NAME) & within("year", YEARS)
        )
        .select("*", codes)
    )


def is_mapped() -> Column:
    return F.isnotnull("pair") & F.isnotnull("age_group_code")


def cell() -> Column:
    key_cols = ("pair", "sex_code", "age_group_code", "year")
    return cell_key_when(is_mapped(), **{name: F.col(name) for name in key_cols})


def records(cells: DataFrame) -> DataFrame:
    estimates = cells.withColumns(
        {"is_total": F.col("source") == TOTAL_KIND, "deaths": F.col("value_sum")}
    )
    return aggregate_with_totals(estimates, RECORD_KEY)
