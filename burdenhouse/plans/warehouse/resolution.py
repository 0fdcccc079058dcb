"""Resolve the codes of conformed records to dimension ids and prepare the fact measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.functions.literals import lookup_code
from burdenhouse.functions.numbers import to_measure
from burdenhouse.model import AGE_GROUP_IDS, MEASURES, SEX_IDS, YEAR_IDS
from burdenhouse.operators.staging import evaluate_once


def with_dimension_ids(
    records: DataFrame, countries: DataFrame, year: Column
) -> DataFrame:
    """Add `country_id`, `sex_id`, `age_group_id` and `year_id`; null for an unknown code."""
    dimension_ids = evaluate_once(
        sex_id=lookup_code("sex_code", SEX_IDS),
        age_group_id=lookup_code("age_group_code", AGE_GROUP_IDS),
        year_id=lookup_code(year, YEAR_IDS),
    )
    country_ids = countries.select("country_code", "country_id")
    return records.select("*", dimension_ids).join(country_ids, "country_code", "left")


def rounded_measures() -> dict[str, Column]:
    """Return both measures rounded to the two decimal places stored in the fact tables."""
    return {name: to_measure(F.col(name)) for name in MEASURES}


def overflows() -> Column:
    """Return whether either non-null measure overflows its storage type.

    Only very large values can overflow, so the conversion is skipped for the rest.
    """
    total_overflows, attributable_overflows = (
        F.when(F.abs(name) >= 1e12, to_measure(F.col(name)).isNull()).otherwise(False)
        for name in MEASURES
    )
    return total_overflows | attributable_overflows
