"""Checks for unparseable dump rows and for the fields that a strict load requires."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.codebooks import (
    SINGLE_SEX_BY_ID,
    USA_DEATHS_MEASURE,
    USA_NUMBER_METRIC,
)
from burdenhouse.functions.text import sex_from_text
from burdenhouse.model import BOTH_SEXES


def is_unparseable() -> Column:
    """Return whether a row has enough fields but an unparseable measure or year."""
    bad_measure = F.isnotnull("measure_text") & F.isnull("measure")
    return ~F.col("is_short") & (
        bad_measure | (F.isnotnull("year_text") & F.isnull("year"))
    )


def unparseable_field_checks(rows: DataFrame) -> dict[str, Column]:
    """Return conditions that flag a required but unparseable `measure` or `year`.

    Expects rows with named fields. A field is not required if the row is filtered out by its
    codes before that field is parsed.
    """

    def col_or_null(name: str) -> Column:
        return F.col(name) if name in rows.columns else F.lit(None).cast("string")

    needs_measure = (F.col("country_code") != "SWE") | col_or_null("gender_id").isin(
        *map(str, SINGLE_SEX_BY_ID)
    )
    is_usa_death_count = (col_or_null("measure_id") == str(USA_DEATHS_MEASURE)) & (
        col_or_null("metric_id") == str(USA_NUMBER_METRIC)
    )
    needs_year = is_usa_death_count | (sex_from_text(col_or_null("sex")) != BOTH_SEXES)
    has_enough_fields = ~F.col("is_short")
    return {
        "measure": has_enough_fields & F.isnull("measure") & needs_measure,
        "year": has_enough_fields & F.isnull("year") & needs_year,
    }
