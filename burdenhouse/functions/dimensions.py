"""Predicates and lookups for the small dimensions, computed from a fact table's ID columns.

The predicates are simple range checks, so they are pushed down to the Parquet scan.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from burdenhouse.functions.literals import code_to_label
from burdenhouse.model import (
    AGE_GROUP_IDS,
    ALL_AGES,
    PAIR_NAMES,
    SEX_IDS,
    YEAR_IDS,
    YEARS,
)


def within(column: str, values: Collection[int]) -> Column:
    """Check whether the column falls within `values`, a contiguous range of integers."""
    return F.expr(f"{column} >= {min(values)} AND {column} <= {max(values)}")


def is_known_pair() -> Column:
    return F.col("pair").isin(*PAIR_NAMES)


def is_known_sex() -> Column:
    return within("sex_id", SEX_IDS.values())


def is_known_age_group() -> Column:
    return within("age_group_id", AGE_GROUP_IDS.values())


def is_known_year() -> Column:
    return within("year_id", YEAR_IDS.values())


def is_single_sex() -> Column:
    """Match male or female rows, excluding both-sex totals to avoid double counting."""
    return within("sex_id", (SEX_IDS["M"], SEX_IDS["F"]))


def is_single_age_group() -> Column:
    """Match the four individual age groups, excluding all-age totals."""
    return within("age_group_id", range(1, AGE_GROUP_IDS[ALL_AGES]))


def is_in_year(year: int) -> Column:
    return F.col("year_id") == YEAR_IDS.get(year)


def calendar_year() -> Column:
    return (F.col("year_id") + (YEARS.start - 1)).alias("year")


def sex_code() -> Column:
    return code_to_label("sex_id", SEX_IDS).alias("sex_code")


def age_group_code() -> Column:
    return code_to_label("age_group_id", AGE_GROUP_IDS).alias("age_group_code")
