"""Database-style integrity constraints, implemented as queries that return the violations."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.errors import ConstraintViolationError
from burdenhouse.functions.dimensions import (
    is_known_age_group,
    is_known_sex,
    is_known_year,
)
from burdenhouse.model import CODE_LENGTHS, NAME_LENGTH
from burdenhouse.operators.skew import Lookup

_MAX_EXAMPLES = 3


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names of all true conditions, in the order given."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def any_true(conditions: Mapping[str, Column]) -> Column:
    return reduce(operator.or_, conditions.values())


def first_true_condition_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )


def dimension_member_checks(dimension: str) -> dict[str, Column]:
    """Return null and length violation conditions for a country's or region's code and name."""
    code_col = f"{dimension}_code"
    name_col = f"{dimension}_name"
    return {
        "code_null": F.isnull(code_col),
        "name_null": F.isnull(name_col),
        "code_too_long": F.length(code_col) > CODE_LENGTHS[dimension],
        "name_too_long": F.length(name_col) > NAME_LENGTH,
    }


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count (`holders`) and any extra aggregates.

    As with a SQL unique constraint, keys that contain a null are never duplicates.
    """
    return (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias("holders"), *extra_aggs)
        .filter("holders > 1")
    )


def with_region_known(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add a `region_known` flag that is true when `region_id` exists in the region dimension."""
    region_lookup = Lookup.of(
        regions.selectExpr("region_id", "true AS region_known"), "region_id"
    )
    return region_lookup.join_to(df, "left").fillna(False, "region_known")


def find_foreign_key_violations(
    facts: DataFrame, countries: DataFrame, regions: DataFrame | None = None
) -> DataFrame:
    """Return one row per fact and null or unknown key, with `column_name`, `problem` and `bad_id`."""
    country_ids = countries.selectExpr("country_id", "true AS country_known")
    joined = facts.join(country_ids, "country_id", "left")
    key_checks = {
        "country_id": F.col("country_known"),
        "sex_id": is_known_sex(),
        "age_group_id": is_known_age_group(),
        "year_id": is_known_year(),
    }
    if regions is not None:
        joined = with_region_known(joined, regions)
        key_checks["region_id"] = F.col("region_known")
    violations = {
        column: ~is_known.eqNullSafe(True) for column, is_known in key_checks.items()
    }
    bad_id = F.coalesce(
        *[F.when(F.col("column_name") == name, F.col(name)) for name in violations]
    )
    return (
        joined.filter(any_true(violations))
        .select(
            *facts.columns,
            F.explode(true_condition_names(violations)).alias("column_name"),
        )
        .withColumn("bad_id", bad_id.cast("bigint"))
        .withColumn("problem", F.when(F.isnull("bad_id"), "null").otherwise("unknown"))
    )


def require_no_violations(violations: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintViolationError` with a few example rows if any DataFrame is non-empty."""
    message_dfs = [
        df.select(
            F.concat(F.lit(f"{rule}: "), F.to_json(F.struct("*"))).alias("example")
        )
        for rule, df in violations.items()
    ]
    examples = (
        reduce(DataFrame.union, message_dfs).orderBy("example").take(_MAX_EXAMPLES)
    )
    if examples:
        raise ConstraintViolationError("; ".join(row.example for row in examples))
