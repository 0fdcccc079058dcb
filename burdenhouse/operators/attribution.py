"""Compute total and attributable deaths at any grain.

Each method takes its two inputs unioned into one DataFrame and runs a single aggregation with
map-side combine. The inputs are never joined, so duplicate rows cannot cause join fan-out.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.functions.literals import code_to_label, lookup_code
from burdenhouse.functions.numbers import zero_if_null, sum_where
from burdenhouse.model import PAIR_NAMES

RATE_BASE = 100_000


def resolve_pair(
    cause: Column | str,
    risk: Column,
    is_total: Column,
    causes: Mapping[str, Sequence],
    risks: Mapping[str, object],
) -> Column:
    """Return an estimate's pair, or null. Totals match on cause, other rows on cause and risk."""
    expected_risk = code_to_label(
        cause, {risks[pair]: codes for pair, codes in causes.items()}
    )
    return F.when(is_total | (risk == expected_risk), code_to_label(cause, causes))


def aggregate_with_attributable(
    estimates: DataFrame, grain: Sequence[str], causes: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Aggregate to `grain`, keeping only groups that have an attributable estimate.

    A cause's total is included only if the same cause has an attributable estimate.
    `estimates` must have `cause_id`, `is_total` and `deaths`; `grain` must include `pair`.
    """
    index_by_cause = {
        cause: index for ids in causes.values() for index, cause in enumerate(ids)
    }
    is_total = F.col("is_total")
    matched_totals = []
    for index in sorted(set(index_by_cause.values())):
        is_cause = F.col("_place") == index
        total = F.when(
            F.bool_or(is_cause & ~is_total), sum_where(is_cause & is_total, "deaths")
        )
        matched_totals.append(zero_if_null(total))
    return (
        estimates.withColumn("_place", lookup_code("cause_id", index_by_cause))
        .groupBy(*grain)
        .agg(
            sum(matched_totals).alias("total_deaths"),
            sum_where(~is_total, zero_if_null("deaths")).alias("attributable_deaths"),
        )
        .filter("attributable_deaths IS NOT NULL")
    )


def aggregate_with_totals(estimates: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate to `grain`, keeping only groups with a total. Attributable deaths default to 0.

    `estimates` must have `is_total` and `deaths`, and may be a streaming DataFrame.
    """
    is_total = F.col("is_total")
    return (
        estimates.groupBy(*grain)
        .agg(
            sum_where(is_total, zero_if_null("deaths")).alias("total_deaths"),
            zero_if_null(sum_where(~is_total, "deaths")).alias("attributable_deaths"),
        )
        .filter("total_deaths IS NOT NULL")
    )


def compute_deaths_from_rates(
    observations: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Return `rate`, `population` and `total_deaths` for each group and pair that has a rate.

    `observations` must have `pair`, `value` and `source_order`. Rows with a pair are rates per
    100,000, and the last in source order is used. Rows with a null pair are populations and are
    summed. Groups without a positive population are kept with zero deaths.
    """
    pair = F.col("pair")
    source_order = F.col("source_order")
    rates = [
        F.max_by(zero_if_null("value"), F.when(pair == name, source_order)).alias(name)
        for name in PAIR_NAMES
    ]
    population = F.col("population")
    deaths = F.when(population > 0, F.col("rate") / RATE_BASE * population).otherwise(
        0.0
    )
    return (
        observations.groupBy(*grain)
        .agg(
            zero_if_null(sum_where(pair.isNull(), "value")).alias("population"), *rates
        )
        .unpivot([*grain, "population"], list(PAIR_NAMES), "pair", "rate")
        .filter("rate IS NOT NULL")
        .withColumn("total_deaths", deaths)
    )


def apply_attributable_fraction(fractions: Mapping[str, float]) -> Column:
    """Multiply `total_deaths` by the fixed attributable fraction for the row's pair."""
    return F.col("total_deaths") * lookup_code("pair", fractions)
