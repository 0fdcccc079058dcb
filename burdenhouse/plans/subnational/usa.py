"""USA estimates by location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import USA_CAUSES, USA_RISKS
from burdenhouse.functions.dimensions import is_single_sex
from burdenhouse.functions.numbers import zero_if_null, sum_where
from burdenhouse.operators.attribution import aggregate_with_attributable
from burdenhouse.operators.ordering import top_n_per_group
from burdenhouse.plans.extraction.usa import conformed_codes, is_death_count
from burdenhouse.sources.tables import read_table, read_tables

TOTALS_TABLE = "usa_fact_disease"
ATTRIBUTABLE_TABLE = "usa_fact_disease_risk"

# Totals and attributable estimates are matched on SLICE_KEY and reported at the SCOPE_KEY grain.
SCOPE_KEY = ("location_id", "cause_id", "year")
SLICE_KEY = (*SCOPE_KEY, "sex_id", "age_id")


def union_estimates(totals: DataFrame, attributable: DataFrame) -> DataFrame:
    """Union the two batch or streaming inputs, with `is_total` marking each row's source."""
    return totals.withColumn("is_total", F.lit(True)).unionByName(
        attributable.withColumn("is_total", F.lit(False)), allowMissingColumns=True
    )


def read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_estimates(
        *read_tables(spark, data_dir, TOTALS_TABLE, ATTRIBUTABLE_TABLE)
    )


def filter_located_death_counts(estimates: DataFrame) -> DataFrame:
    return estimates.filter(is_death_count() & F.isnotnull("location_id"))


def filter_slice_estimates(estimates: DataFrame) -> DataFrame:
    """Filter to death counts with a valid slice key that are totals or have a `risk_id`."""
    has_required_ids = F.isnotnull("cause_id") & (
        F.col("is_total") | F.isnotnull("risk_id")
    )
    return filter_located_death_counts(estimates).filter(
        is_single_sex() & has_required_ids
    )


def conform_pair_estimates(estimates: DataFrame) -> DataFrame:
    """Filter to the four pairs' death counts that have a location, adding conformed codes."""
    is_total = F.col("is_total")
    cause_ids = [
        cause_id for pair_causes in USA_CAUSES.values() for cause_id in pair_causes
    ]
    # The lookup implies these two predicates, but only they can be pushed down to the scan.
    pushdown_filter = F.col("cause_id").isin(cause_ids) & (
        is_total | F.col("risk_id").isin(*USA_RISKS.values())
    )
    return (
        filter_located_death_counts(estimates)
        .filter(pushdown_filter)
        .withColumns(conformed_codes(is_total))
        .filter("pair IS NOT NULL")
    )


def location_burden(estimates: DataFrame) -> DataFrame:
    """Aggregate total and attributable deaths per location, pair, sex, age group and year."""
    grain = ["location_id", "pair", "sex_code", "age_group_code", "year"]
    deaths = conform_pair_estimates(estimates).withColumnRenamed("value", "deaths")
    return aggregate_with_attributable(deaths, grain, USA_CAUSES)


def rank_top_risks(attributable: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` risks by attributable deaths per location and year.

    Includes risks that belong to no pair. Sums are compared at six decimal places so that
    floating-point summation order cannot break a tie.
    """
    risk_totals = (
        filter_located_death_counts(attributable)
        .filter(is_single_sex() & F.isnotnull("risk_id") & F.isnotnull("cause_id"))
        .groupBy("location_id", "year", "risk_id")
        .agg(
            zero_if_null(F.sum("value")).alias("attributable_deaths"),
            F.count_distinct("cause_id").alias("causes"),
        )
    )
    sort_order = [F.round("attributable_deaths", 6).desc(), "risk_id"]
    return top_n_per_group(
        risk_totals, ["location_id", "year"], sort_order, top_n
    ).select(
        "location_id", "year", "position", "risk_id", "attributable_deaths", "causes"
    )


def joint_attribution(estimates: DataFrame) -> DataFrame:
    """Compute additive and joint attributable deaths per location, cause and year.

    `added_deaths` sums across risks, while `joint_deaths` avoids double counting. Risks are
    assumed independent within a slice, so the joint fraction is 1 - product(1 - fraction).
    Only positive values are used, and each risk's fraction is capped at 1. Rows with duplicate
    keys are summed first, so a slice has one value per risk.
    """
    fractions = (
        "transform(shares, share -> least(share.value / total, 1D)) AS fractions"
    )
    additive_fraction = "aggregate(fractions, 0D, (sum, fraction) -> sum + fraction)"
    joint_fraction = (
        "aggregate(fractions, 0D, (joint, fraction) -> joint + (1 - joint) * fraction)"
    )
    risk_estimate = F.when(F.isnotnull("risk_id"), F.struct("risk_id", "value"))
    return (
        filter_slice_estimates(estimates.filter("value > 0"))
        .groupBy(*SLICE_KEY, "risk_id")
        .agg(F.sum("value").alias("value"))
        .repartition(*SCOPE_KEY)
        .groupBy(*SLICE_KEY)
        .agg(
            sum_where(F.isnull("risk_id"), "value").alias("total"),
            F.collect_list(risk_estimate).alias("shares"),
        )
        .filter("total IS NOT NULL")
        .selectExpr("*", fractions)
        .groupBy(*SCOPE_KEY)
        .agg(
            F.expr(
                "bigint(size(array_distinct(flatten(collect_list(shares.risk_id))))) AS risks"
            ),
            F.expr("sum(total) AS total_deaths"),
            F.expr(f"sum(total * {additive_fraction}) AS added_deaths"),
            F.expr(f"sum(total * {joint_fraction}) AS joint_deaths"),
        )
    )


def uncertainty_ranges(attributable: DataFrame) -> DataFrame:
    """Sum attributable deaths and their lower and upper bounds.

    Falls back to the point estimate when the bounds are null or do not contain it.
    """
    has_valid_bounds = "coalesce(lower <= value AND value <= upper, false)"
    return (
        conform_pair_estimates(attributable.withColumn("is_total", F.lit(False)))
        .filter(is_single_sex() & F.isnotnull("value"))
        .withColumn("usable", F.expr(has_valid_bounds))
        .groupBy("location_id", "pair", "year")
        .agg(
            F.sum("value").alias("attributable_deaths"),
            F.expr("sum(if(usable, lower, value)) AS lower_deaths"),
            F.expr("sum(if(usable, upper, value)) AS upper_deaths"),
            F.expr("count_if(NOT usable) AS unusable_rows"),
        )
    )


@query
def usa_location_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply direct attribution per USA location rather than nationally."""
    return location_burden(read_estimates(spark, data_dir))


@query
def usa_leading_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three risk factors by attributable deaths per USA location and year."""
    return rank_top_risks(read_table(spark, data_dir, ATTRIBUTABLE_TABLE))


@query
def usa_uncertainty_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attributable deaths with the source's bounds, per USA location, pair and year."""
    return uncertainty_ranges(read_table(spark, data_dir, ATTRIBUTABLE_TABLE))


@query
def usa_joint_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deaths due to all risks per USA location, cause and year, without double counting."""
    return joint_attribution(read_estimates(spark, data_dir))
