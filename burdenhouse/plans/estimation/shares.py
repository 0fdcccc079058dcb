"""Estimate the uncertainty of attributable shares and model them by sex, age and region."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import (
    calendar_year,
    is_known_year,
    is_single_age_group,
    is_single_sex,
)
from burdenhouse.functions.numbers import ratio, sum_measures
from burdenhouse.model import YEAR_IDS
from burdenhouse.operators.resampling import bootstrap_ratio
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize
from burdenhouse.plans.estimation.gaps import filter_positive_regional_facts
from burdenhouse.sources.tables import read_table

# The bootstrap is unreliable with fewer regions than this.
MIN_REGIONS = 20

# Candidate prior strengths: the number of pseudo-observations at the group mean per region.
_PRIOR_STRENGTHS = (5, 20, 80, 320)

_GROUP_KEY = ["pair", "sex_id", "age_group_id"]
_REGION_KEY = ["pair", "region_id"]


def share_errors(facts: DataFrame) -> DataFrame:
    """Return the attributable share and its standard error across regions, per pair and year."""
    region_totals = (
        filter_positive_regional_facts(facts)
        .filter("attributable_deaths IS NOT NULL")
        .groupBy("pair", calendar_year(), "region_id")
        .agg(*sum_measures())
    )
    shares = bootstrap_ratio(
        region_totals,
        ["pair", "year"],
        "region_id",
        "attributable_deaths",
        "total_deaths",
    )
    return shares.selectExpr(
        "pair",
        "year",
        "units AS regions",
        "ratio AS share",
        f"if(units >= {MIN_REGIONS}, standard_error, NULL) AS standard_error",
    )


def predict_fractions(facts: DataFrame, last_training_year: int = 2021) -> DataFrame:
    """Return observed and predicted attributable fractions for post-training age-specific facts.

    The prediction is the mean training fraction for the fact's pair, sex and age group, times
    a regional multiplier: the region's observed-to-expected ratio for that pair. The fewer
    facts a region has, the more its multiplier is shrunk towards 1. Shrinkage strength is tuned
    using the last training year for validation. If the multipliers bring no improvement there,
    or it is the only training year, the group means are used alone.
    """
    total = F.col("total_deaths")
    attributable = F.col("attributable_deaths")
    valid_facts = facts.filter(
        is_single_sex() & is_single_age_group() & is_known_year() & (total >= 1)
    ).withColumn(
        "label", F.when(attributable.between(0, total), ratio(attributable, total))
    )
    is_training = F.col("year_id") <= YEAR_IDS[last_training_year]
    labelled = valid_facts.filter(is_training & attributable.between(0, total))
    is_validation_year = F.col("year_id") == labelled.agg(F.max("year_id")).first()[0]
    training_df = materialize(
        labelled.groupBy(
            *_GROUP_KEY, "region_id", is_validation_year.alias("in_trial_year")
        ).agg(F.count("*").alias("facts"), F.sum("label").alias("labels"))
    )
    validation_df = _with_training_stats(
        labelled.filter(is_validation_year), training_df.filter("NOT in_trial_year")
    )
    return _with_training_stats(valid_facts.filter(~is_training), training_df).select(
        "fact_id",
        "pair",
        F.col("label").alias("observed_fraction"),
        _predicted_fraction(_select_best_prior(validation_df)).alias(
            "predicted_fraction"
        ),
    )


def _with_training_stats(facts: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add the group `mean`, the regional multiplier `level` and its sample size `facts`."""
    group_stats = materialize(
        training_df.groupBy(*_GROUP_KEY).agg(
            F.sum("facts").alias("weight"), F.expr("sum(labels) / sum(facts) AS mean")
        )
    )
    num_groups, overall_mean = group_stats.selectExpr(
        "count(*)", "sum(mean * weight) / sum(weight)"
    ).first()
    means = Lookup(group_stats, _GROUP_KEY, num_groups)
    multiplier = F.expr("try_divide(sum(labels), sum(facts * mean)) AS level")
    region_stats = (
        means.join_to(training_df)
        .groupBy(*_REGION_KEY)
        .agg(multiplier, F.sum("facts").alias("facts"))
    )
    joined_df = Lookup.of(materialize(region_stats), *_REGION_KEY).join_to(
        means.join_to(facts, "left"), "left"
    )
    return joined_df.withColumn("mean", F.coalesce("mean", F.lit(overall_mean)))


def _predicted_fraction(prior_strength: int | None) -> Column:
    if prior_strength is None:
        return F.col("mean")
    prediction = F.expr(
        f"mean * (1 + coalesce((level - 1) * facts / (facts + {prior_strength}), 0))"
    )
    return F.when(prediction > 1, 1.0).otherwise(prediction)


def _select_best_prior(validation_df: DataFrame) -> int | None:
    """Return the prior strength with the best lower bound on its reduction in absolute error.

    Returns None if no reduction exceeds two standard errors. Facts within a region share
    year-to-year variation, so regions are treated as the independent units.
    """

    def absolute_error(prior_strength: int | None) -> Column:
        return F.abs(F.col("label") - _predicted_fraction(prior_strength))

    gains = {
        f"gain_{prior}": F.sum(absolute_error(None) - absolute_error(prior))
        for prior in _PRIOR_STRENGTHS
    }
    gain_lower_bounds = (
        validation_df.groupBy("region_id")
        .agg(*(gain.alias(name) for name, gain in gains.items()))
        .selectExpr(
            *(f"sum({name}) - 2 * stddev({name}) * sqrt(count(*))" for name in gains)
        )
        .first()
    )
    gain, prior = max(
        zip((gain or 0 for gain in gain_lower_bounds), _PRIOR_STRENGTHS, strict=True)
    )
    return prior if gain > 0 else None


@query
def share_bootstrap_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard error of each pair's yearly attributable share by resampling regions."""
    return share_errors(read_table(spark, data_dir, "fact_burden"))


@query
def attributable_fraction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict attributable fractions for 2022 and 2023 from earlier age-specific facts."""
    return predict_fractions(read_table(spark, data_dir, "fact_burden"))
