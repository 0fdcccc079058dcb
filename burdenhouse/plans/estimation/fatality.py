"""Model the association between risk exposure and case fatality per disease in SWE regions."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.codebooks import SINGLE_SEX_BY_ID, SWE_FACTORS
from burdenhouse.functions.dimensions import within
from burdenhouse.functions.literals import lookup_code
from burdenhouse.model import PAIR_NAMES
from burdenhouse.operators.regression import fit_binomial
from burdenhouse.operators.staging import materialize
from burdenhouse.plans.extraction.swe import conformed_codes, is_pair_count
from burdenhouse.sources.tables import read_tables


def _is_positive_finite(column: str) -> Column:
    """Check that a column is positive and finite.

    Spark orders NaN above all numbers, and a single NaN would invalidate the whole fit.
    """
    return (F.col(column) > 0) & (F.col(column) < math.inf)


def estimate_fatality_odds(registry: DataFrame, exposures: DataFrame) -> DataFrame:
    """Estimate each pair's baseline fatality odds and odds ratio per point of each exposure.

    Registry rows with the same region, year and sex have the same exposures, so they are
    aggregated before the join and the fit. This does not change the likelihood.
    """
    cohort_keys = ["region_id", "year_id", "gender_id"]
    factor_means = [
        F.avg(F.when(F.col("faktor_id") == factor_id, F.col("value_pct"))).alias(name)
        for name, factor_id in SWE_FACTORS.items()
    ]
    cohort_exposures = (
        exposures.withColumnRenamed("country_region", "region_id")
        .filter(
            within("gender_id", SINGLE_SEX_BY_ID) & _is_positive_finite("value_pct")
        )
        .groupBy(*cohort_keys)
        .agg(*factor_means)
        .dropna()
    )
    cohorts = materialize(
        registry.filter(is_pair_count() & _is_positive_finite("total_cases"))
        .filter("death_cases >= 0 AND death_cases <= total_cases")
        .groupBy(conformed_codes()["pair"].alias("pair"), *cohort_keys)
        .agg(
            F.count("*").alias("observations"),
            F.sum("death_cases").alias("successes"),
            F.sum("total_cases").alias("trials"),
        )
        .join(cohort_exposures, cohort_keys)
        .drop(*cohort_keys)
    )
    coefficients = fit_binomial(cohorts, "pair", PAIR_NAMES, list(SWE_FACTORS))
    beta = lookup_code(
        "pair", {name: coefficients.get(name) for name in PAIR_NAMES}
    ).cast("array<double>")
    output_cols = ["baseline_odds", *(f"{factor}_odds_ratio" for factor in SWE_FACTORS)]
    return (
        cohorts.groupBy("pair")
        .agg(F.sum("observations").alias("observations"))
        .withColumns(
            {name: F.exp(beta[index]) for index, name in enumerate(output_cols)}
        )
    )


@query
def swe_fatality_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress case fatality on smoking, alcohol and air pollution in SWE regions."""
    return estimate_fatality_odds(
        *read_tables(spark, data_dir, "swe_disease_data", "swe_faktor_data")
    )
