"""Regional trend forecasting and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import is_known_pair
from burdenhouse.functions.numbers import zero_if_null, ratio, sum_where
from burdenhouse.model import PAIRS
from burdenhouse.operators.clustering import k_means
from burdenhouse.operators.staging import materialize
from burdenhouse.plans.estimation.gaps import filter_positive_regional_facts
from burdenhouse.plans.reports.regions import yearly_deaths
from burdenhouse.sources.tables import read_table


def forecast_trend(
    facts: DataFrame, forecast_year: int = 2024, min_years: int = 5
) -> DataFrame:
    """Fit a log-linear trend to yearly deaths per region and pair, and predict `forecast_year`.

    Years are measured relative to `forecast_year`, so the intercept gives the forecast.
    """
    log_deaths = F.log("deaths")
    year_offset = F.col("year") - forecast_year
    return (
        yearly_deaths(facts)
        .filter("deaths > 0")
        .groupBy("region_id", "pair")
        .agg(
            F.count("*").cast("int").alias("years"),
            F.exp(F.regr_slope(log_deaths, year_offset)).alias("yearly_factor"),
            F.exp(F.regr_intercept(log_deaths, year_offset)).alias(
                f"forecast_{forecast_year}"
            ),
        )
        .filter(F.col("years") >= min_years)
    )


def profile_clusters(facts: DataFrame, clusters: int = 4) -> DataFrame:
    """Compute the four diseases' shares of each region's deaths and cluster regions on them."""
    # Whole hundredths are exact as doubles, so regions with the same mix get identical shares.
    scaled_deaths = {
        f"share_{pair.report_suffix}": (
            100 * zero_if_null(sum_where(F.col("pair") == pair.name, "total_deaths"))
        )
        for pair in PAIRS
    }
    shares = {
        name: ratio(deaths, sum(scaled_deaths.values()))
        for name, deaths in scaled_deaths.items()
    }
    profiles = materialize(
        filter_positive_regional_facts(facts)
        .filter(is_known_pair())
        .groupBy("region_id")
        .agg(*[share.alias(name) for name, share in shares.items()])
    )
    return k_means(profiles, "region_id", list(shares), clusters)


@query
def region_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend in deaths and the 2024 forecast for each region and pair."""
    return forecast_trend(read_table(spark, data_dir, "fact_burden"))


@query
def region_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regions by their mix of the four diseases to find peers for comparison."""
    return profile_clusters(read_table(spark, data_dir, "fact_burden"))
