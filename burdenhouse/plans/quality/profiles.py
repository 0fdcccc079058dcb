"""Data profiling for large tables: approximate statistics and a sample for manual validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burdenhouse.catalog import query
from burdenhouse.functions.dimensions import calendar_year, is_known_year
from burdenhouse.functions.numbers import zero_if_null, ratio
from burdenhouse.operators.ordering import top_n_per_group
from burdenhouse.sources.tables import read_table, read_tables

# Quantile rank error is at most 1 in 2,000; distinct count error averages 0.6 percent.
_QUANTILE_ACCURACY = 2_000
_SKETCH_BITS = 15

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_ESTIMATE_KEY = (
    "location_id",
    "measure_id",
    "metric_id",
    "sex_id",
    "age_id",
    "cause_id",
    "risk_id",
    "year",
)


def share_quantiles(facts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of fact-level attributable shares per pair and year."""
    share = ratio(F.col("attributable_deaths"), F.col("total_deaths"))
    quantiles = F.percentile_approx(
        "share", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.filter(is_known_year())
        .filter("total_deaths > 0 AND attributable_deaths IS NOT NULL")
        .withColumn("share", share)
        .groupBy("pair", calendar_year())
        .agg(
            F.count("*").alias("facts"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def profile_source(attributable: DataFrame) -> DataFrame:
    """Count rows, nulls and approximate distinct locations and keys, per risk and for `all`.

    The `all` row merges the per-risk HyperLogLog sketches, so the table is scanned once.
    """
    # xxhash64 skips nulls, so each key column is preceded by a null indicator.
    key_hash = F.xxhash64(
        *[part for name in _ESTIMATE_KEY for part in (F.isnull(name), name)]
    )
    hashed = attributable.withColumn("key", key_hash)
    risk_stats = hashed.groupBy("risk_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("value")).alias("null_values"),
        F.hll_sketch_agg("location_id", _SKETCH_BITS).alias("locations"),
        F.hll_sketch_agg("key", _SKETCH_BITS).alias("distinct_keys"),
    )
    count_columns = ("row_count", "null_values")
    sketch_columns = ("locations", "distinct_keys")
    overall_stats = risk_stats.agg(
        F.lit("all"),
        *[zero_if_null(F.sum(name)) for name in count_columns],
        *[F.hll_union_agg(name, True) for name in sketch_columns],
    )
    return (
        risk_stats.selectExpr(
            "coalesce(string(risk_id), 'none') AS risk", *count_columns, *sketch_columns
        )
        .union(overall_stats)
        .withColumns({name: F.hll_sketch_estimate(name) for name in sketch_columns})
    )


def stratified_sample(
    facts: DataFrame, countries: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` facts per pair, country and year; `stratum_facts` is the stratum size.

    The facts with the lowest id hashes are selected, so the sample is independent of row order.
    """
    stratum_key = ["pair", "country_id", "year_id"]
    known_year_facts = facts.filter(is_known_year())
    stratum_sizes = known_year_facts.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_facts")
    )
    return (
        top_n_per_group(
            known_year_facts,
            stratum_key,
            [F.xxhash64(F.lit(seed), "fact_id"), "fact_id"],
            sample_size,
        )
        .join(stratum_sizes, stratum_key)
        .join(countries, "country_id")
        .select(
            "fact_id",
            "pair",
            "country_code",
            calendar_year(),
            "total_deaths",
            "attributable_deaths",
            "stratum_facts",
        )
    )


@query
def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of attributable fractions, to assess how well a fixed one fits."""
    return share_quantiles(read_table(spark, data_dir, "fact_burden"))


@query
def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the largest source table: rows, locations and distinct keys per risk factor."""
    return profile_source(read_table(spark, data_dir, "usa_fact_disease_risk"))


@query
def validation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic stratified sample of facts to validate against official sources."""
    return stratified_sample(
        *read_tables(spark, data_dir, "fact_burden", "dim_country")
    )
