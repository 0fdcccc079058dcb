"""Test approximate aggregations and stratified sampling against exact results."""

import bisect
from collections import Counter

import pytest

from burdenhouse.plans.quality.profiles import (
    approx_share_quantiles,
    approx_source_profile,
    profile_source,
    stratified_sample,
    validation_sample,
)
from burdenhouse.sources.tables import SCHEMAS, read_tables
from tests.support import run_sql, collect_sorted_tuples


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT pair, year_id + 2012 AS year,
                  list_sort(list(attributable_deaths / total_deaths)) AS shares
           FROM fact_burden
           WHERE year_id BETWEEN 1 AND 11 AND total_deaths > 0 AND attributable_deaths IS NOT NULL
           GROUP BY ALL ORDER BY ALL""",
    )
    result = collect_sorted_tuples(approx_share_quantiles(spark, data_dir))
    for (pair, year, fact_count, *quantiles), exact in zip(result, groups, strict=True):
        shares = exact["shares"]
        assert (pair, year, fact_count) == (exact["pair"], exact["year"], len(shares))
        tolerance = 0.005 * fact_count + 1
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = bisect.bisect(shares, value - 1e-9) + 1
            max_rank = bisect.bisect(shares, value + 1e-9)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * fact_count
                <= max_rank + tolerance
            )


def test_approx_profile_is_within_tolerance_of_exact_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT if(grouping(risk_id), 'all', coalesce(risk_id::VARCHAR, 'none')) AS risk,
                  count(*) AS row_count, count(*) - count(value) AS nulls,
                  count(DISTINCT location_id) AS locations,
                  count(DISTINCT [location_id, measure_id, metric_id, sex_id, age_id, cause_id,
                                  risk_id, year]) AS distinct_keys
           FROM usa_fact_disease_risk GROUP BY ROLLUP (risk_id) ORDER BY risk""",
    )
    for actual, row in zip(
        collect_sorted_tuples(approx_source_profile(spark, data_dir)),
        exact,
        strict=True,
    ):
        expected = tuple(row.values())
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.03)


def test_keys_with_nulls_in_different_columns_are_distinct(spark):
    rows = [{"sex_id": 1}, {"age_id": 1}, {"age_id": 0}, {"age_id": 0}, {}]
    estimates = spark.createDataFrame(rows, SCHEMAS["usa_fact_disease_risk"])
    assert collect_sorted_tuples(profile_source(estimates)) == [
        ("all", 5, 5, 0, 4),
        ("none", 5, 5, 0, 4),
    ]


def test_sample_draws_up_to_five_rows_per_stratum_uniformly(spark, data_dir):
    facts = run_sql(
        data_dir,
        """SELECT fact_id, pair, country_code, year_id + 2012 AS year, total_deaths,
                  attributable_deaths, count(*) OVER stratum AS size,
                  (rank() OVER (stratum ORDER BY fact_id) - 0.5) / size AS place
           FROM fact_burden JOIN dim_country USING (country_id) WHERE year_id BETWEEN 1 AND 11
           WINDOW stratum AS (PARTITION BY pair, country_id, year_id)""",
    )
    relative_ranks = {tuple(fact.values())[:-1]: fact["place"] for fact in facts}
    sample = collect_sorted_tuples(validation_sample(spark, data_dir))
    assert len(set(sample)) == len(sample)
    assert Counter(row[1:4] for row in sample) == {
        row[1:4]: min(row[6], 5) for row in relative_ranks
    }
    mean_relative_rank = sum(relative_ranks[row] for row in sample) / len(sample)
    assert abs(mean_relative_rank - 0.5) < 1 / len(sample) ** 0.5


def test_sample_depends_on_seed_not_row_order(spark, odd_dir):
    facts, countries = read_tables(spark, odd_dir, "fact_burden", "dim_country")
    sample = collect_sorted_tuples(stratified_sample(facts, countries))
    assert (
        collect_sorted_tuples(stratified_sample(facts.repartition(5), countries))
        == sample
    )
    assert collect_sorted_tuples(stratified_sample(facts, countries, seed=1)) != sample
