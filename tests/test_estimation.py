"""Test the estimators against brute-force references and their defining properties."""

import itertools
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from burdenhouse.errors import ConvergenceError
from burdenhouse.model import PAIR_NAMES
from burdenhouse.operators.clustering import _find_best_clustering, k_means
from burdenhouse.operators.raking import rake
from burdenhouse.operators.regression import fit_binomial
from burdenhouse.operators.resampling import bootstrap_ratio
from burdenhouse.plans.estimation.fatality import (
    estimate_fatality_odds,
    swe_fatality_regression,
)
from burdenhouse.plans.estimation.gaps import fact_gap_imputation
from burdenhouse.plans.estimation.regions import (
    profile_clusters,
    region_profile_clusters,
)
from burdenhouse.plans.estimation.shares import (
    attributable_fraction_model,
    predict_fractions,
    share_bootstrap_error,
    share_errors,
)
from burdenhouse.sources.tables import read_table, read_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    collect_dicts,
    run_sql,
    settings,
    collect_sorted_tuples,
)

POSITIVE_FACTS_SQL = """
    (SELECT *, year_id + 2012 AS year FROM fact_burden WHERE sex_id IN (1, 2)
     AND year_id BETWEEN 1 AND 11 AND region_id IS NOT NULL AND total_deaths > 0)
"""


def table(data_dir, statement):
    return pd.DataFrame(run_sql(data_dir, statement))


def test_gap_imputation_is_multiplicative_and_preserves_marginals(spark, data_dir):
    result = pd.DataFrame(collect_dicts(fact_gap_imputation(spark, data_dir)))
    key = ["pair", "country_code", "region_id", "year"]
    sums = table(
        data_dir,
        f"SELECT {', '.join(key)}, sum(total_deaths) AS deaths"
        f" FROM {POSITIVE_FACTS_SQL} JOIN dim_country USING (country_id) GROUP BY ALL",
    )
    observed = result.set_index(key)["observed_deaths"].dropna()
    assert observed.to_dict() == sums.set_index(key)["deaths"].to_dict()
    for _, rows in result.groupby(key[:2]):
        grid = rows.pivot(index="region_id", columns="year")
        deaths = grid["observed_deaths"].to_numpy(float)
        fitted = grid["fitted_deaths"].to_numpy()
        is_observed = ~np.isnan(deaths)
        assert len(rows) == is_observed.size and is_observed.any(axis=0).all()
        for region in fitted:
            ratios = np.ma.masked_invalid(fitted / region)
            assert (
                ratios.max(axis=1) / ratios.min(axis=1)
            ).compressed() == pytest.approx(1)
        is_connected = is_observed
        for _ in is_observed.T:
            is_connected = is_connected @ is_observed.T @ is_observed
        assert (np.isnan(fitted) == ~is_connected).all()
        for axis in (0, 1):
            expected = pytest.approx(np.nansum(deaths, axis), rel=1e-9)
            assert np.nansum(fitted * is_observed, axis) == expected


def test_raking_matches_iterative_proportional_fitting(spark):
    rng = np.random.default_rng(9)
    is_observed = (rng.random((40, 6)) < 0.5) | np.eye(6, dtype=bool)[np.arange(40) % 6]
    values = rng.lognormal(size=is_observed.shape) * is_observed
    column_factors = np.ones(6)
    for _ in range(1000):
        row_factors = values.sum(axis=1) / (is_observed @ column_factors)
        column_factors = values.sum(axis=0) / (row_factors @ is_observed)
    observed = [
        ("t", i, row)
        for i, row in enumerate(np.where(is_observed, values, None).tolist())
    ]
    df = spark.createDataFrame(observed, "name string, id int, observed array<double>")
    fitted = [
        row.fitted for row in rake(df, ["name"], "observed", 6).orderBy("id").collect()
    ]
    assert np.array(fitted) == pytest.approx(
        np.outer(row_factors, column_factors), rel=1e-9
    )


def test_raking_imputes_only_within_connected_components(spark):
    rows = [
        ("t", 1, [1e9, 2e9, None, None, None, None]),
        ("t", 2, [None, 0.01, 1e6, None, None, None]),
        ("t", 3, [None, None, 5e11, 1e11, None, None]),
        ("t", 4, [None, None, None, None, 3.0, None]),
    ]
    df = spark.createDataFrame(rows, "name string, id int, observed array<double>")
    first, *_, last = rake(df, ["name"], "observed", 6).orderBy("id").collect()
    assert first.fitted == [*map(pytest.approx, [1e9, 2e9, 2e17, 4e16]), None, None]
    assert last.fitted == [None, None, None, None, 3.0, None]
    assert last.column_seen == [True] * 5 + [False]


def bootstrap_standard_error(parts, totals):
    counts = np.random.default_rng(6).multinomial(
        len(parts), [1 / len(parts)] * len(parts), 10_000
    )
    return np.std((counts @ parts) / (counts @ totals))


def test_share_standard_errors_approximate_reference_bootstrap(spark, data_dir):
    regions = table(
        data_dir,
        "SELECT pair, year, region_id, sum(attributable_deaths)::DOUBLE AS part,"
        f" sum(total_deaths)::DOUBLE AS total FROM {POSITIVE_FACTS_SQL}"
        " WHERE attributable_deaths IS NOT NULL GROUP BY ALL",
    ).groupby(["pair", "year"])
    result = share_bootstrap_error(spark, data_dir).collect()
    assert len(result) == len(regions)
    for pair, year, count, share, error in result:
        parts, totals = regions.get_group((pair, year))[["part", "total"]].to_numpy().T
        assert (count, share) == (len(parts), pytest.approx(parts.sum() / totals.sum()))
        if count < 20:
            assert error is None
        else:
            assert error == pytest.approx(
                bootstrap_standard_error(parts, totals), rel=0.15
            )


def test_bootstrap_handles_dominant_unit_and_equal_ratios(spark):
    rng = random.Random(7)
    skewed = [(rng.randrange(50), 100) for _ in range(19)] + [(900_000, 1_000_000)]
    groups = {"uneven": skewed, "equal": [(size, 4 * size) for size in range(1, 21)]}
    rows = [
        (name, unit, Decimal(part), Decimal(total))
        for name, units in groups.items()
        for unit, (part, total) in enumerate(units)
    ]
    units = spark.createDataFrame(
        rows, "name string, id long, a decimal(25,2), b decimal(25,2)"
    )
    result = bootstrap_ratio(units, ["name"], "id", "a", "b")
    errors = dict(collect_sorted_tuples(result, "name", "standard_error"))
    expected = bootstrap_standard_error(*np.array(skewed, float).T)
    assert errors == {"equal": 0, "uneven": pytest.approx(expected, rel=0.1)}


@pytest.mark.parametrize("estimate", [share_errors, profile_clusters])
def test_random_sampling_is_independent_of_row_order(spark, sample_dir, estimate):
    facts = read_table(spark, sample_dir, "fact_burden")
    expected = collect_sorted_tuples(estimate(facts))
    with settings(spark, {**LARGE_DATA_SETTINGS, "spark.sql.shuffle.partitions": 5}):
        assert (
            collect_sorted_tuples(estimate(facts.repartition(3, "total_deaths")))
            == expected
        )


def labelled_facts(data_dir):
    return table(
        data_dir,
        """SELECT fact_id, pair, sex_id, age_group_id, year_id > 9 AS later,
           CASE WHEN attributable_deaths BETWEEN 0 AND total_deaths
                THEN attributable_deaths / total_deaths END AS label
           FROM fact_burden WHERE sex_id IN (1, 2) AND age_group_id BETWEEN 1 AND 4
           AND year_id BETWEEN 1 AND 11 AND total_deaths >= 1 ORDER BY fact_id""",
    )


def test_fraction_model_predicts_every_holdout_fact(spark, data_dir):
    holdout = labelled_facts(data_dir).query("later")
    result = pd.DataFrame(
        collect_dicts(attributable_fraction_model(spark, data_dir).orderBy("fact_id"))
    )
    assert list(result.fact_id) == list(holdout.fact_id)
    assert list(result.observed_fraction) == pytest.approx(
        list(holdout.label), nan_ok=True
    )
    assert result.predicted_fraction.between(0, 1).all()


def test_fraction_model_outperforms_group_mean_baseline_on_holdout(spark, sample_dir):
    facts = labelled_facts(sample_dir)
    group_keys = ["pair", "sex_id", "age_group_id"]
    means = facts.query("not later").groupby(group_keys).label.mean().rename("guess")
    holdout = facts.query("later").join(means, group_keys)
    mae = F.avg(F.abs(F.col("observed_fraction") - F.col("predicted_fraction")))
    model_mae = attributable_fraction_model(spark, sample_dir).agg(mae).first()[0]
    assert model_mae < 0.7 * (holdout.label - holdout.guess).abs().mean()


@pytest.mark.parametrize("first_year_id", [9, 7])
def test_fraction_model_does_not_overfit_regional_noise(spark, first_year_id):
    rng = random.Random(9)
    region_years = itertools.product(range(200), range(first_year_id, 12))
    fractions = {key: 0.5 + rng.gauss(0, 0.08) for key in region_years}
    cells = itertools.product(fractions.items(), (1, 2), range(1, 5))
    facts = pd.DataFrame(
        [(*key, sex, age, 100 * fraction) for (key, fraction), sex, age in cells],
        columns=[
            "region_id",
            "year_id",
            "sex_id",
            "age_group_id",
            "attributable_deaths",
        ],
    ).assign(pair="any", total_deaths=100.0, fact_id=lambda df: df.index)
    mae = F.avg(F.abs(F.col("observed_fraction") - F.col("predicted_fraction")))
    model_mae = predict_fractions(spark.createDataFrame(facts)).agg(mae).first()[0]
    labels = facts.attributable_deaths / 100
    is_holdout = facts.year_id > 9
    assert (
        model_mae
        <= 1.01 * (labels[is_holdout] - labels[~is_holdout].mean()).abs().mean()
    )


def test_raking_raises_when_not_converged(spark):
    df = spark.sql(
        "SELECT 1 AS name, explode(array(array(1, 5, NULL), array(2, 3, 9))) AS seen"
    )
    with pytest.raises(ConvergenceError):
        rake(df, ["name"], "seen", 3, most_steps=2)


def test_fraction_model_does_not_leak_holdout_labels(spark, small_dir):
    facts = read_table(spark, small_dir, "fact_burden")
    masked_deaths = F.expr("if(year_id > 9, NULL, attributable_deaths)")
    masked = predict_fractions(facts.withColumn("attributable_deaths", masked_deaths))
    expected = dict(
        collect_sorted_tuples(predict_fractions(facts), "fact_id", "predicted_fraction")
    )
    assert dict(
        collect_sorted_tuples(masked, "fact_id", "predicted_fraction")
    ) == pytest.approx(expected)
    untrained = predict_fractions(facts.where("year_id > 9"))
    assert set(collect_sorted_tuples(untrained, "predicted_fraction")) == {(None,)}


def remaining_newton_step(beta, features, successes, trials):
    design = np.column_stack([np.ones(len(features)), features])
    probability = np.exp(-np.logaddexp(0, -design @ beta))
    gradient = design.T @ (successes - trials * probability) - beta
    neg_hessian = design.T * (
        trials * probability * (1 - probability)
    ) @ design + np.eye(len(beta))
    return np.abs(np.linalg.solve(neg_hessian, gradient)).max()


def test_fatality_odds_maximise_penalised_likelihood(spark, data_dir):
    observations = table(
        data_dir,
        """SELECT disease_id, a, b, c, death_cases, total_cases FROM swe_disease_data JOIN (
               SELECT country_region AS region_id, year_id, gender_id,
                      avg(value_pct) FILTER (faktor_id = 1) AS a,
                      avg(value_pct) FILTER (faktor_id = 2) AS b,
                      avg(value_pct) FILTER (faktor_id = 3) AS c
               FROM swe_faktor_data WHERE value_pct > 0 GROUP BY ALL
           ) USING (region_id, year_id, gender_id)
           WHERE gender_id IN (1, 2) AND a + b + c > 0 AND total_cases > 0
             AND death_cases BETWEEN 0 AND total_cases""",
    ).set_index("disease_id")
    fits = collect_sorted_tuples(swe_fatality_regression(spark, data_dir))
    for disease, (_, count, *odds) in zip((57, 41, 52, 12), fits, strict=True):
        rows = observations.loc[[disease]].to_numpy()
        assert count == len(rows)
        assert remaining_newton_step(np.log(odds), rows[:, :3], *rows[:, 3:].T) < 1e-9


def test_fatality_regression_ignores_non_finite_values(spark, small_dir):
    registry, exposures = read_tables(
        spark, small_dir, "swe_disease_data", "swe_faktor_data"
    )
    actual = estimate_fatality_odds(
        registry.union(registry.withColumn("total_cases", F.lit(np.inf))),
        exposures.union(exposures.withColumn("value_pct", F.lit(np.nan))),
    )
    assert_same_rows(actual, collect_dicts(estimate_fatality_odds(registry, exposures)))


def test_regression_handles_separated_constant_and_single_observations(spark):
    groups = {
        "separated": [(1.0, 0.0, 1e6), (2.0, 0.0, 1e6), (80.0, 1e6, 1e6)],
        "constant": [(5.0, 1.0, 10.0), (5.0, 9.0, 10.0)],
        "single": [(90.0, 0.0, 1e9)],
        "outlier": [(1.0, 1.0, 1e3), (2.0, 999.0, 1e3), (99.0, 0.0, 50.0)],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["name", "x", "successes", "trials"])
    )
    df = df.coalesce(1).cache()
    fits = fit_binomial(df, "name", [*groups, "absent"], ["x"])
    assert fits.keys() == groups.keys()
    for name, group_rows in groups.items():
        assert (
            remaining_newton_step(np.array(fits[name]), *np.array(group_rows).T) < 1e-8
        )
    with pytest.raises(ConvergenceError):
        fit_binomial(df, "name", list(groups), ["x"], most_passes=2)


def within_cluster_sum_of_squares(points, labels):
    clusters = [points[labels == label] for label in set(labels)]
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def nearest_centroid_labels(points, labels):
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in cluster_ids]
    )
    return cluster_ids[((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)]


def test_region_clusters_are_stable_and_close_to_best_random_restart(spark, data_dir):
    result = np.array(collect_sorted_tuples(region_profile_clusters(spark, data_dir)))
    shares = ", ".join(
        f"sum(if(pair = '{name}', total_deaths, 0)) / sum(total_deaths)"
        for name in PAIR_NAMES
    )
    profiles = table(
        data_dir,
        f"SELECT region_id, {shares} FROM {POSITIVE_FACTS_SQL}"
        f" WHERE pair IN {PAIR_NAMES} GROUP BY ALL ORDER BY ALL",
    )
    assert result[:, :5] == pytest.approx(profiles.to_numpy())
    points, labels = result[:, 1:5], result[:, 5]
    assert set(labels) == {0, 1, 2, 3}
    assert (nearest_centroid_labels(points, labels) == labels).mean() >= 0.98
    rng, costs = np.random.default_rng(8), []
    for _ in range(200):
        initial_centroids = rng.choice(points, 4, replace=False)
        trial_labels = (
            ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        for _ in range(20):
            trial_labels = nearest_centroid_labels(points, trial_labels)
        costs.append(within_cluster_sum_of_squares(points, trial_labels))
    assert within_cluster_sum_of_squares(points, labels) <= 1.1 * min(costs)


def run_k_means(spark, values, num_clusters):
    points = (
        spark.createDataFrame(list(enumerate(values)), "id long, x double")
        .coalesce(1)
        .cache()
    )
    return np.array(collect_sorted_tuples(k_means(points, "id", ["x"], num_clusters)))[
        :, 2
    ]


def test_k_means_finds_global_optimum_despite_outlier(spark):
    values = np.array([0.5, 0.5001, 0.5002, 0.501, 0.5011, 0.5012, 0.5013, 1.0])
    min_cost = min(
        within_cluster_sum_of_squares(values[:, None], np.array(labels))
        for labels in itertools.product(range(3), repeat=len(values))
    )
    actual_labels = run_k_means(spark, values.tolist(), 3)
    assert within_cluster_sum_of_squares(
        values[:, None], actual_labels
    ) == pytest.approx(min_cost)


def test_k_means_returns_converged_clustering_or_raises(spark):
    points = spark.sql(
        "SELECT explode(array(0D, 0.28D, 0.3D, 0.31D, 0.69D, 0.7D, 0.72D)) AS x"
    )
    empty_cluster_init = [[0.2], [0.41], [0.98]]
    converged = [[0.0], [0.3], [0.7]]
    slow_init = [[0.69], [0.7], [0.72]]
    with pytest.raises(ConvergenceError):
        _find_best_clustering(points, ["x"], [empty_cluster_init], most_passes=9)
    assert (
        _find_best_clustering(
            points, ["x"], [slow_init, converged], most_passes=1
        ).centres
        == converged
    )


def test_fewer_distinct_points_than_clusters(spark):
    labels = run_k_means(spark, [0.1, 0.7, 0.1, 0.7, 0.1], 4)
    assert list(labels) in ([0, 1, 0, 1, 0], [1, 0, 1, 0, 1])
