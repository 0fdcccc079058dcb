import numpy as np
import pandas as pd
import pytest

from burdenhouse.llm.host_rules import (
    fit_beta_prior,
    evaluate_quality_by_host,
    compute_text_metrics,
)
from burdenhouse.llm.queries import host_quality
from tests.llm.support import assert_matches_definition, documents, generate_text
from tests.support import get_executed_plan, collect_sorted_tuples


def test_text_metrics_match_definition(spark, corpus):
    result = host_quality(spark, corpus)
    assert_matches_definition(result, "text_measures", corpus)
    assert result.where("base_failed AND kept").isEmpty()


def test_text_metrics_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        compute_text_metrics(documents(spark, ["a b c"]), "source")
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(8)
    page_counts = rng.integers(1, 60, 5_000)
    failures = rng.binomial(page_counts, rng.beta(2, 8, len(page_counts)))
    hosts = spark.createDataFrame(
        pd.DataFrame({"pages": page_counts, "failures": failures})
    )
    assert fit_beta_prior(hosts) == pytest.approx((0.2, 10), rel=0.1)


def test_drops_all_pages_of_low_quality_host_unless_sample_is_small(spark, as_if_large):
    page_counts = {f"ordinary {n}": (18, 2) for n in range(30)}
    page_counts |= {"farm": (4, 26), "tiny": (1, 2), None: (1, 30)}
    rows = [
        (doc_id, generate_text((host, doc_id), 50 if doc_id < n_passing else 49), host)
        for host, (n_passing, n_failing) in page_counts.items()
        for doc_id in range(n_passing + n_failing)
    ]
    result = evaluate_quality_by_host(documents(spark, rows, clashing=True), "source")
    retained_counts = dict(result.where("kept").groupBy("host").count().collect())
    assert retained_counts == {
        host: n_passing
        for host, (n_passing, _) in page_counts.items()
        if host != "farm"
    }


def test_reports_failed_rule_names_and_accepts_value_at_threshold(spark):
    repeated_span = generate_text("half", 15)
    line = generate_text("line", 2)
    cases = {
        f"{repeated_span} {generate_text(1, 30)} {repeated_span}": [],
        f"{repeated_span} {generate_text(1, 29)} {repeated_span}": ["repetitive"],
        generate_text(2, 60) + f"\n{line}" * 4: ["repeated_lines"],
        generate_text(3, 60).replace(" ", "# "): ["symbols"],
        generate_text(4, 60).replace(" ", "a" * 20 + " "): ["word_length"],
    }
    result = evaluate_quality_by_host(documents(spark, cases), "source")
    assert collect_sorted_tuples(result, "doc_id", "failed_rules") == list(
        enumerate(cases.values())
    )
