"""Binomial logistic regression for a few groups at once, using Newton's method."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from burdenhouse.errors import ConvergenceError
from burdenhouse.functions.literals import lookup_code

# Newton's method converges quadratically, so the error after a step this small is negligible.
_CONVERGENCE_TOLERANCE = 1e-6


@dataclass
class _FitState:
    """Solver state for one group: the next candidate coefficients and the best ones so far."""

    trial: np.ndarray | None = None
    accepted: np.ndarray | None = None
    objective: float = -np.inf
    is_done: bool = False

    def advance(self, sums: Row, l2_penalty: float) -> None:
        if self.trial is not None:
            objective = sums.log_likelihood - l2_penalty / 2 * self.trial @ self.trial
            if objective < self.objective - 1e-10 * abs(objective):
                self.trial = (self.trial + self.accepted) / 2
                return
            self.accepted, self.objective = self.trial, objective
        information = np.array(sums.information) + l2_penalty * np.eye(len(sums.target))
        self.trial = np.linalg.solve(information, sums.target)
        if self.accepted is not None:
            self.is_done = (
                np.abs(self.trial - self.accepted).max() < _CONVERGENCE_TOLERANCE
            )


def fit_binomial(
    observations: DataFrame,
    group: str,
    group_names: Sequence[str],
    features: Sequence[str],
    l2_penalty: float = 1.0,
    most_passes: int = 100,
) -> dict[str, list[float]]:
    """Return the intercept followed by the feature coefficients for each non-empty group.

    `observations` must have `successes` and `trials` columns. The coefficients maximise the
    log-likelihood minus `l2_penalty / 2` times their sum of squares. Each iteration runs one
    aggregation over all unconverged groups and collects a small matrix per group, so
    `observations` should be materialized.
    """
    states = {name: _FitState() for name in group_names}
    for _ in range(most_passes):
        candidates = {
            name: state.trial for name, state in states.items() if not state.is_done
        }
        if not candidates:
            return {name: state.trial.tolist() for name, state in states.items()}
        sums = {
            row[group]: row
            for row in _compute_irls_sums(
                observations, group, features, candidates
            ).collect()
        }
        for name in candidates:
            if name in sums:
                states[name].advance(sums[name], l2_penalty)
            else:
                del states[name]
    raise ConvergenceError(f"the regression did not settle in {most_passes} passes")


def _compute_irls_sums(
    observations: DataFrame, group: str, features: Sequence[str], candidates: dict
) -> DataFrame:
    """Aggregate the weighted least-squares terms at each group's candidate coefficients.

    A group with no coefficients yet is initialized from its empirical log odds.
    """
    terms = ["1", *features]
    linear_predictor = " + ".join(
        f"beta[{index}] * {term}" for index, term in enumerate(terms)
    )
    empirical_log_odds = "ln((successes + 0.5) / (trials - successes + 0.5))"

    def weighted_sums_sql(factor: str) -> str:
        return f"array({', '.join(f'sum({factor} * {term})' for term in terms)})"

    information = (
        f"array({', '.join(weighted_sums_sql(f'weight * {term}') for term in terms)})"
    )
    log_partition = "greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))"
    return (
        observations.filter(F.col(group).isin(*candidates))
        .withColumn("beta", lookup_code(group, candidates).cast("array<double>"))
        .withColumn(
            "log_odds", F.expr(f"coalesce({linear_predictor}, {empirical_log_odds})")
        )
        .withColumn("chance", F.expr("1 / (1 + exp(-log_odds))"))
        .withColumn("weight", F.expr("trials * chance * (1 - chance)"))
        .withColumn(
            "response", F.expr("weight * log_odds + successes - trials * chance")
        )
        .groupBy(group)
        .agg(
            F.expr(f"{information} AS information"),
            F.expr(f"{weighted_sums_sql('response')} AS target"),
            F.expr(
                f"sum(successes * log_odds - trials * ({log_partition})) AS log_likelihood"
            ),
        )
    )
