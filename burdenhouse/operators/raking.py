"""Raking: fit multiplicative row and column factors to tall, narrow tables."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.errors import ConvergenceError
from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONVERGENCE_TOLERANCE = 1e-10
_SOLUTION_SCHEMA = "factors array<double>, components array<int>, column_seen array<boolean>, fits boolean"


def rake(
    df: DataFrame,
    table_keys: Sequence[str],
    observed_col: str,
    width: int,
    most_steps: int = 500,
) -> DataFrame:
    """Add `fitted` values for `observed_col`, an array of `width` positive or null values.

    Within each table, identified by `table_keys`, fitted and observed values have the same row
    and column sums over the observed cells. A fitted value is null if its row and column are not
    connected through observations; `column_seen` flags the columns observed in the table.
    `df` is read twice, so it should be materialized. Raises `ConvergenceError` if a table's
    factors do not converge within `most_steps` iterations.

    Rows with the same null pattern can be fitted as one, so Spark aggregates them first. That
    leaves at most 2**width rows per table from which to solve for the column factors.
    """
    values = [f"double({observed_col}[{index}])" for index in range(width)]
    observed_mask = " + ".join(
        f"nvl2({value}, {1 << index}, 0)" for index, value in enumerate(values)
    )
    solve_udf = F.pandas_udf(
        lambda patterns: _solve_tables(patterns, most_steps), _SOLUTION_SCHEMA
    )
    solutions = materialize(
        df.groupBy(*table_keys, F.expr(observed_mask))
        .agg(
            F.array(*[F.expr(f"coalesce(sum({value}), 0)") for value in values]).alias(
                "sums"
            )
        )
        .groupBy(*table_keys)
        .agg(F.collect_list("sums").alias("patterns"))
        .select(*table_keys, solve_udf("patterns").alias("solution"))
        .select(*table_keys, "solution.*")
    )
    num_tables, num_unconverged = solutions.selectExpr(
        "count(*)", "count_if(NOT fits)"
    ).first()
    if num_unconverged:
        raise ConvergenceError(
            f"{num_unconverged} of {num_tables} tables did not settle in {most_steps} steps"
        )
    indexed_values = list(enumerate(values))
    total = " + ".join(f"coalesce({value}, 0)" for value in values)
    exposure = " + ".join(
        f"nvl2({value}, factors[{index}], 0)" for index, value in indexed_values
    )
    component = ", ".join(
        f"nvl2({value}, components[{index}], NULL)" for index, value in indexed_values
    )
    fitted = [
        F.expr(f"if(components[{index}] = component, factor * factors[{index}], NULL)")
        for index in range(width)
    ]
    return (
        Lookup(solutions, table_keys, num_tables)
        .join_to(df)
        .selectExpr(
            "*",
            f"({total}) / ({exposure}) AS factor",
            f"coalesce({component}) component",
        )
        .select(*df.columns, F.array(*fitted).alias("fitted"), "column_seen")
    )


def _solve_tables(patterns: pd.Series, most_steps: int) -> pd.DataFrame:
    solutions = [_solve(np.stack(table), most_steps) for table in patterns]
    return pd.DataFrame(
        solutions, columns=["factors", "components", "column_seen", "fits"]
    )


def _solve(
    sums: np.ndarray, most_steps: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Return per-column factors, component ids and observed flags, plus a convergence flag.

    Each connected component is identified by the index of its first column.
    """
    observed = sums > 0
    width = sums.shape[1]
    reachable = np.linalg.matrix_power(
        (observed.T @ observed) | np.eye(width, dtype=bool), width
    )
    components = reachable.argmax(axis=1)
    factors = np.ones(width)
    converged = np.ones(width, bool)
    for component in np.unique(components):
        column_mask = components == component
        if column_mask.sum() > 1:
            component_sums = sums[observed[:, column_mask].any(axis=1)][:, column_mask]
            factors[column_mask], converged[column_mask] = _fit_column_factors(
                component_sums, most_steps
            )
    return (
        factors,
        components.astype(np.int32),
        observed.any(axis=0),
        bool(converged.all()),
    )


def _fit_column_factors(sums: np.ndarray, most_steps: int) -> tuple[np.ndarray, bool]:
    """Fit the factors of connected columns using Newton's method in log space.

    The factor of the column with the largest sum is fixed at 1. Plain iterative proportional
    fitting can take millions of iterations when columns are only weakly coupled.
    """
    observed = sums > 0
    row_sums = sums.sum(axis=1, keepdims=True)
    free_mask = np.arange(sums.shape[1]) != sums.sum(axis=0).argmax()
    log_factors = np.zeros(sums.shape[1])
    for _ in range(most_steps):
        shares = observed * np.exp(log_factors)
        shares /= shares.sum(axis=1, keepdims=True)
        coupling = shares.T @ (row_sums * shares)
        np.fill_diagonal(coupling, 0)
        hessian = np.diag(coupling.sum(axis=1)) - coupling
        # Compute residuals as net flows between columns so that large sums cancel exactly.
        flows = sums.T @ shares
        residuals = (flows - flows.T).sum(axis=1)
        step = np.linalg.solve(hessian[free_mask][:, free_mask], residuals[free_mask])
        step_range = np.ptp(np.append(step, 0))
        if step_range < _CONVERGENCE_TOLERANCE:
            return np.exp(log_factors), True
        # Damp large steps; this scaling guarantees that the fit improves.
        log_factors[free_mask] += step * np.log1p(step_range) / step_range
    return np.exp(log_factors), False
