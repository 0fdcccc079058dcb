"""Estimate the standard error of a ratio of sums with a Poisson bootstrap."""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limits on per-task memory usage.
_UNITS_PER_BATCH = 16
_MAX_BUFFERED_GROUPS = 500

_SUM_COLUMNS = ["part", "total", "units"]

# A 64-bit hash yields four draws: each 16-bit chunk maps to a Poisson(1) count.
_DRAWS_PER_HASH = 4
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype("uint8")


def bootstrap_ratio(
    df: DataFrame,
    group: Sequence[str],
    unit_col: str,
    numerator_col: str,
    denominator_col: str,
    replicates: int = 1_000,
) -> DataFrame:
    """Return the number of `units`, the `ratio` of two sums and its `standard_error` per group.

    `df` must have one row per group and sampling unit, with amounts of at most two decimal
    places. Each replicate gives each unit a Poisson(1) weight seeded by a hash of its id, so
    tasks resample locally and only per-replicate sums are shuffled. Amounts are scaled to
    whole hundredths before summing, which makes the result independent of row order.
    """
    amounts = df.selectExpr(
        *group,
        f"xxhash64({unit_col}) AS seed",
        f"double({numerator_col} * 100) AS part",
        f"double({denominator_col} * 100) AS total",
        "1D AS units",
    )
    schema = amounts.selectExpr(
        *group, "0 AS replicate", *_SUM_COLUMNS
    ).schema.simpleString()
    return (
        amounts.mapInPandas(
            partial(_resample_partition, group=list(group), replicates=replicates),
            schema,
        )
        .groupBy(*group, "replicate")
        .agg(
            F.expr("sum(units) AS units"),
            F.expr("try_divide(sum(part), sum(total)) AS ratio"),
        )
        .groupBy(*group)
        .agg(
            F.expr("bigint(min_by(units, replicate)) AS units"),
            F.expr("min_by(ratio, replicate) AS ratio"),
            F.expr(
                "sort_array(collect_list(ratio) FILTER (WHERE replicate > 0)) AS ratios"
            ),
        )
        .select(
            *group, "units", "ratio", _array_stddev("ratios").alias("standard_error")
        )
    )


def _array_stddev(array_col: str) -> Column:
    """Return an array's standard deviation. Unlike an aggregate, this sums in a fixed order."""
    deltas = F.transform(array_col, lambda x: x - F.get(array_col, 0))
    count = F.size(array_col)
    delta_sum = F.aggregate(deltas, F.lit(0.0), lambda acc, x: acc + x)
    sum_of_squares = F.aggregate(deltas, F.lit(0.0), lambda acc, x: acc + x * x)
    return F.sqrt(
        F.try_divide(
            sum_of_squares * count - delta_sum * delta_sum, count * (count - 1.0)
        )
    )


def _resample_partition(
    batches: Iterator[pd.DataFrame], group: list[str], replicates: int
) -> Iterator[pd.DataFrame]:
    """Yield partial sums per group and replicate. Replicate 0 is the original sample."""
    buffer: dict[object, np.ndarray] = {}

    def flush_buffer() -> pd.DataFrame:
        frames = {
            key: pd.DataFrame(buffer.pop(key), columns=_SUM_COLUMNS)
            for key in list(buffer)
        }
        return pd.concat(frames, names=[*group, "replicate"]).reset_index()

    for batch in batches:
        seeds = batch["seed"].to_numpy().view(np.uint64)
        values = batch[_SUM_COLUMNS].to_numpy()
        for key, indices in batch.groupby(group, dropna=False).indices.items():
            buffer[key] = buffer.get(key, 0) + _compute_replicate_sums(
                seeds[indices], values[indices], replicates
            )
            if len(buffer) > _MAX_BUFFERED_GROUPS:
                yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _compute_replicate_sums(
    seeds: np.ndarray, values: np.ndarray, replicates: int
) -> np.ndarray:
    blocks = (
        slice(start, start + _UNITS_PER_BATCH)
        for start in range(0, len(seeds), _UNITS_PER_BATCH)
    )
    replicate_sums = sum(
        values[block].T @ _draw_poisson_counts(seeds[block], replicates)
        for block in blocks
    )
    return np.vstack([values.sum(axis=0), replicate_sums.T])


def _draw_poisson_counts(seeds: np.ndarray, replicates: int) -> np.ndarray:
    """Generate one row of Poisson(1) counts per seed. The constants come from SplitMix64."""
    steps = np.arange(1, math.ceil(replicates / _DRAWS_PER_HASH) + 1, dtype=np.uint64)
    bits = seeds[:, None] + steps * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return _POISSON_LOOKUP.take(bits.view(np.uint16))[:, :replicates].astype(float)
