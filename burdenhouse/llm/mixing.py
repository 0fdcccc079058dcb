"""Mix sources to target weights by balanced sampling, using the cube method.

Every document in a source has the same expected number of copies. The integer part is guaranteed,
and the fractional part is the inclusion probability of one extra copy. The flight phase updates
these probabilities by a random walk that preserves the expected word and document counts, until
all but a few are 0 or 1. The landing phase rounds the remainder jointly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenhouse.llm.corpus import WORD, apply_decisions, document_key, text_or_empty
from burdenhouse.operators.skew import Lookup, get_shuffle_partitions
from burdenhouse.operators.staging import materialize, release_scratch_tables

# Maximum documents per source left for the landing phase, which tries every possible rounding.
LANDING_UNITS = 8
_PROBABILITY_TOLERANCE = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    most_copies: int = 2,
    seed: int = 0,
    group_size: int = 2_000,
) -> DataFrame:
    """Compute how many `copies` of each document to include in the mix.

    `weights` has a `weight` per `source`. A budget of `volume` times the total word count is split
    by weight. Each `target` is capped at `most_copies` times the source's size, and the excess is
    redistributed to the other sources. Returns `doc_id`, `source`, `size` in words, `source_size`,
    `target`, `copies` and `key`.

    Null is treated as a regular source. Sources without a positive weight get no copies, and
    duplicate weights are summed. Null and empty texts have size 0. Duplicate rows each count, and
    other columns are ignored. The sample depends on the rows and the seed, not on row order or
    partitioning.

    The flight phase runs on groups of about `group_size` documents, regardless of source size or
    duplicate count. The few documents left undecided in each group are regrouped recursively until
    one group per source remains for the landing phase.
    """
    if group_size < 2 * LANDING_UNITS:
        raise ValueError(f"group_size must be at least {2 * LANDING_UNITS}")
    source_key = F.struct("source").alias("origin")
    runs = materialize(_split_into_runs(documents, group_size))
    word_count = F.col("size") * F.col("repeats")
    sources = materialize(
        runs.groupBy("origin")
        .agg(F.sum(word_count).alias("source_size"), F.sum("repeats").alias("members"))
        .join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("most", F.col("source_size") * float(most_copies))
    )
    total_words, max_source_docs = sources.agg(
        F.sum("source_size"), F.max("members")
    ).first()
    target = F.least(
        "most",
        F.col("weight") * _solve_words_per_weight(sources, volume * (total_words or 0)),
    )
    expected_copies = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    units = (
        Lookup.of(sources.withColumn("target", target), "origin")
        .join_to(runs)
        .select(
            *("key", "size", "repeats", "source_size", "target"),
            F.ceil(F.col("members") / group_size).alias("groups"),
            F.xxhash64("key", F.lit(seed)).bitwiseXOR(F.col("run")).alias("draw"),
            F.floor(expected_copies).alias("whole"),
            (expected_copies - F.floor(expected_copies)).alias("chance"),
        )
    )
    sampled = _draw_balanced_sample(
        units, -(-(max_source_docs or 1) // group_size), group_size // LANDING_UNITS
    )
    release_scratch_tables(runs, sources)
    copies = (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    return sampled.select(
        "key.doc_id", "key.source", "size", "source_size", "target", copies, "key"
    )


def apply_mix_plan(
    documents: DataFrame, plan: DataFrame, run_length: int = 1_000
) -> DataFrame:
    """Replicate each document according to the plan, adding a 1-based `copy` number.

    An existing `copy` column is replaced. Copies of duplicate rows share one numbering. When a
    document has more than `run_length` copies, generating them is split across tasks.
    """
    decisions = plan.groupBy("key").agg(F.sum("copies").alias("decision"))
    has_hot_keys = not decisions.filter(F.col("decision") > run_length).isEmpty()

    def replicate_rows(rows: DataFrame, copies: Column) -> DataFrame:
        run_starts = F.sequence(F.lit(1), copies, F.lit(run_length))
        runs = rows.filter(copies > 0).withColumn("copy", F.explode(run_starts))
        if has_hot_keys:
            runs = runs.repartition(
                get_shuffle_partitions(rows.sparkSession), document_key(), "copy"
            )
        run_end = F.least(F.col("copy") + (run_length - 1), copies)
        return runs.withColumn("copy", F.explode(F.sequence("copy", run_end)))

    return apply_decisions(documents, decisions, replicate_rows, key_columns=["source"])


def _split_into_runs(documents: DataFrame, max_run_length: int) -> DataFrame:
    """Split identical rows into runs of at most `max_run_length`, with `size` and `repeats` per run."""
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size")
    return (
        documents.groupBy(document_key("source").alias("key"), size)
        .count()
        .selectExpr(
            "*", f"explode(sequence(0, (count - 1) DIV {max_run_length})) AS run"
        )
        .select(
            *("key", F.struct("key.source").alias("origin"), "size", "run"),
            F.expr(
                f"least(count - run * {max_run_length}, {max_run_length}) AS repeats"
            ),
        )
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Find the words per unit of weight that use up the budget, by water-filling.

    Each iteration either caps more sources or terminates.
    """
    level = 0.0
    while True:
        is_capped = F.col("weight") * level >= F.col("most")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("most"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - (capped_words or 0)) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _draw_balanced_sample(units: DataFrame, max_groups: int, fan_in: int) -> DataFrame:
    """Return the sampling units with every inclusion probability (`chance`) resolved to 0 or 1."""
    grouped = units.withColumns(
        {"source": F.col("key.source"), "group": F.pmod("draw", "groups")}
    )
    schema = grouped.schema.toNullable()
    sampled = materialize(
        grouped.groupBy("source", "group").applyInArrow(_sample_group, schema)
    )
    if max_groups == 1:
        return sampled
    is_undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    regrouped = sampled.filter(is_undecided).withColumn(
        "groups", F.ceil(F.col("groups") / fan_in)
    )
    return sampled.filter(~is_undecided).unionByName(
        _draw_balanced_sample(regrouped, -(-max_groups // fan_in), fan_in)
    )


def _sample_group(group: pa.Table) -> pa.Table:
    """Run the flight phase on a group, then the landing phase if it is the source's only group.

    Runs are expanded into individual rows.
    """
    group = group.sort_by([("draw", "ascending"), ("chance", "ascending")])
    group = group.take(np.repeat(np.arange(len(group)), group["repeats"].to_numpy()))
    sizes = group["size"].to_numpy().astype(float)
    random = np.random.default_rng(
        [group["draw"][0].as_py() % 2**64, group["groups"][0].as_py()]
    )
    probs = run_flight_phase(group["chance"].to_numpy(), sizes, random)
    if group["groups"][0].as_py() == 1:
        probs = run_landing_phase(probs, sizes, random)
    updated_columns = {"chance": probs, "repeats": np.ones(len(group), np.int64)}
    return pa.table(
        {name: updated_columns.get(name, group[name]) for name in group.column_names}
    )


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Resolve inclusion probabilities to 0 or 1 until at most `LANDING_UNITS` are undecided.

    Preserves the expected word and document totals and each probability's expectation. Any three
    units have a direction that satisfies both balancing constraints: the cross product of their
    sizes with (1, 1, 1). Each triple steps forward or backward along it until one reaches 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_UNITS:
        num_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = undecided[: 3 * num_triples].reshape(num_triples, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        slack = np.where(direction > 0, 1 - current, current)
        with np.errstate(divide="ignore"):
            max_forward, max_backward = (
                np.min(limit / abs(direction), axis=1) for limit in (slack, 1 - slack)
            )
        step = np.where(
            random.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            abs(updated - updated.round()) < _PROBABILITY_TOLERANCE,
            updated.round(),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Round the undecided probabilities to minimize the word count error.

    The document count stays within one of its expected value.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    roundings = (
        random.permutation(1 << len(undecided))[:, None] >> np.arange(len(undecided))
        & 1
    )
    deltas = roundings - probs[undecided]
    word_errors = np.where(
        abs(deltas.sum(axis=1)) <= 1, abs(deltas @ sizes[undecided]), np.inf
    )
    rounded = probs.copy()
    rounded[undecided] = roundings[np.argmin(word_errors)]
    return rounded
