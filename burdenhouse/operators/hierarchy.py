"""Roll up amounts over a hierarchy of any depth, including one with cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burdenhouse.operators.skew import Lookup
from burdenhouse.operators.staging import materialize, release_scratch_tables

# Amounts on a cycle are summed repeatedly until it is detected, so widen them to avoid overflow.
_WIDE_DECIMAL_TYPE = "decimal(38,2)"


def roll_up(
    nodes: DataFrame, key: str, parent_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    """Sum each amount over every node and its descendants, counting each node once.

    A null or unknown parent marks a root. Amounts must be non-null with at most two decimal places.

    Uses pointer jumping: after n iterations, a node holds the sums over 2**n levels below it and
    points to its ancestor 2**n levels up. This takes about log2(depth) iterations with one row per
    node each, and never materializes the transitive closure. Nodes on a cycle get the total of
    all nodes that lead into that cycle.
    """
    initial_state = _init_ancestor_state(nodes, key, parent_col, amount_cols)
    num_nodes = initial_state.count()
    state = _propagate_to_ancestors(initial_state, num_nodes, amount_cols)
    acyclic_totals = state.filter("NOT reached").select("node", *amount_cols)
    cycle_totals = (
        initial_state.join(
            state.filter("cycle IS NOT NULL").select("node", "cycle"), "node"
        )
        .groupBy("cycle")
        .agg(*[F.sum(name).alias(name) for name in amount_cols])
    )
    cycle_member_totals = Lookup(cycle_totals, ["cycle"], num_nodes).join_to(
        state.filter("reached").select("node", "cycle")
    )
    return acyclic_totals.unionByName(cycle_member_totals.drop("cycle")).select(
        F.col("node").alias(key),
        *[F.col(name).cast(nodes.schema[name].dataType) for name in amount_cols],
    )


def find_cycle_members(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Return the nodes that are on a cycle, with that cycle's minimum key as `cycle`."""
    initial_state = _init_ancestor_state(nodes, key, parent_col, [])
    return (
        _propagate_to_ancestors(initial_state, initial_state.count(), [])
        .filter("reached")
        .select(F.col("node").alias(key), "cycle")
    )


def _init_ancestor_state(
    nodes: DataFrame, key: str, parent_col: str, amount_cols: Sequence[str]
) -> DataFrame:
    cast_exprs = [
        f"CAST({name} AS {_WIDE_DECIMAL_TYPE}) AS {name}" for name in amount_cols
    ]
    return materialize(
        nodes.selectExpr(
            f"{key} AS node",
            f"{parent_col} AS ancestor",
            f"{key} AS lowest",
            *cast_exprs,
        )
    )


def _propagate_to_ancestors(
    initial_state: DataFrame, num_nodes: int, amount_cols: Sequence[str]
) -> DataFrame:
    state = materialize(_pointer_jump(initial_state, num_nodes, amount_cols))
    while not state.filter("reached AND (lowered OR NOT reached_again)").isEmpty():
        prev_state = state
        state = materialize(_pointer_jump(state, num_nodes, amount_cols))
        release_scratch_tables(prev_state)
    return state


def _pointer_jump(
    state: DataFrame, num_nodes: int, amount_cols: Sequence[str]
) -> DataFrame:
    """Add each node's sums to its ancestor, then point the node at its ancestor's ancestor.

    `lowest` is the minimum key on the upward path. The set of nodes `reached` as an ancestor
    shrinks with each iteration until only cycle members remain. Once `lowest` has converged on
    those nodes, it identifies the `cycle` that a node leads to.
    """
    ancestors = state.selectExpr(
        "node AS ancestor", "ancestor AS next_ancestor", "lowest AS cycle"
    )
    joined = Lookup(ancestors, ["ancestor"], num_nodes).join_to(
        state.select("node", "ancestor", "lowest", *amount_cols), "left"
    )
    agg_exprs = (
        "max(next_ancestor) FILTER (WHERE hops = 0) AS ancestor",
        "max(least(lowest, cycle)) FILTER (WHERE hops = 0) AS lowest",
        "max(cycle) FILTER (WHERE hops = 0) AS cycle",
        "bool_or(hops = 0 AND cycle < lowest) AS lowered",
        "bool_or(hops = 1) AS reached",
        "bool_or(hops = 2) AS reached_again",
        *(f"sum({name}) FILTER (WHERE hops < 2) AS {name}" for name in amount_cols),
    )
    return (
        joined.selectExpr(
            "*", "posexplode(array(node, ancestor, next_ancestor)) AS (hops, target)"
        )
        .filter("target IS NOT NULL")
        .groupBy(F.col("target").alias("node"))
        .agg(*map(F.expr, agg_exprs))
        .filter("lowest IS NOT NULL")
    )
