import random
from collections import Counter

import pytest

from burdenhouse.operators.hierarchy import roll_up

RNG = random.Random(5)
HIERARCHY_CASES = {
    "deep chain": {node: node - 1 for node in range(300)},
    "star": {0: None, **dict.fromkeys(range(1, 300), 0)},
    "cycle of a power of two": {node: (node + 1) % 16 for node in range(40)},
    "long tail into a short cycle": {**{node: node + 1 for node in range(70)}, 70: 68},
    "own parent": {1: 1, 2: 1, 3: None},
    "random": {node: RNG.choice([None, 999, *range(200)]) for node in range(200)},
}


def reference_rollup(parents):
    totals = Counter()
    for start in parents:
        node, visited = start, set()
        while node in parents and node not in visited:
            visited.add(node)
            totals[node] += start - 20
            node = parents[node]
    return dict(totals)


def run_rollup(spark, parents):
    rows = [(node, parent, node - 20) for node, parent in parents.items()]
    nodes = spark.createDataFrame(rows, "id long, parent long, amount long")
    totals = roll_up(nodes, "id", "parent", ["amount"]).collect()
    assert len(totals) == len(parents)
    return dict(totals)


@pytest.mark.parametrize("shape", HIERARCHY_CASES)
def test_rollup_matches_reference_implementation(spark, shape):
    assert run_rollup(spark, HIERARCHY_CASES[shape]) == reference_rollup(
        HIERARCHY_CASES[shape]
    )


def test_rollup_handles_skewed_parent_without_broadcast(spark, as_if_large):
    assert run_rollup(spark, HIERARCHY_CASES["star"]) == reference_rollup(
        HIERARCHY_CASES["star"]
    )
