"""Cluster similar sets from LSH-banded signatures, using only DataFrame operations.

Two sets are connected by an edge if they share a bucket and their exact Jaccard similarity meets
the threshold. Clusters are the connected components of that graph, but a pair is compared only
while its two sets may still be in different clusters:

1. Compare every set with the centre of each of its buckets. This clusters a group of near
   duplicates in time linear in its size.
2. In buckets that still span several clusters, compare the sets outside the largest cluster
   with the sets in other clusters. Two exact bounds prune the candidates first. In large buckets,
   one drops every set with too many unique elements, such as a text that only shares
   boilerplate. The other drops pairs whose parity bitmaps differ in too many bits.

Buckets are never collected, capped or sampled, and edges and clusters stay on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burdenhouse.functions.numbers import bit_mask
from burdenhouse.operators.staging import (
    evaluate_once,
    materialize,
    release_scratch_tables,
)
from burdenhouse.session import return_freed_memory

_ROUNDING_TOLERANCE = 1e-9
# The bitmap is stored in scalar columns, few enough for the JVM to compile the join that reads them.
_PARITY_COLUMNS = [f"parity{word}" for word in range(24)]


def cluster_similar_sets(
    signatures: DataFrame,
    fetch_contents: Callable[[DataFrame], DataFrame],
    elements: Callable[[Column], Column],
    threshold: float,
    large_bucket_threshold: int = 16,
) -> DataFrame:
    """Return `id` and `root`, the lowest id in its cluster, for every non-root set.

    `signatures` is a table with the `buckets` and the number of `copies` of each distinct `id`.
    `fetch_contents` adds `content` to a DataFrame of ids, and `elements` converts that to an array
    of hashes, which may contain duplicates. Buckets with more than `large_bucket_threshold`
    members get extra pruning, which does not affect the result.
    """
    members = _get_bucket_members(signatures)
    contents = materialize(
        fetch_contents(aggregate_by_key(members, "id", F.count("*")).select("id"))
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _similar_pairs(pairs, contents, elements, threshold)

    non_centres = members.filter(F.col("id") != F.col("centre"))
    initial_clusters = union_find(verify_pairs(non_centres.select("id", "centre")))
    unresolved = _find_unresolved_members(non_centres, initial_clusters)
    clusters = initial_clusters
    if not unresolved.isEmpty():
        candidates = _filter_candidates(
            _with_overlap_bounds(
                unresolved, contents, elements, large_bucket_threshold
            ),
            threshold,
        )
        clusters = union_find(
            verify_pairs(_generate_candidate_pairs(candidates, threshold)).union(
                initial_clusters
            )
        )
        release_scratch_tables(candidates)
    release_scratch_tables(members, contents, unresolved)
    return clusters


def union_find(edges: DataFrame) -> DataFrame:
    """Compute connected components from a DataFrame of two id columns.

    Returns `id` and `root`, the lowest id in its component. Edges point from the higher id to the
    lower, and a node's parent is the lowest id it points to. Each iteration repoints a node to its
    grandparent and replaces its other edges with edges between the two parents. Path lengths
    halve each time, so the number of iterations is logarithmic in the path length.
    """
    edges = materialize(_orient_edges(edges, *edges.columns))
    while True:
        parents = aggregate_by_key(edges, "id", F.min("root").alias("parent"))
        root_parents = parents.select(
            F.col("id").alias("root"), F.col("parent").alias("above")
        )
        is_parent = F.col("root") == F.col("parent")
        rewired_edges = (
            edges.join(parents, "id")
            .join(root_parents, "root", "left")
            .select(
                F.when(is_parent, F.col("id")).otherwise(F.col("parent")).alias("one"),
                F.coalesce("above", "root").alias("other"),
                (~is_parent | F.col("above").isNotNull()).alias("moved"),
            )
        )
        next_edges = materialize(
            _orient_edges(rewired_edges, "one", "other", "moved")
            .groupBy("id", "root")
            .agg(F.max("moved").alias("moved"))
        )
        release_scratch_tables(edges)
        return_freed_memory(edges.sparkSession)
        edges = next_edges
        if edges.filter("moved").isEmpty():
            return edges.select("id", "root")


def with_roots(rows: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the cluster `root` of each row's `id`."""
    return rows.join(clusters, "id", "left").withColumn(
        "root", F.coalesce("root", "id")
    )


def aggregate_by_key(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by a bigint key, for joining back to rows that may be skewed on that key.

    Adaptive query execution splits a hot key only if both sides of the join come directly from a
    shuffle. Grouping by the key's bitwise complement forces a separate shuffle of the aggregates.
    """
    grouped = rows.groupBy(F.bitwise_not(key).alias(key)).agg(*aggregates)
    return grouped.withColumn(key, F.bitwise_not(key))


def _orient_edges(
    pairs: DataFrame, left_col: str, right_col: str, *extra_cols: str
) -> DataFrame:
    return pairs.filter(F.col(left_col) != F.col(right_col)).select(
        F.greatest(left_col, right_col).alias("id"),
        F.least(left_col, right_col).alias("root"),
        *extra_cols,
    )


def _get_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return `bucket`, `id` and `centre` for buckets with at least two members.

    The centre is the most likely original: the member whose shared buckets have the largest total
    size, with ties broken by the number of copies.
    """
    entries = signatures.select("id", "copies", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centre_score = F.struct(
        F.sum("count").over(Window.partitionBy("id")), "copies"
    ).alias("company")
    members = materialize(
        entries.join(shared_buckets.hint("shuffle_hash"), "bucket").select(
            "bucket", "id", centre_score
        )
    )
    centres = aggregate_by_key(
        members, "bucket", F.max(F.struct("company", "id"))["id"].alias("centre")
    )
    members_with_centre = materialize(members.join(centres, "bucket").drop("company"))
    release_scratch_tables(shared_buckets, members)
    return members_with_centre


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    return (
        overlap * (1 + threshold)
        >= threshold * (size + other_size) - _ROUNDING_TOLERANCE
    )


def _similar_pairs(
    pairs: DataFrame,
    contents: DataFrame,
    elements: Callable[[Column], Column],
    threshold: float,
) -> DataFrame:
    set_exprs = {name: elements(F.col(f"{name}_content")) for name in ("one", "other")}
    size_exprs = {f"{name}_size": F.size(F.array_distinct(name)) for name in set_exprs}

    def meets_threshold(size: Column, other_size: Column) -> Column:
        return _meets_jaccard_threshold(
            size + other_size - F.col("union_size"), size, other_size, threshold
        )

    return (
        _orient_edges(pairs, *pairs.columns)
        .distinct()
        .join(contents.select("id", F.col("content").alias("one_content")), "id")
        .join(contents.selectExpr("id AS root", "content AS other_content"), "root")
        .select("id", "root", evaluate_once(**set_exprs))
        .select("*", evaluate_once(union_size=F.size(F.array_union(*set_exprs))))
        # Counting duplicates can only overestimate similarity, so it is safe as a cheap prefilter.
        .filter(meets_threshold(*map(F.size, set_exprs)))
        .select("id", "root", "union_size", evaluate_once(**size_exprs))
        .filter(meets_threshold(*map(F.col, size_exprs)))
        .select("id", "root")
    )


def _find_unresolved_members(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return members of multi-cluster buckets, with the member count and largest (`main`) cluster."""
    labelled = with_roots(members.select("bucket", "id"), clusters)
    unresolved_buckets = aggregate_by_key(
        labelled.groupBy("bucket", "root").count(),
        "bucket",
        F.count("*").alias("classes"),
        F.sum("count").alias("members"),
        F.max(F.struct("count", "root"))["root"].alias("main"),
    ).filter(F.col("classes") > 1)
    return materialize(labelled.join(unresolved_buckets.drop("classes"), "bucket"))


def _with_overlap_bounds(
    unresolved: DataFrame,
    contents: DataFrame,
    elements: Callable[[Column], Column],
    large_bucket_threshold: int,
) -> DataFrame:
    """Add each set's `size`, its parity bitmap, and `share`, an upper bound on its overlap.

    Each element flips one bit of the parity bitmap, so the Hamming distance between two bitmaps is
    a lower bound on the size of the sets' symmetric difference. Elements unique to one set are
    counted in large buckets only.
    """
    is_large_bucket = F.col("members") > large_bucket_threshold
    unresolved_ids = unresolved.groupBy("id").agg(
        F.bool_or(is_large_bucket).alias("crowded")
    )
    set_elements = (
        contents.join(unresolved_ids, "id")
        .select("id", "crowded", evaluate_once(elements=elements(F.col("content"))))
        .select(
            "id", "crowded", F.explode(F.array_distinct("elements")).alias("element")
        )
    )
    unique_counts = (
        set_elements.filter("crowded")
        .groupBy("element")
        .agg(F.count("*").alias("holders"), F.min("id").alias("id"))
        .filter(F.col("holders") == 1)
        .groupBy("id")
        .agg(F.count("*").alias("own"))
    )
    word_index = F.expr(f"pmod(element >> 6, {len(_PARITY_COLUMNS)})")
    mask = bit_mask(F.expr("int(element & 63)"))
    parity_exprs = [
        F.expr(f"bit_xor(if(word = {n}, bits, 0)) {name}")
        for n, name in enumerate(_PARITY_COLUMNS)
    ]
    bounds = (
        # Each element updates only one bitmap word; the words are pivoted into columns afterwards.
        set_elements.groupBy("id", word_index.alias("word"))
        .agg(F.count("*").alias("size"), F.bit_xor(mask).alias("bits"))
        .groupBy("id")
        .agg(F.sum("size").alias("size"), *parity_exprs)
        .join(unique_counts, "id", "left")
        .fillna(0)
    )
    max_overlap = F.col("size") - F.when(is_large_bucket, F.col("own")).otherwise(0)
    return materialize(unresolved.join(bounds, "id").withColumn("share", max_overlap))


def _filter_candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Materialize the members that could meet the threshold against a set of best-case size.

    Adds `buckets`, the list of all buckets in which the member is still a candidate.
    """
    min_sizes = aggregate_by_key(members, "bucket", F.min("size").alias("smallest"))
    is_candidate = _meets_jaccard_threshold(
        F.col("share"), F.col("size"), F.greatest("smallest", "share"), threshold
    )
    buckets = F.collect_list("bucket").over(Window.partitionBy("id")).alias("buckets")
    candidates = materialize(
        members.join(min_sizes, "bucket").filter(is_candidate).select("*", buckets)
    )
    release_scratch_tables(members)
    return candidates


def _generate_candidate_pairs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return cross-cluster pairs that pass the overlap bounds, each from one bucket only."""

    def may_meet_threshold(overlap: Column) -> Column:
        return _meets_jaccard_threshold(
            overlap, F.col("size"), F.col("other_size"), threshold
        )

    comparison_cols = ("id", "root", "size", "share", "buckets", *_PARITY_COLUMNS)
    other_candidates = candidates.selectExpr(
        "bucket", *(f"{name} AS other_{name}" for name in comparison_cols)
    )
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _PARITY_COLUMNS
    )
    return (
        candidates.filter("root != main")
        .join(other_candidates, "bucket")
        .filter("other_root = main OR other_root > root")
        .filter(may_meet_threshold(F.least("share", "other_share")))
        .filter(
            may_meet_threshold(F.expr(f"(size + other_size - ({hamming_sql})) / 2"))
        )
        .filter("bucket = array_min(array_intersect(buckets, other_buckets))")
        .select("id", "other_id")
    )
