"""Iterative graph algorithms implemented with joins and aggregations.

Each iteration is materialized to a table, which truncates lineage and tolerates executor loss.
Adjacency lists are never collected into one row, so a hub costs no more than its edges.
"""

from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.functions.logic import null_safe_isin
from wardstar.functions.numbers import zero_if_null
from wardstar.operators.ranking import with_group_total
from wardstar.operators.rows import collect_scalar, union_all
from wardstar.operators.skew import (
    SALT,
    hot_keys,
    salted_join,
    replicate_hot_keys,
    with_salt,
)
from wardstar.sources.scratch import IterationState, materialize, materialize_result


def find_roots(forest: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, following ``parent`` until it is null.

    Uses pointer jumping: each iteration replaces an unresolved node's pointer with its target's
    pointer. The distance covered doubles, so a path of length n takes O(log n) iterations.
    """
    pointers = materialize(
        forest.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            F.isnotnull("parent").cast("bigint").alias("depth"),
            F.isnull("parent").alias("done"),
        )
    )
    resolved = []
    while not (unresolved := pointers.filter(~F.col("done"))).isEmpty():
        targets = union_all([*resolved, pointers]).toDF(
            "root", "onward", "distance", "arrived"
        )
        next_pointers = unresolved.join(targets, "root").select(
            "node", "onward", F.col("depth") + F.col("distance"), "arrived"
        )
        resolved.append(pointers.filter("done"))
        pointers = materialize(next_pointers.toDF(*pointers.columns))
    return union_all([*resolved, pointers]).drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``src``/``dst`` edges with the lowest node of its ``component``.

    Each phase links every node to its lowest neighbour and contracts the resulting trees into their
    roots. Every two phases at least halve the number of nodes that still have edges.
    """

    def contract_graph() -> DataFrame:
        state = IterationState(edges.sparkSession)
        remaining_edges = state.materialize(_canonicalize_edges(edges))
        roots = _link_to_min_neighbour(remaining_edges)
        components = roots.withColumnRenamed("root", "component")
        while True:
            contracted_edges = _relabel(
                _relabel(remaining_edges, "src", roots), "dst", roots
            )
            remaining_edges = state.materialize(
                _canonicalize_edges(contracted_edges).distinct()
            )
            if remaining_edges.isEmpty():
                return components.select("node", "component")
            roots = _link_to_min_neighbour(remaining_edges)
            components = _relabel(components, "component", roots)

    return materialize_result(edges.sparkSession, contract_graph)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from ``src``, ``dst``, ``weight`` edges.

    A score is the sum of incoming contributions plus a uniform term for teleportation and dangling
    nodes. Because scores sum to 1, that term can be derived from the total contribution, so each
    iteration needs one join and one aggregation. The edges are partitioned by the join key once
    and cached. Spark recomputes lost partitions from the materialized edge table.
    """
    num_nodes = nodes.count()
    with_out_weight = with_group_total(edges, "src", "dst", "outgoing", "weight")
    damped_weight = (damping * F.col("weight") / F.col("outgoing")).alias("passed_on")
    links = materialize(
        with_out_weight.select(F.col("src").alias("node"), "dst", damped_weight)
    )
    hubs = hot_keys(links, "node")
    is_hub = null_safe_isin("node", hubs)
    join_keys = ["node", SALT] if hubs else ["node"]
    links = (
        with_salt(links, is_hub, by="dst")
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    zero_contribs = nodes.select("node", F.lit(0.0).alias("received"))
    received, total_received, state = (
        zero_contribs,
        0.0,
        IterationState(nodes.sparkSession),
    )

    def current_score() -> Column:
        return F.col("received") + (1 - total_received) / max(num_nodes, 1)

    links.persist()
    try:
        for _ in range(iterations):
            joined = links.join(replicate_hot_keys(received, is_hub), join_keys)
            contribs = zero_contribs.union(
                joined.select("dst", F.col("passed_on") * current_score())
            )
            received = state.materialize(
                contribs.groupBy("node").sum("received").toDF(*contribs.columns)
            )
            total_received = collect_scalar(received, zero_if_null(F.sum("received")))
    finally:
        links.unpersist()
    return received.select("node", current_score().alias("score"))


def detect_communities(
    edges: DataFrame, min_gain: float = 0.01, seed: int = 0
) -> DataFrame:
    """Assign each ``node`` of a weighted graph to a ``community`` by optimizing modularity.

    Runs the local moving phase of the Louvain method for all nodes in parallel. Stops when an
    iteration improves modularity by no more than ``min_gain``. Edges are treated as undirected,
    and each community is labelled with its lowest node.
    """
    reversed_edges = edges.select("dst", "src", "weight")
    links = materialize(edges.select("src", "dst", "weight").union(reversed_edges))
    total_weight = collect_scalar(links, F.sum("weight"))
    hubs = hot_keys(links, "src")
    degrees = links.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    members = degrees.withColumn("community", F.col("node"))
    best_members = members
    best_modularity = -1.0
    state = IterationState(edges.sparkSession, keep=2)
    for iteration in count() if total_weight else ():
        coin_flip = F.xxhash64(F.lit(seed + iteration), "node") > 0
        members = state.materialize(
            _find_best_moves(members, links, hubs, total_weight, coin_flip)
        )
        modularity = collect_scalar(members, F.sum("modularity"))
        gain = modularity - best_modularity
        if gain > 0:
            best_members = members
            best_modularity = modularity
        if gain <= max(min_gain, 0):
            break
        members = members.select("node", "degree", F.col("move_to").alias("community"))
    labels = materialize(
        best_members.groupBy("community").agg(F.min("node").alias("name"))
    )
    return best_members.join(labels, "community").select(
        "node", F.col("name").alias("community")
    )


def _find_best_moves(
    members: DataFrame,
    links: DataFrame,
    hubs: Collection,
    total_weight: int,
    coin_flip: Column,
) -> DataFrame:
    """Find each node's best neighbouring community and its contribution to current modularity.

    Salting spreads a hub's candidates across tasks, and partial aggregation shuffles only the best
    candidate from each task.
    """
    with_volume = with_group_total(members, "community", "node", "volume", "degree")
    neighbours = with_volume.select(F.col("node").alias("dst"), "community", "volume")
    neighbour_links = salted_join(
        links, neighbours, "dst", hubs, by="src"
    ).withColumnRenamed("src", "node")
    candidates = (
        union_all([neighbour_links, with_volume.select("node", "community", "volume")])
        .groupBy("node", F.col("community").alias("option"), "volume")
        .agg(zero_if_null(F.sum("weight")).alias("weight"))
    )
    candidates = salted_join(candidates, members, "node", hubs, by="option")
    degree, volume = F.col("degree"), F.col("volume")
    is_current = F.col("option") == F.col("community")
    volume_without_node = volume - F.when(is_current, degree).otherwise(0)
    gain = F.col("weight") - degree * (volume_without_node / total_weight)
    node_modularity = (
        F.col("weight") - degree * (volume / total_weight)
    ) / total_weight
    best_moves = candidates.groupBy("node", "degree", "community").agg(
        F.max_by(
            F.struct("volume", "option"), F.struct(gain, is_current, "option")
        ).alias("best"),
        F.max(F.when(is_current, F.struct("volume", "option"))).alias("own"),
        F.max(F.when(is_current, node_modularity)).alias("modularity"),
    )
    # Two nodes moving to each other's community would just swap. To avoid oscillation, a node moves
    # to a smaller community only if it is not a singleton, and then only with 50% probability.
    should_move = (F.col("best") > F.col("own")) | (
        (F.col("own.volume") > degree) & coin_flip
    )
    move_to = F.when(should_move, F.col("best.option")).otherwise(F.col("community"))
    return best_moves.select(
        "node", "degree", "community", move_to.alias("move_to"), "modularity"
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``src < dst``."""
    ordered = edges.select(F.least("src", "dst"), F.greatest("src", "dst")).toDF(
        "src", "dst"
    )
    return ordered.filter("src < dst")


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("src", "dst")).alias("node"), "src")
    parents = endpoints.groupBy("node").agg(
        F.nullif(F.min("src"), F.col("node")).alias("parent")
    )
    return find_roots(parents).drop("depth")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", column), column, "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")
