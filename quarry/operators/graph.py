"""Iterative graph operators on edge tables: connected components and PageRank.

Both iterate as DataFrame joins and aggregates. The edge table is salted and
hash partitioned once and checkpointed: the edges of a node with a huge degree
(a bar that a third of all drinkers visit) get a salt from a hash of their
destination and that node's value is repeated once per salt, so its edges are
spread over ``salts`` tasks instead of one; other nodes are not repeated. Every
iteration's result is checkpointed too (in the session's checkpoint folder),
which cuts the lineage so a lost executor recomputes at most one iteration and
the plan stays small. Each iteration needs one small action to test
convergence; no vertex or edge data is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def _both_directions(edges: DataFrame) -> DataFrame:
    fwd = edges.select(F.col("src"), F.col("dst"))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return fwd.unionByName(back).where(F.col("src") != F.col("dst")).distinct()


EDGES_PER_PARTITION = 500_000


def _partitions(edges: DataFrame) -> int:
    """Partitions for the iteration tables: one per ``EDGES_PER_PARTITION`` edges, so they keep their
    size as the graph grows and a small graph does not pay for hundreds of near-empty tasks per round."""
    return max(1, -(-edges.count() // EDGES_PER_PARTITION))


def _salted_edges(edges: DataFrame, salts: int, parts: int) -> tuple[DataFrame, DataFrame]:
    """Salted edges, hash partitioned by ``(src, salt)`` and checkpointed, and the hot sources.

    A source is hot when it holds more than ``1 / (2 * parts)`` of all edges;
    there are fewer than ``2 * parts`` such nodes, so the hot set has a fixed
    bound and is broadcast. A hot source's edges get a salt from a hash of the
    destination; every other edge has salt 0.
    """
    total = edges.count()
    limit = max(1, total // (2 * parts))
    hot = cut_lineage(
        edges.groupBy("src").agg(F.count(F.lit(1)).alias("__deg")).where(F.col("__deg") > limit).select("src")
    )
    salt = F.when(F.col("__hot"), F.pmod(F.xxhash64("dst"), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    flagged = edges.join(F.broadcast(hot.withColumn("__hot", F.lit(True))), "src", "left").withColumn(
        "__hot", F.coalesce("__hot", F.lit(False))
    )
    salted = flagged.withColumn("salt", salt).drop("__hot")
    return cut_lineage(salted.repartition(parts, "src", "salt")), hot


def _per_salt(values: DataFrame, key: str, salts: int, hot: DataFrame) -> DataFrame:
    """Vertex values keyed for salted edges: hot nodes repeated once per salt, others once."""
    marked = values.withColumnRenamed(key, "src").join(
        F.broadcast(hot.withColumn("__hot", F.lit(True))), "src", "left"
    )
    top = F.when(F.col("__hot"), F.lit(salts - 1)).otherwise(F.lit(0))
    return marked.withColumn("salt", F.explode(F.sequence(F.lit(0), top))).drop("__hot")


def connected_components(edges: DataFrame, salts: int = 8) -> DataFrame:
    """``(node, component)`` for an undirected graph given as ``(src, dst)`` rows.

    ``component`` is the smallest node id (binary string order) in the node's
    component. Min-label propagation along edges alternates with pointer
    jumping (a node adopts its label's label), which shortens long chains to a
    logarithmic number of rounds. It runs until no label changes; labels only
    fall, so it ends.
    """
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    adjacency = _both_directions(edges)
    parts = _partitions(adjacency)
    adjacency, hot = _salted_edges(adjacency, salts, parts)

    labels = nodes.join(
        adjacency.groupBy("src").agg(F.min("dst").alias("__m")), nodes["node"] == F.col("src"), "left"
    ).select("node", F.least(F.col("node"), F.coalesce(F.col("__m"), F.col("node"))).alias("label"))
    labels = cut_lineage(labels.repartition(parts, "node"))

    changed = 1
    while changed:
        spread = (
            adjacency.join(_per_salt(labels, "node", salts, hot), ["src", "salt"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("__nbr"))
        )
        step = labels.join(spread, "node", "left").select(
            "node", F.least("label", F.coalesce("__nbr", "label")).alias("label"), F.col("label").alias("__old")
        )
        parent = step.select(F.col("node").alias("__p"), F.col("label").alias("__pl"))
        jumped = step.join(parent, step["label"] == parent["__p"], "left").select(
            "node", F.least("label", F.coalesce("__pl", "label")).alias("label"), "__old"
        )
        jumped = cut_lineage(jumped.repartition(parts, "node"))
        changed = jumped.where(F.col("label") != F.col("__old")).limit(1).count()
        labels = jumped.select("node", "label")
    return labels.select("node", F.col("label").alias("component"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    initial: DataFrame | None = None,
    steps_per_checkpoint: int = 8,
    salts: int = 8,
) -> DataFrame:
    """``(node, score)``: PageRank of a directed graph given as ``(src, dst)`` rows.

    A node passes ``damping`` times its score equally along its out-edges; the
    rest, and the whole score of nodes without out-edges, is spread evenly over
    all N nodes, so scores sum to 1. Power iteration from ``initial`` (a
    ``(node, score)`` start vector; uniform by default) runs until the L1 change
    across one checkpointed block of steps is below ``tolerance``.

    Without dangling nodes each step reads the previous vector once, so several
    steps are chained in one plan between checkpoints; with dangling nodes each
    step also needs their total mass and is checkpointed on its own.
    """
    e = edges.select("src", "dst").distinct()
    parts = _partitions(e)
    degree = e.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    all_nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = cut_lineage(
        all_nodes.join(degree.select(F.col("src").alias("node"), "__deg"), "node", "left")
        .select("node", F.col("__deg").isNull().alias("dangling"))
        .repartition(parts, "node")
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    has_dangling = nodes.where("dangling").limit(1).count() > 0
    weighted, hot = _salted_edges(
        e.join(degree, "src").select("src", "dst", (F.lit(1.0) / F.col("__deg")).alias("w")), salts, parts
    )
    base = F.lit((1.0 - damping) / n)
    if initial is None:
        ranks = nodes.select("node", F.lit(1.0 / n).alias("score"))
    else:
        ranks = nodes.join(initial.select("node", "score"), "node", "left").select(
            "node", F.coalesce("score", F.lit(0.0)).alias("score")
        )
    ranks = cut_lineage(ranks.repartition(parts, "node"))
    block = 1 if has_dangling else max(1, steps_per_checkpoint)
    delta = tolerance
    while delta >= tolerance:
        cur = ranks
        for _ in range(block):
            contrib = (
                weighted.join(_per_salt(cur, "node", salts, hot), ["src", "salt"])
                .groupBy(F.col("dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("w")).alias("__c"))
            )
            spread = F.coalesce(F.col("__c"), F.lit(0.0))
            nxt = nodes.select("node").join(contrib, "node", "left")
            if has_dangling:
                mass = cur.join(nodes.where("dangling").select("node"), "node").agg(
                    F.coalesce(F.sum("score"), F.lit(0.0)).alias("__dm")
                )
                nxt = nxt.crossJoin(F.broadcast(mass))
                spread = spread + F.col("__dm") / F.lit(n)
            cur = nxt.select("node", (base + F.lit(damping) * spread).alias("score"))
        cur = cut_lineage(cur.repartition(parts, "node"))
        delta = (
            cur.join(ranks.withColumnRenamed("score", "__old"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("__old"))))
            .first()[0]
            or 0.0
        )
        ranks = cur
    return ranks


def bipartite_start(edges: DataFrame, side: str, component: str, damping: float = 0.85) -> DataFrame:
    """Start vector for PageRank on a symmetric bipartite graph.

    ``edges`` hold ``(src, dst)`` in both directions; ``side`` names a boolean
    column of the source node's side and ``component`` its connected component.
    At the fixed point a component C holds mass |C|/N, split between its sides A
    and B as ``c (|A| + d |B|) / (1 - d^2)`` and ``c (|B| + d |A|) / (1 - d^2)``
    with ``c = (1 - d) / N`` (all mass of one side flows to the other). Giving
    each side exactly that mass, spread by degree, removes every error mode with
    eigenvalue +1 or -1, so power iteration only has to damp the fast modes.
    """
    deg = edges.groupBy("src", side, component).agg(F.count(F.lit(1)).alias("__deg"))
    per_side = deg.groupBy(component, side).agg(F.count(F.lit(1)).alias("__nodes"), F.sum("__deg").alias("__edges"))
    per_comp = (
        per_side.groupBy(component)
        .agg(
            F.sum(F.when(F.col(side), F.col("__nodes")).otherwise(0)).alias("__a"),
            F.sum(F.when(~F.col(side), F.col("__nodes")).otherwise(0)).alias("__b"),
            F.sum(F.when(F.col(side), F.col("__edges")).otherwise(0)).alias("__ea"),
            F.sum(F.when(~F.col(side), F.col("__edges")).otherwise(0)).alias("__eb"),
        )
    )
    total = per_comp.agg((F.sum("__a") + F.sum("__b")).alias("__total"))
    per_comp = per_comp.crossJoin(F.broadcast(total))
    d = F.lit(damping)
    c = F.lit(1.0 - damping) / F.col("__total")
    per_comp = per_comp.select(
        component,
        (c * (F.col("__a") + d * F.col("__b")) / (1 - d * d) / F.col("__ea")).alias("__pa"),
        (c * (F.col("__b") + d * F.col("__a")) / (1 - d * d) / F.col("__eb")).alias("__pb"),
    )
    return deg.join(per_comp, component).select(
        F.col("src").alias("node"),
        (F.col("__deg") * F.when(F.col(side), F.col("__pa")).otherwise(F.col("__pb"))).alias("score"),
    )
