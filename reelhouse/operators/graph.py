"""Graph algorithms as iterative DataFrame jobs.

Both algorithms iterate joins and aggregations until they converge. Every
few rounds the working table is checkpointed to the shared checkpoint folder,
which cuts the lineage (so plans stay small and a lost executor recomputes at
most a few rounds) and gives later rounds a materialised input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import MAX_BROADCAST_ROWS
from reelhouse.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    A group of k members yields k - 1 edges, not k^2 / 2, and the group
    minimum comes from a two-phase aggregation, so a huge group is cheap.
    """
    m = members.select(F.col(node).alias("node"), F.col(group).alias("grp")).where(F.col("grp").isNotNull())
    mins = m.groupBy("grp").agg(F.min("node").alias("root"))
    return m.join(mins, "grp").where(F.col("node") != F.col("root")).select(
        F.col("node").alias("src"), F.col("root").alias("dst")
    )


def _hook(edges: DataFrame, onto_smaller: bool) -> DataFrame:
    """One star step over undirected edges held as (src, dst) with src > dst.

    The large step hooks every larger neighbour of a node, the small step
    every smaller neighbour and the node itself, to the smallest node among
    the node and those neighbours. Neither step adds edges or parts a component.
    """
    if onto_smaller:
        seen = edges
    else:
        seen = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = seen.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    if onto_smaller:
        hooked = edges.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        hooked = hooked.unionByName(lowest.select("src", F.col("low").alias("dst")))
    else:
        hooked = edges.select(F.col("dst").alias("at"), F.col("src").alias("node")).join(
            lowest.withColumnRenamed("src", "at"), "at"
        ).select(F.col("node").alias("src"), F.col("low").alias("dst"))
    return hooked.where(F.col("src") > F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; a component is named by its
    smallest node. Self-links count as nodes of their own; NULL ends are ignored.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until the
    edges are stars around each component's smallest node. The number of
    rounds grows with the logarithm of the graph, whatever the order of ids
    along a chain, and no step makes more edges than it was given. A round's
    joins are keyed by node with one row per node on one side, so a hub's
    edges can be split over tasks.
    """
    ends = edges.where("src IS NOT NULL AND dst IS NOT NULL").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    ends = _cut(ends.distinct())
    links = ends.where("src > dst")
    before = None
    while True:
        links = _cut(_hook(_hook(links, onto_smaller=False), onto_smaller=True))
        # The edge set itself is the state: equal count and hash sum of two
        # rounds means that nothing moved.
        after = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    nodes = ends.select(F.col("src").alias("node")).unionByName(ends.select(F.col("dst").alias("node"))).distinct()
    return nodes.join(links.select(F.col("src").alias("node"), "dst"), "node", "left").select(
        "node", F.coalesce("dst", "node").alias("component")
    )


def chebyshev_weights(rho: float, rounds: int) -> list[float]:
    """Chebyshev semi-iterative weights for a fixed-point iteration whose
    operator has a real spectrum in [-rho, rho] (Golub and Varga, 1961)."""
    weights = [1.0]
    if rounds > 1:
        weights.append(1.0 / (1.0 - rho * rho / 2.0))
    while len(weights) < rounds:
        weights.append(1.0 / (1.0 - rho * rho * weights[-1] / 4.0))
    return weights


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 2000,
    check_every: int = 5,
) -> DataFrame:
    """PageRank on an undirected weighted graph given as (a, b, w) rows, one per edge.

    score(i) = (1 - damping) / N + damping * sum_j score(j) * w(i, j) / W(j),
    with W(j) the total weight at j. Every node has an edge, so no score leaks
    and the scores stay a distribution.

    The transition matrix of an undirected graph is similar to a symmetric
    one, so its spectrum is real and the fixed-point iteration is accelerated
    with Chebyshev weights: x(k+1) = w(k+1) * (G x(k) + c - x(k-1)) + x(k-1).
    That needs about a third of the rounds of the plain power method for the
    same tolerance, and each weighted step still sums to one.

    The transition table plus one identity row per node is hash-partitioned by
    destination once and checkpointed. Each round joins it with the state
    (node, current, previous) - broadcast when the node count is within the
    broadcast bound - and aggregates per destination, which the partitioning
    already groups, so a round shuffles nothing and reads the previous state
    once. Rounds run lazily in groups of ``check_every``; each group ends with
    a checkpoint and measures the last round's total (L1) change, and
    iteration stops once it is below ``tolerance``.
    """
    directed = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w").unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w")
    )
    out_weight = _cut(directed.groupBy("src").agg(F.sum("w").alias("total")))
    n = out_weight.count()
    base = (1.0 - damping) / n
    moves = directed.join(out_weight, "src").select(
        "src", "dst", (F.col("w") / F.col("total")).alias("share"), F.lit(False).alias("own")
    )
    selves = out_weight.select(
        F.col("src"), F.col("src").alias("dst"), F.lit(0.0).alias("share"), F.lit(True).alias("own")
    )
    transitions = _cut(moves.unionByName(selves).repartition("dst"))
    grand_total = out_weight.agg(F.sum("total")).first()[0]
    start = F.col("total") / F.lit(grand_total)
    state = _cut(out_weight.select(F.col("src").alias("node"), start.alias("cur"), start.alias("prev")))
    small = n <= MAX_BROADCAST_ROWS
    weights = chebyshev_weights(damping, max_rounds)
    for round_no in range(1, max_rounds + 1):
        current = F.broadcast(state) if small else state
        sums = (
            transitions.join(current, transitions.src == current.node)
            .groupBy("dst")
            .agg(
                F.sum(F.col("cur") * F.col("share")).alias("flow"),
                F.max(F.when(F.col("own"), F.col("cur"))).alias("cur"),
                F.max(F.when(F.col("own"), F.col("prev"))).alias("prev"),
            )
        )
        w = weights[round_no - 1]
        stepped = F.lit(base) + F.lit(damping) * F.col("flow")
        nxt = sums.select(
            F.col("dst").alias("node"),
            (F.lit(w) * (stepped - F.col("prev")) + F.col("prev")).alias("cur"),
            F.col("cur").alias("prev"),
        )
        if round_no % check_every == 0:
            nxt = _cut(nxt)
            change = nxt.agg(F.sum(F.abs(F.col("cur") - F.col("prev")))).first()[0]
            if change < tolerance:
                return nxt.select("node", F.col("cur").alias("score"))
        state = nxt
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
