"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate as Spark jobs over the edge table; nothing but a convergence number reaches
the driver. Each iteration's result is written to the session's checkpoint folder, which
cuts the lineage so a lost executor recomputes one round, not the whole history.

Connected components follow the alternating large-star / small-star method of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014): every round groups edges
by node and re-points them at the smallest node seen, converging in O(log^2 n) rounds.
Hubs (a node with a third of all edges) are handled by the aggregation's partial step and
by AQE's skew-join splitting; no step gathers a node's neighbours into one list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lineflow.session import materialize


def _undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge, self-loops removed, duplicates removed."""
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(nbr: DataFrame) -> DataFrame:
    mins = nbr.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = nbr.where(F.col("v") > F.col("u")).join(mins, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    return out


def _small_star(nbr: DataFrame) -> DataFrame:
    lower = nbr.where(F.col("v") < F.col("u"))
    mins = lower.groupBy("u").agg(F.min("v").alias("m"))
    to_min = lower.join(mins, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return to_min.unionByName(centre)


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``node, component`` where component is the smallest node reachable.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Nodes that only appear in
    self-loops are their own component.
    """
    edges = materialize(edges.select("src", "dst").distinct(), "edges")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    current = _undirected(edges)
    for _ in range(max_rounds):
        after_large = _undirected(_large_star(current))
        current = materialize(_undirected(_small_star(after_large)), "components")
        # Converged when the graph is a set of stars around component minima: every node with
        # a smaller neighbour has just that one, and none of its neighbours is larger.
        mixed = current.groupBy("u").agg(
            F.count_if(F.col("v") < F.col("u")).alias("below"), F.count_if(F.col("v") > F.col("u")).alias("above")
        )
        if mixed.where("below > 1 or (below > 0 and above > 0)").isEmpty():
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    centre_of = current.where(F.col("v") < F.col("u")).select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(centre_of, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    rel_tol: float = 1e-5,
    check_every: int = 10,
) -> DataFrame:
    """``node, rank`` for a weighted directed graph (``src``, ``dst``, ``w``).

    The ranks are the unique r with r(p) = (1 - d)/n + d * (sum over q->p of r(q)
    w(q,p)/W(q) + (sum over dangling q of r(q))/n) and ranks summing to 1. Because dangling
    mass is spread the same way as the teleport term, r is x / sum(x) for the solution x of
    the linear system x = (1 - d)/n + d * M x, where M holds only the real out-links. That
    system needs no global sum per step: each step is one join and one aggregation over
    the previous vector, and a single scalar subquery normalises at the end.

    The step is a contraction with factor ``d`` in L1, so the number of steps after which
    every rank is within ``rel_tol`` relative error is known beforehand, and the loop always
    ends there. The vector is written every ``check_every`` steps (bounding lineage and plan
    size), and iteration stops earlier when the distance between two written vectors already
    proves that precision.
    """
    e = edges.groupBy("src", "dst").agg(F.sum("w").cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("w_out"))
    norm = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))
    norm = materialize(norm, "links")
    nodes = e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
    nodes = materialize(nodes, "nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    # x(p) >= base and sum(x) >= 1 - d, so an L1 error eps in x moves any normalised rank
    # by at most eps * (n + 1) / (1 - d) relative. Between two checkpoints k steps apart,
    # eps <= d^k / (1 - d^k) * (their L1 distance), which sets the stopping distance.
    shrink = damping ** check_every
    stop_change = rel_tol * (1.0 - damping) / (n + 1) * (1.0 - shrink) / shrink
    # Nodes without in-links keep x = base; every step only recomputes the others and
    # appends these constant rows, so a step is one join and one aggregation.
    fixed = nodes.join(norm.select(F.col("dst").alias("node")), "node", "left_anti")
    fixed = materialize(fixed.select("node", F.lit(base).alias("x")), "nodes-without-links")
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    saved = x
    # The L1 distance to the solution starts at 2 at most and shrinks by d with every step.
    enough = math.log(rel_tol * (1.0 - damping) / (2 * (n + 1))) / math.log(damping)
    for i in range(1, check_every * math.ceil(enough / check_every) + 1):
        contrib = (
            norm.join(x.select(F.col("node").alias("src"), "x"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("x") * F.col("p")).alias("c"))
        )
        x = contrib.select(
            F.col("dst").alias("node"), (F.lit(base) + F.lit(damping) * F.col("c")).alias("x")
        ).unionByName(fixed)
        if i % check_every == 0:
            x = materialize(x, "ranks")
            change = (
                x.join(saved.select("node", F.col("x").alias("old")), "node")
                .agg(F.sum(F.abs(F.col("x") - F.col("old"))).alias("d"))
                .first()["d"]
            )
            saved = x
            if change is not None and change <= stop_change:
                break
    total = x.agg(F.sum("x")).scalar()
    return x.select("node", (F.col("x") / total).alias("rank"))
