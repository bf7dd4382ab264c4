"""Iterative graph jobs: connected components and PageRank as repeated joins.

Each round is a join plus an aggregate; lineage is cut with ``checkpoint`` into the
shared checkpoint folder, so long loops neither grow their plans nor lose state
when an executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import cut_lineage


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1000) -> DataFrame:
    """Label every node on an edge with the smallest node id of its component.

    Min-label propagation with pointer jumping: each round a node takes the smallest
    label among itself and its neighbours, then the label of its label. Rounds stop
    when no label changes; the loop raises if ``max_rounds`` pass without converging.
    Returns ``node, component`` for nodes of components with at least one edge.
    """
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = cut_lineage(both.distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))
                         .withColumnRenamed("a", "node"))
    for _ in range(max_rounds):
        msgs = both.join(labels.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "label")
        nxt = cut_lineage(labels.unionByName(msgs).groupBy("node").agg(F.min("label").alias("label")))
        jump = nxt.toDF("label", "label_of_label")
        hop = nxt.join(jump, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("label_of_label"), F.col("label"))).alias("label"))
        hop = cut_lineage(hop)
        changed = hop.join(labels, ["node", "label"], "left_anti").limit(1).count()
        labels = hop
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """PageRank over weighted edges ``src, dst, weight`` to the fixed point.

    Nodes are all endpoints. Each node passes ``damping`` of its rank to its targets in
    proportion to weight, dangling nodes spread theirs over all nodes, and every node
    gets ``(1 - damping) / N``. Iterates until the L1 change of a round is below ``tol``.
    Returns ``node, rank``.
    """
    spark = edges.sparkSession
    # Stored before it is joined with its own sums, as making the edges may be most of the work.
    e = cut_lineage(edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("w")))
    out_w = e.groupBy("src").agg(F.sum("w").alias("wsum"))
    e = cut_lineage(e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("wsum")).alias("share")))
    nodes = cut_lineage(e.select(F.col("src").alias("node")).unionByName(e.select(F.col("dst").alias("node"))).distinct()
                        .join(out_w.select(F.col("src").alias("node"), F.lit(False).alias("dangling")), "node", "left")
                        .select("node", F.col("dangling").isNull().alias("dangling")))
    n = nodes.count()
    ranks = cut_lineage(nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")))
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        flow = ranks.join(e, ranks.node == e.src).groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        new = cut_lineage(
            ranks.select("node", "dangling", F.col("rank").alias("old"))
            .join(flow, F.col("node") == F.col("dst"), "left")
            .select("node", "dangling", "old", (F.lit(base) + damping * F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank")))
        delta, dangling_mass = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))).first()
        ranks = new.select("node", "dangling", "rank")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"pagerank did not converge in {max_rounds} rounds")
