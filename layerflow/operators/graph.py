"""Graph operators over edge DataFrames, run as iterated joins with lineage cut every round."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerflow.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of an undirected edge list (src, dst) with the smallest vertex of its component.

    Each round lets every vertex take the smallest label among its neighbours, then jumps labels
    (a vertex takes its label's label), which halves long chains. Minimum aggregations combine
    partially before the shuffle, so a vertex with many links is no single-task bottleneck. Rounds go
    on until no label changes.
    Returns (vertex, component).
    """
    und = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).unionByName(
        edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))
    ).where(F.col("a") != F.col("b")).distinct()
    und = cut_lineage(und)
    labels = cut_lineage(und.select(F.col("a").alias("v")).union(edges.select(F.col("src").alias("v")))
                         .union(edges.select(F.col("dst").alias("v"))).distinct().withColumn("label", F.col("v")))
    while True:
        offered = und.join(labels.select(F.col("v").alias("b"), F.col("label").alias("nl")), "b").select(
            F.col("a").alias("v"), F.col("nl").alias("label")
        )
        stepped = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        jumped = stepped.alias("s").join(stepped.alias("t"), F.col("s.label") == F.col("t.v")).select(
            F.col("s.v").alias("v"), F.least(F.col("s.label"), F.col("t.label")).alias("label")
        )
        jumped = cut_lineage(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "v").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if not changed:
            break
    return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))


def resolve_functional(edges: DataFrame, node_count: int | None = None) -> DataFrame:
    """Follow single outgoing edges (src -> dst) to the end of each walk, by pointer doubling.

    Every node has at most one outgoing edge. A walk ends at a node without one; a walk that enters
    a cycle ends at the cycle's smallest node. Returns (node, survivor, hops) for nodes with an
    edge, where hops counts edges walked until the survivor is first reached. Rounds are
    logarithmic in the longest walk.
    """
    nodes = edges.select(F.col("src").alias("v")).union(edges.select(F.col("dst").alias("v"))).distinct()
    n = node_count if node_count is not None else nodes.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)

    def start(edge_frame: DataFrame) -> DataFrame:
        e = edge_frame.select(F.col("src").alias("v"), F.col("dst").alias("nxt"))
        return cut_lineage(
            nodes.join(e, "v", "left").select(
                "v",
                F.coalesce("nxt", "v").alias("ptr"),
                F.when(F.col("nxt").isNull(), 0).otherwise(1).alias("dist"),
                F.col("v").alias("pmin"),
                F.col("nxt").isNull().alias("terminal"),
            )
        )

    def double(state: DataFrame) -> DataFrame:
        b = state.select(F.col("v").alias("ptr"), F.col("ptr").alias("ptr2"), F.col("dist").alias("d2"), F.col("pmin").alias("m2"))
        return cut_lineage(
            state.join(b, "ptr").select(
                "v", F.col("ptr2").alias("ptr"), (F.col("dist") + F.col("d2")).alias("dist"),
                F.least("pmin", "m2").alias("pmin"), "terminal",
            )
        )

    # Phase 1: after enough doublings every walk sits on its end or on its cycle; a cycle node's
    # path minimum then covers the whole cycle.
    state = start(edges)
    for _ in range(rounds):
        state = double(state)
    term = state.select(F.col("v").alias("ptr"), F.col("terminal").alias("ptr_terminal"), F.col("pmin").alias("ptr_pmin"))
    on_cycle = state.join(term, "ptr").where(~F.col("ptr_terminal"))
    cycle_mins = on_cycle.select(F.col("ptr_pmin").alias("src")).distinct()
    # Phase 2: cut every cycle at its smallest node, which makes it the end of those walks.
    cut = edges.join(cycle_mins, "src", "left_anti")
    state = start(cut)
    for _ in range(rounds):
        state = double(state)
    with_edge = edges.select(F.col("src").alias("v")).distinct()
    return state.join(with_edge, "v").select(F.col("v").alias("node"), F.col("ptr").alias("survivor"), F.col("dist").cast("int").alias("hops"))
