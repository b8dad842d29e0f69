"""Connected components and chains of a keyed graph with DataFrame joins.

Both algorithms need a number of rounds that grows with the logarithm of the
longest path, and they run until nothing changes. Every round is written with
``checkpoint()`` to the cluster's checkpoint folder, so plans stay small and a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and order-free checksum of the rows: equal for equal sets of edges."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64(*edges.columns).cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(nodes: DataFrame, edges: DataFrame, scope: str, node: str = "node") -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes``: columns (scope, node); ``edges``: columns (scope, src, dst), both
    ends being nodes of the same scope. Returns (scope, node, component).

    Alternates two steps that keep components intact: every node hands its larger
    neighbours, then its smaller ones, to the smallest node that it knows. In the
    end each component is a star around its smallest node.
    """
    # ``a`` is the larger end throughout.
    stars = (
        edges.where(F.col("src") != F.col("dst"))
        .select(scope, F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = _fingerprint(stars)
    while seen[0]:
        both = stars.unionByName(stars.select(scope, F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(scope, "a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (
            both.where(F.col("b") > F.col("a")).join(least, [scope, "a"])
            .select(scope, F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        )
        least = large.groupBy(scope, "a").agg(F.min("b").alias("low"))
        met = large.join(least, [scope, "a"])
        stars = (
            met.select(scope, "a", F.col("low").alias("b"))
            .unionByName(met.where(F.col("b") != F.col("low")).select(scope, F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    return (
        nodes.select(scope, node).distinct()
        .join(stars.withColumnRenamed("a", node), [scope, node], "left")
        .select(scope, node, F.coalesce("b", node).alias("component"))
    )


def chain_roots(edges: DataFrame, scope: str) -> DataFrame:
    """Resolve chains (each node has at most one predecessor and no cycles) to their first node.

    ``edges``: (scope, src, dst). Returns (scope, node, root, depth) for every
    node on a chain, roots included with depth 0. Pointer jumping doubles the
    distance covered each round, so a chain of length L needs about log2(L)
    rounds of one join each.
    """
    edges = edges.checkpoint()
    preds = edges.select(scope, F.col("dst").alias("node"), F.col("src").alias("anc")).distinct()
    nodes = edges.select(scope, F.col("src").alias("node")).unionByName(
        edges.select(scope, F.col("dst").alias("node"))
    ).distinct()
    state = (
        nodes.join(preds, [scope, "node"], "left")
        .select(
            scope, "node",
            F.coalesce("anc", "node").alias("anc"),
            F.when(F.col("anc").isNull(), 0).otherwise(1).alias("depth"),
        )
    ).checkpoint()
    while True:
        hop = state.select(scope, F.col("node").alias("anc"), F.col("anc").alias("_anc2"), F.col("depth").alias("_d2"))
        nxt = state.join(hop, [scope, "anc"]).select(
            scope, "node", F.col("_anc2").alias("anc"), (F.col("depth") + F.col("_d2")).alias("depth")
        )
        nxt = nxt.checkpoint()
        moved = nxt.join(state.select(scope, "node", F.col("anc").alias("_old")), [scope, "node"]).where(
            F.col("anc") != F.col("_old")
        ).limit(1).count()
        state = nxt
        if moved == 0:
            break
    return state.select(scope, "node", F.col("anc").alias("root"), "depth")
