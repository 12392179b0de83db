"""Connected components by alternating large-star and small-star steps.

Every step hangs nodes on the smallest node they can see: the large step re-hangs a node's
larger neighbours, the small step its smaller ones. The edge list never grows beyond its
input, and chains fold together, so the number of rounds follows the logarithm of the longest
chain instead of its length. The smallest neighbour is a partially aggregated minimum joined
back to the edges, so a node with a very large neighbourhood is never gathered in one task.
Each round's edges are checkpointed, which keeps the lineage one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from warestar.session import checkpoint_root


def _lowest(pairs: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours."""
    return pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))


def _star_round(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = both.join(_lowest(both), "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    large = large.distinct()
    low = _lowest(large)
    small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where(F.col("u") != F.col("v"))
    return small.unionByName(low.withColumnRenamed("low", "v")).distinct()


def component_rounds(edges: DataFrame, src: str = "src", dst: str = "dst") -> tuple[DataFrame, int]:
    """Like :func:`connected_components`, also returning how many rounds it took."""
    checkpoint_root(edges.sparkSession)
    a, b = F.col(src), F.col(dst)
    now = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen, rounds = None, 0
    while True:
        digest = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if digest[0] == 0 or digest == seen:
            break
        seen, rounds = digest, rounds + 1
        now = _star_round(now).checkpoint()
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots), rounds


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Label every node of an edge list with the smallest node of its component.

    Returns ``(node, component)`` for the nodes that have an edge to another node; loops and
    edges with a null end link nothing.
    """
    return component_rounds(edges, src, dst)[0]


def bipartite_components(edges: DataFrame, left: str, right: str, left_nodes: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest left value of its component, compared as text.

    ``edges`` holds (left, right) pairs of strings; ``left_nodes`` optionally adds left nodes
    without edges. Returns (left labels, right labels) with columns (node, label).
    """
    # Left values carry the smaller prefix, so the smallest node of a component is a left one.
    found = connected_components(edges.select(F.concat(F.lit("0"), left).alias("src"), F.concat(F.lit("1"), right).alias("dst")))
    named = found.select(F.col("node").substr(1, 1).alias("side"), F.expr("substring(node, 2)").alias("node"), F.expr("substring(component, 2)").alias("label"))
    lefts = named.where("side = '0'").drop("side")
    if left_nodes is not None:
        alone = left_nodes.select(F.col(left).alias("node")).distinct().join(lefts, "node", "left_anti")
        lefts = lefts.unionByName(alone.select("node", F.col("node").alias("label")))
    return lefts, named.where("side = '1'").drop("side")
