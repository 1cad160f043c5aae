"""Connected components of a currency graph, labelled by the smallest code.

Each round hooks and shortcuts: every node hands its larger neighbours over to the smallest
node it knows, then does the same with itself and its smaller ones. Chains shorten by about half a
round, so rounds grow with the logarithm of the longest chain, until every node points straight
at the smallest of its component. A round is two joins and aggregations written as a table in the
session's shared folder, which cuts the lineage (a lost executor costs only the current round)
and collects a fingerprint of the edges during the same write. No node's neighbours are ever gathered
in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fxspark.operators.correlation import pair_correlations
from fxspark.session import run_folder


def hooked(edges: DataFrame) -> DataFrame:
    """One round on ``edges`` (a, b) with a > b: the same components with shorter ways to their smallest node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node of the node's component."""
    root = run_folder(edges.sparkSession, "components")
    a, b = F.col(src), F.col(dst)
    edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().write.parquet(f"{root}/edges")
    given = edges.sparkSession.read.parquet(f"{root}/edges")
    found, before, step = given.where("a <> b"), None, 0
    while True:
        step += 1
        seen = Observation(f"round-{step}")
        (hooked(found).observe(seen, F.count(F.lit(1)).alias("edges"), F.bit_xor(F.xxhash64("a", "b")).alias("print"))
         .write.parquet(f"{root}/round-{step}"))
        found = edges.sparkSession.read.parquet(f"{root}/round-{step}")
        if seen.get == before:
            break
        before = seen.get
    nodes = given.select(F.col("a").alias("node")).unionByName(given.select(F.col("b").alias("node"))).distinct()
    return nodes.join(found, nodes["node"] == found["a"], "left").select("node", F.coalesce("b", "node").alias("component"))


def correlation_clusters(rates: DataFrame, threshold: float = 0.8, min_overlap: int = 50,
                         codes=None) -> DataFrame:
    """Currencies joined by chains of strongly positive pair correlations.

    Edges are pairs with more than ``min_overlap`` shared dates and an
    unrounded correlation above ``threshold``; every node lies on an edge,
    so every cluster has at least two members.
    """
    pairs = pair_correlations(rates, codes)
    edges = pairs.where((F.col("overlapping_days") > min_overlap)
                        & (F.col("correlation") > threshold)).select(
        F.col("currency1").alias("src"), F.col("currency2").alias("dst"))
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("target_currency"), F.col("component").alias("cluster"), "cluster_size")
