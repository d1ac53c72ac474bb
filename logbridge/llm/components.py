"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .corpus import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction step: neighbours of each node move to the smallest node next to it.

    The large star moves larger neighbours, the small star smaller ones and the
    node itself. A hub costs one pre-aggregated row per task; its edges stay
    spread over the join.
    """
    if large:
        seen = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    low = seen.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    moved = seen.join(low, "u")
    if large:
        moved = moved.filter("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("low").alias("v")).union(low.select("u", F.col("low").alias("v")))
    return moved.filter("u != v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node points at one smallest node that points nowhere."""
    twice = edges.groupBy("u").count().filter("count > 1").select("u")
    onward = edges.select(F.col("v").alias("u")).join(edges.select("u"), "u", "left_semi")
    return twice.union(onward).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node each linked node can reach, as (node, component).

    ``edges`` has long columns u and v. Alternates large and small stars until
    only stars are left, which takes a number of rounds logarithmic in the
    longest path; every round is written to the shared folder. Nodes without
    edges do not appear; repeated edges and self-links change nothing.
    """
    edges = stored(_star(_star(edges.select("u", "v").filter("u != v"), large=True), large=False), "components")
    while not _settled(edges):
        edges = stored(_star(_star(edges, large=True), large=False), "components")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
