"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count
grows only polylogarithmically with path length, and the edge count never increases. Each step is
an aggregation and a join, so a high-degree node's neighbours are never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.sources.workspace import ScratchDir, materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated `node` with the minimum node ID in its `component`."""
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    with ScratchDir(edges.sparkSession) as scratch:
        oriented_edges = scratch.keep(oriented_edges.filter("high > low").distinct())
        while not _has_converged(oriented_edges):
            oriented_edges = scratch.keep(_small_star(_large_star(oriented_edges)))
        members = oriented_edges.select(
            F.explode(F.array("high", "low")).alias("node"),
            F.col("low").alias("component"),
        )
        return materialize(members.distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_aggregate(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_aggregate(edges, _min_neighbours(edges), ["high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").isEmpty()
