"""Connected components by alternating large-star and small-star steps.

The algorithm follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
shortens long paths geometrically and needs only min aggregations and joins, so no component is
ever collected on a single machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import count_keys_by_side, lookup
from lapledger.runtime import iteration_store


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an undirected graph to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of the same orderable type. Roots have no output row of their own.
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    ).filter("node != root")
    checkpoint = iteration_store(input_edges.sparkSession)
    edges = checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to its smallest neighbour."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("_smallest"))
        .withColumnRenamed("node", "root")
    )
    return lookup(edges, min_neighbours, ["root"]).select(
        "node", F.coalesce("_smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("_smallest"))
    child = F.when(F.col("root") == F.col("_smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup(edges, min_neighbours, ["node"])
        .select(child.alias("node"), F.col("_smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf connected to exactly one root."""
    role_counts = count_keys_by_side(
        ["node"], as_leaf=edges, as_root=edges.select(F.col("root").alias("node"))
    )
    return role_counts.filter("as_leaf > 1 OR (as_leaf > 0 AND as_root > 0)").isEmpty()
