"""Graph algorithms implemented as iterative joins, with few iterations and a checkpoint in each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.scratch import checkpoint


def find_ancestors(nodes: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return each `node`, every `ancestor` reachable via `parent`, and the shortest `distance`.

    `nodes` must be unique on `scope_cols` and `node`. A node is its own ancestor at distance 0.
    Traversal stops at a null or missing parent, and each node in a cycle is listed once. `is_root`
    marks the ancestors whose parent is null. Each iteration doubles the distance covered.
    """
    pair_cols = [*scope_cols, "node", "ancestor", "is_root"]
    distance = F.col("distance")
    self_pairs = nodes.withColumns(
        {"ancestor": F.col("node"), "is_root": F.isnull("parent")}
    )
    edges = nodes.filter("node != parent").withColumnRenamed("parent", "ancestor")
    parents = edges.join(self_pairs.drop("node"), [*scope_cols, "ancestor"])
    paths = checkpoint(
        self_pairs.select(*pair_cols, F.lit(0).alias("distance")).union(
            parents.select(*pair_cols, F.lit(1))
        )
    )
    depth = 1
    while not (frontier := paths.filter(distance == depth)).isEmpty():
        prefixes = frontier.select(*scope_cols, "node", F.col("ancestor").alias("via"))
        suffixes = paths.filter(distance > 0).withColumnRenamed("node", "via")
        extended = prefixes.join(suffixes, [*scope_cols, "via"]).select(
            *pair_cols, distance + depth
        )
        shortest = (
            paths.union(extended)
            .groupBy(pair_cols)
            .agg(F.min(distance).alias("distance"))
        )
        paths = checkpoint(shortest)
        depth *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with the minimum node of its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until only stars remain. The number of edges never grows, long
    chains shrink geometrically, and no single task collects all neighbours of a high-degree node.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    oriented = checkpoint(oriented.distinct())
    current_edges = oriented.filter("node != other")
    while not _is_star_forest(current_edges):
        current_edges = checkpoint(_small_star(_large_star(current_edges)))
    self_loops = _symmetrize_edges(oriented).select("node", "node")
    return (
        current_edges.union(self_loops)
        .groupBy("node")
        .agg(F.min("other").alias("component"))
    )


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("other").alias("node"), F.col("node").alias("other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(_reverse_edges(edges))


def _with_min_neighbour(edges: DataFrame, among: DataFrame) -> DataFrame:
    min_neighbours = among.groupBy("node").agg(
        F.least("node", F.min("other")).alias("least")
    )
    return lookup_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    with_min = _with_min_neighbour(
        _reverse_edges(edges), among=_symmetrize_edges(edges)
    )
    return with_min.select(
        F.col("other").alias("node"), F.col("least").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min = _with_min_neighbour(edges, among=edges)
    source = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return with_min.select(
        source.alias("node"), F.col("least").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that only stars remain: every node with a smaller neighbour has degree 1."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    degrees = neighbours.agg(
        F.count("*").alias("degree"), F.min("other").alias("least")
    )
    return degrees.filter("least < node AND degree > 1").isEmpty()
