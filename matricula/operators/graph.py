"""Root finding and connected components, in iterations logarithmic in the longest path."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.joins import lookup_join
from matricula.scratch import materialize


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root, hops) for each child node in acyclic (node, parent) edges.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's own,
    doubling the distance covered.
    """
    paths = edges.toDF("node", "root").selectExpr("*", "1 AS hops", "false AS ended")
    while True:
        next_paths = paths.toDF("root", "next_root", "next_hops", "next_ended")
        extended_paths = lookup_join(paths, next_paths, ["root"]).selectExpr(
            "node",
            "coalesce(next_root, root) AS root",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths = materialize(extended_paths, "chains")
        if paths.where("NOT ended").isEmpty():
            return paths.drop("ended")


def connected_components(edges: DataFrame, nodes_per_task: int = 500_000) -> DataFrame:
    """Return (node, root) for undirected two-column edges, with each component's minimum as root.

    Roots themselves have no row. This is the large-star/small-star algorithm of Kiveris et al.
    ("Connected components in MapReduce and beyond", 2014). A node's neighbours are only ever
    aggregated to their minimum, so hubs and giant components stay distributed across the cluster.
    """
    oriented = edges.toDF("a", "b").where("a != b")
    oriented = oriented.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    ).distinct()
    return contract_to_stars(_compress_paths_locally(oriented, nodes_per_task))


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` entirely in the JVM, for edges with `root` < `node`."""
    edges = materialize(edges.distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges


def _compress_paths_locally(edges: DataFrame, max_nodes: int) -> DataFrame:
    """Run union-find within each partition, like a combiner, buffering about `max_nodes` nodes.

    The result depends on edge order, so the edges are sorted to keep task retries deterministic.
    """

    def compress_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parent = {}

        def find_root(node):
            while (parent_node := parent.get(node, node)) != node:
                parent[node] = parent.get(parent_node, parent_node)
                node = parent[node]
            return node

        def flush_stars() -> pd.DataFrame:
            stars = pd.DataFrame(
                {"node": list(parent), "root": list(map(find_root, list(parent)))}
            )
            parent.clear()
            return stars

        for batch in batches:
            for edge in zip(batch["node"], batch["root"]):
                min_root, max_root = sorted(map(find_root, edge))
                if min_root != max_root:
                    parent[max_root] = min_root
                if len(parent) >= max_nodes:
                    yield flush_stars()
        if parent:
            yield flush_stars()

    return edges.sortWithinPartitions("node", "root").mapInPandas(
        compress_partition, edges.schema
    )


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to its smallest neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbour(edges).toDF("root", "smallest"), ["root"]
    )
    return joined.selectExpr("node", "coalesce(smallest, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbour(edges), ["node"])
    new_edges = joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple roots and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, below)")
    degrees = endpoints.groupBy("node").agg(
        F.count_if("below").alias("roots"), F.count("*").alias("n")
    )
    return degrees.where("roots > 0 AND n > 1").isEmpty()
