"""Connected components: union-find within each task, then star contraction across tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import arrow_to_numpy
from matricula.llm.tables import checkpoint
from matricula.operators.graph import contract_to_stars
from matricula.operators.joins import lookup_join

LINKS_PER_TASK = 500_000


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes and their roots. A root is the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, len(src))
    parent = np.arange(len(nodes))
    while (unmerged := endpoints[0] != endpoints[1]).any():
        endpoints = endpoints[:, unmerged]
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (node, root) rows for an edge list with two long columns.

    The root is the smallest node in each component and has no row of its own. Each task reduces
    about `links_per_task` edges at a time to a spanning forest. The forests are then merged through
    shuffles, so no component has to fit in memory.
    """

    def build_forest(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.Table.from_batches(buffer).columns
        return pa.record_batch(
            list(union_find(*map(arrow_to_numpy, endpoints))), ["node", "root"]
        )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield build_forest(buffer)
                buffer = []
        if buffer:
            yield build_forest(buffer)

    edges = checkpoint(edges.toDF("node", "root").filter("node != root"), "links")
    num_partitions = edges.count() // links_per_task + 1
    return contract_to_stars(
        edges.coalesce(num_partitions).mapInArrow(
            reduce_partition, "node long, root long"
        )
    )


def with_component(
    df: DataFrame, node_col: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add the component root of `node_col` as `output_col`. An isolated node is its own root."""
    joined = lookup_join(df, roots.toDF(node_col, output_col), [node_col])
    return joined.withColumn(output_col, F.coalesce(output_col, node_col))
