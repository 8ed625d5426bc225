"""Group linked documents into connected components."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shortlens.llm.blocks import Columns, map_batches
from shortlens.operators.components import connected_components
from shortlens.scratch import materialize


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``row`` in the edge list with its ``component``, the smallest row ID it is connected to.

    Each task first contracts a bounded partition of the edges into stars. If there are multiple partitions, their
    stars are then merged by distributed star contraction.
    """

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if edge_arrays := [np.stack(batch.columns) for batch in batches]:
            yield _find_local_components(np.concatenate(edge_arrays, axis=1))

    edges = materialize(edges, "links")
    num_partitions = max(math.ceil(edges.count() / edges_per_task), 1)
    partitioned_edges = (
        edges.repartition(num_partitions, *edges.columns)
        if num_partitions > 1
        else edges.coalesce(1)
    )
    stars = materialize(
        map_batches(partitioned_edges, contract_partition, "row long, component long"),
        "stars",
    )
    if num_partitions == 1:
        return stars
    nodes = stars.select(col("row").alias("node")).distinct()
    return materialize(
        connected_components(nodes, stars).toDF(*stars.columns), "components"
    )


def _find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find: merge each tree into its smallest neighbour and compress paths until no edge spans two trees."""
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]
