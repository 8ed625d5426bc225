"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and each
iteration halves long chains. Only a node's minimum neighbour is needed, so no task collects a full adjacency list.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    when,
)

from shortlens.operators.joins import fits_broadcast, salted_join
from shortlens.scratch import materialize


def connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Add ``component``, the minimum node id reachable from each ``node``. ``input_edges`` has two node id columns.

    Each iteration is checkpointed to shared storage, so losing an executor recomputes at most part of one iteration.
    """
    endpoint_cols = input_edges.columns
    edges = materialize(
        input_edges.filter(col(endpoint_cols[0]) != col(endpoint_cols[1]))
        .select(
            greatest(*endpoint_cols).alias("node"),
            least(*endpoint_cols).alias("parent"),
        )
        .distinct(),
        "edges",
    )
    while True:
        edges = materialize(_contract_edges(edges.select("node", "parent")), "edges")
        if edges.filter("moved").isEmpty():
            break
    return nodes.join(edges.select("node", "parent"), "node", "left").select(
        *nodes.columns, coalesce("parent", "node").alias("component")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration on edges from a node to a smaller parent. They have converged to stars if none ``moved``."""
    join = _choose_join_strategy(edges)
    node = col("node")
    parent = col("parent")
    min_parent = col("smallest")

    def get_min_parents(df: DataFrame) -> DataFrame:
        return df.groupBy("node").agg(F.min("parent").alias("smallest"))

    # Large star: replace each parent with its own minimum parent, if it has one.
    large_star = join(
        edges, get_min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    ).select(
        node,
        coalesce(min_parent, parent).alias("parent"),
        min_parent.isNotNull().alias("moved"),
    )
    # Small star: keep each node's minimum parent and connect its other parents to that minimum.
    return (
        join(large_star, get_min_parents(large_star), "node")
        .groupBy(
            when(parent == min_parent, node).otherwise(parent).alias("node"),
            min_parent.alias("parent"),
        )
        .agg(bool_or(col("moved") | (parent != min_parent)).alias("moved"))
    )


def _choose_join_strategy(
    edges: DataFrame,
) -> Callable[[DataFrame, DataFrame, str], DataFrame]:
    """Choose a broadcast or salted join for the iteration. The edges' stored size bounds any per-node lookup table."""
    if fits_broadcast(edges):
        return lambda df, lookup_df, key: df.join(broadcast(lookup_df), key, "left")
    return lambda df, lookup_df, key: salted_join(
        df, lookup_df, key, ["node", "parent"], "left"
    )
