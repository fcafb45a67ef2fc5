"""Connected components of a graph represented as an edge list DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, greatest, least, when

from clickloom.operators.joins import join_salted
from clickloom.operators.pinning import (
    SizedTable,
    observe,
    checkpoint,
    checkpoint_with_size,
)

# Broadcast the parent table up to this measured size; use a salted join above it.
MAX_BROADCAST_BYTES = 16 << 20


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots get no row.

    The two input columns are the edge endpoints. Each iteration replaces both endpoints of every
    edge with their parents (their smallest neighbours) and points every node at its grandparent.
    Path lengths halve and the edge count never grows, until every component is a star.
    """
    edges = checkpoint(_distinct_edges(edge_list, edge_list[0], edge_list[1]))
    while True:
        parents = checkpoint_with_size(
            edges.groupBy("node").agg(F.min("root").alias("parent"))
        )
        joined_df = _join_parent(_join_parent(edges, parents, "node"), parents, "root")
        is_parent_edge = col("root") == col("node_parent")
        new_src = when(is_parent_edge, col("node")).otherwise(col("node_parent"))
        joined_df, observation = observe(
            joined_df,
            n_moved="count_if(root <> node_parent OR root_parent IS NOT NULL)",
        )
        edges = checkpoint(
            _distinct_edges(joined_df, new_src, coalesce("root_parent", "root"))
        )
        if not parents.n_rows or not observation.get["n_moved"]:
            return edges


def _distinct_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    return df.where(src != dst).select(*endpoints).distinct()


def _join_parent(edges: DataFrame, parents: SizedTable, end: str) -> DataFrame:
    parents_df = parents.frame.toDF(end, f"{end}_parent")
    if parents.n_bytes <= MAX_BROADCAST_BYTES:
        return edges.join(broadcast(parents_df), end, "left")
    return join_salted(edges, parents_df, end, "left")
