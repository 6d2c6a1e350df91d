"""Connected components of a large graph, using hooking and shortcutting (pointer jumping)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careflow.operators.joins import BROADCAST_THRESHOLD_BYTES, LookupTable
from careflow.session import checkpoint, run_with_metrics


def connected_components(
    edges_df: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Return the ``component`` of each ``node`` in an edge list with columns ``a`` and ``b``.

    A component is identified by its smallest node, which is omitted from the output. In each
    iteration, a node takes its smallest lower neighbour as its parent. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints, until
    every component is a star. Path lengths halve per iteration, the edge count never grows, and
    no adjacency lists are collected.
    """

    def orient_edges(df: DataFrame) -> DataFrame:
        endpoints = {"node": F.greatest("a", "b"), "component": F.least("a", "b")}
        return df.filter("a <> b").withColumns(endpoints).drop("a", "b")

    edges_df = checkpoint(orient_edges(edges_df.select("a", "b")).distinct())
    has_changed = True
    while has_changed:
        parents_df = edges_df.groupBy(F.col("node").alias("end")).agg(
            F.min("component").alias("parent")
        )
        parent_lookup = LookupTable(parents_df, ["end"], broadcast_bytes)
        with_parent_df = parent_lookup.join_to(
            edges_df.withColumn("end", F.col("node"))
        )
        with_parent_df = with_parent_df.select(
            "node", F.col("parent").alias("own"), F.col("component").alias("end")
        )
        is_parent_edge = F.col("own") == F.col("end")
        redirected_df = parent_lookup.join_to(with_parent_df, "left").select(
            F.when(is_parent_edge, F.col("node")).otherwise(F.col("own")).alias("a"),
            F.coalesce("parent", "end").alias("b"),
            (~is_parent_edge | F.isnotnull("parent")).alias("has_moved"),
        )
        deduplicated_df = (
            orient_edges(redirected_df)
            .groupBy("node", "component")
            .agg(F.max("has_moved").alias("moved"))
        )
        edges_df, (has_changed,) = run_with_metrics(
            checkpoint, deduplicated_df, F.max("moved")
        )
    return edges_df.select("node", "component")
