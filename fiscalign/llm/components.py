"""Connected components by hooking and pointer jumping, implemented with aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.sources.scratch import materialize_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Component roots get no row of their own.

    ``input_edges`` has two node columns; edges are undirected and may repeat. Each iteration hooks a node and its smaller
    neighbours onto the smallest of them, then jumps to that node's parent, so the iteration count is logarithmic in the
    longest path. Edges are keyed by their larger endpoint to avoid skew on high-degree roots.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("other"),
        F.lit(True).alias("moved"),
    )
    edges = edges.where("node > other")
    is_non_parent_edge = F.col("other") != F.col("parent")
    while True:
        distinct_edges = edges.groupBy("node", "other").agg(
            F.max("moved").alias("moved")
        )
        edges_with_parent = materialize_as_parquet(
            distinct_edges.withColumn(
                "parent", F.min("other").over(Window.partitionBy("node"))
            )
        )
        if not edges_with_parent.where(F.col("moved") | is_non_parent_edge).count():
            return edges_with_parent.select("node", F.col("parent").alias("component"))
        grandparents = edges_with_parent.where(~is_non_parent_edge).select(
            F.col("node").alias("parent"), F.col("other").alias("grandparent")
        )
        edges = edges_with_parent.join(grandparents, "parent", "left").select(
            F.when(is_non_parent_edge, F.col("other"))
            .otherwise(F.col("node"))
            .alias("node"),
            F.coalesce("grandparent", "parent").alias("other"),
            (is_non_parent_edge | F.col("grandparent").isNotNull()).alias("moved"),
        )
