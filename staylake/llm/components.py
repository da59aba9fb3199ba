"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.lookups import broadcast_if_small
from staylake.scratch import materialize


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` pairs a ``node`` with a smaller ``parent``. Each iteration applies pointer jumping:
    a node and its other parents are linked to the minimum parent of its minimum parent. This halves
    every path without increasing the edge count. Minimum parents are aggregated map-side, and both
    sides of each join are materialized so AQE can split partitions skewed by high-degree nodes.
    """
    edges_df = materialize(edges_df)
    while True:
        min_parents_df = materialize(
            edges_df.groupBy("node").agg(F.min("parent").alias("least"))
        )
        grandparents_df = min_parents_df.select(
            F.col("node").alias("least"), F.col("least").alias("above")
        )
        joined_df = edges_df.join(broadcast_if_small(min_parents_df), "node").join(
            broadcast_if_small(grandparents_df), "least", "left"
        )
        is_min_parent = F.col("parent") == F.col("least")
        edges_df = materialize(
            joined_df.select(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.coalesce("above", "least").alias("parent"),
                (~is_min_parent | F.col("above").isNotNull()).alias("moved"),
            ).distinct()
        )
        if edges_df.filter("moved").isEmpty():
            return min_parents_df.withColumnRenamed("least", "root")
