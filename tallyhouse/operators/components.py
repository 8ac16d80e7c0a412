"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations is logarithmic in the length of the longest path, the edge count never increases,
and no step builds an adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each `node` with the smallest node in its `component`, omitting that smallest node itself."""
    edges_df = df.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    edges_df = materialize(edges_df.filter("high > low").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it has a smaller one."""
    neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, neighbours_df, "low").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    source = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = lookup_join(edges_df, _min_neighbours(edges_df), "high")
    return joined_df.select(
        source.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_high = 1 AND edges > 1").isEmpty()
