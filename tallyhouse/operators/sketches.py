"""Two-stage sketch aggregation and sketch-based heavy-hitter detection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import grand_total

SHARDS = 256


def shard_id() -> Column:
    """Return an extra grouping key for the first stage of a sketch aggregation.

    Every input task emits one sketch per group. Without sharding, a single task would have to merge all of
    a group's sketches, and a large table can have a million input tasks.
    """
    return F.spark_partition_id() % SHARDS


def frequent_values(
    df: DataFrame, value: Column, min_share: float, max_error: float
) -> DataFrame:
    """Return the values, including null, estimated to occur in at least `min_share` of the rows.

    The result has at most about 1 / `min_share` rows of `value`, `estimate` (row count) and `share`. A sketch
    with m counters has an error below 4 / m of its rows, and truncating to the top k adds at most another
    1 / k. `max_error` is split evenly between these two sources of error.
    """
    num_counters = math.ceil(8 / max_error)
    k = math.ceil(2 / max_error)
    top_k = F.expr(f"approx_top_k(value, {k}, {num_counters})")
    shards_df = (
        df.select(value.alias("value"))
        .groupBy(shard_id())
        .agg(top_k.alias("top"), F.count("*").alias("rows"))
    )
    # Keep each shard's row count only on its first entry to avoid double counting.
    shard_rows = F.when(F.col("place") > 0, 0).otherwise(F.col("rows"))
    return (
        shards_df.select(F.posexplode_outer("top").alias("place", "entry"), "rows")
        .groupBy(F.col("entry.item").alias("value"))
        .agg(F.sum("entry.count").alias("estimate"), F.sum(shard_rows).alias("rows"))
        .select(
            "value",
            "estimate",
            F.try_divide("estimate", grand_total("rows")).alias("share"),
        )
        .filter(F.col("share") >= min_share)
    )
