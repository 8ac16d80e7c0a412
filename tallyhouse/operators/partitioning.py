"""Repartitioning that scales the partition count with the row count to keep per-task memory bounded."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 2_000_000
ROWS_WORTH_A_FILE = 10_000

# Up to this many partitions Spark writes a shuffle straight to disk. Above it, each map task buffers its rows first.
_UNBUFFERED_PARTITIONS = 200


def repartition_by_key(
    df: DataFrame, key: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition `df` by `key`, for aggregates and windows that have nearly as many groups as rows.

    Otherwise, partial aggregation holds a whole input split in a hash table for almost no reduction, and each
    final task holds a fixed share of all groups. Grouping by `key` or a superset of it needs no further shuffle.
    `expected_rows` only sets the partition count. All rows with the same key go to one partition.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        min(math.ceil(expected_rows / ROWS_PER_TASK), _UNBUFFERED_PARTITIONS),
        math.ceil(expected_rows / MAX_ROWS_PER_TASK),
    )
    return df.repartition(num_partitions, *key)


def repartition_for_write(
    df: DataFrame, key: Sequence[str], split_col: str
) -> DataFrame:
    """Prepare `df` for a write partitioned by `key`, shuffling only the rows that would produce small files.

    `split_col` identifies rows that are read together and is dropped from the result. If a split has enough
    rows for a key, they stay in their current partition. One hash per such (split, key) group is broadcast.
    """
    hashed_df = df.withColumn("_piece", F.xxhash64(split_col, *key)).drop(split_col)
    counts_df = hashed_df.groupBy("_piece").count()
    large_groups_df = F.broadcast(
        materialize(
            counts_df.filter(F.col("count") >= ROWS_WORTH_A_FILE).select("_piece")
        )
    )
    large_df, small_df = (
        hashed_df.join(large_groups_df, "_piece", how).drop("_piece")
        for how in ("semi", "anti")
    )
    return large_df.unionByName(small_df.hint("rebalance", *key))
