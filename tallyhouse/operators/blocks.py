"""Split arbitrarily large groups into small blocks to distribute pairwise work across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import shuffle_partitions

BLOCK_SIZE = 256


def group_into_blocks(
    df: DataFrame, group_by: Sequence[str], member_col: str, block_size: int
) -> DataFrame:
    """Hash-partition each group's distinct members into `members` arrays of about `block_size` values.

    Returns one row per group and `block`, with the group's total block count in `blocks`.
    """
    block_counts = df.groupBy(*group_by).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return (
        lookup_join(df, block_counts.filter("blocks > 1"), group_by)
        .fillna(1, ["blocks"])
        .groupBy(
            *group_by, "blocks", F.pmod(F.xxhash64(member_col), "blocks").alias("block")
        )
        .agg(F.collect_list(member_col).alias("members"))
    )


def explode_block_pairs(block_pairs: DataFrame) -> DataFrame:
    """Explode block pairs into member pairs with `a` < `b`.

    Each input row has `left` and `right` arrays and a `diagonal` flag that is true if they are the same block. Other
    columns are preserved. Rows are repartitioned first to avoid skew, since each small row explodes into many.
    """
    passthrough_cols = [
        column
        for column in block_pairs.columns
        if column not in ("left", "right", "diagonal")
    ]
    return (
        block_pairs.repartition(
            shuffle_partitions(block_pairs.sparkSession),
            F.array_min("left"),
            F.array_min("right"),
        )
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
        .filter(~F.col("diagonal") | (F.col("left") < F.col("right")))
        .select(
            *passthrough_cols,
            F.least("left", "right").alias("a"),
            F.greatest("left", "right").alias("b"),
        )
    )
