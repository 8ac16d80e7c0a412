"""Exact co-occurrence counts for item pairs that meet a minimum support, for baskets of any size.

Most baskets are small, and their pairs are counted directly. Large ones go through a prefix filter
(Chaudhuri, Ganti and Kaushik, ICDE 2006): two items that share m baskets still share one after each item's
m - 1 largest baskets (its suffix) are excluded. Suffixes therefore generate no candidate pairs and are only
probed for candidates found elsewhere. The cost of a basket containing the whole catalogue is linear in its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.blocks import (
    BLOCK_SIZE,
    group_into_blocks,
    explode_block_pairs,
)
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.joins import enrich, lookup_join
from tallyhouse.operators.partitioning import repartition_by_key
from tallyhouse.sources.scratch import materialize


def frequent_pairs(
    df: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs `a` < `b` that co-occur in at least `min_support` baskets.

    `df` has the columns `basket` and `item`; rows with nulls and duplicates are ignored. The result has the
    pair count `baskets`, the per-item counts `baskets_a` and `baskets_b`, and the total `all_baskets`.
    """
    df = df.select("basket", "item").dropna()
    large_baskets_df = materialize(
        df.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(f"size > {block_size}")
    )
    small_baskets_df = materialize(
        lookup_join(df, large_baskets_df, "basket", "anti")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .select("items")
    )
    num_large_baskets = large_baskets_df.count()
    large_items_df = (
        materialize(lookup_join(df, large_baskets_df, "basket", "inner").distinct())
        if num_large_baskets
        else None
    )
    frequent_items_df = materialize(
        _item_counts(small_baskets_df, large_items_df).filter(
            F.col("count") >= min_support
        )
    )

    num_small_pairs = _count_pairs(small_baskets_df, F.array_size("items"))
    # A few stored baskets explode into many pairs, so the pair count also sizes the basket repartition.
    exploded_df = _small_basket_pairs(
        repartition_by_key(
            small_baskets_df.filter(F.array_size("items") > 1),
            ["items"],
            num_small_pairs,
        )
    )
    counts_df = (
        repartition_by_key(exploded_df, ["a", "b"], num_small_pairs)
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets"))
    )
    if large_items_df is not None:
        large_items_df = materialize(
            lookup_join(large_items_df, frequent_items_df, "item", "semi")
        )
        counts_df = _add_large_basket_counts(
            counts_df, num_small_pairs, large_items_df, min_support, block_size
        )
    pairs_df = enrich(
        materialize(counts_df.filter(F.col("baskets") >= min_support)),
        (frequent_items_df.toDF("a", "baskets_a"), "a"),
        (frequent_items_df.toDF("b", "baskets_b"), "b"),
    )
    all_baskets = (
        F.lit(small_baskets_df.count() + num_large_baskets)
        .cast("bigint")
        .alias("all_baskets")
    )
    return pairs_df.select("a", "b", "baskets", "baskets_a", "baskets_b", all_baskets)


def _item_counts(
    small_baskets_df: DataFrame, large_items_df: DataFrame | None
) -> DataFrame:
    items_df = small_baskets_df.select(F.explode("items").alias("item"))
    return (
        (
            items_df
            if large_items_df is None
            else items_df.union(large_items_df.select("item"))
        )
        .groupBy("item")
        .count()
    )


def _count_pairs(baskets_df: DataFrame, size: Column) -> int:
    return (
        baskets_df.agg(F.sum(size.cast("bigint") * (size - 1))).first()[0] or 0
    ) // 2


def _add_large_basket_counts(
    counts_df: DataFrame,
    num_small_pairs: int,
    large_items_df: DataFrame,
    min_support: int,
    block_size: int,
) -> DataFrame:
    """Add large-basket co-occurrences to the count of every pair that can still reach `min_support`."""
    suffix_df = top_n_per_key(
        large_items_df, ["item"], [F.desc("size"), F.asc("basket")], min_support - 1
    )
    prefix_df = large_items_df.join(suffix_df, ["basket", "item"], "anti")
    num_pairs = num_small_pairs + _count_pairs(
        prefix_df.groupBy("basket").count(), F.col("count")
    )
    candidates_df = materialize(
        _merge_pair_counts(
            counts_df, _large_basket_pairs(prefix_df, block_size), num_pairs
        )
    )

    # A pair's uncounted shared baskets are its largest, so one of the two items has them all in its suffix.
    suffix_lists_df = suffix_df.groupBy("item").agg(F.collect_list("basket"))
    probes_df = (
        enrich(
            candidates_df,
            (suffix_lists_df.toDF("a", "aside_a"), "a"),
            (suffix_lists_df.toDF("b", "aside_b"), "b"),
        )
        .filter(
            F.col("baskets")
            + F.greatest(F.array_size("aside_a"), F.array_size("aside_b"))
            >= min_support
        )
        .select(
            "a", "b", F.explode(F.array_union("aside_a", "aside_b")).alias("basket")
        )
    )
    for side in ("a", "b"):
        members_df = large_items_df.select("basket", F.col("item").alias(side))
        probes_df = lookup_join(probes_df, members_df, ["basket", side], "semi")
    return _merge_pair_counts(candidates_df, probes_df, candidates_df.count())


def _small_basket_pairs(baskets_df: DataFrame) -> DataFrame:
    later_items = F.slice("items", F.col("index") + 2, F.array_size("items"))
    exploded_df = baskets_df.select("items", F.posexplode("items").alias("index", "a"))
    return exploded_df.select("a", F.explode(later_items).alias("b"))


def _large_basket_pairs(df: DataFrame, block_size: int) -> DataFrame:
    """Generate each basket's item pairs from the upper triangle of its block matrix, one block pair at a time."""
    blocks_df = materialize(group_into_blocks(df, ["basket"], "item", block_size))
    left_df = blocks_df.select(
        "basket",
        F.col("members").alias("left"),
        F.col("block").alias("row"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("column"),
    )
    right_df = blocks_df.select(
        "basket",
        F.col("members").alias("right"),
        F.col("block").alias("column"),
        F.explode(F.sequence(F.lit(0), "block")).alias("row"),
    )
    # Force a sort-merge join: the planner underestimates exploded inputs and could broadcast one.
    block_pairs_df = left_df.join(right_df.hint("merge"), ["basket", "row", "column"])
    return explode_block_pairs(
        block_pairs_df.select(
            "left", "right", (F.col("row") == F.col("column")).alias("diagonal")
        )
    )


def _merge_pair_counts(
    counts_df: DataFrame, pairs_df: DataFrame, expected_pairs: int
) -> DataFrame:
    increments_df = pairs_df.select("a", "b", F.lit(1).alias("baskets"))
    combined_df = repartition_by_key(
        counts_df.unionByName(increments_df), ["a", "b"], expected_pairs
    )
    return combined_df.groupBy("a", "b").agg(F.sum("baskets").alias("baskets"))
