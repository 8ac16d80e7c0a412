"""Similarity self-join that finds all row pairs within edit distance 1 without comparing every pair.

Two strings within one edit become equal once at most one character is deleted from each (Mor and
Fraenkel, CACM 1982). Rows are therefore joined on hashes of those deletion variants, and the number of candidate
pairs is proportional to the number of true matches, however many rows share the other columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.blocks import (
    BLOCK_SIZE,
    group_into_blocks,
    explode_block_pairs,
)
from tallyhouse.operators.joins import enrich
from tallyhouse.sources.scratch import materialize


def one_edit_pairs(
    df: DataFrame,
    id_col: str,
    exact_cols: Sequence[str],
    fuzzy_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the row pairs that match on `exact_cols` and have a total edit distance of 0 or 1 over `fuzzy_cols`.

    `id_col` identifies a row. The result has `exact_cols`, `distance`, and the two IDs as `a` < `b`. Rows
    with a null in a compared column never match.
    """
    match_cols = [*exact_cols, *fuzzy_cols]
    grouped_df = group_into_blocks(
        df.dropna(subset=match_cols), match_cols, id_col, block_size
    )
    blocks_df = materialize(
        grouped_df.select(
            F.monotonically_increasing_id().alias("id"), *match_cols, "members"
        )
    )

    hashes = F.concat(*[_deletion_hashes(column, match_cols) for column in fuzzy_cols])
    signatures_df = blocks_df.select(
        "id", F.explode(F.array_distinct(hashes)).alias("hash")
    )
    # Force a sort-merge join: the planner underestimates exploded inputs and could broadcast one.
    hash_matches_df = (
        signatures_df.toDF("id", "hash")
        .join(signatures_df.toDF("other_id", "hash").hint("merge"), "hash")
        .filter("id < other_id")
        .select("id", "other_id")
        .distinct()
    )
    self_pairs_df = blocks_df.filter(F.array_size("members") > 1).select(
        "id", F.col("id").alias("other_id")
    )
    other_df = blocks_df.select(
        *[F.col(name).alias(f"other_{name}") for name in ("id", *fuzzy_cols, "members")]
    )
    candidates_df = enrich(
        materialize(hash_matches_df.union(self_pairs_df)),
        (blocks_df, "id"),
        (other_df, "other_id"),
    )

    block_pairs_df = candidates_df.select(
        *exact_cols,
        sum(F.levenshtein(column, f"other_{column}") for column in fuzzy_cols).alias(
            "distance"
        ),
        F.col("members").alias("left"),
        F.col("other_members").alias("right"),
        (F.col("id") == F.col("other_id")).alias("diagonal"),
    )
    return explode_block_pairs(block_pairs_df.filter("distance <= 1"))


def _deletion_hashes(fuzzy_col: str, match_cols: Sequence[str]) -> Column:
    """Hash `match_cols` once per single-character deletion from `fuzzy_col`, and once unchanged."""

    def hash_variant(position: Column) -> Column:
        variant = F.overlay(fuzzy_col, F.lit(""), position, 1)
        return F.xxhash64(
            *[variant if column == fuzzy_col else column for column in match_cols]
        )

    return F.transform(F.sequence(F.lit(1), F.length(fuzzy_col) + 1), hash_variant)
