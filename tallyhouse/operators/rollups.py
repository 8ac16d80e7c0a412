"""Exact distinct counts for many groupings at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.partitioning import repartition_by_key


def count_distinct_per_group(
    df: DataFrame,
    entity_col: str,
    cell_cols: Sequence[str],
    groups: Column,
    output_col: str,
) -> DataFrame:
    """Count the distinct non-null values of `entity_col` in each group, as `output_col`.

    `cell_cols` defines the finest grain (a cube cell) and must have low cardinality, such as a dashboard's
    filters. `groups` is an array of structs over those columns, listing every group a cell rolls up to.

    Grouping sets would shuffle each row once per grouping. Here the rows are shuffled once, to collect each
    entity's set of cells. Entities with identical sets are counted together, and only the distinct sets are
    rolled up.
    """
    cell_sets_df = (
        df.filter(F.isnotnull(entity_col))
        .groupBy(entity_col)
        .agg(F.sort_array(F.collect_set(F.struct(*cell_cols))).alias("cells"))
        .groupBy("cells")
        .agg(F.min(entity_col).alias("footprint"), F.count("*").alias("entities"))
    )
    # Each set is exploded and deduplicated within one partition, so the exploded rows are never shuffled.
    cells_df = repartition_by_key(cell_sets_df, ["footprint"], df.count()).select(
        "footprint", "entities", F.inline("cells")
    )
    groups_df = cells_df.select("footprint", "entities", F.inline(groups)).distinct()
    return groups_df.groupBy(*groups_df.columns[2:]).agg(
        F.sum("entities").alias(output_col)
    )
