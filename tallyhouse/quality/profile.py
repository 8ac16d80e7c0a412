"""Column-level profiling for arbitrary tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.measures import total
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.literal import literal_dataframe

_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_SLOT_BY_TYPE = {"int": "whole", "bigint": "whole", "double": "real"}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts per column, plus padded value count and max length for strings.

    Each table is scanned once to get value counts for all columns. All statistics are derived from those counts.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        indexed_dtypes = list(enumerate(df.dtypes, start=len(column_metadata)))
        column_metadata += [
            {
                "number": index,
                "table_name": table_name,
                "column_name": name,
                "is_text": dtype == "string",
            }
            for index, (name, dtype) in indexed_dtypes
        ]
        unpivoted_dfs.append(
            df.select(
                F.inline(
                    F.array(
                        *[
                            _to_typed_slot(index, *column)
                            for index, column in indexed_dtypes
                        ]
                    )
                )
            )
        )

    count, text = F.col("count"), F.col("text")
    is_null = F.isnull("whole") & F.isnull("real") & text.isNull()
    stats = (
        union_by_name(unpivoted_dfs)
        .groupBy("number", *_SLOT_TYPES)
        .count()
        .groupBy("number")
        .agg(
            total(count).alias("row_count"),
            total(F.when(is_null, count)).alias("nulls"),
            F.count_if(~is_null).alias("distinct_values"),
            total(F.when(text.startswith(" ") | text.endswith(" "), count)).alias(
                "padded"
            ),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    metadata_df = literal_dataframe(
        stats.sparkSession,
        column_metadata,
        "number int, table_name string, column_name string, is_text boolean",
    )
    string_stats = [
        F.when(F.col("is_text"), F.col(name)).alias(name)
        for name in ("padded", "max_length")
    ]
    return (
        metadata_df.join(stats, "number", "left")
        .fillna(0, ["row_count", "nulls", "distinct_values", "padded"])
        .select(
            "table_name",
            "column_name",
            "row_count",
            "nulls",
            "distinct_values",
            *string_stats,
        )
    )


def _to_typed_slot(column_index: int, column: str, dtype: str) -> Column:
    """Build a struct with the value in the field matching its type, so numbers are compared numerically."""
    target_slot = _SLOT_BY_TYPE.get(dtype, "text")
    slots = [
        (F.col(column) if slot == target_slot else F.lit(None))
        .cast(slot_type)
        .alias(slot)
        for slot, slot_type in _SLOT_TYPES.items()
    ]
    return F.struct(F.lit(column_index).alias("number"), *slots)
