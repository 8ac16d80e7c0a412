"""Small DataFrames built from literals, such as check definitions or a run's status rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small DataFrame from `rows`, filling missing columns with null.

    Unlike `createDataFrame`, this embeds the data in the query plan and starts no Python workers.
    """
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a query plan."""
    return literal_dataframe(spark, [], schema).limit(0)
