"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if a later step could have reused the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Keep sketches per country and month from falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # A run has several hundred small stages, many of which can reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Rows take roughly 15 times their Parquet size in memory during a sort.
SORTED_BYTES_PER_TASK = 16 << 20
# Narrow rows with little more than a key compress better, and take roughly 40 times their Parquet size when grouped.
GROUPED_BYTES_PER_TASK = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently, so that small jobs can use the cores a large job leaves idle.

    Results are returned in the order of `actions`. All actions finish before the first error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with input splits small enough to sort without spilling.

    A partitioned write sorts all rows in each task. The original session's configuration is unchanged.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    session.conf.set(
        "spark.sql.files.maxPartitionBytes",
        min(configured_bytes, SORTED_BYTES_PER_TASK),
    )
    return session


def with_small_tasks(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Return a session based on `spark` whose scan and shuffle partition counts scale with `input_bytes`.

    Intended for sorts, joins and aggregations that buffer nearly every input row. Query plans are unaffected, so
    hot keys are still partially aggregated before the shuffle. The original session's configuration is unchanged.
    """
    num_tasks = math.ceil(input_bytes / GROUPED_BYTES_PER_TASK)
    if num_tasks <= 1:
        return spark
    session = with_small_splits(spark)
    session.conf.set(
        "spark.sql.shuffle.partitions", max(shuffle_partitions(spark), num_tasks)
    )
    for key in (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    ):
        configured_bytes = (
            spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
                spark.conf.get(key)
            )
        )
        session.conf.set(key, min(configured_bytes, GROUPED_BYTES_PER_TASK))
    return session


def parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec, defaulting to Zstandard for much smaller files than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesces_partitions(spark: SparkSession) -> bool:
    """Return whether adaptive query execution (AQE) coalesces small shuffle partitions."""
    config_keys = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
    )
    return all(spark.conf.get(key).lower() == "true" for key in config_keys)
