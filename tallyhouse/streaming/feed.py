"""Shared streaming helpers: file sources, checkpointing and batch names for exactly-once writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.sources.landing import LANDING_STREAM_OPTIONS
from tallyhouse.sources.raw import RawTable
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, str], None]


def stream_raw(
    spark: SparkSession,
    source_dir: str,
    table: RawTable,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a raw table from Parquet files as they arrive anywhere under `source_dir`."""
    reader = spark.readStream.schema(table.schema).options(**LANDING_STREAM_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(source_dir)


def start_feed(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and a batch name that is stable across replays.

    The checkpoint is stored in the warehouse, alongside the target tables. With a `trigger_interval` such as
    "1 minute", the query keeps running; without one, it stops after processing all available data.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            handler(batch_df, f"{name}#{batch_id}")

    checkpoint = f"{warehouse.root}/checkpoints/{name}"
    writer = stream_df.writeStream.foreachBatch(run_batch).option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()
