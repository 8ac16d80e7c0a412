"""Streaming ingestion of extracts from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.ingest.load import load_extracts
from tallyhouse.sources.landing import number_lines
from tallyhouse.sources.table import Transform
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.feed import start_feed


def feed_bronze(
    text: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    prepare: Transform | None = None,
) -> StreamingQuery:
    """Validate and load the files from `stream_landing`. The ledger makes batch replays idempotent.

    `prepare` optionally transforms each batch's numbered lines first, for example to correct file names.
    """
    warehouse.create_bronze()

    def load_batch(batch_df: DataFrame, _: str) -> None:
        lines_df = number_lines(batch_df)
        load_extracts(warehouse, prepare(lines_df) if prepare else lines_df)

    return start_feed(text, warehouse, "bronze", load_batch, every)
