"""Track processed files so that each file name is loaded exactly once, even across crashes.

A load runs in numbered batches. Each batch publishes its rows to bronze first, then writes its audit and
ledger entries under the same batch name. A batch present in bronze but missing from the ledger was
therefore interrupted between these steps, and the next load recovers it from the stored rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.ingest.extracts import file_name
from tallyhouse.operators.joins import union_by_name
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import RAW_TABLES, RawTable
from tallyhouse.sources.table import last_batch_number
from tallyhouse.sources.warehouse import LOAD_BATCH_SERIES, Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit.file_loads"
AUDIT_SCHEMA = "file_path string, file_name string, target_table string, status string, rows_loaded bigint"
AUDIT_COLUMNS = [column.split()[0] for column in AUDIT_SCHEMA.split(",")]


def begin_load(warehouse: Warehouse, tables: Sequence[RawTable]) -> None:
    """Create missing tables and recover any batch that was interrupted after its bronze write."""
    warehouse.create_bronze(tables)
    control_tables = warehouse.ledger, warehouse.table(AUDIT_TABLE)
    last_recorded = min(
        last_batch_number(control_table.batches(), LOAD_BATCH_SERIES)
        for control_table in control_tables
    )
    last_bronze_batches = [
        last_batch_number(warehouse.bronze(table).batches(), LOAD_BATCH_SERIES)
        for table in RAW_TABLES
    ]
    if max(last_bronze_batches) > last_recorded:
        batch = f"{LOAD_BATCH_SERIES}#{max(last_bronze_batches)}"
        log.info("completing the interrupted %s", batch)
        tables_to_recover = [
            table
            for table, number in zip(RAW_TABLES, last_bronze_batches)
            if number > last_recorded
        ]
        record_batch(
            warehouse,
            batch,
            union_by_name(
                _rebuild_audit(warehouse, table, last_recorded)
                for table in tables_to_recover
            ),
        )


def next_batch_name(warehouse: Warehouse) -> str:
    """Return the next batch name after those recorded in the ledger or the audit table."""
    recorded_batches = (
        warehouse.ledger.batches() | warehouse.table(AUDIT_TABLE).batches()
    )
    return f"{LOAD_BATCH_SERIES}#{last_batch_number(recorded_batches, LOAD_BATCH_SERIES) + 1}"


def to_bronze_rows(records: DataFrame, table: RawTable, *extra_cols: str) -> DataFrame:
    """Project records to the bronze schema, adding the `source_file` and `source_path` lineage columns."""
    lineage_cols = file_name().alias("source_file"), F.col("file_path").alias(
        "source_path"
    )
    return records.select(*table.columns, *lineage_cols, *extra_cols)


def record_batch(warehouse: Warehouse, batch: str, audit: DataFrame) -> None:
    """Write the audit entries for a batch already in bronze, and add its loaded files to the ledger."""
    loaded_names = audit.filter("status = 'loaded'").select("file_name")
    audit_entries = audit.withColumns(
        {"batch": F.lit(batch), "recorded_at": F.current_timestamp()}
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(AUDIT_TABLE).append(audit_entries, batch),
            lambda: warehouse.ledger.append(loaded_names, batch),
        ],
    )


def get_stored_file_stats(warehouse: Warehouse) -> DataFrame:
    """Return the `stored_rows` and `null_fields` counts in bronze for each loaded file."""

    def summarize_table(table: RawTable) -> DataFrame:
        null_count = sum(F.isnull(column).cast("int") for column in table.columns)
        return (
            warehouse.bronze(table)
            .read()
            .filter(F.isnotnull("source_path"))
            .groupBy(
                F.col("source_path").alias("file_path"),
                F.lit(table.name).alias("target_table"),
            )
            .agg(
                F.count("*").alias("stored_rows"),
                F.sum(null_count).alias("null_fields"),
            )
        )

    return union_by_name(summarize_table(table) for table in RAW_TABLES)


def _rebuild_audit(
    warehouse: Warehouse, table: RawTable, last_recorded: int
) -> DataFrame:
    unrecorded_rows = warehouse.bronze(table).read_after(
        LOAD_BATCH_SERIES, [f"{LOAD_BATCH_SERIES}#{last_recorded}"]
    )
    counts = unrecorded_rows.groupBy("source_path", "source_file").count()
    entries = counts.select(
        "source_path", "source_file", F.lit(table.name), F.lit("loaded"), "count"
    )
    return entries.toDF(*AUDIT_COLUMNS)
