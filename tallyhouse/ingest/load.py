"""Incremental load of extracts. Each file is loaded atomically, and each file name at most once."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import is_one_of
from tallyhouse.ingest import extracts
from tallyhouse.ingest.ledger import (
    AUDIT_COLUMNS,
    begin_load,
    to_bronze_rows,
    next_batch_name,
    record_batch,
)
from tallyhouse.ingest.validation import header_error, validate_records
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import list_landing, read_landing
from tallyhouse.sources.raw import RAW_TABLES, RawTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


def load_extracts(
    warehouse: Warehouse,
    landing: DataFrame | str,
    tables: Sequence[RawTable] | None = None,
    progress: ProgressCallback = log.info,
) -> DataFrame:
    """Append every new, valid file to its bronze table and return the audit, one row per file.

    `landing` is a directory or a DataFrame of its lines. `tables` restricts the load to those tables' files.
    Each source system is loaded as one batch, and `progress` is called after each step is committed.
    """
    target_tables = tables or RAW_TABLES
    begin_load(warehouse, target_tables)
    ledger = warehouse.ledger.read()
    lines = read_pending_lines(ledger, landing) if isinstance(landing, str) else landing
    plan = plan_load(lines, ledger, tables)
    audit = plan.select(*AUDIT_COLUMNS)
    new_row_counts = dict(audit.groupBy("target_table").sum("rows_loaded").collect())

    def append_to_bronze(batch: str, table: RawTable) -> None:
        warehouse.bronze(table).append(
            to_bronze_rows(get_records_to_load(lines, plan, table), table), batch
        )

    systems = list(dict.fromkeys(table.system for table in target_tables))
    for system in systems:
        batch, system_tables = next_batch_name(warehouse), [
            table for table in target_tables if table.system == system
        ]
        writes = [
            partial(append_to_bronze, batch, table)
            for table in system_tables
            if new_row_counts.get(table.name)
        ]
        if writes:
            run_concurrently(warehouse.spark, writes)
            progress(f"stored {system} rows")
        # Files with no target table are audited in the last system's batch.
        audit_targets = {table.name for table in system_tables} | (
            {None} if system == systems[-1] else set()
        )
        if audit_targets & new_row_counts.keys():
            record_batch(
                warehouse,
                batch,
                audit.filter(is_one_of(F.col("target_table"), audit_targets)),
            )
        progress(f"loaded {system} files")
    return audit


def read_pending_lines(ledger: DataFrame, landing_dir: str) -> DataFrame:
    """Read the lines in a landing directory without opening processed files or files that are not extracts.

    Unopened and empty files appear as a single blank placeholder line so that the audit still lists them.
    """
    spark = ledger.sparkSession
    listing = list_landing(spark, landing_dir).withColumn(
        "file_name", extracts.file_name()
    )
    is_extract = extracts.target_table(F.col("file_name")).isNotNull()
    pending_files = extracts.mark_processed(listing, ledger).filter(
        ~F.col("in_ledger") & is_extract
    )
    locations = [location for (location,) in pending_files.select("location").collect()]
    placeholders = listing.select(
        "file_path",
        F.lit(0).cast("bigint").alias("line_no"),
        F.lit("").alias("line_text"),
        F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
    ).distinct()
    return (
        placeholders.unionByName(read_landing(spark, locations))
        if locations
        else placeholders
    )


def plan_load(
    lines: DataFrame, ledger: DataFrame, tables: Sequence[RawTable] | None = None
) -> DataFrame:
    """Determine each file's `status` and `rows_loaded`, optionally only for files routed to `tables`.

    Path order is treated as arrival order. For each file name not in the ledger, the first valid file is
    loaded, earlier ones are marked failed and later ones are skipped. Files with no target table are ignored.
    """
    if tables:
        lines = lines.filter(extracts.table_prefilter(tables))
    files = extracts.mark_processed(extracts.describe_files(lines), ledger)
    if tables:
        files = files.filter(
            F.col("target_table").isin([table.name for table in tables])
        )
    is_candidate = (
        F.isnotnull("target_table") & ~F.col("in_ledger") & header_error().isNull()
    )
    files = materialize(files.withColumn("is_candidate", is_candidate))

    validation_counts = (
        validate_records(lines, files.filter("is_candidate"))
        .groupBy("file_path")
        .agg(F.count("*").alias("records"), F.count("reason").alias("faults"))
    )
    first_valid_files = (
        files.filter("is_candidate")
        .join(validation_counts, "file_path", "left")
        .fillna(0, ["records", "faults"])
        .filter("faults = 0")
        .groupBy("file_name")
        .agg(F.min(F.struct("file_path", "records")).alias("winner"))
    )
    path = F.col("file_path")
    first_valid_path = F.col("winner.file_path")
    status = (
        F.when(F.isnull("target_table"), "ignored")
        .when(F.col("in_ledger") | (path > first_valid_path), "skipped")
        .when(path == first_valid_path, "loaded")
        .otherwise("failed")
    )
    rows_loaded = F.when(path == first_valid_path, F.col("winner.records")).otherwise(0)
    plan = files.join(first_valid_files, "file_name", "left").withColumns(
        {"status": status, "rows_loaded": rows_loaded}
    )
    return materialize(plan.select(*AUDIT_COLUMNS, "header_line", "header"))


def get_records_to_load(
    lines: DataFrame, plan: DataFrame, table: RawTable
) -> DataFrame:
    """Return the rows that `plan` appends to `table`, with `file_path` and `arrived_at`."""
    return extracts.parse_typed_records(lines, plan.filter("status = 'loaded'"), table)
