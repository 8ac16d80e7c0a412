"""Initial historical load of a warehouse, from one full extract per raw table."""

from __future__ import annotations

import logging
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fields import parse_as
from tallyhouse.functions.logic import any_of
from tallyhouse.ingest.ledger import (
    AUDIT_SCHEMA,
    begin_load,
    to_bronze_rows,
    next_batch_name,
    record_batch,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_extract import SURPLUS_FIELDS_COLUMN, read_extract
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.raw import RAW_TABLES, RawTable
from tallyhouse.sources.table import ValidationError, raise_on_violations
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_full_extracts(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Load the six full extracts under `folder`, such as `source_crm/cust_info.csv`; return the audit.

    Each is read once: it is validated while it is written, and published only if no record was at
    fault. History is taken as the source systems hold it, so a value only has to convert to its
    column's type; its spelling and length are not checked.
    """
    begin_load(warehouse, RAW_TABLES)
    file_names = [_full_extract_name(table) for table in RAW_TABLES]
    ledger_entries = (
        warehouse.ledger.read().filter(F.col("file_name").isin(file_names)).distinct()
    )
    processed_names = {name for (name,) in ledger_entries.collect()}
    batch = next_batch_name(warehouse)

    def load_table(table: RawTable) -> dict[str, object]:
        name = _full_extract_name(table)
        path = f"{source_dir}/source_{table.system}/{name}"
        entry = {
            "file_path": path,
            "file_name": name,
            "target_table": table.name,
            "rows_loaded": 0,
        }
        if name in processed_names:
            return entry | {"status": "skipped"}
        try:
            rows_loaded = _store_full_extract(warehouse, table, path, batch)
        except (ValidationError, PySparkException, Py4JJavaError) as exc:
            # Only validation and read errors mark the file as failed; cluster errors must propagate.
            if not isinstance(exc, ValidationError) and "FAILED_READ_FILE" not in str(
                exc
            ):
                raise
            log.error("%s: %s", path, exc)
            return entry | {"status": "failed"}
        return entry | {"status": "loaded", "rows_loaded": rows_loaded}

    entries = run_concurrently(
        warehouse.spark, [partial(load_table, table) for table in RAW_TABLES]
    )
    audit = literal_dataframe(warehouse.spark, entries, AUDIT_SCHEMA)
    record_batch(warehouse, batch, audit)
    return audit


def _store_full_extract(
    warehouse: Warehouse, table: RawTable, path: str, batch: str
) -> int:
    if not SharedPath(warehouse.spark, path).exists():
        raise ValidationError(1, "missing file")
    extract = read_extract(warehouse.spark, path)
    header = [column for column in extract.columns if column != SURPLUS_FIELDS_COLUMN]
    if not header or len(set(header) & set(table.columns)) < len(header):
        raise ValidationError(1, "unusable header")
    raw_cols = {
        name: F.col(name) if name in header else F.lit(None).cast("string")
        for name in table.columns
    }
    typed_cols = {
        name: parse_as(value, table.types[name]) for name, value in raw_cols.items()
    }
    is_invalid = F.col(SURPLUS_FIELDS_COLUMN) | any_of(
        raw_cols[name].isNotNull() & typed_cols[name].isNull() for name in header
    )
    records = extract.withColumns(
        {**typed_cols, "is_faulty": is_invalid, "file_path": F.lit(path)}
    )
    bronze = warehouse.bronze(table)
    bronze.append(
        to_bronze_rows(records, table, "is_faulty"),
        batch,
        validate=lambda written: raise_on_violations(
            written.filter("is_faulty"), "faulty records"
        ),
    )
    return bronze.read_batches([batch]).count()


def _full_extract_name(table: RawTable) -> str:
    return f"{table.file_prefix}.csv"
