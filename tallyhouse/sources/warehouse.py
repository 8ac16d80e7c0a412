"""Warehouse folder layout: one subfolder per layer, each with one subfolder per table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.raw import LEDGER_SCHEMA, RAW_TABLES, RawTable, table_path
from tallyhouse.sources.scratch import create_scratch_dir
from tallyhouse.sources.table import Table

LINEAGE_SCHEMA = "source_file string, source_path string"
# The batch series used to number loads into the bronze tables and the ledger.
LOAD_BATCH_SERIES = "load"


class Warehouse:
    """A stateless handle to a warehouse folder. All state is stored in the folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> Table:
        """Return the table named `layer.name`. The table and its layer are created on first write."""
        layer, table = name.split(".")
        return Table(self.spark, f"{self.root}/{layer}/{table}")

    def tables(self) -> dict[str, Table]:
        """Return every table that has been created or written to, keyed by name."""
        folders = SharedPath(self.spark, self.root).glob("*/*/{data,versions}")
        return {
            name: self.table(name)
            for name in (".".join(folder.split("/")[-3:-1]) for folder in folders)
        }

    def create_views(self) -> None:
        """Register each table's current snapshot as a temp view, e.g. `gold.fact_sales` as `gold_fact_sales`."""
        for name, table in self.tables().items():
            if table.exists():
                table.read().createOrReplaceTempView(name.replace(".", "_"))

    def bronze(self, raw_table: RawTable) -> Table:
        """Return the bronze table for `raw_table`, which has the raw columns plus source file lineage."""
        return self.table(f"bronze.{raw_table.name}")

    def outstanding(self, raw_table: RawTable, target: Table) -> DataFrame:
        """Return the rows loaded into a raw table since `target` was last updated."""
        return (
            self.bronze(raw_table)
            .read_after(LOAD_BATCH_SERIES, target.batches())
            .select(*raw_table.columns)
        )

    def superseded_folders(self) -> list[str]:
        """List unreferenced data folders. Dimension versions used to build the fact table are retained for its audit."""
        pinned_versions = self.table("gold.fact_sales").version().built_from
        return [
            folder
            for name, table in self.tables().items()
            for folder in table.superseded_folders(
                pinned_versions.get(name) if name.startswith("gold.") else None
            )
        ]

    @property
    def ledger(self) -> Table:
        """The table that records the names of all files loaded so far."""
        return self.table("bronze.processed_files")

    def create_bronze(self, tables: Iterable[RawTable] = RAW_TABLES) -> None:
        """Create an empty ledger and empty bronze tables if they do not exist."""
        self.ledger.create(LEDGER_SCHEMA)
        for raw_table in tables:
            self.bronze(raw_table).create(f"{raw_table.schema}, {LINEAGE_SCHEMA}")

    def adopt(self, data_dir: str, tables: Iterable[RawTable] = RAW_TABLES) -> None:
        """Initialize bronze from the raw tables of a data folder, and from its ledger if it has one.

        The data is referenced in place, so the folder must remain available. Existing tables are unchanged.
        """
        for raw_table in tables:
            source_path = SharedPath(self.spark, table_path(data_dir, raw_table.name))
            if not source_path.exists():
                raise FileNotFoundError(str(source_path))
            self.bronze(raw_table).create(
                f"{raw_table.schema}, {LINEAGE_SCHEMA}", source_path.qualified()
            )
        ledger_path = SharedPath(self.spark, table_path(data_dir, "processed_files"))
        if ledger_path.exists():
            self.ledger.create(LEDGER_SCHEMA, ledger_path.qualified())


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str | None = None,
    tables: Iterable[RawTable] = RAW_TABLES,
) -> Warehouse:
    """Create a temporary warehouse for one job, optionally from a data folder. It lasts until the application ends."""
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    if data_dir:
        warehouse.adopt(data_dir, tables)
    return warehouse
