"""Schemas and readers for the six raw CRM and ERP tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

TEXT_LIMIT = 50

LEDGER_SCHEMA = "file_name string"
LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, arrived_at timestamp_ntz"
)


@dataclass(frozen=True)
class RawTable:
    """A bronze table definition: source system, file name prefix and column types."""

    name: str
    system: str
    file_prefix: str
    types: Mapping[str, str]
    text_limits: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{column} {type_name}" for column, type_name in self.types.items()
        )

    def text_limit(self, column: str) -> int:
        """Return the maximum length of a string column, in code points."""
        return self.text_limits.get(column, TEXT_LIMIT)


# Schemas and file name prefixes used by the two source systems.
CUSTOMERS = RawTable(
    "crm_cust_info",
    system="crm",
    file_prefix="cust_info",
    types={
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
)
PRODUCTS = RawTable(
    "crm_prd_info",
    system="crm",
    file_prefix="prd_info",
    types={
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "double",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
        "prd_end_dt": "timestamp_ntz",
    },
)
SALES = RawTable(
    "crm_sales_details",
    system="crm",
    file_prefix="sales_details",
    types={
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "double",
        "sls_quantity": "int",
        "sls_price": "double",
    },
)
DEMOGRAPHICS = RawTable(
    "erp_cust_az12",
    system="erp",
    file_prefix="CUST_AZ12",
    types={"cid": "string", "bdate": "date", "gen": "string"},
    text_limits={"gen": 12},
)
LOCATIONS = RawTable(
    "erp_loc_a101",
    system="erp",
    file_prefix="LOC_A101",
    types={"cid": "string", "cntry": "string"},
)
CATEGORIES = RawTable(
    "erp_px_cat_g1v2",
    system="erp",
    file_prefix="PX_CAT_G1V2",
    types={
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
    text_limits={"maintenance": 10},
)

RAW_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: RawTable) -> DataFrame:
    """Read a raw table from `data_dir`."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def read_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pending extracts in `data_dir`, one row per line of text."""
    return spark.read.schema(LINES_SCHEMA).parquet(
        table_path(data_dir, "extract_lines")
    )


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the names of the files already loaded into the raw tables in `data_dir`."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        table_path(data_dir, "processed_files")
    )
