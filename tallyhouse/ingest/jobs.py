"""Jobs that inspect and load the pending files in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.drills import stop_after
from tallyhouse.ingest import extracts, inspection, validation
from tallyhouse.ingest.lateness import compute_arrival_lags
from tallyhouse.ingest.ledger import get_stored_file_stats
from tallyhouse.ingest.load import load_extracts, get_records_to_load, plan_load
from tallyhouse.ingest.resent import compare_resent
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.silver import clean_sales
from tallyhouse.sources import raw
from tallyhouse.sources.raw import RawTable, read_extract_lines, read_ledger
from tallyhouse.sources.warehouse import create_scratch_warehouse


def extract_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load: list each pending file's target table and whether its name has already been loaded."""
    return extracts.route_files(
        read_extract_lines(spark, data_dir), read_ledger(spark, data_dir)
    )


def extract_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field of every pending CSV file as a string, to inspect files with no declared schema."""
    return inspection.explode_fields(read_extract_lines(spark, data_dir))


def extract_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines that prevent a file from loading, with reasons to report to the source system."""
    return validation.find_validation_errors(read_extract_lines(spark, data_dir))


def extract_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each pending file to help detect schema drift."""
    return inspection.infer_types(read_extract_lines(spark, data_dir))


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending files and report each one's status: loaded, skipped, failed or ignored."""
    return load_extracts(
        create_scratch_warehouse(spark, data_dir, []),
        read_extract_lines(spark, data_dir),
    )


def bronze_load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending files to the raw sales table and return it; `source_file` marks the new rows."""
    return _load_and_read_bronze(spark, data_dir, raw.SALES)[0]


def bronze_load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending files to the raw customer table and return it; `source_file` marks the new rows."""
    return _load_and_read_bronze(spark, data_dir, raw.CUSTOMERS)[0]


def bronze_load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending files to the raw product table and return it; `source_file` marks the new rows."""
    return _load_and_read_bronze(spark, data_dir, raw.PRODUCTS)[0]


def bronze_load_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending files to the three raw ERP tables and return their union, tagged with `table_name`."""
    tables = (raw.DEMOGRAPHICS, raw.LOCATIONS, raw.CATEGORIES)
    loaded_tables = zip(tables, _load_and_read_bronze(spark, data_dir, *tables))
    columns = dict.fromkeys(column for table in tables for column in table.columns)
    combined = union_by_name(
        df.withColumn("table_name", F.lit(table.name)) for table, df in loaded_tables
    )
    return combined.select("table_name", *columns, "source_file")


def bronze_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between the bronze write and the ledger update, then rerun the load twice.

    Returns each file name in the final ledger with its `is_new` flag and `bronze_rows` count, showing
    that no rows were lost or duplicated.
    """
    warehouse = create_scratch_warehouse(spark, data_dir, [])
    lines = read_extract_lines(spark, data_dir)
    # The last step is only reached if no file has any rows to write.
    with stop_after(
        "stored crm rows", "stored erp rows", "loaded erp files"
    ) as progress:
        load_extracts(warehouse, lines, progress=progress)
    load_extracts(warehouse, lines)
    load_extracts(warehouse, lines)

    stats_by_name = get_stored_file_stats(warehouse).groupBy(
        extracts.file_name().alias("file_name")
    )
    return (
        extracts.mark_processed(
            warehouse.ledger.read().distinct(), read_ledger(spark, data_dir)
        )
        .join(
            stats_by_name.agg(F.sum("stored_rows").alias("bronze_rows")),
            "file_name",
            "left",
        )
        .select("file_name", (~F.col("in_ledger")).alias("is_new"), "bronze_rows")
        .fillna(0, ["bronze_rows"])
    )


def late_sales_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales arrival lag by month, showing how long late data keeps changing a month's figures."""
    lines = read_extract_lines(spark, data_dir)
    plan = plan_load(lines, read_ledger(spark, data_dir), [raw.SALES])
    return compute_arrival_lags(
        clean_sales(get_records_to_load(lines, plan, raw.SALES), "arrived_at")
    )


def resent_extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file a load would skip with the loaded file of the same name, to catch missed corrections."""
    return compare_resent(
        read_extract_lines(spark, data_dir), read_ledger(spark, data_dir)
    )


def _load_and_read_bronze(
    spark: SparkSession, data_dir: str, *tables: RawTable
) -> list[DataFrame]:
    warehouse = create_scratch_warehouse(spark, data_dir, tables)
    load_extracts(warehouse, read_extract_lines(spark, data_dir), tables)
    return [warehouse.bronze(table).read().drop("source_path") for table in tables]
