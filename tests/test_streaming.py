"""Test that streaming results match batch results regardless of file arrivals, restarts and replays."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse import sqlspec
from tallyhouse.ingest.ledger import get_stored_file_stats
from tallyhouse.plans import models
from tallyhouse.plans.build import build_models
from tallyhouse.sources import raw
from tallyhouse.sources.landing import stream_landing
from tallyhouse.streaming import bronze, feed, monitors, star
from tests.compare import assert_matches_sql, to_multiset
from tests.samples import (
    build_arrow_table,
    generate_edge_case_tables,
    write_landing_files,
)


@pytest.fixture
def crash_once(monkeypatch):
    """Fail a stream once, after its second micro-batch is written but before Spark commits it to the checkpoint."""
    failed_batches = []

    def start_failing_stream(stream, warehouse, name, handle, every):
        def handle_then_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            if batch_id.endswith("#1") and not failed_batches:
                failed_batches.append(batch_id)
                raise RuntimeError("made-up crash")

        return feed.start_feed(stream, warehouse, name, handle_then_crash, every)

    # The patched attribute must match the name under which these modules import feed.start_feed.
    for module in (bronze, monitors, star):
        monkeypatch.setattr(module, "start_feed", start_failing_stream)


@pytest.fixture
def run_with_crash(spark, warehouse, tmp_path, crash_once):
    """Stream an edge-case table in three micro-batches, replaying the second after a crash."""

    def run(table, start_query):
        landing_dir = Path(write_landing_files(tmp_path, {}))
        rows = generate_edge_case_tables()[table.name]
        for part in range(3):
            pq.write_table(
                build_arrow_table(rows[part::3], table.schema),
                landing_dir / f"{part}.parquet",
            )
        stream = feed.stream_raw(spark, str(landing_dir), table, files_per_batch=1)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            start_query(stream, warehouse).awaitTermination()
        start_query(stream, warehouse).awaitTermination()

    return run


def test_date_dimension_matches_batch_result_after_replay(
    warehouse, awkward_dir, run_with_crash
):
    run_with_crash(raw.SALES, star.feed_dim_dates)
    actual = warehouse.table(models.DIM_DATES.table).read()
    assert_matches_sql(actual, awkward_dir, sqlspec.load_statement("gold_dim_dates"))


def test_stale_record_does_not_overwrite_newer_record_from_bronze(
    spark, warehouse, clean_dir, tmp_path
):
    warehouse.adopt(clean_dir)
    build_models(
        warehouse, [models.DEMOGRAPHICS, models.LOCATIONS, models.DIM_CUSTOMERS]
    )
    landing_dir = write_landing_files(tmp_path, {})
    records = [
        (1, "K2", "Old", "Nor", "S", "F", date(2000, 1, 1)),
        (2, "K1", "New", "Sud", "S", "F", None),
    ]
    pq.write_table(
        build_arrow_table(records, raw.CUSTOMERS.schema),
        f"{landing_dir}/records.parquet",
    )
    star.feed_dim_customers(
        feed.stream_raw(spark, landing_dir, raw.CUSTOMERS), warehouse
    ).awaitTermination()
    actual = (
        warehouse.table(models.DIM_CUSTOMERS.table)
        .read()
        .select("customer_id", "first_name", "country")
    )
    assert to_multiset(actual) == Counter(
        [(1, "Ada", "Germany"), (2, "New", "Germany")]
    )


def test_landing_files_are_ingested_exactly_once(
    spark, warehouse, tmp_path, crash_once
):
    def ingest_files(files):
        bronze.feed_bronze(
            stream_landing(spark, write_landing_files(tmp_path, files)), warehouse
        ).awaitTermination()

    # Both the valid and the malformed extracts are synthetic test data.
    ingest_files(
        {"1/cust_info_a.csv": "cst_id\n1\n", "1/LOC_A101_b.csv": "planet\nMars\n"}
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        ingest_files(
            {
                "2/cust_info_a.csv": "cst_id\n2\n3\n",
                "2/LOC_A101_b.csv": "cid,cntry\nK1,NA\nK2,Peru\n",
            }
        )
    ingest_files({})
    ingest_files({})
    file_stats = get_stored_file_stats(warehouse).withColumn(
        "file_path", F.substring_index("file_path", "/", -2)
    )
    assert to_multiset(file_stats) == Counter(
        [
            ("1/cust_info_a.csv", "crm_cust_info", 1, 6),
            ("2/LOC_A101_b.csv", "erp_loc_a101", 2, 1),
        ]
    )
    assert warehouse.ledger.read().count() == 2
