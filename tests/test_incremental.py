"""Test that incremental processing matches a full rebuild and is idempotent."""

from collections import Counter
from datetime import date, datetime

from tallyhouse.incremental.masters import merge_customers, merge_products
from tallyhouse.incremental.run import run_incrementally
from tallyhouse.incremental.sales import (
    KEYED_LINES,
    backfill_customer_keys,
    refresh_months,
    store_keyed_lines,
)
from tallyhouse.plans import models, silver
from tallyhouse.plans.build import build_model
from tallyhouse.plans.runs import rebuild, run_warehouse
from tallyhouse.plans.tables import DEFAULT_AS_OF
from tallyhouse.sources import raw
from tallyhouse.sources.warehouse import create_scratch_warehouse
from tests.compare import to_multiset
from tests.samples import append_to_bronze, generate_edge_case_tables, write_data_folder


def test_successive_merges_match_full_rebuild(warehouse, awkward_dir):
    warehouse.adopt(awkward_dir)
    cases = [
        (raw.CUSTOMERS, models.CUSTOMERS, merge_customers, silver.clean_customers),
        (raw.PRODUCTS, models.PRODUCTS, merge_products, silver.clean_products),
    ]
    for source, model, merge, clean in cases:
        target = warehouse.table(model.table)
        for seed in range(4):
            append_to_bronze(
                warehouse, source, generate_edge_case_tables(seed)[source.name][:12]
            )
            merge(warehouse)
            assert to_multiset(target.read()) == to_multiset(
                clean(warehouse.bronze(source).read())
            )
        merged_version = target.version()
        merge(warehouse)
        assert target.version() == merged_version


def test_merges_and_backfills_rewrite_only_affected_files(
    warehouse, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def make_customer(customer_id, key_prefix, year):
        return (
            customer_id,
            f"{key_prefix}{customer_id}",
            "Ada",
            "Nor",
            "S",
            "F",
            date(year, 1, 1),
        )

    def make_product(product_id, cost, year):
        return (
            product_id,
            f"AA-BB-PN{product_id // 2}",
            "Tent",
            cost,
            "M",
            datetime(year, 1 + product_id % 2, 1),
            None,
        )

    history = {
        raw.CUSTOMERS.name: [
            make_customer(customer_id, "K", 2010) for customer_id in range(3200)
        ],
        raw.PRODUCTS.name: [
            make_product(product_id, 1.0, 2010) for product_id in range(3200)
        ],
        raw.SALES.name: [
            (f"O{n}", "PN1", n * 7919 % 3210, 0, 0, 0, 1.0, 1, 1.0) for n in range(6420)
        ],
    }
    warehouse.adopt(write_data_folder(tmp_path / "history", history))
    build_model(warehouse, models.PRODUCTS)
    store_keyed_lines(warehouse)
    # Corrupt the historical files so that rereading their records would fail.
    for name in history:
        history_file = tmp_path / "history" / f"{name}.parquet"
        history_file.write_bytes(
            b"PAR1" + bytes(2000) + history_file.read_bytes()[2004:]
        )

    def list_data_files():
        table_names = models.CUSTOMERS.table, models.PRODUCTS.table, KEYED_LINES
        return [set(warehouse.table(name).read().inputFiles()) for name in table_names]

    def merge_and_backfill(customers, products):
        append_to_bronze(warehouse, raw.CUSTOMERS, customers)
        append_to_bronze(warehouse, raw.PRODUCTS, products)
        merge_products(warehouse)
        return backfill_customer_keys(warehouse).count()

    initial_files = list_data_files()
    assert (
        merge_and_backfill(
            [*history[raw.CUSTOMERS.name], make_customer(5, "old", 2000)],
            history[raw.PRODUCTS.name],
        )
        == 0
    )
    assert list_data_files() == initial_files
    adjacent_ids = range(3180, 3210)
    assert (
        merge_and_backfill(
            [make_customer(n, "new", 2011) for n in adjacent_ids],
            [make_product(n, 2.0, 2011) for n in adjacent_ids],
        )
        == 60
    )
    for before, after in zip(initial_files, list_data_files()):
        assert len(before) == 32 and len(before - after) == 1
    assert (
        warehouse.table(models.CUSTOMERS.table)
        .read()
        .filter("customer_key LIKE 'new%'")
        .count()
        == 30
    )


def test_bronze_compaction_preserves_unprocessed_batches(warehouse, clean_dir):
    warehouse.adopt(clean_dir)
    for order_number in ("O3", "O4"):
        refresh_months(warehouse)
        append_to_bronze(
            warehouse, raw.SALES, [(order_number, "PN1", 1, 0, 0, 0, 1.0, 1, 1.0)]
        )
        append_to_bronze(
            warehouse, raw.SALES, [(order_number, "PN2", 1, 0, 0, 0, 1.0, 1, 1.0)]
        )
    warehouse.bronze(raw.SALES).compact()
    assert to_multiset(
        refresh_months(warehouse).filter("order_month IS NULL")
    ) == Counter([(None, 4, 2, 4.0, 1)])


def test_product_key_change_reopens_previous_version(warehouse, clean_dir):
    warehouse.adopt(clean_dir)
    merge_products(warehouse)
    append_to_bronze(
        warehouse,
        raw.PRODUCTS,
        [(11, "AA-BB-PN2", "Mug", 2.0, "S", datetime(2013, 1, 1), None)],
    )
    merge_products(warehouse)
    end_dates_df = (
        warehouse.table(models.PRODUCTS.table).read().select("product_id", "end_date")
    )
    assert to_multiset(end_dates_df) == Counter(
        [(10, None), (11, None), (12, date(2012, 12, 31))]
    )


def test_refresh_skips_unaffected_month_partitions(warehouse, clean_dir, tmp_path):
    warehouse.adopt(clean_dir)
    refresh_months(warehouse)
    # Corrupt the August partition so that reading or rewriting it would fail.
    (august_file,) = tmp_path.glob("*/silver/*/data/*/order_month=2013-08-01/*.parquet")
    august_file.write_bytes(b"not Parquet")

    late_line = ("O3", "PN1", 2, 20130715, 0, 0, 5.0, 1, 5.0)
    append_to_bronze(
        warehouse, raw.SALES, [late_line, ("O4", "PN1", None, 0, 0, 0, 1.0, 1, 1.0)]
    )
    for added in (1, 0):
        assert to_multiset(refresh_months(warehouse)) == Counter(
            [
                (date(2013, 7, 1), 2, added, 25.0, 2),
                (date(2013, 8, 1), 1, 0, 3.0, 1),
                (None, 1, added, 1.0, 0),
            ]
        )


def test_refresh_handles_empty_table_and_null_order_dates(warehouse):
    warehouse.create_bronze()
    assert refresh_months(warehouse).isEmpty()
    append_to_bronze(warehouse, raw.SALES, [])
    assert refresh_months(warehouse).isEmpty()
    append_to_bronze(warehouse, raw.SALES, [("O1", "PN1", 1, 0, 0, 0, 1.0, 1, 1.0)])
    assert to_multiset(refresh_months(warehouse)) == Counter([(None, 1, 1, 1.0, 1)])
    append_to_bronze(
        warehouse, raw.SALES, [("O2", "PN1", 1, 10000105, 0, 0, 1.0, 1, 1.0)]
    )
    assert to_multiset(refresh_months(warehouse)) == Counter(
        [(None, 1, 0, 1.0, 1), (date(1000, 1, 1), 1, 1, 1.0, 1)]
    )


def test_backfill_updates_only_customer_keys(warehouse, clean_dir):
    warehouse.adopt(clean_dir)
    append_to_bronze(warehouse, raw.SALES, [("O3", "PN1", 3, 0, 0, 0, 5.0, 1, 5.0)] * 2)
    store_keyed_lines(warehouse)
    before_df = warehouse.table(KEYED_LINES).read()
    customer_rows = [
        (3, "K3", "Cy", "Ost", "S", "M", None),
        (1, None, "Ada", "Nor", "S", "F", None),
    ]
    append_to_bronze(warehouse, raw.CUSTOMERS, customer_rows)

    changes_df = backfill_customer_keys(warehouse).select(
        "order_number", "old_customer_key", "new_customer_key"
    )
    assert to_multiset(changes_df) == Counter(
        [("O1", "K1", None), ("O3", None, "K3"), ("O3", None, "K3")]
    )
    assert backfill_customer_keys(warehouse).isEmpty()
    after_df = warehouse.table(KEYED_LINES).read()
    assert to_multiset(after_df.drop("customer_key")) == to_multiset(
        before_df.drop("customer_key")
    )
    assert to_multiset(after_df.select("customer_key")) == Counter(
        [(None,), ("K2",), ("K3",), ("K3",)]
    )


def test_incremental_run_matches_full_run(spark, warehouse, small_dir):
    lines_df = raw.read_extract_lines(spark, small_dir)
    warehouse.adopt(small_dir)
    rebuild(warehouse, models.SILVER, DEFAULT_AS_OF)
    run_incrementally(warehouse, lines_df, DEFAULT_AS_OF)
    rebuilt = create_scratch_warehouse(spark, small_dir)
    run_warehouse(rebuilt, lines_df, DEFAULT_AS_OF)
    for model in models.MODELS.values():
        assert to_multiset(warehouse.table(model.table).read()) == to_multiset(
            rebuilt.table(model.table).read()
        ), model.name
