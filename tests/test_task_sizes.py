"""Per-task data volume and shuffle count must not grow with table size or key skew."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyhouse.incremental.sales import append_sales
from tallyhouse.learning.recommendations import recommend
from tallyhouse.operators import partitioning
from tallyhouse.operators.checks import find_orphan_values
from tallyhouse.operators.cooccurrence import frequent_pairs
from tallyhouse.operators.grid import star_join
from tallyhouse.operators.joins import lookup_join, estimate_size_bytes
from tallyhouse.operators.rollups import count_distinct_per_group
from tallyhouse.plans import gold, models
from tallyhouse.plans.build import (
    CHECK_RESULTS_TABLE,
    build_gold,
    build_model,
    record_checks,
)
from tallyhouse.plans.silver import clean_customers, clean_products, clean_sales
from tallyhouse.quality.audits import find_duplicate_lines
from tallyhouse.quality.star_keys import audit_star_keys
from tallyhouse.reports.dashboard import sales_by_category_year
from tallyhouse.reports.markets import best_sellers
from tallyhouse.reports.panels import compute_panel_metrics
from tallyhouse.session import with_small_splits
from tallyhouse.sources import raw
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.streaming.feed import stream_raw
from tallyhouse.streaming.star import feed_fact_sales
from tests.compare import to_multiset, physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

NUM_SALES_LINES = 6000


@pytest.fixture(scope="module")
def raw_lines(spark):
    """Synthetic sales with three lines per order, skewed so that one customer has a third of the orders."""
    return materialize(
        spark.range(NUM_SALES_LINES).selectExpr(
            "concat('O', id div 3) AS sls_ord_num",
            "concat('P', id % 300) AS sls_prd_key",
            "if(id % 9 < 3, 7, id div 3 % 200) AS sls_cust_id",
            "int(20080101 + id % 7 * 10000 + id % 12 * 100) AS sls_order_dt",
            "20150101 AS sls_ship_dt",
            "20150102 AS sls_due_dt",
            "2D AS sls_sales",
            "1 AS sls_quantity",
            "2D AS sls_price",
        )
    )


@pytest.fixture(scope="module")
def customers(spark):
    return materialize(
        spark.range(200).selectExpr(
            "id AS customer_id",
            "concat('K', id) AS customer_key",
            "concat('Country ', nullif(id % 70, 0)) AS country",
            "'N/A' AS gender",
            "'N/A' AS marital_status",
            "DATE '1980-01-01' AS birth_date",
        )
    )


@pytest.fixture(scope="module")
def products(spark):
    text_exprs = [
        f"'{name}' AS {name}"
        for name in ("product_name", "subcategory", "product_line")
    ]
    key_exprs = (
        "id AS product_key",
        "id AS product_id",
        "concat('P', id) AS product_number",
    )
    return materialize(
        spark.range(300).selectExpr(
            *key_exprs, *text_exprs, "string(id % 4) AS category", "1D AS cost"
        )
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", NUM_SALES_LINES // 100)


@pytest.fixture
def small_groups(monkeypatch):
    monkeypatch.setattr(
        "tallyhouse.session.GROUPED_BYTES_PER_TASK", 2000, raising=False
    )


@pytest.fixture(scope="module")
def customer_records(spark):
    """Synthetic customer records where a third share one ID and the rest each have their own."""
    text_exprs = [f"md5(string(id)) AS {name}" for name in raw.CUSTOMERS.columns[1:-1]]
    create_date_expr = "date_from_unix_date(int(id)) AS cst_create_date"
    return (
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, 7, id) AS cst_id", *text_exprs, create_date_expr)
        .coalesce(1)
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write during the test, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path] = physical_plan(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def get_max_shuffle_partitions(column, *plans):
    """Return the highest partition count among shuffles whose first partitioning key is `column`."""
    return max(
        map(
            int,
            re.findall(
                rf"Exchange hashpartitioning\({column}#.*, (\d+)\)", "\n".join(plans)
            ),
        )
    )


def assert_joins_after_one_shuffle(plan):
    plan_above_scan = plan[: plan.index("Scan ")]
    assert plan_above_scan.count("Exchange") == 1 and "SortMergeJoin" not in plan


def write_dimensions(warehouse, customers, products):
    warehouse.table(models.DIM_CUSTOMERS.table).replace(customers)
    warehouse.table(models.DIM_PRODUCTS.table).replace(products)


def get_query_plan(table_name, plans_by_path):
    (plan,) = [
        plan
        for path, plan in plans_by_path.items()
        if f"/{table_name.replace('.', '/')}/" in path
    ]
    return plan


def test_lookup_join_uses_sort_merge_only_if_dimension_is_too_large_to_hash(
    raw_lines, customers, monkeypatch
):
    assert "Sort" not in physical_plan(
        lookup_join(clean_sales(raw_lines), customers, "customer_id")
    )
    monkeypatch.setattr("tallyhouse.operators.joins.HASHED_BYTES_PER_TASK", 1)
    assert "SortMergeJoin" in physical_plan(
        lookup_join(clean_sales(raw_lines), customers, "customer_id")
    )


@pytest.mark.parametrize(
    ("rows", "tasks"), [(40_000_000, 160), (300_000_000, 200), (4_000_000_000, 2000)]
)
def test_partition_count_scales_with_row_count(customers, rows, tasks):
    assert (
        get_max_shuffle_partitions(
            "customer_id",
            physical_plan(
                partitioning.repartition_by_key(customers, ["customer_id"], rows)
            ),
        )
        == tasks
    )


def test_recommendation_scoring_scales_shuffle_partitions(
    raw_lines, products, small_tasks, written
):
    recommend(clean_sales(raw_lines), products, 5, prior_weight=1.0)
    (scoring_plan,) = [plan for plan in written.values() if "own_taste" in plan]
    assert get_max_shuffle_partitions("customer_id", scoring_plan) > 50


def test_orphan_check_partially_aggregates_before_shuffle(raw_lines, customers):
    sales_df = clean_sales(raw_lines)
    orphans_df = find_orphan_values(
        sales_df, "customer_id", customers.filter("customer_id != 7"), "customer_id"
    )
    plan = physical_plan(orphans_df)
    assert (
        plan.count("Exchange") == 1
        and "partial_count" in plan[plan.index("Exchange") :]
    )
    assert orphans_df.collect() == [(7, sales_df.filter("customer_id = 7").count())]


def test_best_sellers_scales_shuffle_partitions(raw_lines, customers, small_tasks):
    plan = physical_plan(best_sellers(clean_sales(raw_lines), customers, 3))
    assert (
        get_max_shuffle_partitions("country", plan) >= 100
        and "SortMergeJoin" not in plan
    )


def test_low_cardinality_panels_share_one_shuffle_and_all_counts_are_exact(
    raw_lines, customers, products, written
):
    star_df = materialize(gold.sales_star(clean_sales(raw_lines), customers, products))
    metrics_df = compute_panel_metrics(star_df, date(2025, 1, 1))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*order_number)#", "\n".join(written.values())
    )
    assert sorted(re.sub(r"#\d+", "", key) for key in shuffle_keys) == [
        "order_number",
        "product_number, order_number",
    ]
    star_df = star_df.withColumns(
        {
            "month": F.date_format("order_date", "yyyy-MM"),
            "total": F.lit(None).cast("string"),
        }
    )
    for panel in ("total", "month", "country", "category", "product_number"):
        expected_df = star_df.groupBy(panel).agg(
            F.count_distinct("order_number"), F.count_distinct("customer_id")
        )
        assert to_multiset(
            metrics_df.filter(F.col("panel") == panel).select(
                "member", "orders", "customers"
            )
        ) == to_multiset(expected_df)


@pytest.mark.parametrize("facts", [20, NUM_SALES_LINES])
def test_star_join_matches_left_joins_with_skewed_null_unmatched_and_duplicate_keys(
    spark, facts
):
    fact_df = spark.range(facts).selectExpr(
        "id",
        "if(id % 3 = 0, 7, nullif(id % 97, 1)) AS a",
        "string(if(id % 5 = 0, 3, nullif(id % 89, 2))) AS b",
    )
    dim_a_df = spark.range(120).selectExpr("int(nullif(id % 90, 4)) AS a", "id AS x")
    dim_b_df = spark.range(100).selectExpr("string(nullif(id % 80, 4)) AS b", "id AS y")
    expected_df = fact_df.join(dim_a_df, "a", "left").join(dim_b_df, "b", "left")
    assert to_multiset(
        star_join(fact_df, {"a": dim_a_df, "b": dim_b_df}, "id").select(
            expected_df.columns
        )
    ) == to_multiset(expected_df)


def test_fact_sales_spreads_skewed_customer_across_partitions(
    raw_lines, customers, products
):
    fact_df = gold.fact_sales(clean_sales(raw_lines), customers, products)
    assert (
        fact_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < NUM_SALES_LINES / 3
    )


def test_large_dimension_is_not_broadcast_based_on_compressed_size(
    spark, raw_lines, products, configure
):
    large_customers_df = materialize(
        spark.range(50_000)
        .selectExpr("id AS customer_id", "'K' AS customer_key")
        .coalesce(1)
    )
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        str(estimate_size_bytes(large_customers_df)),
    )
    fact_df = gold.fact_sales(clean_sales(raw_lines), large_customers_df, products)
    assert not re.search("BroadcastHashJoin .*customer_id", physical_plan(fact_df))
    assert fact_df.filter("customer_key = 'K'").count() == NUM_SALES_LINES
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert "ShuffledHashJoin" not in physical_plan(
        gold.fact_sales(clean_sales(raw_lines), large_customers_df, products)
    )


def test_star_key_audit_does_not_explode_fact_rows(
    warehouse, raw_lines, customers, products, written
):
    write_dimensions(warehouse, customers, products)
    warehouse.table(models.SALES.table).replace(clean_sales(raw_lines))
    build_model(warehouse, models.DIM_DATES)
    build_model(warehouse, models.FACT_SALES)
    assert (
        audit_star_keys(warehouse).select("fact_rows", "passed").collect()
        == [(NUM_SALES_LINES, True)] * 5
    )
    plan = get_query_plan("audit.star_keys", written)
    assert (
        not re.search("Generate .*key_order_date#", plan)
        and "product_number" not in plan
    )


def test_build_gold_shuffles_stored_sales_once(
    warehouse, raw_lines, customers, products, written
):
    write_dimensions(warehouse, customers, products)
    warehouse.table(models.SALES.table).replace(clean_sales(raw_lines))
    build_gold(warehouse, models.FACT_SALES.name)
    assert_joins_after_one_shuffle(get_query_plan(models.FACT_SALES.table, written))


def test_sales_by_category_year_does_not_sort(raw_lines, customers, products):
    sales_df = clean_sales(raw_lines)
    report_df = sales_by_category_year(
        gold.fact_sales(sales_df, customers, products),
        products,
        gold.dim_dates(sales_df),
    )
    assert "Sort" not in physical_plan(report_df)
    assert sum(row.fact_rows for row in report_df.collect()) == NUM_SALES_LINES


def test_rollup_groups_are_exploded_and_aggregated_in_same_stage(
    raw_lines, small_tasks
):
    groups = F.array(F.struct("sls_ship_dt"))
    counts_df = count_distinct_per_group(
        raw_lines, "sls_ord_num", ["sls_order_dt", "sls_ship_dt"], groups, "orders"
    )
    plan = physical_plan(counts_df)
    assert (
        plan.count("Exchange hashpartitioning(footprint") == 1
        and get_max_shuffle_partitions("footprint", plan) >= 100
    )
    assert counts_df.collect() == [(20150101, NUM_SALES_LINES // 3)]


def test_duplicates_are_counted_after_one_shuffle_sized_by_row_count(
    raw_lines, small_tasks
):
    plan = physical_plan(find_duplicate_lines(raw_lines))
    assert (
        plan.count("Exchange") == 1
        and get_max_shuffle_partitions("sls_ord_num", plan) >= 100
    )
    assert "Aggregate" not in plan[plan.index("Exchange") :]


def test_micro_batch_is_shuffled_once(
    spark, warehouse, tmp_path, raw_lines, customers, products, written
):
    write_dimensions(warehouse, customers, products)
    raw_lines.write.parquet(str(tmp_path / "landing"))
    feed_fact_sales(
        stream_raw(spark, str(tmp_path / "landing"), raw.SALES), warehouse
    ).awaitTermination()
    assert_joins_after_one_shuffle(get_query_plan(models.FACT_SALES.table, written))
    assert warehouse.table(models.FACT_SALES.table).read().count() == NUM_SALES_LINES


def test_fact_build_shuffles_month_partitioned_sales_once(
    warehouse, raw_lines, customers, products, written
):
    write_dimensions(warehouse, customers, products)
    warehouse.bronze(raw.SALES).replace(raw_lines)
    append_sales(warehouse)
    assert build_model(warehouse, models.FACT_SALES).count() == NUM_SALES_LINES
    assert_joins_after_one_shuffle(get_query_plan(models.FACT_SALES.table, written))


def test_frequent_pairs_scales_shuffle_partitions(spark, small_tasks, written):
    basket_items_df = spark.range(3 * 64).selectExpr(
        "id div 64 AS basket", "id % 64 AS item"
    )
    assert frequent_pairs(basket_items_df, 3).count() == 64 * 63 // 2
    assert get_max_shuffle_partitions("a", *written.values()) >= 100


def test_sales_star_shuffles_sales_once(raw_lines, customers, products):
    assert_joins_after_one_shuffle(
        physical_plan(gold.sales_star(clean_sales(raw_lines), customers, products))
    )


def test_product_number_is_not_shuffled_when_products_are_broadcast(
    raw_lines, customers, products, configure
):
    sales_df = materialize(clean_sales(raw_lines))
    duplicate_products_df = products.filter("product_id < 9").withColumn(
        "product_key", F.col("product_key") + 1000
    )
    dim_products_df = materialize(
        products.filter("product_id != 20")
        .unionByName(duplicate_products_df)
        .coalesce(1)
    )
    ids_df = sales_df.sparkSession.range(1000, 50_000)
    extra_customers_df = ids_df.selectExpr(
        "id AS customer_id", "md5(string(id)) AS customer_key"
    )
    large_customers_df = materialize(
        customers.select(extra_customers_df.columns).unionByName(extra_customers_df)
    )
    expected_rows = to_multiset(
        gold.fact_sales(sales_df, large_customers_df, dim_products_df)
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    fact_df = gold.fact_sales(sales_df, large_customers_df, dim_products_df)
    plan = physical_plan(fact_df)
    post_shuffle_plan = plan[: plan.index("Exchange")]
    assert (
        "ShuffledHashJoin" in post_shuffle_plan
        and "product_number" not in post_shuffle_plan
    )
    assert to_multiset(fact_df) == expected_rows


def test_tables_default_to_zstd_unless_session_sets_codec(spark, tmp_path):
    session = spark.newSession()
    table = Table(session, str(tmp_path))
    table.append(session.range(9), "first")
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"zstd"}
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    table.replace(session.range(9))
    assert {file.split(".")[-2] for file in table.read().inputFiles()} == {"snappy"}


def test_with_small_splits_inherits_config_without_mutating_original_session(
    spark, configure
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    configure(split_size_key, "1g")
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    session = with_small_splits(spark)
    assert (session.conf.get(split_size_key), spark.conf.get(split_size_key)) == (
        str(16 << 20),
        "1g",
    )
    assert session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    configure(split_size_key, "1k")
    assert with_small_splits(spark).conf.get(split_size_key) == "1024"


def test_append_sales_shuffles_only_rows_in_sparse_month_partitions(
    warehouse, raw_lines, written, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_WORTH_A_FILE", 100, raising=False)
    order_date_expr = "CASE sls_prd_key WHEN 'P1' THEN 19000101 WHEN 'P2' THEN NULL ELSE 20140101 + int(sls_cust_id % 2) * 100 END"
    bronze_table = warehouse.bronze(raw.SALES)
    bronze_table.replace(
        raw_lines.withColumn("sls_order_dt", F.expr(order_date_expr)).repartition(3)
    )
    sales_table = append_sales(warehouse)
    expected_df = clean_sales(bronze_table.read())
    assert sales_table.read_located().columns == [
        *expected_df.columns,
        "_file",
    ] and to_multiset(sales_table.read()) == to_multiset(expected_df)
    plan = get_query_plan(models.SALES.table, written)
    assert "Exchange" not in plan[: plan.index("Scan ")]
    partition_dirs = [file.split("/")[-2] for file in sales_table.read().inputFiles()]
    assert sorted(
        partition_dir
        for partition_dir in partition_dirs
        if "=2014" not in partition_dir
    ) == [
        "order_month=1900-01-01",
        "order_month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_small_upsert_shuffles_only_existing_rows_with_matching_keys(
    spark, warehouse, written, configure
):
    table = warehouse.table("silver.notes")
    table.replace(
        spark.range(20_000).selectExpr("nullif(id, 0) AS id", "md5(string(id)) AS note")
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    table.upsert(
        spark.range(-1, 2).selectExpr("nullif(id, 0) AS id", "'new' AS note"),
        ["id"],
        ["next"],
    )
    (join_plan,) = [plan for plan in written.values() if "LeftOuter" in plan]
    assert re.search("BroadcastHashJoin .*LeftSemi", join_plan)
    assert table.read().count() == 20_001
    assert {row.id for row in table.read().filter("note = 'new'").collect()} == {
        -1,
        None,
        1,
    }


def test_product_version_end_dates_are_derived_without_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    raw_products_df = spark.range(600).selectExpr(
        "id AS prd_id",
        "concat('AB-CD-P', id div 2) AS prd_key",
        "'Tent' AS prd_nm",
        "1D AS prd_cost",
        "'M' AS prd_line",
        "make_timestamp_ntz(2010 + int(id % 2), 1, 1, 0, 0, 0) AS prd_start_dt",
        "CAST(NULL AS timestamp_ntz) AS prd_end_dt",
    )
    versions_df = clean_products(materialize(raw_products_df))
    assert "Broadcast" not in physical_plan(versions_df)
    assert dict(versions_df.groupBy("end_date").count().collect()) == {
        date(2010, 12, 31): 300,
        None: 300,
    }


def test_master_data_build_scales_shuffle_partitions(
    spark, warehouse, customer_records, small_groups, written
):
    original_conf = spark.conf.getAll
    warehouse.bronze(raw.CUSTOMERS).replace(
        customer_records.withColumn("source_file", F.lit("cust_info.csv"))
    )
    stored_df = build_model(warehouse, models.CUSTOMERS)
    plan = get_query_plan(models.CUSTOMERS.table, written)
    assert get_max_shuffle_partitions("cst_id", plan) > 50
    assert "WindowGroupLimit" in plan[plan.rindex("Exchange") :]
    assert to_multiset(stored_df) == to_multiset(clean_customers(customer_records))
    assert stored_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_key_checks_scale_shuffle_partitions(
    warehouse, customer_records, raw_lines, small_groups, written
):
    cleaned_df = clean_customers(customer_records)
    warehouse.table(models.CUSTOMERS.table).replace(
        cleaned_df.unionByName(cleaned_df.filter("id IN (1, 2)"))
    )
    warehouse.table(models.SALES.table).replace(
        clean_sales(raw_lines).replace("O1", None, "order_number")
    )
    results_df = record_checks(warehouse, [models.SALES, models.CUSTOMERS])
    assert (
        get_max_shuffle_partitions(
            "number", get_query_plan(CHECK_RESULTS_TABLE, written)
        )
        > 25
    )
    assert results_df.count() == len(models.SALES.checks + models.CUSTOMERS.checks)
    failed_checks = (
        results_df.filter("NOT passed")
        .select("model", "column_name", "check_name", "failures")
        .collect()
    )
    assert sorted(failed_checks) == [
        ("silver_customers", "id", "unique", 2),
        ("silver_sales", "order_number", "not_null", 3),
    ]


def test_sales_by_category_year_scales_shuffle_partitions_for_distinct_customers(
    raw_lines, customers, products, small_tasks
):
    sales_df = clean_sales(raw_lines.replace(20080101, 0, "sls_order_dt"))
    dim_customers_df = customers.filter("customer_id != 5")
    dim_products_df = products.filter("product_id != 5")
    fact_df = materialize(gold.fact_sales(sales_df, dim_customers_df, dim_products_df))
    report_df = sales_by_category_year(
        fact_df, dim_products_df, materialize(gold.dim_dates(sales_df))
    )
    plan = physical_plan(report_df)
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(.*customer_key#.*, (\d+)\)", plan
    )
    assert (
        int(shuffle_match[1]) >= 100 and "Aggregate" not in plan[shuffle_match.end() :]
    )
    enriched_df = sales_df.join(
        dim_products_df, sales_df.product_key == dim_products_df.product_number, "left"
    )
    expected_df = enriched_df.groupBy(F.year("order_date"), "category").agg(
        F.count("*"),
        F.count_distinct(F.nullif("customer_id", F.lit(5))),
        F.sum("sales_amount"),
    )
    assert to_multiset(report_df) == to_multiset(expected_df)
