"""Test end-to-end pipeline runs against a warehouse that persists between runs."""

from collections import Counter
from datetime import date, datetime

import pytest

from tallyhouse import sqlspec
from tallyhouse.catalog import JOBS
from tallyhouse.drills import stop_after
from tallyhouse.plans import models
from tallyhouse.plans.build import (
    CHECK_RESULTS_TABLE,
    build_gold,
    build_model,
    build_silver,
    get_quarantine_table,
)
from tallyhouse.plans.runs import rebuild, run_strict_build, run_warehouse
from tallyhouse.plans.tables import DEFAULT_AS_OF
from tallyhouse.quality.star_keys import KEY_AUDIT_TABLE, audit_star_keys
from tallyhouse.sources import raw
from tallyhouse.sources.table import ValidationError
from tallyhouse.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, to_multiset
from tests.samples import append_to_bronze, write_landing_files


def get_table_versions(warehouse):
    return {
        name: warehouse.table(model.table).version().number
        for name, model in models.MODELS.items()
    }


def test_restart_skips_completed_tables_and_rerun_rebuilds_only_stale_tables(
    warehouse, clean_dir, tmp_path
):
    warehouse.adopt(clean_dir)
    landing_dir = write_landing_files(
        tmp_path, {"sales_details_1.csv": "sls_ord_num,sls_cust_id\nO3,3\n"}
    )
    with stop_after("built dimensions") as progress:
        run_warehouse(warehouse, landing_dir, DEFAULT_AS_OF, progress)
    assert not warehouse.table(models.FACT_SALES.table).exists()

    result = run_warehouse(
        Warehouse(warehouse.spark, warehouse.root), landing_dir, DEFAULT_AS_OF
    )
    assert set(get_table_versions(warehouse).values()) == {1}
    assert (
        result.checks.count()
        == warehouse.table(CHECK_RESULTS_TABLE).read().count()
        == 42
    )

    write_landing_files(tmp_path, {"cust_info_1.csv": "cst_id,cst_key\n3,K3\n"})
    run_warehouse(warehouse, landing_dir, DEFAULT_AS_OF)
    rebuilt = {
        name for name, version in get_table_versions(warehouse).items() if version == 2
    }
    assert rebuilt == {"silver_customers", "gold_dim_customers", "gold_fact_sales"}
    fact = warehouse.table(models.FACT_SALES.table).read()
    assert to_multiset(fact.select("order_number", "customer_key")) == Counter(
        [("O1", "K1"), ("O2", "K2"), ("O3", "K3")]
    )


def test_key_audit_detects_fact_table_older_than_product_dimension(
    warehouse, clean_dir
):
    def get_audit_failures():
        return to_multiset(
            audit_star_keys(warehouse)
            .filter("NOT passed")
            .select("column_name", "orphan_rows", "moved_rows")
        )

    warehouse.adopt(clean_dir)
    rebuild(warehouse, models.SILVER, DEFAULT_AS_OF)
    assert not get_audit_failures()
    append_to_bronze(
        warehouse,
        raw.PRODUCTS,
        [(13, "AA-BB-PN3", "Pan", 1.0, "S", datetime(2011, 6, 1), None)],
    )
    build_model(warehouse, models.PRODUCTS)
    build_gold(warehouse, only="gold_dim_products")
    assert get_audit_failures() == Counter([("product_key", 0, 1)])
    assert warehouse.table(KEY_AUDIT_TABLE).read().count() == 10
    assert not any(
        "dim_products" in folder for folder in warehouse.superseded_folders()
    )
    build_model(warehouse, models.FACT_SALES)
    assert any("dim_products" in folder for folder in warehouse.superseded_folders())


def test_conflicting_rows_are_quarantined_using_as_of_date(warehouse, clean_dir):
    warehouse.adopt(clean_dir)
    append_to_bronze(
        warehouse,
        raw.DEMOGRAPHICS,
        [("K1", date(1980, 5, 5), "M"), ("NASK2", None, "male")],
    )
    valid_df = build_model(warehouse, models.DEMOGRAPHICS, date(1985, 1, 1))
    assert to_multiset(valid_df) == Counter([("K2", None, "Male")])
    assert to_multiset(
        get_quarantine_table(warehouse, models.DEMOGRAPHICS).read()
    ) == Counter(
        [
            ("K1", "NASK1", date(1980, 5, 5), "Female", None),
            ("K1", "K1", date(1980, 5, 5), "M", "test.csv"),
        ]
    )
    # K2 would also conflict as of today, so its absence shows that the job reads the stored quarantine table.
    quarantined_df = JOBS["quarantined_rows"](warehouse.spark, warehouse.root)
    assert to_multiset(
        quarantined_df.select(
            "source", "cleaned_key", "cid", "gen", "source_file", "occurrences"
        )
    ) == Counter(
        [
            ("erp_cust_az12", "K1", "NASK1", "Female", None, 1),
            ("erp_cust_az12", "K1", "K1", "M", "test.csv", 1),
        ]
    )
    with pytest.raises(ValidationError) as exc_info:
        build_model(warehouse, models.DEMOGRAPHICS, strict=True)
    assert exc_info.value.problems == 2


def test_strict_build_accepts_clean_data_and_blocks_downstream_models_on_failure(
    warehouse, clean_dir
):
    warehouse.adopt(clean_dir)
    assert to_multiset(
        run_strict_build(warehouse, DEFAULT_AS_OF).select("status")
    ) == Counter([("passed",)] * 10)

    append_to_bronze(
        warehouse, raw.SALES, [("O3", "PN1", 1, 20130230, 0, 0, 1.0, 1, 1.0)]
    )
    append_to_bronze(warehouse, raw.LOCATIONS, [("K1", "DE")])
    append_to_bronze(
        warehouse, raw.CUSTOMERS, [(3, None, None, "Vest", "S", "F", None)]
    )
    report = {
        model: tuple(rest)
        for model, *rest in run_strict_build(warehouse, DEFAULT_AS_OF).collect()
    }
    assert report["silver_sales"] == report["silver_locations"] == ("refused", 1, None)
    assert report["silver_customers"] == ("failed", 2, 3)
    assert report["silver_products"] == ("passed", 0, 3)
    assert report["gold_fact_sales"] == ("blocked", 0, None)
    unchanged = {
        name for name, version in get_table_versions(warehouse).items() if version == 1
    }
    assert unchanged == {
        "silver_sales",
        "silver_locations",
        *[model.name for model in models.GOLD],
    }


def test_layer_build_can_select_single_model(warehouse, clean_dir):
    warehouse.adopt(clean_dir)
    with pytest.raises(FileNotFoundError, match="crm_sales_details"):
        build_gold(warehouse, only="gold_dim_dates")
    with pytest.raises(ValueError, match="gold_dim_dates"):
        build_silver(warehouse, only="gold_dim_dates")
    assert build_silver(warehouse, only="silver_sales").count() == 6
    assert build_gold(warehouse, only="gold_dim_dates").count() == 4
    assert {
        name for name, version in get_table_versions(warehouse).items() if version
    } == {"silver_sales", "gold_dim_dates"}


@pytest.mark.parametrize(
    "name",
    ["gold_dim_dates", "silver_products", "bronze_load_products", "cohort_retention"],
)
def test_results_do_not_depend_on_session_time_zone(
    spark, configure, awkward_dir, name
):
    configure("spark.sql.session.timeZone", "Pacific/Apia")
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, sqlspec.load_statement(name)
    )
