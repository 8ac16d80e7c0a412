"""End-to-end CLI tests, from the initial load to a report, using synthetic extracts."""

from collections import Counter

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.cli import main
from tests.compare import to_multiset
from tests.samples import write_landing_files

AS_OF_ARG = "--as-of=2025-01-01"
FULL_EXTRACTS = {
    "source_crm/cust_info.csv": "cst_id,cst_key\n1,K1\n",
    "source_crm/prd_info.csv": "prd_id,prd_key\n1,AA-BB-PN1\n",
    "source_crm/sales_details.csv": "sls_cust_id,sls_sales\n1,10\n",
    "source_erp/CUST_AZ12.csv": "CID,BDATE\nNASK1,1980-01-01\n",
    "source_erp/LOC_A101.csv": "CID,CNTRY\nK-1,DE\n",
    "source_erp/PX_CAT_G1V2.csv": "ID,CAT\nAA_BB,Shelter\n",
}


def test_pipeline_runs_end_to_end(spark, warehouse, tmp_path, capsys):
    assert (
        main(
            [
                "first-load",
                warehouse.root,
                write_landing_files(tmp_path / "full", FULL_EXTRACTS),
                AS_OF_ARG,
            ]
        )
        == 0
    )
    landing_dir = write_landing_files(
        tmp_path,
        {
            "sales_details_2.csv": "sls_cust_id,sls_sales\n1,5\n2,1\n",
            "cust_info_2.csv": "x\n",
        },
    )
    assert main(["run", warehouse.root, landing_dir, AS_OF_ARG]) == 1
    assert "cust_info_2.csv" in capsys.readouterr().out

    output_dir = str(tmp_path / "report")
    assert (
        main(["job", "top_markets", warehouse.root, "count=1", "--output", output_dir])
        == 0
    )
    assert to_multiset(spark.read.parquet(output_dir)) == Counter(
        [(1, "Germany", 15.0, 15 / 16)]
    )

    main(
        [
            "sql",
            warehouse.root,
            "SELECT country FROM gold_fact_sales JOIN gold_dim_customers USING (customer_key)",
        ]
    )
    assert capsys.readouterr().out.count("Germany") == 2

    main(["superseded", warehouse.root])
    superseded = [
        folder.split("/")[-3] for folder in capsys.readouterr().out.splitlines()
    ]
    assert superseded == ["dim_dates", "fact_sales", "crm_sales_details"]
    assert main(["strict", warehouse.root, AS_OF_ARG]) == 1


def test_stages_run_individually(warehouse, clean_dir, tmp_path):
    landing_dir = write_landing_files(
        tmp_path, {"sales_details_1.csv": "sls_ord_num,sls_order_dt\nO3,20140101\n"}
    )
    assert main(["adopt", warehouse.root, clean_dir]) == 0
    assert main(["stream", warehouse.root, "bronze", landing_dir]) == 0
    assert main(["load", warehouse.root, landing_dir]) == 0
    assert main(["silver", warehouse.root, "--only", "silver_sales"]) == 0
    assert main(["gold", warehouse.root, "--only", "gold_dim_dates"]) == 0
    assert warehouse.table("silver.crm_sales_details").read().count() == 3
    assert warehouse.table("gold.dim_dates").read().count() == 7


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)


@pytest.mark.parametrize("option", ["colour=red", "count=many"])
def test_rejects_invalid_job_options(option):
    with pytest.raises(SystemExit, match="cannot use"):
        main(["job", "top_markets", "anywhere", option])
