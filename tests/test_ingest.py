"""Test file ingestion from an on-disk landing folder, using valid and malformed synthetic extracts."""

import random
from collections import Counter
from datetime import date

import pytest

from tallyhouse import sqlspec
from tallyhouse.drills import stop_after
from tallyhouse.ingest.first_load import load_full_extracts
from tallyhouse.ingest.jobs import (
    bronze_ingest_resume,
    extract_faults,
    resent_extract_audit,
)
from tallyhouse.ingest.ledger import AUDIT_TABLE
from tallyhouse.ingest.load import load_extracts, read_pending_lines
from tallyhouse.sources import raw
from tallyhouse.sources.csv_extract import read_extract
from tallyhouse.sources.landing import read_landing
from tests.compare import assert_matches_sql, to_multiset
from tests.samples import (
    BOM,
    frame,
    write_landing_files,
    build_extract_lines,
    write_data_folder,
)

VALID_FILES = {
    "day1/cust_info_1.csv": "cst_id,cst_key\n1,K1\n1,K1\n",
    "day1/prd_info_1.csv": "prd_id\n",
    "day1/LOC_A101_1.csv": "CNTRY,CID\nPeru,K-1\n",
}


def collect_file_statuses(audit_df):
    return {
        "/".join(row.file_path.split("/")[-2:]): (row.status, row.rows_loaded)
        for row in audit_df.collect()
    }


def test_lines_are_numbered_across_splits_and_part_files(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    texts = [f"line {number}" for number in range(1, 1501)]
    landing_dir = write_landing_files(
        tmp_path,
        {
            "whole +%20[1].csv": "\n".join(texts),
            "cut.csv/part-1": "\n".join(texts[:700]) + "\n",
            "cut.csv/part-2": "\n".join([texts[0], *texts[700:]]) + "\n",
        },
    )
    lines_df = read_landing(
        spark, [f"{landing_dir}/whole +%20[1].csv", f"{landing_dir}/cut.csv"]
    ).drop("arrived_at")
    expected = {"whole +%20[1].csv": texts, "cut.csv": [*texts[:700], "", *texts[700:]]}
    assert to_multiset(lines_df) == Counter(
        (f"{landing_dir}/{name}", number, text)
        for name, lines in expected.items()
        for number, text in enumerate(lines, 1)
    )


def test_part_file_headers_are_skipped_and_must_match(warehouse, tmp_path):
    part_files = {
        "day1/LOC_A101_1.csv/part-0": "",
        "day1/LOC_A101_1.csv/part-1": "CID,CNTRY\nK-1,Peru\n",
        "day1/LOC_A101_1.csv/part-2": f"{BOM}cid,cntry\r\nK-2,Chile\r\n",
        "day1/LOC_A101_2.csv/part-1": "CID,CNTRY\nK-3,Peru\n",
        "day1/LOC_A101_2.csv/part-2": "CNTRY,CID\nChile,K-4\n",
    }
    statuses = collect_file_statuses(
        load_extracts(warehouse, write_landing_files(tmp_path, part_files))
    )
    assert statuses == {
        "day1/LOC_A101_1.csv": ("loaded", 2),
        "day1/LOC_A101_2.csv": ("failed", 0),
    }
    locations_df = warehouse.bronze(raw.LOCATIONS).read().select("cid", "cntry")
    assert to_multiset(locations_df) == Counter([("K-1", "Peru"), ("K-2", "Chile")])


def test_loads_each_file_name_once_and_isolates_failures(warehouse, tmp_path):
    landing_dir = write_landing_files(
        tmp_path,
        {
            "day1/CUST_AZ12_1.csv": "cid,bdate\nK1,soon\n",
            "day2/CUST_AZ12_1.csv": f'{BOM}BDATE,"CID"\r\n\r\n 1980-02-29 ," K,""1"" "\r\nNA\r\n',
            "day3/CUST_AZ12_1.csv": "cid\nK3\n",
            "day3/LOC_A101_1.csv": "",
            "day3/readme.txt": "hello",
        },
    )
    assert collect_file_statuses(load_extracts(warehouse, landing_dir)) == {
        "day1/CUST_AZ12_1.csv": ("failed", 0),
        "day2/CUST_AZ12_1.csv": ("loaded", 2),
        "day3/CUST_AZ12_1.csv": ("skipped", 0),
        "day3/LOC_A101_1.csv": ("failed", 0),
        "day3/readme.txt": ("ignored", 0),
    }
    write_landing_files(tmp_path, {"day4/LOC_A101_1.csv": "cid\nK-4\n"})
    rerun_statuses = collect_file_statuses(load_extracts(warehouse, landing_dir))
    assert [
        path for path, (status, _) in rerun_statuses.items() if status == "loaded"
    ] == ["day4/LOC_A101_1.csv"]

    assert to_multiset(
        warehouse.bronze(raw.DEMOGRAPHICS).read().drop("source_path")
    ) == Counter(
        [
            (' K,"1" ', date(1980, 2, 29), None, "CUST_AZ12_1.csv"),
            (None, None, None, "CUST_AZ12_1.csv"),
        ]
    )
    assert to_multiset(warehouse.ledger.read()) == Counter(
        [("CUST_AZ12_1.csv",), ("LOC_A101_1.csv",)]
    )
    assert warehouse.table(AUDIT_TABLE).read().count() == 5 + 6


def test_processed_files_are_not_read(spark, tmp_path):
    ledger_df = frame(
        spark, [("cust_info_1.csv",), ("prd_info_1.csv",)], raw.LEDGER_SCHEMA
    )
    lines_df = read_pending_lines(ledger_df, write_landing_files(tmp_path, VALID_FILES))
    assert {text for (text,) in lines_df.select("line_text").collect()} == {
        "",
        "CNTRY,CID",
        "Peru,K-1",
    }


def test_empty_landing_folder_loads_nothing(warehouse, tmp_path):
    assert load_extracts(warehouse, write_landing_files(tmp_path, {})).isEmpty()


@pytest.mark.parametrize(
    "step", ["stored crm rows", "loaded crm files", "stored erp rows"]
)
def test_interrupted_load_resumes_on_next_run(warehouse, tmp_path, step):
    landing_dir = write_landing_files(tmp_path, VALID_FILES)
    with stop_after(step) as progress:
        load_extracts(warehouse, landing_dir, progress=progress)
    load_extracts(warehouse, landing_dir)

    expected_names = Counter((path.split("/")[1],) for path in VALID_FILES)
    assert to_multiset(warehouse.ledger.read()) == expected_names
    assert (
        to_multiset(
            warehouse.table(AUDIT_TABLE)
            .read()
            .filter("status = 'loaded'")
            .select("file_name")
        )
        == expected_names
    )
    assert [warehouse.bronze(table).read().count() for table in raw.RAW_TABLES] == [
        2,
        0,
        0,
        0,
        1,
        0,
    ]


def test_ledger_is_written_after_rows_and_recovers_without_source_file(
    warehouse, tmp_path
):
    with stop_after("stored crm rows") as progress:
        load_extracts(
            warehouse, write_landing_files(tmp_path, VALID_FILES), progress=progress
        )
    assert (
        warehouse.bronze(raw.CUSTOMERS).read().count() == 2
        and warehouse.ledger.read().isEmpty()
    )
    load_extracts(warehouse, write_landing_files(tmp_path / "elsewhere", {}))
    assert to_multiset(warehouse.ledger.read()) == Counter([("cust_info_1.csv",)])


def test_simulated_crash_triggers_with_only_erp_rows(spark, tmp_path, caplog):
    caplog.set_level("INFO", "tallyhouse")
    data_dir = write_data_folder(
        tmp_path,
        {"extract_lines": build_extract_lines({"LOC_A101_1.csv": ["cid", "K-1"]})},
    )
    assert to_multiset(bronze_ingest_resume(spark, data_dir)) == Counter(
        [("LOC_A101_1.csv", True, 1)]
    )
    assert "completing the interrupted" in caplog.text


def test_extract_faults_matches_reference_sql_on_random_records(spark, tmp_path):
    rng = random.Random(8)
    texts = [
        "",
        "NA",
        "7",
        "-12",
        "1.5",
        "1..5",
        "-",
        "9" * 9,
        "9" * 10,
        "9" * 18,
        "9" * 19,
        "x" * 10,
        "x" * 11,
    ]
    texts += [
        "x" * 13,
        "😀" * 50,
        "x" * 51,
        "2013-02-28",
        "2013-02-29",
        "2013-00-10",
        "2013-13-01",
        "2013-01-00",
    ]
    fields = [*texts, *[f'"{text}"' for text in texts], '"1,2"']
    files = {}
    for file_index, table in enumerate(raw.RAW_TABLES * 8):
        records = [
            ",".join(rng.choices(fields, k=rng.choice([1, 2, 2, 2, 3])))
            for _ in range(200)
        ]
        files[f"{table.file_prefix}_{file_index}.csv"] = [
            ",".join(rng.sample(table.columns, 2)),
            *records,
        ]
    data_dir = write_data_folder(
        tmp_path, {"extract_lines": build_extract_lines(files)}
    )
    assert_matches_sql(
        extract_faults(spark, data_dir),
        data_dir,
        sqlspec.load_statement("extract_faults"),
    )


def test_each_full_extract_loads_atomically(warehouse, tmp_path):
    long_name = "x" * 80
    landing_dir = write_landing_files(
        tmp_path,
        {
            "source_crm/cust_info.csv/part-1": f'CST_LASTNAME,cst_id\n"two\nlines ",1\n{long_name}\n',
            "source_crm/cust_info.csv/part-2": "CST_LASTNAME,cst_id\nN/A, 3 \n",
            "source_crm/prd_info.csv": "prd_id\n1\none\n",
            "source_crm/sales_details.csv": "sls_ord_num\nO1\nO2,surplus\n",
            "source_erp/CUST_AZ12.csv": "cid,planet\nK1,Mars\n",
            "source_erp/LOC_A101.csv": "",
        },
    )
    statuses = collect_file_statuses(load_full_extracts(warehouse, landing_dir))
    assert statuses.pop("source_crm/cust_info.csv") == ("loaded", 3)
    assert list(statuses.values()) == [("failed", 0)] * 5
    assert collect_file_statuses(load_full_extracts(warehouse, landing_dir))[
        "source_crm/cust_info.csv"
    ] == ("skipped", 0)

    customers_df = (
        warehouse.bronze(raw.CUSTOMERS).read().select("cst_id", "cst_lastname")
    )
    assert to_multiset(customers_df) == Counter(
        [(1, "two\nlines "), (None, long_name), (3, None)]
    )
    assert warehouse.bronze(raw.PRODUCTS).read().isEmpty()


def test_part_file_header_mismatch_fails_only_its_extract(warehouse, tmp_path):
    files = {
        "source_erp/LOC_A101.csv/part-1": "CID,CNTRY\nK-1,Peru\n",
        "source_erp/LOC_A101.csv/part-2": "CNTRY,CID\nChile,K-2\n",
        "source_crm/cust_info.csv": "cst_id\n1\n",
    }
    load_full_extracts(warehouse, write_landing_files(tmp_path, files))
    statuses = collect_file_statuses(warehouse.table(AUDIT_TABLE).read())
    assert (
        statuses["source_erp/LOC_A101.csv"],
        statuses["source_crm/cust_info.csv"],
    ) == (("failed", 0), ("loaded", 1))


@pytest.mark.parametrize(("value", "is_split"), [('a,"b"', True), ('"\n,b', False)])
def test_large_extract_is_split_unless_multiline(
    spark, configure, tmp_path, value, is_split
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    escaped = value.replace('"', '""')
    landing_dir = write_landing_files(
        tmp_path,
        {
            "big.csv": "n,size,text\n"
            + "".join(f'{n},5" nail,"{escaped}"\n' for n in range(2000))
        },
    )
    extract_df = read_extract(spark, f"{landing_dir}/big.csv")
    assert (extract_df.rdd.getNumPartitions() > 20) == is_split
    assert to_multiset(extract_df) == Counter(
        (str(n), '5" nail', value, False) for n in range(2000)
    )


def test_resent_files_are_compared_as_typed_records(spark, tmp_path):
    files = {
        "0/prd_info_1.csv": ["prd_id,prd_cost,prd_nm", "1,0,Tent", "1,0,Tent", "2,,"],
        "1/prd_info_1.csv": [
            "PRD_NM,prd_cost,prd_id",
            "NA,NULL,+2",
            '"Tent",-0.0,1',
            "Tent,0e0, 1",
        ],
        "2/prd_info_1.csv": ["prd_id", "2"],
        "3/prd_info_1.csv": [
            "prd_id,prd_cost,prd_nm",
            "1,0,Tent",
            "1,0,Tent ",
            "2",
            "2",
        ],
        "4/prd_info_1.csv": ["prd_id", "two"],
        "5/prd_info_old.csv": ["prd_id", "2"],
    }
    tables = {
        "extract_lines": build_extract_lines(files),
        "processed_files": [("prd_info_old.csv",)],
    }
    audit_rows = (
        resent_extract_audit(spark, write_data_folder(tmp_path, tables))
        .orderBy("file_path")
        .collect()
    )
    assert [row[2:] for row in audit_rows] == [
        ("same", 0, 0),
        ("partial", 0, 2),
        ("changed", 2, 1),
        ("faulty", None, None),
        ("unknown", None, None),
    ]
