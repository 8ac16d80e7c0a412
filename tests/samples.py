"""Small test datasets. All names, keys and malformed files are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import raw
from tallyhouse.sources.warehouse import LINEAGE_SCHEMA, LOAD_BATCH_SERIES, Warehouse

NAN, INF = float("nan"), float("inf")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"

SCHEMAS = {table.name: table.schema for table in raw.RAW_TABLES} | {
    "extract_lines": raw.LINES_SCHEMA,
    "processed_files": raw.LEDGER_SCHEMA,
}
_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Sequence[tuple]


def build_arrow_table(rows: Rows, schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(fields)
        }
    )


def frame(spark: SparkSession, rows: Rows, schema: str) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(rows, schema), schema)


def write_data_folder(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all eight tables as Parquet. Tables missing from `tables` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            build_arrow_table(tables.get(name, []), schema),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
    return str(folder)


def write_landing_files(parent: Path, files: Mapping[str, str]) -> str:
    """Write text files to the landing folder under `parent` and return its path."""
    folder = parent / "landing"
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def append_to_bronze(warehouse: Warehouse, table: raw.RawTable, rows: Rows) -> None:
    """Append raw rows with lineage columns to a bronze table as a new load batch."""
    rows_with_lineage = [(*row, "test.csv", "test.csv") for row in rows]
    batch_df = frame(
        warehouse.spark, rows_with_lineage, f"{table.schema}, {LINEAGE_SCHEMA}"
    )
    bronze = warehouse.bronze(table)
    bronze.append(batch_df, bronze.next_batch(LOAD_BATCH_SERIES))


def build_extract_lines(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build `extract_lines` rows from a mapping of file path to lines."""
    first_arrival = datetime(2015, 1, 31, 23, 30)
    return [
        (
            path,
            3 * line_index + 1,
            text,
            first_arrival + timedelta(days=9 * file_index, hours=line_index),
        )
        for file_index, (path, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ]


def build_valid_tables() -> dict[str, Rows]:
    """Return raw tables that pass every data quality check."""
    return {
        "crm_cust_info": [
            (1, "K1", " Ada", "Nor ", "S", "F", date(2010, 1, 1)),
            (2, "K2", "Bo", "Sud", "M", None, date(2010, 1, 2)),
        ],
        "crm_prd_info": [
            (10, "AA-BB-PN1", "Tent", 5.0, "M ", datetime(2010, 1, 1), None),
            (11, "AA-BB-PN1", "Tent", 6.0, "M ", datetime(2012, 1, 1), None),
            (12, "AA-BB-PN2", "Mug", 1.0, "S ", datetime(2011, 1, 1), None),
        ],
        "crm_sales_details": [
            ("O1", "PN1", 1, 20130701, 20130703, 20130710, 20.0, 2, 10.0),
            ("O2", "PN2", 2, 20130801, 20130803, 20130810, 3.0, 1, 3.0),
        ],
        "erp_cust_az12": [
            ("NASK1", date(1980, 5, 5), "Female"),
            ("K2", date(1990, 1, 1), "M"),
        ],
        "erp_loc_a101": [("K-1", "DE"), ("K-2", "Chile")],
        "erp_px_cat_g1v2": [("AA_BB", "Shelter", "Tents", "No")],
    }


def generate_edge_case_tables(seed: int = 7) -> dict[str, Rows]:
    """Generate raw tables from small pools of edge-case values, so that ties and duplicates are common."""
    rng = random.Random(seed)
    ids = [None, -3, 0, 2**40, 2**63 - 1, *range(1, 60)]
    keys = [None, "", " ", "k1", " K1", "NASK1", *[f"K{n}" for n in range(70)]]
    names = [None, "", " ", "Ana", " ana ", "Anna", "Ána", "Naa", "A", "B"]
    names += ["\tAna", f"Ana{NBSP}", "A😀", 'A,"n"', "NA"]
    codes = [
        None,
        "",
        " ",
        "S",
        "m ",
        " f",
        "F",
        "M",
        "R",
        "t",
        "Male",
        "female ",
        "\tM",
        "x",
    ]
    create_dates = [
        None,
        date(2011, 1, 1),
        date(2011, 1, 1),
        date(2012, 2, 29),
        date(1000, 1, 1),
        date(9999, 12, 31),
    ]
    birth_dates = [
        None,
        date(1924, 12, 30),
        date(1924, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 2),
        date(1995, 1, 2),
    ]
    numbers = ["", "pn1", "PN1 ", "Pé", "P😀", "Pｚ", *[f"PN{n}" for n in range(14)]]
    product_keys = [
        None,
        "AB",
        "AA-BB",
        *[f"{code}-{n}" for code in ("AA-BB", "AA-CC", "ZZ-ZZ") for n in numbers[:9]],
    ]
    product_keys += [f"C{n % 5}-XX-{number}" for n, number in enumerate(numbers[9:])]
    timestamps = [
        None,
        *[
            datetime(year, 7, 1, hour)
            for year in (2010, 2011, 2012, 2013)
            for hour in (0, 0, 23)
        ],
    ]
    dates = [
        None,
        0,
        -20130101,
        5489,
        201301011,
        20130230,
        20131301,
        20130100,
        19000229,
        20000229,
        10000101,
    ]
    dates += [
        99991231,
        15821010,
        2**31 - 1,
        -(2**31),
        20091231,
        20100101,
        20141231,
        20150101,
        20110701,
        20111230,
    ]
    window_boundaries = 0, 6, 7, 27, 28, 29, 30, 364, 365, 800
    dates += [
        int(f"{date(2012, 1, 2) + timedelta(days=n):%Y%m%d}") for n in window_boundaries
    ] * 4
    amounts = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -10.0,
        0.1,
        0.3,
        1e-3,
        100.0,
        2.5,
        5.0,
        10.0,
        10.0,
        10.0,
        20.0,
        20.0,
    ]
    orders = [None, "", "o1", "O1 ", *["BULK"] * 60, *[f"O{n}" for n in range(150)]]
    countries = [
        None,
        "",
        "  ",
        "DE",
        " DE",
        "de",
        "US",
        "USA ",
        "Germany",
        "Norway ",
        "Norway",
        "n/a",
        "NA",
        "Öst",
    ]
    erp_keys = [key for key in keys if key is not None]

    def generate_rows(count: int, *pools: Sequence) -> list[tuple]:
        rows = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def generate_sales(count: int) -> list[tuple]:
        customer_ids = [*ids, *[7] * 30, 999]
        quantities = [None, 0, -2, 1, 1, 2, 3]
        return generate_rows(
            count,
            orders,
            [None, "gone", *numbers[:-1]],
            customer_ids,
            dates,
            dates,
            dates,
            amounts,
            quantities,
            amounts,
        )

    def generate_customers(count: int) -> list[tuple]:
        return generate_rows(
            count,
            [*ids, *range(990, 1000)],
            keys,
            names,
            names[2:9],
            codes,
            codes,
            create_dates,
        )

    def generate_products(count: int) -> list[tuple]:
        return generate_rows(
            count,
            [*ids, *range(60, 90)],
            product_keys,
            names,
            amounts,
            codes,
            timestamps,
            timestamps,
        )

    def generate_demographics(count: int) -> list[tuple]:
        cids = [None, *erp_keys, *[f"NAS{key}" for key in erp_keys], "nasK2"]
        return generate_rows(count, cids, birth_dates + [date(1995, 1, 1)] * 12, codes)

    def generate_locations(count: int) -> list[tuple]:
        return generate_rows(
            count,
            [None, *erp_keys, *[f"-{key[:1]}-{key[1:]}" for key in erp_keys], "K–3"],
            countries,
        )

    categories = [
        ("AA_BB", "Shelter", "Tents", "No"),
        ("AA_BB", "Shelter", "Tents", "No"),
        ("AA_CC", "Shelter", None, None),
        ("C0_XX", None, "Odds", "Yes"),
        ("C1_XX", "Kitchen", "Mugs", "Yes"),
        ("C2_XX", "Kitchen", "Café", "Yes"),
        ("C3_XX", "Kitchen", "Pans", None),
        ("C3_XX", "Kitchen", "Pans", "No"),
        (None, "Lost", "Lost", "No"),
        (None, "Lost", "Lost", "No"),
    ]
    files = {
        **_MALFORMED_FILES,
        "b/sales_details_1.csv": _as_csv(raw.SALES, generate_sales(80), rng),
        "c/sales_details_2.csv": _as_csv(raw.SALES, generate_sales(40), rng),
        "b/cust_info_1.csv": _as_csv(raw.CUSTOMERS, generate_customers(40), rng),
        "c/cust_info_1.csv": _as_csv(raw.CUSTOMERS, generate_customers(10), rng),
        "b/prd_info_1.csv": _as_csv(raw.PRODUCTS, generate_products(20), rng),
        "b/CUST_AZ12_1.csv": _as_csv(raw.DEMOGRAPHICS, generate_demographics(10), rng),
        "b ü+%/LOC_A101 [1].csv": _as_csv(raw.LOCATIONS, generate_locations(10), rng),
    }
    lines = build_extract_lines(files)
    rng.shuffle(lines)
    return {
        "crm_sales_details": generate_sales(1500),
        "crm_cust_info": generate_customers(110),
        "crm_prd_info": generate_products(120),
        "erp_cust_az12": generate_demographics(70),
        "erp_loc_a101": generate_locations(70),
        "erp_px_cat_g1v2": categories,
        "extract_lines": lines,
        "processed_files": [
            ("LOC_A101_known.csv",),
            ("LOC_A101_known.csv",),
            ("CUST_INFO_1.CSV",),
        ],
    }


def _as_csv(table: raw.RawTable, rows: Rows, rng: random.Random) -> list[str]:
    """Format rows as a valid CSV extract with shuffled columns, random quoting, a byte-order mark and CRLF."""
    column_order = rng.sample(range(len(table.columns)), len(table.columns))

    def format_field(value: object) -> str:
        text = (
            rng.choice(["", "NULL", "#N/A N/A"])
            if value in (None, INF, -INF)
            else str(value)
        )
        needs_quotes = '"' in text or "," in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    header = BOM + ",".join(table.columns[index].title() for index in column_order)
    return [
        header,
        *[
            ",".join(format_field(row[index]) for index in column_order)
            + rng.choice(["", "\r"])
            for row in rows
        ],
    ]


_MALFORMED_FILES = {
    "PX_CAT_G1V2.csv": [
        "",
        "  \r",
        f'{BOM}"ID",Cat',
        "ZZ_ZZ,Water",
        "C4_XX",
        " ",
        ",",
        "\t",
    ],
    "a/sales_details_1.csv": [
        "sls_quantity,sls_price,sls_cust_id",
        *[
            "2147483647",
            "2147483648",
            "-2147483648",
            " +007 ",
            "1.0",
            " ",
            "\t1",
            "١",
            "1,2,3,",
            "x,2,3,4",
        ],
        *[",1e3", ",.5", ",5.", ",1e", ",inf", ",1d", ",0x10", ", NA", ",-1E-2", ",."],
        *[
            ",,9223372036854775807",
            ",,9223372036854775808",
            "sls_quantity,sls_price,sls_cust_id",
        ],
    ],
    "a/prd_info_1.csv": [
        "prd_start_dt,prd_nm",
        *[
            "2013-02-29",
            "2012-02-29 23:59:59",
            "2012-02-29T10:00:00",
            "2012-02-29 24:00:00",
            "2012-2-9",
            "2012",
        ],
        *[
            " 2012-02-29 ",
            "2012-02-29 10:00",
            "," + "😀" * 50,
            "," + "x" * 51,
            "soon," + "x" * 51,
        ],
    ],
    "a/CUST_AZ12_long.csv": ["gen,bdate", "x" * 12, "x" * 13, "F,1980-01-01 00:00:00"],
    "a/PX_CAT_G1V2_long.csv": ["maintenance", "x" * 10, "x" * 11],
    "a/LOC_A101_blank.csv": ["", BOM + "  \r"],
    "a/LOC_A101_doubled.csv": ["cid,CID", "a,b"],
    "a/LOC_A101_padded.csv": ["cid, cntry", "a,b"],
    "a/LOC_A101_unnamed.csv": ["cid,", "a,b"],
    "a/LOC_A101_semicolons.csv": ["cid;cntry", "a;b"],
    "a/LOC_A101_header.csv": ["cid,cntry"],
    "d/LOC_A101_header.csv": ["cid,cntry", "K-5,Peru"],
    "e/LOC_A101_header.csv": ["planet"],
    "a/LOC_A101_known.csv": ["cid,cntry", "K-6,Peru"],
    "a/loc_a101_lower.csv": ["n,x,NA,gaps,empty", "1,1.5,a,1,", " -2 ,2,3,,NA"],
    "cust_info/notes.txt": ["not an extract"],
    "a/cust_info_2.CSV": ["cst_id", "1"],
}
