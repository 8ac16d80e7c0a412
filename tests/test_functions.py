"""Unit tests for the cleaning rules and CSV parsing expressions."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions import dates, fields, measures, text
from tallyhouse.plans import silver
from tests.samples import BOM, INF, NAN, frame


def evaluate_expression(spark, expression, inputs, schema):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        result for (result,) in frame(spark, rows, schema).select(expression).collect()
    ]


def assert_expression_results(spark, expression, cases, schema="x string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, schema))) == cases
    )


def test_decode_ignores_only_case_and_surrounding_spaces(spark):
    cases = {
        " f ": "Female",
        "M": "Male",
        "Male": "N/A",
        "\tM": "N/A",
        "": "N/A",
        None: "N/A",
    }
    assert_expression_results(spark, text.decode(F.col("x"), silver.CRM_GENDERS), cases)


def test_standardize_replaces_only_country_aliases_and_blanks(spark):
    cases = {
        " DE": "Germany",
        "USA": "United States",
        " ": "n/a",
        None: "n/a",
        "de": "de",
        " Peru ": " Peru ",
    }
    assert_expression_results(
        spark, text.standardize(F.col("x"), silver.COUNTRY_ALIASES, "n/a"), cases
    )


def test_strip_prefix_removes_one_exact_match(spark):
    cases = {
        "NASK1": "K1",
        "NASNAS1": "NAS1",
        "nasK1": "nasK1",
        " NASK": " NASK",
        "NAS": "",
        None: None,
    }
    assert_expression_results(spark, text.strip_prefix(F.col("x"), "NAS"), cases)


def test_coalesce_known_prefers_primary_source_unless_unknown(spark):
    cases = {
        ("Male", "Female"): "Male",
        ("N/A", "Female"): "Female",
        ("N/A", None): "N/A",
    }
    assert_expression_results(
        spark,
        text.coalesce_known(F.col("crm"), F.col("erp")),
        cases,
        "crm string, erp string",
    )


def test_parse_compact_date_matches_python_date(spark):
    def parse_expected_date(number):
        try:
            return (
                date(number // 10_000, number // 100 % 100, number % 100)
                if number >= 10**7
                else None
            )
        except ValueError:
            return None

    numbers = [
        year * 10_000 + mmdd
        for year in (999, 1000, 1582, 1900, 2000, 2013, 9999)
        for mmdd in range(1400)
    ]
    numbers += [0, -20130101, 5489, 201301011, 2**31 - 1, -(2**31)]
    assert_expression_results(
        spark,
        dates.parse_compact_date(F.col("x")),
        {n: parse_expected_date(n) for n in numbers},
        "x int",
    )


def test_age_counts_completed_years(spark):
    cases = {
        date(1995, 2, 28): 30,
        date(1996, 2, 29): 28,
        date(1995, 3, 1): 29,
        date(2025, 2, 28): 0,
        None: None,
    }
    assert_expression_results(
        spark, dates.age_on(F.col("x"), date(2025, 2, 28)), cases, "x date"
    )


def test_date_key_is_hash_of_iso_date(spark):
    assert_expression_results(
        spark,
        dates.date_key(F.col("x")),
        {date(2013, 7, 1): "348f48807f500aeac729fb17d9bc97f1"},
        "x date",
    )


def test_amount_and_price_repairs_use_raw_values(spark):
    cases = {
        (100.0, 2, 50.0): [100, 50],
        (None, 2, 50.0): [100, 50],
        (-100.0, 2, 50.0): [100, 50],
        (90.0, 2, 50.0): [100, 50],
        (100.0, 2, None): [100, 50],
        (90.0, 2, -50.0): [100, 45],
        (100.0, 2, 0.0): [0, 50],
        (100.0, -2, 50.0): [100, 50],
        (100.0, 0, None): [100, None],
        (-100.0, 2, None): [None, -50],
        (None, 2, None): [None, None],
        (NAN, 2, 50.0): [100, 50],
        (100.0, 2, INF): [100, 50],
        (1.0, -(2**31), 1.0): [2**31, 1],
    }
    input_columns = (
        measures.null_if_not_finite(F.col("amount")),
        F.col("quantity"),
        measures.null_if_not_finite(F.col("price")),
    )
    repaired = F.array(
        measures.repair_amount(*input_columns), measures.repair_price(*input_columns)
    )
    assert_expression_results(
        spark, repaired, cases, "amount double, quantity int, price double"
    )


def test_line_content_strips_one_bom_and_one_carriage_return(spark):
    cases = {
        f"{BOM}a\r": "a",
        f"{BOM}{BOM}a\r\r": f"{BOM}a\r",
        "a\rb": "a\rb",
        f"{BOM}\r": "",
        "": "",
    }
    assert_expression_results(spark, fields.line_content(F.col("x")), cases)


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a," \\é😀', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(500)
    ]
    records.append(['"' * 20_000, "x," * 20_000, ""])

    def to_csv_line(record):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        ).writerow(record)
        return buffer.getvalue()

    assert (
        evaluate_expression(
            spark,
            fields.split_fields(F.col("x")),
            map(to_csv_line, records),
            "x string",
        )
        == records
    )


@pytest.mark.parametrize(
    ("type_name", "accepted", "rejected"),
    [
        (
            "int",
            {" +07 ": 7, "-2147483648": -(2**31)},
            ["2147483648", "1.0", " ", "\t1", "1\n", "١"],
        ),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808", "1L"]),
        (
            "double",
            {"1e3": 1000.0, " -.5": -0.5, "5.": 5.0},
            ["1e", "inf", "1d", "0x10", "."],
        ),
        (
            "date",
            {" 2012-02-29": date(2012, 2, 29)},
            ["2013-02-29", "2012-2-9", "2012", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {
                "2012-02-29": datetime(2012, 2, 29),
                "2012-03-25 02:30:00": datetime(2012, 3, 25, 2, 30),
            },
            ["2012-02-29T10:00:00", "2012-02-29 24:00:00", "2012-02-29 10:00"],
        ),
    ],
)
def test_parsing_enforces_strict_formats(spark, type_name, accepted, rejected):
    expected_validity = (
        dict.fromkeys(accepted, True) | dict.fromkeys(rejected, False) | {None: None}
    )
    assert_expression_results(
        spark, fields.is_parsable_as(F.col("x"), type_name), expected_validity
    )
    assert_expression_results(spark, fields.parse_as(F.col("x"), type_name), accepted)
