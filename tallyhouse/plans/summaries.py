"""Run summaries computed from the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.logic import any_of
from tallyhouse.functions.measures import sum_columns
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.build import get_input_tables, get_quarantine_table
from tallyhouse.plans.models import GOLD, MODELS, SILVER
from tallyhouse.sources.raw import RAW_TABLES
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return `layer`, `table_name` and `row_count` for the sixteen bronze, silver and gold tables."""
    tables = {
        ("bronze", raw_table.name): warehouse.bronze(raw_table)
        for raw_table in RAW_TABLES
    }
    for model in MODELS.values():
        tables[model.table.split(".")[0], model.name] = warehouse.table(model.table)
    return union_by_name(
        table.read().agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            _count_as("row_count"),
        )
        for (layer, name), table in tables.items()
    )


def silver_summary(warehouse: Warehouse, check_results: DataFrame) -> DataFrame:
    """Summarize input, output and quarantined row counts and check results for each silver table."""
    sources = {model.name: get_input_tables(warehouse, model)[0] for model in SILVER}
    targets = {model.name: warehouse.table(model.table) for model in SILVER}
    quarantine_tables = {
        model.name: get_quarantine_table(warehouse, model)
        for model in SILVER
        if model.quarantines
    }
    return _sum_by_model(
        row_counts(sources, "rows_in"),
        row_counts(targets, "rows_out"),
        row_counts(quarantine_tables, "rows_quarantined"),
        summarize_checks(check_results),
    )


def gold_summary(warehouse: Warehouse, check_results: DataFrame) -> DataFrame:
    """Summarize total and incomplete row counts and check results for each gold table."""
    counts = []
    for model in GOLD:
        is_incomplete = any_of(map(F.isnull, model.expected))
        aggregates = _count_as("row_count"), F.count_if(is_incomplete).alias(
            "incomplete_rows"
        )
        counts.append(
            warehouse.table(model.table)
            .read()
            .agg(F.lit(model.name).alias("model"), *aggregates)
        )
    return _sum_by_model(*counts, summarize_checks(check_results))


def row_counts(tables: Mapping[str, Table], alias: str) -> DataFrame:
    """Return one row per `model`, with its table's row count in the column named by `alias`."""
    return union_by_name(
        table.read().agg(F.lit(model).alias("model"), _count_as(alias))
        for model, table in tables.items()
    )


def summarize_checks(check_results: DataFrame) -> DataFrame:
    """Count `checks` and `failed_checks` per `model`."""
    failed_count = F.count_if(~F.col("passed")).alias("failed_checks")
    return check_results.groupBy("model").agg(_count_as("checks"), failed_count)


def _sum_by_model(*metrics: DataFrame) -> DataFrame:
    unioned = union_by_name(metrics)
    return unioned.groupBy("model").agg(*sum_columns(*unioned.drop("model").columns))


def _count_as(alias: str) -> Column:
    return F.count("*").alias(alias)
