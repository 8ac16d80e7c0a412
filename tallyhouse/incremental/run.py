"""End-to-end warehouse run that updates the CRM silver tables incrementally instead of rebuilding them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.incremental.masters import merge_customers, merge_products
from tallyhouse.incremental.sales import refresh_months
from tallyhouse.ingest.load import load_extracts
from tallyhouse.plans import models
from tallyhouse.plans.runs import RunResult, rebuild
from tallyhouse.session import run_concurrently
from tallyhouse.sources.warehouse import Warehouse


def run_incremental_update(warehouse: Warehouse) -> None:
    """Apply pending bronze batches to the three CRM silver tables and the monthly totals."""
    steps = merge_customers, merge_products, refresh_months
    run_concurrently(warehouse.spark, [partial(step, warehouse) for step in steps])


def run_incrementally(
    warehouse: Warehouse, landing: DataFrame | str, as_of: date
) -> RunResult:
    """Produce the same tables as `run_warehouse`, plus current monthly totals, without recleaning historical sales.

    The fact table is still rebuilt, because new products shift the surrogate keys of existing sales lines.
    """
    audit_df = load_extracts(warehouse, landing)
    run_incremental_update(warehouse)
    erp_models = models.DEMOGRAPHICS, models.LOCATIONS, models.CATEGORIES
    return RunResult(audit_df, rebuild(warehouse, erp_models, as_of))
