"""End-to-end pipeline runs: the regular run, the initial load and the strict build with quality gates."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.ingest.first_load import load_full_extracts
from tallyhouse.ingest.load import ProgressCallback, load_extracts
from tallyhouse.plans.build import build_gold, build_model, build_models, record_checks
from tallyhouse.plans.models import DIMENSIONS, FACT_SALES, GOLD, SILVER, Model
from tallyhouse.plans.summaries import summarize_checks, row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.literal import literal_dataframe
from tallyhouse.sources.table import ValidationError
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BUILD_STATUS_TABLE = "audit.build_status"
STATUS_SCHEMA = "model string, status string, problems bigint, row_count bigint"

Status = dict[str, object]


@dataclass(frozen=True)
class RunResult:
    """The per-file load audit and the data quality check results of a run."""

    audit: DataFrame
    checks: DataFrame


def run_warehouse(
    warehouse: Warehouse,
    landing: DataFrame | str,
    as_of: date,
    progress: ProgressCallback = log.info,
) -> RunResult:
    """Load new files from `landing` (a directory or its lines), then rebuild and check silver and gold.

    Failed files, quarantined rows and failed checks are recorded without aborting the run. To recover
    from a crash, call this again: it skips already loaded files and up-to-date tables.
    """
    audit = load_extracts(warehouse, landing, progress=progress)
    return RunResult(audit, rebuild(warehouse, SILVER, as_of, progress))


def run_first_load(warehouse: Warehouse, extract_dir: str, as_of: date) -> RunResult:
    """Load the six full extracts under `extract_dir`, then build and check silver and gold."""
    audit = load_full_extracts(warehouse, extract_dir)
    return RunResult(audit, rebuild(warehouse, SILVER, as_of))


def run_strict_build(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Rebuild with quality gates, then store and return each model's `status`, `problems` and `row_count`.

    A silver table is `refused` if it has invalid dates or duplicate keys, and gold is `blocked` unless
    every silver table has `passed`. Refused and blocked tables keep their previous contents. A table
    that is written but fails its checks is marked `failed`.
    """

    def try_build(model: Model) -> Status | None:
        try:
            build_model(warehouse, model, as_of, strict=True)
        except ValidationError as error:
            log.warning("%s: %s", model.table, error)
            return {
                "model": model.name,
                "status": "refused",
                "problems": error.problems,
            }
        return None

    rejections = run_concurrently(
        warehouse.spark, [partial(try_build, model) for model in SILVER]
    )
    statuses = [status for status in rejections if status]
    built_models = [model for model, status in zip(SILVER, rejections) if not status]
    if built_models:
        statuses += _build_statuses(
            warehouse, built_models, record_checks(warehouse, built_models)
        )
    if all(status["status"] == "passed" for status in statuses):
        statuses += _build_statuses(warehouse, GOLD, build_gold(warehouse))
    else:
        statuses += [
            {"model": model.name, "status": "blocked", "problems": 0} for model in GOLD
        ]

    status_table = warehouse.table(BUILD_STATUS_TABLE)
    status_table.replace(literal_dataframe(warehouse.spark, statuses, STATUS_SCHEMA))
    return status_table.read()


def rebuild(
    warehouse: Warehouse,
    silver: Sequence[Model],
    as_of: date,
    progress: ProgressCallback = log.info,
) -> DataFrame:
    """Rebuild stale tables among the `silver` models and all gold models, then check both layers."""
    build_models(warehouse, silver, as_of, resume=True)
    progress("built silver")
    build_models(warehouse, DIMENSIONS, as_of, resume=True)
    progress("built dimensions")
    build_model(warehouse, FACT_SALES, as_of, resume=True)
    progress("built fact")
    return record_checks(warehouse, (*SILVER, *GOLD))


def _build_statuses(
    warehouse: Warehouse, models: Sequence[Model], check_results: DataFrame
) -> list[Status]:
    counts = row_counts(
        {model.name: warehouse.table(model.table) for model in models}, "row_count"
    )
    return [
        {
            "model": row.model,
            "status": "failed" if row.failed_checks else "passed",
            "problems": row.failed_checks,
            "row_count": row.row_count,
        }
        for row in counts.join(summarize_checks(check_results), "model").collect()
    ]
