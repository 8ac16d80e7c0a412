"""Build the silver and gold layers and run their data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.operators.checks import find_duplicate_values, run_checks
from tallyhouse.operators.dedup import deduplicate_dropping_conflicts
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.models import (
    DIMENSIONS,
    FACT_SALES,
    GOLD,
    MASTER_DATA,
    MODELS,
    SILVER,
    Model,
)
from tallyhouse.plans.silver import source_record_column
from tallyhouse.plans.tables import DEFAULT_AS_OF, Tables
from tallyhouse.session import run_concurrently, with_small_tasks
from tallyhouse.sources.scratch import scanned_bytes
from tallyhouse.sources.table import Table, Validator, raise_on_violations
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CHECK_RESULTS_TABLE = "audit.check_results"


def unique_key_validator(column: str) -> Validator:
    """Return a validator that rejects a DataFrame with duplicate non-null values in `column`."""
    return lambda df: raise_on_violations(
        find_duplicate_values(df, column), f"repeated values of {column}"
    )


def get_quarantine_table(warehouse: Warehouse, model: Model) -> Table:
    """Return the table of raw rows excluded from a model for conflicting with other rows on the same key."""
    return warehouse.table(f"quarantine.{model.table.split('.')[1]}")


def get_input_tables(warehouse: Warehouse, model: Model) -> list[Table]:
    """Return the warehouse tables that store a model's inputs."""
    return [warehouse.table(name) for name in _input_table_names(model)]


def build_model(
    warehouse: Warehouse,
    model: Model,
    as_of: date = DEFAULT_AS_OF,
    *,
    strict: bool = False,
    resume: bool = False,
) -> DataFrame:
    """Build a model, overwrite its table and return the stored result.

    With `strict`, invalid dates and duplicate keys raise `ValidationError` instead of being nulled or
    resolved, and the existing table is unchanged. `resume` skips a table already built from identical inputs.
    """
    target = warehouse.table(model.table)
    input_versions = [table.version() for table in get_input_tables(warehouse, model)]
    built_from = {
        name: version.number
        for name, version in zip(_input_table_names(model), input_versions)
    }
    built_from |= {
        "as_of": as_of.isoformat() if model.takes_as_of else None,
        "strict": strict,
    }
    if (
        resume
        and all(version.number for version in input_versions)
        and target.version().built_from == built_from
    ):
        log.info("%s is up to date", model.table)
        return target.read()

    tables = Tables(warehouse.spark, warehouse.root, as_of)
    if model in MASTER_DATA:
        tables = _with_scaled_parallelism(tables, model.inputs)
    inputs = tables.inputs_of(model)
    df = (
        model.define(*inputs, source_record_column(model.merges))
        if model.merges
        else model.apply(inputs, as_of)
    )
    if strict and model.objections:
        raise_on_violations(
            model.objections(*inputs), f"unacceptable rows for {model.table}"
        )
    if strict and model.quarantines:
        unique_key_validator(model.key)(df)
    if model.quarantines:
        get_quarantine_table(warehouse, model).replace(tables.conflicts_of(model))
        df = deduplicate_dropping_conflicts(df, model.key)
    tables.warehouse.table(model.table).replace(
        df,
        validate=unique_key_validator(model.key) if model.key else None,
        sorted_by=[model.key] if model.merges else [],
        batches=[batch for version in input_versions for batch in version.batches],
        built_from=built_from,
    )
    return target.read()


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model],
    as_of: date = DEFAULT_AS_OF,
    *,
    resume: bool = False,
) -> None:
    """Build models concurrently. They must not depend on each other."""
    builds = [
        partial(build_model, warehouse, model, as_of, resume=resume) for model in models
    ]
    run_concurrently(warehouse.spark, builds)


def check_models(tables: Tables, models: Sequence[Model]) -> DataFrame:
    """Run every check the models declare and return the results. Failed checks do not raise."""
    return run_checks(
        {model.name: (tables[model.name], model.checks) for model in models}
    )


def record_checks(warehouse: Warehouse, models: Sequence[Model]) -> DataFrame:
    """Check the stored tables, append the results to `CHECK_RESULTS_TABLE` and return them."""
    tables = Tables(warehouse.spark, warehouse.root)
    master_data = [model for model in models if model in MASTER_DATA]
    others = [model for model in models if model not in MASTER_DATA]
    # A union shuffles with its first input's session settings, but each input is scanned with its own.
    groups = (
        _with_scaled_parallelism(tables, [model.name for model in master_data]),
        master_data,
    ), (tables, others)
    results = union_by_name(
        check_models(source, group_models)
        for source, group_models in groups
        if group_models
    )
    return warehouse.table(CHECK_RESULTS_TABLE).log(results, "checked_at")


def build_silver(
    warehouse: Warehouse, as_of: date = DEFAULT_AS_OF, only: str | None = None
) -> DataFrame:
    """Rebuild the six silver tables, or the model named by `only`, and return the check results."""
    models = _select_models(SILVER, only)
    build_models(warehouse, models, as_of)
    return record_checks(warehouse, models)


def build_gold(warehouse: Warehouse, only: str | None = None) -> DataFrame:
    """Rebuild the star schema, or the model named by `only`, from stored silver and return the check results.

    Rebuilding only the product dimension can change its surrogate keys, so rebuild the fact table afterwards.
    """
    models = _select_models(GOLD, only)
    for stage in (DIMENSIONS, [FACT_SALES]):
        pending = [model for model in stage if model in models]
        missing = [
            table.folder
            for model in pending
            for table in get_input_tables(warehouse, model)
            if not table.exists()
        ]
        if missing:
            raise FileNotFoundError(f"build these tables first: {', '.join(missing)}")
        build_models(warehouse, pending)
    return record_checks(warehouse, models)


def _with_scaled_parallelism(tables: Tables, names: Sequence[str]) -> Tables:
    """Return `tables` with scan and shuffle parallelism scaled to the size of the named tables."""
    session = with_small_tasks(
        tables.warehouse.spark, sum(scanned_bytes(tables[name]) for name in names)
    )
    return (
        tables
        if session is tables.warehouse.spark
        else Tables(session, tables.warehouse.root, tables.as_of)
    )


def _input_table_names(model: Model) -> list[str]:
    return [
        MODELS[name].table if name in MODELS else f"bronze.{name}"
        for name in model.inputs
    ]


def _select_models(layer: Sequence[Model], only: str | None) -> list[Model]:
    models = [model for model in layer if only in (None, model.name)]
    if not models:
        raise ValueError(f"{only!r} is none of {[model.name for model in layer]}")
    return models
