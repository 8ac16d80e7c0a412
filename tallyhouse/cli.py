"""Operate a sales warehouse from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.catalog import JOBS
from tallyhouse.functions.measures import sum_columns
from tallyhouse.incremental.run import run_incrementally
from tallyhouse.ingest.load import load_extracts
from tallyhouse.plans.build import build_gold, build_silver
from tallyhouse.plans.runs import (
    RunResult,
    run_first_load,
    run_strict_build,
    run_warehouse,
)
from tallyhouse.quality.star_keys import audit_star_keys
from tallyhouse.session import build_session
from tallyhouse.sources import raw
from tallyhouse.sources.landing import stream_landing
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import monitors, star
from tallyhouse.streaming.bronze import feed_bronze
from tallyhouse.streaming.feed import stream_raw

MAX_DISPLAY_ROWS = 50

_PARQUET_STREAMS = {
    "fact_sales": (raw.SALES, star.feed_fact_sales),
    "dim_dates": (raw.SALES, star.feed_dim_dates),
    "dim_customers": (raw.CUSTOMERS, star.feed_dim_customers),
    "daily_revenue": (raw.SALES, monitors.feed_daily_revenue),
    "sales_checks": (raw.SALES, monitors.feed_sales_checks),
}
_OPTION_PARSERS = {
    date: date.fromisoformat,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    # All options that default to None are years.
    type(None): int,
}

Command = Callable[[argparse.Namespace], int]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a file load, quality gate or audit failed."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, warehouse: bool = True, as_of: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if warehouse:
            subparser.add_argument("warehouse", help="the warehouse folder")
        if as_of:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=date.today(),
                help="default: today",
            )
        return subparser

    first_load_parser = add_command("first-load", _first_load, as_of=True)
    first_load_parser.add_argument(
        "extracts", help="the folder that holds source_crm and source_erp"
    )
    add_command("adopt", _adopt).add_argument(
        "data", help="a folder of raw Parquet tables"
    )
    run_parser = add_command("run", _run, as_of=True)
    run_parser.add_argument("landing", help="the folder in which extracts arrive")
    run_parser.add_argument(
        "--incremental", action="store_true", help="merge into the CRM's silver tables"
    )
    add_command("load", _load).add_argument(
        "landing", help="the folder in which extracts arrive"
    )
    add_command("silver", _silver, as_of=True).add_argument("--only", metavar="MODEL")
    add_command("gold", _gold).add_argument("--only", metavar="MODEL")
    add_command("strict", _strict, as_of=True)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("feed", choices=["bronze", *_PARQUET_STREAMS])
    stream_parser.add_argument(
        "source",
        help="where files arrive: CSV for bronze, otherwise raw rows as Parquet",
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, for example every "1 minute"'
    )
    add_command("audit", _audit)
    add_command("compact", _compact).add_argument(
        "table", help="such as bronze.crm_sales_details"
    )
    add_command("superseded", _superseded)
    add_command("jobs", _jobs, warehouse=False)
    job_parser = add_command("job", _job, warehouse=False)
    job_parser.add_argument(
        "name", choices=JOBS, metavar="name", help="see the command jobs"
    )
    job_parser.add_argument(
        "location",
        help="a data folder or, for reports, audits and models, also a warehouse",
    )
    job_parser.add_argument("options", nargs="*", metavar="PARAMETER=VALUE")
    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument(
        "query", help="Spark SQL over views such as gold_fact_sales"
    )
    for subcommand in (job_parser, sql_parser):
        subcommand.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else show its start",
        )
    return parser


def _first_load(arguments: argparse.Namespace) -> int:
    """Run the initial load from six full CSV extracts and build the warehouse."""
    return _report_run(
        run_first_load(_open_warehouse(arguments), arguments.extracts, arguments.as_of)
    )


def _adopt(arguments: argparse.Namespace) -> int:
    """Initialize bronze from existing raw Parquet tables without copying them."""
    _open_warehouse(arguments).adopt(arguments.data)
    return 0


def _run(arguments: argparse.Namespace) -> int:
    """Load new extracts, then refresh and validate silver and gold."""
    run_pipeline = run_incrementally if arguments.incremental else run_warehouse
    return _report_run(
        run_pipeline(_open_warehouse(arguments), arguments.landing, arguments.as_of)
    )


def _load(arguments: argparse.Namespace) -> int:
    """Load new extracts into bronze."""
    return _report_load(load_extracts(_open_warehouse(arguments), arguments.landing))


def _silver(arguments: argparse.Namespace) -> int:
    """Rebuild and validate the silver tables."""
    _show(build_silver(_open_warehouse(arguments), arguments.as_of, arguments.only))
    return 0


def _gold(arguments: argparse.Namespace) -> int:
    """Rebuild and validate the star schema."""
    _show(build_gold(_open_warehouse(arguments), arguments.only))
    return 0


def _strict(arguments: argparse.Namespace) -> int:
    """Rebuild silver and gold with blocking quality gates."""
    status_df = run_strict_build(_open_warehouse(arguments), arguments.as_of)
    _show(status_df)
    return 0 if status_df.filter("status != 'passed'").isEmpty() else 1


def _stream(arguments: argparse.Namespace) -> int:
    """Stream incoming files into a table, resuming from the last checkpoint."""
    warehouse = _open_warehouse(arguments)
    if arguments.feed == "bronze":
        stream_df = stream_landing(warehouse.spark, arguments.source)
        start_query = feed_bronze
    else:
        table, start_query = _PARQUET_STREAMS[arguments.feed]
        stream_df = stream_raw(warehouse.spark, arguments.source, table)
    start_query(stream_df, warehouse, arguments.every).awaitTermination()
    return 0


def _audit(arguments: argparse.Namespace) -> int:
    """Check that the fact table's foreign keys still reference the intended dimension rows."""
    audit_df = audit_star_keys(_open_warehouse(arguments))
    _show(audit_df)
    return 0 if audit_df.filter("NOT passed").isEmpty() else 1


def _compact(arguments: argparse.Namespace) -> int:
    """Compact a table into one directory of evenly sized files."""
    _open_warehouse(arguments).table(arguments.table).compact()
    return 0


def _superseded(arguments: argparse.Namespace) -> int:
    """List data directories no longer referenced by any table. Run only when no writes are in progress."""
    for directory in _open_warehouse(arguments).superseded_folders():
        print(directory)
    return 0


def _jobs(_: argparse.Namespace) -> int:
    """List the built-in jobs."""
    for name, job in JOBS.items():
        options = " ".join(
            f"[{option}={default}]"
            for option, default in _get_default_options(job).items()
        )
        print(f"{name} {options}\n    {inspect.getdoc(job).splitlines()[0]}")
    return 0


def _job(arguments: argparse.Namespace) -> int:
    """Run a built-in job."""
    job, options = JOBS[arguments.name], {}
    for option in arguments.options:
        name, _, raw_value = option.partition("=")
        try:
            option_type = type(_get_default_options(job)[name])
            options[name] = _OPTION_PARSERS.get(option_type, option_type)(raw_value)
        except (KeyError, ValueError):
            raise SystemExit(
                f"{arguments.name} cannot use {option!r}; its defaults are {_get_default_options(job)}"
            ) from None
    return _write_or_show(
        job(build_session(), arguments.location, **options), arguments.output
    )


def _sql(arguments: argparse.Namespace) -> int:
    """Query the stored tables."""
    warehouse = _open_warehouse(arguments)
    warehouse.create_views()
    return _write_or_show(warehouse.spark.sql(arguments.query), arguments.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> int:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)
    return 0


def _get_default_options(job: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _report_run(result: RunResult) -> int:
    exit_code = _report_load(result.audit)
    print("Failed checks:")
    _show(result.checks.filter("NOT passed"))
    return exit_code


def _report_load(audit_df: DataFrame) -> int:
    _show(
        audit_df.groupBy("status").agg(
            F.count("*").alias("files"), *sum_columns("rows_loaded")
        )
    )
    failed_df = audit_df.filter("status = 'failed'").select(
        F.col("file_path").alias("failed_file")
    )
    if failed_df.isEmpty():
        return 0
    _show(failed_df)
    return 1


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)
