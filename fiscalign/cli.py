"""Command-line interface: ``fiscalign JOB --data FOLDER --output FOLDER``. Options are derived from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from fiscalign.plans import (
    adjustments,
    audits,
    backtests,
    calendars,
    coverage,
    delivery,
    estimates,
    extract,
    loads,
    products,
    publishing,
    quality,
    reports,
    runbook,
    sales,
    sql_jobs,
    weekly,
)
from fiscalign.session import build_session
from fiscalign.settings import Settings
from fiscalign.sources.schemas import INPUT_SCHEMAS
from fiscalign.sources.warehouse import Warehouse, save
from fiscalign.streaming import ingest, live_reports, monitoring

log = logging.getLogger("fiscalign")

_MODULES = (
    calendars,
    reports,
    publishing,
    weekly,
    runbook,
    delivery,
    products,
    adjustments,
    audits,
    sql_jobs,
    extract,
    loads,
    sales,
    coverage,
    backtests,
    quality,
    estimates,
    ingest,
    monitoring,
    live_reports,
)

# Job registry: every public function in a job module with the signature (spark, source, ...) -> DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    and job.__annotations__["return"] == "DataFrame"
}

# These jobs accept arbitrary table names. All others treat an unknown name as a misspelled input table.
_JOBS_READING_ANY_TABLE = {
    "sql_batch",
    "warehouse_query_fetch",
    "warehouse_extract",
    "published_report_checks",
    "monthly_purge",
}

_OPTION_BY_TYPE = {
    "bool": {"action": "store_true"},
    "int": {"type": int},
    "float": {"type": float},
    "str": {},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"nargs": "+"},
    "Collection[str]": {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save or show its result."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark, job = build_session(), JOBS[options.job]
    job_kwargs = {
        name: getattr(options, name)
        for name in list(inspect.signature(job).parameters)[2:]
    }
    if "settings" in job_kwargs:
        job_kwargs["settings"] = Settings.read(options.settings, options.run_date)
        log.info("%s", job_kwargs["settings"])
    reads_any_table = options.job in _JOBS_READING_ANY_TABLE
    extra_tables = {
        name: location
        for name, location in options.table
        if name not in INPUT_SCHEMAS and reads_any_table
    }
    input_tables = {
        name: location for name, location in options.table if name not in extra_tables
    }
    result_df = job(
        spark,
        Warehouse(spark, options.data, input_tables, further_tables=extra_tables),
        **job_kwargs,
    )
    if options.save is None:
        result_df.show(truncate=False)
    else:
        save(result_df, options.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fiscalign", description="Fiscal-calendar and panel-sales jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data",
            help="a folder that holds the inputs as <table>.parquet, or schema:NAME",
        )
        subparser.add_argument(
            "--table",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "LOCATION"),
            help="a table elsewhere",
        )
        subparser.add_argument(
            "--save",
            metavar="LOCATION",
            help="store the result: Parquet path, .csv or table:NAME",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "settings":
        parser.add_argument(
            "--settings",
            type=Path,
            metavar="FILE",
            help="TOML file with the fields of Settings",
        )
        parser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            help="the day of the run, as yyyy-mm-dd",
        )
    elif parameter.name == "output":
        parser.add_argument(
            "--output",
            required=True,
            help="a folder, or schema:NAME to publish tables by name",
        )
    else:
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            default=parameter.default,
            required=parameter.default is parameter.empty,
            **_OPTION_BY_TYPE[parameter.annotation.removesuffix(" | None")],
        )
