"""The scheduled daily job, which publishes what is due on each weekday."""

from __future__ import annotations

from calendar import FRIDAY, MONDAY, TUESDAY, WEDNESDAY
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import DELIVERY_LAG_DAYS, DAYS_PER_WEEK
from fiscalign.operators.arrivals import loaded_before
from fiscalign.operators.periods import to_calendar_schema
from fiscalign.plans import backtests, calendars, coverage, estimates, reports, sales
from fiscalign.plans.parallel import in_parallel
from fiscalign.plans.report_builder import ReportBuilder, union_by_name
from fiscalign.settings import Settings
from fiscalign.sources.delimited import get_calendar_file_path, read_calendar_file
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse

SUMMARY_SCHEMA = "run_date date, cutoff date, output_name string, n_rows bigint, adjusted_amount decimal(38,10)"
ADJUSTED_AMOUNT_COLUMN = "current_transaction_amount_adjusted"

PublishedOutputs = dict[str, DataFrame]


def daily_run(
    spark: SparkSession, source: Source, output: str, settings: Settings
) -> DataFrame:
    """Publish what is due on the run date, from the sales loaded by then, and list each output with its size.

    Friday rolls the calendar, normalizes the sales and nowcasts revenue. Monday to Wednesday rebuild the twelve
    reports on Friday's calendar, Wednesday after the coverage lists and the backtest. Every output is replaced whole,
    so a day that was stopped, or has already run, can simply be run again.
    """
    return spark.createDataFrame(
        _run_day(Warehouse.of(spark, source), OutputFolder(spark, output), settings),
        SUMMARY_SCHEMA,
    )


def runbook_week(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Catch up on the last whole Friday-to-Thursday week before the run date: ``daily_run`` for each day in turn."""
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    folder = OutputFolder(spark, output)
    friday = settings.cutoff + timedelta(DELIVERY_LAG_DAYS - DAYS_PER_WEEK)
    days = (
        replace(settings, run_date=friday + timedelta(day))
        for day in range(DAYS_PER_WEEK)
    )
    return spark.createDataFrame(
        [row for day in days for row in _run_day(warehouse, folder, day)],
        SUMMARY_SCHEMA,
    )


def _run_day(
    warehouse: Warehouse, folder: OutputFolder, settings: Settings
) -> list[tuple]:
    weekday, published = settings.run_date.weekday(), {}
    if weekday == FRIDAY:
        published["calendar_roll"] = calendars.calendar_roll(
            folder.spark, warehouse, str(folder), settings
        )
    for publish in STEPS_BY_WEEKDAY.get(weekday, ()):
        published |= publish(
            _get_warehouse_as_of_run_date(warehouse, folder, settings), folder, settings
        )
    sizes = _collect_output_stats(published) if published else {}
    return [
        (settings.run_date, settings.cutoff, name, *sizes.get(name, (0, None)))
        for name in published
    ]


def _get_warehouse_as_of_run_date(
    warehouse: Warehouse, folder: OutputFolder, settings: Settings
) -> Warehouse:
    friday = settings.cutoff + timedelta(DELIVERY_LAG_DAYS)
    delivered = get_calendar_file_path(folder.path, friday)
    if not delivered.exists():
        raise FileNotFoundError(f"{delivered} is missing; run Friday {friday} first")
    return warehouse.with_inputs(
        daily_sales=warehouse["daily_sales"].where(
            loaded_before(settings.run_date + timedelta(1))
        ),
        fiscal_calendar=to_calendar_schema(read_calendar_file(folder.spark, delivered)),
    )


def _models(
    source: Warehouse, folder: OutputFolder, settings: Settings
) -> PublishedOutputs:
    arguments = (folder.spark, source, str(folder), settings)
    return _run_jobs_in_parallel(
        folder,
        normalized_daily_sales=lambda: sales.normalized_daily_sales(*arguments),
        revenue_nowcast=lambda: folder.publish(
            "revenue_nowcast", estimates.revenue_nowcast(*arguments)
        ),
    )


def _coverage_and_backtest(
    source: Warehouse, folder: OutputFolder, settings: Settings
) -> PublishedOutputs:
    def stored(
        job: Callable[..., DataFrame], *arguments: object
    ) -> Callable[[], DataFrame]:
        return lambda: folder.publish(
            job.__name__, job(folder.spark, source, *arguments)
        )

    return _run_jobs_in_parallel(
        folder,
        coverage_fiscal_calendar=stored(coverage.coverage_fiscal_calendar, settings),
        coverage_active_list=lambda: coverage.coverage_active_list(
            folder.spark, source, str(folder)
        ),
        coverage_weekly_changes=stored(coverage.coverage_weekly_changes),
        coverage_merged=lambda: coverage.coverage_merged(
            folder.spark, source, str(folder)
        ),
        backtest_metrics=stored(backtests.backtest_metrics, settings),
    )


def _reports(
    source: Warehouse, folder: OutputFolder, settings: Settings
) -> PublishedOutputs:
    reports.publish_reports(ReportBuilder(source, settings), folder)
    return {name: folder.table(name).read() for name in reports.REPORT_TABLES}


STEPS_BY_WEEKDAY = {
    FRIDAY: (_models,),
    MONDAY: (_reports,),
    TUESDAY: (_reports,),
    WEDNESDAY: (_coverage_and_backtest, _reports),
}


def _run_jobs_in_parallel(
    folder: OutputFolder, **jobs: Callable[[], DataFrame]
) -> PublishedOutputs:
    return dict(zip(jobs, in_parallel(folder.spark, *jobs.values()), strict=True))


def _collect_output_stats(published: PublishedOutputs) -> dict[str, list]:
    """The rows and the adjusted amount of each output that has any rows."""
    amounts = union_by_name(
        rows.select(
            F.lit(name),
            ADJUSTED_AMOUNT_COLUMN if name in reports.REPORT_TABLES else F.lit(None),
        ).toDF("name", "sum")
        for name, rows in published.items()
    )
    totals = amounts.groupBy("name").agg(
        F.count("*"), F.sum(F.col("sum").cast("decimal(38,10)"))
    )
    return {name: figures for name, *figures in totals.collect()}
