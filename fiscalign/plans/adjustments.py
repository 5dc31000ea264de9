"""Intermediate report steps exposed as standalone jobs, so that a reported value can be traced to its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalign.functions.names import PERIOD_KEY, SERIES_KEY
from fiscalign.operators import extra_weeks
from fiscalign.operators.denominators import pair_denominators
from fiscalign.operators.periods import get_valid_periods
from fiscalign.operators.sales import MEASURES, stage_daily_sales
from fiscalign.operators.windows import ADJUSTED_WINDOW, RAW_WINDOW, adjust_windows
from fiscalign.plans.report_builder import ReportBuilder
from fiscalign.settings import Settings
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse


def extra_week_detect(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish covered companies' recent quarters that are exactly one week longer than in the prior year."""
    quarters = extra_weeks.detected_quarters(_load_marked_periods(spark, source))
    return OutputFolder(spark, output).publish("extra_week_detect", quarters)


def extra_week_quarters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish each quarter with an extra week together with its prior-year quarter."""
    quarters = extra_weeks.extra_week_pairs(_load_marked_periods(spark, source))
    return OutputFolder(spark, output).publish("extra_week_quarters", quarters)


def shifted_quarters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the periods whose start is delayed by an extra week, together with their prior-year counterparts."""
    quarters = extra_weeks.shifted_pairs(_load_marked_periods(spark, source))
    return OutputFolder(spark, output).publish("shifted_quarters", quarters)


def adjusted_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and adjusted dates of every period in all five scenarios."""
    return adjust_windows(_load_marked_periods(spark, source)).select(
        "scenario",
        *PERIOD_KEY,
        *RAW_WINDOW,
        "days",
        "days_left",
        *ADJUSTED_WINDOW,
        "report_end_date_adjusted",
    )


def staged_daily_sales(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the sales rows of companies with an extra week, mapped to company and brand."""
    warehouse = Warehouse.of(spark, source)
    companies = extra_weeks.detected_quarters(_load_marked_periods(spark, source))
    staged = stage_daily_sales(
        warehouse["daily_sales"], warehouse["report_options"], companies
    )
    return OutputFolder(spark, output).publish("staged_daily_sales", staged)


def window_sales(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Sum both measures per series over every raw and adjusted window. ``label_rank`` orders a series' labels."""
    warehouse = Warehouse.of(spark, source)
    totals = (
        ReportBuilder(warehouse, settings)
        .window_sales()
        .totals(warehouse["daily_sales"])
    )
    amount_cols = (
        f"{name}{suffix}" for name in MEASURES for suffix in ("", "_adjusted")
    )
    rank = F.row_number().over(
        Window.partitionBy("scenario", *SERIES_KEY).orderBy("label")
    )
    return totals.select(
        "scenario", *SERIES_KEY, "label", *amount_cols, rank.alias("label_rank")
    )


def window_denominators(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return panel transaction totals over every company's raw and adjusted windows."""
    return ReportBuilder(Warehouse.of(spark, source), settings).denominators()


def paired_denominators(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Pair each window's transactions with the prior year's to show how much of a change is due to the panel."""
    settings = Settings.of(settings)
    return pair_denominators(window_denominators(spark, source, settings))


def _load_marked_periods(spark: SparkSession, source: Source) -> DataFrame:
    warehouse = Warehouse.of(spark, source)
    return extra_weeks.mark_extra_weeks(
        get_valid_periods(warehouse["fiscal_calendar"]), warehouse["coverage"]
    )
