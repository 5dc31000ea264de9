"""Sales totals and growth for every company, whether or not it had an extra week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import get_cutoff_date, first_friday, weekly_dates
from fiscalign.functions.names import PERIOD_KEY, SERIES_KEY
from fiscalign.operators import growth, history, normalization, roll, trends
from fiscalign.operators.arrivals import loaded_before
from fiscalign.operators.denominators import (
    aggregate_panel_days,
    compute_period_denominators,
)
from fiscalign.operators.periods import get_valid_periods
from fiscalign.operators.sales import (
    MEASURES,
    filter_company_totals,
    aggregate_period_totals,
    aggregate_period_totals_with_dates,
    map_tabs_to_series,
)
from fiscalign.operators.windows import WindowSales
from fiscalign.plans.calendars import schedule_load
from fiscalign.plans.report_builder import (
    ReportBuilder,
    get_report_scenarios,
    union_by_name,
)
from fiscalign.settings import Settings
from fiscalign.sources.delimited import write_delimited
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse

CORRECTED_REPORTS = ("extra_week", "calendar_shift")
HISTORY_YEARS = 3


def load_sales_inputs(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the inputs for fiscal period aggregation: daily sales, the tab-to-series mapping and valid periods."""
    warehouse = Warehouse.of(spark, source)
    series = map_tabs_to_series(warehouse["report_options"])
    periods = get_valid_periods(warehouse["fiscal_calendar"])
    return warehouse["daily_sales"], series, periods


def fiscal_period_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate both measures for every brand and company total by the company's fiscal periods."""
    totals = aggregate_period_totals_with_dates(*load_sales_inputs(spark, source))
    return totals.select(*SERIES_KEY, "label", "days", "n_rows", "n_dates", *MEASURES)


def fiscal_year_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales by fiscal year and compare them as reported and on a 52-week basis."""
    sales, series, periods = load_sales_inputs(spark, source)
    return growth.aggregate_fiscal_years(
        aggregate_period_totals(sales, series, periods.where("NOT is_prelim"))
    )


def period_growth(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compute year-over-year growth per series and period for cs sales and for index sales normalized by panel size."""
    settings = Settings.of(settings)
    sales, series, periods = load_sales_inputs(spark, source)
    panel_days = aggregate_panel_days(
        Warehouse.of(spark, source)["daily_denom"], settings.panel_ids
    )
    totals = aggregate_period_totals(
        sales,
        series,
        compute_period_denominators(panel_days, periods),
        carry=["denominator"],
    )
    return growth.compute_yoy_growth(totals).select(
        *SERIES_KEY, "label", "previous_label", "cs_growth", "index_growth"
    )


def point_in_time_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
) -> DataFrame:
    """Recompute quarter-to-date sales and growth from rows loaded by each past Friday, avoiding look-ahead bias.

    By default, this covers the Fridays of the run's year to date and the three preceding years. The history is
    partitioned by run date, and only the requested partitions are overwritten and returned.
    """
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    first_run = first_friday(
        first_run_date or date(settings.run_date.year - HISTORY_YEARS, 1, 1)
    )
    run_dates = weekly_dates(first_run, last_run_date or settings.run_date)
    snapshots = history.replay_runs(
        warehouse["daily_sales"].where(loaded_before(run_dates[-1] + timedelta(1))),
        map_tabs_to_series(warehouse["report_options"]),
        roll.select_prelim_pairs(
            schedule_load(spark, source),
            get_cutoff_date(first_run),
            get_cutoff_date(run_dates[-1]),
            settings.keep,
        ),
        aggregate_panel_days(warehouse["daily_denom"], settings.panel_ids),
    )
    table = OutputFolder(spark, output).table(
        "point_in_time_history", partition_by="run_date"
    )
    table.replace_partitions(snapshots, [(run_date,) for run_date in run_dates])
    return table.read().where(F.col("run_date").between(first_run, run_dates[-1]))


def growth_top_movers(
    spark: SparkSession, source: Source, count: int = 20
) -> DataFrame:
    """Return the companies whose growth accelerated or decelerated most in their latest completed quarter."""
    sales, series, periods = load_sales_inputs(spark, source)
    totals = aggregate_period_totals(
        sales, filter_company_totals(series), periods.where("NOT is_prelim")
    )
    return growth.find_top_movers(growth.compute_yoy_growth(totals), count)


def adjusted_growth(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compute growth rates from the extra-week and calendar-shift reports, before and after calendar correction."""
    return _union_corrected_growth(
        ReportBuilder(Warehouse.of(spark, source), settings).build(CORRECTED_REPORTS)
    )


def prelim_growth_projection(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Use quarter-to-date sales to project the growth a company will report against an extra-week quarter."""
    report_dfs = ReportBuilder(Warehouse.of(spark, source), settings).build(
        ["prelim_final"]
    )
    return union_by_name(
        growth.compute_projected_growth(df, method)
        for (method, _), df in report_dfs.items()
    )


def growth_crosstab(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Export quarterly cs growth per series and fiscal year as delimited text, calendar-corrected where needed."""
    builder = ReportBuilder(Warehouse.of(spark, source), settings)
    sales, series, periods = load_sales_inputs(spark, source)
    unmarked_periods = periods.where("NOT is_prelim").join(
        builder.marked, list(PERIOD_KEY), "left_anti"
    )
    window_sales = WindowSales(
        series,
        union_by_name([builder.marked, unmarked_periods]),
        get_report_scenarios(CORRECTED_REPORTS),
        all_periods=True,
    )
    segments = materialize(
        window_sales.segments(sales.select("tab", "date", "cs_amount_all"))
    )
    report_dfs = builder.build(
        CORRECTED_REPORTS, ["cs"], totals=window_sales.combine(segments)
    )
    quarterly_growth = growth.compute_yoy_growth(
        window_sales.unadjusted(segments).where("NOT is_prelim")
    )
    crosstab = materialize(
        growth.pivot_growth_by_quarter(
            quarterly_growth, _union_corrected_growth(report_dfs)
        )
    )
    write_delimited(
        crosstab.orderBy(*SERIES_KEY, "fiscal_year"),
        OutputFolder(spark, output).path / "growth_crosstab.csv",
    )
    return crosstab


def fiscal_week_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekly sales in each fiscal quarter with the same fiscal week of the prior year."""
    return trends.compare_weeks_to_prior_year(
        trends.aggregate_fiscal_weeks(*load_sales_inputs(spark, source))
    )


def quarter_to_date_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compare cumulative daily sales in each quarter-to-date period with the prior year's."""
    return trends.compute_cumulative_prelim_sales(*load_sales_inputs(spark, source))


def trailing_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each tab's trailing four weeks with the same weekdays 52 weeks earlier, ignoring fiscal calendars."""
    return trends.compute_trailing_sales(Warehouse.of(spark, source)["daily_sales"])


def panel_base_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish one row per series and day with both measures and the panel size, partitioned by year.

    This is the base table for normalization and modelling: tabs, markets and name variants are already resolved.
    """
    settings = Settings.of(settings)
    series_days = _load_series_days(Warehouse.of(spark, source), settings).withColumn(
        "year", F.year("date")
    )
    return OutputFolder(spark, output).publish(
        "panel_base_table", series_days, partition_by="year"
    )


def normalized_daily_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish each series' daily index sales per million panel transactions."""
    settings = Settings.of(settings)
    normalized = normalization.normalize_per_million_transactions(
        _load_series_days(Warehouse.of(spark, source), settings)
    )
    return OutputFolder(spark, output).publish("normalized_daily_sales", normalized)


def _load_series_days(warehouse: Warehouse, settings: Settings) -> DataFrame:
    panel_days = aggregate_panel_days(warehouse["daily_denom"], settings.panel_ids)
    return normalization.aggregate_series_days(
        warehouse["daily_sales"],
        map_tabs_to_series(warehouse["report_options"]),
        panel_days,
    )


def _union_corrected_growth(report_dfs: dict[tuple[str, str], DataFrame]) -> DataFrame:
    return union_by_name(
        growth.compute_corrected_growth(df, kind, method)
        for (method, kind), df in report_dfs.items()
    )
