"""Backtest how well panel sales predict the reported revenue of covered companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalign.functions.names import PERIOD_KEY
from fiscalign.operators import backtest, calendarize, trends
from fiscalign.operators.denominators import (
    aggregate_panel_days,
    compute_period_denominators,
)
from fiscalign.operators.growth import compute_yoy_growth
from fiscalign.operators.joins import semi_join
from fiscalign.operators.sales import filter_company_totals, aggregate_period_totals
from fiscalign.plans.sales import load_sales_inputs
from fiscalign.settings import Settings
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse


def reported_quarters(spark: SparkSession, source: Source) -> DataFrame:
    """Return the quarters that companies have reported or will report next, each with its latest published revenue."""
    return backtest.get_latest_revenue(Warehouse.of(spark, source)["quarter_reported"])


def calendarized_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate reported revenue to calendar quarters, in proportion to the company's panel sales where possible."""
    sales, series, periods = load_sales_inputs(spark, source)
    reported = reported_quarters(spark, source).where("reported_revenue IS NOT NULL")
    split_periods = materialize(
        calendarize.split_by_calendar_quarter(periods.join(reported, list(PERIOD_KEY)))
    )
    return calendarize.allocate_revenue(
        split_periods,
        aggregate_period_totals(sales, filter_company_totals(series), split_periods),
    )


def compute_covered_company_growth(
    warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Compute company-total panel growth with both methods, per covered company and full quarter."""
    sales, series, periods = load_sales_inputs(warehouse.spark, warehouse)
    panel_days = aggregate_panel_days(warehouse["daily_denom"], settings.panel_ids)
    quarters = compute_period_denominators(panel_days, periods.where("NOT is_prelim"))
    covered_series = semi_join(filter_company_totals(series), warehouse["coverage"])
    return compute_yoy_growth(
        aggregate_period_totals(sales, covered_series, quarters, carry=["denominator"])
    )


def backtest_errors(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compare panel growth with subsequently reported revenue growth, per covered company, quarter and method."""
    settings = Settings.of(settings)
    reported_growth = backtest.compute_revenue_growth(reported_quarters(spark, source))
    return backtest.compute_growth_errors(
        compute_covered_company_growth(Warehouse.of(spark, source), settings),
        reported_growth,
    )


def backtest_metrics(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Compute bias, error, correlation and hit rate per covered company and method."""
    settings = Settings.of(settings)
    return backtest.compute_tracking_metrics(backtest_errors(spark, source, settings))


def revenue_growth_regression(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Fit a linear regression of reported revenue growth on panel growth, per company and method."""
    settings = Settings.of(settings)
    return backtest.fit_growth_regressions(backtest_errors(spark, source, settings))


def prelim_accuracy_by_week(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how closely companies' quarter-to-date growth matches full-quarter growth, by weeks elapsed."""
    sales, series, periods = load_sales_inputs(spark, source)
    return trends.compute_early_growth_errors(
        trends.aggregate_fiscal_weeks(sales, filter_company_totals(series), periods)
    )
