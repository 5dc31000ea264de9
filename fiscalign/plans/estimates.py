"""Estimation, projection and forecasting jobs. Models are trained on historical data and scored on later periods."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import DELIVERY_LAG_DAYS, get_cutoff_date, first_friday
from fiscalign.models import (
    balancing,
    bootstrap,
    clipping,
    drift,
    forecast,
    linear,
    nowcast,
    projection,
    seasonality,
)
from fiscalign.operators.periods import get_valid_periods
from fiscalign.operators.sales import (
    filter_company_totals,
    aggregate_daily_totals,
    aggregate_period_totals,
)
from fiscalign.plans.backtests import compute_covered_company_growth, reported_quarters
from fiscalign.plans.sales import load_sales_inputs
from fiscalign.settings import Settings
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse

HELD_OUT_QUARTERS = 2


def revenue_nowcast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
    train_before: date | None = None,
) -> DataFrame:
    """Train on quarters that ended before ``train_before``, save the model and predict revenue growth for the rest.

    By default, the run's calendar quarter and the two preceding quarters are held out from training.
    """
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    quarters = compute_covered_company_growth(warehouse, settings)
    periods = get_valid_periods(warehouse["fiscal_calendar"])
    examples = materialize(
        nowcast.build_examples(quarters, periods, reported_quarters(spark, source))
    )
    is_training = F.col("report_end_date") < (
        train_before or _get_holdout_start_date(settings)
    )
    model_table = OutputFolder(spark, output).table("models/revenue_nowcast")
    linear.save(linear.fit(examples.where(is_training)), model_table)
    return nowcast.score(examples.where(~is_training), linear.load(model_table))


def quarter_end_projection(
    spark: SparkSession,
    source: Source,
    train_before: date | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Train on quarters that ended before ``train_before`` and project later quarters from their first six weeks.

    By default, the run's calendar quarter and the two preceding quarters are held out from training.
    """
    train_before = train_before or _get_holdout_start_date(Settings.of(settings))
    examples = materialize(projection.examples(*load_sales_inputs(spark, source)))
    weights = linear.fit(examples.where(F.col("period_end_date") < train_before))
    return projection.score(
        examples.where(F.col("period_begin_date") >= train_before), weights
    )


def weekly_sales_forecast(
    spark: SparkSession,
    source: Source,
    origin: date | None = None,
    horizon: int = 8,
    settings: Settings | None = None,
) -> DataFrame:
    """Forecast weekly sales after ``origin`` (a Wednesday) for each tab with regular data, alongside the actuals.

    The origin defaults to the first Wednesday of the run year.
    """
    origin = origin or get_cutoff_date(
        first_friday(
            date(Settings.of(settings).run_date.year, 1, 1 + DELIVERY_LAG_DAYS)
        )
    )
    return forecast.forecast_weeks(
        Warehouse.of(spark, source)["daily_sales"], origin, horizon
    )


def seasonality_clusters(
    spark: SparkSession,
    source: Source,
    first_year: int | None = None,
    last_year: int | None = None,
    clusters: int = 6,
    settings: Settings | None = None,
) -> DataFrame:
    """Cluster tabs by seasonal sales profile to show which are similarly affected by a calendar shift.

    Defaults to the three years before the run year.
    """
    last_year = last_year or Settings.of(settings).run_date.year - 1
    sales = Warehouse.of(spark, source)["daily_sales"]
    profiles = seasonality.build_seasonal_profiles(
        sales, first_year or last_year - 2, last_year
    )
    return seasonality.cluster_profiles(profiles, clusters)


def growth_bootstrap_interval(
    spark: SparkSession, source: Source, level: float = 0.9
) -> DataFrame:
    """Compute a bootstrap confidence interval for each company's quarterly cs growth to quantify panel noise."""
    sales, series, periods = load_sales_inputs(spark, source)
    return bootstrap.bootstrap_growth_intervals(
        sales, filter_company_totals(series), periods, level
    ).drop("merchant")


def panel_drift_index(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the monthly drift common to all tabs, adjusted for tab churn, as a check on the denominators."""
    return drift.compute_drift_index(Warehouse.of(spark, source)["daily_sales"])


def clipped_sales_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the baseline level and spread of each tab's daily sales, excluding outlier days."""
    return clipping.compute_clipped_baseline(
        aggregate_daily_totals(Warehouse.of(spark, source)["daily_sales"])
    )


def brand_quarter_balancing(spark: SparkSession, source: Source) -> DataFrame:
    """Scale brand sales to sum to the company total each quarter, preserving each brand's overall share."""
    sales, series, periods = load_sales_inputs(spark, source)
    return balancing.balance_brands(
        aggregate_period_totals(sales, series, periods.where("NOT is_prelim"))
    )


def _get_holdout_start_date(settings: Settings) -> date:
    year, quarter = divmod(
        4 * settings.run_date.year
        + (settings.run_date.month - 1) // 3
        - HELD_OUT_QUARTERS,
        4,
    )
    return date(year, 3 * quarter + 1, 1)
