"""Data quality checks and load statistics to review before a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalign.operators import arrivals, quality, sketches
from fiscalign.operators.sales import aggregate_daily_totals, aggregate_period_totals
from fiscalign.operators.schedule import find_continuity_issues
from fiscalign.plans.calendars import schedule_load
from fiscalign.plans.sales import load_sales_inputs
from fiscalign.settings import Settings
from fiscalign.sources.warehouse import Source, Warehouse


def qc_schedule_continuity(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps, overlaps and incorrect day counts in the schedules before they affect a calendar roll."""
    return find_continuity_issues(schedule_load(spark, source))


def qc_tab_mapping(spark: SparkSession, source: Source) -> DataFrame:
    """Check each tab-to-company mapping, showing the sales that reports would drop, duplicate or merge."""
    warehouse = Warehouse.of(spark, source)
    sales = warehouse["daily_sales"]
    options = warehouse["report_options"]
    return quality.check_tab_mappings(sales, options, warehouse["fiscal_calendar"])


def qc_sales_gaps(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find gaps of two weeks or more in a tab's data, which cause its period totals to be understated."""
    settings = Settings.of(settings)
    return quality.find_sales_gaps(
        Warehouse.of(spark, source)["daily_sales"], settings.cutoff
    )


def qc_sales_spikes(spark: SparkSession, source: Source) -> DataFrame:
    """Find days on which a tab's sales exceed five times its recent daily baseline."""
    return quality.find_sales_spikes(
        aggregate_daily_totals(Warehouse.of(spark, source)["daily_sales"])
    )


def qc_denominator_days(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find days on which a panel provider's transaction count is missing, duplicated, empty or changes abruptly."""
    settings = Settings.of(settings)
    return quality.find_denominator_anomalies(
        Warehouse.of(spark, source)["daily_denom"], settings.panel_ids
    )


def qc_load_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each daily load: volume, nulls, negative amounts, late-arriving rows, duplicates and redelivered rows."""
    return arrivals.profile_daily_loads(Warehouse.of(spark, source)["daily_sales"])


def cutoff_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Report the data cutoff and the completeness of that week's data as of each run date."""
    return arrivals.compute_completeness_by_run_date(
        Warehouse.of(spark, source)["daily_sales"]
    )


def late_row_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much late-arriving rows revised each quarter's sales after the first weekly run to cover it fully."""
    return arrivals.compute_late_revisions(*load_sales_inputs(spark, source))


def brand_total_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each company's supplied total with the sum of its brands per fiscal period, and show the top brand."""
    return quality.compare_brands_to_total(
        aggregate_period_totals(*load_sales_inputs(spark, source))
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of each tab's row amounts, for use as load check thresholds."""
    return sketches.estimate_amount_quantiles(
        Warehouse.of(spark, source)["daily_sales"]
    )


def approx_active_series(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct counts of active tabs and market feeds per week, and of tabs in the trailing quarter."""
    return sketches.estimate_active_series(Warehouse.of(spark, source)["daily_sales"])
