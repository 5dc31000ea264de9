"""Audit jobs that help analysts explain missing report rows and anticipate upcoming ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.labels import parse_label
from fiscalign.functions.names import PERIOD_KEY
from fiscalign.operators import audits
from fiscalign.operators.extra_weeks import detected_quarters, filter_covered_periods
from fiscalign.operators.periods import get_valid_periods, with_year_alignment
from fiscalign.operators.sales import map_tabs_to_series
from fiscalign.operators.windows import adjust_windows
from fiscalign.plans.calendars import schedule_load
from fiscalign.plans.report_builder import (
    REPORT_SCENARIOS,
    ReportBuilder,
    union_by_name,
)
from fiscalign.settings import Settings
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse


def report_omissions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """List rows omitted from each report for missing sales or panel transactions, with what is missing in each year.

    The final prelim reports are excluded; they inherit the omissions of the prelim and ratio reports.
    """
    builder = ReportBuilder(Warehouse.of(spark, source), settings)
    totals = builder.window_sales().totals(builder.warehouse["daily_sales"])
    series = map_tabs_to_series(builder.options)
    windows = adjust_windows(builder.marked)
    year_pairs = materialize(
        audits.build_candidate_year_pairs(
            series, windows, totals, builder.denominators()
        )
    )
    kinds = (kind for kind in REPORT_SCENARIOS if kind != "prelim_final")
    # These report kinds apply the same rules to both methods, so checking "cs" is enough.
    eligible = union_by_name(
        builder.finish(year_pairs, kind, "cs").select(F.lit(kind).alias("report"), "*")
        for kind in kinds
    )
    return eligible.dropna(how="all", subset=["previous_lacks", "current_lacks"]).drop(
        "days"
    )


def extra_week_audit(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Find extra weeks missed or falsely detected due to calendar gaps, and those the lapping report will skip."""
    settings = Settings.of(settings)
    builder = ReportBuilder(Warehouse.of(spark, source), settings)
    covered = filter_covered_periods(
        get_valid_periods(builder.calendar), builder.warehouse["coverage"]
    )
    return audits.audit_extra_week_detection(
        covered, detected_quarters(builder.marked), settings.long_quarter_days
    )


def upcoming_calendar_distortions(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """List covered companies' in-progress and future quarters classified as extra-week, shifted or lapping."""
    settings = Settings.of(settings)
    covered = filter_covered_periods(
        schedule_load(spark, source), Warehouse.of(spark, source)["coverage"]
    )
    return (
        with_year_alignment(covered.withColumns(parse_label()))
        .where(
            F.col("kind").isin("extra_week", "shifted", "lapping")
            & (F.col("report_end_date") > settings.cutoff)
        )
        .select(
            *PERIOD_KEY, "kind", "report_start_date", "report_end_date", "report_days"
        )
    )
