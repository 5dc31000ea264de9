"""The warehouse calendar table: the completed quarters and prelims over which all sales are aggregated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK, DAYS_PER_52_WEEKS
from fiscalign.functions.labels import PERIOD_LABEL_PATTERN, parse_label
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.operators.keys import deduplicate_consistent_rows, get_rejected_rows
from fiscalign.operators.years import YOY_PERIOD_KEY, lag_fiscal_year

PERIOD_VALUE_COLUMNS = (
    "period_begin_date",
    "period_end_date",
    "series",
    "days",
    "report_start_date",
    "report_end_date",
    "report_days",
)


def get_valid_periods(calendar: DataFrame) -> DataFrame:
    """Return one row per company and well-formed label, with ``is_prelim``, ``fiscal_quarter`` and ``fiscal_year``.

    Gaps, overlaps and day counts are left unchanged.
    """
    return deduplicate_consistent_rows(
        _select_well_formed_rows(calendar), PERIOD_KEY
    ).withColumns(parse_label())


def get_rejected_calendar_rows(calendar: DataFrame) -> DataFrame:
    """Return the rows excluded by ``get_valid_periods``, with a ``reason`` of ``malformed`` or ``conflict``."""
    checked_rows = calendar.withColumn(
        "reason", F.when(~_is_well_formed(), "malformed")
    )
    return get_rejected_rows(
        checked_rows, _select_well_formed_rows(calendar), PERIOD_KEY
    )


def to_calendar_schema(rolled_schedule: DataFrame) -> DataFrame:
    """Rename a rolled schedule's columns to match the calendar table."""
    return rolled_schedule.withColumnsRenamed(
        {"begin_date": "period_begin_date", "end_date": "period_end_date"}
    )


def diff_calendars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the stored and incoming calendars, returning each period with its merge ``action`` and latest values."""
    old, new = (
        calendar.select(*PERIOD_KEY, F.struct(*PERIOD_VALUE_COLUMNS).alias(name))
        for name, calendar in (("old", stored), ("new", incoming))
    )
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old") == F.col("new"), "keep")
        .otherwise("update")
    )
    merged = old.join(new, list(PERIOD_KEY), "full").withColumn(
        "latest", F.coalesce("new", "old")
    )
    return merged.select(*PERIOD_KEY, "latest.*", action.alias("action"))


def with_year_alignment(periods: DataFrame) -> DataFrame:
    """Add each period's year-over-year change in length and start date, and classify it in a ``kind`` column."""
    kind = (
        F.when(F.col("prior").isNull(), "unpaired")
        .when(F.col("extra_days") == DAYS_PER_WEEK, "extra_week")
        .when(F.col("extra_days") == -DAYS_PER_WEEK, "lapping")
        .when(F.col("start_shift_days") == DAYS_PER_WEEK, "shifted")
        .otherwise("regular")
    )
    return (
        periods.withColumn(
            "prior",
            lag_fiscal_year(
                [PARENT_COL, *YOY_PERIOD_KEY], "report_days", "report_start_date"
            ),
        )
        .withColumn("extra_days", F.col("report_days") - F.col("prior.report_days"))
        .withColumn(
            "start_shift_days",
            F.datediff("report_start_date", "prior.report_start_date")
            - DAYS_PER_52_WEEKS,
        )
        .withColumn("kind", kind)
        .drop("prior")
    )


def _select_well_formed_rows(calendar: DataFrame) -> DataFrame:
    return calendar.where(_is_well_formed()).select(*PERIOD_KEY, *PERIOD_VALUE_COLUMNS)


def _is_well_formed() -> Column:
    has_required_values = F.expr(
        " AND ".join(
            f"{name} IS NOT NULL" for name in (*PERIOD_KEY, *PERIOD_VALUE_COLUMNS)
        )
    )
    return has_required_values & F.col("label").rlike(PERIOD_LABEL_PATTERN)
