"""Detect 53-week fiscal years and the periods they distort.

A retail calendar has 52 weeks, and every five or six years one quarter gets an *extra week*, which inflates its
year-over-year growth by a week's sales. The following quarters are *shifted*: they start a week later than in the
prior year. A year later, the same quarter *laps* the long one, so its comparison period is a week too long.

Each company's calendar is processed independently, so detection needs only a single shuffle by company.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK
from fiscalign.functions.labels import QUARTERS_PER_YEAR, as_prelim, shift_label
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.operators.years import (
    YOY_PERIOD_KEY,
    fiscal_year_window,
    lag_fiscal_year,
)

RECENT_QUARTERS = 9


def filter_covered_periods(periods: DataFrame, coverage: DataFrame) -> DataFrame:
    """Keep periods whose company has an exact match in the coverage list."""
    return periods.join(coverage.select(PARENT_COL).distinct(), PARENT_COL, "left_semi")


def mark_extra_weeks(
    periods: DataFrame,
    coverage: DataFrame,
    lookback_quarters: int = RECENT_QUARTERS,
    horizon_days: int = 360,
) -> DataFrame:
    """Return all periods of covered companies with a recent extra week, flagged by how each is affected.

    Args:
        periods: Valid calendar periods.
        coverage: The companies to include.
        lookback_quarters: A long quarter and its comparison quarter must be among this many most recent quarters.
        horizon_days: A period is shifted if it starts fewer than this many days after a long quarter ends.

    Returns:
        The periods with these flags: ``is_extra_week``; ``in_extra_week_pair``, also true for that quarter's
        prior year; ``in_shifted_pair``, true for a shifted period and its prior year; and ``in_prelim_series``,
        true for the long quarter's prelims of any year.
    """
    # Find the comparison quarter by row position rather than by label. Prelims sort last and are never compared.
    latest_first = Window.partitionBy(PARENT_COL).orderBy(
        "is_prelim", F.desc("period_end_date"), F.desc("label")
    )
    quarter_days = F.when(~F.col("is_prelim"), F.col("report_days"))
    is_recent = (
        F.row_number().over(latest_first) + QUARTERS_PER_YEAR <= lookback_quarters
    )
    is_week_longer = (
        quarter_days - F.lead(quarter_days, QUARTERS_PER_YEAR).over(latest_first)
    ).eqNullSafe(DAYS_PER_WEEK)

    # A company has fewer than ``lookback_quarters`` long quarters, so the list is small enough to add to every row.
    long_quarter = F.when(F.col("is_extra_week"), F.struct("label", "report_end_date"))
    affected = (
        filter_covered_periods(periods, coverage)
        .withColumn("is_extra_week", is_recent & is_week_longer)
        .withColumn(
            "long", F.collect_list(long_quarter).over(Window.partitionBy(PARENT_COL))
        )
        .where(F.size("long") > 0)
    )

    yoy_key = [PARENT_COL, *YOY_PERIOD_KEY]
    is_shifted = (
        F.exists(
            "long.report_end_date",
            lambda end: F.datediff("report_start_date", end).between(
                1, horizon_days - 1
            ),
        )
        & has_min_period_length()
        & lag_fiscal_year(yoy_key, "label").isNotNull()
    )
    next_year_is_shifted = F.lead("is_shifted", default=False).over(
        fiscal_year_window(yoy_key)
    )
    flags = {
        "in_extra_week_pair": F.col("is_extra_week")
        | F.array_contains("long.label", shift_label("label", 1)),
        "in_shifted_pair": F.col("is_shifted") | next_year_is_shifted,
        "in_prelim_series": F.exists(
            "long.label", lambda label: as_prelim(label.substr(1, 2)) == F.col("series")
        ),
    }
    return (
        affected.withColumn("is_shifted", is_shifted)
        .withColumns(flags)
        .drop("long", "is_shifted")
    )


def has_min_period_length() -> Column:
    """Return whether a period spans at least two weeks, the minimum needed to shift or remove a week."""
    return F.col("days") >= 2 * DAYS_PER_WEEK


def detected_quarters(marked: DataFrame) -> DataFrame:
    """Return the quarters with an extra week."""
    return marked.where("is_extra_week").select(*PERIOD_KEY)


def extra_week_pairs(marked: DataFrame) -> DataFrame:
    """Return each extra-week quarter and its prior-year label, even if that label is missing from the calendar."""
    labels = F.explode(F.array("label", shift_label("label", -1)))
    return (
        detected_quarters(marked).select(PARENT_COL, labels.alias("label")).distinct()
    )


def shifted_pairs(marked: DataFrame) -> DataFrame:
    """Return the periods that start a week late and their prior-year counterparts."""
    return marked.where("in_shifted_pair").select(*PERIOD_KEY)
