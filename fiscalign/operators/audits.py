"""Audits that identify which rows the report joins silently drop, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK
from fiscalign.functions.labels import QUARTERS_PER_YEAR
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY, SERIES_KEY
from fiscalign.operators.extra_weeks import RECENT_QUARTERS
from fiscalign.operators.joins import join_lookup
from fiscalign.operators.reports import METHODS
from fiscalign.operators.years import YOY_PERIOD_KEY, lag_fiscal_year


def build_candidate_year_pairs(
    series: DataFrame, windows: DataFrame, totals: DataFrame, denominators: DataFrame
) -> DataFrame:
    """List the calendar's year-over-year pairs per series, scenario and method, with each year's missing input.

    A year is missing ``sales`` if its raw or adjusted window has no rows. Otherwise, for the index method, it is
    missing ``denominators`` if either window has no panel days. As in the reports, ``days`` is the previous year's.
    """
    window_key = ["scenario", *PERIOD_KEY]
    series_window_key = ["scenario", *SERIES_KEY, "label"]
    flagged_windows = windows.select(
        *window_key, "days", *YOY_PERIOD_KEY, "fiscal_year"
    ).join(
        denominators.select(*window_key, F.lit(True).alias("is_counted")),
        window_key,
        "left",
    )

    def get_missing_input(year: str) -> Column:
        is_denominator_missing = F.col(f"{year}.is_counted").isNull() & (
            F.col("method_flag") == "index"
        )
        return F.when(F.col(f"{year}.is_sold").isNull(), "sales").when(
            is_denominator_missing, "denominators"
        )

    year_fields = ("label", "days", "is_sold", "is_counted")
    return (
        join_lookup(
            series.select(*SERIES_KEY).distinct(), flagged_windows, [PARENT_COL]
        )
        .join(
            totals.select(*series_window_key, F.lit(True).alias("is_sold")),
            series_window_key,
            "left",
        )
        .withColumns(
            {
                "current": F.struct(*year_fields),
                "previous": lag_fiscal_year(
                    ["scenario", *SERIES_KEY, *YOY_PERIOD_KEY], *year_fields
                ),
            }
        )
        .where("previous IS NOT NULL")
        .withColumn("method_flag", F.explode(F.lit(list(METHODS))))
        .select(
            "scenario",
            "method_flag",
            *SERIES_KEY,
            "previous.days",
            *(
                F.col(f"{year}.label").alias(f"{year}_label")
                for year in ("previous", "current")
            ),
            *(
                get_missing_input(year).alias(f"{year}_lacks")
                for year in ("previous", "current")
            ),
        )
    )


def audit_extra_week_detection(
    periods: DataFrame, detected: DataFrame, long_quarter_days: int
) -> DataFrame:
    """Return recent quarters where position-based extra-week detection needs review.

    Compared by label, a ``missed`` quarter is a week longer than in the prior year but was not detected, and an
    ``unconfirmed`` one was detected but is not a week longer. Both indicate a gap in the calendar. A ``never_laps``
    quarter is correctly detected, but its length differs from the one the lapping report expects.
    """
    latest_first = Window.partitionBy(PARENT_COL).orderBy(
        F.desc("period_end_date"), F.desc("label")
    )
    prior_days = lag_fiscal_year([PARENT_COL, "fiscal_quarter"], "report_days")[
        "report_days"
    ]
    is_detected = F.col("is_detected").isNotNull()
    is_week_longer = F.col("extra_days").eqNullSafe(DAYS_PER_WEEK)
    finding = (
        F.when(is_week_longer & ~is_detected, "missed")
        .when(is_detected & ~is_week_longer, "unconfirmed")
        .when(is_detected & (F.col("days") != long_quarter_days), "never_laps")
    )
    return (
        periods.where("NOT is_prelim")
        .withColumn("position", F.row_number().over(latest_first))
        .withColumn("extra_days", F.col("report_days") - prior_days)
        .where(F.col("position") <= RECENT_QUARTERS - QUARTERS_PER_YEAR)
        .join(detected.withColumn("is_detected", F.lit(True)), list(PERIOD_KEY), "left")
        .select(*PERIOD_KEY, "report_days", "extra_days", finding.alias("finding"))
        .dropna(subset="finding")
    )
