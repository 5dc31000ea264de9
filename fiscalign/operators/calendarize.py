"""Allocate reported revenue to calendar quarters so that companies with different fiscal calendars can be compared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import zero_if_null
from fiscalign.functions.dates import inclusive_days
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY


def split_by_calendar_quarter(quarters: DataFrame) -> DataFrame:
    """Split full fiscal quarters at calendar quarter boundaries, dropping any that end before they start."""
    quarter_starts = F.expr(
        "sequence(trunc(report_start_date, 'quarter'), report_end_date, INTERVAL 3 MONTHS)"
    )
    segments = quarters.where("report_start_date <= report_end_date").withColumn(
        "quarter_start", F.explode(quarter_starts)
    )
    return segments.withColumns(
        {
            "period_begin_date": F.greatest("report_start_date", "quarter_start"),
            "period_end_date": F.least(
                "report_end_date", F.last_day(F.add_months("quarter_start", 2))
            ),
        }
    )


def allocate_revenue(segments: DataFrame, totals: DataFrame) -> DataFrame:
    """Prorate each fiscal quarter's ``reported_revenue`` across its segments and sum by calendar quarter.

    Segments are weighted by panel sales if all of them have positive sales, and by day count otherwise.
    """
    join_key = [*PERIOD_KEY, "period_begin_date"]
    fiscal_quarter_window = Window.partitionBy(*PERIOD_KEY)
    n_days = inclusive_days("period_begin_date", "period_end_date")
    weight = (
        F.when(F.col("by_days"), n_days).otherwise(F.col("cs_amount")).cast("double")
    )
    return (
        segments.join(totals.select(*join_key, "cs_amount"), join_key, "left")
        .withColumn(
            "by_days",
            F.min(zero_if_null(F.col("cs_amount"))).over(fiscal_quarter_window) <= 0,
        )
        .withColumn(
            "revenue",
            F.col("reported_revenue")
            * weight
            / F.sum(weight).over(fiscal_quarter_window),
        )
        .groupBy(PARENT_COL, "quarter_start")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.count("*").alias("n_parts"),
            F.count_if("by_days").alias("n_by_days"),
            F.sum(n_days).alias("n_days"),
        )
    )
