"""Forecast each tab's weekly sales from its own history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import zero_if_null, safe_divide, total
from fiscalign.functions.dates import DAYS_PER_WEEK
from fiscalign.functions.robust import array_median

WEEKS_PER_YEAR = 52
SEASONAL_LAGS = (WEEKS_PER_YEAR, 2 * WEEKS_PER_YEAR)
GROWTH_WEEKS = 13
LEVEL_WEEKS = 26


def forecast_weeks(
    sales: DataFrame, origin: date, horizon: int = 8, min_weeks: int = 40
) -> DataFrame:
    """Return ``forecast_amount`` and actual ``cs_amount`` for ``horizon`` weeks after the week ending on ``origin``.

    Only tabs with sales in at least ``min_weeks`` of the last 52 weeks are included. The forecast is the median of
    several estimates: the same and adjacent weeks one and two years earlier, each scaled by the tab's growth since
    then, and the tab's recent level. Medians make the forecast robust to past spikes and outages.
    """
    if not 0 < horizon < WEEKS_PER_YEAR:
        raise ValueError(
            f"the horizon must be between 1 and {WEEKS_PER_YEAR - 1} weeks"
        )
    start_date = origin - timedelta(weeks=max(SEASONAL_LAGS) + GROWTH_WEEKS, days=-1)
    week_offset = F.ceil(F.datediff("date", F.lit(origin)) / DAYS_PER_WEEK).cast("int")
    histories = (
        sales.dropna(subset=["tab", "cs_amount_all"])
        .where(F.col("date").between(start_date, origin + timedelta(weeks=horizon)))
        .groupBy("tab", week_offset.alias("week"))
        .agg(total("cs_amount_all").alias("amount"))
        .groupBy("tab")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("week", "amount"))).alias(
                "weekly"
            ),
            F.count_if(F.col("week").between(1 - WEEKS_PER_YEAR, 0)).alias("n_weeks"),
        )
        .where(F.col("n_weeks") >= min_weeks)
    )
    weekly = F.col("weekly")
    weeks_ahead = F.col("ahead")

    def median_growth(lag: int) -> Column:
        return array_median(
            F.transform(
                _trailing_week_offsets(GROWTH_WEEKS),
                lambda w: safe_divide(weekly[w], weekly[w - lag]),
            )
        )

    def seasonal_estimate(lag: int, offset: int) -> Column:
        """Scale a lagged week by growth. Exclude weeks up to the lagged origin, e.g. Christmas for January."""
        scaled = weekly[weeks_ahead + offset - lag].cast("double") * F.col(
            f"growth_{lag}"
        )
        return F.when(weeks_ahead + offset > 0, scaled)

    level = array_median(
        F.transform(
            _trailing_week_offsets(LEVEL_WEEKS),
            lambda w: zero_if_null(weekly[w]).cast("double"),
        )
    )
    estimates = F.array(
        "level",
        *(
            seasonal_estimate(lag, offset)
            for lag in SEASONAL_LAGS
            for offset in (-1, 0, 1)
        ),
    )
    return (
        histories.withColumns(
            {"level": level}
            | {f"growth_{lag}": median_growth(lag) for lag in SEASONAL_LAGS}
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "tab",
            F.date_add(F.lit(origin), weeks_ahead * DAYS_PER_WEEK).alias("week_end"),
            zero_if_null(weekly[weeks_ahead]).alias("cs_amount"),
            array_median(estimates).alias("forecast_amount"),
        )
    )


def _trailing_week_offsets(n_weeks: int) -> Column:
    return F.sequence(F.lit(1 - n_weeks), F.lit(0))
