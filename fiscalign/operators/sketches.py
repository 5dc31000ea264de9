"""Approximate load statistics. Sketches are fixed-size and mergeable, so memory per tab or week is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK, week_end

PERCENTILES = (50, 90, 99)
QUARTER_WEEKS = 13


def estimate_amount_quantiles(sales: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the ``PERCENTILES`` of row amounts per tab, each within ``rank_error`` of the true rank."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        F.col("cs_amount_all").cast("double"), probabilities, round(1 / rank_error)
    )
    return (
        sales.dropna(subset=["tab", "cs_amount_all"])
        .groupBy("tab")
        .agg(
            F.count("*").alias("n_values"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(PERCENTILES)),
        )
    )


def estimate_active_series(sales: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct tabs and market feeds per data week, and distinct tabs over the trailing 13 weeks.

    The standard error is 1.04 / sqrt(2 ** ``precision``), 0.8 percent by default. The trailing count comes from the
    union of weekly HyperLogLog sketches, so sales are scanned only once.
    """
    weekly_sketches = (
        sales.dropna(subset=["tab", "date"])
        .groupBy(week_end("date").alias("own_week"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("tab"), precision).alias("tabs"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg(F.xxhash64("tab", "market_id"), precision)
            ).alias("n_feeds"),
        )
        .withColumn("n_tabs", F.hll_sketch_estimate("tabs"))
    )
    current_week_aggs = (
        F.max(F.when(F.col("age") == 0, F.col(name))).alias(name)
        for name in ("n_rows", "n_tabs", "n_feeds")
    )
    return (
        weekly_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(QUARTER_WEEKS - 1)))
        )
        .groupBy(F.date_add("own_week", F.col("age") * DAYS_PER_WEEK).alias("week_end"))
        .agg(
            *current_week_aggs,
            F.hll_sketch_estimate(F.hll_union_agg("tabs")).alias("n_tabs_13_weeks"),
        )
        .dropna(subset="n_rows")
    )
