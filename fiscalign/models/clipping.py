"""Estimate each tab's baseline daily mean and standard deviation using sigma clipping."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_clipped_baseline(
    daily_totals: DataFrame, n_sigma: float = 3.0
) -> DataFrame:
    """Compute the mean and standard deviation of each tab's daily totals, removing outliers until none remain.

    A tab has at most one total per day, so all its iterations run in one task, independently of other tabs.
    """
    # The tolerance prevents rounding error from dropping a total that lies exactly on the threshold.
    limit = n_sigma * (1 + 1e-12)

    def sigma_clip(totals: np.ndarray) -> tuple[int, int, int, float, float | None]:
        median = np.median(totals)
        values, n_iter = np.sort(totals) - median, 0
        while (
            len(values) > 1
            and (
                is_outlier := np.abs(values - values.mean())
                > limit * values.std(ddof=1)
            ).any()
        ):
            values, n_iter = values[~is_outlier], n_iter + 1
        return (
            len(totals),
            len(values),
            n_iter,
            median + values.mean(),
            values.std(ddof=1) if len(values) > 1 else None,
        )

    @F.pandas_udf(
        "n_days bigint, n_kept bigint, rounds int, mean_amount double, sd_amount double"
    )
    def sigma_clip_udf(tab_totals: pd.Series) -> pd.DataFrame:
        non_null = tab_totals.dropna()
        return pd.DataFrame(
            map(sigma_clip, non_null), non_null.index, range(5), dtype=float
        ).reindex(tab_totals.index)

    amount = F.col("cs_amount").cast("double")
    n_days = F.col("n_days")
    tabs = daily_totals.groupBy("tab").agg(
        F.count("*").alias("n_days"),
        F.avg(amount).alias("mean_amount"),
        F.stddev(amount).alias("sd_amount"),
        F.collect_list(amount).alias("totals"),
    )
    # The maximum z-score among n totals is (n - 1) / sqrt(n), so tabs too short to have outliers skip the Python step.
    clipped = sigma_clip_udf(
        F.when((n_days - 1) / F.sqrt(n_days) > n_sigma, F.col("totals"))
    )
    unclipped = F.struct(
        n_days,
        n_days.alias("n_kept"),
        F.lit(0).alias("rounds"),
        "mean_amount",
        "sd_amount",
    )
    stats = F.when(F.col("clipped.n_days").isNotNull(), F.col("clipped")).otherwise(
        unclipped
    )
    return (
        tabs.withColumn("clipped", clipped)
        .select("tab", stats.alias("figures"))
        .select("tab", "figures.*")
    )
