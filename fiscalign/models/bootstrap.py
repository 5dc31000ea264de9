"""Estimate confidence intervals for quarterly growth by bootstrapping daily totals."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import growth, total
from fiscalign.functions.labels import parse_label
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators.sales import PeriodMatcher
from fiscalign.operators.years import lag_fiscal_year


def bootstrap_growth_intervals(
    sales: DataFrame,
    series: DataFrame,
    periods: DataFrame,
    confidence_level: float = 0.9,
    n_resamples: int = 1000,
    min_days: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Compute cs ``growth`` for each full quarter, with a bootstrap confidence interval from its positive daily totals.

    A resample is represented by the number of times each day was sampled. These weights depend only on the number of
    days, so they are generated once per length and each quarter costs one matrix product. This also makes the result
    independent of partitioning.
    """
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]

    @F.pandas_udf("growth_low double, growth_high double")
    def compute_interval(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=256)
        def weights(year_lag: int, n_days: int) -> np.ndarray:
            samples = np.random.default_rng([seed, year_lag, n_days]).integers(
                n_days, size=(n_resamples, n_days)
            )
            flat_indices = (samples + n_days * np.arange(n_resamples)[:, None]).ravel()
            return (
                np.bincount(flat_indices, minlength=samples.size)
                .reshape(samples.shape)
                .astype(float)
            )

        for batch in batches:
            ratios = (
                weights(0, len(cur)) @ cur / (weights(1, len(prev)) @ prev)
                for cur, prev in zip(*batch, strict=True)
            )
            yield pd.DataFrame(
                [np.quantile(resampled, quantiles) - 1 for resampled in ratios]
            )

    sorted_days = F.sort_array(
        F.collect_list(F.struct("date", F.col("amount").cast("double").alias("amount")))
    )
    yoy_pairs = (
        PeriodMatcher(series, periods.where("NOT is_prelim"))
        .match(sales)
        .groupBy(*SERIES_KEY, "label", "date")
        .agg(total("cs_amount").alias("amount"))
        .where("amount > 0")
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "label")
        .agg(total("amount").alias("amount"), sorted_days["amount"].alias("totals"))
        .where(F.size("totals") >= min_days)
        .withColumns(parse_label())
        .withColumn(
            "prior",
            lag_fiscal_year([*SERIES_KEY, "fiscal_quarter"], "amount", "totals"),
        )
        .where("prior IS NOT NULL")
    )
    return yoy_pairs.withColumn(
        "interval", compute_interval("totals", "prior.totals")
    ).select(
        *SERIES_KEY,
        "label",
        growth(F.col("amount"), F.col("prior.amount")).alias("growth"),
        "interval.*",
    )
