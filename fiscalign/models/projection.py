"""Project a series' full-quarter sales from the first six weeks.

The model predicts how the daily rate in the rest of the quarter differs from the early rate. A series with sales every
day tends to repeat the prior year's pattern, while a sparse one reverts to its typical level. Each signal therefore
produces two features, weighted by the series' density and sparsity, and training learns the balance between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import zero_if_null, safe_divide, total
from fiscalign.functions.dates import DAYS_PER_WEEK, inclusive_days
from fiscalign.functions.labels import QUARTERS_PER_YEAR, quarter_ordinal
from fiscalign.functions.names import SERIES_KEY
from fiscalign.functions.robust import array_median, clip_or_zero
from fiscalign.models import linear
from fiscalign.operators.sales import PeriodMatcher
from fiscalign.operators.windows import RAW_WINDOW

EARLY_DAYS = 6 * DAYS_PER_WEEK
MAX_LOG_CHANGE = 1.0
# Sales rows per quarter at which the dense and sparse features are weighted equally.
HALF_SATURATION_ROWS = 40


def examples(sales: DataFrame, series: DataFrame, periods: DataFrame) -> DataFrame:
    """Build ``features`` and ``target`` for each quarter longer than six weeks with positive early sales.

    To avoid data leakage, features use only a quarter's first six weeks and the quarters that ended before it began.
    """
    remaining_days = inclusive_days(*RAW_WINDOW) - EARLY_DAYS
    matcher = PeriodMatcher(
        series, periods.where(~F.col("is_prelim") & (remaining_days > 0))
    )
    is_early = inclusive_days("period_begin_date", "date") <= EARLY_DAYS
    quarters = (
        matcher.match(sales)
        .groupBy(*matcher.keys)
        .agg(
            total(F.when(is_early, F.col("cs_amount"))).alias("early_amount"),
            total("cs_amount").alias("cs_amount"),
            F.sum("n_rows").alias("n_rows"),
        )
        .withColumns(
            {
                "ordinal": quarter_ordinal("label"),
                "rest_days": remaining_days,
                "early": _log_daily_rate(F.col("early_amount"), F.lit(EARLY_DAYS)),
                "rest": _log_daily_rate(
                    F.col("cs_amount") - zero_if_null(F.col("early_amount")),
                    remaining_days,
                ),
                "whole": _log_daily_rate(
                    F.col("cs_amount"), remaining_days + EARLY_DAYS
                ),
            }
        )
    )

    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("ordinal")
        .rangeBetween(-QUARTERS_PER_YEAR, -1)
    )
    # A series' first quarter is usually partial, so it is a poor predictor of later quarters.
    is_first = F.col("period_end_date") == F.min("period_end_date").over(
        Window.partitionBy(*SERIES_KEY)
    )
    quarter_stats = F.struct(
        "ordinal", "period_end_date", "early", "rest", "whole", "n_rows"
    )
    history = F.collect_list(F.when(~F.col("is_first"), quarter_stats)).over(
        lookback_window
    )
    prior = F.get(
        F.filter(
            "known", lambda q: q["ordinal"] == F.col("ordinal") - QUARTERS_PER_YEAR
        ),
        0,
    )
    median_rows = F.coalesce(array_median(F.col("known.n_rows")), F.lit(0.0))
    signals = {
        "usual_level": array_median(F.col("known.whole")) - F.col("early"),
        "prior_shape": prior["rest"] - prior["early"],
        "prior_level": prior["rest"] - F.col("early"),
    }
    weights = {"dense": F.col("density"), "sparse": 1 - F.col("density")}
    features = (
        (F.col(name) * weight).alias(f"{kind}_{name}")
        for kind, weight in weights.items()
        for name in signals
    )
    log_change = F.coalesce(F.col("rest") - F.col("early"), F.lit(-MAX_LOG_CHANGE))
    return (
        quarters.withColumn("is_first", is_first)
        .withColumn("earlier", history)
        .where("early_amount > 0")
        .withColumn(
            "known",
            F.filter(
                "earlier", lambda q: q["period_end_date"] < F.col("period_begin_date")
            ),
        )
        .withColumns(
            {
                name: clip_or_zero(signal, MAX_LOG_CHANGE)
                for name, signal in signals.items()
            }
        )
        .withColumn(
            "density", 1 - HALF_SATURATION_ROWS / (median_rows + HALF_SATURATION_ROWS)
        )
        .select(
            *matcher.keys,
            "early_amount",
            "cs_amount",
            "rest_days",
            F.struct(*features).alias("features"),
            clip_or_zero(log_change, MAX_LOG_CHANGE).alias("target"),
        )
    )


def score(df: DataFrame, weights: linear.Weights) -> DataFrame:
    """Compute ``projected_amount`` for the output of ``examples``. Without a model, extrapolate the early rate."""
    rate_ratio = F.exp(F.coalesce(linear.predict(weights), F.lit(0.0)))
    projected = F.col("early_amount").cast("double") * (
        1 + rate_ratio * F.col("rest_days") / EARLY_DAYS
    )
    return df.select(
        *SERIES_KEY,
        "label",
        "early_amount",
        "cs_amount",
        projected.alias("projected_amount"),
    )


def _log_daily_rate(amount: Column, days: Column) -> Column:
    """Return the log of the amount per day, or null if that rate is not positive."""
    return F.log(safe_divide(amount, days))
