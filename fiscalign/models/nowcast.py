"""Predict the revenue growth that a company is about to report.

Revenue growth is autocorrelated across quarters, while the panel estimate for a single quarter is noisy. The model
therefore starts from the company's last reported growth in revenue per day, adjusts for the length of the two quarters,
and learns across companies how much weight to give the panel signal. All growth is modelled on a log scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import safe_divide
from fiscalign.functions.labels import QUARTERS_PER_YEAR, quarter_ordinal
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.functions.robust import array_median, clip_or_zero
from fiscalign.models import linear
from fiscalign.operators.backtest import REPORTED, compute_revenue_growth

# Revenue that differs from the company's median by more than a factor of e is treated as a data error.
OUTLIER_LOG_DISTANCE = 1.0
MAX_LOG_SURPRISE = 0.3
# Sales row count at which a quarter's panel estimate gets half its full weight.
HALF_WEIGHT_ROWS = 30


def build_examples(
    quarters: DataFrame, periods: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Build ``features``, ``target`` and the baseline ``anchor`` for each company quarter with non-null cs growth.

    Args:
        quarters: Output of ``compute_yoy_growth`` for company totals, with both cs and index growth.
        periods: Valid calendar periods.
        revenue: The latest revenue for each reported quarter.
    """
    join_keys = list(PERIOD_KEY)
    joined = (
        quarters.dropna(subset="cs_growth")
        .join(_build_revenue_features(periods, revenue), join_keys)
        .join(compute_revenue_growth(revenue), join_keys, "left")
    )
    panel_weight = F.col("n_rows") / (F.col("n_rows") + HALF_WEIGHT_ROWS)
    momentum = clip_or_zero(F.col("last_growth"), 2 * MAX_LOG_SURPRISE)
    expected = momentum + F.col("length_effect")
    cs, index = (
        clip_or_zero(F.log1p(growth) - expected, MAX_LOG_SURPRISE)
        for growth in ("cs_growth", "index_growth")
    )
    features = {
        "momentum": momentum,
        "acceleration": clip_or_zero(F.col("last_change"), MAX_LOG_SURPRISE),
        "cs_surprise": cs,
        "trusted_cs_surprise": cs * panel_weight,
        "trusted_index_surprise": index * panel_weight,
        "cs_surprise_without_history": F.when(
            F.col("last_growth").isNull(), cs * panel_weight
        ).otherwise(0.0),
    }
    anchor = expected + F.col("misprint_effect")
    return joined.select(
        *join_keys,
        "report_end_date",
        "cs_growth",
        REPORTED,
        anchor.alias("anchor"),
        F.struct(*(value.alias(name) for name, value in features.items())).alias(
            "features"
        ),
        F.when(
            F.col(REPORTED).isNotNull(),
            clip_or_zero(F.log1p(REPORTED) - anchor, MAX_LOG_SURPRISE),
        ).alias("target"),
    )


def score(df: DataFrame, weights: linear.Weights) -> DataFrame:
    """Compute ``predicted_growth`` for the output of ``build_examples``. Fall back to cs growth without a model."""
    predicted = F.coalesce(
        F.expm1(F.col("anchor") + linear.predict(weights)), F.col("cs_growth")
    )
    return df.select(
        *PERIOD_KEY, "cs_growth", REPORTED, predicted.alias("predicted_growth")
    )


def _build_revenue_features(periods: DataFrame, revenue: DataFrame) -> DataFrame:
    """Build features from each quarter's prior two years of revenue, using only quarters that ended before it began."""
    lookback_window = (
        Window.partitionBy(PARENT_COL)
        .orderBy("ordinal")
        .rangeBetween(-2 * QUARTERS_PER_YEAR, -1)
    )
    log_daily_revenue = F.log(
        safe_divide(F.col("reported_revenue"), F.col("report_days"))
    )
    history = F.collect_list(
        F.struct(
            "ordinal",
            "report_end_date",
            "report_days",
            log_daily_revenue.alias("level"),
        )
    )
    start_date = F.least("report_start_date", "period_begin_date")

    def lag(history_col: str, n_quarters: int) -> Column:
        return F.get(
            F.filter(
                history_col, lambda q: q["ordinal"] == F.col("ordinal") - n_quarters
            ),
            0,
        )

    def is_inlier(quarter: Column) -> Column:
        return F.abs(quarter["level"] - F.col("typical")) < OUTLIER_LOG_DISTANCE

    growth_lags = [
        lag("trusted", n)["level"] - lag("trusted", n + QUARTERS_PER_YEAR)["level"]
        for n in (1, 2, 3)
    ]
    prior = lag("known", QUARTERS_PER_YEAR)
    length_ratio = safe_divide(
        F.col("report_days"), lag("earlier", QUARTERS_PER_YEAR)["report_days"]
    )
    return (
        periods.where("NOT is_prelim")
        .join(revenue, list(PERIOD_KEY), "left")
        .withColumn("ordinal", quarter_ordinal("label"))
        .withColumn("earlier", history.over(lookback_window))
        .withColumn(
            "known", F.filter("earlier", lambda q: q["report_end_date"] < start_date)
        )
        .withColumn("typical", array_median(F.col("known.level")))
        .withColumn("trusted", F.filter("known", is_inlier))
        .select(
            *PERIOD_KEY,
            "report_end_date",
            F.coalesce(*growth_lags).alias("last_growth"),
            (growth_lags[0] - growth_lags[1]).alias("last_change"),
            clip_or_zero(F.log(length_ratio), MAX_LOG_SURPRISE).alias("length_effect"),
            # Growth will be reported against prior-year revenue even if that value is a data error.
            F.when(~is_inlier(prior), F.col("typical") - prior["level"])
            .otherwise(0.0)
            .alias("misprint_effect"),
        )
    )
