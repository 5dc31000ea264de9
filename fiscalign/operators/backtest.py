"""Backtest panel growth against the revenue that companies later reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import growth
from fiscalign.functions.labels import normalize_quarter, parse_label
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.operators.reports import METHODS
from fiscalign.operators.years import lag_fiscal_year

PANEL = "panel_growth"
REPORTED = "reported_growth"


def get_listed_quarters(quarter_reported: DataFrame) -> DataFrame:
    """Return rows with a company and a parseable quarter, adding the normalized quarter as ``label``."""
    return quarter_reported.withColumn(
        "label", normalize_quarter(F.col("quarter"))
    ).dropna(subset=list(PERIOD_KEY))


def get_latest_revenue(quarter_reported: DataFrame) -> DataFrame:
    """Return the latest published revenue for each listed quarter. ``n_figures > 1`` indicates a restatement."""
    distinct_revenues = (
        get_listed_quarters(quarter_reported)
        .groupBy(*PERIOD_KEY, "reported_revenue")
        .agg(F.max("reported_on").alias("reported_on"))
    )
    precedence = F.struct(
        F.col("reported_revenue").isNotNull(), "reported_on", "reported_revenue"
    )
    return (
        distinct_revenues.groupBy(*PERIOD_KEY)
        .agg(
            F.max(precedence).alias("latest"),
            F.count("reported_revenue").alias("n_figures"),
        )
        .select(
            *PERIOD_KEY, "latest.reported_on", "latest.reported_revenue", "n_figures"
        )
    )


def compute_revenue_growth(revenue: DataFrame) -> DataFrame:
    """Compute ``reported_growth`` for quarters with positive revenue in both the current and prior year."""
    prior_revenue = lag_fiscal_year([PARENT_COL, "fiscal_quarter"], "reported_revenue")[
        "reported_revenue"
    ]
    return (
        revenue.where("reported_revenue > 0")
        .withColumns(parse_label())
        .select(
            *PERIOD_KEY,
            growth(F.col("reported_revenue"), prior_revenue).alias(REPORTED),
        )
        .dropna()
    )


def compute_growth_errors(quarters: DataFrame, reported: DataFrame) -> DataFrame:
    """Compute panel growth minus reported growth per quarter and method. Both include any extra week."""
    growth_columns = [F.col(f"{method}_growth").alias(method) for method in METHODS]
    return (
        quarters.join(reported, list(PERIOD_KEY))
        .unpivot([*PERIOD_KEY, REPORTED], growth_columns, "method_flag", PANEL)
        .dropna(subset=PANEL)
        .select(
            *PERIOD_KEY,
            "method_flag",
            PANEL,
            REPORTED,
            (F.col(PANEL) - F.col(REPORTED)).alias("error"),
        )
    )


def compute_tracking_metrics(errors: DataFrame) -> DataFrame:
    """Compute accuracy metrics per company and method across all quarters."""
    error = F.col("error")
    return errors.groupBy(PARENT_COL, "method_flag").agg(
        F.count("*").alias("n_quarters"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.sqrt(F.avg(error * error)).alias("rms_error"),
        F.when(F.count("*") >= 3, _correlation()).alias("correlation"),
        F.avg(((F.col(PANEL) > 0) == (F.col(REPORTED) > 0)).cast("int")).alias(
            "hit_rate"
        ),
    )


def fit_growth_regressions(errors: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Fit a least-squares regression of reported growth on panel growth per company and method."""
    return (
        errors.groupBy(PARENT_COL, "method_flag")
        .agg(
            F.count("*").alias("n_quarters"),
            F.when(_is_non_constant(PANEL), F.regr_slope(REPORTED, PANEL)).alias(
                "slope"
            ),
            F.regr_intercept(REPORTED, PANEL).alias("intercept"),
            F.pow(_correlation(), 2).alias("r_squared"),
        )
        .where((F.col("n_quarters") >= min_quarters) & F.col("slope").isNotNull())
    )


def _is_non_constant(column: str) -> Column:
    """Check that min < max, since floating-point error can give a constant column a nonzero variance."""
    return F.min(column) < F.max(column)


def _correlation() -> Column:
    """Return the Pearson correlation, or null for a constant series, where the built-in ``corr`` raises."""
    stddev_product = F.stddev_pop(PANEL) * F.stddev_pop(REPORTED)
    return F.when(
        _is_non_constant(PANEL) & _is_non_constant(REPORTED),
        F.try_divide(F.covar_pop(PANEL, REPORTED), stddev_product),
    )
