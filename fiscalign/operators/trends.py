"""Intra-quarter and daily sales trends with year-over-year comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import AMOUNT_TYPE, growth, zero_if_null, total
from fiscalign.functions.dates import DAYS_PER_WEEK, DAYS_PER_52_WEEKS, inclusive_days
from fiscalign.functions.labels import parse_label
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators.medians import compute_exact_summary
from fiscalign.operators.sales import PeriodMatcher
from fiscalign.operators.years import lag_fiscal_year

TRAILING_DAYS = 4 * DAYS_PER_WEEK


def aggregate_fiscal_weeks(
    sales: DataFrame, series: DataFrame, periods: DataFrame
) -> DataFrame:
    """Sum cs sales per series, full quarter and 1-based ``week_no``, omitting weeks with no amount."""
    matched = PeriodMatcher(series, periods.where("NOT is_prelim")).match(
        sales.where("cs_amount_all IS NOT NULL")
    )
    week_no = F.ceil(inclusive_days("period_begin_date", "date") / DAYS_PER_WEEK).cast(
        "int"
    )
    return matched.groupBy(*SERIES_KEY, "label", week_no.alias("week_no")).agg(
        total("cs_amount").alias("cs_amount")
    )


def compare_weeks_to_prior_year(weekly_sales: DataFrame) -> DataFrame:
    """Add prior-year sales and growth to each fiscal week. An extra week has no prior-year value."""
    prior_amount = lag_fiscal_year(
        [*SERIES_KEY, "fiscal_quarter", "week_no"], "cs_amount"
    )["cs_amount"]
    paired = weekly_sales.withColumns(parse_label()).select(
        *weekly_sales.columns, prior_amount.alias("previous_cs_amount")
    )
    return paired.withColumn(
        "growth", growth(F.col("cs_amount"), F.col("previous_cs_amount"))
    )


def compute_early_growth_errors(
    weekly_sales: DataFrame, first_week: int = 2, last_week: int = 12
) -> DataFrame:
    """Summarize the absolute error of quarter-to-date growth against full-quarter growth, by ``weeks`` elapsed."""
    qtd_sums = (
        total(F.when(F.col("week_no") <= n, F.col("cs_amount")))
        for n in range(first_week, last_week + 1)
    )
    year_pairs = (
        weekly_sales.withColumns(parse_label())
        .repartition(*SERIES_KEY, "fiscal_quarter")
        .groupBy(*SERIES_KEY, "fiscal_quarter", "fiscal_year")
        .agg(total("cs_amount").alias("final"), F.array(*qtd_sums).alias("early_sums"))
        .withColumn(
            "prior",
            lag_fiscal_year([*SERIES_KEY, "fiscal_quarter"], "final", "early_sums"),
        )
        .select("final", "prior", F.posexplode("early_sums").alias("position", "early"))
        .withColumn("prior_early", F.col("prior.early_sums")[F.col("position")])
        .where("final > 0 AND prior.final > 0 AND early > 0 AND prior_early > 0")
    )
    abs_error = F.abs(
        growth(F.col("early"), F.col("prior_early"))
        - growth(F.col("final"), F.col("prior.final"))
    )
    errors = year_pairs.select(
        (F.col("position") + first_week).alias("weeks"), abs_error.alias("gap")
    )
    return compute_exact_summary(errors, "weeks", "gap").toDF(
        "weeks", "n_pairs", "mean_gap", "median_gap"
    )


def compute_cumulative_prelim_sales(
    sales: DataFrame, series: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute daily, cumulative and prior-year cumulative cs sales per series for every date of prelims with sales."""
    matcher = PeriodMatcher(series, periods.where("is_prelim"))
    by_sale_date = matcher.match(sales).groupBy(
        *matcher.keys, F.col("date").alias("sold_on")
    )
    period_window = Window.partitionBy(*SERIES_KEY, "label").orderBy("sold_on")
    # Fill date gaps: each sale date covers the missing dates after it, and the first also covers those before it.
    fill_start = F.when(
        F.row_number().over(period_window) == 1, F.col("period_begin_date")
    ).otherwise(F.col("sold_on"))
    fill_end = F.coalesce(
        F.date_sub(F.lead("sold_on").over(period_window), 1), F.col("period_end_date")
    )
    daily_sales = (
        by_sale_date.agg(total("cs_amount").alias("sold"))
        .repartition(*SERIES_KEY)
        .withColumns(
            {
                "sold_so_far": F.sum("sold").over(period_window),
                "dates": F.sequence(fill_start, fill_end),
            }
        )
        .withColumn("date", F.explode("dates"))
        .select(
            *SERIES_KEY,
            "label",
            inclusive_days("period_begin_date", "date").alias("day_no"),
            "date",
            zero_if_null(
                F.when(F.col("date") == F.col("sold_on"), F.col("sold"))
            ).alias("cs_amount"),
            zero_if_null(
                F.when(F.col("date") >= F.col("sold_on"), F.col("sold_so_far"))
            ).alias("cs_to_date"),
        )
    )
    prior_to_date = lag_fiscal_year(
        [*SERIES_KEY, "fiscal_quarter", "day_no"], "cs_to_date"
    )["cs_to_date"]
    return daily_sales.withColumns(parse_label()).select(
        *daily_sales.columns, prior_to_date.alias("previous_cs_to_date")
    )


def compute_trailing_sales(sales: DataFrame) -> DataFrame:
    """Compare trailing four-week cs sales with the same window 52 weeks earlier, for each tab and date present."""
    daily_sales = (
        sales.dropna(subset=["tab", "date"])
        .groupBy("tab", "date")
        .agg(total("cs_amount_all").alias("amount"))
    )
    tab_window = Window.partitionBy("tab").orderBy("day")

    def trailing_sum(lag_days: int) -> Column:
        # Subtracting running totals costs one addition per day, compared with 28 for a sliding frame.
        total_at_end, total_before_start = (
            zero_if_null(
                F.sum("amount").over(
                    tab_window.rangeBetween(Window.unboundedPreceding, -offset)
                )
            )
            for offset in (lag_days, lag_days + TRAILING_DAYS)
        )
        return (total_at_end - total_before_start).cast(AMOUNT_TYPE)

    return (
        daily_sales.withColumn("day", F.unix_date("date"))
        .select(
            "tab",
            "date",
            trailing_sum(0).alias("cs_28d"),
            trailing_sum(DAYS_PER_52_WEEKS).alias("previous_cs_28d"),
        )
        .withColumn("growth", growth(F.col("cs_28d"), F.col("previous_cs_28d")))
    )
