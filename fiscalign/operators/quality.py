"""Data quality checks for input problems that would otherwise silently change a report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import AMOUNT_TYPE, safe_divide, total
from fiscalign.functions.dates import DAYS_PER_WEEK, day_bucket, inclusive_days
from fiscalign.functions.names import COMPANY_TOTAL, PARENT_COL, PERIOD_KEY, SERIES_KEY
from fiscalign.operators.denominators import filter_panel_rows
from fiscalign.operators.joins import prepare_for_skew_join
from fiscalign.operators.sales import normalize_options


def check_tab_mappings(
    sales: DataFrame, options: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each tab's volume and the first reason, if any, why reports would drop, duplicate or merge its sales."""
    sales_by_tab = sales.dropna(subset="tab").groupBy("tab")
    sales_by_tab = sales_by_tab.agg(
        F.count("*").alias("n_sales_rows"), total("cs_amount_all").alias("cs_amount")
    )

    tab_options = normalize_options(options).dropna(subset="tab")
    shared_flags = tab_options.groupBy(*SERIES_KEY).agg(
        (F.min("tab") < F.max("tab")).alias("is_shared")
    )
    calendar_companies = (
        calendar.select(PARENT_COL).distinct().withColumn("has_calendar", F.lit(True))
    )
    mappings = (
        tab_options.groupBy("tab")
        .agg(
            F.count("*").alias("n_option_rows"),
            *(F.min(name).alias(name) for name in SERIES_KEY),
        )
        .join(prepare_for_skew_join(shared_flags), list(SERIES_KEY), "left")
        .join(prepare_for_skew_join(calendar_companies), PARENT_COL, "left")
    )
    status = (
        F.when(F.col("n_option_rows") == 0, "unmapped")
        .when(F.col("n_sales_rows") == 0, "no_sales")
        .when(F.col("n_option_rows") > 1, "multiplied")
        .when(F.col(PARENT_COL).isNull() | F.col("merchant").isNull(), "unnamed")
        .when(F.col("is_shared"), "shared")
        .when(F.col("has_calendar").isNull(), "no_calendar")
        .otherwise("ok")
    )
    count_cols = ["n_sales_rows", "n_option_rows"]
    tabs = sales_by_tab.join(mappings, "tab", "full").fillna(0, count_cols)
    return tabs.select("tab", *count_cols, "cs_amount", status.alias("status"))


def find_sales_gaps(
    sales: DataFrame, cutoff: date, min_days: int = 2 * DAYS_PER_WEEK
) -> DataFrame:
    """Find gaps of at least ``min_days`` with no sales rows between each tab's first date and the cutoff."""
    last_day = F.lit(cutoff)
    # Such a gap cannot lie inside a block of ``min_days``, so only each block's first and last date are shuffled.
    blocks = (
        sales.where(F.col("tab").isNotNull() & (F.col("date") <= last_day))
        .groupBy("tab", day_bucket("date", min_days))
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )
    next_sale_date = F.lead("first_date").over(
        Window.partitionBy("tab").orderBy("first_date")
    )
    return (
        blocks.select(
            "tab",
            F.date_add("last_date", 1).alias("gap_start"),
            F.coalesce(F.date_sub(next_sale_date, 1), last_day).alias("gap_end"),
        )
        .withColumns(
            {
                "n_days": inclusive_days("gap_start", "gap_end"),
                "is_open": F.col("gap_end") == last_day,
            }
        )
        .where(F.col("n_days") >= min_days)
    )


def find_sales_spikes(
    daily_totals: DataFrame, lookback: int = 4 * DAYS_PER_WEEK, factor: int = 5
) -> DataFrame:
    """Find daily totals above ``factor`` times the lower median of the tab's previous ``lookback`` totals."""

    def trailing_median(amounts_col: str) -> Column:
        preceding = F.slice(amounts_col, F.col("position") - lookback + 1, lookback)
        return F.when(
            F.col("position") >= lookback, F.sort_array(preceding)[(lookback - 1) // 2]
        )

    # A tab has at most one total per day. Non-nullable doubles sort much faster than decimals, so prefilter on
    # doubles with a rounding tolerance and run the exact decimal check only on the remaining candidates.
    approx_amounts = F.transform(
        "days", lambda day: F.coalesce(day["cs_amount"].cast("double"), F.lit(0.0))
    )
    time_series = daily_totals.groupBy("tab").agg(
        F.sort_array(F.collect_list(F.struct("date", "cs_amount"))).alias("days")
    )
    candidates = (
        time_series.withColumn("rough", F.explode(F.array(approx_amounts)))
        .select("*", F.posexplode("rough").alias("position", "rough_amount"))
        .where(F.col("rough_amount") > trailing_median("rough") * (factor * 0.999))
    )
    return (
        candidates.withColumn("day", F.col("days")[F.col("position")])
        .select(
            "tab",
            "day.*",
            F.explode(F.array(trailing_median("days.cs_amount"))).alias("baseline"),
        )
        .where(
            (F.col("baseline") > 0) & (F.col("cs_amount") > F.col("baseline") * factor)
        )
        .withColumn("ratio", safe_divide(F.col("cs_amount"), F.col("baseline")))
    )


def find_denominator_anomalies(
    daily_denom: DataFrame, panel_ids: Sequence[int], jump_percent: int = 15
) -> DataFrame:
    """Find days when a provider's count is missing, duplicated, null or non-positive, or changes sharply week over week."""
    key_cols = ["cobrand_id", "optimized_date"]
    panel_rows = filter_panel_rows(daily_denom, panel_ids)
    expected = (
        panel_rows.agg(
            F.sequence(F.min("optimized_date"), F.max("optimized_date")).alias("dates")
        )
        .select(F.explode("dates").alias("optimized_date"))
        .withColumn(
            "cobrand_id", F.explode(F.lit(sorted(set(panel_ids))).cast("array<bigint>"))
        )
    )
    actual = panel_rows.groupBy(*key_cols).agg(
        F.count("*").alias("n_rows"), total("transactions").alias("transactions")
    )
    count = F.col("transactions")
    prior_week_count = F.lag(count, DAYS_PER_WEEK).over(
        Window.partitionBy("cobrand_id").orderBy("optimized_date")
    )
    finding = (
        F.when(F.col("n_rows") == 0, "missing")
        .when(F.col("n_rows") > 1, "repeated")
        .when(count.isNull() | (count <= 0), "empty")
        .when(
            (prior_week_count > 0)
            & (F.abs(count - prior_week_count) * 100 > prior_week_count * jump_percent),
            "jump",
        )
    )
    daily_counts = expected.join(actual, key_cols, "left").fillna({"n_rows": 0})
    return daily_counts.withColumn("finding", finding).dropna(subset="finding")


def compare_brands_to_total(totals: DataFrame) -> DataFrame:
    """Compare summed brand sales with the supplied total for each company and period, and identify the top brand."""
    amount = F.col("cs_amount")
    is_brand = F.col("merchant") != COMPANY_TOTAL
    company_totals = (
        totals.dropna(subset="cs_amount")
        .groupBy(*PERIOD_KEY)
        .agg(
            F.count_if(is_brand).alias("n_brands"),
            total(F.when(is_brand, amount)).alias("brand_amount"),
            F.max(F.when(~is_brand, amount)).alias("total_amount"),
            F.min(F.when(is_brand, F.struct(-amount, "merchant"))).alias("leader"),
        )
    )
    return company_totals.where("n_brands > 0").select(
        *PERIOD_KEY,
        "n_brands",
        "brand_amount",
        "total_amount",
        (F.col("total_amount") - F.col("brand_amount"))
        .cast(AMOUNT_TYPE)
        .alias("remainder"),
        safe_divide(F.col("brand_amount"), F.col("total_amount")).alias("brand_share"),
        F.col("leader.merchant").alias("top_brand"),
    )
