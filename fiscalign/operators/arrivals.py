"""Sales ingestion metrics based on load time rather than event date: completeness, late arrivals and redelivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import growth, zero_if_null, safe_divide
from fiscalign.functions.dates import (
    DELIVERY_LAG_DAYS,
    DAYS_PER_WEEK,
    data_cutoff,
    first_run_with,
    week_end,
)
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators.sales import PeriodMatcher

FEED_KEY = ("tab", "date", "market_id")
MAX_CUTOFF_LAG_DAYS = DELIVERY_LAG_DAYS + DAYS_PER_WEEK - 1


def has_key() -> Column:
    """Return whether both ``tab`` and ``date`` are non-null."""
    return F.col("tab").isNotNull() & F.col("date").isNotNull()


def loaded_before(cutoff: date) -> Column:
    """Return whether a row was loaded before a ``datetime`` or the start of a date. A null ``loaded_at`` raises."""
    is_before_cutoff = F.col("loaded_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    return F.when(
        F.col("loaded_at").isNull(), F.raise_error("daily_sales needs loaded_at")
    ).otherwise(is_before_cutoff)


def with_load_date(sales: DataFrame) -> DataFrame:
    """Add ``load_date``, the calendar date on which each row was loaded."""
    return sales.withColumn("load_date", F.col("loaded_at").cast("date"))


def compute_completeness_by_run_date(sales: DataFrame) -> DataFrame:
    """For each load date, compute the share of its cutoff week's rows that had been loaded by then."""
    load_counts = (
        with_load_date(sales)
        .groupBy("load_date", week_end("date").alias("week_end"))
        .count()
    )
    # Emit each count under its data week, plus a zero-count placeholder under its load date's cutoff week.
    # A running sum per week then gives each placeholder its loaded count without a second scan of the sales.
    stacked_counts = load_counts.select(
        F.col("load_date").alias("run_date"),
        F.stack(
            F.lit(2),
            "week_end",
            "count",
            data_cutoff("load_date"),
            F.lit(0).cast("bigint"),
        ).alias("cutoff", "n"),
    )
    week_window = Window.partitionBy("cutoff")
    return (
        stacked_counts.select(
            "run_date",
            "cutoff",
            F.sum("n").over(week_window).alias("n_rows"),
            F.sum("n").over(week_window.orderBy("run_date")).alias("n_loaded"),
        )
        .where(F.col("cutoff") == data_cutoff("run_date"))
        .distinct()
        .withColumn("loaded_share", safe_divide(F.col("n_loaded"), F.col("n_rows")))
    )


def profile_daily_loads(sales: DataFrame) -> DataFrame:
    """Compute row counts and data quality metrics per load date. A row may fail several checks."""
    copies = F.col("copies")
    delay_days = F.datediff("load_date", "date")
    quality_checks = {
        "n_null_key": ~has_key(),
        "n_null_amount": F.col("cs_amount_all").isNull()
        | F.col("index_blended_amount_all").isNull(),
        "n_negative": F.col("cs_amount_all") < 0,
        "n_late": delay_days > MAX_CUTOFF_LAG_DAYS,
    }
    distinct_rows = sales.groupBy(*sales.columns).agg(F.count("*").alias("copies"))
    profile = (
        with_load_date(distinct_rows)
        .groupBy("load_date")
        .agg(
            F.sum(copies).alias("n_rows"),
            *(
                F.sum(F.when(condition, copies).otherwise(0)).alias(name)
                for name, condition in quality_checks.items()
            ),
            F.sum(copies - 1).alias("n_copies"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    # A keyed row counts as resent unless it was in its key's first delivery. Spark applies the rank limit in each
    # task before the shuffle, and with no upstream filter, this branch reuses the scan from the profile above.
    rank = F.rank().over(Window.partitionBy(*FEED_KEY).orderBy("loaded_at"))
    first_deliveries = with_load_date(
        distinct_rows.withColumn("rank", rank).where("rank = 1")
    )
    first_counts = first_deliveries.groupBy("load_date").agg(
        F.sum(F.when(has_key(), copies)).alias("n_first")
    )
    n_resent = F.col("n_rows") - F.col("n_null_key") - F.coalesce("n_first", F.lit(0))
    return profile.join(first_counts, "load_date", "left").select(
        "load_date",
        "n_rows",
        *quality_checks,
        n_resent.alias("n_resent"),
        "n_copies",
        "max_delay_days",
    )


def compute_late_revisions(
    sales: DataFrame, series: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compare each quarter's current cs sales with those at the first weekly run that covered the full quarter."""
    matched = PeriodMatcher(series, periods.where("NOT is_prelim")).match(
        with_load_date(sales), by=["load_date"]
    )
    is_late = F.col("load_date") > F.col("first_run_date")
    return (
        matched.withColumn("first_run_date", first_run_with("period_end_date"))
        .groupBy(*SERIES_KEY, "label", "first_run_date")
        .agg(
            zero_if_null(F.sum(F.when(~is_late, F.col("cs_amount")))).alias(
                "first_amount"
            ),
            zero_if_null(F.sum("cs_amount")).alias("final_amount"),
            F.sum(F.when(is_late, F.col("n_rows")).otherwise(0)).alias("n_late"),
        )
        .withColumn("revision", growth(F.col("final_amount"), F.col("first_amount")))
    )


def build_daily_sessions(sales: DataFrame) -> DataFrame:
    """Aggregate sales rows into one load session per tab and load date."""
    daily_loads = with_load_date(sales.dropna(subset="tab")).groupBy("tab", "load_date")
    return daily_loads.agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("n_rows"),
        F.max("date").alias("latest_date"),
    ).drop("load_date")


def merge_sessions(sessions: DataFrame, max_gap_days: int = DAYS_PER_WEEK) -> DataFrame:
    """Merge each tab's sessions that overlap or are at most ``max_gap_days`` 24-hour days apart."""
    tab_window = Window.partitionBy("tab").orderBy("first_loaded_at", "last_loaded_at")
    previous_max_end = F.max("last_loaded_at").over(
        tab_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = F.make_dt_interval(F.lit(max_gap_days))
    return (
        sessions.withColumn(
            "breaks_silence", F.col("first_loaded_at") > previous_max_end + max_gap
        )
        .withColumn("session", F.count_if("breaks_silence").over(tab_window))
        .groupBy("tab", "session")
        .agg(
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            F.sum("n_rows").alias("n_rows"),
            F.max("latest_date").alias("latest_date"),
        )
        .drop("session")
    )
