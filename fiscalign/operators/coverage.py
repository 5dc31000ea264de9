"""Track each data product's company coverage from weekly snapshots and build the earnings calendar."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.names import COMPANY_TOTAL, PARENT_COL, SERIES_KEY
from fiscalign.operators.joins import join_lookup
from fiscalign.operators.sales import normalize_options


def build_active_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per product, company and snapshot with at least one ``active`` record.

    ``previous_date`` and ``next_date`` are the product's adjacent snapshot dates, regardless of company status.
    ``last_active`` and ``next_active`` are the previous and next snapshot dates on which the company was active.
    """
    valid_rows = snapshots.dropna(subset=[PARENT_COL, "product", "snapshot_date"])
    product_window = Window.partitionBy("product").orderBy("snapshot_date")
    company_window = Window.partitionBy("product", PARENT_COL).orderBy("snapshot_date")
    lag_date = F.lag("snapshot_date")
    lead_date = F.lead("snapshot_date")
    dates = valid_rows.select("product", "snapshot_date").distinct()
    dates = dates.withColumns(
        {
            "previous_date": lag_date.over(product_window),
            "next_date": lead_date.over(product_window),
        }
    )
    active = (
        valid_rows.where("status = 'active'")
        .select("product", PARENT_COL, "snapshot_date")
        .distinct()
    )
    return join_lookup(active, dates, ["product", "snapshot_date"]).withColumns(
        {
            "last_active": lag_date.over(company_window),
            "next_active": lead_date.over(company_window),
        }
    )


def build_active_list(history: DataFrame, options: DataFrame) -> DataFrame:
    """List companies active in each product's latest snapshot, with their active streak's start and brand count."""
    is_streak_start = F.col("last_active").isNull() | (
        F.col("last_active") != F.col("previous_date")
    )
    active_companies = (
        history.groupBy("product", PARENT_COL)
        .agg(
            F.max(F.when(F.col("next_date").isNull(), F.col("snapshot_date"))).alias(
                "snapshot_date"
            ),
            F.max(F.when(is_streak_start, F.col("snapshot_date"))).alias(
                "active_since"
            ),
        )
        .where("snapshot_date IS NOT NULL")
    )
    brands = (
        normalize_options(options)
        .where(F.col("merchant") != COMPANY_TOTAL)
        .select(*SERIES_KEY)
        .distinct()
    )
    return active_companies.join(
        brands.groupBy(PARENT_COL).count(), PARENT_COL, "left"
    ).select(*active_companies.columns, F.coalesce("count", F.lit(0)).alias("n_brands"))


def compute_weekly_changes(history: DataFrame) -> DataFrame:
    """Return companies ``added``, ``returned`` or ``dropped`` between consecutive snapshots of a product."""
    activation = F.struct(
        "snapshot_date",
        "previous_date",
        F.when(F.col("last_active").isNull(), "added")
        .otherwise("returned")
        .alias("change"),
    )
    deactivation = F.struct(
        F.col("next_date").alias("snapshot_date"),
        F.col("snapshot_date").alias("previous_date"),
        F.lit("dropped").alias("change"),
    )
    changes = F.array(
        F.when(~F.col("last_active").eqNullSafe(F.col("previous_date")), activation),
        F.when(~F.col("next_active").eqNullSafe(F.col("next_date")), deactivation),
    )
    return history.select(
        "product", PARENT_COL, F.inline(F.array_compact(changes))
    ).select("product", "snapshot_date", PARENT_COL, "previous_date", "change")


def get_current_companies(snapshots: DataFrame) -> DataFrame:
    """Return the companies that are active in each product's latest snapshot."""
    return (
        build_active_history(snapshots)
        .where("next_date IS NULL")
        .select("product", PARENT_COL)
    )


def merge_product_coverage(
    snapshots: DataFrame, products: Sequence[str], coverage: DataFrame
) -> DataFrame:
    """Return companies currently active in any of ``products``, with ``in_<product>`` and ``is_backtested`` flags."""
    active_companies = get_current_companies(
        snapshots.where(F.col("product").isin(list(products)))
    )
    flags = active_companies.groupBy(PARENT_COL).agg(
        *(F.bool_or(F.col("product") == name).alias(f"in_{name}") for name in products)
    )
    backtested = (
        coverage.select(PARENT_COL).distinct().withColumn("is_backtested", F.lit(True))
    )
    return flags.join(backtested, PARENT_COL, "left").fillna({"is_backtested": False})


def build_earnings_calendar(
    coverage: DataFrame, schedule: DataFrame, reported: DataFrame, cutoff: date
) -> DataFrame:
    """Return each covered company's last completed quarter, whether revenue was reported, and the next quarter end."""
    days_left = F.datediff("report_end_date", F.lit(cutoff))
    candidate = F.struct(F.abs(days_left).alias("distance"), "label", "report_end_date")
    nearest_quarters = schedule.groupBy(PARENT_COL).agg(
        F.min(F.when(days_left <= 0, candidate)).alias("last"),
        F.min(F.when(days_left > 0, candidate)).alias("next"),
    )
    published = reported.select(
        PARENT_COL, F.col("label").alias("last_label"), "reported_revenue"
    )
    return (
        coverage.select(PARENT_COL)
        .dropna()
        .distinct()
        .join(
            nearest_quarters.withColumn("last_label", F.col("last.label")),
            PARENT_COL,
            "left",
        )
        .join(published, [PARENT_COL, "last_label"], "left")
        .select(
            PARENT_COL,
            "last_label",
            F.col("last.report_end_date").alias("last_end_date"),
            F.col("reported_revenue").isNotNull().alias("last_reported"),
            F.col("next.label").alias("next_label"),
            F.col("next.report_end_date").alias("next_end_date"),
            F.col("next.distance").alias("days_left"),
        )
    )
