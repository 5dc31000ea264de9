"""Apply provider upserts and deletes to previously delivered sales.

The latest record per key is selected with ``max`` over a struct that lists the tie-breakers in order. Unlike a ranking
window, this allows partial aggregation before the shuffle and does not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.operators.arrivals import FEED_KEY, has_key
from fiscalign.operators.sales import MEASURES

AMOUNT_COLUMNS = tuple(MEASURES.values())


def get_rejected_changes(changes: DataFrame) -> DataFrame:
    """Return the changes that cannot be applied, with the rejection ``reason``."""
    return changes.withColumn("reason", _rejection_reason()).dropna(subset="reason")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the most recently issued valid change for each tab, date and market. Deletes have null amounts.

    The result has the same columns as the input, so it can be unioned with later changes and deduplicated again.
    """
    candidate = F.struct("issued_at", "change_id", "op", *AMOUNT_COLUMNS)
    latest_changes = (
        changes.where(_rejection_reason().isNull())
        .groupBy(*FEED_KEY)
        .agg(F.max(candidate).alias("winner"))
    )
    amounts = (
        F.when(F.col("winner.op") == "upsert", F.col(f"winner.{name}")).alias(name)
        for name in AMOUNT_COLUMNS
    )
    return latest_changes.select(
        *FEED_KEY, "winner.change_id", "winner.op", *amounts, "winner.issued_at"
    )


def get_latest_sales(sales: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each tab, date and market, with a null ``change_id``."""
    sales_by_key = sales.where(has_key()).groupBy(*FEED_KEY)
    latest = sales_by_key.agg(
        F.max(F.struct("loaded_at", *AMOUNT_COLUMNS)).alias("latest")
    ).select(*FEED_KEY, "latest.*")
    return latest.select(
        *FEED_KEY, *AMOUNT_COLUMNS, F.lit(None).cast("bigint").alias("change_id")
    )


def apply_changes(current_sales: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Merge the latest upserts and deletes into the output of ``get_latest_sales``. The merge is idempotent."""
    value_columns = (*AMOUNT_COLUMNS, "change_id")
    changes = latest_changes.select(
        *FEED_KEY, "op", F.struct(*value_columns).alias("changed")
    )
    return (
        current_sales.join(changes, list(FEED_KEY), "full")
        .where("op IS DISTINCT FROM 'delete'")
        .select(*FEED_KEY, F.coalesce("changed", F.struct(*value_columns)).alias("row"))
        .select(*FEED_KEY, "row.*")
    )


def _rejection_reason() -> Column:
    return F.when(~has_key(), "null_key").when(
        ~F.col("op").isin("upsert", "delete").eqNullSafe(True), "unknown_op"
    )
