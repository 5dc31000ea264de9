"""Measure how late-arriving rows and corrections restate the reports.

The sales have three versions, each with one row per tab, day and market: ``old`` as of an earlier run,
``middle`` with the rows loaded since, and ``new`` with the corrections also applied.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import AMOUNT_TYPE, zero_if_null
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators.arrivals import FEED_KEY, has_key, loaded_before
from fiscalign.operators.corrections import AMOUNT_COLUMNS, get_latest_changes

SALES_VERSIONS = ("old", "middle", "new")
REPORT_ROW_KEY = ("report", "method_flag", *SERIES_KEY, "current_label")
REPORT_AMOUNT_COLUMNS = (
    "previous_transaction_amount",
    "previous_transaction_amount_adjusted",
    "current_transaction_amount",
    "current_transaction_amount_adjusted",
)


def build_sales_versions(
    sales: DataFrame, changes: DataFrame, earlier_run_date: date
) -> DataFrame:
    """Return the rows of all ``SALES_VERSIONS`` with a membership flag per version. Most rows are shared across versions."""
    timestamped_amounts = F.struct(
        "loaded_at", F.struct(*AMOUNT_COLUMNS).alias("amounts")
    )
    latest = (
        sales.where(has_key())
        .groupBy(*FEED_KEY)
        .agg(
            F.max(F.when(loaded_before(earlier_run_date), timestamped_amounts))[
                "amounts"
            ].alias("old"),
            F.max(timestamped_amounts)["amounts"].alias("middle"),
        )
    )
    corrected = F.when(F.col("op").isNull(), F.col("middle")).when(
        F.col("op") == "upsert", F.struct(*AMOUNT_COLUMNS)
    )
    version_flags = (
        F.col(name).eqNullSafe(F.col("amounts")).alias(name) for name in SALES_VERSIONS
    )
    return (
        latest.join(get_latest_changes(changes), list(FEED_KEY), "full")
        .withColumn("new", corrected)
        .withColumn("amounts", F.explode(F.array_distinct(F.array(*SALES_VERSIONS))))
        .where("amounts IS NOT NULL")
        .select(*version_flags, "tab", "date", "amounts.*")
    )


def explode_versions(totals: DataFrame) -> DataFrame:
    """Explode totals grouped by the ``build_sales_versions`` flags into one row per ``version`` they belong to."""
    versions = F.array_compact(
        F.array(*(F.when(F.col(name), name) for name in SALES_VERSIONS))
    )
    return totals.withColumn("version", F.explode(versions)).drop(*SALES_VERSIONS)


def select_report_amounts(
    report: DataFrame, report_name: str, version: str
) -> DataFrame:
    """Project a report to the schema that ``find_revised_amounts`` expects."""
    tagged = report.withColumns(
        {"report": F.lit(report_name), "version": F.lit(version)}
    )
    return tagged.select(
        "version", *REPORT_ROW_KEY, F.struct(*REPORT_AMOUNT_COLUMNS).alias("amounts")
    )


def find_revised_amounts(amounts: DataFrame) -> DataFrame:
    """Return each ``restated`` amount, plus all four amounts of every ``added`` or ``removed`` row."""
    pivot_exprs = (
        F.max(F.when(F.col("version") == name, F.col("amounts"))).alias(name)
        for name in SALES_VERSIONS
    )
    status = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("restated")
    )
    amount_structs = (
        F.struct(
            F.lit(column).alias("amount_column"),
            *(F.col(name)[column].alias(name) for name in SALES_VERSIONS),
        )
        for column in REPORT_AMOUNT_COLUMNS
    )
    old, middle, new = (zero_if_null(F.col(name)) for name in SALES_VERSIONS)
    return (
        amounts.groupBy(*REPORT_ROW_KEY)
        .agg(*pivot_exprs)
        .where("old IS NOT NULL OR new IS NOT NULL")
        .select(
            *REPORT_ROW_KEY, status.alias("status"), F.inline(F.array(*amount_structs))
        )
        .where("status != 'restated' OR old IS DISTINCT FROM new")
        .select(
            *REPORT_ROW_KEY,
            "amount_column",
            "status",
            F.col("old").alias("old_amount"),
            F.col("new").alias("new_amount"),
            (middle - old).cast(AMOUNT_TYPE).alias("late_change"),
            (new - middle).cast(AMOUNT_TYPE).alias("correction_change"),
        )
    )
