"""Aggregate daily sales per series and normalize index sales by panel size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import safe_divide
from fiscalign.functions.dates import week_end
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators.joins import broadcast_if_small, join_lookup
from fiscalign.operators.sales import (
    to_partial_totals,
    weight_by_copies,
    build_measure_aggregates,
)
from fiscalign.sources.scratch import materialize


def aggregate_series_days(
    sales: DataFrame, series: DataFrame, panel: DataFrame
) -> DataFrame:
    """Aggregate sales by series and date, with both measures, the latest load time and that day's panel size."""
    partial_totals = to_partial_totals(
        sales.dropna(subset=["tab", "date"]), "tab", "date", "loaded_at"
    )
    # Partial aggregation barely reduces daily rows, so shuffle a numeric surrogate key instead of two strings.
    series_ids = materialize(
        series.select(*SERIES_KEY)
        .distinct()
        .withColumn("series_id", F.monotonically_increasing_id())
    )
    weighted = weight_by_copies(
        join_lookup(
            partial_totals,
            series.join(series_ids, list(SERIES_KEY)).drop(*SERIES_KEY),
            ["tab"],
        )
    )
    aggregates = *build_measure_aggregates(weighted), F.max("loaded_at").alias(
        "last_loaded_at"
    )
    totals = weighted.groupBy("series_id", "date").agg(*aggregates)
    daily_totals = totals.join(broadcast_if_small(series_ids), "series_id").select(
        *SERIES_KEY, *totals.columns[1:]
    )
    return join_lookup(daily_totals, panel, ["date"], "left").select(
        *daily_totals.columns, week_end("date").alias("week_end"), "panel_transactions"
    )


def normalize_per_million_transactions(daily_totals: DataFrame) -> DataFrame:
    """Express index sales from ``aggregate_series_days`` per million panel transactions to adjust for panel growth."""
    per_million = (
        safe_divide(F.col("index_amount"), F.col("panel_transactions")) * 1_000_000
    )
    return daily_totals.select(
        *SERIES_KEY,
        "date",
        "index_amount",
        "panel_transactions",
        per_million.alias("amount_per_million"),
    )
