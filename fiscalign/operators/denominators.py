"""Panel-wide transaction counts used to normalize the index measure, which grows with panel size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import total
from fiscalign.functions.labels import parse_label
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.operators.joins import (
    prepare_for_skew_join,
    join_date_ranges,
    split_into_blocks,
)
from fiscalign.operators.windows import ADJUSTED_WINDOW, RAW_WINDOW
from fiscalign.operators.years import YOY_PERIOD_KEY, lag_fiscal_year
from fiscalign.sources.scratch import materialize

# Additional columns in index reports, in output order, mapped to their source columns.
DENOMINATOR_COLUMNS = {
    "previous_denom_unadjusted": "prior.denom_unadjusted",
    "previous_denom_adjusted": "prior.denom_adjusted",
    "current_denom_unadjusted": "denom_unadjusted",
    "current_denom_adjusted": "denom_adjusted",
    "previous_days": "prior.days",
    "current_days": "days",
}


def filter_panel_rows(daily_denom: DataFrame, panel_ids: Sequence[int]) -> DataFrame:
    """Keep the panel providers' all-source, all-account rows that have a date. Other rows are breakdowns of these."""
    if not panel_ids:
        raise ValueError("this job needs the panel: give panel_ids in its settings")
    rollup_rows = daily_denom.where(
        "source IS NULL AND blended_denom_filter IS NULL AND optimized_date IS NOT NULL"
    )
    return rollup_rows.where(F.col("cobrand_id").isin(list(panel_ids)))


def aggregate_panel_days(daily_denom: DataFrame, panel_ids: Sequence[int]) -> DataFrame:
    """Compute total ``panel_transactions`` for each ``date`` on which a provider reported."""
    by_date = filter_panel_rows(daily_denom, panel_ids).groupBy(
        F.col("optimized_date").alias("date")
    )
    return by_date.agg(total("transactions").alias("panel_transactions"))


def compute_period_denominators(panel_days: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``denominator`` to ``periods``. It is null for periods with no panel days."""
    periods = materialize(periods)
    totals = _aggregate_by_span(panel_days, periods.select(*RAW_WINDOW)).toDF(
        *RAW_WINDOW, "denominator"
    )
    return periods.join(totals, list(RAW_WINDOW), "left")


def window_denominators(panel_days: DataFrame, windows: DataFrame) -> DataFrame:
    """Sum transactions over each raw and adjusted window, keeping periods where both contain a panel day."""
    totals = _aggregate_by_span(
        panel_days, windows.select(F.stack(F.lit(2), *RAW_WINDOW, *ADJUSTED_WINDOW))
    )
    return (
        windows.join(totals.toDF(*RAW_WINDOW, "denom_unadjusted"), list(RAW_WINDOW))
        .join(totals.toDF(*ADJUSTED_WINDOW, "denom_adjusted"), list(ADJUSTED_WINDOW))
        .select("scenario", *PERIOD_KEY, "days", "denom_unadjusted", "denom_adjusted")
    )


def pair_denominators(denominators: DataFrame) -> DataFrame:
    """Pair each period's window denominators with the prior year's, dropping periods that have no prior year."""
    prior = lag_fiscal_year(
        ["scenario", PARENT_COL, *YOY_PERIOD_KEY],
        "label",
        "denom_unadjusted",
        "denom_adjusted",
        "days",
    )
    paired = (
        denominators.withColumns(parse_label())
        .withColumn("prior", prior)
        .where("prior IS NOT NULL")
    )
    columns = (f"{source} AS {name}" for name, source in DENOMINATOR_COLUMNS.items())
    return paired.selectExpr(
        "scenario", *PERIOD_KEY, "prior.label AS previous_label", *columns
    )


def _aggregate_by_span(panel_days: DataFrame, spans: DataFrame) -> DataFrame:
    """Sum once per distinct date range. Companies share calendars, so the cost does not grow with company count."""
    first_date = F.col("first_date")
    last_date = F.col("last_date")
    blocks = split_into_blocks(
        spans.toDF("first_date", "last_date").distinct(), first_date, last_date
    )
    return prepare_for_skew_join(
        join_date_ranges(panel_days, blocks, first_date, last_date)
        .groupBy(first_date, last_date)
        .agg(total("panel_transactions"))
    )
