"""Reconstruct point-in-time quarter-to-date sales for past weekly runs.

A sales row is included from the first run by which it had been loaded and whose cutoff covers its date, and remains
included for the rest of the quarter. Sales are therefore aggregated once by that first run, and running totals give
the figures for every run. Replaying three years costs about as much as replaying one week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import AMOUNT_TYPE, growth, safe_divide, total
from fiscalign.functions.dates import DELIVERY_LAG_DAYS, DAYS_PER_WEEK, first_run_with
from fiscalign.functions.names import PERIOD_KEY, SERIES_KEY
from fiscalign.operators.denominators import compute_period_denominators
from fiscalign.operators.extra_weeks import has_min_period_length
from fiscalign.operators.joins import broadcast_if_small
from fiscalign.operators.sales import MEASURES, PeriodMatcher
from fiscalign.sources.scratch import materialize

# Maps each year's column prefix to ``is_twin``, which is true for the prior-year comparison period.
YEAR_PREFIX_TO_IS_TWIN = {"": False, "previous_": True}
BEGIN_DATE_COLUMNS = ("begin_date", "twin_begin_date")
QUARTER_KEY = (*SERIES_KEY, "label", *BEGIN_DATE_COLUMNS, "last_run", "skipped_runs")


def replay_runs(
    sales: DataFrame, series: DataFrame, pairs: DataFrame, panel_days: DataFrame
) -> DataFrame:
    """Compute current and prior-year sales and growth per Friday run and series.

    ``pairs`` is the output of ``select_prelim_pairs`` for those runs' cutoffs. A run includes rows loaded on or before
    its run date, and a series must have at least one such row in both periods.
    """
    quarters = materialize(_summarize_quarters(pairs))
    increments = _compute_run_increments(sales, series, quarters)
    running_window = Window.partitionBy(*SERIES_KEY, "label").orderBy("counts_from")
    amount_columns = [
        prefix + name for name in MEASURES for prefix in YEAR_PREFIX_TO_IS_TWIN
    ]
    valid_through = F.coalesce(
        F.date_sub(F.lead("counts_from").over(running_window), DAYS_PER_WEEK),
        "last_run",
    )
    running_totals = increments.select(
        *QUARTER_KEY,
        *(
            F.sum(name).over(running_window).cast(AMOUNT_TYPE).alias(name)
            for name in amount_columns
        ),
        F.least(
            *(
                F.count(f"{prefix}n_rows").over(running_window)
                for prefix in YEAR_PREFIX_TO_IS_TWIN
            )
        ).alias("seen_in_both"),
        _run_dates("counts_from", valid_through).alias("run_dates"),
    )
    totals_by_run = running_totals.where("seen_in_both > 0").withColumn(
        "run_date", F.explode("run_dates")
    )
    index_values = (
        safe_divide(F.col(f"{prefix}index_amount"), F.col(f"{prefix}denominator"))
        * F.col("days")
        for prefix in YEAR_PREFIX_TO_IS_TWIN
    )
    denominators = broadcast_if_small(_compute_run_denominators(quarters, panel_days))
    return totals_by_run.join(denominators, ["run_date", *BEGIN_DATE_COLUMNS]).select(
        "run_date",
        *SERIES_KEY,
        "label",
        "days",
        *amount_columns,
        growth(F.col("cs_amount"), F.col("previous_cs_amount")).alias("cs_growth"),
        growth(*index_values).alias("index_growth"),
    )


def _summarize_quarters(pairs: DataFrame) -> DataFrame:
    """Return each company quarter's run range and maximum ``days``, over runs whose pair meets the minimum length.

    ``skipped_runs`` lists the runs within that range that selected a different, overlapping quarter.
    """
    runs = pairs.where("twin IS NOT NULL").select(
        F.date_add("cutoff", DELIVERY_LAG_DAYS).alias("run_date"),
        *(f"prelim.{name}" for name in (*PERIOD_KEY, "days", "begin_date")),
        F.col("twin.begin_date").alias("twin_begin_date"),
    )
    first_run = F.min("run_date")
    last_run = F.max("run_date")
    skipped_runs = F.array_except(
        _weekly_date_sequence(first_run, last_run), F.collect_list("run_date")
    )
    return (
        runs.where(has_min_period_length())
        .groupBy(*PERIOD_KEY, *BEGIN_DATE_COLUMNS)
        .agg(F.max("days"), first_run, last_run, skipped_runs)
        .toDF(
            *PERIOD_KEY,
            *BEGIN_DATE_COLUMNS,
            "days",
            "first_run",
            "last_run",
            "skipped_runs",
        )
    )


def _compute_run_denominators(quarters: DataFrame, panel_days: DataFrame) -> DataFrame:
    """Compute both periods' ``days`` and panel transactions per run. Companies with equal begin dates share a row."""
    runs = quarters.select(
        F.explode(_run_dates("first_run", "last_run")).alias("run_date"),
        *BEGIN_DATE_COLUMNS,
    ).distinct()
    runs = runs.withColumn(
        "days", F.datediff("run_date", "begin_date") - DELIVERY_LAG_DAYS + 1
    )
    return (
        compute_period_denominators(panel_days, _explode_period_pairs(runs))
        .groupBy(*runs.columns)
        .agg(*_totals_by_year("denominator"))
    )


def _compute_run_increments(
    sales: DataFrame, series: DataFrame, quarters: DataFrame
) -> DataFrame:
    """Compute incremental sales per run, series and quarter. Both periods are matched at their maximum length."""
    after_last_cutoff = F.date_add("period_end_date", 1)
    split_dates = _weekly_date_sequence(
        F.date_sub(after_last_cutoff, F.datediff("last_run", "first_run")),
        after_last_cutoff,
    )
    passthrough_columns = [
        "is_twin",
        *BEGIN_DATE_COLUMNS,
        "first_run",
        "last_run",
        "skipped_runs",
    ]
    matcher = PeriodMatcher(
        series, _explode_period_pairs(quarters), passthrough_columns, cuts=split_dates
    )
    first_loaded_run = F.next_day(F.date_sub(F.col("loaded_at").cast("date"), 1), "Fri")
    first_covering_run = first_run_with(
        F.date_add("begin_date", F.datediff("date", "period_begin_date"))
    )
    return (
        matcher.match(
            sales.withColumn("loaded_by", first_loaded_run),
            by=["loaded_by"],
            summed=True,
        )
        .withColumn(
            "counts_from", F.greatest("first_run", "loaded_by", first_covering_run)
        )
        .where("counts_from <= last_run")
        # This partitioning is reused by the aggregation below and the downstream running totals.
        .repartition(*SERIES_KEY, "label")
        .groupBy(*QUARTER_KEY, "counts_from")
        .agg(*_totals_by_year("n_rows", *MEASURES))
    )


def _weekly_date_sequence(first_date: Column | str, last_date: Column | str) -> Column:
    return F.sequence(first_date, last_date, F.make_interval(days=F.lit(DAYS_PER_WEEK)))


def _run_dates(first_run: Column | str, last_run: Column | str) -> Column:
    return F.array_except(_weekly_date_sequence(first_run, last_run), "skipped_runs")


def _explode_period_pairs(pairs: DataFrame) -> DataFrame:
    begin_date = F.when(F.col("is_twin"), F.col("twin_begin_date")).otherwise(
        F.col("begin_date")
    )
    period_bounds = {
        "period_begin_date": begin_date,
        "period_end_date": F.date_add(begin_date, F.col("days") - 1),
    }
    return pairs.withColumn(
        "is_twin", F.explode(F.lit(list(YEAR_PREFIX_TO_IS_TWIN.values())))
    ).withColumns(period_bounds)


def _totals_by_year(*column_names: str) -> list[Column]:
    return [
        total(F.when(F.col("is_twin") == is_prior_year, F.col(name))).alias(
            prefix + name
        )
        for name in column_names
        for prefix, is_prior_year in YEAR_PREFIX_TO_IS_TWIN.items()
    ]
