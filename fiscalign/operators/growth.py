"""Year-over-year growth of fiscal periods, before and after the calendar correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import growth, safe_divide, total
from fiscalign.functions.dates import DAYS_PER_52_WEEKS
from fiscalign.functions.labels import QUARTERS_PER_YEAR, quarter_ordinal
from fiscalign.functions.names import PARENT_COL, SERIES_KEY
from fiscalign.operators.years import YOY_PERIOD_KEY, lag_fiscal_year


def compute_yoy_growth(totals: DataFrame) -> DataFrame:
    """Return period totals that have a prior year, adding ``previous_label`` and unadjusted ``cs_growth``.

    If ``totals`` has a ``denominator`` column, also add ``index_growth``, based on index sales per average daily panel
    transaction. This normalizes for panel growth but, like reported revenue, includes any extra week.
    """
    source_columns = {"cs_growth": "cs_amount"}
    if "denominator" in totals.columns:
        index_value = safe_divide(F.col("index_amount"), F.col("denominator")) * F.col(
            "days"
        )
        totals = totals.withColumn("index_value", index_value)
        source_columns["index_growth"] = "index_value"
    growth_columns = {
        name: growth(F.col(source), F.col(f"prior.{source}"))
        for name, source in source_columns.items()
    }
    return (
        totals.withColumn(
            "prior",
            lag_fiscal_year(
                [*SERIES_KEY, *YOY_PERIOD_KEY], "label", *source_columns.values()
            ),
        )
        .where("prior IS NOT NULL")
        .withColumns({"previous_label": F.col("prior.label"), **growth_columns})
        .drop("prior")
    )


def aggregate_fiscal_years(totals: DataFrame) -> DataFrame:
    """Sum cs sales for each fiscal year with all four quarters, with unadjusted and 52-week-normalized growth."""
    years = (
        totals.where("NOT is_prelim AND cs_amount IS NOT NULL AND days > 0")
        .repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, "fiscal_year")
        .agg(
            F.count("*").alias("n_quarters"),
            F.sum("days").alias("days"),
            total("cs_amount").alias("cs_amount"),
        )
        .where(F.col("n_quarters") == QUARTERS_PER_YEAR)
        .withColumn(
            "cs_amount_52_weeks",
            safe_divide(F.col("cs_amount") * DAYS_PER_52_WEEKS, F.col("days")),
        )
        .withColumn(
            "prior", lag_fiscal_year(SERIES_KEY, "cs_amount", "cs_amount_52_weeks")
        )
    )
    growth_columns = {
        "growth": growth(F.col("cs_amount"), F.col("prior.cs_amount")),
        "growth_52_weeks": growth(
            F.col("cs_amount_52_weeks"), F.col("prior.cs_amount_52_weeks")
        ),
    }
    return years.withColumns(growth_columns).drop("n_quarters", "prior")


def find_top_movers(quarters: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the companies whose growth rose or fell most in their latest quarter versus the preceding one.

    ``quarters`` is the output of ``compute_yoy_growth`` for company totals over full quarters.
    """
    latest_first = Window.partitionBy(PARENT_COL).orderBy(F.desc("ordinal"))
    is_consecutive = F.lead("ordinal").over(latest_first) == F.col("ordinal") - 1
    is_latest = F.row_number().over(latest_first) == 1
    growth_change = F.col("cs_growth") - F.lead("cs_growth").over(latest_first)
    # Spark applies the row number limit in each task before the shuffle, so few rows reach this window.
    ranking_window = Window.partitionBy("direction").orderBy(
        F.abs("acceleration").desc(), PARENT_COL
    )
    return (
        quarters.where("cs_growth IS NOT NULL")
        .withColumn("ordinal", quarter_ordinal("label"))
        .withColumn("acceleration", F.when(is_latest & is_consecutive, growth_change))
        .where("acceleration != 0")
        .withColumn(
            "direction", F.when(F.col("acceleration") > 0, "up").otherwise("down")
        )
        .withColumn("position", F.row_number().over(ranking_window))
        .where(F.col("position") <= top_n)
        .select(
            "direction", "position", PARENT_COL, "label", "cs_growth", "acceleration"
        )
    )


def compute_corrected_growth(
    report_rows: DataFrame, report_name: str, method: str
) -> DataFrame:
    """Compute raw and comparable-week growth for an extra-week or calendar-shift report.

    The extra-week correction excludes the current period's last week. The shift correction moves the prior-year window.
    """
    current = _report_sales_value(method, "current")
    previous = _report_sales_value(method, "previous")
    comparable_sales = {
        "extra_week": (_report_sales_value(method, "current", adjusted=True), previous),
        "calendar_shift": (
            current,
            _report_sales_value(method, "previous", adjusted=True),
        ),
    }
    day_ratio = (
        safe_divide(F.col("current_days"), F.col("previous_days"))
        if method == "index"
        else F.lit(1.0)
    )
    return report_rows.select(
        F.lit(report_name).alias("report"),
        "method_flag",
        *SERIES_KEY,
        "current_label",
        (safe_divide(current, previous) * day_ratio - 1).alias("raw_growth"),
        growth(*comparable_sales[report_name]).alias("like_week_growth"),
    ).distinct()


def compute_projected_growth(prelim_final: DataFrame, method: str) -> DataFrame:
    """Project reported growth by adjusting comparable-week quarter-to-date growth for the prior year's extra week."""
    comparable_ratio = safe_divide(
        _report_sales_value(method, "current"),
        _report_sales_value(method, "previous", adjusted=True),
    )
    extra_week_factor = F.col("transaction_amount_ratio")
    if method == "index":
        extra_week_factor = safe_divide(
            extra_week_factor * F.col("day_ratio"), F.col("denom_ratio")
        )
    return prelim_final.select(
        "method_flag",
        "format_name",
        *SERIES_KEY,
        "current_label",
        (comparable_ratio - 1).alias("like_week_growth"),
        extra_week_factor.alias("extra_week_factor"),
        growth(comparable_ratio, extra_week_factor).alias("projected_growth"),
    )


def pivot_growth_by_quarter(quarters: DataFrame, corrected: DataFrame) -> DataFrame:
    """Pivot cs growth to one row per series and year and one column per quarter, using corrections where available."""
    corrections = corrected.groupBy(
        *SERIES_KEY, F.col("current_label").alias("label")
    ).agg(
        F.max_by("like_week_growth", F.col("report") == "extra_week").alias(
            "correction"
        ),
        F.lit(True).alias("is_corrected"),
    )
    growth_value = F.when(F.col("is_corrected"), F.col("correction")).otherwise(
        F.col("cs_growth")
    )
    quarter_columns = (
        F.max(F.when(F.col("fiscal_quarter") == quarter, growth_value)).alias(
            f"q{quarter}"
        )
        for quarter in range(1, QUARTERS_PER_YEAR + 1)
    )
    return (
        quarters.join(corrections, [*SERIES_KEY, "label"], "left")
        .groupBy(*SERIES_KEY, "fiscal_year")
        .agg(*quarter_columns, F.count("is_corrected").cast("int").alias("n_adjusted"))
    )


def _report_sales_value(method: str, year: str, adjusted: bool = False) -> Column:
    """Return a report's ``current`` or ``previous`` sales, divided by panel transactions for the index method."""
    amount = F.col(f"{year}_transaction_amount{'_adjusted' if adjusted else ''}")
    if method == "index":
        return safe_divide(
            amount, F.col(f"{year}_denom_{'adjusted' if adjusted else 'unadjusted'}")
        )
    return amount
