"""Build the year-over-year reports for analysts.

Each row compares one series' period with the same period a year earlier, over the raw and adjusted windows.
There are six report types, each available for both sales measurement *methods*: ``cs`` and ``index``. Index rows
also include the panel's transaction counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import AMOUNT_TYPE, safe_divide
from fiscalign.functions.labels import as_prelim, shift_label, to_full_quarter_label
from fiscalign.functions.names import PARENT_COL, SERIES_KEY
from fiscalign.operators.denominators import DENOMINATOR_COLUMNS
from fiscalign.operators.joins import semi_join
from fiscalign.operators.sales import normalize_options
from fiscalign.operators.windows import ADJUSTED_WINDOW, RAW_WINDOW
from fiscalign.operators.years import YOY_PERIOD_KEY, lag_fiscal_year

METHODS = ("cs", "index")


def pair_years(
    totals: DataFrame, options: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the prior year's window totals as ``prior``, repeating each row for every options row of its series.

    Periods without a prior year are dropped.
    """
    key_cols = ["scenario", *SERIES_KEY, *by, *YOY_PERIOD_KEY]
    prior = lag_fiscal_year(
        key_cols, *(name for name in totals.columns if name not in key_cols)
    )
    display_options = normalize_options(options).select(
        *SERIES_KEY, "order_id", "format_name"
    )
    return (
        totals.withColumn("prior", prior)
        .where("prior IS NOT NULL")
        .join(display_options, list(SERIES_KEY))
    )


def with_denominators(pairs: DataFrame, denominator_pairs: DataFrame) -> DataFrame:
    """Add the ``pair_denominators`` columns to year pairs. They are all null unless both periods have counts."""
    join_keys = ["scenario", PARENT_COL, "label"]
    return pairs.join(
        denominator_pairs.select(*join_keys, *DENOMINATOR_COLUMNS), join_keys, "left"
    )


def build_report_rows(
    pairs: DataFrame, method: str, by: Sequence[str] = ()
) -> DataFrame:
    """Project year pairs to the report schema, preceded by ``scenario`` and the ``by`` columns.

    The schema is fixed by the downstream workbooks: ``days`` and the four ``current_*`` dates describe the
    *previous* year. Index rows require ``with_denominators`` and are kept only if both years have denominators.
    """
    amount_col = f"{method}_amount"
    adjusted_col = f"{method}_amount_adjusted"
    date_cols = (
        "current_begin_date",
        "current_end_date",
        "current_begin_date_adjusted",
        "current_end_date_final",
    )
    column_mapping = {
        "days": "prior.days",
        "previous_label": "prior.label",
        **{
            name: f"prior.{source}"
            for name, source in zip(
                date_cols, RAW_WINDOW + ADJUSTED_WINDOW, strict=True
            )
        },
        "current_label": "label",
        "previous_transaction_amount": f"prior.{amount_col}",
        "previous_transaction_amount_adjusted": f"prior.{adjusted_col}",
        "current_transaction_amount": amount_col,
        "current_transaction_amount_adjusted": adjusted_col,
    }
    columns = [f"{source} AS {name}" for name, source in column_mapping.items()]
    if method == "index":
        pairs = pairs.where("current_days IS NOT NULL")
        columns += DENOMINATOR_COLUMNS
    return pairs.selectExpr(
        "scenario",
        *by,
        "order_id",
        "format_name",
        *SERIES_KEY,
        *columns,
        f"'{method}' AS method_flag",
    )


def filter_next_year_listed(
    report: DataFrame, listed_periods: DataFrame, label_col: str
) -> DataFrame:
    """Keep rows whose company reports, or is about to report, the quarter one year after ``label_col``."""
    with_next_label = report.withColumn(
        "label", shift_label(to_full_quarter_label(label_col), 1)
    )
    return semi_join(with_next_label, listed_periods.select(PARENT_COL, "label")).drop(
        "label"
    )


def merge_lapping(
    shift_report: DataFrame, lapping_report: DataFrame, extra_week_periods: DataFrame
) -> DataFrame:
    """Union the shift report with the lapping rows for full quarters one year after a detected extra week."""
    lapping_keys = extra_week_periods.select(
        PARENT_COL, shift_label("label", 1).alias("current_label")
    )
    return shift_report.unionByName(
        lapping_report.join(lapping_keys, [PARENT_COL, "current_label"], "left_semi")
    )


def suppress_periods(
    report: DataFrame,
    lapping_report: DataFrame,
    labels: Sequence[str] = (),
    periods: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Exclude ``labels`` for every company in the lapping report, and the ``(company, label)`` pairs in ``periods``."""
    key_cols = [PARENT_COL, "current_label"]
    filtered = report
    if labels:
        exclusions = (
            lapping_report.select(PARENT_COL)
            .distinct()
            .withColumn("current_label", F.explode(F.lit(list(labels))))
        )
        filtered = filtered.join(exclusions, key_cols, "left_anti")
    if periods:
        filtered = filtered.where(
            ~F.array(*key_cols).isin([F.lit(list(period)) for period in periods])
        )
    return filtered.select(*report.columns)


def attach_ratios(prelim: DataFrame, ratios: DataFrame, method: str) -> DataFrame:
    """Join quarter-to-date rows to the extra-week ratios of the long quarter they are compared with.

    ``transaction_amount_ratio`` is that quarter's sales divided by its sales excluding the first week. Index rows
    also get the same ratio for transactions, and the ratio of the quarter's length to its prior-year length. Rows
    are joined on display name, as in the workbook, and only where the divisors are positive.
    """
    ratio_operands = {
        "transaction_amount_ratio": (
            "current_transaction_amount",
            "current_transaction_amount_adjusted",
        )
    }
    if method == "index":
        ratio_operands["denom_ratio"] = (
            "current_denom_unadjusted",
            "current_denom_adjusted",
        )
        ratio_operands["day_ratio"] = ("current_days", "previous_days")
    valid_ratios = ratios.where(
        " AND ".join(f"{divisor} > 0" for _, divisor in ratio_operands.values())
    ).select(
        "format_name",
        as_prelim("current_label").alias("previous_label"),
        *(
            safe_divide(F.col(numerator), F.col(divisor)).alias(name)
            for name, (numerator, divisor) in ratio_operands.items()
        ),
    )
    return prelim.join(valid_ratios, ["format_name", "previous_label"]).select(
        *prelim.columns, *ratio_operands
    )


def blend_channels(
    payment: DataFrame, store: DataFrame, options: DataFrame
) -> DataFrame:
    """Sum the shift reports for a captive card's payment volume and store sales.

    Only the payment side's previous year is realigned, so the two current-year totals are equal.
    """

    def sum_channels(payment_col: str, store_col: str) -> Column:
        return (F.col(f"payment.{payment_col}") + F.col(f"store.{store_col}")).cast(
            AMOUNT_TYPE
        )

    previous = "previous_transaction_amount"
    current = "current_transaction_amount"
    return (
        semi_join(payment, options.where("format = 'captive'").select("format_name"))
        .alias("payment")
        .join(store.alias("store"), ["format_name", "current_label"])
        .select(
            "payment.order_id",
            "format_name",
            "current_label",
            F.col(f"payment.{previous}_adjusted").alias("pv_previous_adjusted"),
            F.col(f"payment.{current}").alias("pv_current_adjusted"),
            F.col(f"store.{previous}").alias("store_sales_previous_unadjusted"),
            F.col(f"store.{current}").alias("store_sales_current_unadjusted"),
            sum_channels(f"{previous}_adjusted", previous).alias(
                "panel_sales_prior_blended"
            ),
            sum_channels(current, current).alias("panel_sales_current_blended"),
            sum_channels(previous, previous).alias("panel_sales_prior"),
            sum_channels(current, current).alias("panel_sales_current"),
        )
    )
