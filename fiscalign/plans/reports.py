"""Jobs that publish the year-over-year sales reports corrected for 53-week years."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK
from fiscalign.operators import extra_weeks, reports
from fiscalign.operators.periods import get_valid_periods
from fiscalign.operators.sales import stage_daily_sales, map_tabs_to_series
from fiscalign.operators.windows import Scenario, WindowSales
from fiscalign.plans.calendars import quarantine_calendar_rows
from fiscalign.plans.parallel import in_parallel
from fiscalign.plans.report_builder import (
    REPORT_SCENARIOS,
    ReportBuilder,
    union_by_name,
)
from fiscalign.settings import Settings
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import materialize
from fiscalign.sources.tables import StagedVersion
from fiscalign.sources.warehouse import Source, Warehouse

REPORT_TABLES = {
    f"{method}_{kind}_report": (method, kind)
    for method in reports.METHODS
    for kind in REPORT_SCENARIOS
}
QUARTER_TABLES = {
    "extra_week_detect": extra_weeks.detected_quarters,
    "extra_week_quarters": extra_weeks.extra_week_pairs,
    "shifted_quarters": extra_weeks.shifted_pairs,
}
STAGED_SALES = "staged_daily_sales"
PUBLISHED_TABLES = (*REPORT_TABLES, *QUARTER_TABLES, STAGED_SALES)


def adjusted_panel_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Rebuild all twelve reports and their supporting tables, and return the union of the reports.

    Every run is a full refresh, so late-arriving rows are included. Each table is replaced atomically, and an
    interrupted run can safely be rerun.
    """
    folder = OutputFolder(spark, output)
    publish_reports(ReportBuilder(Warehouse.of(spark, source), settings), folder)
    return read_stored_reports(folder)


def publish_reports(builder: ReportBuilder, folder: OutputFolder) -> None:
    """Overwrite the quarantine, quarter and staged sales tables, and the twelve downstream report tables.

    All ``PUBLISHED_TABLES`` are staged before any is published, so a failed write leaves the previous versions intact.
    """
    spark = folder.spark
    marked_periods = builder.marked

    def stage_tables(tables: dict[str, DataFrame]) -> list[StagedVersion]:
        return in_parallel(
            spark,
            *(partial(folder.table(name).prepare, df) for name, df in tables.items()),
        )

    def stage_sales_and_reports() -> list[StagedVersion]:
        sales = stage_daily_sales(
            builder.warehouse["daily_sales"], builder.options, marked_periods
        )
        staged_sales = folder.table(STAGED_SALES).prepare(sales)
        report_dfs = builder.build(staged=staged_sales.read())
        return [
            staged_sales,
            *stage_tables(
                {name: report_dfs[key] for name, key in REPORT_TABLES.items()}
            ),
        ]

    sales_versions, quarter_versions, _ = in_parallel(
        spark,
        stage_sales_and_reports,
        lambda: stage_tables(
            {
                name: transform(marked_periods)
                for name, transform in QUARTER_TABLES.items()
            }
        ),
        lambda: quarantine_calendar_rows(builder.calendar, folder),
    )
    in_parallel(
        spark, *(version.publish for version in [*sales_versions, *quarter_versions])
    )


def read_stored_reports(folder: OutputFolder) -> DataFrame:
    """Read and union the twelve report tables; ``report`` and ``method_flag`` identify each row's source."""
    return union_reports({name: folder.table(name).read() for name in REPORT_TABLES})


def union_reports(reports_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Union a subset of ``REPORT_TABLES`` in the widest schema's column order, adding the kind as ``report``."""
    tables = [
        df.select(F.lit(REPORT_TABLES[name][1]).alias("report"), "*")
        for name, df in reports_by_name.items()
    ]
    return union_by_name(
        sorted(tables, key=lambda table: len(table.columns), reverse=True)
    )


def cs_extra_week_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish cs sales for each extra-week quarter and its prior-year quarter, with and without the last week."""
    return _publish_report(spark, source, output, settings, "cs", "extra_week")


def cs_calendar_shift_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish cs sales for the periods after an extra week, with windows shifted one week later.

    Lapping quarters come from the lapping report, and suppressed periods are excluded.
    """
    return _publish_report(spark, source, output, settings, "cs", "calendar_shift")


def cs_lapping_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish cs sales for each quarter that laps a long quarter, with and without the first week."""
    return _publish_report(spark, source, output, settings, "cs", "lapping")


def cs_ratio_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish cs sales for a long quarter with and without its first week, once the lapping quarter is listed."""
    return _publish_report(spark, source, output, settings, "cs", "ratio")


def cs_prelim_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish quarter-to-date cs sales for a listed lapping quarter, both unadjusted and shifted one week later."""
    return _publish_report(spark, source, output, settings, "cs", "prelim")


def cs_prelim_final_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the quarter-to-date cs rows with the weight of the prior year's extra week."""
    return _publish_report(spark, source, output, settings, "cs", "prelim_final")


def index_extra_week_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the extra-week comparison using the index method, with panel transaction counts."""
    return _publish_report(spark, source, output, settings, "index", "extra_week")


def index_calendar_shift_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the calendar-shift comparison using the index method, including lapping but not suppressed rows."""
    return _publish_report(spark, source, output, settings, "index", "calendar_shift")


def index_lapping_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the lapping comparison using the index method, with panel transaction counts."""
    return _publish_report(spark, source, output, settings, "index", "lapping")


def index_ratio_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish index sales for a long quarter with and without its first week, once the lapping quarter is listed."""
    return _publish_report(spark, source, output, settings, "index", "ratio")


def index_prelim_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish quarter-to-date index sales and transaction counts for a listed lapping quarter."""
    return _publish_report(spark, source, output, settings, "index", "prelim")


def index_prelim_final_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish the quarter-to-date index rows with the sales, transaction and day ratios of the long quarter."""
    return _publish_report(spark, source, output, settings, "index", "prelim_final")


def captive_channel_blend(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Publish a calendar-shift comparison blending payment volume and store sales for captive-card merchants."""
    builder = ReportBuilder(Warehouse.of(spark, source), settings)
    channels = ("payment", "store")
    group_cols = ["channel"]
    sales = builder.warehouse["channel_sales"].where(F.col("channel").isin(*channels))
    totals = builder.window_sales(REPORT_SCENARIOS["calendar_shift"]).totals(
        sales, group_cols
    )
    report_rows = materialize(
        reports.build_report_rows(
            reports.pair_years(totals, builder.options, group_cols), "cs", group_cols
        )
    )
    payment, store = (
        builder.finish(
            report_rows.where(F.col("channel") == channel).drop(*group_cols),
            "calendar_shift",
            "cs",
        )
        for channel in channels
    )
    blended = reports.blend_channels(payment, store, builder.options)
    return OutputFolder(spark, output).publish("captive_channel_blend", blended)


def custom_window_report(
    spark: SparkSession,
    source: Source,
    periods: str = "fiscal_quarter = 4",
    begin_offset: int = -DAYS_PER_WEEK,
    end_offset: int = -DAYS_PER_WEEK,
    where: str = "current_transaction_amount > previous_transaction_amount_adjusted",
) -> DataFrame:
    """Build a cs report for all companies using custom periods and offsets.

    ``periods`` is a SQL predicate on calendar periods and ``where`` is a SQL predicate on the output rows. The defaults
    select fourth quarters whose sales exceed those of the prior-year quarter shifted one week earlier.
    """
    warehouse = Warehouse.of(spark, source)
    options = warehouse["report_options"]
    scenario = Scenario("custom", periods, begin_offset, end_offset)
    window_sales = WindowSales(
        map_tabs_to_series(options),
        get_valid_periods(warehouse["fiscal_calendar"]),
        [scenario],
    )
    totals = window_sales.totals(
        warehouse["daily_sales"].select("tab", "date", "cs_amount_all")
    )
    return (
        reports.build_report_rows(reports.pair_years(totals, options), "cs")
        .drop("scenario")
        .where(where)
    )


def report_table_append_delete(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
    base: str = "extra_week",
    appended: str = "lapping",
    delete_where: str = "current_transaction_amount <= 0",
) -> DataFrame:
    """Write one kind of cs report, then atomically append another kind and delete rows matching a predicate.

    The table is partitioned by period and load, and only periods with deleted rows are rewritten.
    """
    report_dfs = ReportBuilder(Warehouse.of(spark, source), settings).build(
        [base, appended], ["cs"]
    )
    table = OutputFolder(spark, output).table(
        "patched_report", partition_by="current_label", by_load=True
    )
    table.replace(report_dfs["cs", base])
    table.patch(append=report_dfs["cs", appended], delete_where=delete_where)
    return table.read()


def _publish_report(
    spark: SparkSession,
    source: Source,
    output: str | None,
    settings: Settings,
    method: str,
    kind: str,
) -> DataFrame:
    report_dfs = ReportBuilder(Warehouse.of(spark, source), settings).build(
        [kind], [method]
    )
    return OutputFolder(spark, output).publish(
        f"{method}_{kind}_report", report_dfs[method, kind]
    )
