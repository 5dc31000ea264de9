"""Streaming jobs that update reports incrementally.

Incoming sales are merged into stored totals, and report rows are recomputed for the affected series buckets. The
calendar and report options are fixed while a stream runs. If they or the cutoff have changed when it restarts, the
stream rebuilds its totals from all files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalign.functions.amounts import growth
from fiscalign.functions.names import PARENT_COL, SERIES_KEY
from fiscalign.operators.keys import compute_fingerprint
from fiscalign.operators.periods import to_calendar_schema
from fiscalign.operators.reports import pair_years, build_report_rows
from fiscalign.operators.roll import build_prelim_periods
from fiscalign.operators.sales import PeriodMatcher, add_up, map_tabs_to_series
from fiscalign.operators.windows import WindowSales
from fiscalign.plans.calendars import schedule_load
from fiscalign.plans.report_builder import REPORT_SCENARIOS, ReportBuilder
from fiscalign.settings import Settings
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse
from fiscalign.streaming.batches import HashBuckets, run_stream

Transform = Callable[[DataFrame], DataFrame]


def stream_extra_week_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    settings: Settings | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Incrementally update the cs extra-week report to match a full rebuild from the sales received so far."""
    warehouse = Warehouse.of(spark, source)
    builder = ReportBuilder(warehouse, settings)
    options_df = materialize(warehouse["report_options"])
    window_sales = WindowSales(
        map_tabs_to_series(options_df), builder.marked, REPORT_SCENARIOS["extra_week"]
    )

    def build_report(segments_df: DataFrame) -> DataFrame:
        return builder.finish(
            build_report_rows(
                pair_years(window_sales.combine(segments_df), options_df), "cs"
            ),
            "extra_week",
            "cs",
        )

    live_report = _LiveReport(
        OutputFolder(spark, output),
        "extra_week_report",
        buckets,
        window_sales.segments,
        build_report,
    )
    return live_report.run(
        warehouse, every, basis=compute_fingerprint(builder.marked, options_df)
    )


def stream_quarter_to_date(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    settings: Settings | None = None,
    buckets: int = 16,
) -> DataFrame:
    """Maintain quarter-to-date sales and growth per series, using the calendar rolled to this week's cutoff."""
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    parent_window = Window.partitionBy(PARENT_COL)
    series_df = materialize(map_tabs_to_series(warehouse["report_options"]))
    prelim_pairs_df = materialize(
        build_prelim_periods(
            schedule_load(spark, warehouse),
            settings.cutoff,
            settings.cutoff,
            settings.keep,
        )
        .withColumns(
            {
                "current_label": F.max("label").over(parent_window),
                "n_prelims": F.count("*").over(parent_window),
            }
        )
        .where("n_prelims = 2")
    )
    matcher = PeriodMatcher(
        series_df, to_calendar_schema(prelim_pairs_df), carry=["current_label"]
    )

    def compute_totals(sales_df: DataFrame) -> DataFrame:
        return add_up(
            matcher.match(sales_df).select(*matcher.keys, "n_rows", "cs_amount")
        )

    def build_report(totals_df: DataFrame) -> DataFrame:
        is_current = F.col("label") == F.col("current_label")
        yoy_df = totals_df.groupBy(
            *SERIES_KEY, F.col("current_label").alias("label"), "days"
        ).agg(
            F.max(F.when(is_current, F.col("cs_amount"))).alias("cs_amount"),
            F.max(F.when(~is_current, F.col("cs_amount"))).alias("previous_cs_amount"),
        )
        return yoy_df.withColumn(
            "growth", growth(F.col("cs_amount"), F.col("previous_cs_amount"))
        )

    live_report = _LiveReport(
        OutputFolder(spark, output),
        "quarter_to_date",
        buckets,
        compute_totals,
        build_report,
    )
    return live_report.run(
        warehouse, every, basis=compute_fingerprint(prelim_pairs_df, series_df)
    )


class _LiveReport:
    """Additive totals and the per-series report derived from them, both hash-partitioned by series key."""

    def __init__(
        self,
        folder: OutputFolder,
        name: str,
        buckets: int,
        compute_totals: Transform,
        build_report: Transform,
    ):
        self._folder = folder
        self._name = name
        self._totals_of = compute_totals
        self._report_of = build_report
        self._buckets = HashBuckets(SERIES_KEY, buckets)
        self._totals = folder.table(
            f"live_{name}_totals", partition_by=self._buckets.name
        )
        self._report = folder.table(f"live_{name}", partition_by=self._buckets.name)

    def run(self, warehouse: Warehouse, every: str | None, basis: str) -> DataFrame:
        stream_df = warehouse.stream("daily_sales").select(
            "tab", "date", "cs_amount_all"
        )
        run_stream(
            self._name,
            stream_df,
            self._folder,
            [self._totals, self._report],
            [self._add_sales],
            every,
            basis,
        )
        return self._report.read().drop(self._buckets.name)

    def _add_sales(self, batch_df: DataFrame, write_id: str) -> None:
        batch_totals_df = materialize(self._buckets.add_to(self._totals_of(batch_df)))
        affected_partitions = self._totals.touched_by(batch_totals_df)
        self._totals.merge(batch_totals_df, add_up, write_id)
        report_df = self._report_of(
            self._totals.read(affected_partitions).drop(self._buckets.name)
        )
        self._report.replace_partitions(
            self._buckets.add_to(report_df), affected_partitions, write_id
        )
