"""Jobs that build the weekly (Wednesday) coverage lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.names import folder_name
from fiscalign.operators import coverage
from fiscalign.plans.backtests import reported_quarters
from fiscalign.plans.calendars import schedule_load
from fiscalign.settings import Settings
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse


def coverage_active_list(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the currently covered companies with their coverage start and brand count, partitioned by product."""
    warehouse = Warehouse.of(spark, source)
    active = coverage.build_active_list(
        coverage.build_active_history(warehouse["product_coverage"]),
        warehouse["report_options"],
    )
    product_lists = active.withColumn("list", folder_name(F.col("product")))
    return (
        OutputFolder(spark, output)
        .publish("coverage_active_list", product_lists, partition_by="list")
        .drop("list")
    )


def coverage_weekly_changes(spark: SparkSession, source: Source) -> DataFrame:
    """List the companies that joined, rejoined or left each product between consecutive weekly snapshots."""
    return coverage.compute_weekly_changes(
        coverage.build_active_history(Warehouse.of(spark, source)["product_coverage"])
    )


def coverage_merged(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    products: Sequence[str] = ("dashboard", "subscription"),
) -> DataFrame:
    """Publish the current companies of several products as one list, flagging those that are also backtested."""
    warehouse = Warehouse.of(spark, source)
    merged = coverage.merge_product_coverage(
        warehouse["product_coverage"], products, warehouse["coverage"]
    )
    return OutputFolder(spark, output).publish("coverage_merged", merged)


def coverage_fiscal_calendar(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return each covered company's last completed quarter, its reporting status and the next quarter's end date."""
    settings = Settings.of(settings)
    covered_companies = Warehouse.of(spark, source)["coverage"]
    schedule = schedule_load(spark, source)
    reported = reported_quarters(spark, source)
    return coverage.build_earnings_calendar(
        covered_companies, schedule, reported, settings.cutoff
    )
