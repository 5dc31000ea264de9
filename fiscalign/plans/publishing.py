"""Publish reports as catalog tables so that analysts and their workbooks can query them by name instead of by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.names import PARENT_COL
from fiscalign.plans.report_builder import ReportBuilder, union_by_name
from fiscalign.plans.reports import (
    PUBLISHED_TABLES,
    REPORT_TABLES,
    STAGED_SALES,
    publish_reports,
)
from fiscalign.session import clone_session
from fiscalign.settings import Settings
from fiscalign.sources.catalog import SCHEMA_PREFIX
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse

TABLE_STATS_SCHEMA = (
    "table_name string, n_rows bigint, n_parents bigint, amount decimal(38,10)"
)
AMOUNT_COLUMNS = dict.fromkeys(REPORT_TABLES, "current_transaction_amount_adjusted") | {
    STAGED_SALES: "cs_amount_all"
}

# DuckDB SQL equivalent of the warehouse_publish result. Expects each published table to be registered by name.
PUBLISHED_STATS_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, count(DISTINCT parent_merchant) AS n_parents,"
    f" sum({AMOUNT_COLUMNS.get(name, 'NULL')})::DECIMAL(38, 10) AS amount FROM {name}"
    for name in PUBLISHED_TABLES
)


def warehouse_publish(
    spark: SparkSession, source: Source, schema: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the twelve reports and their four intermediate tables to ``schema``, and return statistics for each.

    Each table is replaced atomically: readers see either the complete old version or the complete new one, even if the
    run is interrupted. An interrupted run can simply be restarted. Other tables in the schema are not modified.
    """
    builder = ReportBuilder(Warehouse.of(spark, source), settings)
    publish_reports(builder, OutputFolder(spark, SCHEMA_PREFIX + schema))
    return spark.createDataFrame(
        _collect_table_stats(clone_session(spark), schema), TABLE_STATS_SCHEMA
    )


def _collect_table_stats(reader_session: SparkSession, schema: str) -> list[tuple]:
    """Collect each table's row count, company count and total amount, reading it by name through the catalog."""

    def select_amounts(name: str) -> DataFrame:
        amount = F.col(AMOUNT_COLUMNS[name]) if name in AMOUNT_COLUMNS else F.lit(None)
        columns = (
            F.lit(name).alias("table_name"),
            PARENT_COL,
            amount.cast("decimal(38,10)").alias("amount"),
        )
        return reader_session.table(f"{schema}.{name}").select(*columns)

    grouped = union_by_name(map(select_amounts, PUBLISHED_TABLES)).groupBy("table_name")
    stats = grouped.agg(
        F.count("*"), F.count_distinct(PARENT_COL), F.sum("amount")
    ).collect()
    stats_by_table = {row.table_name: tuple(row) for row in stats}
    return [stats_by_table.get(name, (name, 0, 0, None)) for name in PUBLISHED_TABLES]
