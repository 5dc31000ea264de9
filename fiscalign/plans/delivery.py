"""Jobs that validate reports before delivery and list restated amounts."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.names import PARENT_COL
from fiscalign.operators import revisions
from fiscalign.operators.joins import prefilter_by_keys, semi_join
from fiscalign.operators.sales import map_tabs_to_series
from fiscalign.plans.parallel import in_parallel
from fiscalign.plans.report_builder import ReportBuilder, union_by_name
from fiscalign.plans.reports import REPORT_TABLES, publish_reports
from fiscalign.plans.sql_jobs import SqlBatch
from fiscalign.settings import Settings
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse

STANDARD_CHECKS = f"file:{Path(__file__).resolve().with_name('delivery_checks')}"

# DuckDB SQL equivalent of report_revisions. Expects one table of unioned reports per version.
REPORT_REVISIONS_SQL = """
WITH amounts AS (
    FROM (SELECT 'old' AS version, * FROM old_reports
          UNION ALL SELECT 'middle', * FROM middle_reports
          UNION ALL SELECT 'new', * FROM new_reports)
    UNPIVOT INCLUDE NULLS (amount FOR amount_column IN (COLUMNS('_transaction_amount')))
), compared AS (
    SELECT report, method_flag, parent_merchant, merchant, current_label, amount_column,
           CASE WHEN NOT bool_or(version = 'old') THEN 'added'
                WHEN NOT bool_or(version = 'new') THEN 'removed' ELSE 'restated' END AS status,
           max(amount) FILTER (version = 'old') AS old_amount, max(amount) FILTER (version = 'new') AS new_amount,
           coalesce(max(amount) FILTER (version = 'middle'), 0) - coalesce(old_amount, 0) AS late_change,
           coalesce(new_amount, 0) - coalesce(old_amount, 0) - late_change AS correction_change
    FROM amounts GROUP BY 1, 2, 3, 4, 5, 6 HAVING bool_or(version <> 'middle')
)
SELECT * FROM compared WHERE status <> 'restated' OR old_amount IS DISTINCT FROM new_amount
"""


def published_report_checks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
    scripts: str = STANDARD_CHECKS,
    result: str = "report_checks",
) -> DataFrame:
    """Publish the twelve reports, run a folder of SQL checks on them, and return the output table named by ``result``.

    Scripts can query the reports, the inputs and the source's additional tables by name, and read the data cutoff from
    the ``cutoff`` variable. The standard checks count each report's rows with a missing display name, an invalid amount,
    or a company that is not active in ``delivery_list``. That table defaults to the product coverage.
    """
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    folder = OutputFolder(spark, output)
    publish_reports(ReportBuilder(warehouse, settings), folder)
    table_locations = {name: folder.table(name).location for name in REPORT_TABLES}
    if scripts == STANDARD_CHECKS and "delivery_list" not in warehouse.further_tables:
        table_locations["delivery_list"] = warehouse.location("product_coverage")
    batch = SqlBatch(
        warehouse.with_further_tables(table_locations), scripts, folder.path / "checks"
    )
    batch.run(variables={"cutoff": settings.cutoff})
    return batch.table(result)


def report_revisions(
    spark: SparkSession,
    source: Source,
    settings: Settings | None = None,
    earlier_run: date | None = None,
) -> DataFrame:
    """List the report amounts revised since an earlier run, splitting each change into late rows and corrections.

    ``earlier_run`` is the exclusive upper bound on the load time of that run's sales: a date, or also a datetime when
    called from Python. It defaults to Monday of the run week. Sales are read and joined to their periods once for all
    three versions.
    """
    warehouse = Warehouse.of(spark, source)
    builder = ReportBuilder(warehouse, settings)
    run_date = builder.settings.run_date
    earlier_run = earlier_run or run_date - timedelta(run_date.weekday())
    tabs = materialize(
        semi_join(
            map_tabs_to_series(builder.options), builder.marked.select(PARENT_COL)
        ).select("tab")
    )
    sales, changes = (
        prefilter_by_keys(warehouse[name], tabs)
        for name in ("daily_sales", "sales_corrections")
    )
    versions = revisions.build_sales_versions(sales, changes, earlier_run)
    windows = builder.window_sales()
    totals = materialize(
        windows.combine(
            revisions.explode_versions(
                windows.segments(versions, revisions.SALES_VERSIONS)
            )
        )
    )

    def compute_report_amounts(version: str) -> DataFrame:
        reports = builder.build(
            totals=totals.where(F.col("version") == version).drop("version")
        )
        return materialize(
            union_by_name(
                revisions.select_report_amounts(df, kind, version)
                for (_, kind), df in reports.items()
            )
        )

    version_amounts = in_parallel(
        spark,
        *(partial(compute_report_amounts, name) for name in revisions.SALES_VERSIONS),
    )
    return revisions.find_revised_amounts(union_by_name(version_amounts))
