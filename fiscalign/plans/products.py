"""Weekly (Thursday) delivery of the final reports to each data product, filtered to the companies it covers."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalign.functions.literals import nested_literal
from fiscalign.functions.names import PARENT_COL, folder_name
from fiscalign.operators.coverage import get_current_companies
from fiscalign.operators.joins import broadcast_if_small
from fiscalign.plans.parallel import in_parallel
from fiscalign.plans.report_builder import ReportBuilder
from fiscalign.plans.reports import REPORT_TABLES, publish_reports, union_reports
from fiscalign.settings import Settings
from fiscalign.sources.delimited import read_typed, write_file_per_folder
from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse

# Lapping reports are excluded because they are only inputs to the calendar-shift reports.
DELIVERED_REPORTS = [
    name for name, (_, kind) in REPORT_TABLES.items() if kind != "lapping"
]
PRODUCTS_FILE = "products.json"


def product_delivery(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
    reports: str | None = None,
    delivery_date: date | None = None,
) -> DataFrame:
    """Deliver ten reports to each product as ``delivery_<date>/<product>/<report>.csv``, and return the delivered rows.

    ``reports`` is the folder or schema containing the published reports. If omitted, they are first published to
    ``output``. ``delivery_date`` is used only to name the delivery and defaults to the Thursday after the cutoff.
    Rerunning a delivery overwrites only that date's files.
    """
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    folder = OutputFolder(spark, output)
    if reports is None:
        publish_reports(ReportBuilder(warehouse, settings), folder)
    reports_folder = OutputFolder(spark, reports or folder)
    tables = {name: reports_folder.table(name).read() for name in DELIVERED_REPORTS}
    target = (
        folder.path
        / f"delivery_{delivery_date or settings.cutoff + timedelta(1):%Y%m%d}"
    )
    deliver_reports(
        tables, get_current_companies(warehouse["product_coverage"]), target
    )
    delivered_rows = union_reports(
        {name: read_report(target, name, df.schema) for name, df in tables.items()}
    )
    return delivered_rows.select("product", *delivered_rows.drop("product").columns)


def deliver_reports(
    reports: Mapping[str, DataFrame], coverage: DataFrame, target: SharedPath
) -> None:
    """Write one file per report and ``product`` in ``coverage``, in display order, including header-only files.

    Files are staged and published only once all are complete. A product name that is not a valid folder name is
    replaced with its hash, and ``products.json`` maps each folder to its product.
    """
    coverage = broadcast_if_small(
        coverage.select(
            PARENT_COL, "product", folder_name(F.col("product")).alias("folder")
        )
    )
    product_by_folder = dict(coverage.select("folder", "product").distinct().collect())
    staging_dir = target.draft()
    sort_cols = F.asc_nulls_last("order_id"), PARENT_COL, "merchant", "current_label"

    def write_report(name: str) -> None:
        df = (
            reports[name]
            .join(coverage, PARENT_COL)
            .select(*reports[name].columns, "folder")
        )
        work_dir = target.sibling("_work") / target.name / uuid4().hex
        write_file_per_folder(
            df,
            sort_cols,
            {
                folder: staging_dir / folder / f"{name}.csv"
                for folder in product_by_folder
            },
            work_dir,
        )

    in_parallel(target.spark, *(partial(write_report, name) for name in reports))
    (staging_dir / PRODUCTS_FILE).create_text(
        json.dumps(product_by_folder, sort_keys=True)
    )
    staging_dir.supersede(target)


def read_report(delivery_dir: SharedPath, name: str, schema: StructType) -> DataFrame:
    """Read one delivered report across all products, appending a ``product`` column."""
    product_by_folder = json.loads((delivery_dir / PRODUCTS_FILE).read_text())
    df = read_typed(
        delivery_dir.spark,
        [delivery_dir / folder / f"{name}.csv" for folder in product_by_folder],
        schema,
    )
    folder_col = F.element_at(
        F.split(df.metadataColumn("_metadata").file_path, "/"), -2
    )
    return df.withColumn(
        "product", nested_literal(product_by_folder, "map<string, string>")[folder_col]
    )
