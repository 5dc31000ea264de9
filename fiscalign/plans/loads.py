"""Jobs that keep stored sales and totals up to date. Each is idempotent and safe to restart."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.amounts import total
from fiscalign.functions.dates import month_start
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators import corrections
from fiscalign.operators.arrivals import has_key
from fiscalign.operators.keys import compute_fingerprint
from fiscalign.operators.ledger import get_pending_sales
from fiscalign.operators.sales import MEASURES, add_up, aggregate_period_totals
from fiscalign.plans.parallel import in_parallel
from fiscalign.plans.sales import load_sales_inputs
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.schemas import require_schema
from fiscalign.sources.scratch import materialize
from fiscalign.sources.tables import LOAD_ID_COLUMN
from fiscalign.sources.warehouse import Source, Warehouse


def sales_corrections_merge(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply all corrections, publish the latest row per tab, day and market, and quarantine invalid changes."""
    warehouse = Warehouse.of(spark, source)
    folder = OutputFolder(spark, output)
    changes = warehouse["sales_corrections"]
    latest_sales = corrections.get_latest_sales(warehouse["daily_sales"])
    corrected_sales = corrections.apply_changes(
        latest_sales, corrections.get_latest_changes(changes)
    )
    published_sales, _ = in_parallel(
        spark,
        lambda: folder.publish("corrected_sales", corrected_sales),
        lambda: folder.publish(
            "quarantine/sales_corrections", corrections.get_rejected_changes(changes)
        ),
    )
    return published_sales


class MonthlySales:
    """Daily sales partitioned by calendar month. Each load adds a directory only to the partitions it has rows for."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        folder = OutputFolder(spark, output)
        self.table = folder.table(
            "monthly_sales", partition_by="month_start", by_load=True
        )
        self.quarantine = folder.table("quarantine/monthly_sales", by_load=True)

    def load(self, rows: DataFrame, load_id: str) -> None:
        """Append a batch, including duplicates and late-arriving rows, unless ``load_id`` is already loaded."""
        rows = require_schema(rows, "daily_sales")
        valid_rows = rows.where(has_key()).withColumn(
            "month_start", month_start("date")
        )
        in_parallel(
            rows.sparkSession,
            lambda: self.table.append(valid_rows, load_id),
            lambda: self.quarantine.append(rows.where(~has_key()), load_id),
        )

    def purge(self, where: str) -> DataFrame:
        """Delete the rows matching ``where`` and return the deleted and remaining counts and amounts per month."""

        def aggregate_by_month(
            df: DataFrame, count_col: str, amount_col: str
        ) -> DataFrame:
            return df.groupBy("month_start").agg(
                F.count("*").alias(count_col), total("cs_amount_all").alias(amount_col)
            )

        deleted = materialize(
            aggregate_by_month(
                self.table.read(with_load=True).where(where),
                "n_deleted",
                "cs_amount_deleted",
            )
        )
        self.table.patch(delete_where=where)
        remaining = aggregate_by_month(self.table.read(), "n_rows", "cs_amount")
        return deleted.join(remaining, "month_start", "full").fillna(
            0, ["n_deleted", "n_rows"]
        )

    def summary(self, load_id: str) -> DataFrame:
        """Summarize each monthly partition. ``n_loaded`` counts the rows loaded with ``load_id``."""
        tab_totals = (
            self.table.read(with_load=True)
            .groupBy("month_start", "tab")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col(LOAD_ID_COLUMN) == load_id).alias("n_loaded"),
                *(total(column).alias(name) for name, column in MEASURES.items()),
            )
        )
        return tab_totals.groupBy("month_start").agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_loaded").alias("n_loaded"),
            F.count("*").alias("n_tabs"),
            *(total(name).alias(name) for name in MEASURES),
        )


def monthly_load(
    spark: SparkSession, source: Source, load_id: str, output: str | None = None
) -> DataFrame:
    """Append the source's daily sales to the month-partitioned table, once per ``load_id``, and summarize the table."""
    monthly_sales = MonthlySales(spark, output)
    monthly_sales.load(Warehouse.of(spark, source)["daily_sales"], load_id)
    return monthly_sales.summary(load_id)


def monthly_purge(
    spark: SparkSession, source: Source, where: str, output: str
) -> DataFrame:
    """Delete rows from the month-partitioned table, such as a bad load or tabs withdrawn by a provider.

    ``where`` is a SQL predicate on the sales columns, ``month_start`` and ``load_id``. Its subqueries can reference the
    source's tables by name. Only the month and load directories that contain matching rows are rewritten.
    """
    return MonthlySales(Warehouse.of(spark, source).sql_session(where), output).purge(
        where
    )


def refresh_period_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    loaded_before: date | None = None,
) -> DataFrame:
    """Incrementally update the period totals with sales loaded since the last refresh, and report what changed.

    A ledger, committed atomically with the totals, records each sales file's size, timestamp and processing watermark.
    Only files with unprocessed rows are read, and only the affected fiscal year partitions are rewritten.
    The totals are fully rebuilt if a processed file was restated, compacted or removed, if the calendar or the options
    changed, or if the sales source is not file-based. ``loaded_before`` defers loads that are still being written. Rows
    without ``loaded_at`` raise an error.
    """
    folder = OutputFolder(spark, output)
    table = folder.table("period_sales", partition_by="fiscal_year")
    ledger_dir = folder.path / "_file_ledgers"
    sales, series, periods = load_sales_inputs(spark, source)
    series = materialize(series)
    periods = materialize(periods)
    key_cols = [*SERIES_KEY, "label"]
    fingerprint = compute_fingerprint(series, periods)
    ledger_names = ledger_dir.children()

    last_committed = next(
        (name for name in reversed(ledger_names) if table.has_write(name)), ""
    )
    previous_ledger = (
        spark.read.parquet(str(ledger_dir / last_committed))
        if last_committed.endswith(fingerprint)
        else None
    )
    pending = get_pending_sales(sales, previous_ledger, loaded_before or date.max)
    ledger_path = ledger_dir / f"{len(ledger_names):06d}-{fingerprint}"
    pending.ledger.write.parquet(str(ledger_path))

    new_totals = materialize(
        aggregate_period_totals(pending.rows, series, periods).select(
            *key_cols, "fiscal_year", "n_rows", *MEASURES
        )
    )
    partitions = None if pending.starts_over else table.touched_by(new_totals)
    old_totals = (
        table.read(partitions) if table.exists() else new_totals.limit(0)
    ).select(*key_cols, "n_rows", "cs_amount")
    old_totals = materialize(
        old_totals.toDF(*key_cols, "n_rows_before", "cs_amount_before")
    )
    if pending.starts_over:
        table.replace(new_totals, ledger_path.name)
    else:
        table.merge(new_totals, add_up, ledger_path.name)

    is_rewritten = (
        F.lit(True)
        if partitions is None
        else F.col("fiscal_year").isin([year for (year,) in partitions])
    )
    before_cols = {f"{name}_before": F.col(name) for name in ("n_rows", "cs_amount")}
    unaffected_totals = table.read().where(~is_rewritten).withColumns(before_cols)
    comparison = (
        table.read()
        .where(is_rewritten)
        .join(old_totals, key_cols, "left")
        .unionByName(unaffected_totals)
    )
    is_unchanged = F.expr("n_rows = n_rows_before AND cs_amount <=> cs_amount_before")
    status = (
        F.when(F.col("n_rows_before").isNull(), "new")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return comparison.select(
        *key_cols, "n_rows", "cs_amount", "cs_amount_before", status.alias("status")
    )
