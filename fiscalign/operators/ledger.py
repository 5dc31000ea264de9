"""Find unprocessed sales rows by comparing file listings instead of scanning the sales data."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.operators.arrivals import loaded_before

FILE = ["path", "length", "modificationTime"]


class PendingSales(NamedTuple):
    """The ``rows`` to process, whether they are a full refresh, and the ``ledger`` after processing them.

    The ledger has one row per file, with its last processed load date and its first deferred load date.
    """

    rows: DataFrame
    starts_over: bool
    ledger: DataFrame


def get_pending_sales(
    sales: DataFrame, ledger: DataFrame | None, until: date
) -> PendingSales:
    """Return the unprocessed sales loaded before ``until``, or a full refresh if ``ledger`` is missing or invalid."""
    try:
        path, input_files = (
            sales.metadataColumn("_metadata").file_path,
            sales.inputFiles(),
        )
    except AnalysisException:
        path, input_files = F.lit(""), []
    files = sales.sparkSession.read.format("binaryFile").load(
        [*map(unquote, input_files)]
    )
    files = files.select(F.col("_metadata.file_path").alias("path"), *FILE[1:])
    is_due = loaded_before(until)
    load_date = F.col("loaded_at").cast("date")

    def select_load_dates(df: DataFrame) -> DataFrame:
        return df.select(
            path, F.when(is_due, load_date), F.when(~is_due, load_date)
        ).toDF("path", "due", "held")

    if not input_files or ledger is None or not _is_ledger_valid(ledger, files, until):
        return PendingSales(
            sales.where(is_due), True, _build_ledger(files, select_load_dates(sales))
        )

    # Safe to collect: these are a subset of the file names that Spark has already listed to plan the scan.
    file_status = files.join(
        ledger.select("path", "held_from", F.lit(True).alias("is_known")),
        "path",
        "left",
    )
    pending_files = file_status.where(
        F.col("is_known").isNull() | (F.col("held_from") < until)
    ).collect()
    resume_date = min(
        (row.held_from for row in pending_files if row.is_known), default=until
    )
    is_unprocessed = path.isin(
        [row.path for row in pending_files if not row.is_known]
    ) | (load_date >= resume_date)
    scanned = sales.where(path.isin([row.path for row in pending_files]))
    prior_dates = ledger.select(
        "path", "counted_to", F.when(F.col("held_from") >= until, F.col("held_from"))
    )
    return PendingSales(
        scanned.where(is_due & is_unprocessed),
        False,
        _build_ledger(files, select_load_dates(scanned).union(prior_dates)),
    )


def _build_ledger(files: DataFrame, load_dates: DataFrame) -> DataFrame:
    progress = load_dates.groupBy("path").agg(
        F.max("due").alias("counted_to"), F.min("held").alias("held_from")
    )
    return files.join(progress, "path", "left")


def _is_ledger_valid(ledger: DataFrame, files: DataFrame, until: date) -> bool:
    """Check that the ledger is non-empty, its files are unchanged, and all processed rows were loaded before ``until``."""
    stale_entries = ledger.join(files, FILE, "left_anti").unionByName(
        ledger.where(F.col("counted_to") >= until)
    )
    return not ledger.isEmpty() and stale_entries.isEmpty()
