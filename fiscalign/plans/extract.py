"""Extract input tables from the source warehouse so that report jobs read Parquet instead of querying it again."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fiscalign.plans.parallel import in_parallel
from fiscalign.plans.progress import ProgressTracker
from fiscalign.sources.control_totals import (
    ControlTotal,
    ReconciliationError,
    compute_control_totals,
    reconcile,
)
from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.slices import Relation, build_slice_predicates
from fiscalign.sources.tables import StagedVersion
from fiscalign.sources.warehouse import Source, Warehouse

log = logging.getLogger(__name__)

REPORT_INPUTS = (
    "daily_sales",
    "fiscal_calendar",
    "report_options",
    "coverage",
    "quarter_reported",
    "daily_denom",
)
CONTROL_TOTALS_SCHEMA = "table_name string, column_name string, n_rows bigint, n_nulls bigint, control_total decimal(38,10)"


def warehouse_extract(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tables: Sequence[str] = REPORT_INPUTS,
    slice_columns: Sequence[str] = ("daily_sales.date", "daily_denom.optimized_date"),
    slices: int = 8,
    connections: int = 8,
) -> DataFrame:
    """Extract full tables in parallel slices, reconcile each against its source, and return their control totals.

    Reads from the remote warehouse if a connection is configured. A table listed in ``slice_columns`` (as
    ``table.column``) is split into approximately ``slices`` slices; other tables are split based on their size. At most
    ``connections`` slices are fetched concurrently. Data is not cleaned or cast, and ``output`` can be used as the
    source of any other job.

    Previous extracts are replaced only after all new ones are complete and reconciled. An interrupted job resumes by
    fetching only the missing slices. After a reconciliation failure (e.g. the source changed during the extract), the
    next run starts from scratch.
    """
    warehouse = Warehouse.of(spark, source)
    folder = OutputFolder(spark, output)
    progress = ProgressTracker(folder.path / "_extracts")
    run_parallel = partial(in_parallel, spark, at_once=connections)
    run_dir = progress.open(resume=True)

    def plan_extract(table: str) -> _TableExtract:
        columns = [
            name.removeprefix(f"{table}.")
            for name in slice_columns
            if name.startswith(f"{table}.")
        ]
        return _TableExtract(
            warehouse, table, run_dir / table, columns, slices if columns else None
        )

    extracts = run_parallel(*(partial(plan_extract, table) for table in tables))
    run_parallel(*(fetch for extract in extracts for fetch in extract.missing_slices()))
    try:
        reconciled = run_parallel(
            *(partial(extract.assemble, folder) for extract in extracts)
        )
    except ReconciliationError:
        progress.close(run_dir)
        raise
    run_parallel(*(staged_version.publish for staged_version, _ in reconciled))
    progress.close(run_dir)
    table_totals = zip(tables, (totals for _, totals in reconciled), strict=True)
    rows = [
        (table, column, *metrics)
        for table, totals in table_totals
        for column, metrics in totals.items()
    ]
    return spark.createDataFrame(rows, CONTROL_TOTALS_SCHEMA)


class _TableExtract:
    """Resumable extract of one table. Slice predicates are persisted in ``work_dir`` so that a restart reuses them."""

    def __init__(
        self,
        warehouse: Warehouse,
        table: str,
        work_dir: SharedPath,
        columns: Sequence[str],
        count: int | None,
    ):
        self._table = table
        self._source = warehouse.at_source(table)
        self._work = work_dir
        if not (predicates_path := work_dir / "slices.json").exists():
            predicates_path.create_text(
                json.dumps(build_slice_predicates(self._source, columns, count))
            )
        predicates = json.loads(predicates_path.read_text())
        self._slices = {
            work_dir / f"{index}.fetched": predicate
            for index, predicate in enumerate(predicates)
        }

    def missing_slices(self) -> list[Callable[[], None]]:
        missing_markers = [
            marker_path for marker_path in self._slices if not marker_path.exists()
        ]
        log.info(
            "%s: fetching %d of %d slices",
            self._table,
            len(missing_markers),
            len(self._slices),
        )
        return [partial(self._fetch, marker_path) for marker_path in missing_markers]

    def assemble(
        self, folder: OutputFolder
    ) -> tuple[StagedVersion, dict[str, ControlTotal]]:
        """Stage the slices as the table's next version and reconcile it against the source."""
        slice_paths = [
            str(self._work / marker_path.read_text()) for marker_path in self._slices
        ]
        table = folder.table(self._table if folder.schema else f"{self._table}.parquet")
        staged_version = table.prepare(folder.spark.read.parquet(*slice_paths))
        totals = compute_control_totals(Relation.of(staged_version.read()))
        reconcile(self._table, compute_control_totals(self._source), totals)
        return staged_version, totals

    def _fetch(self, marker_path: SharedPath) -> None:
        """Fetch a slice into a per-attempt directory. Only the attempt named in the marker file is committed."""
        attempt_id = uuid4().hex
        self._source.where(self._slices[marker_path]).rows().write.parquet(
            str(self._work / attempt_id)
        )
        marker_path.create_text(attempt_id)
