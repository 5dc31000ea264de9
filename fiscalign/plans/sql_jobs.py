"""Run analyst-supplied SQL against the input tables: a single query, or a folder of build and validation scripts."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping
from functools import partial
from uuid import uuid4

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from fiscalign.plans.progress import FinishedStep, ProgressTracker
from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scripts import list_scripts, split_statements
from fiscalign.sources.warehouse import Source, Warehouse

_TABLE_DETAILS = ("location", "provider", "partition_columns")

# Pre-aggregate sales by tab and month to avoid shuffling raw rows through the join.
MONTHLY_SALES_BY_FORMAT = """
    WITH tab_months AS (
        SELECT tab, CAST(DATE_TRUNC('month', date) AS DATE) AS month_start,
               COUNT(*) AS n_rows, SUM(cs_amount_all) AS cs_amount
        FROM daily_sales
        WHERE date IS NOT NULL
        GROUP BY 1, 2
    )
    SELECT o.format, m.month_start, CAST(SUM(m.n_rows) AS BIGINT) AS n_rows, COUNT(DISTINCT m.tab) AS n_tabs,
           CAST(SUM(m.cs_amount) AS DECIMAL(30, 10)) AS cs_amount
    FROM tab_months m
    JOIN report_options o ON o.tab = m.tab
    WHERE o.format IS NOT NULL
    GROUP BY o.format, m.month_start
"""


def warehouse_query_fetch(
    spark: SparkSession,
    source: Source,
    sql: str = MONTHLY_SALES_BY_FORMAT,
    jdbc_options: str = "",
) -> DataFrame:
    """Run a query on the remote warehouse if a connection is configured, otherwise on the input tables.

    Large remote results use a partitioned read. ``jdbc_options`` holds per-query options as ``name=value&name=value``;
    set ``numPartitions=1`` for non-deterministic queries.
    """
    warehouse = Warehouse.of(spark, source)
    if warehouse.connection is not None:
        return warehouse.connection.query(spark, sql, jdbc_options)
    return warehouse.sql_session(sql).sql(sql)


def sql_batch(
    spark: SparkSession,
    source: Source,
    scripts: str,
    output: str | None = None,
    exclude: Collection[str] = (),
    resume: bool = False,
) -> DataFrame:
    """Run the SQL files in folder ``scripts`` in name order, and return each one's position and duration in seconds."""
    finished_steps = SqlBatch(Warehouse.of(spark, source), scripts, output).run(
        exclude, resume
    )
    return spark.createDataFrame(
        finished_steps, "position int, script string, seconds double"
    )


class ScriptError(RuntimeError):
    """Raised when a statement in a batch fails. ``script`` is the name of the file containing it."""

    def __init__(self, script: str, cause: Exception):
        super().__init__(f"{script} failed: {cause}")
        self.script = script


class SqlBatch:
    """Runs a folder of Spark SQL scripts that reference the warehouse's inputs and additional tables by name.

    The tables they create are stored under ``output``, in a database dedicated to that folder, so table names
    never collide with those of another batch.
    """

    def __init__(
        self, warehouse: Warehouse, scripts: object, output: object | None = None
    ):
        self._warehouse = warehouse
        self._scripts = SharedPath(warehouse.spark, scripts)
        self._output = OutputFolder(warehouse.spark, output).path
        self.database = f"batch_{hashlib.sha256(self._output.qualified().encode()).hexdigest()[:16]}"

    def run(
        self,
        exclude: Collection[str] = (),
        resume: bool = False,
        variables: Mapping[str, object] | None = None,
    ) -> list[FinishedStep]:
        """Run the scripts one statement at a time and stop at the first error. Nothing is rolled back.

        With ``resume``, scripts completed by an interrupted run are skipped and the failed one is rerun from the start.
        ``variables`` are declared as SQL session variables.
        """
        sql_by_script = {
            script.name: script.read_text()
            for script in list_scripts(self._scripts, exclude)
        }
        session = self._warehouse.sql_session(" ".join(sql_by_script.values()))
        self._open_database(session)
        for name, value in (variables or {}).items():
            session.sql(f"DECLARE VARIABLE {name} = :value", {"value": value})
        steps = {
            name: partial(self._run_script, session, name, text)
            for name, text in sql_by_script.items()
        }
        return ProgressTracker(self._output / "_progress" / self._scripts.name).run(
            steps, resume
        )

    def table(self, name: str) -> DataFrame:
        """Refresh and return a table created by the scripts."""
        spark = self._warehouse.spark
        qualified_name = f"{self.database}.{name}"
        spark.catalog.refreshTable(qualified_name)
        return spark.table(qualified_name)

    def _run_script(self, session: SparkSession, name: str, text: str) -> None:
        try:
            for statement in split_statements(text):
                result = session.sql(statement)
                # Commands run eagerly, but queries are lazy. Force evaluation so a failed check also fails the batch.
                if not result.isLocal():
                    result.write.format("noop").mode("append").save()
        except (PySparkException, ValueError) as error:
            raise ScriptError(name, error) from error
        finally:
            self._note_tables(session, text)

    def _open_database(self, session: SparkSession) -> None:
        """Set the batch's database as the current database, creating it if needed.

        Without a metastore the catalog is lost on exit, so tables are re-registered. Views are not restored.
        """
        if not session.catalog.databaseExists(self.database):
            location = self._output / "tables" / uuid4().hex
            session.sql(
                f"CREATE DATABASE {self.database} LOCATION :folder",
                {"folder": location.qualified()},
            )
            for name, metadata in self._noted_tables().items():
                session.catalog.createTable(
                    f"{self.database}.{name}",
                    metadata["location"],
                    metadata["provider"],
                )
                if metadata["partition_columns"]:
                    session.catalog.recoverPartitions(f"{self.database}.{name}")
        session.catalog.setCurrentDatabase(self.database)

    def _note_tables(self, session: SparkSession, script_text: str) -> None:
        """Record table locations in a manifest. Only new tables or those named in ``script_text`` can have moved."""
        previous_manifest = self._noted_tables()
        manifest = {}
        for table_row in session.sql(f"SHOW TABLES IN {self.database}").collect():
            if (
                table_row.tableName in previous_manifest
                and table_row.tableName not in script_text.lower()
            ):
                manifest[table_row.tableName] = previous_manifest[table_row.tableName]
            elif not table_row.isTemporary:
                (describe_row,) = session.sql(
                    f"DESCRIBE EXTENDED {self.database}.{table_row.tableName} AS JSON"
                ).collect()
                metadata = json.loads(describe_row[0])
                if "location" in metadata:
                    manifest[table_row.tableName] = {
                        key: metadata.get(key) for key in _TABLE_DETAILS
                    }
        if manifest != previous_manifest:
            manifest_dir = self._output / "_tables"
            (manifest_dir / f"{len(manifest_dir.children()):06d}.json").create_text(
                json.dumps(manifest)
            )

    def _noted_tables(self) -> dict[str, dict]:
        manifest_dir = self._output / "_tables"
        manifest_files = [
            name for name in manifest_dir.children() if name.endswith(".json")
        ]
        return (
            json.loads((manifest_dir / manifest_files[-1]).read_text())
            if manifest_files
            else {}
        )
