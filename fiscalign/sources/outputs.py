"""Job output destinations: a directory or a schema in the Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fiscalign.sources.catalog import SCHEMA_PREFIX, CatalogTable, open_schema
from fiscalign.sources.files import SharedPath
from fiscalign.sources.scratch import unique_scratch_path
from fiscalign.sources.tables import StoredTable


class OutputFolder:
    """The destination for a job's tables and files: the path ``output``, or a new scratch directory if it is None.

    ``schema:<name>`` resolves to that schema's location and registers tables in the catalog. Auxiliary tables with a
    directory prefix in their name, such as ``quarantine/<table>``, are stored as plain directories and not registered.
    """

    def __init__(self, spark: SparkSession, output: object | None = None):
        self.spark = spark
        self._output = str(unique_scratch_path(spark) if output is None else output)
        self.schema = (
            self._output.removeprefix(SCHEMA_PREFIX)
            if self._output.startswith(SCHEMA_PREFIX)
            else None
        )
        self.path = (
            SharedPath(spark, self._output)
            if self.schema is None
            else open_schema(spark, self.schema)
        )

    def __str__(self) -> str:
        """Return the ``output`` value that another job can use to write to the same destination."""
        return self._output

    def table(
        self,
        name: str,
        partition_by: str | Sequence[str] | None = None,
        by_load: bool = False,
    ) -> StoredTable:
        if self.schema is None or "/" in name:
            return StoredTable(self.spark, self.path / name, partition_by, by_load)
        return CatalogTable(
            f"{self.schema}.{name}",
            self.path / f"{name}.versions",
            partition_by,
            by_load,
        )

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored data."""
        table = self.table(name, partition_by)
        table.replace(df)
        return table.read()
