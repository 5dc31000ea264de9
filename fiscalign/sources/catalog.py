"""Output tables registered in the Spark catalog, so any session sharing the catalog can query them by name.

Each table version is written to its own directory and never moved. Publishing is a single catalog statement that sets
the table location to that directory. This avoids renaming data files, which requires a copy on object stores, and
readers never see a missing table or a mix of versions. In-flight queries finish on the version they started with.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from fiscalign.session import clone_session
from fiscalign.sources.files import SharedPath
from fiscalign.sources.tables import Rename, StoredTable

SCHEMA_PREFIX = "schema:"


def open_schema(
    spark: SparkSession, schema: str, location: SharedPath | None = None
) -> SharedPath:
    """Return the location of ``schema``. If missing, create it at ``location`` or, by default, in the Spark warehouse."""
    if not spark.catalog.databaseExists(_validate_identifier(schema)):
        location_clause = "" if location is None else "LOCATION :folder"
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}",
            {"folder": location and location.qualified()},
        )
    schema_info = dict(spark.sql(f"DESCRIBE SCHEMA {schema}").collect())
    return SharedPath(spark, schema_info["Location"])


class CatalogTable(StoredTable):
    """A stored table whose location is resolved from the catalog by ``name``, with versions stored under ``versions``.

    Consumers depend on the published schema, so schema changes are rejected until the table is dropped. An existing
    table with the same name that was not published by these jobs is never overwritten.
    """

    def __init__(
        self,
        name: str,
        versions: SharedPath,
        partition_by: str | Sequence[str] | None = None,
        by_load: bool = False,
    ):
        super().__init__(versions.spark, versions, partition_by, by_load)
        self.name = _validate_identifier(name)
        self._versions = versions

    @property
    def location(self) -> str:
        return f"table:{self.name}"

    def exists(self) -> bool:
        self.path = SharedPath(
            self.spark, self._entry().get("location", self._versions)
        )
        return super().exists()

    def _entry(self) -> dict:
        """Return the table's catalog metadata, or an empty dict if it is not registered."""
        if not self.spark.catalog.tableExists(self.name):
            return {}
        return json.loads(
            self.spark.sql(f"DESCRIBE EXTENDED {self.name} AS JSON").collect()[0][0]
        )

    def _new_version(self) -> SharedPath:
        return self._versions / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"

    def _switch_to(self, version: SharedPath, schema: StructType) -> None:
        sql_args = {"folder": version.qualified()}
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION :folder", sql_args)
            return
        session, partition_clause = self.spark, ""
        if self._levels:
            # Metastore-managed partitions keep their own locations, so discover partitions from the table path instead.
            session = clone_session(self.spark)
            partition_clause = f"PARTITIONED BY ({', '.join(self._levels)})"
            session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        session.sql(
            f"CREATE TABLE {self.name} ({schema.toDDL()}) USING parquet {partition_clause} LOCATION :folder",
            sql_args,
        )

    def _rename(self, renames: list[Rename]) -> None:
        super()._rename(renames)
        self.spark.catalog.refreshTable(self.name)

    def _require_replaceable(self, schema: StructType) -> None:
        if self.exists():
            self._require_layout()
            if (
                published_schema := self._schema().simpleString()
            ) != schema.simpleString():
                raise ValueError(
                    f"{self.name} has {published_schema}; drop it to publish {schema.simpleString()}"
                )
        elif self._entry():
            raise FileExistsError(
                f"{self.name} is in the catalog, but was not published by these jobs"
            )


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(
            f"names in the catalog consist of letters, digits and underscores, unlike {name!r}"
        )
    return name
