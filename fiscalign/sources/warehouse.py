"""Resolve and read the input tables of a run."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from functools import lru_cache
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fiscalign.session import clone_session
from fiscalign.sources.catalog import SCHEMA_PREFIX
from fiscalign.sources.delimited import read_delimited, write_delimited
from fiscalign.sources.files import SharedPath
from fiscalign.sources.remote import JdbcConnection
from fiscalign.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from fiscalign.sources.slices import Relation

DELIMITED_SUFFIXES = (".csv", ".psv", ".txt")
STREAM_BATCH_BYTES = 64 * 2**30


class Warehouse:
    """Input tables by name, each validated against its declared schema.

    Table ``name`` resolves to the Parquet file or directory ``<folder>/<name>.parquet``, or to the catalog table of that
    name if ``folder`` is ``schema:<schema>``, unless overridden in ``locations``. A location is a Parquet path, a
    pipe-delimited file (``.csv``, ``.psv``, ``.txt``), ``table:<name>`` in Spark's catalog or ``remote:<name>`` read via
    ``connection``. Per-table JDBC options are given as a query string: ``remote:sales?numPartitions=200``.
    ``further_tables`` maps additional table names to locations, which SQL can query without schema validation.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | PathLike | None = None,
        locations: Mapping[str, str] | None = None,
        connection: JdbcConnection | None = None,
        further_tables: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.locations = dict(locations or {})
        self.connection = connection or JdbcConnection.from_environment()
        self.further_tables = dict(further_tables or {})
        self._given: dict[str, DataFrame] = {}
        unknown_tables = sorted(self.locations.keys() - INPUT_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"unknown input table(s): {', '.join(unknown_tables)}")

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Warehouse:
        """Return ``source`` if it is already a warehouse, otherwise create one for that location."""
        return source if isinstance(source, cls) else cls(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        return conform_to_schema(
            (
                self._given[name]
                if name in self._given
                else self._read(self.spark, self.location(name))
            ),
            name,
        )

    def as_written(self, name: str) -> DataFrame:
        """Read an input, flagging delimited records with extra fields for quarantine instead of rejecting them."""
        if name in self._given:
            return self[name]
        return conform_to_schema(
            self._read(self.spark, self.location(name), flag_surplus=True), name
        )

    def at_source(self, name: str) -> Relation:
        """Return the raw source table. With a connection, the location defaults to ``remote:<name>``."""
        configured_location = {**self.further_tables, **self.locations}.get(name)
        location = str(
            configured_location
            or (f"remote:{name}" if self.connection else self.location(name))
        )
        if location.startswith("remote:"):
            sql, options = self._remote_query(location)
            return self.connection.relation(self.spark, sql, options)
        return Relation.of(self._read(self.spark, location))

    def with_inputs(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with the named inputs overridden by the given DataFrames. Applies to batch jobs only."""
        warehouse = copy(self)
        warehouse._given = self._given | overrides
        return warehouse

    def with_further_tables(self, locations: Mapping[str, str]) -> Warehouse:
        """Return a copy with additional tables available to SQL queries."""
        warehouse = copy(self)
        warehouse.further_tables = {**self.further_tables, **locations}
        return warehouse

    def location(self, name: str) -> str:
        if name in self.locations:
            return str(self.locations[name])
        if self.folder is None:
            raise KeyError(f"no location was given for {name}")
        if str(self.folder).startswith(SCHEMA_PREFIX):
            return f"table:{self.folder.removeprefix(SCHEMA_PREFIX)}.{name}"
        return f"{self.folder}/{name}.parquet"

    def stream(self, name: str, max_batch_bytes: int = STREAM_BATCH_BYTES) -> DataFrame:
        """Read a table's Parquet files as a stream, with a soft limit of ``max_batch_bytes`` per micro-batch."""
        path = SharedPath(self.spark, self.location(name))
        if path.is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = path.sibling(f"{{{path.name}}}")
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # By default Spark ignores files modified more than a week before the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(str(path))

    def sql_session(self, sql: str) -> SparkSession:
        """Return an isolated session with a temp view for each table in ``sql``. The caller's views are unaffected."""
        session = clone_session(self.spark)
        for name in INPUT_SCHEMAS:
            if name in sql.lower() and self._holds(name):
                conform_to_schema(
                    self._read(session, self.location(name)), name
                ).createTempView(name)
        for name, location in self.further_tables.items():
            if name.lower() in sql.lower():
                self._read(session, str(location)).createOrReplaceTempView(name)
        return session

    def _holds(self, name: str) -> bool:
        if name in self.locations or self.folder is None:
            return name in self.locations
        scheme, _, table = (location := self.location(name)).partition(":")
        return (
            self.spark.catalog.tableExists(table)
            if scheme == "table"
            else SharedPath(self.spark, location).exists()
        )

    def _remote_query(self, location: str) -> tuple[str, str]:
        if self.connection is None:
            raise ValueError(f"{location} needs connection settings")
        table, _, options = location.removeprefix("remote:").partition("?")
        return f"SELECT * FROM {table}", options

    def _read(
        self, session: SparkSession, location: str, flag_surplus: bool = False
    ) -> DataFrame:
        scheme, _, name = location.partition(":")
        if scheme == "table":
            return session.table(name)
        if scheme == "remote":
            sql, options = self._remote_query(location)
            return self.connection.query(session, sql, options)
        if location.endswith(DELIMITED_SUFFIXES):
            return read_delimited(session, location, flag_surplus)
        schema = _parquet_schema(
            self.spark, location, SharedPath(self.spark, location).modified_at()
        )
        return session.read.schema(schema).parquet(location)


Source = Warehouse | str | PathLike


def save(df: DataFrame, location: str) -> None:
    """Export ``df`` as a new catalog table (``table:<name>``), delimited text or Parquet."""
    if location.startswith("table:"):
        df.write.saveAsTable(location.removeprefix("table:"))
    elif location.endswith(DELIMITED_SUFFIXES):
        write_delimited(df, SharedPath(df.sparkSession, location))
    else:
        df.write.parquet(location)


@lru_cache(maxsize=256)
def _parquet_schema(
    spark: SparkSession, path: str, modified_at: int | None
) -> StructType:
    """Infer the Parquet schema. This triggers a Spark job, so the result is cached until ``modified_at`` changes."""
    return spark.read.parquet(path).schema
