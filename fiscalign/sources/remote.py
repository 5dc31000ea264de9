"""JDBC access to a remote warehouse. The URL and credentials are never hardcoded."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession

from fiscalign.sources.slices import ALL_ROWS, Dialect, Relation, build_slice_predicates

ENVIRONMENT_PREFIX = "FISCALIGN_JDBC_"
READER_DEFAULTS = {"fetchsize": "10000", "prefertimestampntz": "true"}
PARTITION_OPTIONS = ("partitioncolumn", "lowerbound", "upperbound", "numpartitions")
# PostgreSQL expressions for days and microseconds since 1970-01-01.
SINCE_EPOCH_SQL = {
    "date": "{} - DATE '1970-01-01'",
    "timestamp_ntz": "CAST(EXTRACT(EPOCH FROM {}) AS DECIMAL(20, 6)) * 1000000",
    "timestamp": "CAST(EXTRACT(EPOCH FROM {}) AS DECIMAL(20, 6)) * 1000000",
}
# Nine-digit MD5-based hash, keyed by JDBC subprotocol. Cast to TEXT because Spark also reads UUIDs and enums as strings.
TEXT_HASH_SQL = dict.fromkeys(
    ("postgresql", "redshift"),
    "CAST(TRANSLATE(LEFT(MD5(CAST({} AS TEXT)), 9), 'abcdef', '012345') AS INTEGER)",
)


@dataclass(frozen=True)
class JdbcConnection:
    """Connection options for Spark's JDBC data source, such as ``url``, ``user`` and ``password``.

    ``since_epoch`` is used only for control totals; override it for warehouses with different date arithmetic.
    Warehouses not in ``TEXT_HASH_SQL`` need a ``text_hash``, such as ``CRC32({})``, to partition reads by string columns.
    """

    options: Mapping[str, str] = field(repr=False)
    since_epoch: Mapping[str, str] = field(
        default_factory=SINCE_EPOCH_SQL.copy, repr=False
    )
    text_hash: str | None = field(default=None, repr=False)
    # Slice predicates also cover rows added later, so they are computed once per query and cached.
    _slices: dict[tuple[str, str], list[str]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> JdbcConnection | None:
        """Build a connection from ``FISCALIGN_JDBC_<OPTION>`` variables. Return None if ``FISCALIGN_JDBC_URL`` is unset."""
        names = [name for name in environment if name.startswith(ENVIRONMENT_PREFIX)]
        options = {
            name.removeprefix(ENVIRONMENT_PREFIX).lower(): environment[name]
            for name in names
        }
        return cls(options) if "url" in options else None

    def reader_options(self, sql: str, query_options: str = "") -> dict[str, str]:
        """Build the JDBC reader options for ``sql``, wrapping it as a derived table, the only form Spark can partition."""
        option_pairs = [
            *self.options.items(),
            *parse_qsl(query_options, strict_parsing=True),
        ]
        options = {name.lower(): value for name, value in option_pairs}
        return {
            **READER_DEFAULTS,
            **options,
            "dbtable": f"({_strip_sql_terminator(sql)}\n) fetched",
        }

    def relation(
        self, spark: SparkSession, sql: str, query_options: str = ""
    ) -> Relation:
        """Wrap ``sql`` in a ``Relation`` that pushes aggregations and filters down to the warehouse."""
        dialects = getattr(
            spark.sparkContext._jvm, "org.apache.spark.sql.jdbc.JdbcDialects"
        )
        url = self.options["url"]
        text_hash = self.text_hash or TEXT_HASH_SQL.get(
            url.removeprefix("jdbc:").partition(":")[0]
        )
        dialect = Dialect(
            dialects.get(url).quoteIdentifier, self.since_epoch, text_hash
        )
        return Relation(
            _strip_sql_terminator(sql),
            lambda query: self._fetch(spark, query, query_options, [ALL_ROWS]),
            dialect,
        )

    def query(
        self, spark: SparkSession, sql: str, query_options: str = ""
    ) -> DataFrame:
        """Read the result of ``sql``, written in the remote dialect, preserving its column names and types.

        Large results are read in parallel, using partition bounds computed from statistics queried in the warehouse.
        ``query_options`` holds per-query overrides as ``name=value&name=value``: ``partitionColumn`` lists the partition
        columns and ``numPartitions`` sets the partition count. Also passing ``lowerBound`` and ``upperBound`` skips the
        statistics queries. Each partition reruns the query, so non-deterministic queries need ``numPartitions=1``.
        """
        options = self.reader_options(sql, query_options)
        if "lowerbound" in options:
            return spark.read.format("jdbc").load(**options)
        if (sql, query_options) not in self._slices:
            columns = options.get("partitioncolumn", "").replace(",", " ").split()
            n_partitions = options.get("numpartitions")
            relation = self.relation(spark, sql, query_options)
            self._slices[sql, query_options] = build_slice_predicates(
                relation, columns, n_partitions and int(n_partitions)
            )
        return self._fetch(spark, sql, query_options, self._slices[sql, query_options])

    def _fetch(
        self, spark: SparkSession, sql: str, query_options: str, predicates: list[str]
    ) -> DataFrame:
        """Read ``sql`` over JDBC with one partition per predicate."""
        options = self.reader_options(sql, query_options)
        properties = {
            name: value
            for name, value in options.items()
            if name not in ("url", "dbtable", *PARTITION_OPTIONS)
        }
        return spark.read.jdbc(
            options["url"],
            options["dbtable"],
            predicates=predicates,
            properties=properties,
        )


def _strip_sql_terminator(sql: str) -> str:
    return sql.strip().rstrip(";")
