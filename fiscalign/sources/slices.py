"""Range-partition a table or query into slices for parallel reads, without caller-supplied bounds.

The source is queried for a column's min and max, then for a histogram over that range. Only aggregates are returned.
Oversized bins are refined in further passes, so neither skew nor an outlier such as a date in the year 9999 puts all
rows in one slice. Regardless of the statistics, the predicates match every value, including null, exactly once: the
first and last ranges are open-ended, and adjacent ranges share a boundary.

String columns are partitioned by an integer hash computed at the source. This keeps the bounds ordered under any
collation and ensures that stored strings are never interpolated into SQL.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import cached_property
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType, StructField

log = logging.getLogger(__name__)

ALL_ROWS = "1 = 1"
# Target slice size when no slice count is given. The count is capped because each slice may open a connection.
ROWS_PER_SLICE = 1_000_000
MAX_SLICES = 64
BINS_PER_SLICE = 8
MAX_HISTOGRAM_PASSES = 5
EPOCH = date(1970, 1, 1)
TEMPORAL_TYPES = ("date", "timestamp_ntz", "timestamp")


@dataclass(frozen=True)
class Dialect:
    """Source-specific SQL for quoting identifiers, converting temporal types to epoch offsets and hashing strings."""

    quote: Callable[[str], str]
    since_epoch: Mapping[str, str]
    text_hash: str | None

    def position(self, field: StructField) -> str:
        """Return the partition key expression for ``field``: an integer hash for strings, otherwise the column itself."""
        column = self.quote(field.name)
        return (
            self.text_hash.format(column)
            if isinstance(field.dataType, StringType)
            else column
        )


SPARK_SQL = Dialect(
    quote=lambda name: "`" + name.replace("`", "``") + "`",
    since_epoch={
        "date": "unix_date({})",
        "timestamp_ntz": "CAST({} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6)) * 1000000",
        "timestamp": "unix_micros({})",
    },
    text_hash="crc32({})",
)


@dataclass(frozen=True)
class Relation:
    """A composable SQL query evaluated at its source. ``ask`` executes arbitrary SQL against that source."""

    sql: str
    ask: Callable[[str], DataFrame]
    dialect: Dialect = SPARK_SQL

    @classmethod
    def of(cls, rows: DataFrame) -> Relation:
        """Wrap a DataFrame as a relation queried with Spark SQL."""
        return cls(
            "SELECT * FROM {rows}", lambda sql: rows.sparkSession.sql(sql, rows=rows)
        )

    @cached_property
    def schema(self) -> StructType:
        return self.rows().schema

    def rows(self) -> DataFrame:
        return self.ask(self.sql)

    def select(self, columns: str, clauses: str = "") -> Relation:
        # The newline terminates any trailing line comment in the subquery.
        return replace(
            self, sql=f"SELECT {columns} FROM ({self.sql}\n) fetched {clauses}"
        )

    def where(self, condition: str) -> Relation:
        return self.select("*", f"WHERE {condition}")


class _HistogramBin(NamedTuple):
    """The min, max and row count between two adjacent bin edges. The min and max are integers or epoch days."""

    low: int
    high: int
    n_rows: int


def build_slice_predicates(
    relation: Relation, columns: Sequence[str] = (), count: int | None = None
) -> list[str]:
    """Build SQL predicates that partition ``relation`` into roughly ``count`` slices of similar size.

    Partition by the first of ``columns``. A skewed value, including null, with more than two slices' worth of rows is
    split by the next column, falling back to the remaining temporal, exact numeric and string columns, in that order.
    """
    fields = _select_slice_fields(relation, columns)
    if count == 1:
        return [ALL_ROWS]
    n_rows = int(relation.select("COUNT(*) AS n_rows").rows().collect()[0][0])
    count = count or min(math.ceil(n_rows / ROWS_PER_SLICE), MAX_SLICES)
    return (
        _split_relation(relation, fields, n_rows / count)
        if min(n_rows, count) > 1
        else [ALL_ROWS]
    )


def build_range_predicates(column: str, bounds: Sequence[str]) -> list[str]:
    """Build a predicate for each range below, between and above the ascending ``bounds``, followed by one for nulls."""
    inner_ranges = [
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    ]
    ranges = (
        [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]
        if bounds
        else [f"{column} IS NOT NULL"]
    )
    return [*ranges, f"{column} IS NULL"]


def _select_slice_fields(
    relation: Relation, preferred: Sequence[str]
) -> list[StructField]:
    dtypes = (
        [IntegralType, DecimalType, StringType]
        if relation.dialect.text_hash
        else [IntegralType, DecimalType]
    )
    temporal_fields = [
        field
        for dtype in TEMPORAL_TYPES
        for field in relation.schema
        if field.dataType.typeName() == dtype
    ]
    other_fields = [
        field
        for dtype in dtypes
        for field in relation.schema
        if isinstance(field.dataType, dtype)
    ]
    candidates = {
        field.name.lower(): field for field in (*temporal_fields, *other_fields)
    }
    if invalid_columns := [
        name for name in preferred if name.lower() not in candidates
    ]:
        raise ValueError(
            f"cannot slice by {', '.join(invalid_columns)}; the usable columns are: {', '.join(candidates)}"
        )
    return [
        candidates[name]
        for name in dict.fromkeys([*map(str.lower, preferred), *candidates])
    ]


def _split_relation(
    relation: Relation, fields: Sequence[StructField], target_rows: float
) -> list[str]:
    if not fields:
        log.warning(
            "one task fetches %s: no usable column tells its rows apart",
            " ".join(relation.sql.split())[:200],
        )
        return [ALL_ROWS]
    field, *remaining_fields = fields
    bins, n_nulls = _build_histogram(relation, field, target_rows)
    end_offsets = accumulate(bin_.n_rows for bin_ in bins)
    slice_by_bin = {
        bin_: (end - bin_.n_rows / 2) // target_rows
        for bin_, end in zip(bins, end_offsets, strict=True)
    }
    bin_groups = [list(group) for _, group in groupby(bins, slice_by_bin.get)]
    slice_sizes = {
        group[0].low: sum(bin_.n_rows for bin_ in group) for group in bin_groups
    } or {0: 0}
    ranges = build_range_predicates(
        relation.dialect.position(field),
        [_to_sql_literal(field, low) for low in list(slice_sizes)[1:]],
    )
    predicates = []
    for predicate, n_rows in zip(ranges, [*slice_sizes.values(), n_nulls], strict=True):
        sub_predicates = (
            _split_relation(relation.where(predicate), remaining_fields, target_rows)
            if n_rows > max(2 * target_rows, 1)
            else []
        )
        predicates += [
            f"{predicate} AND {sub_predicate}" for sub_predicate in sub_predicates
        ] or [predicate]
    return predicates


def _build_histogram(
    relation: Relation, field: StructField, target_rows: float
) -> tuple[list[_HistogramBin], int]:
    """Return histogram bins and the null count, refining until bins fit a slice or hold one value, up to the pass limit."""
    bin_edges: set[int] = set()
    for _ in range(MAX_HISTOGRAM_PASSES):
        bins, n_nulls = _query_bin_stats(relation, field, sorted(bin_edges))
        oversized_bins = [
            bin_ for bin_ in bins if bin_.n_rows > target_rows and bin_.low < bin_.high
        ]
        if not oversized_bins:
            break
        bin_edges = {bin_.low for bin_ in bins[1:]}
        for low, high, n_rows in oversized_bins:
            n_bins = min(
                BINS_PER_SLICE * math.ceil(n_rows / target_rows), high - low + 1
            )
            bin_edges.update(
                low + (high - low + 1) * index // n_bins for index in range(1, n_bins)
            )
    return bins, n_nulls


def _query_bin_stats(
    relation: Relation, field: StructField, cuts: Sequence[int]
) -> tuple[list[_HistogramBin], int]:
    column = relation.dialect.position(field)
    binned = relation.select(
        f"{column} AS v, {_bin_index_sql(column, [_to_sql_literal(field, edge) for edge in cuts])} AS cell"
    )
    aggregated = binned.select(
        "MIN(v) AS low, MAX(v) AS high, COUNT(v) AS n_values, COUNT(*) AS n_rows",
        "GROUP BY cell",
    )
    stats = (
        aggregated.rows()
        .select(
            _to_ordinal(field, "low"), _to_ordinal(field, "high"), "n_values", "n_rows"
        )
        .collect()
    )
    bins = sorted(
        _HistogramBin(int(low), int(high), int(n_values))
        for low, high, n_values, _ in stats
        if n_values
    )
    return bins, sum(int(n_rows - n_values) for *_, n_values, n_rows in stats)


def _bin_index_sql(column: str, bounds: Sequence[str], offset: int = 0) -> str:
    """Build a nested CASE expression that finds a value's bin index by binary search over ``bounds``."""
    if not bounds:
        return str(offset)
    middle = len(bounds) // 2
    left_sql = _bin_index_sql(column, bounds[:middle], offset)
    right_sql = _bin_index_sql(column, bounds[middle + 1 :], offset + middle + 1)
    return f"CASE WHEN {column} < {bounds[middle]} THEN {left_sql} ELSE {right_sql} END"


def _to_ordinal(field: StructField, name: str) -> Column:
    """Convert a column to integers or epoch days. Timestamps are truncated to midnight so DST cannot reorder bounds."""
    if field.dataType.typeName() not in TEMPORAL_TYPES:
        return F.floor(name)
    epoch_day = F.unix_date(F.col(name).cast("date"))
    return F.least(
        F.greatest(epoch_day, F.lit((date.min - EPOCH).days)),
        F.lit((date.max - EPOCH).days),
    )


def _to_sql_literal(field: StructField, whole: int) -> str:
    return (
        f"DATE '{EPOCH + timedelta(whole)}'"
        if field.dataType.typeName() in TEMPORAL_TYPES
        else str(whole)
    )
