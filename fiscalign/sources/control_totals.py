"""Control totals for reconciling a copy with its source. Each side aggregates in the system that holds its data."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.types import NumericType, StringType, StructField

from fiscalign.sources.slices import Dialect, Relation


class ControlTotal(NamedTuple):
    n_rows: int
    n_nulls: int
    total: Decimal


class ReconciliationError(RuntimeError):
    """Raised when a copy does not match its source."""


def compute_control_totals(relation: Relation) -> dict[str, ControlTotal]:
    """Compute each column's row count, null count and exact sum in a single query pushed down to the source.

    Numbers are summed by value, strings by byte length, dates as days since 1970-01-01 and timestamps as microseconds
    since 1970-01-01. All other types contribute 0.
    """
    agg_exprs = ["COUNT(*) AS n_rows"]
    for index, field in enumerate(relation.schema):
        agg_exprs.append(
            f"COUNT({relation.dialect.quote(field.name)}) AS values_{index}"
        )
        agg_exprs.append(
            f"SUM(CAST({_to_numeric_sql(field, relation.dialect)} AS DECIMAL(38, 10))) AS total_{index}"
        )
    ((n_rows, *column_stats),) = relation.select(", ".join(agg_exprs)).rows().collect()
    return {
        name: ControlTotal(int(n_rows), int(n_rows - n_values), Decimal(total or 0))
        for name, n_values, total in zip(
            relation.schema.names, column_stats[::2], column_stats[1::2], strict=True
        )
    }


def reconcile(
    table: str, source: dict[str, ControlTotal], target: dict[str, ControlTotal]
) -> None:
    """Compare source and target control totals for ``table`` and raise an error listing any mismatched columns."""
    mismatches = [
        f"{table}.{column} has {target.get(column)} in the copy and {source.get(column)} in the source"
        for column in source | target
        if source.get(column) != target.get(column)
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))


def _to_numeric_sql(field: StructField, dialect: Dialect) -> str:
    column = dialect.quote(field.name)
    if isinstance(field.dataType, NumericType):
        return column
    if isinstance(field.dataType, StringType):
        return f"OCTET_LENGTH({column})"
    return dialect.since_epoch.get(field.dataType.typeName(), "0").format(column)
