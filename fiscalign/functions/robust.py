"""Column expressions for model features that are robust to outliers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_or_zero(value: Column, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, replacing null with 0."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(0.0)), F.lit(-limit)), F.lit(limit)
    )


def array_median(values: Column) -> Column:
    """Return the median of a small array's non-null values, or null if there are none."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    # Bind the sorted array to a lambda variable so the sort runs once instead of at each of its four uses.
    return F.transform(
        F.array(F.sort_array(F.array_compact(values))), median_of_sorted
    )[0]
