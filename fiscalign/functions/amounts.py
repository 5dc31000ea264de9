"""Exact decimal sums of monetary amounts, and ratios derived from them.

Spark silently reduces decimal scale when a result's precision would exceed 38 digits. These helpers keep
every intermediate type within that limit, so totals retain all ten decimal places. Ratios are doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(30,10)"


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def zero_if_null(amount: Column) -> Column:
    """Cast to ``AMOUNT_TYPE`` and replace null with 0."""
    return F.coalesce(amount.cast(AMOUNT_TYPE), F.lit(0).cast(AMOUNT_TYPE))


def multiply_amount(amount: Column, count: Column) -> Column:
    """Multiply ``amount`` by an integer ``count`` without losing decimal places."""
    product = amount.cast("decimal(27,10)") * count.cast("decimal(10,0)")
    return F.when(count == 1, amount).otherwise(product)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    return F.when(
        denominator > 0,
        F.try_divide(numerator.cast("double"), denominator.cast("double")),
    )


def growth(current: Column, previous: Column) -> Column:
    """Compute the growth rate, returning null unless ``previous`` is positive."""
    return safe_divide(current, previous) - 1
