"""Window helpers for year-over-year comparisons of fiscal periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

YOY_PERIOD_KEY = ("is_prelim", "fiscal_quarter")


def fiscal_year_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``fiscal_year``. Assumes one row per key and year."""
    return Window.partitionBy(*keys).orderBy("fiscal_year")


def lag_fiscal_year(keys: Sequence[str], *columns: str) -> Column:
    """Return a struct of ``columns`` from the prior fiscal year's row with the same keys.

    The result is null when that year is missing; it never falls back to an earlier year.
    """
    year_window = fiscal_year_window(keys)
    has_prior_year = F.lag("fiscal_year").over(year_window) == F.col("fiscal_year") - 1
    return F.when(has_prior_year, F.lag(F.struct(*columns)).over(year_window))
