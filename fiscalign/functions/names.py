"""Company and brand names.

A *parent* is a company and owns the fiscal calendar. A *merchant* is one of its brands, or ``all``: the
company total, which comes from the source data and is not the sum of the brands. Together they form the *series* key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARENT_COL = "parent_merchant"
SERIES_KEY = (PARENT_COL, "merchant")
PERIOD_KEY = (PARENT_COL, "label")

COMPANY_TOTAL = "all"
VARIANT_MARKER = "_adjusted"


def canonical_name(name: Column | str) -> Column:
    """Normalize a name to the form used in calendars, so ``x`` and ``x_adjusted`` map to the same series."""
    return F.replace(name, F.lit(VARIANT_MARKER), F.lit(""))


def folder_name(text: Column) -> Column:
    """Return ``text`` if it is a portable directory name, otherwise a deterministic name based on its hash."""
    return F.when(text.rlike(r"\A[a-z][a-z0-9_]{0,63}\z"), text).otherwise(
        F.concat(F.lit("x-"), F.sha1(text))
    )
