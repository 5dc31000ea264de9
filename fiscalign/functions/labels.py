"""Fiscal period labels: ``4Q2018`` is a full quarter and ``Prelim4Q2018`` is its quarter-to-date period."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRELIM = "Prelim"
QUARTERS_PER_YEAR = 4

QUARTER_LABEL_PATTERN = r"\A[1-4]Q[0-9]{4}\z"
PERIOD_LABEL_PATTERN = r"\A(Prelim)?[1-4]Q[0-9]{4}\z"
SHORT_QUARTER_LABEL_PATTERN = r"\A[1-4]Q[0-9]{2}\z"


def extract_quarter(label: Column | str) -> Column:
    """Extract the quarter number from a well-formed label."""
    return F.substring(label, -6, 1).try_cast("int")


def extract_year(label: Column | str) -> Column:
    """Extract the fiscal year from a well-formed label."""
    return F.substring(label, -4, 4).try_cast("int")


def quarter_ordinal(label: Column | str) -> Column:
    """Return a sequential index that increases by one per fiscal quarter."""
    return extract_year(label) * QUARTERS_PER_YEAR + extract_quarter(label)


def parse_label(label: Column | str = "label") -> dict[str, Column]:
    """Parse a well-formed label into ``is_prelim``, ``fiscal_quarter`` and ``fiscal_year`` for ``withColumns``."""
    return {
        "is_prelim": F.startswith(label, F.lit(PRELIM)),
        "fiscal_quarter": extract_quarter(label),
        "fiscal_year": extract_year(label),
    }


def shift_label(label: Column | str, years: int) -> Column:
    """Add ``years`` to the label's year, preserving its prefix and quarter. Works across decade boundaries."""
    prefix = F.left(label, F.length(label) - 4)
    return F.concat(
        prefix, F.lpad((extract_year(label) + years).cast("string"), 4, "0")
    )


def as_prelim(text: Column | str) -> Column:
    """Prefix a label or series name with ``Prelim`` to mark it as quarter-to-date."""
    return F.concat(F.lit(PRELIM), text)


def to_full_quarter_label(label: Column | str) -> Column:
    """Return the full-quarter label for a period, stripping any ``Prelim`` prefix."""
    return F.substring(label, -6, 6)


def normalize_quarter(text: Column) -> Column:
    """Normalize labels like ``4Q2018`` or ``4Q18`` to ``4Q2018``. Return null for other formats."""
    return F.when(text.rlike(QUARTER_LABEL_PATTERN), text).when(
        text.rlike(SHORT_QUARTER_LABEL_PATTERN),
        F.replace(text, F.lit("Q"), F.lit("Q20")),
    )
