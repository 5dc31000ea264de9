"""Date arithmetic. Data weeks run Thursday to Wednesday and become available the following Friday."""

from __future__ import annotations

from calendar import FRIDAY, WEDNESDAY
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7
DAYS_PER_52_WEEKS = 52 * DAYS_PER_WEEK
DELIVERY_LAG_DAYS = 2

# Manually maintained files use month/day/year or ISO dates; output files use unpadded month/day/year.
MONTH_DAY_YEAR_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FILE_DATE_FORMAT = "M/d/yyyy"


def get_cutoff_date(run_date: date) -> date:
    """Return the last date with data as of ``run_date``: the latest Wednesday at least two days earlier."""
    lagged_date = run_date - timedelta(DELIVERY_LAG_DAYS)
    return lagged_date - timedelta((lagged_date.weekday() - WEDNESDAY) % DAYS_PER_WEEK)


def first_friday(start_date: date) -> date:
    """Return the first Friday (the weekly run day) on or after ``start_date``."""
    return start_date + timedelta((FRIDAY - start_date.weekday()) % DAYS_PER_WEEK)


def weekly_dates(start_date: date, end_date: date) -> list[date]:
    """Return dates at weekly intervals from ``start_date`` to ``end_date``, inclusive."""
    if start_date > end_date:
        raise ValueError(
            f"the first run date {start_date} is after the last, {end_date}"
        )
    return [
        start_date + timedelta(offset)
        for offset in range(0, (end_date - start_date).days + 1, DAYS_PER_WEEK)
    ]


def data_cutoff(run_date: Column | str) -> Column:
    """Return the cutoff for each run date. Column equivalent of ``get_cutoff_date``."""
    return F.next_day(F.date_sub(run_date, DELIVERY_LAG_DAYS + DAYS_PER_WEEK), "Wed")


def week_end(day: Column | str) -> Column:
    """Return the Wednesday that ends the data week containing ``day``."""
    return F.next_day(F.date_sub(day, 1), "Wed")


def first_run_with(day: Column | str) -> Column:
    """Return the first Friday run date whose cutoff includes ``day``."""
    return F.date_add(week_end(day), DELIVERY_LAG_DAYS)


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first day of its calendar month."""
    return F.trunc(day, "month")


def inclusive_days(start_date: Column | str, end_date: Column | str) -> Column:
    """Count the days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff(end_date, start_date) + 1


def day_bucket(day: Column | str, bucket_days: int) -> Column:
    """Return the bucket index of ``day``, using fixed buckets of ``bucket_days`` days from the Unix epoch."""
    return F.floor(F.unix_date(day) / bucket_days).cast("int")


def parse_date(text: Column | str) -> Column:
    """Trim and parse a month/day/year or ISO date. Return null for other formats and invalid dates."""
    trimmed = F.trim(text)
    iso = F.when(
        trimmed.rlike(MONTH_DAY_YEAR_PATTERN),
        F.regexp_replace(trimmed, MONTH_DAY_YEAR_PATTERN, "$3-$1-$2"),
    )
    return iso.when(trimmed.rlike(ISO_DATE_PATTERN), trimmed).try_cast("date")


def parse_day_count(text: Column | str) -> Column:
    """Trim and parse an unsigned integer of one to four digits. Return null for anything else."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[0-9]{1,4}\z"), trimmed).try_cast("int")
