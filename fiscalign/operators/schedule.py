"""Validate the manually maintained fiscal schedule, which lists each company's past and future quarters.

``begin_date``, ``end_date`` and ``days`` describe the observed window. The ``report_*`` columns describe the
full fiscal quarter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.dates import inclusive_days, parse_date, parse_day_count
from fiscalign.functions.labels import QUARTER_LABEL_PATTERN
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.operators.keys import deduplicate_consistent_rows, get_rejected_rows
from fiscalign.sources.schemas import SURPLUS_FLAG_COLUMN, SCHEDULE_SCHEMA

DATE_FIELDS = ("begin_date", "end_date", "report_start_date", "report_end_date")
COUNT_FIELDS = ("days", "report_days")


def get_valid_schedule(raw_schedule: DataFrame) -> DataFrame:
    """Return one typed row per company and quarter. Day counts are not checked against the dates."""
    return deduplicate_consistent_rows(
        _select_well_formed_rows(_parse_and_validate(raw_schedule)), PERIOD_KEY
    )


def get_rejected_schedule_rows(raw_schedule: DataFrame) -> DataFrame:
    """Return the raw rows that ``get_valid_schedule`` rejects, each with the first ``reason`` that applies."""
    validated = _parse_and_validate(raw_schedule)
    return get_rejected_rows(
        validated.drop("typed"), _select_well_formed_rows(validated), PERIOD_KEY
    )


def find_continuity_issues(schedule: DataFrame) -> DataFrame:
    """Find gaps, overlaps and day counts that do not match the dates, each with its size in ``n_days``."""
    preceding = (
        Window.partitionBy(PARENT_COL)
        .orderBy("begin_date", "label")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    issue_sizes = {
        "gap": F.greatest(F.datediff("begin_date", "covered_until") - 1, F.lit(0)),
        "overlap": F.when(
            F.col("begin_date") <= F.col("covered_until"),
            inclusive_days("begin_date", F.least("end_date", "covered_until")),
        ),
        "days_mismatch": F.col("days") - inclusive_days("begin_date", "end_date"),
        "report_days_mismatch": F.col("report_days")
        - inclusive_days("report_start_date", "report_end_date"),
    }
    return (
        schedule.withColumn("covered_until", F.max("end_date").over(preceding))
        .withColumns(issue_sizes)
        .unpivot(list(PERIOD_KEY), list(issue_sizes), "finding", "n_days")
        .where("n_days != 0")
    )


def _parse_and_validate(raw_schedule: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed values and a ``reason`` for rows that fail row-level validation."""
    parsers = dict.fromkeys(DATE_FIELDS, parse_date) | dict.fromkeys(
        COUNT_FIELDS, parse_day_count
    )
    typed = F.struct(
        *(parsers.get(name, F.col)(name).alias(name) for name in SCHEDULE_SCHEMA.names)
    )
    reason = (
        F.when(F.col(SURPLUS_FLAG_COLUMN), "surplus_field")
        .when(_any_null(*SCHEDULE_SCHEMA.names), "missing_field")
        .when(~F.col("label").rlike(QUARTER_LABEL_PATTERN), "bad_label")
        .when(_any_null(*(f"typed.{name}" for name in DATE_FIELDS)), "bad_date")
        .when(_any_null(*(f"typed.{name}" for name in COUNT_FIELDS)), "bad_days")
        .when(F.col("typed.begin_date") > F.col("typed.end_date"), "reversed")
    )
    has_surplus = (
        SURPLUS_FLAG_COLUMN
        if SURPLUS_FLAG_COLUMN in raw_schedule.columns
        else F.lit(False).alias(SURPLUS_FLAG_COLUMN)
    )
    normalized = raw_schedule.select(
        *(F.nullif(name, F.lit("")).alias(name) for name in SCHEDULE_SCHEMA.names),
        has_surplus,
    )
    # Explode a one-element array so each field is parsed once instead of again in every filter that reads it.
    return (
        normalized.withColumn("typed", F.explode(F.array(typed)))
        .withColumn("reason", reason)
        .drop(SURPLUS_FLAG_COLUMN)
    )


def _select_well_formed_rows(validated: DataFrame) -> DataFrame:
    return validated.where("reason IS NULL").select("typed.*")


def _any_null(*columns: str) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))
