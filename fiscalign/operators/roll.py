"""Roll the schedule to a data cutoff.

Completed quarters are kept unchanged and future quarters are dropped. The quarter in progress becomes a *prelim*
that ends at the cutoff. Its prior-year comparison period (the ``twin`` column) covers the same number of days of
the same quarter a year earlier, providing a baseline for quarter-to-date sales.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK, inclusive_days
from fiscalign.functions.labels import as_prelim, parse_label, shift_label
from fiscalign.functions.names import PARENT_COL
from fiscalign.operators.years import lag_fiscal_year
from fiscalign.sources.schemas import SCHEDULE_SCHEMA

OVERLAP_POLICIES = {"earliest": F.asc, "latest": F.desc}


class IncompleteScheduleError(ValueError):
    """Raised when a company's schedule cannot produce both prelim periods."""


def roll_calendar(
    schedule: DataFrame, cutoff: date, keep: str = "earliest"
) -> DataFrame:
    """Return a valid schedule's completed periods, plus each company's current and prior-year prelims, if any."""
    prelims = build_prelim_periods(schedule, cutoff, cutoff, keep).drop("cutoff")
    return get_completed_periods(schedule, cutoff).unionByName(prelims)


def get_completed_periods(schedule: DataFrame, cutoff: date) -> DataFrame:
    """Return the periods that begin before the cutoff and end on or before it."""
    return schedule.where(
        _is_complete(F.col("begin_date"), F.col("end_date"), F.lit(cutoff))
    )


def build_prelim_periods(
    schedule: DataFrame, first_cutoff: date, last_cutoff: date, keep: str = "earliest"
) -> DataFrame:
    """Build every company's current and prior-year prelims for each weekly ``cutoff`` from the first to the last."""
    pairs = select_prelim_pairs(schedule, first_cutoff, last_cutoff, keep)
    return pairs.select("cutoff", F.inline(F.array_compact(F.array("prelim", "twin"))))


def select_prelim_pairs(
    schedule: DataFrame, first_cutoff: date, last_cutoff: date, keep: str = "earliest"
) -> DataFrame:
    """Return one row per company and weekly ``cutoff``, with the ``prelim`` and its nullable prior-year ``twin``."""
    pairs = (
        _build_candidate_pairs(schedule, first_cutoff, last_cutoff)
        .withColumn("rank", _candidate_rank(keep))
        .where("rank = 1")
    )
    return pairs.select("cutoff", "prelim", "twin")


def compare_overlap_policies(schedule: DataFrame, cutoff: date) -> DataFrame:
    """Return the prelim pair that each policy would select for companies with multiple open periods."""
    matching_policies = F.array_compact(
        F.array(
            *(
                F.when(_candidate_rank(policy) == 1, policy)
                for policy in OVERLAP_POLICIES
            )
        )
    )
    return (
        _build_candidate_pairs(schedule, cutoff, cutoff)
        .withColumns(
            {
                "n_open": F.count("*").over(Window.partitionBy(PARENT_COL)).cast("int"),
                "choosers": matching_policies,
            }
        )
        .where("n_open > 1")
        .select(
            PARENT_COL,
            F.explode("choosers").alias("policy"),
            "n_open",
            "prelim.label",
            "prelim.begin_date",
            "prelim.days",
            F.col("twin.begin_date").alias("twin_begin_date"),
            F.col("twin.end_date").alias("twin_end_date"),
        )
    )


def find_roll_failures(
    schedule: DataFrame, cutoff: date, keep: str = "earliest"
) -> DataFrame:
    """Find companies with no open or future period (``no_next_period``) or no prior-year quarter (``no_prior_year``)."""
    pairs = (
        _build_candidate_pairs(schedule, cutoff, cutoff)
        .withColumn("rank", _candidate_rank(keep))
        .where("rank = 1")
    )
    return (
        schedule.select(PARENT_COL)
        .distinct()
        .join(pairs, PARENT_COL, "left")
        .where("twin IS NULL")
        .select(
            PARENT_COL,
            F.when(F.col("label").isNull(), "no_next_period")
            .otherwise("no_prior_year")
            .alias("reason"),
            "label",
            shift_label("label", -1).alias("missing_label"),
        )
    )


def require_prelim_pairs(
    schedule: DataFrame, cutoff: date, keep: str = "earliest"
) -> None:
    """Raise ``IncompleteScheduleError`` for the first company returned by ``find_roll_failures``, if any."""
    failure = find_roll_failures(schedule, cutoff, keep).orderBy(PARENT_COL).first()
    if failure is not None:
        missing_period = (
            f"completed period {failure.missing_label}"
            if failure.missing_label
            else "open or later period"
        )
        raise IncompleteScheduleError(
            f"{failure.parent_merchant} has no {missing_period} at the cutoff {cutoff}"
        )


def _build_candidate_pairs(
    schedule: DataFrame, first_cutoff: date, last_cutoff: date
) -> DataFrame:
    """Build one row per period and cutoff at which it could be the prelim, with its ``prelim`` and ``twin`` structs.

    A period is a candidate while it is open, and before that for as long as no earlier period is open. Each
    period is exploded to only those cutoffs, so a year of weekly rolls needs one shuffle, the same as a single roll.
    """
    preceding_window = (
        Window.partitionBy(PARENT_COL)
        .orderBy("begin_date", "label")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.lit(first_cutoff)
    candidate_from = F.least(
        "begin_date", F.coalesce(F.max("end_date").over(preceding_window), start)
    )
    candidate_until = F.least(F.date_sub("end_date", 1), F.lit(last_cutoff))
    candidates = (
        schedule.withColumn(
            "first_week",
            F.greatest(
                F.ceil(F.datediff(candidate_from, start) / DAYS_PER_WEEK), F.lit(0)
            ),
        )
        .withColumns(
            {
                "last_week": F.floor(
                    F.datediff(candidate_until, start) / DAYS_PER_WEEK
                ),
                **parse_label(),
            }
        )
        .withColumn(
            "prior",
            lag_fiscal_year([PARENT_COL, "fiscal_quarter"], *SCHEDULE_SCHEMA.names),
        )
        .where("first_week <= last_week")
        .withColumn("week", F.explode(F.sequence("first_week", "last_week")))
        .withColumn(
            "cutoff", F.date_add(start, (F.col("week") * DAYS_PER_WEEK).cast("int"))
        )
    )
    is_prior_complete = _is_complete(
        F.col("prior.begin_date"), F.col("prior.end_date"), F.col("cutoff")
    )
    return candidates.withColumns(
        {
            "prelim": _resize_to_elapsed_days(F.struct(*SCHEDULE_SCHEMA.names)),
            "twin": F.when(is_prior_complete, _resize_to_elapsed_days(F.col("prior"))),
        }
    )


def _resize_to_elapsed_days(period: Column) -> Column:
    """Resize ``period`` to the candidate's elapsed days, even if that extends it past the end of its own quarter.

    A candidate that has not begun produces a placeholder that spans two dates but counts as one day, which is short
    enough to be excluded from every report.
    """
    has_begun = F.col("begin_date") <= F.col("cutoff")
    elapsed_days = F.when(has_begun, inclusive_days("begin_date", "cutoff")).otherwise(
        1
    )
    overrides = {
        "label": as_prelim(period["label"]),
        "series": as_prelim(period["series"]),
        "end_date": F.date_add(
            period["begin_date"], F.when(has_begun, elapsed_days - 1).otherwise(1)
        ),
        "days": elapsed_days,
    }
    return F.struct(
        *(
            overrides.get(name, period[name]).alias(name)
            for name in SCHEDULE_SCHEMA.names
        )
    )


def _candidate_rank(keep: str) -> Column:
    if keep not in OVERLAP_POLICIES:
        raise ValueError(
            f"keep must be one of {', '.join(OVERLAP_POLICIES)}, not {keep!r}"
        )
    sort_order = OVERLAP_POLICIES[keep]
    window = Window.partitionBy(PARENT_COL, "cutoff").orderBy(
        sort_order("report_end_date"), sort_order("label")
    )
    return F.row_number().over(window)


def _is_complete(begin: Column, end: Column, cutoff: Column) -> Column:
    return (begin < cutoff) & (end <= cutoff)
