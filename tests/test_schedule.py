"""Tests for fiscal schedule and calendar table validation."""

from __future__ import annotations

import pytest

from fiscalign.operators import periods, schedule
from fiscalign.sources.schemas import SCHEDULE_SCHEMA
from tests.inputs import (
    to_raw_schedule,
    day,
    make_df,
    make_quarters,
    make_calendar_rows,
)
from tests.support import assert_same_rows

TYPED_SCHEDULE_ROW = make_quarters()[0]


def make_raw_schedule_row(**overrides) -> tuple:
    return tuple(
        (
            dict(
                zip(
                    SCHEDULE_SCHEMA.names,
                    to_raw_schedule([TYPED_SCHEDULE_ROW])[0],
                    strict=True,
                )
            )
            | overrides
        ).values()
    )


def test_deduplicates_rows_after_casting(spark):
    raw_df = make_df(
        spark,
        "fiscal_schedule",
        [
            make_raw_schedule_row(),
            make_raw_schedule_row(),
            make_raw_schedule_row(begin_date=" 1/31/2016", days="091"),
        ],
    )
    assert_same_rows(schedule.get_valid_schedule(raw_df), [TYPED_SCHEDULE_ROW])
    assert schedule.get_rejected_schedule_rows(raw_df).isEmpty()


def test_rejected_row_gets_first_applicable_reason(spark):
    cases = [
        (make_raw_schedule_row(series=None, label="nonsense"), "missing_field"),
        (make_raw_schedule_row(label="1Q2016\n", days="x"), "bad_label"),
        (make_raw_schedule_row(label="Prelim1Q2016"), "bad_label"),
        (make_raw_schedule_row(report_end_date="2/30/2016", days="x"), "bad_date"),
        (make_raw_schedule_row(report_days="91.0", begin_date="1/1/2030"), "bad_days"),
        (make_raw_schedule_row(begin_date="1/1/2030"), "reversed"),
    ]
    raw_df = make_df(
        spark,
        "fiscal_schedule",
        [
            make_raw_schedule_row(),
            make_raw_schedule_row(days=""),
            *(row for row, _ in cases),
        ],
    )
    expected = [
        (*row, reason)
        for row, reason in [*cases, (make_raw_schedule_row(days=None), "missing_field")]
    ]
    assert_same_rows(schedule.get_rejected_schedule_rows(raw_df), expected)
    assert_same_rows(schedule.get_valid_schedule(raw_df), [TYPED_SCHEDULE_ROW])


def test_rejects_all_conflicting_rows(spark):
    conflicting_rows = [
        make_raw_schedule_row(),
        make_raw_schedule_row(),
        make_raw_schedule_row(days="92"),
    ]
    raw_df = make_df(
        spark,
        "fiscal_schedule",
        [*conflicting_rows, make_raw_schedule_row(parent_merchant="acme ")],
    )
    assert_same_rows(
        schedule.get_rejected_schedule_rows(raw_df),
        [(*row, "conflict") for row in conflicting_rows],
    )
    assert_same_rows(
        schedule.get_valid_schedule(raw_df), [("acme ", *TYPED_SCHEDULE_ROW[1:])]
    )


def test_continuity_check_uses_running_max_end_date(spark):
    def make_period(label: str, begin: str, end: str, days: int) -> tuple:
        return (
            "acme",
            label,
            day(begin),
            day(end),
            label[:2],
            days,
            day("2016-01-01"),
            day("2016-01-10"),
            10,
        )

    rows = [
        make_period("1Q2016", "2016-01-01", "2016-01-31", 31),
        make_period("2Q2016", "2016-01-10", "2016-01-12", 3),
        make_period("3Q2016", "2016-02-01", "2016-02-10", 9),
        make_period("4Q2016", "2016-02-15", "2016-02-15", 1),
    ]
    expected = [
        ("acme", "2Q2016", "overlap", 3),
        ("acme", "3Q2016", "days_mismatch", -1),
        ("acme", "4Q2016", "gap", 4),
    ]
    assert_same_rows(
        schedule.find_continuity_issues(make_df(spark, SCHEDULE_SCHEMA, rows)), expected
    )


@pytest.fixture
def calendar(spark):
    q1_row, q2_row, q3_row, *_ = make_calendar_rows(make_quarters(), day("2018-12-12"))
    other_pattern_row = (q1_row[0], "4-5-4", *q1_row[2:])
    conflicting_row = (*q2_row[:-1], 92)
    bad_label_row = (*q3_row[:2], "3q2016", *q3_row[3:])
    null_series_row = (*q3_row[:5], None, *q3_row[6:])
    return make_df(
        spark,
        "fiscal_calendar",
        [
            q1_row,
            other_pattern_row,
            q2_row,
            conflicting_row,
            bad_label_row,
            null_series_row,
        ],
    )


def test_valid_periods_exclude_conflicting_and_malformed_rows(calendar):
    valid_df = periods.get_valid_periods(calendar).select(
        "label", "is_prelim", "fiscal_quarter", "fiscal_year"
    )
    assert_same_rows(valid_df, [("1Q2016", False, 1, 2016)])


def test_rejected_calendar_rows_include_reason(calendar):
    expected = [
        ("2Q2016", "conflict"),
        ("2Q2016", "conflict"),
        ("3q2016", "malformed"),
        ("3Q2016", "malformed"),
    ]
    assert_same_rows(
        periods.get_rejected_calendar_rows(calendar).select("label", "reason"), expected
    )
