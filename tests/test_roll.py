"""Tests for rolling the fiscal schedule to a cutoff date and for the related calendar jobs."""

from __future__ import annotations

import random
from collections import namedtuple
from dataclasses import replace
from datetime import date, timedelta

import pytest

from fiscalign import Settings
from fiscalign.operators import roll
from fiscalign.plans import calendars
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.schemas import SCHEDULE_SCHEMA
from tests.inputs import (
    to_raw_schedule,
    day,
    make_df,
    make_single_company_tables,
    make_quarters,
    write_tables,
)
from tests.support import assert_same_rows

SETTINGS = Settings(run_date=day("2018-12-14"), panel_ids=(1,))
Period = namedtuple("Period", SCHEDULE_SCHEMA.names)


@pytest.fixture
def prelims(spark):
    """Return a function that rolls a schedule and collects its prelim periods as ``{label: (begin, end, days)}``."""

    def get_prelims(cutoff: str, schedule=None, keep: str = "earliest") -> dict:
        calendar_df = roll.roll_calendar(
            make_df(spark, SCHEDULE_SCHEMA, schedule or make_quarters()),
            day(cutoff),
            keep,
        )
        rows = calendar_df.where("label LIKE 'Prelim%'").collect()
        return {
            row.label: (str(row.begin_date), str(row.end_date), row.days)
            for row in rows
        }

    return get_prelims


def test_roll_keeps_completed_quarters_and_adds_prelim_pair(spark):
    schedule = make_quarters()
    expected = [
        *schedule[:11],
        (
            "acme",
            "Prelim4Q2018",
            day("2018-11-04"),
            day("2018-12-12"),
            "Prelim4Q",
            39,
            *schedule[11][6:],
        ),
        (
            "acme",
            "Prelim4Q2017",
            day("2017-10-29"),
            day("2017-12-06"),
            "Prelim4Q",
            39,
            *schedule[7][6:],
        ),
    ]
    assert_same_rows(
        roll.roll_calendar(
            make_df(spark, SCHEDULE_SCHEMA, schedule), day("2018-12-12")
        ),
        expected,
    )


def test_cutoff_on_quarter_start_creates_one_day_prelims(prelims):
    assert prelims("2018-11-04") == {
        "Prelim4Q2018": ("2018-11-04", "2018-11-04", 1),
        "Prelim4Q2017": ("2017-10-29", "2017-10-29", 1),
    }


def test_cutoff_on_quarter_end_creates_next_quarter_placeholders(prelims):
    assert prelims("2018-11-03") == {
        "Prelim4Q2018": ("2018-11-04", "2018-11-05", 1),
        "Prelim4Q2017": ("2017-10-29", "2017-10-30", 1),
    }


def test_prior_year_prelim_extends_past_quarter_end_to_match_length(prelims):
    assert prelims("2018-01-31")["Prelim4Q2016"] == ("2016-10-30", "2017-02-01", 95)


@pytest.mark.parametrize(
    ("keep", "labels"),
    [
        ("earliest", {"Prelim4Q2018", "Prelim4Q2017"}),
        ("latest", {"Prelim1Q2019", "Prelim1Q2018"}),
    ],
)
def test_keep_policy_resolves_overlapping_open_periods(prelims, keep, labels):
    schedule = make_quarters()
    schedule[12] = (*schedule[12][:2], day("2018-12-10"), *schedule[12][3:])
    assert prelims("2018-12-12", schedule, keep).keys() == labels


def test_unknown_keep_policy_raises(prelims):
    with pytest.raises(ValueError, match="keep must be"):
        prelims("2018-12-12", keep="both")


def test_one_day_period_on_cutoff_is_neither_complete_nor_open(spark):
    cutoff = day("2018-12-12")
    schedule_df = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [("acme", "4Q2018", cutoff, cutoff, "4Q", 1, cutoff, cutoff, 1)],
    )
    assert roll.roll_calendar(schedule_df, cutoff).isEmpty()


@pytest.mark.parametrize(
    ("run_date", "complaint", "lenient_rows"),
    [
        ("2016-03-04", "acme has no completed period 1Q2015", 1),
        ("2020-03-06", "acme has no open or later period", 16),
    ],
)
def test_incomplete_schedule_raises_only_in_strict_mode(
    spark, tmp_path, run_date, complaint, lenient_rows
):
    source = write_tables(tmp_path, fiscal_schedule=to_raw_schedule(make_quarters()))
    settings = replace(SETTINGS, run_date=day(run_date))
    with pytest.raises(roll.IncompleteScheduleError, match=complaint):
        calendars.calendar_roll(
            spark, source, str(tmp_path / "out"), replace(settings, strict=True)
        )
    assert not list((tmp_path / "out").glob("*.csv"))
    assert (
        calendars.calendar_roll(spark, source, settings=settings).count()
        == lenient_rows
    )


def reference_prelims(periods: list[Period], cutoff: date) -> list[tuple]:
    open_periods = [p for p in periods if p.begin_date <= cutoff < p.end_date]
    future_periods = [p for p in periods if p.begin_date > cutoff]
    if open_periods:
        current = min(open_periods, key=lambda p: (p.report_end_date, p.label))
        span = cutoff - current.begin_date
    elif future_periods:
        current, span = min(
            future_periods, key=lambda p: (p.begin_date, p.label)
        ), timedelta(1)
    else:
        return []
    prior_year_label = f"{current.label[:2]}{int(current.label[2:]) - 1}"
    prior_year_periods = [
        p
        for p in periods
        if p.label == prior_year_label
        and p.begin_date < cutoff
        and p.end_date <= cutoff
    ]
    prelim_periods = [
        p._replace(
            end_date=p.begin_date + span, days=span.days + 1 if open_periods else 1
        )
        for p in [current, *prior_year_periods]
    ]
    return [
        (cutoff, *p._replace(label=f"Prelim{p.label}", series=f"Prelim{p.series}"))
        for p in prelim_periods
    ]


def test_multi_cutoff_prelims_match_reference_on_random_schedules(spark):
    rng, start = random.Random(1), day("2018-01-03")

    def make_random_period(parent_merchant: str, label: str) -> Period:
        begin = start + timedelta(rng.randrange(-3, 12) * rng.choice([7, 7, 5]))
        end = begin + timedelta(rng.choice([0, 1, 7, 14, 30]))
        return Period(
            parent_merchant,
            label,
            begin,
            end,
            label[:2],
            5,
            begin,
            start + timedelta(rng.randrange(3)),
            5,
        )

    labels = [f"{quarter}Q{year}" for quarter in (1, 2) for year in (2016, 2017, 2018)]
    company_schedules = [
        [
            make_random_period(f"c{n}", label)
            for label in rng.sample(labels, rng.randint(1, 6))
        ]
        for n in range(200)
    ]
    cutoffs = [start + timedelta(weeks=n) for n in range(12)]
    schedule_df = make_df(
        spark,
        SCHEDULE_SCHEMA,
        [row for periods in company_schedules for row in periods],
    )
    expected = [
        row
        for periods in company_schedules
        for cutoff in cutoffs
        for row in reference_prelims(periods, cutoff)
    ]
    assert_same_rows(
        roll.build_prelim_periods(schedule_df, cutoffs[0], cutoffs[-1]), expected
    )


def test_output_file_is_named_by_run_date_sorted_and_overwritten_on_rerun(
    spark, tmp_path
):
    output = tmp_path / "out"
    previous_source = write_tables(
        tmp_path / "earlier", fiscal_schedule=to_raw_schedule(make_quarters("gone"))
    )
    calendars.calendar_roll(spark, previous_source, str(output), SETTINGS)
    source = write_tables(
        tmp_path / "now",
        fiscal_schedule=[*to_raw_schedule(reversed(make_quarters())), (None,) * 9],
    )
    calendars.calendar_roll(spark, source, str(output), SETTINGS)

    (part_file,) = (output / "fiscal_calendar_20181214.csv").glob("part-*")
    lines = part_file.read_text(encoding="utf-8").splitlines()
    assert len(lines) == 14
    assert lines[0] == "|".join(SCHEDULE_SCHEMA.names)
    assert lines[8:10] == [
        "acme|Prelim4Q2017|10/29/2017|12/6/2017|Prelim4Q|39|10/29/2017|2/3/2018|98",
        "acme|4Q2017|10/29/2017|2/3/2018|4Q|98|10/29/2017|2/3/2018|98",
    ]
    quarantine_df = (
        OutputFolder(spark, output).table("quarantine/fiscal_schedule").read()
    )
    assert_same_rows(quarantine_df.select("reason"), [("missing_field",)])


def test_backfill_overwrites_only_requested_run_dates(spark, tmp_path):
    def run_backfill(
        schedule: list[tuple], first_run_date: str, last_run_date: str
    ) -> None:
        source = write_tables(
            tmp_path / first_run_date, fiscal_schedule=to_raw_schedule(schedule)
        )
        calendars.prelim_backfill(
            spark,
            source,
            str(tmp_path),
            first_run_date=day(first_run_date),
            last_run_date=day(last_run_date),
        )

    run_backfill(make_quarters("old"), "2018-06-01", "2018-06-15")
    run_backfill(make_quarters("new"), "2018-06-08", "2018-06-08")
    run_backfill([], "2018-06-15", "2018-06-15")
    backfill_df = (
        OutputFolder(spark, tmp_path)
        .table("prelim_backfill")
        .read()
        .select("run_date", "parent_merchant")
    )
    assert_same_rows(
        backfill_df, [(day("2018-06-01"), "old"), (day("2018-06-08"), "new")] * 2
    )


def test_calendar_merge_is_idempotent(spark, tmp_path):
    source = write_tables(tmp_path, **make_single_company_tables(day("2018-10-31")))

    def run_merge() -> dict[str, int]:
        changes_df = calendars.calendar_table_merge(
            spark, source, str(tmp_path / "out"), SETTINGS
        )
        return dict(changes_df.groupBy("action").count().collect())

    assert run_merge() == {"keep": 10, "insert": 3, "delete": 2}
    assert run_merge() == {"keep": 13}
