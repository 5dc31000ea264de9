"""Tests for data quality checks and audits, using inputs with injected defects."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from tests.inputs import (
    DECEMBER_SETTINGS,
    to_raw_schedule,
    day,
    date_in_quarter,
    make_single_company_tables,
    option,
    make_quarters,
    make_calendar_rows,
    make_sale,
)
from tests.support import assert_same_rows

CUTOFF = DECEMBER_SETTINGS.cutoff


def test_each_tab_gets_first_matching_status(run):
    tabs_with_sales = [
        "unmapped",
        "multiplied",
        "unnamed",
        "shared",
        "no_calendar",
        "ok",
    ]
    options = [
        option("no_sales", merchant="web"),
        option("shared", merchant="web_adjusted"),
    ]
    options += [
        option("multiplied", None),
        option("multiplied", None),
        option("unnamed", None),
    ]
    options += [option("no_calendar", "Acme"), option("ok"), option(None)]
    result_df = run(
        "qc_tab_mapping",
        daily_sales=[make_sale(tab, None, 3) for tab in [*tabs_with_sales, None]],
        report_options=options,
    )
    expected = [
        (tab, 1, {"unmapped": 0, "multiplied": 2}.get(tab, 1), 3, tab)
        for tab in tabs_with_sales
    ]
    assert_same_rows(result_df, [*expected, ("no_sales", 0, 1, None, "no_sales")])


def test_gap_requires_fourteen_missing_days_and_is_capped_at_cutoff(run):
    sales = [make_sale("a", CUTOFF - timedelta(n), None) for n in (43, 29, 14, 14, -1)]
    closed_gap = ("a", CUTOFF - timedelta(28), CUTOFF - timedelta(15), 14, False)
    assert_same_rows(
        run("qc_sales_gaps", daily_sales=sales),
        [closed_gap, ("a", CUTOFF - timedelta(13), CUTOFF, 14, True)],
    )


def test_spike_exceeds_five_times_lower_median_of_previous_28_totals(run):
    amounts = [*range(1, 28), 999, 70, 90]
    sales = [
        make_sale("a", CUTOFF + timedelta(3 * n), amount)
        for n, amount in enumerate(amounts)
    ]
    assert_same_rows(
        run("qc_sales_spikes", daily_sales=sales),
        [("a", CUTOFF + timedelta(87), 90, 15, 6.0)],
    )


def test_denominator_check_flags_anomalous_days(run):
    counts_by_day = {
        1: [100],
        2: [100],
        4: [50, 50],
        5: [0],
        6: [None],
        7: [100],
        8: [115],
        9: [84],
    }
    rows = [
        (day(f"2018-01-0{n}"), 1, None, None, count and Decimal(count))
        for n, counts in counts_by_day.items()
        for count in counts
    ]
    rows.append((day("2018-01-03"), 1, "", None, Decimal(100)))
    findings = [
        (3, 0, None, "missing"),
        (4, 2, 100, "repeated"),
        (5, 1, 0, "empty"),
        (6, 1, None, "empty"),
    ]
    expected = [
        (1, day(f"2018-01-0{n}"), *rest) for n, *rest in [*findings, (9, 1, 84, "jump")]
    ]
    assert_same_rows(run("qc_denominator_days", daily_denom=rows), expected)


def test_reconciles_brand_sales_against_company_total(run):
    amounts = [
        ("b", "1Q2016", 3),
        ("B", "1Q2016", 3),
        ("all", "1Q2016", 4),
        ("b", "2Q2016", 1),
        ("B", "2Q2016", None),
    ]
    sales = [
        make_sale(tab, date_in_quarter(label), amount)
        for tab, label, amount in [*amounts, ("all", "3Q2016", 1)]
    ]
    options = [option(name, merchant=name) for name in ("all", "b", "B")]
    result_df = run(
        "brand_total_reconciliation", daily_sales=sales, report_options=options
    ).drop("parent_merchant")
    assert_same_rows(
        result_df,
        [("1Q2016", 2, 6, 4, -2, 1.5, "B"), ("2Q2016", 1, 1, None, None, None, "b")],
    )


def test_cutoff_advances_on_friday_and_completeness_increases_with_loads(run):
    loads = [(0, 13), (6, 14), (7, 14), (0, 20), (0, 21)]
    sales = [
        make_sale(
            None,
            CUTOFF - timedelta(days_back),
            loaded=datetime(2018, 12, load_day, 23, 59),
        )
        for days_back, load_day in loads
    ]
    runs = [
        (13, 5, 1, 0, 0.0),
        (14, 12, 4, 2, 0.5),
        (20, 12, 4, 3, 0.75),
        (21, 19, 0, 0, None),
    ]
    expected = [
        (CUTOFF.replace(day=run_day), CUTOFF.replace(day=cutoff_day), *rest)
        for run_day, cutoff_day, *rest in runs
    ]
    assert_same_rows(run("cutoff_completeness", daily_sales=sales), expected)


def test_load_profile_distinguishes_duplicates_from_resent_rows(run):
    morning = datetime(2018, 12, 20, 6)
    evening = datetime(2018, 12, 20, 18)
    next_day = datetime(2018, 12, 21)
    sales = [make_sale("a", CUTOFF, 1, loaded=morning)] * 2 + [
        make_sale("a", CUTOFF, -1, loaded=morning)
    ]
    sales += [
        make_sale("a", CUTOFF, None, loaded=evening),
        make_sale("a", CUTOFF, market=2, loaded=next_day),
    ]
    sales += [
        make_sale("a", None, loaded=morning),
        make_sale("a", None, loaded=next_day),
    ]
    expected = [
        (morning.date(), 5, 1, 1, 1, 0, 1, 1, 8),
        (next_day.date(), 2, 1, 0, 0, 1, 0, 0, 9),
    ]
    assert_same_rows(run("qc_load_profile", daily_sales=sales), expected)


def test_rows_are_late_after_first_friday_run_covering_full_quarter(run):
    loads = [
        (8, datetime(2016, 5, 6, 23, 59)),
        (2, datetime(2016, 5, 7)),
        (None, datetime(2016, 5, 7)),
    ]
    sales = [
        make_sale("acme_tab", date_in_quarter("1Q2016"), amount, loaded=loaded_at)
        for amount, loaded_at in loads
    ]
    expected = [("acme", "all", "1Q2016", day("2016-05-06"), 8, 10, 2, 0.25)]
    assert_same_rows(run("late_row_revisions", daily_sales=sales), expected)


def test_period_alignment_across_53_week_year(run):
    alignment_by_label = {
        row.label: row[2:] for row in run("period_year_alignment").collect()
    }
    assert alignment_by_label["4Q2016"] == ("4Q2015", None, None, "unpaired", 6)
    assert alignment_by_label["3Q2017"] == ("3Q2016", 0, 0, "regular", 6)
    assert alignment_by_label["4Q2017"] == ("4Q2016", 7, 0, "extra_week", 6)
    assert alignment_by_label["1Q2018"] == ("1Q2017", 0, 7, "shifted", 6)
    assert alignment_by_label["Prelim4Q2018"] == ("Prelim4Q2017", -7, 7, "lapping", 6)


def test_reports_upcoming_calendar_distortions(run):
    schedule = to_raw_schedule(
        make_quarters(long="2Q2018") + make_quarters("uncovered", long="2Q2019")
    )
    result_df = run("upcoming_calendar_distortions", fiscal_schedule=schedule).select(
        "label", "kind"
    )
    assert_same_rows(
        result_df, [("4Q2018", "shifted"), ("1Q2019", "shifted"), ("2Q2019", "lapping")]
    )


def test_overlapping_open_periods_resolve_under_earliest_and_latest_policies(run):
    schedule = [row for row in make_quarters() if row[1] != "1Q2018"]
    schedule = [
        (*row[:2], CUTOFF, *row[3:]) if row[1] == "1Q2019" else row for row in schedule
    ] + make_quarters("sound")
    earliest = (
        "acme",
        "earliest",
        2,
        "Prelim4Q2018",
        day("2018-11-04"),
        39,
        day("2017-10-29"),
        day("2017-12-06"),
    )
    latest = ("acme", "latest", 2, "Prelim1Q2019", CUTOFF, 1, None, None)
    assert_same_rows(
        run("prelim_overlap_resolution", fiscal_schedule=to_raw_schedule(schedule)),
        [earliest, latest],
    )


def test_missing_sales_omit_next_year_row_but_no_lapping_row(run):
    tables = make_single_company_tables(CUTOFF)
    sales = [
        row
        for row in tables["daily_sales"]
        if not date_in_quarter("2Q2017") <= row[1] < date_in_quarter("3Q2017")
    ]
    denominators = [
        row
        for row in tables["daily_denom"]
        if not date_in_quarter("1Q2018") <= row[0] < date_in_quarter("2Q2018")
    ]
    result_df = run(
        "report_omissions", daily_sales=sales, daily_denom=denominators
    ).drop("parent_merchant", "merchant")
    expected = [
        ("calendar_shift", method, "2Q2017", "2Q2018", "sales", None)
        for method in ("cs", "index")
    ]
    assert_same_rows(
        result_df,
        [
            *expected,
            ("calendar_shift", "index", "1Q2017", "1Q2018", None, "denominators"),
        ],
    )


def test_audit_flags_extra_week_missed_by_calendar_gap_and_quarter_too_short_to_lap(
    run,
):
    uneven_calendars = {
        name: make_calendar_rows(make_quarters(name, lengths=(84, 84, 112, 84)), CUTOFF)
        for name in ("holed", "short")
    }
    calendar = (
        [row for row in uneven_calendars["holed"] if row[2] != "2Q2017"]
        + uneven_calendars["short"]
        + make_calendar_rows(make_quarters(), CUTOFF)
    )
    result_df = run(
        "extra_week_audit",
        fiscal_calendar=calendar,
        coverage=[("holed",), ("short",), ("acme",)],
    )
    assert_same_rows(
        result_df,
        [
            ("holed", "4Q2017", 91, 7, "missed"),
            ("short", "4Q2017", 91, 7, "never_laps"),
        ],
    )
