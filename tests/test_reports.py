"""Report tests for a single company whose totals are arithmetic series, so expected values can be verified by hand."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from fiscalign import Settings, Warehouse
from fiscalign.operators import extra_weeks
from fiscalign.operators.periods import get_valid_periods
from fiscalign.plans import reports, weekly
from fiscalign.plans.report_builder import REPORT_SCENARIOS, ReportBuilder
from fiscalign.sources.outputs import OutputFolder
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    make_df,
    make_single_company_tables,
    make_quarters,
    make_calendar_rows,
    make_sale,
    write_tables,
)
from tests.support import assert_same_rows

MARCH_SETTINGS = Settings(run_date=day("2019-03-08"), panel_ids=(1,))

REPORT_COLUMNS = (
    "current_label",
    "days",
    "previous_transaction_amount",
    "previous_transaction_amount_adjusted",
    "current_transaction_amount",
    "current_transaction_amount_adjusted",
)
EXTRA_WEEK_ROW = ("4Q2017", 91, 29029, 26502, 67277, 62153)
RATIO_ROW = ("4Q2017", 91, 29029, 27090, 67277, 62790)
PRELIM_ROW = ("Prelim4Q2018", 39, 25623, 25896, 40092, 40365)
LAPPING_ROW = ("4Q2018", 98, 67277, 62790, 95914, 88830)
CALENDAR_SHIFT_ROWS = [
    ("1Q2018", 91, 37310, 37947, 71071, 71708),
    ("2Q2018", 91, 45591, 46228, 79352, 79989),
    ("3Q2018", 91, 53872, 54509, 87633, 88270),
]
EXPECTED_DECEMBER_REPORTS = {
    "extra_week": [EXTRA_WEEK_ROW],
    "ratio": [RATIO_ROW],
    "calendar_shift": [*CALENDAR_SHIFT_ROWS, PRELIM_ROW],
    "prelim": [PRELIM_ROW],
    "prelim_final": [PRELIM_ROW],
}
EXPECTED_MARCH_REPORTS = {
    "extra_week": [EXTRA_WEEK_ROW],
    "ratio": [RATIO_ROW],
    "calendar_shift": [*CALENDAR_SHIFT_ROWS, LAPPING_ROW],
    "lapping": [LAPPING_ROW],
}


def assert_all_reports(reports_df, expected: dict[str, list[tuple]]) -> None:
    expected_rows = [
        (report_type, method, label, days, *(factor * amount for amount in amounts))
        for method, factor in (("cs", 1), ("index", 2))
        for report_type, report_rows in expected.items()
        for label, days, *amounts in report_rows
    ]
    assert_same_rows(
        reports_df.select("report", "method_flag", *REPORT_COLUMNS), expected_rows
    )


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a factory that builds one report from the company's tables, with optional table overrides."""

    def build_report(
        report_type: str,
        settings: Settings = DECEMBER_SETTINGS,
        method: str = "cs",
        schedule=None,
        **table_overrides,
    ):
        source = write_tables(
            tmp_path_factory.mktemp("tables"),
            **make_single_company_tables(settings.cutoff, schedule) | table_overrides,
        )
        return ReportBuilder(Warehouse(spark, source), settings).build(
            [report_type], [method]
        )[method, report_type]

    return build_report


def test_main_job_publishes_all_tables_and_overwrites_on_rerun(spark, tmp_path):
    output = str(tmp_path / "out")
    source = write_tables(
        tmp_path / "december", **make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    )
    reports_df = reports.adjusted_panel_sales(spark, source, output, DECEMBER_SETTINGS)
    assert_all_reports(reports_df, EXPECTED_DECEMBER_REPORTS)
    final_row = reports_df.where(
        "report = 'prelim_final' AND method_flag = 'index'"
    ).first()
    assert (final_row.previous_denom_adjusted, final_row.current_denom_unadjusted) == (
        390,
        390,
    )
    assert (
        final_row.transaction_amount_ratio,
        final_row.denom_ratio,
        final_row.day_ratio,
    ) == (67277 / 62790, 98 / 91, 98 / 91)

    source = write_tables(
        tmp_path / "march", **make_single_company_tables(MARCH_SETTINGS.cutoff)
    )
    assert_all_reports(
        reports.adjusted_panel_sales(spark, source, output, MARCH_SETTINGS),
        EXPECTED_MARCH_REPORTS,
    )
    expected_counts = {
        "extra_week_detect": 1,
        "extra_week_quarters": 2,
        "shifted_quarters": 8,
        "staged_daily_sales": 16 * 91 + 7,
    }
    expected_counts |= {"quarantine/fiscal_calendar": 0} | {
        f"cs_{report_type}_report": len(EXPECTED_MARCH_REPORTS.get(report_type, []))
        for report_type in REPORT_SCENARIOS
    }
    assert {
        name: OutputFolder(spark, output).table(name).read().count()
        for name in expected_counts
    } == expected_counts


def test_weekly_refresh_resumes_from_failed_stage(spark, tmp_path):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    schedule = tables.pop("fiscal_schedule")
    del tables["fiscal_calendar"]
    schedule_only_source = write_tables(tmp_path / "first", fiscal_schedule=schedule)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        weekly.weekly_refresh(
            spark, schedule_only_source, str(tmp_path / "out"), DECEMBER_SETTINGS
        )
    source_without_schedule = write_tables(tmp_path / "second", **tables)
    assert_all_reports(
        weekly.weekly_refresh(
            spark, source_without_schedule, str(tmp_path / "out"), DECEMBER_SETTINGS
        ),
        EXPECTED_DECEMBER_REPORTS,
    )


@pytest.mark.parametrize(
    ("cutoff", "covered", "missing", "detected"),
    [
        ("2019-03-06", "acme", None, ["4Q2017"]),
        ("2019-05-08", "acme", None, []),
        ("2019-05-08", "acme", "2Q2018", ["4Q2017"]),
        ("2019-03-06", "Acme", None, []),
    ],
    ids=[
        "fifth latest",
        "sixth latest",
        "position counts, not the label",
        "not covered",
    ],
)
def test_detects_extra_week_in_latest_five_quarters(
    spark, cutoff, covered, missing, detected
):
    calendar_df = make_df(
        spark,
        "fiscal_calendar",
        [
            row
            for row in make_calendar_rows(make_quarters(), day(cutoff))
            if row[2] != missing
        ],
    )
    flagged_df = extra_weeks.mark_extra_weeks(
        get_valid_periods(calendar_df), make_df(spark, "coverage", [(covered,)] * 2)
    )
    assert [
        row.label for row in extra_weeks.detected_quarters(flagged_df).collect()
    ] == detected


def test_report_uses_prior_year_dates(report):
    row = report("extra_week").first()
    assert (row.current_begin_date, row.current_end_date) == (
        day("2016-10-30"),
        day("2017-01-28"),
    )
    assert (row.current_begin_date_adjusted, row.current_end_date_final) == (
        day("2016-10-30"),
        day("2017-01-21"),
    )


@pytest.mark.parametrize("year", [2000, 2010, 2020])
def test_matches_prior_year_across_decade_boundary(report, year):
    report_df = report(
        "extra_week", schedule=make_quarters(first_year=year - 1, long=f"4Q{year}")
    )
    assert_same_rows(
        report_df.select("previous_label", "current_label"),
        [(f"4Q{year - 1}", f"4Q{year}")],
    )


@pytest.mark.parametrize(("cutoff", "rows"), [("2018-11-16", 0), ("2018-11-17", 1)])
def test_prelim_requires_at_least_fourteen_days(report, cutoff, rows):
    assert (
        report(
            "prelim", fiscal_calendar=make_calendar_rows(make_quarters(), day(cutoff))
        ).count()
        == rows
    )


@pytest.mark.parametrize("kind", ["ratio", "prelim", "prelim_final"])
def test_report_is_empty_until_lapping_quarter_is_listed(report, kind):
    assert report(
        kind,
        quarter_reported=[("acme", "3Q18", None, None), ("other", "4Q18", None, None)],
    ).isEmpty()


def test_excludes_period_with_empty_adjusted_window(report):
    sales = [
        make_sale("acme_tab", day("2016-11-01")),
        make_sale("acme_tab", day("2018-02-01")),
    ]
    assert report("extra_week", daily_sales=sales).isEmpty()


def test_retains_period_with_only_null_amounts(report):
    sales = [
        make_sale("acme_tab", day("2016-11-01"), 5),
        make_sale("acme_tab", day("2017-11-01"), None),
    ]
    assert_same_rows(
        report("extra_week", daily_sales=sales).select(*REPORT_COLUMNS),
        [("4Q2017", 91, 5, 5, None, None)],
    )


def test_index_report_excludes_only_periods_missing_denominators_in_either_year(report):
    denominator_rows = [
        row
        for row in make_single_company_tables(DECEMBER_SETTINGS.cutoff)["daily_denom"]
        if row[0] >= day("2017-05-15")
    ]
    report_df = report("calendar_shift", method="index", daily_denom=denominator_rows)
    assert {row.current_label for row in report_df.collect()} == {
        "2Q2018",
        "3Q2018",
        "Prelim4Q2018",
    }


def test_name_variants_are_summed_and_reported_once_per_options_row(report):
    options = [
        ("acme_tab", "acme_adjusted", "all", 1, "A", None),
        ("acme_tab", "acme", "all", 2, "B", None),
    ]
    doubled_row = (*EXTRA_WEEK_ROW[:2], *(2 * amount for amount in EXTRA_WEEK_ROW[2:]))
    report_df = report("extra_week", report_options=options).select(
        "format_name", *REPORT_COLUMNS
    )
    assert_same_rows(report_df, [("A", *doubled_row), ("B", *doubled_row)])


@pytest.mark.parametrize(("long_quarter_days", "rows"), [(98, 0), (91, 1)])
def test_lapping_twelve_week_quarter_requires_matching_long_quarter_days(
    report, long_quarter_days, rows
):
    settings = replace(MARCH_SETTINGS, long_quarter_days=long_quarter_days)
    assert (
        report(
            "lapping", settings, schedule=make_quarters(lengths=(112, 84, 84, 84))
        ).count()
        == rows
    )


@pytest.mark.parametrize(
    ("settings", "kept"),
    [
        (DECEMBER_SETTINGS, {"1Q2018", "3Q2018", "Prelim4Q2018"}),
        (MARCH_SETTINGS, {"3Q2018", "4Q2018"}),
    ],
)
def test_suppresses_labels_for_lapping_companies_and_periods_for_specified_companies(
    report, settings, kept
):
    suppressions = {
        "suppressed_labels": ("1Q2018",),
        "suppressed_periods": (("acme", "2Q2018"), ("other", "3Q2018")),
    }
    assert {
        row.current_label
        for row in report("calendar_shift", replace(settings, **suppressions)).collect()
    } == kept


def test_blend_realigns_only_payment_channel(spark, tmp_path):
    amounts = [
        ("payment", "2017-01-30", 10),
        ("payment", "2017-03-01", 90),
        ("payment", "2018-03-01", 120),
    ]
    amounts += [
        ("store", "2017-01-30", 1),
        ("store", "2017-03-01", 39),
        ("store", "2018-03-01", 50),
    ]
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff) | {
        "channel_sales": [
            ("acme_tab", day(sale_date), channel, Decimal(amount))
            for channel, sale_date, amount in amounts
        ],
        "report_options": [("acme_tab", "acme", "all", 1, "Acme", "captive")],
    }
    blended_df = reports.captive_channel_blend(
        spark, write_tables(tmp_path, **tables), settings=DECEMBER_SETTINGS
    )
    assert_same_rows(
        blended_df, [(1, "Acme", "1Q2018", 90, 120, 40, 50, 130, 170, 140, 170)]
    )


def test_custom_report_without_offsets_has_equal_windows_and_pairs_only_consecutive_years(
    spark, tmp_path
):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    tables["fiscal_calendar"] = [
        row for row in tables["fiscal_calendar"] if row[2] != "1Q2017"
    ]
    source = write_tables(tmp_path, **tables)
    report_df = reports.custom_window_report(
        spark, source, "fiscal_quarter <= 2", 0, 0, where="days = 91"
    ).select(*REPORT_COLUMNS)
    assert_same_rows(
        report_df,
        [
            ("2Q2017", 91, 12467, 12467, 45591, 45591),
            ("2Q2018", 91, 45591, 45591, 79352, 79352),
        ],
    )
