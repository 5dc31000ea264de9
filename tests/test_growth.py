"""Tests for growth and trend metrics against hand-calculated results."""

from __future__ import annotations

import csv
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    date_in_quarter,
    option,
    make_quarters,
    make_calendar_rows,
    make_sale,
)
from tests.support import assert_same_rows


def make_quarterly_sales(
    amounts: dict[str, object], tab: str = "acme_tab"
) -> list[tuple]:
    """Build one sale per quarter, dated late enough to fall outside any preliminary period."""
    return [
        make_sale(tab, date_in_quarter(label, 80), amount)
        for label, amount in amounts.items()
    ]


def test_period_growth_requires_consecutive_years_and_positive_base(run):
    sales = make_quarterly_sales(
        {
            "1Q2016": 5,
            "1Q2018": 9,
            "2Q2016": 0,
            "2Q2017": 4,
            "2Q2018": None,
            "4Q2016": 10,
            "4Q2017": 15,
        }
    )
    panel_counts = [
        (date_in_quarter(label), 1, None, None, Decimal(count))
        for label, count in (("4Q2016", 91), ("4Q2017", 196))
    ]
    result_df = run("period_growth", daily_sales=sales, daily_denom=panel_counts).drop(
        "parent_merchant", "merchant"
    )
    expected = [
        ("2Q2017", "2Q2016", None, None),
        ("2Q2018", "2Q2017", None, None),
        ("4Q2017", "4Q2016", 0.5, -0.25),
    ]
    assert_same_rows(result_df, expected)


def test_fiscal_year_sales_require_four_quarters_and_normalize_to_52_weeks(run):
    amounts = {
        f"{quarter}Q{year}": amount
        for year, amount in ((2016, 52), (2017, 53))
        for quarter in (1, 2, 3, 4)
    }
    result_df = run(
        "fiscal_year_sales", daily_sales=make_quarterly_sales(amounts | {"1Q2018": 1})
    ).drop("parent_merchant", "merchant")
    assert_same_rows(
        result_df,
        [(2016, 364, 208, 208.0, None, None), (2017, 371, 212, 208.0, 1 / 52, 0.0)],
    )


def test_top_movers_break_ties_by_name_and_require_consecutive_quarters(run):
    latest_sales = {
        "b": ("1Q", 3),
        "a": ("1Q", 3),
        "slower": ("1Q", 1),
        "steady": ("1Q", 2),
        "skipped": ("2Q", 9),
    }
    sales = [
        row
        for name, (quarter, amount) in latest_sales.items()
        for row in make_quarterly_sales(
            {"4Q2016": 1, "4Q2017": 2, f"{quarter}2017": 1, f"{quarter}2018": amount},
            name,
        )
    ]
    calendar = [
        row
        for name in latest_sales
        for row in make_calendar_rows(make_quarters(name), DECEMBER_SETTINGS.cutoff)
    ]
    options = [option(name, name) for name in latest_sales]
    result_df = run(
        "growth_top_movers",
        daily_sales=sales,
        fiscal_calendar=calendar,
        report_options=options,
    ).drop("label")
    assert_same_rows(
        result_df,
        [
            ("up", 1, "a", 2.0, 1.0),
            ("up", 2, "b", 2.0, 1.0),
            ("down", 1, "slower", 0.0, -1.0),
        ],
    )


def test_like_week_growth_drops_extra_week_or_shifts_prior_year(run):
    result_df = run("adjusted_growth").where("current_label IN ('4Q2017', '1Q2018')")
    extra_week = (67277 / 29029 - 1, 62153 / 29029 - 1)
    calendar_shift = (71071 / 37310 - 1, 71071 / 37947 - 1)
    expected = [("extra_week", *extra_week), ("calendar_shift", *calendar_shift)] * 2
    assert_same_rows(
        result_df.select("report", "raw_growth", "like_week_growth"), expected
    )


def test_projection_adjusts_quarter_to_date_growth_for_prior_year_extra_week(run):
    like_week_ratio = 40092 / 25896
    extra_week_factor = 67277 / 62790
    result_df = run("prelim_growth_projection").drop(
        "format_name", "parent_merchant", "merchant", "current_label"
    )
    assert_same_rows(
        result_df,
        [
            (
                method,
                like_week_ratio - 1,
                extra_week_factor,
                like_week_ratio / extra_week_factor - 1,
            )
            for method in ("cs", "index")
        ],
    )


def test_crosstab_csv_uses_adjusted_growth_when_available(run, tmp_path):
    run("growth_crosstab")
    (part_file,) = (tmp_path / "out" / "growth_crosstab.csv").glob("part-*")
    header, *records = csv.reader(part_file.read_text().splitlines(), delimiter="|")
    assert header == [
        "parent_merchant",
        "merchant",
        "fiscal_year",
        "q1",
        "q2",
        "q3",
        "q4",
        "n_adjusted",
    ]
    assert [(record[2], record[7]) for record in records] == [
        ("2017", "1"),
        ("2018", "3"),
    ]
    ratios = [
        float(cell) + 1 if cell else None for record in records for cell in record[3:7]
    ]
    expected_2017 = [37310 / 4186, 45591 / 12467, 53872 / 20748, 62153 / 29029]
    assert ratios == pytest.approx(
        [*expected_2017, 71071 / 37947, 79352 / 46228, 87633 / 54509, None]
    )


def test_fourteenth_week_has_no_prior_year(run):
    daily_amounts = [
        ("4Q2016", 7, 2),
        ("4Q2016", 8, -1),
        ("4Q2017", 1, 1),
        ("4Q2017", 7, 2),
        ("4Q2017", 14, 5),
    ]
    daily_amounts += [("4Q2017", 15, None), ("4Q2017", 92, 7)]
    sales = [
        make_sale("acme_tab", date_in_quarter(label, day_no), amount)
        for label, day_no, amount in daily_amounts
    ]
    result_df = run("fiscal_week_growth", daily_sales=sales).where("label = '4Q2017'")
    expected = [(1, 3, 2, 0.5), (2, 5, -1, None), (14, 7, None, None)]
    assert_same_rows(
        result_df.select("week_no", "cs_amount", "previous_cs_amount", "growth"),
        expected,
    )


def test_quarter_to_date_curve_fills_missing_days_and_carries_running_total(run):
    daily_amounts = [
        ("4Q2017", 2, 10),
        ("4Q2018", 1, 1),
        ("4Q2018", 2, None),
        ("4Q2018", 39, 2),
        ("4Q2018", 40, 99),
    ]
    sales = [
        make_sale("acme_tab", date_in_quarter(label, day_no), amount)
        for label, day_no, amount in daily_amounts
    ]
    result_df = run("quarter_to_date_curve", daily_sales=sales).where(
        "label = 'Prelim4Q2018'"
    )
    expected = [
        (1, 1, 1, 0),
        *((day_no, 0, 1, 10) for day_no in range(2, 39)),
        (39, 2, 3, 10),
    ]
    assert_same_rows(
        result_df.select("day_no", "cs_amount", "cs_to_date", "previous_cs_to_date"),
        expected,
    )


def test_trailing_windows_span_28_calendar_days_inclusive(run):
    end_date = day("2018-06-30")
    amounts_by_lag = {0: 1, 27: 2, 28: 100, 363: 100, 364: 4, 391: 8, 392: 100}
    result_df = run(
        "trailing_growth",
        daily_sales=[
            make_sale("a", end_date - timedelta(lag), amount)
            for lag, amount in amounts_by_lag.items()
        ],
    )
    metrics_by_date = {row.date: row[2:] for row in result_df.collect()}
    assert metrics_by_date[end_date] == (3, 12, -0.75)
    assert metrics_by_date[end_date - timedelta(392)] == (100, 0, None)


def test_prelim_growth_matches_final_growth_once_all_sales_are_included(run):
    daily_amounts = [
        ("1Q2016", 1, 10),
        ("1Q2017", 1, 10),
        ("1Q2017", 22, 5),
        ("2Q2016", 15, 10),
        ("2Q2017", 1, 10),
    ]
    sales = [
        make_sale("acme_tab", date_in_quarter(label, day_no), amount)
        for label, day_no, amount in daily_amounts
    ]
    expected = [
        (2, 1, 0.5, 0.5),
        (3, 2, 0.25, 0.25),
        *((weeks, 2, 0.0, 0.0) for weeks in range(4, 13)),
    ]
    assert_same_rows(run("prelim_accuracy_by_week", daily_sales=sales), expected)


def test_daily_tables_count_each_options_row_and_keep_dates_without_panel_counts(run):
    jan_1, jan_2, jan_4 = (day(f"2018-01-0{n}") for n in (1, 2, 4))
    late_load_time = datetime(2018, 2, 1)
    tables = {
        "daily_sales": [
            make_sale("t", jan_1, 1),
            make_sale("t", jan_1, None, loaded=late_load_time),
            make_sale("t", jan_2),
            make_sale("t", jan_4),
        ],
        "report_options": [
            option("t"),
            option("t", "acme_adjusted"),
            option("t", merchant=None),
        ],
        "daily_denom": [
            (panel_date, 1, None, None, Decimal(count))
            for panel_date, count in ((jan_1, 4), (jan_1, 4), (jan_2, 0))
        ],
    }
    normalized_df = run("normalized_daily_sales", **tables).drop(
        "parent_merchant", "merchant"
    )
    assert_same_rows(
        normalized_df,
        [(jan_1, 4, 8, 500_000.0), (jan_2, 4, 0, None), (jan_4, 4, None, None)],
    )
    base_by_date = {
        row.date: row for row in run("panel_base_table", **tables).collect()
    }
    assert (
        base_by_date[jan_1].n_rows,
        base_by_date[jan_1].cs_amount,
        base_by_date[jan_1].last_loaded_at,
    ) == (4, 2, late_load_time)
    assert (base_by_date[jan_2].week_end, base_by_date[jan_4].week_end) == (
        day("2018-01-03"),
        day("2018-01-10"),
    )
