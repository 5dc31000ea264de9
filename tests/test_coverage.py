"""Tests for coverage lists and backtests against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

from tests.inputs import day, date_in_quarter, option, make_sale
from tests.support import assert_same_rows

WEEKS = [day("2018-01-03"), day("2018-01-10"), day("2018-01-24")]
STATUSES = {
    ("dashboard", "acme"): ["active", "active", "active"],
    ("dashboard", "back"): ["active", "paused", "active"],
    ("dashboard", "brief"): ["Active", "active", None],
    ("subscription", "acme"): ["active", "paused"],
    ("subscription", "late"): [None, "active"],
}
SNAPSHOTS = [
    (parent, product, week, status)
    for (product, parent), statuses in STATUSES.items()
    for week, status in zip(WEEKS, statuses, strict=False)
] + [
    ("acme", "dashboard", WEEKS[1], "paused"),
    (None, "subscription", WEEKS[2], "active"),
]

# Panel growth is -0.1, 0.1, 0.3 and 0.5; reported growth = 0.1 + 0.5 * panel growth.
QUARTERLY_AMOUNTS = {f"{quarter}Q2016": (10, 100) for quarter in (1, 2, 3, 4)}
QUARTERLY_AMOUNTS |= {
    "1Q2017": (9, 105),
    "2Q2017": (11, 115),
    "3Q2017": (13, 125),
    "4Q2017": (15, 135),
    "1Q2018": (9, 0),
}
BACKTEST_TABLES = {
    "daily_sales": [
        make_sale("acme_tab", date_in_quarter(label), amount)
        for label, (amount, _) in QUARTERLY_AMOUNTS.items()
    ],
    "quarter_reported": [
        ("acme", label, None, Decimal(revenue))
        for label, (_, revenue) in QUARTERLY_AMOUNTS.items()
    ],
    "coverage": [("acme",), ("acme",)],
    "daily_denom": [],
}


def test_active_since_resets_after_pause(run):
    brand_options = [
        option("t", "acme_adjusted", name)
        for name in ("all", "shop", "shop_adjusted", "web", None)
    ]
    expected = [
        ("dashboard", "acme", WEEKS[2], WEEKS[0], 2),
        ("dashboard", "back", WEEKS[2], WEEKS[2], 0),
        ("subscription", "late", WEEKS[1], WEEKS[1], 0),
    ]
    assert_same_rows(
        run(
            "coverage_active_list",
            product_coverage=SNAPSHOTS,
            report_options=brand_options,
        ),
        expected,
    )


def test_weekly_changes_compare_consecutive_snapshots_per_product(run):
    changes = [
        ("dashboard", 1, "back", "dropped"),
        ("dashboard", 2, "back", "returned"),
    ]
    changes += [
        ("dashboard", 1, "brief", "added"),
        ("dashboard", 2, "brief", "dropped"),
    ]
    changes += [
        ("subscription", 1, "acme", "dropped"),
        ("subscription", 1, "late", "added"),
    ]
    expected = [
        (product, WEEKS[i], parent, WEEKS[i - 1], change)
        for product, i, parent, change in changes
    ]
    assert_same_rows(
        run("coverage_weekly_changes", product_coverage=SNAPSHOTS), expected
    )


def test_merged_coverage_uses_latest_snapshot_per_product(run):
    expected = [
        ("acme", True, False, True),
        ("back", True, False, False),
        ("late", False, True, False),
    ]
    assert_same_rows(run("coverage_merged", product_coverage=SNAPSHOTS), expected)


def test_earnings_calendar_includes_covered_companies_without_schedule(run):
    covered = [("acme",), ("acme",), ("Acme",), (None,)]
    reported = [("acme", "3Q18", None, Decimal(0))]
    acme_row = (
        "acme",
        "3Q2018",
        day("2018-11-03"),
        True,
        "4Q2018",
        day("2019-02-02"),
        52,
    )
    result_df = run(
        "coverage_fiscal_calendar", coverage=covered, quarter_reported=reported
    )
    assert_same_rows(
        result_df, [acme_row, ("Acme", None, None, False, None, None, None)]
    )


def test_reported_quarters_deduplicate_by_latest_date_then_highest_revenue(run):
    rows = [
        ("4Q18", WEEKS[0], 9),
        ("4Q2018", WEEKS[1], 5),
        ("4Q18", WEEKS[1], 6),
        ("4Q18", None, 8),
    ]
    rows += [
        ("4Q18", WEEKS[2], None),
        ("1Q19", None, None),
        ("4q18", WEEKS[2], 1),
        (" 4Q18", WEEKS[2], 1),
    ]
    reported = [
        ("acme", label, report_date, revenue and Decimal(revenue))
        for label, report_date, revenue in rows
    ]
    expected = [("acme", "4Q2018", WEEKS[1], 6, 4), ("acme", "1Q2019", None, None, 0)]
    assert_same_rows(run("reported_quarters", quarter_reported=reported), expected)


def test_backtest_errors_require_panel_growth_and_positive_revenue_in_both_years(run):
    expected = [
        ("1Q2017", "cs", -0.15),
        ("2Q2017", "cs", -0.05),
        ("3Q2017", "cs", 0.05),
        ("4Q2017", "cs", 0.15),
    ]
    assert_same_rows(
        run("backtest_errors", **BACKTEST_TABLES).select(
            "label", "method_flag", "error"
        ),
        expected,
    )


def test_backtest_metrics(run):
    assert_same_rows(
        run("backtest_metrics", **BACKTEST_TABLES),
        [("acme", "cs", 4, 0.0, 0.1, 0.0125**0.5, 1.0, 0.75)],
    )


def test_regression_recovers_slope_and_intercept(run):
    assert_same_rows(
        run("revenue_growth_regression", **BACKTEST_TABLES),
        [("acme", "cs", 4, 0.5, 0.1, 1.0)],
    )


def test_calendarized_revenue_is_prorated_by_sales_with_day_count_fallback(run):
    amounts = {"2016-03-31": 3, "2016-04-01": 1, "2016-06-30": 5}
    revenues = {"1Q16": Decimal(100), "2Q16": Decimal(910), "3Q16": None}
    reported = [
        ("acme", quarter, None, revenue) for quarter, revenue in revenues.items()
    ]
    sales = [
        make_sale("acme_tab", day(sale_date), amount)
        for sale_date, amount in amounts.items()
    ]
    expected = [
        ("2016-01-01", 75.0, 1, 0, 61),
        ("2016-04-01", 25.0 + 610, 2, 1, 91),
        ("2016-07-01", 300.0, 1, 1, 30),
    ]
    result_df = run(
        "calendarized_revenue", daily_sales=sales, quarter_reported=reported
    )
    assert_same_rows(
        result_df, [("acme", day(start), *metrics) for start, *metrics in expected]
    )
