"""Tests for the daily run, pre-delivery checks and report revisions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from fiscalign import Warehouse
from fiscalign.definitions import build_definition_query
from fiscalign.operators.revisions import SALES_VERSIONS, build_sales_versions
from fiscalign.plans.delivery import published_report_checks, report_revisions
from fiscalign.plans.runbook import daily_run, runbook_week
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    make_df,
    date_in_quarter,
    make_single_company_tables,
    make_sale,
    write_tables,
)
from tests.support import assert_same_rows

ACTIVE_COVERAGE_ROWS = [("acme", "dashboard", DECEMBER_SETTINGS.cutoff, "active")]


def test_runbook_week_publishes_outputs_from_sales_loaded_as_of_each_run_date(
    spark, tmp_path
):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff) | {
        "fiscal_calendar": [],
        "product_coverage": ACTIVE_COVERAGE_ROWS,
    }
    tables["daily_sales"].append(
        make_sale(
            "acme_tab",
            date_in_quarter("4Q2017"),
            1000,
            loaded=datetime(2018, 12, 18, 23, 59),
        )
    )
    source = write_tables(tmp_path, **tables)
    output = str(tmp_path / "out")
    week_rows = runbook_week(
        spark, source, output, replace(DECEMBER_SETTINGS, run_date=day("2018-12-21"))
    ).collect()
    metrics = {(row.run_date.day, row.output_name): row[3:] for row in week_rows}
    assert [row.run_date.day for row in week_rows] == [14] * 3 + [17] * 12 + [
        18
    ] * 12 + [19] * 17
    assert {row.cutoff for row in week_rows} == {DECEMBER_SETTINGS.cutoff}
    assert (metrics[14, "calendar_roll"], metrics[14, "normalized_daily_sales"]) == (
        (13, None),
        (1048, None),
    )
    assert [metrics[run_day, "cs_extra_week_report"] for run_day in (17, 18, 19)] == [
        (1, 62153),
        (1, 63153),
        (1, 63153),
    ]
    assert (metrics[19, "cs_lapping_report"], metrics[19, "coverage_merged"]) == (
        (0, None),
        (1, None),
    )
    assert spark.read.parquet(f"{output}/cs_extra_week_report").count() == 1
    assert daily_run(
        spark, source, output, replace(DECEMBER_SETTINGS, run_date=day("2018-12-20"))
    ).isEmpty()


def test_reports_require_calendar_from_friday_run(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="run Friday 2018-12-14 first"):
        daily_run(
            spark,
            tmp_path,
            str(tmp_path),
            replace(DECEMBER_SETTINGS, run_date=day("2018-12-17")),
        )


def test_report_checks_use_latest_reports_and_custom_delivery_list(
    spark, tmp_path, run
):
    def collect_by_report(checks_df):
        return {row.report_name: row[1:] for row in checks_df.collect()}

    initial_checks = collect_by_report(
        run("published_report_checks", product_coverage=ACTIVE_COVERAGE_ROWS)
    )
    assert len(initial_checks) == 12
    assert (
        initial_checks["cs_ratio_report"],
        initial_checks["index_lapping_report"],
    ) == ((1, 1, 0, 0, 0, 67277), (0, 0, 0, 0, 0, None))

    options = [
        ("acme_tab", "acme", "all", None, "Acme", None),
        ("other", "acme", "all", 2, "Other", None),
    ]
    sales = [
        make_sale("acme_tab", date_in_quarter("4Q2016", 20), None),
        make_sale("acme_tab", date_in_quarter("4Q2017", 20), 5),
    ]
    source = write_tables(
        tmp_path / "tables", report_options=options, daily_sales=sales
    )
    empty_list_path = (
        write_tables(tmp_path / "list", product_coverage=[])
        + "/product_coverage.parquet"
    )
    warehouse = Warehouse(
        spark, source, further_tables={"delivery_list": empty_list_path}
    )
    rerun_checks = collect_by_report(
        published_report_checks(
            spark, warehouse, str(tmp_path / "out"), DECEMBER_SETTINGS
        )
    )
    assert rerun_checks["cs_ratio_report"] == (2, 1, 1, 2, 2, 10)


def test_revisions_distinguish_late_arriving_rows_from_corrections(run):
    late_load_time = datetime(2019, 3, 11)
    initial_labels = [
        "4Q2016",
        "4Q2017",
        "1Q2017",
        "1Q2018",
        "2Q2017",
        "3Q2017",
        "3Q2018",
    ]
    sales = [
        make_sale("acme_tab", date_in_quarter(label, 50), 10)
        for label in initial_labels
    ]
    sales += [
        make_sale("acme_tab", date_in_quarter(label, 50), 12, loaded=late_load_time)
        for label in ("4Q2017", "2Q2018")
    ]
    corrections = [
        (
            1,
            "acme_tab",
            date_in_quarter("4Q2017", 98),
            1,
            "upsert",
            Decimal(5),
            None,
            late_load_time,
        ),
        (
            2,
            "acme_tab",
            date_in_quarter("1Q2018", 50),
            1,
            "delete",
            None,
            None,
            late_load_time,
        ),
    ]
    result_df = run(
        "report_revisions", daily_sales=sales, sales_corrections=corrections
    )
    current_col = "current_transaction_amount"
    previous_col = "previous_transaction_amount"
    expected = [
        ("4Q2017", current_col, "restated", 10, 17, 2, 5),
        ("4Q2017", f"{current_col}_adjusted", "restated", 10, 12, 2, 0),
    ]
    for suffix in ("", "_adjusted"):
        expected += [
            ("1Q2018", column + suffix, "removed", 10, None, 0, -10)
            for column in (current_col, previous_col)
        ]
        expected += [
            ("2Q2018", column + suffix, "added", None, amount, amount, 0)
            for column, amount in ((current_col, 12), (previous_col, 10))
        ]
    assert_same_rows(
        result_df.where("method_flag = 'cs' AND report != 'ratio'").select(
            result_df.columns[4:]
        ),
        expected,
    )


def test_rows_shared_across_sales_versions_are_not_duplicated(spark):
    sale_date = day("2018-03-01")
    late_load_time = datetime(2019, 3, 11)
    sales = [make_sale(tab, sale_date) for tab in ("same", "resent", "deleted")]
    sales += [
        make_sale("resent", sale_date, 2, loaded=late_load_time),
        make_sale("blank", sale_date, None),
    ]
    corrections = [(1, "deleted", sale_date, 1, "delete", None, None, late_load_time)]
    versions_df = build_sales_versions(
        make_df(spark, "daily_sales", sales),
        make_df(spark, "sales_corrections", corrections),
        late_load_time.date(),
    )
    expected = [
        ("same", 1, True, True, True),
        ("blank", None, True, True, True),
        ("deleted", 1, True, True, False),
    ]
    expected += [("resent", 1, True, False, False), ("resent", 2, False, True, True)]
    assert versions_df.count() == len(expected)
    assert_same_rows(
        versions_df.select("tab", "cs_amount_all", *SALES_VERSIONS), expected
    )
