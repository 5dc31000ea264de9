"""Tests that each replayed Friday run uses only the data loaded by its run date."""

from __future__ import annotations

from datetime import datetime

from fiscalign.operators.history import replay_runs
from fiscalign.operators.joins import MEMORY_LIMIT_SETTING
from fiscalign.operators.roll import select_prelim_pairs
from fiscalign.operators.sales import map_tabs_to_series
from fiscalign.plans.sales import point_in_time_history
from fiscalign.sources.schemas import SCHEDULE_SCHEMA
from tests.inputs import (
    DECEMBER_SETTINGS,
    to_raw_schedule,
    day,
    make_df,
    date_in_quarter,
    make_single_company_tables,
    make_quarters,
    make_sale,
    write_tables,
)
from tests.support import assert_same_rows, snapshot_data_files, count_shuffled_rows

# 2Q2017 begins on 30 April. Its prelim period has 11 days on Friday 12 May and 18 days a week later.
FRIDAYS = [
    day(f"2017-{month_day}") for month_day in ("05-12", "05-19", "05-26", "06-02")
]


def replay_history(spark, tmp_path, sales, start_date=FRIDAYS[0], end_date=FRIDAYS[-1]):
    source = write_tables(
        tmp_path / "tables",
        **make_single_company_tables(DECEMBER_SETTINGS.cutoff) | {"daily_sales": sales},
    )
    return point_in_time_history(
        spark, source, str(tmp_path), DECEMBER_SETTINGS, start_date, end_date
    )


def test_replay_includes_rows_only_after_sale_date_and_load_time(spark, tmp_path):
    sales = [
        make_sale("acme_tab", date_in_quarter("2Q2016", 18), 10),
        make_sale("acme_tab", date_in_quarter("2Q2016", 19), 30),
        make_sale("acme_tab", date_in_quarter("2Q2017", 1), None),
        make_sale(
            "acme_tab",
            date_in_quarter("2Q2017", 2),
            20,
            loaded=datetime(2017, 5, 26, 23, 59, 59),
        ),
        make_sale(
            "acme_tab", date_in_quarter("2Q2017", 3), 40, loaded=datetime(2017, 5, 27)
        ),
        make_sale(
            "acme_tab", date_in_quarter("2Q2017", 33), 99, loaded=datetime(2017, 5, 1)
        ),
        make_sale(
            "acme_tab", date_in_quarter("2Q2016", 1), 99, loaded=datetime(2017, 6, 3)
        ),
    ]
    metrics = [
        (18, None, 10, None, 20, None, None),
        (25, 20, 40, 40, 80, -0.5, -0.5),
        (32, 60, 40, 120, 80, 0.5, 0.5),
    ]
    expected = [
        (run_date, "acme", "all", "Prelim2Q2017", *row)
        for run_date, row in zip(FRIDAYS[1:], metrics, strict=True)
    ]
    assert_same_rows(replay_history(spark, tmp_path, sales), expected)


def test_partial_replay_overwrites_only_requested_partitions(spark, tmp_path):
    sales = make_single_company_tables(DECEMBER_SETTINGS.cutoff)["daily_sales"]
    history_path = tmp_path / "point_in_time_history"
    full_history = replay_history(spark, tmp_path, sales).collect()
    files_before = snapshot_data_files(history_path / f"run_date={FRIDAYS[1]}")
    assert_same_rows(
        replay_history(spark, tmp_path, sales, day("2017-05-27")), [max(full_history)]
    )
    assert replay_history(spark, tmp_path, [], FRIDAYS[2], FRIDAYS[2]).collect() == []
    assert_same_rows(
        spark.read.parquet(str(history_path)).select("run_date"),
        [(FRIDAYS[1],), (FRIDAYS[3],)],
    )
    assert snapshot_data_files(history_path / f"run_date={FRIDAYS[1]}") == files_before


def test_replay_shuffles_weekly_sums_when_periods_cannot_be_broadcast(spark):
    session = spark.newSession()
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set(MEMORY_LIMIT_SETTING, 2000)
    sales = tables["daily_sales"] * 10
    options_df = make_df(session, "report_options", tables["report_options"])
    pairs_df = select_prelim_pairs(
        make_df(session, SCHEDULE_SCHEMA, make_quarters()),
        day("2017-01-04"),
        DECEMBER_SETTINGS.cutoff,
    )
    panel_df = make_df(session, "date date, panel_transactions decimal(30,10)", [])
    replayed_df = replay_runs(
        make_df(session, "daily_sales", sales),
        map_tabs_to_series(options_df),
        pairs_df,
        panel_df,
    )
    assert 0 < count_shuffled_rows(replayed_df) < len(sales) / 4


def test_quarter_history_excludes_runs_that_select_an_overlapping_period(
    spark, tmp_path
):
    nested_periods = make_quarters(
        first_day=day("2017-05-22"), first_year=2030, years=1, lengths=[5]
    )
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff) | {
        "fiscal_schedule": to_raw_schedule([*make_quarters(), *nested_periods])
    }
    source = write_tables(tmp_path / "overlapping", **tables)
    result_df = point_in_time_history(
        spark, source, None, DECEMBER_SETTINGS, FRIDAYS[0], FRIDAYS[-1]
    )
    first_row, _, last_row = sorted(
        replay_history(spark, tmp_path, tables["daily_sales"]).collect()
    )
    assert_same_rows(result_df, [first_row, last_row])
