"""Tests that streaming jobs match batch results regardless of row order, micro-batch boundaries and restarts."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from fiscalign.cli import JOBS
from fiscalign.definitions import build_definition_query
from fiscalign.sources.outputs import OutputFolder
from fiscalign.streaming import ingest, live_reports, monitoring
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    append_input_file,
    date_in_quarter,
    make_single_company_tables,
    option,
    make_sale,
    write_tables,
)
from tests.support import assert_same_rows

STREAMING_JOBS = sorted(name for name in JOBS if name.startswith("stream_"))

# Maps a streaming job to its quarantine table and the SQL fragment that selects the rows expected there.
EXPECTED_QUARANTINE = {
    "stream_sales_ingest": (
        "quarantine/clean_sales",
        "daily_sales WHERE tab IS NULL OR date IS NULL",
    ),
    "stream_weekly_sales": (
        "weekly_sales_too_late",
        "daily_sales WHERE tab IS NOT NULL AND loaded_at::DATE > date + 28",
    ),
    "stream_corrections_upsert": (
        "quarantine/winning_corrections",
        "sales_corrections WHERE tab IS NULL OR date IS NULL OR op IS NULL OR op NOT IN ('upsert', 'delete')",
    ),
}


def test_late_event_merges_adjacent_sessions(spark, tmp_path):
    start = datetime(2018, 2, 25, 2, 30)
    week = timedelta(weeks=1)

    def ingest_and_get_sessions(*load_times: datetime):
        append_input_file(
            tmp_path,
            "daily_sales",
            [
                make_sale("a", day("2018-01-01"), loaded=loaded_at)
                for loaded_at in load_times
            ],
        )
        sessions_df = monitoring.stream_feed_sessions(
            spark, tmp_path, str(tmp_path / "out")
        )
        return sessions_df.select("first_loaded_at", "n_rows")

    just_after_session_gap = start + 3 * week + timedelta(microseconds=1)
    session_starts = [start, start + 2 * week, just_after_session_gap]
    assert_same_rows(
        ingest_and_get_sessions(*session_starts),
        [(loaded_at, 1) for loaded_at in session_starts],
    )
    assert_same_rows(
        ingest_and_get_sessions(start + week), [(start, 3), (just_after_session_gap, 1)]
    )


def test_stream_output_is_empty_until_input_files_arrive(spark, tmp_path):
    (tmp_path / "daily_sales.parquet").mkdir()
    assert ingest.stream_sales_ingest(spark, tmp_path, str(tmp_path / "out")).isEmpty()
    append_input_file(tmp_path, "daily_sales", [make_sale("a", day("2018-01-01"))])
    assert (
        ingest.stream_sales_ingest(spark, tmp_path, str(tmp_path / "out")).count() == 1
    )


def test_stream_raises_when_output_exists_without_checkpoint(spark, tmp_path):
    append_input_file(tmp_path, "daily_sales", [])
    OutputFolder(spark, tmp_path / "out").table("clean_sales").replace(spark.range(1))
    with pytest.raises(RuntimeError, match="is gone"):
        ingest.stream_sales_ingest(spark, tmp_path, str(tmp_path / "out"))


def test_new_cutoff_rebuilds_quarter_to_date_report(spark, tmp_path):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    output = str(tmp_path / "out")
    append_input_file(tmp_path, "daily_sales", tables.pop("daily_sales"))
    source = write_tables(tmp_path, **tables)
    next_week_settings = replace(DECEMBER_SETTINGS, run_date=day("2018-12-21"))
    for settings, expected in (
        (DECEMBER_SETTINGS, (39, 40092, 25623)),
        (next_week_settings, (46, 47449, 30383)),
    ):
        report_df = live_reports.stream_quarter_to_date(
            spark, source, output, settings=settings
        )
        assert_same_rows(
            report_df.select("days", "cs_amount", "previous_cs_amount"), [expected]
        )


def test_changed_options_rebuild_extra_week_report(spark, tmp_path):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    append_input_file(tmp_path, "daily_sales", tables.pop("daily_sales"))
    for merchant in ("all", "renamed"):
        source = write_tables(
            tmp_path,
            **tables | {"report_options": [option("acme_tab", merchant=merchant)]},
        )
        report_df = live_reports.stream_extra_week_report(
            spark, source, str(tmp_path / "out")
        )
        assert_same_rows(
            report_df.select("merchant", "current_transaction_amount"),
            [(merchant, 67277)],
        )


@pytest.mark.parametrize(
    ("job", "n_tables"), [("stream_weekly_sales", 1), ("stream_quarter_to_date", 2)]
)
def test_single_row_micro_batch_rewrites_only_affected_bucket(
    spark, tmp_path, job, n_tables
):
    tabs = [f"tab {n}" for n in range(12)]
    output = tmp_path / "out"
    schedule = make_single_company_tables(DECEMBER_SETTINGS.cutoff)["fiscal_schedule"]
    write_tables(
        tmp_path,
        fiscal_schedule=schedule,
        report_options=[option(tab, merchant=tab) for tab in tabs],
    )
    sales = [
        make_sale(tab, date_in_quarter("1Q2019", day_no))
        for tab in tabs
        for day_no in (1, 8)
    ]
    file_snapshots = []
    for rows in (sales, sales[:1]):
        append_input_file(tmp_path, "daily_sales", rows)
        JOBS[job](spark, tmp_path, str(output))
        file_snapshots.append(set(output.glob("[!_]*/**/bucket_of_*/*.parquet")))
    assert len(file_snapshots[0]) >= 4 * n_tables
    assert (
        len({path.parent for path in file_snapshots[0] ^ file_snapshots[1]}) == n_tables
    )
