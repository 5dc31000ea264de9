"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from fiscalign import Settings, cli
from fiscalign.plans.sql_jobs import ScriptError
from fiscalign.settings import SETTINGS_ENV_VAR
from tests.inputs import day, make_single_company_tables, write_tables


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.delenv(SETTINGS_ENV_VAR)
    return write_tables(
        tmp_path / "tables", **make_single_company_tables(day("2018-12-12"))
    )


def test_calendar_roll_accepts_run_date_table_and_output_options(
    tmp_path, source, capsys
):
    schedule_args = ["--table", "fiscal_schedule", f"{source}/fiscal_schedule.parquet"]
    cli.main(
        [
            "calendar_roll",
            *schedule_args,
            "--output",
            str(tmp_path),
            "--run-date",
            "2018-12-14",
        ]
    )
    assert (tmp_path / "fiscal_calendar_20181214.csv").is_dir()
    assert "Prelim4Q2018" in capsys.readouterr().out


def test_passes_options_to_job_and_saves_result(spark, source):
    job_args = [
        "--periods",
        "fiscal_quarter = 1",
        "--begin-offset",
        "-14",
        "--where",
        "current_label = '1Q2018'",
    ]
    cli.main(
        [
            "custom_window_report",
            "--data",
            source,
            *job_args,
            "--save",
            "table:custom_report",
        ]
    )
    (row,) = spark.table("custom_report").collect()
    assert (row.current_begin_date - row.current_begin_date_adjusted).days == 14


def test_publishing_job_requires_output_option(source):
    with pytest.raises(SystemExit):
        cli.main(["adjusted_panel_sales", "--data", source])


def test_settings_file_overrides_defaults(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text(
        'panel_ids = [1, 2]\nsuppressed_periods = [["acme", "1Q2018"]]\nstrict = true\n'
    )
    expected = Settings(
        day("2018-12-14"), (1, 2), suppressed_periods=(("acme", "1Q2018"),), strict=True
    )
    assert Settings.read(path, day("2018-12-14")) == expected
    assert abs((Settings.read(path, None).run_date - date.today()).days) <= 1


def test_settings_default_to_today_with_no_panel_ids_or_suppressions(source):
    settings = Settings.read(None, None)
    assert abs((settings.run_date - date.today()).days) <= 1
    assert (
        settings.panel_ids
        == settings.suppressed_labels
        == settings.suppressed_periods
        == ()
    )
    with pytest.raises(ValueError, match="panel_ids"):
        cli.main(["period_growth", "--data", source])
    with pytest.raises(ValueError, match="panel_ids"):
        cli.JOBS["period_growth"](cli.build_session(), source)


def test_reads_settings_path_from_env_var(tmp_path, monkeypatch):
    (tmp_path / "settings.toml").write_text("run_date = 2018-12-14\npanel_ids = [1]\n")
    monkeypatch.setenv(SETTINGS_ENV_VAR, str(tmp_path / "settings.toml"))
    assert Settings.of(None) == Settings(day("2018-12-14"), (1,))
    assert Settings.of(Settings(panel_ids=(2,))).panel_ids == (2,)


def test_failed_sql_batch_resumes_after_missing_table_is_provided(
    spark, tmp_path, source
):
    scripts_dir = tmp_path / "scripts"
    scripts_dir.mkdir()
    (scripts_dir / "1.sql").write_text("CREATE TABLE counts AS SELECT 0L AS n")
    (scripts_dir / "2.sql").write_text(
        "INSERT INTO counts SELECT count(*) FROM Options_Archive"
    )
    command = [
        "sql_batch",
        "--data",
        source,
        "--scripts",
        str(scripts_dir),
        "--output",
        str(tmp_path / "out"),
    ]
    with pytest.raises(ScriptError, match="2.sql"):
        cli.main(command)
    cli.main(
        [
            *command,
            "--resume",
            "--table",
            "options_archive",
            f"{source}/report_options.parquet",
        ]
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/out/tables/*/counts").collect()) == [
        (0,),
        (1,),
    ]
