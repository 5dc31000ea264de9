"""Tests for running a directory of SQL scripts as a batch."""

from __future__ import annotations

import logging

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fiscalign import Warehouse
from fiscalign.plans.sql_jobs import ScriptError, SqlBatch, sql_batch
from fiscalign.sources.scripts import split_statements
from tests.inputs import write_tables
from tests.support import assert_same_rows

SETUP_SQL = "DROP TABLE IF EXISTS trail; CREATE TABLE trail AS SELECT parent_merchant AS step FROM coverage"


@pytest.mark.parametrize(
    ("text", "statements"),
    [
        ("a; b", ["a", "b"]),
        (" ;a;;\r\n;", ["a"]),
        ("-- nothing; at all\n/* or; here */", []),
        ("a -- it's; not over\r\nb; -- that's all", ["a -- it's; not over\r\nb"]),
        (
            "a /* outer /* inner; */ still; */ b; c",
            ["a /* outer /* inner; */ still; */ b", "c"],
        ),
        ("a '--;'; b \"/*;\"; c `;`", ["a '--;'", 'b "/*;"', "c `;`"]),
        (r"a 'it\'s; so'; b 'it''s; so'", [r"a 'it\'s; so'", "b 'it''s; so'"]),
        (r"a r'\'; b", [r"a r'\'", "b"]),
        (r"a or'\';'; b", [r"a or'\';'", "b"]),
    ],
)
def test_split_statements_ignores_semicolons_in_comments_and_quotes(text, statements):
    assert split_statements(text) == statements


@given(st.lists(st.text("ar;'\"`\\-/*\n ")))
def test_string_literals_never_terminate_statement(literals):
    statements = [
        "SELECT '" + literal.replace("\\", "\\\\").replace("'", "''") + "'"
        for literal in literals
    ]
    assert split_statements(";".join(statements)) == statements


@pytest.fixture
def source(tmp_path):
    return write_tables(tmp_path / "tables", coverage=[("start",)])


@pytest.fixture
def batch(spark, tmp_path, source):
    """Return a factory that adds files to the scripts directory and builds a ``SqlBatch`` over new and existing files."""

    def make_batch(files: dict[str, str]) -> SqlBatch:
        for name, text in files.items():
            path = tmp_path / "scripts" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(text, encoding="utf-8")
        return SqlBatch(
            Warehouse(spark, source), tmp_path / "scripts", tmp_path / "out folder"
        )

    return make_batch


def test_scripts_run_in_filename_order_and_are_logged(batch, caplog):
    ignored_files = dict.fromkeys(
        ["9_reset.sql", "notes.txt", "old.sql/1.sql"], "DROP TABLE trail"
    )
    files = {
        "2 more.sql": "INSERT INTO trail VALUES ('≤; more')",
        "10.sql": SETUP_SQL,
        "3.sql": "-- retired",
    }
    runner = batch(files | ignored_files)
    for _ in range(2):
        with caplog.at_level(logging.INFO, "fiscalign"):
            completed_steps = runner.run(exclude={"9_reset.sql"})
        assert [(step.position, step.name) for step in completed_steps] == [
            (1, "10.sql"),
            (2, "2 more.sql"),
            (3, "3.sql"),
        ]
        assert_same_rows(runner.table("trail"), [("start",), ("≤; more",)])
    assert "2. 2 more.sql took" in caplog.text


@pytest.mark.parametrize(
    "catalog_is_lost",
    [False, True],
    ids=["same process", "new process without a metastore"],
)
def test_batch_stops_on_failure_and_resumes_from_failed_script(batch, catalog_is_lost):
    script_template = (
        "INSERT INTO trail VALUES ('second'); INSERT INTO trail SELECT 'fixed' FROM {}"
    )
    runner = batch(
        {
            "1.sql": SETUP_SQL,
            "2.sql": script_template.format("absent"),
            "3.sql": "INSERT INTO trail VALUES ('third')",
        }
    )
    with pytest.raises(ScriptError, match="2.sql failed.*absent"):
        runner.run()
    assert_same_rows(runner.table("trail"), [("start",), ("second",)])

    runner = batch({"2.sql": script_template.format("coverage")})
    runner.database += "_anew" * catalog_is_lost
    assert [step.name for step in runner.run(resume=True)] == [
        "1.sql",
        "2.sql",
        "3.sql",
    ]
    assert_same_rows(
        runner.table("trail"),
        [("start",), ("second",), ("second",), ("fixed",), ("third",)],
    )
    runner.run()
    assert runner.table("trail").count() == 4


def test_new_process_recovers_partitioned_table(batch):
    create_sql = "CREATE TABLE parts PARTITIONED BY (p) AS SELECT 1 AS n, 'a' AS p; CREATE VIEW ones AS SELECT 1 AS n"
    batch({"1.sql": create_sql}).run()
    runner = batch({"2.sql": "INSERT INTO parts VALUES (2, 'b')"})
    runner.database += "_anew"
    runner.run(exclude={"1.sql"})
    assert_same_rows(runner.table("parts"), [(1, "a"), (2, "b")])


def test_failed_assertion_in_standalone_select_stops_batch(batch):
    with pytest.raises(ScriptError, match="check.sql failed"):
        batch({"check.sql": "SELECT assert_true(count(*) = 0) FROM coverage"}).run()


def test_job_returns_script_timings(spark, tmp_path, source, batch):
    batch({"1.sql": SETUP_SQL})
    (timing,) = sql_batch(spark, source, str(tmp_path / "scripts")).collect()
    assert (timing.position, timing.script) == (1, "1.sql")
    assert timing.seconds > 0


def test_missing_scripts_directory_raises(spark, tmp_path, source):
    with pytest.raises(FileNotFoundError):
        sql_batch(spark, source, str(tmp_path / "misspelt"))
