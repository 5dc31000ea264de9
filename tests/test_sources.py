"""Tests for reading inputs from files, the catalog and a remote warehouse, and for writing delimited text."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from fiscalign import Warehouse
from fiscalign.plans.calendars import calendar_roll, schedule_load, schedule_rejects
from fiscalign.plans.sql_jobs import warehouse_query_fetch
from fiscalign.sources import delimited
from fiscalign.sources.files import SharedPath
from fiscalign.sources.remote import JdbcConnection
from fiscalign.sources.schemas import INPUT_SCHEMAS, SCHEDULE_SCHEMA, SchemaError
from fiscalign.sources.warehouse import save
from tests.inputs import to_raw_schedule, day, make_df, make_quarters, write_tables
from tests.support import assert_same_rows

EDGE_CASE_NAMES = [
    "a|b",
    " padded ",
    'say "hi"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "#1",
    "NULL",
    "商店",
    "😀",
    "￮",
]

# Dummy test values: the URL is unreachable and the password is not a real credential.
JDBC_ENV = {
    "FISCALIGN_JDBC_URL": "jdbc:nowhere://example.invalid/sales",
    "FISCALIGN_JDBC_PASSWORD": "made-up",
}


def test_calendar_file_round_trips_special_characters_across_part_files(
    at_scale, tmp_path
):
    rows = [
        row for name in sorted(EDGE_CASE_NAMES) for row in make_quarters(name, years=1)
    ]
    target = SharedPath(at_scale, tmp_path / "calendar.csv")
    delimited.write_calendar_file(
        make_df(at_scale, SCHEDULE_SCHEMA, reversed(rows)), target
    )
    assert len(list((tmp_path / "calendar.csv").glob("part-*"))) > 1
    assert_same_rows(delimited.read_calendar_file(at_scale, target), rows)

    record_numbers, lines = zip(
        *sorted(delimited.read_numbered_records(at_scale, target).collect()),
        strict=True,
    )
    assert record_numbers == tuple(range(1, len(rows) + 2))
    header, *records = csv.reader(
        io.StringIO("\n".join(lines), newline=""), delimiter="|"
    )
    assert header == SCHEDULE_SCHEMA.names
    assert [tuple(record[:2]) for record in records] == [row[:2] for row in rows]
    quoted_names = {
        row[0]
        for row, line in zip(rows, lines[1:], strict=True)
        if line.startswith('"')
    }
    assert quoted_names == {
        name for name in EDGE_CASE_NAMES if set(name) & set('|"\r\n')
    }


def test_empty_calendar_writes_header_only(spark, tmp_path):
    target = SharedPath(spark, tmp_path / "calendar.csv")
    delimited.write_calendar_file(make_df(spark, SCHEDULE_SCHEMA, []), target)
    assert_same_rows(
        delimited.read_numbered_records(spark, target),
        [(1, "|".join(SCHEDULE_SCHEMA.names))],
    )


def test_schedule_file_is_read_by_column_name(spark, tmp_path):
    path = tmp_path / "schedule.csv"
    header = ["note", *reversed(SCHEDULE_SCHEMA.names)]
    record = ["ignored", *"87654321", '" a|""b"" "']
    path.write_bytes(f"﻿{'|'.join(header)}\r\n{'|'.join(record)}\r\n".encode())
    raw_df = Warehouse(spark, locations={"fiscal_schedule": path})["fiscal_schedule"]
    assert_same_rows(raw_df, [(' a|"b" ', *"12345678")])


def test_schedule_file_missing_column_raises(spark, tmp_path):
    path = tmp_path / "schedule.csv"
    path.write_text("|".join(SCHEDULE_SCHEMA.names[:-1]) + "\n")
    with pytest.raises(
        SchemaError, match="fiscal_schedule lacks the column.* report_days"
    ):
        Warehouse(spark, locations={"fiscal_schedule": path})["fiscal_schedule"]


def make_corrupt_schedule(spark, tmp_path, corrupt_row):
    """Return a warehouse with a sixteen-quarter schedule whose third row is deliberately corrupted."""
    lines = [
        "|".join(fields)
        for fields in (SCHEDULE_SCHEMA.names, *to_raw_schedule(make_quarters()))
    ]
    lines[3], lines[9] = corrupt_row(lines[3]), lines[9].replace("acme", '"acme"')
    (tmp_path / "schedule.csv").write_text("\n".join(lines))
    return Warehouse(spark, locations={"fiscal_schedule": tmp_path / "schedule.csv"})


@pytest.mark.parametrize("field", ["acme", "3Q2016"])
def test_calendar_roll_raises_on_unclosed_quote(spark, tmp_path, field):
    with pytest.raises(Exception, match="a quote is never closed"):
        calendar_roll(
            spark,
            make_corrupt_schedule(
                spark, tmp_path, lambda line: line.replace(field, f'"{field}')
            ),
        )


@pytest.mark.parametrize(
    ("ending", "reason"), [("|91|more", "surplus_field"), ("", "missing_field")]
)
def test_wrong_field_count_rejects_only_malformed_row(spark, tmp_path, ending, reason):
    warehouse = make_corrupt_schedule(
        spark, tmp_path, lambda line: line.removesuffix("|91") + ending
    )
    assert schedule_load(spark, warehouse).count() == 15
    assert_same_rows(
        schedule_rejects(spark, warehouse).select("label", "reason"),
        [("3Q2016", reason)],
    )


def test_schedule_file_is_read_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    raw_df = make_corrupt_schedule(
        session, tmp_path, lambda line: line.replace("acme", '12" subs')
    )["fiscal_schedule"]
    rows_per_partition = dict(raw_df.groupBy(F.spark_partition_id()).count().collect())
    assert len(rows_per_partition) > 1 and sum(rows_per_partition.values()) == 16


def test_catalog_table_is_cast_to_schema_and_allows_missing_optional_columns(spark):
    columns = "'t' AS tab, '2019-01-02' AS date, 1.5D AS cs_amount_all, 3 AS index_blended_amount_all, 0 AS other"
    spark.sql(f"SELECT {columns}").createOrReplaceTempView("loosely_typed_sales")
    sales_df = Warehouse(spark, locations={"daily_sales": "table:loosely_typed_sales"})[
        "daily_sales"
    ]
    assert sales_df.schema.toNullable() == INPUT_SCHEMAS["daily_sales"]
    assert_same_rows(sales_df, [("t", day("2019-01-02"), 1.5, 3, None, None)])


@pytest.mark.parametrize(
    "location", ["{folder}/saved", "{folder}/saved.csv", "table:saved_options"]
)
def test_saved_result_can_be_read_as_input(spark, tmp_path, location):
    rows = [("a|b", " acme", None, 7, "Acme", "standard")]
    location = location.format(folder=tmp_path)
    save(make_df(spark, "report_options", rows), location)
    assert_same_rows(
        Warehouse(spark, locations={"report_options": location})["report_options"], rows
    )


def test_parquet_table_missing_required_column_raises(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "coverage.parquet"))
    with pytest.raises(SchemaError, match="parent_merchant"):
        Warehouse(spark, tmp_path)["coverage"]


def test_unknown_table_name_raises(spark):
    with pytest.raises(ValueError, match="dialy_sales"):
        Warehouse(spark, locations={"dialy_sales": "anywhere"})


def test_query_reads_inputs_by_name_without_leaking_temp_views(spark, tmp_path):
    source = write_tables(tmp_path, coverage=[("acme",), ("acme",), (None,)])
    result_df = warehouse_query_fetch(
        spark, source, "SELECT count(parent_merchant) AS named FROM coverage"
    )
    assert result_df.dtypes == [("named", "bigint")]
    assert_same_rows(result_df, [(2,)])
    assert not spark.catalog.tableExists("coverage")


def test_connection_loads_from_environment_and_hides_password_in_repr():
    assert JdbcConnection.from_environment({"FISCALIGN_JDBC_USER": "nobody"}) is None
    connection = JdbcConnection.from_environment(JDBC_ENV | {"HOME": "/"})
    assert connection.reader_options("SELECT 1 -- one\n;\n") == {
        "url": JDBC_ENV["FISCALIGN_JDBC_URL"],
        "password": "made-up",
        "fetchsize": "10000",
        "prefertimestampntz": "true",
        "dbtable": "(SELECT 1 -- one\n\n) fetched",
    }
    assert "made-up" not in repr(connection)


def test_jdbc_partition_options_are_set_per_table(spark, monkeypatch):
    load_calls = []
    monkeypatch.setattr(
        DataFrameReader,
        "load",
        lambda _, **kwargs: load_calls.append(kwargs) or make_df(spark, "coverage", []),
    )
    partition_options = "partitionColumn=id&lowerBound=0&upperBound=99&numPartitions=8"
    for location in (
        f"remote:panel.covered?{partition_options}",
        f"remote:other?{partition_options.replace('8', '2')}",
    ):
        Warehouse(
            spark,
            None,
            {"coverage": location},
            JdbcConnection.from_environment(JDBC_ENV),
        )["coverage"]
    assert [
        (
            options["dbtable"],
            options.get("partitioncolumn"),
            options.get("numpartitions"),
        )
        for options in load_calls
    ] == [
        ("(SELECT * FROM panel.covered\n) fetched", "id", "8"),
        ("(SELECT * FROM other\n) fetched", "id", "2"),
    ]


def test_query_uses_jdbc_when_connection_is_configured(spark):
    warehouse = Warehouse(spark, connection=JdbcConnection.from_environment(JDBC_ENV))
    with pytest.raises(Exception, match="java.sql.SQLException"):
        warehouse_query_fetch(spark, warehouse, "SELECT 1")
