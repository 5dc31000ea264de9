"""Tests that catalog tables are published atomically to all sessions without moving data files."""

from __future__ import annotations

from itertools import count
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fiscalign import Warehouse
from fiscalign.definitions import build_definition_query
from fiscalign.plans.loads import MonthlySales
from fiscalign.plans.publishing import PUBLISHED_STATS_SQL, warehouse_publish
from fiscalign.plans.reports import PUBLISHED_TABLES
from fiscalign.sources.catalog import CatalogTable, open_schema
from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.streaming.monitoring import stream_weekly_sales
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    append_input_file,
    make_df,
    make_single_company_tables,
    make_sale,
    write_tables,
)
from tests.support import assert_same_rows, snapshot_data_files

OLD = [(10, 1), (20, 2)]
NEW = [(30, 2), (40, 3), (50, 3)]


@pytest.fixture
def folder(spark, tmp_path) -> OutputFolder:
    schema = f"reports_{uuid4().hex}"
    open_schema(spark, schema, SharedPath(spark, tmp_path / "a schema"))
    return OutputFolder(spark, f"schema:{schema}")


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def table(request, folder) -> CatalogTable:
    return folder.table("amounts", request.param)


@pytest.fixture
def rows(spark):
    return lambda values: make_df(spark, "amount bigint, part int", values)


def select_in_new_session(table: CatalogTable) -> list[tuple]:
    """Query the table from a new Spark session and return its sorted rows."""
    return sorted(
        map(
            tuple, table.spark.newSession().sql(f"SELECT * FROM {table.name}").collect()
        )
    )


def test_replace_moves_no_data_files_and_lets_in_flight_queries_finish(
    table, rows, tmp_path
):
    table.replace(rows(OLD))
    in_flight_df = table.spark.newSession().table(table.name)
    assert_same_rows(table.spark.table(table.name), OLD)
    staged_version = table.prepare(rows(NEW))
    files_before_publish = snapshot_data_files(tmp_path)
    assert select_in_new_session(table) == OLD
    staged_version.publish()
    assert (
        select_in_new_session(table) == NEW
        and snapshot_data_files(tmp_path) == files_before_publish
    )
    assert_same_rows(table.spark.table(table.name), NEW)
    assert_same_rows(in_flight_df, OLD)


def test_replace_is_atomic_when_interrupted_at_any_step(table, rows, monkeypatch):
    def inject_interrupt(func, remaining_steps):
        def wrapper(*args):
            if next(remaining_steps, None) is None:
                raise KeyboardInterrupt
            result = func(*args)
            if next(remaining_steps, None) is None:
                raise KeyboardInterrupt
            return result

        return wrapper

    table.replace(rows(OLD), "first")
    for max_steps in count():
        remaining_steps = iter(range(max_steps))
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(
                SparkSession, "sql", inject_interrupt(SparkSession.sql, remaining_steps)
            )
            patch.setattr(
                SharedPath,
                "rename",
                inject_interrupt(SharedPath.rename, remaining_steps),
            )
            table.replace(rows(NEW), "second")
        if (actual := select_in_new_session(table)) != OLD:
            break
        assert not table.has_write("second")
    assert actual == NEW and table.has_write("first") and table.has_write("second")


def test_empty_version_preserves_schema(table, rows):
    for values in (OLD, []):
        table.replace(rows(values))
    assert select_in_new_session(table) == []
    assert table.spark.table(table.name).dtypes == [
        ("amount", "bigint"),
        ("part", "int"),
    ]


def test_schema_change_is_rejected_until_table_is_dropped(table, rows):
    table.replace(rows(OLD))
    halved_df = rows(OLD).withColumn("amount", F.col("amount") / 2)
    with pytest.raises(ValueError, match="drop it to publish"):
        table.replace(halved_df)
    assert select_in_new_session(table) == OLD
    table.spark.sql(f"DROP TABLE {table.name}")
    table.replace(halved_df)
    assert select_in_new_session(table) == [(5.0, 1), (10.0, 2)]


def test_externally_created_table_is_not_overwritten(table, rows):
    rows(OLD).write.saveAsTable(table.name)
    with pytest.raises(FileExistsError, match="not published by these jobs"):
        table.replace(rows(NEW))
    assert select_in_new_session(table) == OLD


def test_rejects_sql_injection_in_schema_name(spark):
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        OutputFolder(spark, "schema:a; DROP TABLE b")


def test_loads_and_purges_are_visible_through_catalog(spark, folder):
    store = MonthlySales(spark, str(folder))
    table_name = f"{folder.schema}.monthly_sales"
    for load_id, amount in (("monday", 1), ("tuesday", 10), ("tuesday", 10)):
        sales = [
            make_sale("a", day("2019-01-05"), amount),
            make_sale("b", day("2019-02-05"), amount),
        ]
        store.load(make_df(spark, "daily_sales", sales), load_id)
        assert spark.table(table_name).where(F.col("load_id") == load_id).count() == 2
    store.purge("tab = 'b' AND load_id = 'monday'")
    for session in (spark, spark.newSession()):
        assert_same_rows(
            session.table(table_name).groupBy("tab").sum("cs_amount_all"),
            [("a", 11), ("b", 10)],
        )


def test_stream_updates_catalog_table(spark, tmp_path, folder):
    for amount in (1, 2):
        append_input_file(
            tmp_path, "daily_sales", [make_sale("a", day("2019-01-05"), amount)]
        )
        stream_weekly_sales(spark, tmp_path, str(folder))
    assert_same_rows(
        spark.newSession()
        .table(f"{folder.schema}.weekly_sales")
        .select("n_rows", "cs_amount"),
        [(2, 3)],
    )


def test_failed_rerun_changes_no_tables_and_restart_completes_interrupted_publish(
    spark, tmp_path, folder, monkeypatch
):
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path / "tables", **make_single_company_tables(DECEMBER_SETTINGS.cutoff)
        ),
    )
    warehouse_2016 = warehouse.with_inputs(
        daily_sales=warehouse["daily_sales"].where("year(date) = 2016")
    )
    old_stats_df = warehouse_publish(
        spark, warehouse_2016, folder.schema, DECEMBER_SETTINGS
    )
    old_counts = {row.table_name: row.n_rows for row in old_stats_df.collect()}

    def get_row_counts() -> dict[str, int]:
        session = spark.newSession()
        return {
            name: session.table(f"{folder.schema}.{name}").count()
            for name in PUBLISHED_TABLES
        }

    failing_df = warehouse["daily_denom"].where(
        F.raise_error("the panel is down").isNull()
    )
    with pytest.raises(Exception, match="the panel is down"):
        warehouse_publish(
            spark,
            warehouse.with_inputs(daily_denom=failing_df),
            folder.schema,
            DECEMBER_SETTINGS,
        )
    assert get_row_counts() == old_counts

    def switch_only_cs_reports(table, *args, original_switch=CatalogTable._switch_to):
        if ".cs_" not in table.name:
            raise KeyboardInterrupt
        original_switch(table, *args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogTable, "_switch_to", switch_only_cs_reports)
        warehouse_publish(spark, warehouse, folder.schema, DECEMBER_SETTINGS)
    counts_after_interrupt = get_row_counts()
    new_stats_df = warehouse_publish(spark, warehouse, folder.schema, DECEMBER_SETTINGS)
    new_counts = {row.table_name: row.n_rows for row in new_stats_df.collect()}
    assert counts_after_interrupt == {
        name: (new_counts if name.startswith("cs_") else old_counts)[name]
        for name in PUBLISHED_TABLES
    }
    assert (
        old_counts["index_extra_week_report"],
        new_counts["index_extra_week_report"],
    ) == (0, 1)
