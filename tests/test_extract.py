"""Tests that JDBC slices (read partitions) cover each row exactly once and extracts are reconciled before commit.

No warehouse is started. Queries that would be sent over JDBC run against Parquet files in DuckDB instead.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalign import Warehouse
from fiscalign.definitions import build_definition_query
from fiscalign.plans import extract
from fiscalign.plans.extract import REPORT_INPUTS, warehouse_extract
from fiscalign.plans.sales import fiscal_period_sales
from fiscalign.plans.sql_jobs import warehouse_query_fetch
from fiscalign.sources import slices
from fiscalign.sources.control_totals import ReconciliationError, compute_control_totals
from fiscalign.sources.remote import JdbcConnection
from fiscalign.sources.slices import (
    Relation,
    build_range_predicates,
    build_slice_predicates,
)
from tests.inputs import day, days, make_df, make_dirty_tables, make_sale, write_tables
from tests.support import assert_matches_sql, assert_same_rows

YEAR_DATES = days(day("2018-01-01"), day("2018-12-31"))
INT64_VALUES = st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3)


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables())


@pytest.fixture
def remote(spark, source, monkeypatch):
    """Return a warehouse with mocked JDBC reads. ``fetched`` records the row count per slice for each read."""
    warehouse = Warehouse(
        spark,
        connection=JdbcConnection({"url": "jdbc:postgresql://example.invalid/panel"}),
    )
    warehouse.fetched = []

    def mock_jdbc_read(_, url, table, predicates, properties) -> DataFrame:
        with duckdb.connect() as connection:
            connection.sql("CREATE MACRO octet_length(text) AS strlen(text)")
            for path in Path(source).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            partitions = [
                pa.table(connection.sql(f"SELECT * FROM {table} WHERE {predicate}"))
                for predicate in predicates
            ]
        warehouse.fetched.append([len(partition) for partition in partitions])
        arrow_table = pa.concat_tables(partitions)
        return spark.createDataFrame(
            arrow_table,
            from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True),
        )

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc_read)
    return warehouse


def count_rows_per_slice(df: DataFrame, predicates: list[str]) -> Counter:
    """Assert that every row matches exactly one predicate and return the row count per slice."""
    memberships = df.selectExpr(
        *(f"({predicate}) IS TRUE" for predicate in predicates)
    ).collect()
    assert {sum(flags) for flags in memberships} <= {1}
    return Counter(list(flags).index(True) for flags in memberships)


@settings(deadline=None, max_examples=50)
@given(st.sets(INT64_VALUES, max_size=6), st.lists(INT64_VALUES, max_size=6))
def test_range_predicates_cover_every_value_and_null_exactly_once(bounds, extra_values):
    values = [
        "NULL",
        *extra_values,
        *(bound + offset for bound in bounds for offset in (-1, 0, Decimal("0.5"), 1)),
    ]
    predicates = build_range_predicates("v", [str(bound) for bound in sorted(bounds)])
    match_count_sql = " + ".join(
        f"(({predicate}) IS TRUE)::INT" for predicate in predicates
    )
    values_sql = ", ".join(f"({value})" for value in values)
    assert duckdb.sql(
        f"SELECT DISTINCT {match_count_sql} FROM (VALUES {values_sql}) given (v)"
    ).fetchall() == [(1,)]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("date", [date.min, *YEAR_DATES, date.max]),
        (
            "timestamp_ntz",
            [datetime(2018, 3, 1, 2, 30) + timedelta(hours=6 * n) for n in range(400)],
        ),
        ("bigint", [-(2**63), *(n**4 for n in range(400)), 2**63 - 1]),
        ("decimal(20,10)", [Decimal(n) / 4 for n in range(-200, 200)]),
    ],
)
def test_slices_are_balanced_despite_outliers_and_cover_new_rows(
    at_scale, kind, values
):
    df = make_df(
        at_scale, f"`the value` {kind}", [(value,) for value in (*values, None)]
    )
    sizes = count_rows_per_slice(df, build_slice_predicates(Relation.of(df), count=8))
    assert 7 <= len(sizes) <= 9 and max(sizes.values()) <= 2 * len(values) / 8
    snapshot_df = make_df(at_scale, df.schema, [(value,) for value in values[100:200]])
    assert (
        count_rows_per_slice(
            df, build_slice_predicates(Relation.of(snapshot_df), count=8)
        ).total()
        == len(values) + 1
    )


@pytest.mark.parametrize("hot", [day("2018-11-23"), None])
def test_skewed_key_is_split_by_secondary_column(spark, hot):
    df = make_df(
        spark,
        "date date, market bigint",
        [(sale_date, 0) for sale_date in YEAR_DATES] + [(hot, n) for n in range(183)],
    )
    sizes = count_rows_per_slice(
        df, build_slice_predicates(Relation.of(df), ["date"], 12)
    )
    assert max(sizes.values()) <= 2 * sizes.total() / 12


@pytest.mark.parametrize("collation", ["UTF8_BINARY", "UNICODE_CI_AI"])
def test_string_slices_are_balanced_without_embedding_values_in_predicates(
    spark, collation
):
    # Synthetic names; the first simulates a SQL injection attempt.
    names = [
        "x'; DROP TABLE t --",
        "",
        "é",
        "E",
        "\\",
        None,
        *(f"brand_{n}" for n in range(394)),
    ]
    df = make_df(spark, "name string", [(name,) for name in names]).select(
        F.collate("name", collation).alias("name")
    )
    predicates = build_slice_predicates(Relation.of(df), count=8)
    sizes = count_rows_per_slice(df, predicates)
    assert (
        sizes.total() == len(names)
        and len(sizes) >= 7
        and max(sizes.values()) <= 2 * len(names) / 8
    )
    assert not any("'" in predicate for predicate in predicates)


def test_skewed_date_with_single_market_is_split_by_string_column(spark):
    skewed_rows = [(day("2018-11-23"), 0, f"tab_{n}") for n in range(183)]
    df = make_df(
        spark,
        "date date, market bigint, tab string",
        [(sale_date, 0, "a") for sale_date in YEAR_DATES] + skewed_rows,
    )
    sizes = count_rows_per_slice(
        df, build_slice_predicates(Relation.of(df), ["date"], 12)
    )
    assert max(sizes.values()) <= 2 * sizes.total() / 12


@pytest.mark.parametrize(
    ("kind", "text_hash", "is_sliced"),
    [
        ("postgresql", None, True),
        ("other", "CAST(hash({}) % 1000003 AS INTEGER)", True),
        ("other", None, False),
    ],
)
def test_remote_string_column_is_sliced_only_when_hash_function_is_known(
    spark, source, remote, kind, text_hash, is_sliced
):
    sql = "SELECT tab || CAST(date AS TEXT) AS tab_day FROM daily_sales"
    connection = JdbcConnection(
        {"url": f"jdbc:{kind}://example.invalid/panel"}, text_hash=text_hash
    )
    assert_matches_sql(connection.query(spark, sql, "numPartitions=8"), source, sql)
    sizes = remote.fetched[-1]
    assert max(sizes) <= 2 * sum(sizes) / 8 if is_sliced else len(sizes) == 1


@pytest.mark.parametrize(
    "values", [[], [(None, "a")] * 9, [(7, "a")] * 9, [(1, "a"), (2, None)]]
)
def test_slices_cover_all_rows_of_unsplittable_tables(spark, values):
    df = make_df(spark, "number int, name string", values)
    assert count_rows_per_slice(
        df, build_slice_predicates(Relation.of(df), count=4)
    ).total() == len(values)
    for column in ("weight", "absent"):
        with pytest.raises(ValueError, match=f"cannot slice by {column}"):
            build_slice_predicates(
                Relation.of(df.withColumn("weight", F.lit(0.5))), [column], 4
            )


def test_large_remote_table_is_sliced_automatically_and_profiled_once(
    spark, source, remote, monkeypatch
):
    monkeypatch.setattr(slices, "ROWS_PER_SLICE", 2000)
    warehouse = Warehouse(
        spark, source, {"daily_sales": "remote:daily_sales"}, remote.connection
    )
    assert_matches_sql(warehouse["daily_sales"], source, "FROM daily_sales")
    sizes = remote.fetched[-1]
    n_reads = len(remote.fetched)
    assert len(sizes) > 5 and max(sizes) < 3000
    assert (
        warehouse["daily_sales"].count() == sum(sizes)
        and len(remote.fetched) == n_reads + 1
    )


@pytest.mark.parametrize(
    ("options", "n_tasks"),
    [("", 1), ("partitionColumn=month_start&numPartitions=4", 5)],
)
def test_remote_query_result_is_independent_of_partitioning(
    spark, source, remote, options, n_tasks
):
    result_df = warehouse_query_fetch(spark, remote, jdbc_options=options)
    assert_matches_sql(
        result_df, source, build_definition_query("warehouse_query_fetch")
    )
    assert len(remote.fetched[-1]) == n_tasks


def test_control_totals_match_hand_calculated_values(at_scale):
    timestamps = [datetime(1970, 1, 1, 0, 0, 1, 5), datetime(2018, 3, 11, 2, 30), None]
    rows = zip(
        ["é|", "", None],
        [day("1969-12-30"), day("1970-01-04"), None],
        timestamps,
        [None] * 3,
        strict=True,
    )
    df = make_df(
        at_scale,
        "name string, day date, moment timestamp_ntz, amount decimal(20,10)",
        rows,
    )
    expected = {
        "name": (3, 1, 3),
        "day": (3, 1, 1),
        "moment": (3, 1, 1_520_735_401_000_005),
        "amount": (3, 3, 0),
    }
    assert compute_control_totals(Relation.of(df)) == expected


def test_remote_extract_is_complete_and_readable_by_downstream_jobs(
    spark, source, remote
):
    output = f"schema:copies_{uuid4().hex}"
    assert_matches_sql(
        warehouse_extract(spark, remote, output, slices=3),
        source,
        build_definition_query("warehouse_extract"),
    )
    for name in REPORT_INPUTS:
        assert_matches_sql(
            warehouse_query_fetch(spark, output, f"SELECT * FROM {name}"),
            source,
            f"FROM {name}",
        )
    assert_matches_sql(
        fiscal_period_sales(spark, output),
        source,
        build_definition_query("fiscal_period_sales"),
    )


def test_extract_preserves_source_schema_for_empty_table(spark, tmp_path):
    spark.sql("SELECT 1.5D AS weight, 'x' AS parent_merchant LIMIT 0").write.parquet(
        f"{tmp_path}/coverage.parquet"
    )
    totals_df = warehouse_extract(
        spark, tmp_path, f"{tmp_path}/out", tables=["coverage"]
    )
    assert_same_rows(
        totals_df,
        [("coverage", column, 0, 0, 0) for column in ("weight", "parent_merchant")],
    )
    extracted_df = spark.read.parquet(f"{tmp_path}/out/coverage.parquet")
    assert extracted_df.dtypes == [("weight", "double"), ("parent_merchant", "string")]


@pytest.fixture
def stopped(spark, tmp_path, monkeypatch):
    """Complete a one-row extract, then fail a full-year extract with a connection error after three slices."""
    source = tmp_path / "source"
    output = str(tmp_path / "out")
    original_fetch = extract._TableExtract._fetch
    fetched = []

    def run_extract(*sales: tuple) -> list[tuple]:
        if sales:
            write_tables(source, daily_sales=sales)
        fetched.clear()
        warehouse_extract(
            spark, source, output, tables=["daily_sales"], slices=6, connections=1
        )
        return fetched

    def fail_after_three_fetches(*args):
        if len(fetched) == 3:
            raise ConnectionError
        fetched.append(original_fetch(*args))

    run_extract(make_sale("old", None))
    monkeypatch.setattr(extract._TableExtract, "_fetch", fail_after_three_fetches)
    with pytest.raises(ConnectionError):
        run_extract(*(make_sale("a", sale_date) for sale_date in YEAR_DATES))
    monkeypatch.setattr(
        extract._TableExtract,
        "_fetch",
        lambda *args: fetched.append(original_fetch(*args)),
    )
    return run_extract, lambda: Warehouse(spark, output)["daily_sales"]


def test_resumed_extract_fetches_only_missing_slices(stopped):
    run_extract, read_output = stopped
    assert_same_rows(read_output(), [make_sale("old", None)])
    assert len(run_extract()) == 4
    assert_same_rows(
        read_output(), [make_sale("a", sale_date) for sale_date in YEAR_DATES]
    )


def test_source_change_fails_reconciliation_and_next_run_refetches_all_slices(stopped):
    run_extract, read_output = stopped
    with pytest.raises(ReconciliationError, match=r"daily_sales\.cs_amount_all has"):
        run_extract(*(make_sale("a", sale_date, 2) for sale_date in YEAR_DATES))
    assert_same_rows(read_output(), [make_sale("old", None)])
    assert len(run_extract()) == 7
    assert read_output().agg(F.sum("cs_amount_all")).first()[0] == 2 * len(YEAR_DATES)
