"""Tests that loads, refreshes and corrections are idempotent."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fiscalign import Warehouse
from fiscalign.definitions import prepend_definitions
from fiscalign.operators import corrections
from fiscalign.plans.loads import MonthlySales, monthly_purge, refresh_period_sales
from fiscalign.plans.sales import fiscal_period_sales
from fiscalign.sources.schemas import SchemaError
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    append_input_file,
    make_df,
    date_in_quarter,
    make_dirty_tables,
    make_single_company_tables,
    option,
    make_sale,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, snapshot_data_files


def test_load_routes_late_rows_to_month_partition_and_is_idempotent(spark, tmp_path):
    january = day("2019-01-05")
    february = day("2019-02-05")
    first_batch_df = make_df(
        spark,
        "daily_sales",
        [
            make_sale("a", january, 1),
            make_sale("a", january, 1),
            make_sale("a", february, None),
        ],
    )
    second_batch_df = make_df(
        spark,
        "daily_sales",
        [make_sale("b", january, 5), make_sale(None, january), make_sale("b", None)],
    )
    MonthlySales(spark, tmp_path).load(first_batch_df, "first")
    february_files = set(tmp_path.glob("monthly_sales/month_start=2019-02-01/*"))
    for _ in range(2):
        MonthlySales(spark, tmp_path).load(second_batch_df, "second")

    store = MonthlySales(spark, tmp_path)
    expected = [
        (day("2019-01-01"), 3, 1, 2, 7, 14),
        (day("2019-02-01"), 1, 0, 1, None, None),
    ]
    assert_same_rows(store.summary("second"), expected)
    assert (
        set(tmp_path.glob("monthly_sales/month_start=2019-02-01/*"))
        == february_files
        != set()
    )
    assert store.quarantine.read().count() == 2


def test_purge_with_subquery_rewrites_only_affected_partitions(spark, tmp_path):
    january = day("2019-01-05")
    february = day("2019-02-05")
    march = day("2019-03-05")
    sales = [
        make_sale("a", january, 1),
        make_sale("a", february, 2),
        make_sale("gone", february, 4),
        make_sale("gone", march, None),
    ]
    source = write_tables(tmp_path / "tables", report_options=[option("a")])
    output = str(tmp_path)
    MonthlySales(spark, output).load(make_df(spark, "daily_sales", sales), "first")
    january_files = snapshot_data_files(
        tmp_path / "monthly_sales" / "month_start=2019-01-01"
    )
    summary_df = monthly_purge(
        spark, source, "tab NOT IN (SELECT tab FROM report_options)", output
    )
    expected = [
        ("2019-01-01", 0, None, 1, 1),
        ("2019-02-01", 1, 4, 1, 2),
        ("2019-03-01", 1, None, 0, None),
    ]
    assert_same_rows(
        summary_df, [(day(month), *metrics) for month, *metrics in expected]
    )
    assert (
        snapshot_data_files(tmp_path / "monthly_sales" / "month_start=2019-01-01")
        == january_files
        != {}
    )

    MonthlySales(spark, output).load(make_df(spark, "daily_sales", sales), "first")
    assert MonthlySales(spark, output).table.read().count() == 2


def test_load_rejects_schema_mismatch(spark, tmp_path):
    invalid_df = (
        make_df(spark, "daily_sales", [])
        .withColumn("cs_amount_all", F.lit(1.0))
        .drop("market_id")
    )
    with pytest.raises(
        SchemaError, match="cs_amount_all is double.*market_id is missing"
    ):
        MonthlySales(spark, tmp_path).load(invalid_df, "first")


def test_refresh_marks_totals_as_new_updated_or_unchanged(spark, tmp_path):
    late_load_time = datetime(2017, 1, 1)
    sales = [
        make_sale("acme_tab", day("2016-02-01"), 1),
        make_sale("acme_tab", day("2016-06-01"), 2),
    ]
    sales.append(make_sale("acme_tab", day("2016-06-02"), None, loaded=late_load_time))
    sales.append(make_sale("acme_tab", day("2016-09-01"), 3, loaded=late_load_time))
    source = write_tables(
        tmp_path,
        **make_single_company_tables(day("2018-12-12")) | {"daily_sales": sales},
    )
    output = str(tmp_path / "out")
    refresh_period_sales(spark, source, output, loaded_before=late_load_time.date())
    expected = [
        ("1Q2016", 1, 1, 1, "unchanged"),
        ("2Q2016", 2, 2, 2, "updated"),
        ("3Q2016", 1, 3, None, "new"),
    ]
    assert_same_rows(
        refresh_period_sales(spark, source, output),
        [("acme", "all", *row) for row in expected],
    )


def test_incremental_refresh_is_idempotent_and_matches_full_rebuild(spark, tmp_path):
    source = write_tables(tmp_path, **make_dirty_tables())
    output = str(tmp_path / "out")
    for loaded_before in (day("2010-01-01"), day("2017-06-01"), None, None):
        totals_df = refresh_period_sales(spark, source, output, loaded_before)
    rebuild_sql = """
        SELECT parent_merchant, merchant, label, n_rows, cs_amount, 'unchanged' AS status FROM fiscal_period_sales
    """
    assert_matches_sql(
        totals_df.drop("cs_amount_before"), source, prepend_definitions(rebuild_sql)
    )


def test_applying_corrections_is_idempotent(spark):
    tables = make_dirty_tables()
    latest_changes_df = corrections.get_latest_changes(
        make_df(spark, "sales_corrections", tables["sales_corrections"])
    )
    latest_sales_df = corrections.get_latest_sales(
        make_df(spark, "daily_sales", tables["daily_sales"])
    )
    corrected_df = corrections.apply_changes(latest_sales_df, latest_changes_df)
    assert_same_rows(
        corrections.apply_changes(corrected_df, latest_changes_df),
        corrected_df.collect(),
    )


def test_late_files_with_equal_or_older_timestamps_count_once_even_after_compaction(
    spark, tmp_path
):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    output = str(tmp_path / "out")
    timestamp = datetime(2016, 3, 1)
    del tables["daily_sales"]
    source = write_tables(tmp_path, **tables)

    def run_refresh(inputs):
        return tuple(
            refresh_period_sales(spark, inputs, output)
            .select("cs_amount", "status")
            .first()
        )

    batches = [
        (1, timestamp, (1, "new")),
        (100, timestamp, (101, "updated")),
        (10, datetime(2016, 2, 1), (111, "updated")),
    ]
    for amount, loaded_at, expected in batches:
        append_input_file(
            tmp_path,
            "daily_sales",
            [
                make_sale(
                    "acme_tab", date_in_quarter("1Q2016"), amount, loaded=loaded_at
                )
            ],
        )
        assert run_refresh(source) == expected
    Warehouse(spark, source)["daily_sales"].coalesce(1).write.parquet(
        str(tmp_path / "compacted")
    )
    assert run_refresh(
        Warehouse(spark, source, {"daily_sales": tmp_path / "compacted"})
    ) == (111, "unchanged")


def test_refresh_reprocesses_restated_files_and_skips_processed_files(spark, tmp_path):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    output = str(tmp_path / "out")
    del tables["daily_sales"]
    source = write_tables(tmp_path / "100% of it", **tables)
    sale_date = date_in_quarter("1Q2016")
    first_file = Path(source, "daily_sales.parquet", "0.parquet")

    def run_refresh():
        return tuple(
            refresh_period_sales(spark, source, output)
            .select("cs_amount", "status")
            .first()
        )

    append_input_file(
        Path(source), "daily_sales", [make_sale("acme_tab", sale_date, 1)]
    )
    assert run_refresh() == (1, "new")
    restated_file = Path(
        write_tables(tmp_path, daily_sales=[make_sale("acme_tab", sale_date, 2)]),
        "daily_sales.parquet",
    )
    first_file.write_bytes(restated_file.read_bytes())
    assert run_refresh() == (2, "updated")

    # Deliberately corrupt the file, preserving its size and mtime, so that reading it again would fail.
    original_stat = first_file.stat()
    first_file.write_bytes(bytes(original_stat.st_size))
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert run_refresh() == (2, "unchanged")


def test_refresh_rejects_sales_without_load_timestamps(spark, tmp_path):
    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, **make_single_company_tables(DECEMBER_SETTINGS.cutoff)),
    )
    with pytest.raises(PySparkException, match="needs loaded_at"):
        refresh_period_sales(
            spark,
            warehouse.with_inputs(
                daily_sales=warehouse["daily_sales"].drop("loaded_at")
            ),
        )


def test_corrected_sales_follow_tie_breaks_and_feed_downstream_jobs_after_rerun(
    spark, tmp_path, run
):
    sale_date = date_in_quarter("1Q2016")
    early = datetime(2016, 3, 1)
    late = datetime(2016, 3, 2)
    loads = [
        (1, 9, early),
        (1, 2, late),
        (2, None, late),
        (2, -1, late),
        (3, 5, late),
        (4, 5, late),
        (5, 5, late),
    ]
    sales = [
        make_sale("acme_tab", sale_date, amount, market, loaded_at)
        for market, amount, loaded_at in loads
    ]
    sales.append(("acme_tab", sale_date, Decimal(5), Decimal(11), 3, late))
    change_specs = [
        (7, 4, "upsert", early),
        (8, 4, "delete", early),
        (2, 5, "delete", early),
        (1, 5, "upsert", late),
    ]
    change_specs += [
        (3, 6, "upsert", early),
        (4, 7, "delete", early),
        (5, 1, "UPSERT", late),
    ]
    changes = [
        (
            correction_id,
            "acme_tab",
            sale_date,
            market,
            op,
            Decimal(100),
            None,
            issued_at,
        )
        for correction_id, market, op, issued_at in change_specs
    ]
    for _ in range(2):
        merged_df = run(
            "sales_corrections_merge", daily_sales=sales, sales_corrections=changes
        )
    expected = [
        (1, 2, 4, None),
        (2, -1, -2, None),
        (3, 5, 11, None),
        (5, 100, None, 1),
        (6, 100, None, 3),
    ]
    assert_same_rows(merged_df.drop("tab", "date"), expected)
    corrected_warehouse = Warehouse(
        spark,
        tmp_path / "tables",
        {"daily_sales": tmp_path / "out" / "corrected_sales"},
    )
    assert_same_rows(
        fiscal_period_sales(spark, corrected_warehouse).select("n_rows", "cs_amount"),
        [(5, 206)],
    )
