"""Tests that each product gets one sorted file per report, with all values preserved."""

from __future__ import annotations

import csv
import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from fiscalign.plans import products
from fiscalign.plans.products import (
    DELIVERED_REPORTS,
    deliver_reports,
    product_delivery,
    read_report,
)
from fiscalign.plans.reports import adjusted_panel_sales
from fiscalign.sources.files import SharedPath
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    make_df,
    make_single_company_tables,
    write_tables,
)

REPORT_SCHEMA = "order_id long, parent_merchant string, merchant string, current_label string, sum decimal(30,10), rate double"
NAMES = [
    None,
    "",
    " ",
    " a ",
    "a|b",
    '"',
    '""',
    'say "hi"',
    "a\nb",
    "a\rb",
    "a\r\nb",
    "\n",
    "a\\",
    "#1",
    "null",
    "商😀",
]
AMOUNTS = [
    None,
    Decimal(0),
    Decimal("-1E-10"),
    Decimal("99999999999999999999.9999999999"),
]


def read_delimited_rows(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file, delimiter="|"))


def test_files_are_sorted_and_preserve_all_values(at_scale, tmp_path):
    rows = [
        (n % 7 * 5 or None, "acme", NAMES[n % 16], "1Q2018", AMOUNTS[n % 4], n / 3e9)
        for n in range(64)
    ]
    report_df = make_df(
        at_scale, REPORT_SCHEMA, [*rows, (1, "Acme", "all", "1Q2018", None, None)]
    ).repartition(3)
    coverage_df = make_df(
        at_scale,
        "product string, parent_merchant string",
        [("feed", "acme"), ("", "acme"), ("../x", "b")],
    )
    delivery_path = SharedPath(at_scale, tmp_path / "delivery")
    deliver_reports({"sales": report_df}, coverage_df, delivery_path)
    expected = [(*row, product) for row in rows for product in ("feed", "")]
    assert Counter(
        map(tuple, read_report(delivery_path, "sales", report_df.schema).collect())
    ) == Counter(expected)

    folder_by_product = {
        name: folder
        for folder, name in json.loads(
            (tmp_path / "delivery/products.json").read_text()
        ).items()
    }
    assert read_delimited_rows(
        tmp_path / "delivery" / folder_by_product["../x"] / "sales.csv"
    ) == [report_df.columns]
    header, *data_rows = read_delimited_rows(tmp_path / "delivery/feed/sales.csv")
    sorted_ids = sorted(order_id for order_id, *_ in rows if order_id)
    assert header == report_df.columns and [fields[0] for fields in data_rows] == [
        *map(str, sorted_ids),
        *[""] * 10,
    ]
    assert {fields[2] for fields in data_rows} == {name or "" for name in NAMES}
    assert {fields[4] for fields in data_rows} == {
        "",
        *(f"{amount:.10f}" for amount in AMOUNTS[1:]),
    }


def test_delivery_is_empty_without_products(spark, tmp_path):
    report_df = make_df(spark, REPORT_SCHEMA, [])
    delivery_path = SharedPath(spark, tmp_path / "delivery")
    deliver_reports(
        {"sales": report_df},
        make_df(spark, "product string, parent_merchant string", []),
        delivery_path,
    )
    assert read_report(delivery_path, "sales", report_df.schema).collect() == []


def test_rerun_overwrites_only_its_date_and_failure_leaves_no_partial_delivery(
    spark, tmp_path, monkeypatch
):
    source = write_tables(
        tmp_path / "tables", **make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    )
    output = tmp_path / "out"
    adjusted_panel_sales(spark, source, str(tmp_path / "reports"), DECEMBER_SETTINGS)

    def deliver(product: str, delivery_date: str | None = None) -> int:
        write_tables(
            Path(source),
            product_coverage=[("acme", product, day("2018-12-12"), "active")],
        )
        return product_delivery(
            spark,
            source,
            str(output),
            DECEMBER_SETTINGS,
            str(tmp_path / "reports"),
            delivery_date and day(delivery_date),
        ).count()

    def list_delivered_files() -> set[str]:
        return {str(path.relative_to(output)) for path in output.glob("[!_]*/*/[!.]*")}

    def list_expected_files(*folders: str) -> set[str]:
        return {
            f"delivery_{folder}/{name}.csv"
            for folder in folders
            for name in DELIVERED_REPORTS
        }

    def fail_on_one_report(
        df,
        sort_order,
        targets,
        staging_dir,
        original_write=products.write_file_per_folder,
    ):
        if "denom_ratio" in df.columns:
            raise OSError("stopped")
        original_write(df, sort_order, targets, staging_dir)

    n_rows = deliver("feed", "2018-12-06")
    assert deliver("feed") == n_rows > 0
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(products, "write_file_per_folder", fail_on_one_report)
        deliver("dashboard")
    assert list_delivered_files() == list_expected_files(
        "20181206/feed", "20181213/feed"
    )
    assert deliver("dashboard") == n_rows
    assert list_delivered_files() == list_expected_files(
        "20181206/feed", "20181213/dashboard"
    )
