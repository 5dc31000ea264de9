"""Test helpers for comparing job output with expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame


def sample_folder(scale: str = "sf0.01") -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: object, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(str(folder)).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, folder: object, sql: str) -> int:
    """Assert that column names and rows match a DuckDB query, and return the number of rows compared."""
    columns, rows = run_sql(folder, sql)
    assert result.columns == columns
    assert_same_rows(result, rows)
    return len(rows)


def snapshot_data_files(folder: Path) -> dict[str, tuple[int, int]]:
    """Map each Parquet file under ``folder`` to its inode and mtime, to detect moved or rewritten files."""
    files = (path for path in folder.rglob("*.parquet") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written by its physical plan."""

    def count_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_records(node.plan())
        n_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return n_written + sum(
            count_records(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_records(df._jdf.queryExecution().executedPlan())


def _row_sort_key(row: tuple) -> list:
    return [
        (
            (1, round(value, 6) if isinstance(value, float) else value)
            if value is not None
            else (0,)
        )
        for value in row
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
