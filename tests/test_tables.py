"""Tests that stored tables are plain Parquet and that writes are atomic."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import checkpoint_root
from fiscalign.sources.tables import StoredTable
from tests.inputs import make_df
from tests.support import assert_same_rows, snapshot_data_files


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "part int, amount bigint", values)


@pytest.fixture(params=[None, "part"], ids=["plain", "partitioned"])
def table(request, spark, tmp_path) -> StoredTable:
    return StoredTable(spark, tmp_path / "a table", request.param)


@pytest.fixture
def growing(table) -> StoredTable:
    return StoredTable(table.spark, table.path, table.partition_by, by_load=True)


def test_read_raises_for_missing_table(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(table, rows):
    table.replace(rows())
    assert table.read().dtypes == [("part", "int"), ("amount", "bigint")]
    assert table.read().isEmpty()


def read_by_path(table: StoredTable):
    return table.spark.read.parquet(str(table.path)).select("part", "amount")


def test_failed_write_preserves_existing_rows_and_is_not_committed(table, rows):
    table.replace(rows((1, 10)), "first")
    failing_df = rows((1, 20), (2, 0)).withColumn(
        "amount", (100 / F.col("amount")).cast("bigint")
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, "second")
    assert_same_rows(read_by_path(table), [(1, 10)])
    assert table.has_write("first") and not table.has_write("second")


@pytest.mark.parametrize(("write", "written"), [("replace", []), ("append", [(1, 10)])])
@pytest.mark.parametrize("renames", range(1, 7))
def test_write_is_atomic_and_idempotent_when_interrupted_at_any_rename(
    table, growing, rows, monkeypatch, renames, write, written
):
    table = growing if write == "append" else table
    rename = SharedPath.rename
    allowed_renames = iter(range(renames))
    new_rows = [(1, 20), (2, 30)]

    def rename_or_interrupt(*paths):
        if next(allowed_renames, None) is None:
            raise KeyboardInterrupt
        rename(*paths)

    table.replace(rows((1, 10)), "first")
    with monkeypatch.context() as patch, contextlib.suppress(KeyboardInterrupt):
        patch.setattr(SharedPath, "rename", rename_or_interrupt)
        getattr(table, write)(rows(*new_rows), "second")
    assert_same_rows(
        table.read(), written + new_rows if table.has_write("second") else [(1, 10)]
    )
    getattr(table, write)(rows(*new_rows), "second")
    assert_same_rows(read_by_path(table), written + new_rows)
    assert table.has_write("first")


def test_interrupted_swap_leaves_table_readable_as_plain_parquet(
    table, rows, monkeypatch
):
    rename = SharedPath.rename
    interrupts = [KeyboardInterrupt]

    def rename_with_single_interrupt(source, target):
        if source.name == "new" and interrupts:
            raise interrupts.pop()
        rename(source, target)

    table.replace(rows((1, 10)))
    monkeypatch.setattr(SharedPath, "rename", rename_with_single_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.replace(rows((1, 20)))
    assert_same_rows(read_by_path(table), [(1, 20)])


def test_self_overwrite_retains_previous_version_outside_table_directory(
    spark, tmp_path, table, rows
):
    table.replace(rows((1, 10)))
    table.replace(table.read().withColumn("amount", F.col("amount") + 1))
    assert_same_rows(read_by_path(table), [(1, 11)])
    (backup_path,) = tmp_path.glob("_work/a table/*/replaced")
    assert spark.read.parquet(str(backup_path)).first().amount == 10


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path, rows):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        StoredTable(spark, tmp_path).replace(rows((1, 10)))


def test_append_matches_columns_by_position(growing, rows):
    growing.replace(rows((1, 10)))
    growing.append(rows((1, 10)).toDF("amount", "part"))
    assert_same_rows(growing.read(), [(1, 10), (1, 10)])


def test_append_requires_table_partitioned_by_load(table, rows):
    with pytest.raises(ValueError, match="by_load"):
        table.append(rows((1, 10)))


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_append_rename_count_is_independent_of_file_count(
    spark, tmp_path, monkeypatch, partition_by
):
    session = spark.newSession()
    rename = SharedPath.rename
    renamed = []
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    monkeypatch.setattr(
        SharedPath,
        "rename",
        lambda *paths: renamed.append(paths[0].name) or rename(*paths),
    )
    table = StoredTable(session, tmp_path / "sales", partition_by, by_load=True)
    rename_counts = []
    for n_files in (3, 6, 60):
        before = snapshot_data_files(tmp_path / "sales")
        renamed.clear()
        table.append(
            session.range(n_files).selectExpr("int(id % 3) AS part", "id AS amount"),
            f"{n_files} files/day",
        )
        after = snapshot_data_files(tmp_path / "sales")
        assert before.items() <= after.items() and len(after) == len(before) + n_files
        assert not any(name.endswith(".parquet") for name in renamed)
        rename_counts.append(len(renamed))
    assert rename_counts[1] == rename_counts[2]
    load_counts_df = session.read.parquet(str(table.path)).groupBy("load_id").count()
    assert_same_rows(
        load_counts_df, [(f"{n_files} files/day", n_files) for n_files in (3, 6, 60)]
    )


def test_delete_keeps_rows_where_predicate_is_null(growing, rows):
    growing.replace(rows((1, 10), (1, 0), (1, None)))
    growing.patch(append=rows((2, -5), (2, 5)), delete_where="amount <= 0")
    growing.patch(delete_where=F.col("amount") <= 0)
    assert_same_rows(growing.read(), [(1, 10), (1, None), (2, 5)])


def test_delete_can_empty_a_partition_or_the_table(table, rows):
    table.replace(rows((1, 10), (2, 20), (2, None)))
    table.patch(delete_where="amount IN (SELECT 10 * id FROM range(2))")
    assert_same_rows(read_by_path(table), [(2, 20), (2, None)])
    table.patch(delete_where="true")
    assert table.read().collect() == []


def test_delete_rewrites_only_affected_partitions_and_loads(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path / "sales", "part", by_load=True)
    table.append(rows((1, 10), (2, 20), (3, 30)), "early")
    table.append(rows((1, 11), (2, -1), (2, 21), (3, None)), "late: 100% + a/b [*]")
    before = snapshot_data_files(tmp_path / "sales")
    table.patch(delete_where="amount < 0")
    after = snapshot_data_files(tmp_path / "sales")
    (rewritten,) = before.items() - after.items()
    assert rewritten[0].startswith("part=2/load_id=late") and len(after) == len(before)
    assert_same_rows(
        table.read([(2,)], with_load=True),
        [(2, 20, "early"), (2, 21, "late: 100% + a/b [*]")],
    )
    table.patch(delete_where="amount < 0")
    assert snapshot_data_files(tmp_path / "sales") == after


def test_delete_prunes_partitions_excluded_by_predicate(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path / "sales", "part")
    table.replace(rows((1, -1), (2, -1), (2, 20)))
    # Corrupt a file in the excluded partition so the test fails if it is scanned.
    next(tmp_path.glob("sales/part=1/*.parquet")).write_text("not Parquet")
    table.patch(delete_where="part = 2 AND amount < 0")
    assert_same_rows(table.read([(2,)]), [(2, 20)])


@pytest.mark.parametrize("renames", range(6))
def test_patch_is_atomic_when_interrupted_at_any_rename(
    spark, tmp_path, rows, monkeypatch, renames
):
    table = StoredTable(spark, tmp_path / "report", "part", by_load=True)
    old_rows = [(1, 0), (1, 10), (2, 0), (3, 30)]
    rename = SharedPath.rename
    allowed_renames = iter(range(renames))

    def rename_or_interrupt(*paths):
        if next(allowed_renames, None) is None:
            raise KeyboardInterrupt
        rename(*paths)

    table.replace(rows(*old_rows))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(SharedPath, "rename", rename_or_interrupt)
        table.patch(append=rows((3, 31)), delete_where="amount = 0")
    assert_same_rows(table.read(), [(1, 10), (3, 30), (3, 31)] if renames else old_rows)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = StoredTable(spark, tmp_path / "totals", "part")
    table.replace(rows((1, 10), (2, 20)))
    unaffected_files = {name for name in table.read().inputFiles() if "part=1" in name}
    table.merge(
        rows((2, 1), (3, 30)),
        lambda union_df: union_df.groupBy("part").agg(F.sum("amount").alias("amount")),
    )
    assert_same_rows(table.read(), [(1, 10), (2, 21), (3, 30)])
    assert unaffected_files < set(table.read().inputFiles())
    assert [folder.name for folder in tmp_path.glob("_work/totals/*/replaced/*")] == [
        "part=2"
    ]


def test_append_rejects_mismatched_partitioning(spark, tmp_path, rows):
    StoredTable(spark, tmp_path, "part", by_load=True).replace(rows((1, 10)))
    with pytest.raises(ValueError, match="partitioned by part"):
        StoredTable(spark, tmp_path, by_load=True).append(rows((1, 10)))


def test_replace_partitions_rejects_rows_for_unlisted_existing_partition(
    spark, tmp_path, rows
):
    table = StoredTable(spark, tmp_path / "totals", "part")
    table.replace(rows((1, 10), (2, 20)))
    with pytest.raises(ValueError, match="part=2"):
        table.replace_partitions(rows((1, 11), (2, 21)), [(1,)])
    assert_same_rows(table.read(), [(1, 10), (2, 20)])


def test_output_folder_defaults_to_unique_path_under_checkpoint_root(spark):
    first_path, second_path = (str(OutputFolder(spark).path) for _ in range(2))
    assert first_path != second_path
    assert first_path.startswith(checkpoint_root(spark))
