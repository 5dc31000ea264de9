"""Result tables stored as plain Parquet directories, which any tool can read by path.

New data is staged next to the table, under ``_work``, and committed by renaming directories into the table; replaced
directories are moved to ``_work`` and retained. The renames are recorded in a write-ahead log, so if a job fails
mid-commit, the next job to open the table completes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalign.sources.files import SharedPath
from fiscalign.sources.scratch import materialize

# Parquet alone would lose the schema of an empty table and the position and type of partition columns.
COLUMNS_FILE = "_columns.json"
LOAD_ID_COLUMN = "load_id"
# Used unless the session configures a compression codec.
DEFAULT_CODEC = "zstd"

Rename = tuple[SharedPath, SharedPath]


class StagedVersion(NamedTuple):
    """A table's next version: fully written and readable, but not visible to other readers until published."""

    read: Callable[[], DataFrame]
    publish: Callable[[], None]


class StoredTable:
    """A single-writer table at ``path``, partitioned by non-null date, numeric or simple string columns.

    Appending requires ``by_load``: within each partition, every load gets its own subdirectory, which other tools
    see as a trailing ``load_id`` column. Writes with a ``write_id`` are idempotent, so a restarted job can safely
    retry them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: object,
        partition_by: str | Sequence[str] | None = None,
        by_load: bool = False,
    ):
        self.spark = spark
        self.path = SharedPath(spark, path)
        self.partition_by = (
            [partition_by]
            if isinstance(partition_by, str)
            else list(partition_by or ())
        )
        self._by_load = by_load
        self._levels = (
            [*self.partition_by, LOAD_ID_COLUMN] if by_load else self.partition_by
        )
        self._work = self.path.sibling("_work") / self.path.name

    @property
    def location(self) -> str:
        """The table location, in the format ``Warehouse`` accepts."""
        return str(self.path)

    def exists(self) -> bool:
        self._finish_renames()
        return (self.path / COLUMNS_FILE).exists()

    def has_write(self, write_id: str | None) -> bool:
        if write_id is None or not self.exists():
            return False
        return self._receipt(write_id).exists() or write_id in self._description().get(
            "writes", ()
        )

    def touched_by(self, rows: DataFrame) -> list[tuple]:
        """Return the distinct partition values in ``rows``."""
        return [
            tuple(values)
            for values in rows.select(*self.partition_by).distinct().collect()
        ]

    def read(
        self, partitions: Iterable[tuple] | None = None, with_load: bool = False
    ) -> DataFrame:
        """Read the table or the given partitions. The DataFrame is valid until the underlying data is replaced."""
        df = _scan(
            self.path,
            self._schema(),
            None if partitions is None else self._stored(partitions),
        )
        return df.drop(LOAD_ID_COLUMN) if self._by_load and not with_load else df

    def prepare(self, rows: DataFrame, write_id: str | None = None) -> StagedVersion:
        """Stage ``rows`` as the next version of the whole table."""
        write_ids = self._writes() if self.exists() else []
        rows = self._as_load(rows, write_id)
        self._require_replaceable(rows.schema)
        version_dir = self._new_version()
        schema = rows.schema.toNullable()
        self._write_files(rows, version_dir)
        write_ids += [] if write_id is None else [write_id]
        metadata = {
            "schema": schema.jsonValue(),
            "partition_by": self._levels,
            "writes": write_ids,
        }
        (version_dir / COLUMNS_FILE).create_text(json.dumps(metadata))
        return StagedVersion(
            partial(_scan, version_dir, schema),
            partial(self._switch_to, version_dir, schema),
        )

    def replace(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the whole table with ``rows``."""
        if not self.has_write(write_id):
            self.prepare(rows, write_id).publish()

    def append(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Append ``rows`` as a new load, matching columns by position. Costs one rename per partition, not per file."""
        if self.exists():
            self._exchange([], self._appended(rows, write_id), write_id)
        else:
            self._require_loads()
            self.replace(rows, write_id)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[tuple], write_id: str | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, even if that empties some. ``rows`` may also add new partitions."""
        if self.exists():
            self._exchange(
                self._stored(partitions), self._as_load(rows, write_id), write_id
            )
        else:
            self.replace(rows, write_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        write_id: str | None = None,
    ) -> None:
        """Upsert ``changes_df``, which must have one row per key, rewriting only the affected partitions.

        ``merge_fn`` receives the union of those partitions and the changes, and must return one row per key.
        """
        if not self.exists():
            self.replace(changes_df, write_id)
        elif not self.partition_by:
            self.replace(merge_fn(self.read().unionByName(changes_df)), write_id)
        elif not self.has_write(write_id):
            changes_df = materialize(changes_df)
            partitions = self.touched_by(changes_df)
            self.replace_partitions(
                merge_fn(self.read(partitions).unionByName(changes_df)),
                partitions,
                write_id,
            )

    def patch(
        self, append: DataFrame | None = None, delete_where: Column | str | None = None
    ) -> None:
        """Append rows by column position, then delete rows where ``delete_where`` is true (not null), in one commit.

        A single scan of the predicate's columns finds the directories with matching rows. Only those are rewritten.
        """
        condition = (
            F.expr(delete_where) if isinstance(delete_where, str) else delete_where
        )
        is_deleted = F.lit(False) if condition is None else condition.eqNullSafe(True)
        schema = self._schema()
        affected_dirs = (
            []
            if condition is None
            else self._folders_with(_scan(self.path, schema), condition)
        )
        affected_df = _scan(self.path, schema, affected_dirs)
        if append is not None:
            self._exchange(
                affected_dirs,
                affected_df.union(self._appended(append, None)).where(~is_deleted),
            )
        elif affected_dirs and self._levels:
            self._exchange(affected_dirs, affected_df.where(~is_deleted))
        elif affected_dirs:
            self.replace(affected_df.where(~is_deleted))

    def _folders_with(self, rows: DataFrame, condition: Column) -> list[str]:
        """Return the leaf directories with a row matching ``condition``, relative to the table root."""
        self._require_layout()
        path_parts = F.split(rows.metadataColumn("_metadata").file_path, "/")
        depth = len(self._levels)
        with_folder_df = rows.withColumn(
            "_folder", F.array_join(F.slice(path_parts, -depth - 1, depth), "/")
        )
        return [
            unquote(folder)
            for (folder,) in with_folder_df.where(condition)
            .select("_folder")
            .distinct()
            .collect()
        ]

    def _appended(self, rows: DataFrame, write_id: str | None) -> DataFrame:
        self._require_loads()
        schema = self.read([]).schema
        return self._as_load(rows.toDF(*schema.names).to(schema), write_id)

    def _as_load(self, rows: DataFrame, write_id: str | None) -> DataFrame:
        return (
            rows.select(
                "*", F.lit(write_id or f"load-{uuid4().hex}").alias(LOAD_ID_COLUMN)
            )
            if self._by_load
            else rows
        )

    def _write_files(self, rows: DataFrame, output_dir: SharedPath) -> None:
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        rebalanced_df = (
            rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        )
        codec = self.spark.conf.get(
            "spark.sql.parquet.compression.codec", DEFAULT_CODEC
        )
        rebalanced_df.write.parquet(
            str(output_dir), partitionBy=self._levels, compression=codec
        )

    def _new_version(self) -> SharedPath:
        return self._work / uuid4().hex / "new"

    def _switch_to(self, version_dir: SharedPath, schema: StructType) -> None:
        backup_renames = (
            [(self.path, version_dir.sibling("replaced"))] if self.path.exists() else []
        )
        self._rename([*backup_renames, (version_dir, self.path)])

    def _exchange(
        self, replaced_dirs: Sequence[str], rows: DataFrame, write_id: str | None = None
    ) -> None:
        """Write ``rows`` in place of ``replaced_dirs``, leaving all other directories unchanged."""
        if self.has_write(write_id):
            return
        staging_dir = self._work / uuid4().hex
        self._write_files(rows, staging_dir / "new")
        renames = [
            (self.path / name, staging_dir / "replaced" / name)
            for name in replaced_dirs
        ]
        renames += self._incoming(
            staging_dir / "new",
            self.path,
            {str(self.path / name) for name in replaced_dirs},
        )
        if write_id is not None:
            (staging_dir / "receipt").create_text("")
            renames.append((staging_dir / "receipt", self._receipt(write_id)))
        self._rename(renames)

    def _incoming(
        self, source: SharedPath, target: SharedPath, replaced_paths: set[str]
    ) -> Iterator[Rename]:
        """Yield renames for the topmost directories to add or replace in ``target``, without listing data files."""
        for name in (name for name in source.children() if "=" in name):
            if str(target / name) in replaced_paths or not (target / name).exists():
                yield source / name, target / name
            elif name.startswith(f"{self._levels[-1]}="):
                raise ValueError(
                    f"{target / name} would get further rows without being replaced"
                )
            else:
                yield from self._incoming(source / name, target / name, replaced_paths)

    def _rename(self, renames: list[Rename]) -> None:
        try:
            (self._work / "renames.json").create_text(
                json.dumps(renames, default=SharedPath.qualified)
            )
            self._finish_renames()
        finally:
            # Retry the renames, since an interrupt mid-commit would leave external readers without a table.
            self._finish_renames()

    def _finish_renames(self) -> None:
        rename_log = self._work / "renames.json"
        if rename_log.exists():
            for source, target in json.loads(rename_log.read_text()):
                if not (destination := SharedPath(self.spark, target)).exists():
                    SharedPath(self.spark, source).rename(destination)
            rename_log.rename(self._work / f"renamed-{uuid4().hex}.json")

    def _description(self) -> dict:
        if not self.exists():
            raise FileNotFoundError(f"no table has been stored at {self.location}")
        return json.loads((self.path / COLUMNS_FILE).read_text())

    def _schema(self) -> StructType:
        return StructType.fromJson(self._description()["schema"])

    def _stored(self, partitions: Iterable[tuple]) -> list[str]:
        """Return the relative directories of the ``partitions`` that exist."""
        self._require_layout()
        partition_dirs = (
            "/".join(map("{}={}".format, self.partition_by, values))
            for values in set(partitions)
        )
        return [name for name in partition_dirs if (self.path / name).exists()]

    def _writes(self) -> list[str]:
        commit_markers = [
            name for name in (self.path / "_writes").children() if name.startswith("_")
        ]
        return [
            *self._description().get("writes", ()),
            *(unquote(name[1:]) for name in commit_markers),
        ]

    def _receipt(self, write_id: str) -> SharedPath:
        return self.path / "_writes" / f"_{quote(write_id, safe='')}"

    def _require_replaceable(self, schema: StructType) -> None:
        if not self.exists() and self.path.children():
            raise FileExistsError(
                f"{self.path} holds files that were not published as a table"
            )

    def _require_layout(self) -> None:
        if (partition_cols := self._description()["partition_by"]) != self._levels:
            raise ValueError(
                f"{self.location} is partitioned by {', '.join(partition_cols)}, not by {self._levels}"
            )

    def _require_loads(self) -> None:
        if not self._by_load:
            raise ValueError(
                f"rows can be appended to {self.location} only if it is stored by_load"
            )


def _scan(
    root: SharedPath, schema: StructType, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read the Parquet data under ``root``, optionally limited to ``folders``."""
    paths = [root] if folders is None else [root / name for name in folders]
    if not paths:
        return root.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    return (
        root.spark.read.schema(schema)
        .option("basePath", str(root))
        .parquet(*map(str, paths))
        .to(schema)
    )
