"""Access small control files and list directories through Spark's configured Hadoop file system."""

from __future__ import annotations

from contextlib import closing
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def sibling(self, name: str) -> SharedPath:
        return SharedPath(self.spark, self._text.removesuffix(self.name) + name)

    def draft(self) -> SharedPath:
        """Return a unique sibling path, hidden from readers, for staging output before renaming it to this path."""
        return self.sibling(f"_draft-{uuid4().hex}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def modified_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if this exact path does not exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self.exists()
            else None
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def children(self) -> list[str]:
        """Return this directory's entry names sorted by code point, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create_text(self, text: str) -> None:
        """Create a new file via a staging path so that readers never see a partial write."""
        staging_path = self.draft()
        with closing(self._system.create(staging_path._path, False)) as stream:
            stream.write(text.encode("utf-8"))
        staging_path.rename(self)

    def rename(self, target: SharedPath) -> None:
        """Move to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(str(target))
        target._system.mkdirs(target._system.makeQualified(target._path).getParent())
        if not target._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def supersede(self, target: SharedPath) -> None:
        """Move to ``target``, first moving any existing target to a sibling ``_replaced-*`` backup."""
        if target.exists():
            target.rename(target.sibling(f"_replaced-{uuid4().hex}-{target.name}"))
        self.rename(target)

    @cached_property
    def _path(self):
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self._text
        )

    @cached_property
    def _system(self):
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
