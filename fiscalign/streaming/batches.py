"""Write streaming micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.plans.parallel import in_parallel
from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.tables import StoredTable

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, str], None]

BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class HashBuckets:
    """A partition column that hashes keys into ``count`` buckets, so a batch rewrites only the affected buckets.

    The column name includes the count, so a table rejects rows hashed with a different bucket count.
    """

    keys: Sequence[str]
    count: int

    @property
    def name(self) -> str:
        return f"bucket_of_{self.count}"

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.name, F.pmod(F.xxhash64(*self.keys), self.count).cast("int")
        )


def run_stream(
    name: str,
    stream_df: DataFrame,
    folder: OutputFolder,
    tables: Sequence[StoredTable],
    sinks: Sequence[Sink],
    interval: str | None = None,
    fingerprint: str = "fixed",
) -> None:
    """Pass every micro-batch to each sink, along with the write ID it must use when writing to ``tables``.

    Spark replays an interrupted batch after a restart, and a table that has already committed that ID skips the write.
    ``fingerprint`` identifies the other inputs the stored rows depend on (see ``compute_fingerprint``). If it differs
    from the previous run's, the tables are truncated and the stream is reprocessed from its first file.
    """
    generation_dir = _open_generation(
        folder.path / "_streams" / name, fingerprint, tables
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        in_parallel(
            folder.spark,
            *(
                partial(sink, batch_df, f"{generation_dir.name}-{batch_id}")
                for sink in sinks
            ),
        )

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", str(generation_dir / "checkpoint")
    )
    query = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not all(table.exists() for table in tables):
        process_batch(
            folder.spark.createDataFrame([], stream_df.schema), BEFORE_FIRST_BATCH
        )


def _open_generation(
    state_dir: SharedPath, fingerprint: str, tables: Sequence[StoredTable]
) -> SharedPath:
    """Return the latest generation's directory if it matches ``fingerprint``, else create one and truncate ``tables``."""
    generations = state_dir.children()
    existing_tables = [table for table in tables if table.exists()]
    can_resume = bool(generations) and generations[-1].endswith(f"-{fingerprint}")
    generation_dir = state_dir / (
        generations[-1] if can_resume else f"{len(generations):06d}-{fingerprint}"
    )
    is_truncated = (generation_dir / "emptied").exists()
    has_checkpoint = (generation_dir / "checkpoint").exists()
    if (
        (not generations or is_truncated)
        and not has_checkpoint
        and any(not table.read().isEmpty() for table in existing_tables)
    ):
        raise RuntimeError(
            f"the checkpoint in {state_dir} is gone, so it is unknown which files the tables already hold"
        )
    if not can_resume:
        (generation_dir / "started").create_text("")
    if not is_truncated:
        for table in existing_tables:
            log.info("%s was built on other inputs and is rebuilt", table.location)
            table.replace(table.read([]))
        (generation_dir / "emptied").create_text("")
    return generation_dir
