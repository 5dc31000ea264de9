"""Read and write web pages as sharded WARC archives. The output bytes depend only on the pages and the parameters.

Tasks access the folder through Arrow file systems: a shared mount, HDFS, S3 or GCS. Each file is written to a unique
temporary path and renamed when complete, so task retries are idempotent. The manifest is committed last, and readers
only read the files it lists.
"""

from __future__ import annotations

import io
import math
from bisect import bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from hashlib import file_digest, sha256
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalign.llm.arrays import text_slices
from fiscalign.llm.frames import deterministic_uniform
from fiscalign.llm.warc_records import Page, build_record, parse_records
from fiscalign.operators.joins import prepare_for_skew_join
from fiscalign.sources.files import SharedPath
from fiscalign.sources.scratch import materialize

MANIFEST_FOLDER = "manifest"
HEADER_BYTES = 500
BATCH_BYTES = 4 * 2**20
SAMPLES_PER_SHARD = 64
MAX_SAMPLES = 1_000_000
MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


class _Record(NamedTuple):
    shard: int
    url: str
    member: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    min_revisit_bytes: int = 0,
    max_file_bytes: int = 128 * 2**20,
    shard_bytes: int = 2**30,
    min_shards: int = 16,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, sorted by URL and id, and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls last, ties broken
    by URL) gets the response record, and the others, including duplicate rows, get revisit records. Pages are
    range-partitioned into shards of about ``shard_bytes``. A shard rolls over to a new file before exceeding
    ``max_file_bytes`` compressed; a record above that limit is written to its own file.

    A null ``html`` becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null id is omitted
    from the headers. Empty input produces an empty manifest. Other columns are ignored. Raises ``FileExistsError`` if
    the folder already has a manifest; an interrupted run that left no manifest can be rerun in the same folder.
    """
    output_dir = SharedPath(pages.sparkSession, folder)
    if (output_dir / MANIFEST_FOLDER).exists():
        raise FileExistsError(f"{folder} already holds archives")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html").fillna(
        "", ["url", "html"]
    )
    metadata_cols = [
        F.sha2("html", 256).alias("digest"),
        F.octet_length("html").cast("long").alias("size"),
    ]
    index = materialize(pages.select("page_id", "url", *metadata_cols))
    shard, n_shards = _compute_range_shards(index, shard_bytes, min_shards)

    # Each revisit marker row sorts just before its page, so the payloads are shuffled once and never joined.
    rows = pages.unionByName(
        _find_revisits(index.where(F.col("size") >= min_revisit_bytes)),
        allowMissingColumns=True,
    )
    sharded = rows.withColumn("shard", shard).repartitionById(n_shards, "shard")
    sharded = sharded.sortWithinPartitions("url", "page_id", F.asc_nulls_first("html"))
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_shard, output_dir.qualified(), date, min_revisit_bytes, max_file_bytes
    )
    staging_dir = (output_dir / MANIFEST_FOLDER).draft()
    sharded.mapInArrow(write, from_arrow_schema(MANIFEST_SCHEMA)).write.json(
        str(staging_dir)
    )
    staging_dir.rename(output_dir / MANIFEST_FOLDER)
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per committed file with its name, size, digest, record count and URL range."""
    return spark.read.schema(from_arrow_schema(MANIFEST_SCHEMA)).json(
        str(SharedPath(spark, folder) / MANIFEST_FOLDER)
    )


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read records from the files in the manifest and verify all digests. Revisit records have a null ``payload``."""
    manifest = read_manifest(spark, folder)
    schema = (
        RECORD_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else RECORD_SCHEMA
    )
    read = partial(_read_files, SharedPath(spark, folder).qualified(), schema)
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        read, from_arrow_schema(schema)
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    sort_key = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    originals = (
        index.groupBy("digest")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    duplicates = index.join(prepare_for_skew_join(originals), "digest").where(
        ~sort_key.eqNullSafe(F.col("original"))
    )
    return duplicates.select(
        "page_id",
        "url",
        "digest",
        F.col("original").dropFields("no_id").alias("original"),
    )


def _compute_range_shards(
    index: DataFrame, shard_bytes: int, min_shards: int
) -> tuple[Column, int]:
    """Return the shard id column and the shard count. Range bounds come from a size-weighted, hash-based sample."""
    record_bytes = F.col("size") + HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 1
    target_shards = max(math.ceil(total_bytes / shard_bytes), min_shards)
    prob = record_bytes * (
        min(target_shards * SAMPLES_PER_SHARD, MAX_SAMPLES) / total_bytes
    )
    key = [F.col("url"), F.coalesce("page_id", F.lit(-(2**63)))]
    sample = sorted(
        map(
            tuple,
            index.where(deterministic_uniform(*key) < prob)
            .select(*key)
            .distinct()
            .collect(),
        )
    )
    bounds = sorted(
        {
            sample[len(sample) * shard // target_shards]
            for shard in range(1, target_shards)
            if sample
        }
    )

    def assign_shards(urls: pa.Array, page_ids: pa.Array) -> pa.Array:
        page_keys = zip(urls.to_pylist(), page_ids.to_pylist(), strict=True)
        return pa.array(
            [bisect_right(bounds, page_key) for page_key in page_keys], pa.int32()
        )

    return F.arrow_udf(assign_shards, "int")(*key), len(bounds) + 1


def _build_records(
    rows: Iterator[dict], date: str, min_revisit_bytes: int
) -> Iterator[_Record]:
    for (shard, page_id, url), page_rows in groupby(
        rows, itemgetter("shard", "page_id", "url")
    ):
        page, originals = Page(page_id, url), {}
        for html, group in groupby(page_rows, itemgetter("html")):
            if html is None:
                originals = {
                    marker["digest"]: Page(**marker["original"]) for marker in group
                }
                continue
            payload = html.encode()
            original = originals.get(sha256(payload).hexdigest()) if originals else None
            for occurrence, _ in enumerate(group):
                yield _Record(
                    shard, url, build_record(page, payload, date, original, occurrence)
                )
                if len(payload) >= min_revisit_bytes:
                    original = original or page


def _write_shard(
    folder: str,
    date: str,
    min_revisit_bytes: int,
    max_file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    rows = (
        row
        for batch in batches
        for chunk in text_slices(batch["html"])
        for row in batch[chunk].to_pylist()
    )
    records = _build_records(rows, date, min_revisit_bytes)
    files = []
    pending = next(records, None)
    while first := pending:
        name = f"part-{first.shard:06d}-{len(files):05d}.warc.gz"
        temp_path = f"{root}/_draft-{uuid4().hex}.open"
        n_records, n_bytes, digest = 0, 0, sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as stream:
            while pending and (
                not n_records or n_bytes + len(pending.member) <= max_file_bytes
            ):
                last, pending = pending, next(records, None)
                stream.write(last.member)
                digest.update(last.member)
                n_records, n_bytes = n_records + 1, n_bytes + len(last.member)
        fs.move(temp_path, f"{root}/{name}")
        entry = (name, n_records, n_bytes, digest.hexdigest(), first.url, last.url)
        files.append(dict(zip(MANIFEST_SCHEMA.names, entry, strict=True)))
    yield pa.RecordBatch.from_pylist(files, MANIFEST_SCHEMA)


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        path = f"{root}/{entry['file']}"
        records = []
        buffered_bytes = 0
        with fs.open_input_stream(path, compression=None) as stream:
            if file_digest(stream, sha256).hexdigest() != entry["sha256"]:
                raise ValueError(f"{path} does not match the manifest")
        with io.BufferedReader(
            fs.open_input_stream(path, compression="gzip"), BATCH_BYTES
        ) as stream:
            for record in parse_records(stream):
                records.append(record | {"file": entry["file"]})
                buffered_bytes += record["payload_bytes"] + HEADER_BYTES
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
