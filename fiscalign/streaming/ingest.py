"""Streaming jobs that validate and deduplicate provider feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalign.functions.dates import week_end
from fiscalign.operators.arrivals import FEED_KEY, has_key
from fiscalign.operators.corrections import (
    AMOUNT_COLUMNS,
    get_rejected_changes,
    get_latest_changes,
)
from fiscalign.operators.joins import prefilter_by_keys
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse
from fiscalign.streaming.batches import HashBuckets, run_stream

FEED_KEYS = ("tab", "market_id")


def stream_sales_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    buckets: int = 2,
) -> DataFrame:
    """Append incoming sales to a clean table, deduplicated by key and amounts, and quarantine rows without a key.

    Each row is checked against the stored rows for its week and bucket, so duplicates are caught however late they are.
    """
    folder = OutputFolder(spark, output)
    feed_buckets = HashBuckets(FEED_KEYS, buckets)
    clean_table = folder.table(
        "clean_sales", partition_by=["week_end", feed_buckets.name], by_load=True
    )
    quarantine_table = folder.table("quarantine/clean_sales", by_load=True)

    def append_new_records(batch_df: DataFrame, write_id: str) -> None:
        valid_df = feed_buckets.add_to(
            batch_df.where(has_key()).select(
                *FEED_KEY, *AMOUNT_COLUMNS, week_end("date").alias("week_end")
            )
        )
        new_df = valid_df.distinct()
        if clean_table.exists():
            existing_df = prefilter_by_keys(
                clean_table.read(clean_table.touched_by(valid_df)),
                valid_df.select("tab", "date"),
            )
            new_df = new_df.join(
                existing_df,
                [
                    new_df[name].eqNullSafe(existing_df[name])
                    for name in (*FEED_KEY, *AMOUNT_COLUMNS)
                ],
                "left_anti",
            )
        clean_table.append(new_df, write_id)

    sinks = [
        append_new_records,
        lambda batch_df, write_id: quarantine_table.append(
            batch_df.where(~has_key()), write_id
        ),
    ]
    stream_df = Warehouse.of(spark, source).stream("daily_sales")
    run_stream(
        "sales_ingest", stream_df, folder, [clean_table, quarantine_table], sinks, every
    )
    return clean_table.read().drop(*clean_table.partition_by)


def stream_corrections_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    buckets: int = 2,
) -> DataFrame:
    """Upsert the latest correction per tab, date and market, handling duplicate and out-of-order changes.

    Deletes are retained as tombstones, so an older upsert that arrives late cannot restore the row.
    """
    folder = OutputFolder(spark, output)
    feed_buckets = HashBuckets(FEED_KEYS, buckets)
    corrections_table = folder.table(
        "winning_corrections", partition_by=["week_end", feed_buckets.name]
    )
    quarantine_table = folder.table("quarantine/winning_corrections", by_load=True)

    def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
        return feed_buckets.add_to(
            get_latest_changes(changes_df).withColumn("week_end", week_end("date"))
        )

    sinks = [
        lambda batch_df, write_id: corrections_table.merge(
            deduplicate_changes(batch_df), deduplicate_changes, write_id
        ),
        lambda batch_df, write_id: quarantine_table.append(
            get_rejected_changes(batch_df), write_id
        ),
    ]
    stream_df = Warehouse.of(spark, source).stream("sales_corrections")
    run_stream(
        "corrections_upsert",
        stream_df,
        folder,
        [corrections_table, quarantine_table],
        sinks,
        every,
    )
    return corrections_table.read().drop("issued_at", *corrections_table.partition_by)
