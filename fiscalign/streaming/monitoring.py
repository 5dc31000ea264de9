"""Streaming jobs that monitor each tab's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import DAYS_PER_WEEK, month_start, week_end
from fiscalign.operators.arrivals import build_daily_sessions, has_key, merge_sessions
from fiscalign.operators.sales import add_up, to_partial_totals
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Source, Warehouse
from fiscalign.streaming.batches import HashBuckets, run_stream


def stream_weekly_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    max_delay_days: int = 4 * DAYS_PER_WEEK,
    buckets: int = 2,
) -> DataFrame:
    """Maintain Thursday-to-Wednesday totals per tab, routing rows that arrive too late to a separate table.

    Lateness is computed from each row's event date and load date, so the totals do not depend on batch boundaries.
    """
    folder = OutputFolder(spark, output)
    tab_buckets = HashBuckets(["tab"], buckets)
    weekly_table = folder.table(
        "weekly_sales", partition_by=["week_end", tab_buckets.name]
    )
    late_table = folder.table("weekly_sales_too_late", by_load=True)
    is_too_late = F.datediff(F.col("loaded_at").cast("date"), "date") > max_delay_days

    def merge_weekly_totals(batch_df: DataFrame, write_id: str) -> None:
        partial_totals_df = to_partial_totals(
            batch_df.where(~is_too_late), "tab", week_end("date").alias("week_end")
        )
        weekly_table.merge(
            tab_buckets.add_to(add_up(partial_totals_df)), add_up, write_id
        )

    sinks = [
        merge_weekly_totals,
        lambda batch_df, write_id: late_table.append(
            batch_df.where(is_too_late), write_id
        ),
    ]
    stream_df = Warehouse.of(spark, source).stream("daily_sales").where(has_key())
    run_stream(
        "weekly_sales", stream_df, folder, [weekly_table, late_table], sinks, every
    )
    return weekly_table.read().drop(tab_buckets.name)


def stream_feed_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    every: str | None = None,
    silence_days: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Sessionize each tab's deliveries, including open sessions, so that inactive feeds can be detected.

    Sessions are partitioned by the month in which they end. A batch can extend only sessions that end at most
    ``silence_days`` (the session gap) before its earliest arrival, so earlier partitions are pruned.
    """
    folder = OutputFolder(spark, output)
    sessions_table = folder.table("feed_sessions", partition_by="month_start")

    def extend_sessions(batch_df: DataFrame, write_id: str) -> None:
        sessions_df = build_daily_sessions(batch_df)
        partitions = []
        if sessions_table.exists():
            sessions_df = materialize(sessions_df)
            lookback_date = F.date_sub(
                F.min("first_loaded_at").cast("date"), silence_days
            )
            first_month = sessions_df.agg(month_start(lookback_date)).first()[0]
            recent_df = sessions_table.read().where(
                F.col("month_start") >= F.lit(first_month)
            )
            partitions = sessions_table.touched_by(recent_df)
            sessions_df = sessions_df.unionByName(recent_df.drop("month_start"))
        end_month = month_start(F.col("last_loaded_at").cast("date"))
        merged_df = merge_sessions(sessions_df, silence_days).withColumn(
            "month_start", end_month
        )
        sessions_table.replace_partitions(merged_df, partitions, write_id)

    stream_df = Warehouse.of(spark, source).stream("daily_sales")
    run_stream(
        "feed_sessions", stream_df, folder, [sessions_table], [extend_sessions], every
    )
    return sessions_table.read().drop("month_start")
