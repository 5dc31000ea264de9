"""Join helpers for skewed keys and lookup tables that are too large to broadcast."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import day_bucket
from fiscalign.sources.scratch import materialize

# A quarter overlaps one or two blocks, so each date is compared with two or three periods, not the whole calendar.
BLOCK_DAYS = 128
# Sampling only determines the salt counts; every row is still joined.
HOT_KEY_SAMPLE_FRACTION = 0.01

MEMORY_LIMIT_SETTING = "spark.fiscalign.joinMemoryBytes"
DEFAULT_MEMORY_LIMIT = 64 * 2**20


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate bounding the size of flat rows in Spark's row format: 8 bytes per field plus padded strings."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    fixed_bytes = 8 * (1 + len(df.columns) + len(string_cols) + 2 * len(decimal_cols))
    row_size_sql = " + ".join(
        [
            str(fixed_bytes),
            *(f"coalesce(octet_length({name}), 0)" for name in string_cols),
        ]
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def fits_in_memory(spark: SparkSession, size_bytes: float) -> bool:
    """Check whether ``size_bytes`` fits in a join's hash table. Always false if automatic broadcasts are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    return size_bytes <= int(
        spark.conf.get(MEMORY_LIMIT_SETTING, str(DEFAULT_MEMORY_LIMIT))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it fits; otherwise let adaptive execution split hot keys."""
    df = materialize(df)
    return F.broadcast(df) if _is_small(df) else prepare_for_skew_join(df)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Reduce a later shuffle by dropping rows with no match in ``keys_df``, if the distinct keys can be broadcast."""
    keys_df = keys_df.distinct()
    return (
        df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
        if _is_small(keys_df)
        else df
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that cannot be pre-aggregated to a much smaller lookup, which is materialized, then broadcast or salted."""
    lookup = materialize(lookup)
    return (
        df.join(F.broadcast(lookup), list(on), how)
        if _is_small(lookup)
        else join_salted(df, lookup, on, how)
    )


def join_salted(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates only the ``lookup`` rows for those keys.

    The salt is a hash of the row's values and input partition ID. This distributes even large numbers of identical
    rows and stays deterministic across task retries.
    """
    salt_count = _estimate_salt_counts(df, on)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), salt_count).cast(
        "int"
    )
    salted = df.withColumn("salt", F.when(salt_count > 1, salt).otherwise(0))
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it to skewed data on its grouping key.

    Adaptive execution splits a hot key only if both sides come directly from a shuffle. Without this step, Spark
    would reuse the aggregate's partitioning and process the whole key in one task.
    """
    return aggregated.hint("rebalance")


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys_df``, preserving column order. Either side may have heavily repeated keys."""
    return df.join(
        prepare_for_skew_join(keys_df.distinct()), keys_df.columns, "left_semi"
    ).to(df.schema)


def split_into_blocks(date_ranges: DataFrame, start: Column, end: Column) -> DataFrame:
    """Explode each date range into one row per ``block`` it overlaps, dropping ranges that end before they start."""
    blocks = F.sequence(day_bucket(start, BLOCK_DAYS), day_bucket(end, BLOCK_DAYS))
    return date_ranges.where(start <= end).withColumn("block", F.explode(blocks))


def join_date_ranges(
    df: DataFrame,
    blocks: DataFrame,
    start: Column,
    end: Column,
    on: Sequence[str] = (),
    salted: bool = False,
) -> DataFrame:
    """Join each row to every range from ``split_into_blocks`` that contains its ``date``, with inclusive bounds.

    The block number turns the range condition into an equi-join, even when ``on`` is empty.
    """
    bucketed = df.withColumn("block", day_bucket("date", BLOCK_DAYS))
    join_keys = [*on, "block"]
    joined = (
        join_salted(bucketed, blocks, join_keys)
        if salted
        else bucketed.join(blocks, join_keys)
    )
    return joined.where(F.col("date").between(start, end)).drop("block")


def _estimate_salt_counts(df: DataFrame, on: Sequence[str]) -> Column:
    """Estimate the number of salts per key so that no salted key exceeds half an average shuffle partition.

    Hot keys are detected by sampling only the key columns. There are at most twice as many as shuffle partitions.
    """
    max_hot_keys = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*on)
    counts = (
        df.select(key_hash.alias("key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(max_hot_keys + 1))
    sample_size = top_counts.pop(None, 0)
    keys_by_salt_count = defaultdict(list)
    for hash_value, count in top_counts.items():
        if count * max_hot_keys > sample_size:
            keys_by_salt_count[
                2 ** math.ceil(math.log2(count * max_hot_keys / sample_size))
            ].append(hash_value)
    return F.coalesce(
        *(
            F.when(key_hash.isin(hot_keys), n_salts)
            for n_salts, hot_keys in keys_by_salt_count.items()
        ),
        F.lit(1),
    )


def _is_small(df: DataFrame) -> bool:
    return fits_in_memory(
        df.sparkSession, df.agg(estimate_size_in_bytes(df)).collect()[0][0]
    )
