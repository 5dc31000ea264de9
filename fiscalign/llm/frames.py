"""DataFrame utilities shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalign.llm.arrays import counts_to_offsets, text_slices
from fiscalign.operators.joins import broadcast_if_small
from fiscalign.sources.scratch import materialize

NUM_UNIFORM_VALUES = 2**52
# Oversample candidates because the distinct text count is approximate.
OVERSAMPLING_FACTOR = 10

Built = TypeVar("Built")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(NUM_UNIFORM_VALUES)) / NUM_UNIFORM_VALUES


def is_holdout(fraction: float) -> Column:
    """Return whether a document is held out of training for calibration. Duplicate texts land in the same split."""
    return deterministic_uniform(F.lit("calibration"), "text") < fraction


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to complete texts in batches of a few megabytes."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in text_slices(texts)]
        )

    # Spark would inline a deterministic UDF into every filter on its result and evaluate it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args: object
) -> Callable[[], Built]:
    """Return a getter that calls ``factory(*args)`` once per Python worker and reuses the result across tasks."""
    cache = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        # Workers cache broadcast values across tasks and release them when the job is cleaned up.
        if "built" not in cache.value:
            cache.value["built"] = factory(*cache.value["arguments"])
        return cache.value["built"]

    return get_or_create


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text for each ``doc_id``. All rows with a null id are kept."""
    duplicate_ids = (
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("n"))
        .where("n > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    join_key = get_unused_column_name(docs, "repeated_id")
    duplicate_ids = broadcast_if_small(duplicate_ids.toDF(join_key))
    join_condition = F.col("doc_id") == F.col(join_key)
    sort_key = F.struct(F.length("text"), F.xxhash64(F.to_json(F.struct("*"))))
    duplicates = docs.join(duplicate_ids, join_condition, "left_semi").select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("by")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", "by").alias("row"))
        .select("row.*")
    )
    return docs.join(duplicate_ids, join_condition, "left_anti").union(deduplicated)


def top_k_by_count(
    counts: DataFrame, limit: Column | int, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``limit`` rows per group with approximately the highest ``n``, without sorting whole groups.

    The cutoff comes from a log-scale histogram with 16 bins per doubling, at most about a thousand rows per group. Within
    the cutoff bin, rows are ranked by hash after prefiltering to slightly more than the remaining quota.
    """
    binned = counts.withColumn("level", F.floor(16 * F.log2("n")))
    n_in_higher_bins = F.sum("count").over(
        Window.partitionBy(*group_columns).orderBy(F.desc("level"))
    ) - F.col("count")
    histogram = materialize(
        binned.groupBy(*group_columns, "level")
        .count()
        .withColumn("room", limit - n_in_higher_bins)
    )
    if histogram.where("room < count").isEmpty():
        return counts
    with_quota = binned.join(
        F.broadcast(histogram.where("room > 0")), [*group_columns, "level"]
    )
    sample_key = deterministic_uniform(*counts.columns)
    candidates = with_quota.where("room < count").where(
        sample_key * F.col("count") < 1.1 * F.col("room") + 100
    )
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*group_columns, "level").orderBy(sample_key)
        ),
    )
    return (
        with_quota.where("room >= count")
        .union(ranked.where("rank <= room").drop("rank"))
        .select(counts.columns)
    )


def sample_training_rows(df: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample rows with distinct, non-null ``text`` within both limits, in an order independent of partitioning.

    Texts are never truncated. Those larger than a tenth of ``max_bytes`` are skipped.
    """
    eligible = df.withColumn("draw", deterministic_uniform("text")).where(
        F.octet_length("text") <= max_bytes // 10
    )
    n_texts = eligible.agg(F.approx_count_distinct("draw")).first()[0]
    candidates = eligible.where(
        F.col("draw") * n_texts < OVERSAMPLING_FACTOR * max_rows
    )
    sizes = candidates.select("draw", F.octet_length("text").alias("bytes")).distinct()
    sampled_sizes = sizes.orderBy("draw").limit(max_rows).toArrow()
    n_within_budget = (
        np.searchsorted(
            counts_to_offsets(sampled_sizes["bytes"].to_numpy()), max_bytes, "right"
        )
        - 1
    )
    threshold = (
        sampled_sizes["draw"][n_within_budget - 1].as_py() if n_within_budget else -1.0
    )
    sample = eligible.where(F.col("draw") <= threshold).dropDuplicates(["draw"])
    return sample.toArrow().sort_by("draw").drop_columns("draw")
