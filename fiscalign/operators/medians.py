"""Exact medians for groups too large for one task. Spark's built-in ``median`` holds a whole group in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.sources.scratch import materialize


def compute_exact_summary(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute ``n``, ``mean`` and the exact ``median`` per key, ignoring null keys and values.

    The distinct values are range-partitioned. Row counts per partition identify the partitions that contain a
    group's median, and only those are ranked.
    """
    value_counts = (
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col, value_col)
        .agg(F.count("*").alias("copies"))
    )
    partitioned = materialize(
        value_counts.repartitionByRange(key_col, value_col).withColumn(
            "slice", F.spark_partition_id()
        )
    )

    window = Window.partitionBy(key_col)
    median_partitions = (
        partitioned.groupBy(key_col, "slice")
        .agg(
            F.sum("copies").alias("size"),
            F.sum(F.col(value_col) * F.col("copies")).alias("sum"),
        )
        .withColumn(
            "before", F.sum("size").over(window.orderBy("slice")) - F.col("size")
        )
        .withColumns(
            {
                "n": F.sum("size").over(window),
                "mean": F.sum("sum").over(window) / F.sum("size").over(window),
            }
        )
        .where("n / 2 BETWEEN before AND before + size")
    )
    cumulative_count = F.col("before") + F.sum("copies").over(
        Window.partitionBy(key_col, "slice").orderBy(value_col)
    )
    return (
        partitioned.join(median_partitions, [key_col, "slice"])
        .withColumn("through", cumulative_count)
        .where("n / 2 BETWEEN through - copies AND through")
        .groupBy(key_col)
        .agg(
            F.first("n").alias("n"),
            F.first("mean").alias("mean"),
            F.avg(value_col).alias("median"),
        )
    )
