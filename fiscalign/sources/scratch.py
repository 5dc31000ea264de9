"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fiscalign.sources.files import SharedPath


def checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``), setting one under the Spark warehouse if there is none."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch.d"
        if root.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def unique_scratch_path(spark: SparkSession) -> SharedPath:
    """Return a unique path under the shared checkpoint directory."""
    return SharedPath(spark, checkpoint_root(spark)) / f"fiscalign-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing it in plans that read it multiple times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, which enables column pruning and gives the planner accurate size statistics."""
    path = str(unique_scratch_path(df.sparkSession))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
