"""Enforce unique keys on manually maintained tables: deduplicate identical rows and reject all conflicting rows."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.operators.joins import join_lookup


def deduplicate_consistent_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per key, dropping keys with conflicting rows."""
    return (
        _min_max_rows_by_key(df, key_cols)
        .where("lowest = highest")
        .select(*key_cols, "lowest.*")
    )


def get_rejected_rows(
    checked_rows: DataFrame, valid_rows: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return rows that have a ``reason``, plus those whose key has differing ``valid_rows``, marked as ``conflict``."""
    conflicts = (
        _min_max_rows_by_key(valid_rows, key_cols)
        .where("lowest != highest")
        .select(*key_cols, F.lit("conflict").alias("conflict"))
    )
    flagged = join_lookup(checked_rows, conflicts, key_cols, "left").withColumn(
        "reason", F.coalesce("reason", "conflict")
    )
    return flagged.dropna(subset="reason").select(*checked_rows.columns)


def compute_fingerprint(*tables: DataFrame) -> str:
    """Return a hash of the contents of ``tables`` that is independent of row order."""
    checksums = [
        df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20)"))).first()
        for df in tables
    ]
    return hashlib.sha256(str([tuple(row) for row in checksums]).encode()).hexdigest()[
        :16
    ]


def _min_max_rows_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the min and max row per key, which are equal if and only if all of the key's rows are identical.

    Both support partial aggregation before the shuffle.
    """
    values = F.struct(*(column for column in df.columns if column not in key_cols))
    return df.groupBy(*key_cols).agg(
        F.min(values).alias("lowest"), F.max(values).alias("highest")
    )
