"""Estimate the monthly drift common to all tabs, which is expected to track panel size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import total
from fiscalign.functions.dates import month_start


def compute_drift_index(sales: DataFrame) -> DataFrame:
    """Fit ``log(index sales) = tab effect + month effect`` by least squares and return month effects as multipliers.

    Tab fixed effects are eliminated by demeaning each tab. This leaves one equation per month regardless of the number
    of tabs, so a single pass over the sales replaces alternating between the two sets of effects.
    """
    equations = _build_normal_equations(sales).collect()
    months = sorted({row.month for row in equations})
    month_idx = {month: index for index, month in enumerate(months)}
    overlap = np.zeros((len(months), len(months)))
    residuals = np.zeros(len(months))
    n_tabs = np.zeros(len(months))
    for row in equations:
        overlap[month_idx[row.month], month_idx[row.other]] = row.shared
        if row.month == row.other:
            residuals[month_idx[row.month]], n_tabs[month_idx[row.month]] = (
                row.residual,
                row.n_tabs,
            )

    # The relative level of months not connected by any tab is unidentified. Use the minimum-norm solution, weighted by
    # tab count, which is what alternating between tab and month means would converge to from zero.
    scale = 1 / np.sqrt(n_tabs)
    eigvals, eigvecs = np.linalg.eigh(
        np.eye(len(months)) - overlap * np.outer(scale, scale)
    )
    is_nonzero = eigvals > 1e-12
    effects = scale * (
        eigvecs[:, is_nonzero]
        @ (eigvecs[:, is_nonzero].T @ (scale * residuals) / eigvals[is_nonzero])
    )
    factors = np.exp(effects - effects.sum() / max(len(months), 1))
    columns = {
        "month_start": pa.array(months, pa.date32()),
        "n_tabs": n_tabs.astype("int64"),
        "drift_index": factors,
    }
    return sales.sparkSession.createDataFrame(pa.table(columns))


def _build_normal_equations(sales: DataFrame) -> DataFrame:
    """Compute the weighted tab overlap for each pair of months, and the tab count and residual sum for each month."""

    def aggregate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch["months"].map(len).to_numpy()
            months, col_idx = np.unique(
                np.concatenate(batch["months"].to_list()), return_inverse=True
            )
            row_idx = np.repeat(np.arange(len(batch)), counts)
            log_sales = np.concatenate(batch["logs"].to_list())
            incidence = np.zeros((len(batch), len(months)))
            incidence[row_idx, col_idx] = 1
            overlap = (incidence / counts[:, None]).T @ incidence
            residuals = np.bincount(
                col_idx, log_sales - (np.bincount(row_idx, log_sales) / counts)[row_idx]
            )
            month_idx, other_idx = overlap.nonzero()
            yield pd.DataFrame(
                {
                    "month": months[month_idx],
                    "other": months[other_idx],
                    "shared": overlap[month_idx, other_idx],
                    "residual": residuals[month_idx],
                    "n_tabs": np.bincount(col_idx)[month_idx],
                }
            )

    return (
        sales.dropna(subset=["tab", "date"])
        .groupBy("tab", F.unix_date(month_start("date")).alias("month"))
        .agg(total("index_blended_amount_all").alias("amount"))
        .where("amount > 0")
        .groupBy("tab")
        .agg(
            F.collect_list(F.struct("month", F.log("amount").alias("log"))).alias(
                "cells"
            )
        )
        .select(F.col("cells.month").alias("months"), F.col("cells.log").alias("logs"))
        .mapInPandas(
            aggregate_batches,
            "month int, other int, shared double, residual double, n_tabs bigint",
        )
        .groupBy(
            *(F.date_from_unix_date(name).alias(name) for name in ("month", "other"))
        )
        .agg(*(F.sum(name).alias(name) for name in ("shared", "residual", "n_tabs")))
    )
