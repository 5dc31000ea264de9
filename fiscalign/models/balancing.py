"""Scale brand sales to the supplied company totals using iterative proportional fitting.

Each iteration rescales every brand to its overall share and then every quarter to the company total. The second step
cancels any factor common to all brands, so a brand's total sales can be used in place of its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalign.functions.names import COMPANY_TOTAL, PERIOD_KEY, SERIES_KEY
from fiscalign.operators.joins import join_lookup
from fiscalign.operators.sales import filter_company_totals
from fiscalign.sources.scratch import materialize, materialize_as_parquet


def balance_brands(quarters: DataFrame, n_iterations: int = 10) -> DataFrame:
    """Compute ``balanced_amount`` for each brand and quarter where both brand sales and the company total are positive.

    Brand-quarter rows stay distributed regardless of company size. Only one scaling factor per company and quarter is
    carried between iterations, and it is checkpointed each time.
    """
    positive = materialize(
        quarters.where("cs_amount > 0").select(*SERIES_KEY, "label", "cs_amount")
    )
    amount = F.col("cs_amount").cast("double")
    brand_window = Window.partitionBy(*SERIES_KEY)
    targets = filter_company_totals(positive).select(
        *PERIOD_KEY, amount.alias("target")
    )
    cells = materialize_as_parquet(
        join_lookup(
            positive.where(F.col("merchant") != COMPANY_TOTAL), targets, PERIOD_KEY
        )
    )
    brand_scaled = (
        amount
        * F.sum(amount).over(brand_window)
        / F.sum(amount * F.col("factor")).over(brand_window)
    )
    scaled = cells.withColumn("value", amount)
    factors = None
    for _ in range(n_iterations):
        if factors is not None:
            scaled = (
                join_lookup(cells, factors, PERIOD_KEY)
                .withColumn("value", brand_scaled)
                .drop("factor")
            )
        factors = scaled.groupBy(*PERIOD_KEY).agg(
            (F.max("target") / F.sum("value")).alias("factor")
        )
    balanced = (F.col("value") * F.col("factor")).alias("balanced_amount")
    return join_lookup(scaled, factors, PERIOD_KEY).select(
        *SERIES_KEY, "label", "cs_amount", balanced
    )
