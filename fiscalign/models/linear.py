"""Ridge regression shared by the machine learning jobs."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.sources.tables import StoredTable

INTERCEPT = "intercept"
Weights = dict[str, float]


def fit(examples: DataFrame, penalty: float = 1e-4) -> Weights:
    """Regress ``target`` on the ``features`` struct. Return weights by feature name, empty if no example has a target.

    The normal equation solver needs one pass over the examples. Weights are rounded to remove floating-point noise
    from the order in which task results are summed, so the fit is reproducible.
    """
    feature_names = examples.schema["features"].dataType.names
    vector = array_to_vector(
        F.array(*(F.col("features")[name] for name in feature_names))
    )
    labelled = examples.dropna(subset="target").select(vector.alias("vector"), "target")
    if labelled.isEmpty():
        return {}
    model = LinearRegression(
        featuresCol="vector", labelCol="target", regParam=penalty, solver="normal"
    ).fit(labelled)
    weights = zip(
        [INTERCEPT, *feature_names], [model.intercept, *model.coefficients], strict=True
    )
    return {name: round(float(weight), 6) for name, weight in weights}


def predict(weights: Weights) -> Column:
    """Return the prediction for the ``features`` struct, or null if ``weights`` is empty."""
    terms = (
        F.col("features")[name] * weight
        for name, weight in weights.items()
        if name != INTERCEPT
    )
    return sum(terms, F.lit(weights.get(INTERCEPT)).cast("double"))


def save(weights: Weights, table: StoredTable) -> None:
    """Save the model as a table of ``feature`` and ``weight`` that analysts can query directly."""
    columns = [
        pa.array(weights.keys(), pa.string()),
        pa.array(weights.values(), pa.float64()),
    ]
    table.replace(table.spark.createDataFrame(pa.table(columns, ["feature", "weight"])))


def load(table: StoredTable) -> Weights:
    """Load the model weights written by ``save``."""
    return dict(sorted(table.read().collect()))
