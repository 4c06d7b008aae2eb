"""Turn model probabilities into true fraud rates.

A model trained on balanced classes reports far more fraud than there is.
The calibration is the non-decreasing function of its probability that fits
the known outcomes best.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.predictions import PROB, is_fraud, scored_and_labelled


def outcomes_by_probability(pred: DataFrame) -> DataFrame:
    """``fraud_probability, rows, frauds``: labelled rows per distinct probability; 0.0 and -0.0 are one."""
    known = scored_and_labelled(pred).select((F.col(PROB) + F.lit(0.0)).alias(PROB), is_fraud().cast("long").alias("fraud"))
    return known.groupBy(PROB).agg(F.count("*").alias("rows"), F.sum("fraud").alias("frauds"))


def fit_calibration(outcomes: DataFrame) -> IsotonicRegressionModel:
    """The best non-decreasing fraud rate over at least one row of ``outcomes_by_probability``.

    Probabilities that would break the order are pooled on the executors
    first, so the driver only merges the few steps of each range.
    """
    rates = outcomes.select(PROB, (F.col("frauds") / F.col("rows")).alias("rate"), F.col("rows").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=PROB, labelCol="rate", weightCol="weight", predictionCol="calibrated").fit(rates)
