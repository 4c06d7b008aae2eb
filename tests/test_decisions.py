"""Thresholds, risk grades and rounding on hand-picked probabilities."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from cardwatch.functions.decisions import alert_label, risk_level, round_probability, threshold_prediction
from cardwatch.functions.ids import transaction_id


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, p double")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("p"))).collect()]


def test_threshold_and_alert_include_the_boundary(spark):
    values = [0.5, 0.49999999, 0.8, 1.0, 0.0, None, float("nan")]
    assert _apply(spark, values, threshold_prediction) == [1, 0, 1, 1, 0, 0, 0]
    assert _apply(spark, values, alert_label) == ["FRAUD", "LEGIT", "FRAUD", "FRAUD", "LEGIT", "LEGIT", "LEGIT"]


def test_risk_levels(spark):
    values = [0.8, 0.7999999, 0.5, 0.4999, 0.95, None, float("nan")]
    assert _apply(spark, values, risk_level) == ["HIGH", "MEDIUM", "MEDIUM", "LOW", "HIGH", "LOW", "LOW"]


def test_rounding_follows_the_exact_binary_value(spark):
    values = [0.03125, 0.49996, 0.00005, 0.12344999, 0.98765, 1.0, 0.0, None]
    got = _apply(spark, values, round_probability)
    want = [0.0312, 0.5, 0.0001, 0.1234, round(0.98765, 4), 1.0, 0.0, None]
    assert got == want
    assert math.isnan(_apply(spark, [float("nan")], round_probability)[0])


def test_rounding_agrees_with_python_on_many_values(spark):
    import random

    rng = random.Random(7)
    values = [rng.random() for _ in range(2000)] + [k / 20000 for k in range(0, 20001, 7)]
    got = _apply(spark, values, round_probability)
    assert got == [round(v, 4) for v in values]


def test_transaction_ids_are_plain_decimal(spark):
    df = spark.createDataFrame([(0,), (7,), (123456789012,)], "row_id long")
    got = [r[0] for r in df.select(transaction_id("row_id")).collect()]
    assert got == ["txn_0", "txn_7", "txn_123456789012"]
