"""Metric operators against brute-force definitions on made-up scores."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from cardwatch.operators.drift import distribution_distance
from cardwatch.operators.metrics import binned_roc_auc, confusion_counts, exact_roc_auc, log_loss, threshold_curve, with_rates
from cardwatch.operators.running import running_totals


def _frame(spark, pairs):
    return spark.createDataFrame(pairs, "y int, p double")


def _brute_auc(pairs):
    pos = [p for y, p in pairs if y == 1]
    neg = [p for y, p in pairs if y == 0]
    if not pos or not neg:
        return None
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


def test_auc_example_with_tie(spark):
    df = _frame(spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)])
    assert exact_roc_auc(df, F.col("y") == 1, F.col("p")).first()["roc_auc"] == 0.875


def test_auc_matches_pairwise_count(spark):
    rng = random.Random(11)
    pairs = [(int(rng.random() < 0.1), round(rng.random(), 3)) for _ in range(3000)]
    pairs += [(1, 0.0), (0, 1.0), (0, 0.5), (1, 0.5)]
    df = _frame(spark, pairs)
    got = exact_roc_auc(df, F.col("y") == 1, F.col("p")).first()["roc_auc"]
    assert math.isclose(got, _brute_auc(pairs), rel_tol=1e-12)
    binned = binned_roc_auc(df, F.col("y") == 1, F.col("p")).first()["roc_auc"]
    assert abs(binned - got) < 1e-3


def test_auc_is_null_with_one_class(spark):
    df = _frame(spark, [(0, 0.1), (0, 0.7)])
    assert exact_roc_auc(df, F.col("y") == 1, F.col("p")).first()["roc_auc"] is None


def test_rates_and_log_loss(spark):
    pairs = [(1, 0.9), (1, 0.3), (0, 0.6), (0, 0.1), (0, 0.0), (1, 1.0)]
    df = _frame(spark, pairs)
    r = with_rates(confusion_counts(df, F.col("y") == 1, F.col("p") >= 0.5)).first()
    tp, fp, fn, tn = 2, 1, 1, 2
    assert (r["tp"], r["fp"], r["fn"], r["tn"]) == (tp, fp, fn, tn)
    assert math.isclose(r["accuracy"], 4 / 6)
    assert math.isclose(r["precision"], 2 / 3)
    assert math.isclose(r["recall"], 2 / 3)
    assert math.isclose(r["f1"], 2 * tp / (2 * tp + fp + fn))
    eps = 1e-15
    want = sum(-math.log(min(max(p, eps), 1 - eps)) if y else -math.log(1 - min(max(p, eps), 1 - eps)) for y, p in pairs)
    got = log_loss(df, F.col("y") == 1, F.col("p")).first()
    assert got["rows"] == 6 and math.isclose(got["log_loss"], want / 6, rel_tol=1e-12)


def test_precision_is_zero_when_nothing_is_flagged(spark):
    df = _frame(spark, [(1, 0.1), (0, 0.2)])
    r = with_rates(confusion_counts(df, F.col("y") == 1, F.col("p") >= 0.5)).first()
    assert r["precision"] == 0.0 and r["recall"] == 0.0 and r["f1"] == 0.0


def test_auc_of_scores_crowded_near_zero(spark):
    rng = random.Random(2)
    pairs = [(y, (rng.random() + 0.5 * y) * 1e-5) for y in (int(rng.random() < 0.2) for _ in range(4000))]
    pairs += [(0, 0.0)] * 2000 + [(1, 0.0)] * 20
    df = _frame(spark, pairs)
    want = _brute_auc(pairs)
    assert math.isclose(exact_roc_auc(df, F.col("y") == 1, F.col("p")).first()["roc_auc"], want, rel_tol=1e-12)
    assert abs(binned_roc_auc(df, F.col("y") == 1, F.col("p")).first()["roc_auc"] - want) < 0.01


def test_every_threshold(spark):
    rng = random.Random(4)
    pairs = [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (0, -0.0), (1, 0.0)] + [(int(rng.random() < 0.3), rng.randrange(60) / 50) for _ in range(500)]
    rows = threshold_curve(_frame(spark, pairs), F.col("y") == 1, F.col("p")).collect()
    assert len(rows) == len({p for _, p in pairs})
    for r in rows:
        caught = [y for y, p in pairs if p >= r["threshold"]]
        assert (r["tp"], r["fp"]) == (sum(caught), len(caught) - sum(caught))
        assert math.isclose(r["precision"], sum(caught) / len(caught))
        assert math.isclose(r["recall"], sum(caught) / sum(y for y, _ in pairs))
    assert threshold_curve(_frame(spark, pairs).limit(0), F.col("y") == 1, F.col("p")).count() == 0
    assert [r["recall"] for r in threshold_curve(_frame(spark, [(0, 0.3)]), F.col("y") == 1, F.col("p")).collect()] == [0.0]


def test_running_totals_go_on_over_ranges(spark):
    rng = random.Random(6)
    rows = [(k, rng.randrange(5), rng.randrange(3)) for k in rng.sample(range(10**6), 5000)]
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        summed = running_totals(spark.createDataFrame(rows, "k long, a int, b int"), ["k"], ["a", "b"])
        got = sorted(tuple(r) for r in summed.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    a = b = 0
    for row, (k, x, y) in zip(got, sorted(rows), strict=True):
        a, b = a + x, b + y
        assert row == (k, x, y, a, b)


def test_drift_equals_the_greatest_gap_between_shares(spark):
    rng = np.random.default_rng(8)
    sides = [np.round(rng.normal(size=(n, 3)) * [1, 1 + n / 300, 0], 1) + [0, 0, n] for n in (300, 170)]
    frames = [spark.createDataFrame(x.tolist(), "a double, b double, c double") for x in sides]
    got = {r["feature"]: r for r in distribution_distance(*frames, ["a", "b", "c"]).collect()}
    for i, name in enumerate("abc"):
        values = np.unique(np.concatenate([x[:, i] for x in sides]))
        shares = [(x[:, i][:, None] <= values).mean(axis=0) for x in sides]
        assert math.isclose(got[name]["drift"], np.abs(shares[0] - shares[1]).max(), abs_tol=1e-12)
        assert (got[name]["history_rows"], got[name]["live_rows"]) == (300, 170)
    assert got["c"]["drift"] == 1.0
    one_side = distribution_distance(frames[0], frames[1].limit(0), ["a"]).collect()
    assert [tuple(r) for r in one_side] == [("a", 300, 0, None)]
    assert [tuple(r) for r in distribution_distance(frames[0].limit(0), frames[1].limit(0), ["a"]).collect()] == [("a", 0, 0, None)]
