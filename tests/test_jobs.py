"""Results of whole jobs over small tables with values worked out by hand; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import model as M
from cardwatch.plans import labelled, messages, stored, training
from cardwatch.schema import CARD_TXN_SCHEMA, COMPONENTS, FEATURES, LABEL, MESSAGE_SCHEMA, PREDICTION_SCHEMA, RAW_COLUMNS, TRAINING_PARAMS


def _predictions(spark, folder, rows):
    full = [(t, p, y, "FRAUD" if y else "LEGIT", c, dt.datetime(2026, 3, 1, 0, 0, s)) for t, p, y, c, s in rows]
    spark.createDataFrame(full, PREDICTION_SCHEMA).write.parquet(f"{folder}/predictions.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    # (id, probability, stored prediction, label, second)
    rows = [
        ("txn_1", 0.9, 1, 1.0, 1), ("txn_2", 0.6, 1, 0.0, 1), ("txn_3", 0.2, 0, 1.0, 2), ("txn_4", 0.1, 0, 0.0, 2),
        ("txn_5", 0.6, 1, 1.0, 3), ("txn_6", 0.3, 0, 0.0, 3), ("txn_7", 0.05, 0, 0.0, 3), ("txn_8", None, 0, 0.0, 4),
        ("txn_9", float("nan"), 1, 1.0, 4), ("txn_10", 0.7, 1, None, 5),
    ]
    return _predictions(spark, tmp_path_factory.mktemp("scored"), rows)


def test_evaluation_of_stored_predictions(spark, scored):
    r = stored.evaluate_stored_predictions(spark, scored).first()
    assert (r["rows"], r["tp"], r["fp"], r["fn"], r["tn"]) == (7, 2, 1, 1, 3)
    assert (r["accuracy"], r["precision"], r["recall"], r["f1"]) == (5 / 7, 2 / 3, 2 / 3, 4 / 6)
    # Of 12 pairs of a fraud and a legit row, 9 are in order and one is tied.
    assert math.isclose(r["roc_auc"], 9.5 / 12)


def test_classification_report_uses_the_stored_prediction(spark, scored):
    got = {r["label"]: tuple(r)[1:] for r in stored.classification_report(spark, scored).collect()}
    # tp 3, fp 1, fn 1, tn 4.
    legit, fraud = (4 / 5, 4 / 5, 8 / 10, 5), (3 / 4, 3 / 4, 6 / 8, 4)
    assert got["Legit"] == legit and got["Fraud"] == fraud
    assert got["accuracy"] == (None, None, 7 / 9, 9)
    for i in range(3):
        assert math.isclose(got["macro avg"][i], (legit[i] + fraud[i]) / 2)
        assert math.isclose(got["weighted avg"][i], (5 * legit[i] + 4 * fraud[i]) / 9)


def test_recent_predictions_are_the_newest(spark, tmp_path):
    rows = [(f"txn_{k}", 0.1, 0, None, k // 10) for k in range(45)]
    got = [r["transaction_id"] for r in stored.recent_predictions(spark, _predictions(spark, tmp_path, rows)).collect()]
    # Within one second ids fall in string order.
    assert got == [f"txn_{k}" for k in [*range(44, 39, -1), *range(39, 29, -1), *range(29, 24, -1)]]


def test_features_are_packed_in_model_order(spark, odd):
    packed = {r["row_id"]: r["features"] for r in labelled.assemble(spark, odd).collect()}
    for r in labelled.project_features(spark, odd).collect():
        wanted = [r[c] for c in (*COMPONENTS, "Amount_scaled", "Time_scaled")]
        assert repr(packed[r["row_id"]]) == repr(wanted)


def test_reloaded_statistics_scale_the_same(spark, odd):
    want = sorted(map(repr, labelled.standardize_features(spark, odd).collect()))
    assert sorted(map(repr, labelled.scaler_roundtrip(spark, odd).collect())) == want


def test_ingest_keeps_every_row_once(spark, odd):
    table = {r["row_id"]: r for r in labelled.card_txns(spark, odd).collect()}
    paths = labelled.ingest(spark, f"{odd}/card_txns.parquet")
    clean, held = (spark.read.parquet(paths[k]).collect() for k in ("clean", "quarantine"))
    assert sorted([r["row_id"] for r in clean] + [r["row_id"] for r in held]) == sorted(table)
    assert all(tuple(r) == tuple(table[r["row_id"]]) and r[LABEL] in (0, 1) for r in clean)
    usable = lambda r, c: r[c] in (0, 1) if c == LABEL else r[c] is not None and math.isfinite(r[c])
    assert all(r["errors"] == [c for c in RAW_COLUMNS if not usable(r, c)] != [] for r in held)


def test_reject_reasons_count_each_failed_field(spark, tmp_path):
    good = {c: 0.5 for c in FEATURES} | {"transaction_id": "txn_1"}
    bodies = [good, good, good | {"V1": None, "V2": "x"}, good | {"V1": "x"}, good | {"transaction_id": 1}, None]
    rows = [(b"k", b and json.dumps(b).encode(), "t", 0, k, None, 0) for k, b in enumerate(bodies)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "txn_messages.parquet"))
    got = {tuple(r) for r in messages.message_reject_reasons(spark, str(tmp_path)).collect()}
    assert got == {("accepted", 2), ("V1", 2), ("V2", 1), ("transaction_id", 1), ("value", 1)}


def test_a_training_run_is_recorded_with_its_outputs(spark, tmp_path):
    rows = [(i, float(i), *[float((i * 7 + k) % 11) + 9 * (i % 5 == 0) for k in range(28)], 1.0 * i, int(i % 5 == 0)) for i in range(200)]
    spark.createDataFrame([*rows, (999, None, *rows[0][2:])], CARD_TXN_SCHEMA).write.parquet(str(tmp_path / "card_txns.parquet"))
    params = {**TRAINING_PARAMS, "n_estimators": 3, "max_depth": 2}
    run = training.train(spark, str(tmp_path), params)
    summary = run.summary
    # 40 frauds and 160 others: a fifth of each is tested, and the rest grows to two equal classes.
    assert (summary["test_rows"], summary["test_frauds"], summary["train_rows"]) == (40, 8, 256)
    assert [r["errors"] for r in spark.read.parquet(run.table("quarantine")).collect()] == [["Time"]]
    record = spark.read.parquet(training.store_path(spark, "model_runs")).where(F.col("run_id") == run.run_id).collect()
    assert len(record) == 1 and record[0]["status"] == "FINISHED" and record[0]["model_path"] == run.model_path
    assert record[0]["params"]["n_estimators"] == 3 and record[0]["metrics"]["recall"] == summary["recall"]
    cells = {(r["actual"], r["predicted"]): r["rows"] for r in spark.read.parquet(run.table("confusion_matrix")).collect()}
    assert sum(cells.values()) == 40 and cells[1, 0] + cells[1, 1] == 8
    # After the last round the log-loss is that of the model's own probabilities.
    losses = {r["round"]: r["log_loss"] for r in spark.read.parquet(run.table("logloss_by_round")).collect()}
    tested = spark.read.parquet(run.table("test_scores")).collect()
    mean = sum(-math.log(r[M.PROB] if r[LABEL] else 1 - r[M.PROB]) for r in tested) / len(tested)
    assert sorted(losses) == [1, 2, 3] and math.isclose(losses[3], mean, rel_tol=1e-9)
