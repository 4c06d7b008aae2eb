"""Replay, backfill and retraining with a small model; transactions and messages are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardwatch.operators import model as M
from cardwatch.operators.messages import latest_per_transaction
from cardwatch.operators.scaling import fit_scaler, standardize
from cardwatch.plans import feed, retraining, training
from cardwatch.schema import CARD_TXN_SCHEMA, COMPONENTS, FEATURES, LABEL, MESSAGE_SCHEMA, PREDICTION_SCHEMA, TRAINING_PARAMS
from cardwatch.streaming import hourly

SMALL = {**TRAINING_PARAMS, "n_estimators": 3, "max_depth": 3}


def _rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        fraud = int(i % 9 == 0)
        v = [rng.gauss(1.5 * fraud, 1.0) for _ in COMPONENTS]
        rows.append((i, float(rng.randrange(172800)), *v, round(rng.expovariate(0.02), 2), fraud))
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(_rows(300, 5), CARD_TXN_SCHEMA).write.parquet(str(folder / "card_txns.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def history(spark, tables):
    return spark.read.parquet(f"{tables}/card_txns.parquet")


@pytest.fixture(scope="module")
def pipeline(history) -> PipelineModel:
    stats = fit_scaler(history)
    return M.scoring_pipeline(stats, M.fit_classifier(standardize(history, stats), SMALL))


def _sent(spark, rows: list[tuple]):
    """Messages as (transaction id, second, partition, offset, label), with features from the label."""
    data = [(t, *[float(label or 0)] * len(FEATURES), label, dt.datetime(2026, 3, 1, 0, 0, s), p, o) for t, s, p, o, label in rows]
    names = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(data, f"transaction_id string, {names}, Class double, timestamp timestamp, partition int, offset long")


def test_replayed_scores_equal_batch_scores(history, pipeline, tmp_path):
    for _ in range(2):  # the second run finds everything done
        rows = feed.replay(history, pipeline, str(tmp_path), {"max_files": 1}).collect()
        assert sorted(r["row_id"] for r in rows) == list(range(300))
        assert all(r["stream_probability"] == r["batch_probability"] and r["transaction_id"] == f"txn_{r['row_id']}" for r in rows)
        assert {r["row_id"]: r[LABEL] for r in rows} == {r["row_id"]: float(r[LABEL]) for r in history.collect()}


def test_the_latest_message_counts(spark):
    sent = _sent(spark, [("a", 5, 0, 1, 0.0), ("a", 5, 1, 0, 1.0), ("a", 4, 2, 9, None), ("b", 1, 0, 2, 0.0), ("b", 1, 0, 3, 1.0)])
    found = {r["transaction_id"]: (r["partition"], r["offset"]) for r in latest_per_transaction(sent).collect()}
    assert found == {"a": (1, 0), "b": (0, 3)}


def test_backfill_adds_missing_predictions_once(spark, pipeline, tmp_path):
    stored = spark.createDataFrame([("a", None, 0, "LEGIT", None, None), ("a", 0.1, 0, "LEGIT", None, None)], PREDICTION_SCHEMA)
    sent = _sent(spark, [("a", 1, 0, 1, 0.0), ("b", 1, 0, 2, 0.0), ("b", 2, 0, 3, 1.0), ("c", 1, 1, 1, None)])
    for _ in range(2):
        rows = feed.backfill(sent, stored, M.scaled_input_scorer(pipeline), str(tmp_path / "added")).collect()
        assert {r["transaction_id"]: r[LABEL] for r in rows} == {"b": 1.0, "c": None} and len(rows) == 2
        assert len({r["processed_at"] for r in rows}) == 1


def test_hours_are_exact_after_late_messages_and_a_restart(spark, pipeline, tmp_path):
    start = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    source, output = tmp_path / "log", str(tmp_path / "output")

    def send(messages: list[tuple]) -> dict:
        """Append made-up messages (id, hour or other send time, feature value, label), received at 10:30, and read the hours."""
        rows = []
        for k, (name, sent, value, label) in enumerate(messages):
            sent = start.timestamp() + 3600 * sent + 5 if isinstance(sent, int) else sent
            body = {**dict.fromkeys(FEATURES, value), LABEL: label, "transaction_id": name, "timestamp": sent}
            rows.append({"value": json.dumps(body).encode(), "timestamp": start + dt.timedelta(minutes=30), "partition": 0, "offset": k})
        spark.createDataFrame([tuple(r.get(f.name) for f in MESSAGE_SCHEMA) for r in rows], MESSAGE_SCHEMA).write.mode("append").parquet(str(source))
        for _ in range(2):  # the second run finds nothing new
            hourly.start_hourly_monitor(
                spark, {"path": str(source), "max_files": 1}, pipeline, output, str(tmp_path / "checkpoint"), {"availableNow": True}
            ).awaitTermination()
        found = hourly.read_hours(spark, output).withColumn("hour", F.unix_seconds("hour")).collect()
        return {(r["hour"] - int(start.timestamp())) // 3600: tuple(r[1:]) for r in found}

    # Features of 3 look like fraud to the model, those of -1 do not.
    first = send([("a", 0, -1.0, 0), ("a", 0, -1.0, 0), ("b", 0, 3.0, 1), ("c", 2, -1.0, 1), ("d", None, -1.0, None), ("e", 1e300, 3.0, 0)])
    assert first == {0: (5, 4, 2, 1, 0), 2: (1, 1, 0, 1, 1)}
    later = send([("a", 0, -1.0, 1), ("f", 0, 3.0, 1), ("bad", 0, "text", 1), (None, 1, 3.0, 1), ("c", -1, -1.0, 0)])
    assert later == {-1: (1, 1, 0, 0, 0), 0: (7, 5, 3, 3, 1), 2: (1, 1, 0, 1, 1)}


def test_models_follow_the_tables_contents(spark, tables, history, tmp_path):
    run = training.trained_run(spark, tables, SMALL)
    copy = str(tmp_path / "copy")
    history.repartition(3).write.parquet(f"{copy}/card_txns.parquet")
    assert training.trained_run(spark, copy, SMALL).run_id == run.run_id
    training._FITTED.clear()
    loaded = training.trained_run(spark, copy, SMALL)
    assert (loaded.run_id, loaded.summary) == (run.run_id, run.summary)
    changed = str(tmp_path / "changed")
    history.withColumn("V1", F.when(F.col("row_id") == 7, 0.0).otherwise(F.col("V1"))).write.parquet(f"{changed}/card_txns.parquet")
    assert training.trained_run(spark, changed, SMALL).run_id != run.run_id
    assert training.trained_run(spark, copy, SMALL, fitted_here=True).run_id != run.run_id


def test_retraining_compares_on_unseen_messages_and_promotes(spark, tables):
    rng = random.Random(9)
    # Live frauds look like legit history, so only a model that has seen them finds them.
    rows = []
    for i in range(400):
        fraud = i % 4 == 0
        rows.append((f"txn_{i % 390}", *[rng.gauss(-3.0 * fraud, 0.5) for _ in FEATURES], [0.0, 1.0][fraud], dt.datetime(2026, 3, 1), i % 3, i))
    names = ", ".join(f"{c} double" for c in FEATURES)
    sent = spark.createDataFrame(rows, f"transaction_id string, {names}, Class double, timestamp timestamp, partition int, offset long")
    labels = [r[LABEL] for r in latest_per_transaction(sent).collect()]
    wanted = [(2 * labels.count(c) + 5) // 10 for c in (0.0, 1.0)]
    found = {r["model"]: r for r in retraining.retrain(spark, tables, sent, SMALL).collect()}
    assert set(found) == {"current", "retrained"}
    for r in found.values():
        assert (r["test_rows"], r["test_frauds"]) == (sum(wanted), wanted[1])
        assert r["tp"] + r["fn"] == r["test_frauds"] and r["tp"] + r["fp"] + r["fn"] + r["tn"] == r["test_rows"]
    assert found["retrained"]["recall"] > 0.9 > found["current"]["recall"]
    assert found["retrained"]["promoted"] and not found["current"]["promoted"]
    assert PipelineModel.load(retraining.promoted_model(spark)).stages


def test_retraining_reads_each_message_once(spark, tables):
    rows = [(f"txn_{i}", i % 60, i % 3, i, float(i % 4 == 0)) for i in range(200)]
    sent, read = _sent(spark, rows), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    retraining.retrain(spark, tables, sent.mapInArrow(count, sent.schema), SMALL)
    assert read.value == len(rows)
