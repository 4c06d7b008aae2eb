"""The scoring pipeline: save and reload, raw versus scaled input, the
plain-Python copy of the trees, and stream versus batch scoring.

The transactions are made up for the test; a small model (a few shallow
trees) keeps it quick.
"""

from __future__ import annotations

import json
import os
import random
import re
import tempfile
from types import SimpleNamespace

import numpy as np
import pytest
import trees
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from cardwatch.operators import external
from cardwatch.operators import model as M
from cardwatch.operators.scaling import fit_scaler, standardize
from cardwatch.plans.scoring import score_requests
from cardwatch.schema import COMPONENTS, FEATURES, LABEL, MESSAGE_SCHEMA, RAW_INPUTS, TRAINING_PARAMS
from cardwatch.streaming.monitor import recording_monitor
from cardwatch.streaming.totals import start_totals_stream

SMALL = {**TRAINING_PARAMS, "n_estimators": 4, "max_depth": 3}


@pytest.fixture(scope="module")
def raw(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        cls = int(i % 9 == 0)
        v = [rng.gauss(1.5 * cls, 1.0) for _ in COMPONENTS]
        rows.append((i, float(rng.randrange(0, 172800)), *v, round(rng.expovariate(0.02), 2), cls))
    schema = "row_id long, Time double, " + ", ".join(f"{c} double" for c in COMPONENTS)
    return spark.createDataFrame(rows, schema + ", Amount double, Class int")


@pytest.fixture(scope="module")
def fitted(spark, raw):
    stats = fit_scaler(raw)
    gbt = M.fit_classifier(standardize(raw, stats), SMALL)
    pipeline = M.scoring_pipeline(stats, gbt)
    folder = tempfile.mkdtemp(prefix="cardwatch-model-")
    path = os.path.join(folder, "model")
    pipeline.write().overwrite().save(path)
    return stats, pipeline, path, folder


def _probs(df, key="row_id"):
    return {r[key]: r[M.PROB] for r in df.collect()}


def test_trees_are_fitted_on_evenly_dealt_rows(spark, monkeypatch):
    given = []
    monkeypatch.setattr(M, "classifier", lambda *_, **__: SimpleNamespace(fit=given.append))
    many, few = spark.range(0, 90000, 1, 1), spark.range(90000, 100000, 1, 5)
    M.fit_classifier(many.unionByName(few).select(*[F.col("id").cast("double").alias(c) for c in FEATURES], (F.col("id") % 2).alias(LABEL)))
    parts = [r["count"] for r in given[0].groupBy(F.spark_partition_id()).count().collect()]
    assert sum(parts) == 100000
    assert len(parts) == spark.sparkContext.defaultParallelism
    assert max(parts) < 1.01 * min(parts)


def test_reloaded_pipeline_scores_the_same(raw, fitted):
    _, pipeline, path, _ = fitted
    before = _probs(M.score(pipeline, raw, ["row_id"]))
    after = _probs(M.score(PipelineModel.load(path), raw, ["row_id"]))
    assert before == after
    assert all(0.0 <= p <= 1.0 for p in before.values())


def test_plain_python_trees_match_spark(spark, raw, fitted):
    _, pipeline, path, _ = fitted
    want = _probs(M.score(pipeline, raw, ["row_id"]))
    stored = os.path.join(tempfile.mkdtemp(prefix="cardwatch-outside-"), "trees")
    cloudpickle.register_pickle_by_value(trees)
    external.save_model(spark, trees.TreeEnsemble.from_saved_gbt(spark, path), FEATURES, stored)
    features, probability = external.load_scorer(spark, stored, batch_size=64)
    scaled = standardize(raw, fitted[0])
    p = probability(F.array(*features))
    got = _probs(scaled.select("row_id", p.alias(M.PROB)))
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12


def test_raw_requests_score_like_scaled_messages(spark, raw, fitted):
    stats, pipeline, _, _ = fitted
    bodies = []
    for r in raw.collect():
        body = {c: r[c] for c in RAW_INPUTS}
        bodies.append((r["row_id"], None, json.dumps(body)))
    requests = spark.createDataFrame(bodies, "request_id long, received_at timestamp, body string")
    got = {r["request_id"]: r for r in score_requests(requests, pipeline).collect()}
    scaled = standardize(raw, stats)
    direct = _probs(M.score(M.scaled_input_scorer(pipeline), scaled, ["row_id"]))
    assert len(got) == raw.count()
    for k, p in direct.items():
        assert got[k]["fraud_probability"] == round(p, 4)
        assert got[k]["prediction"] == int(p >= 0.5)


def test_the_monitor_keeps_the_rows_it_shows(spark, tmp_path, capsys):
    scored = spark.range(100).select(F.concat(F.lit("txn_"), "id").alias("transaction_id")).repartition(7)
    recording_monitor(str(tmp_path), rows=5)(scored, 3)
    kept = [r["transaction_id"] for r in spark.read.parquet(str(tmp_path)).collect()]
    printed = capsys.readouterr().out
    assert len(kept) == 5 and "Batch: 3" in printed
    assert sorted(kept) == sorted(re.findall(r"txn_[0-9]+", printed))


def test_stream_totals_count_every_record(spark, fitted):
    folder = fitted[3]
    source = os.path.join(folder, "totals-topic")
    values = [b'{"Class": 1}', b'{"Class": 0.0}', None, b"", b'{"Class": "1"}', b'{"Class": 2.5}', b"{broken"]
    rows = [(b"k", v, "transactions", 0, i, None, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(os.path.join(source, "a"))
    out, ck = os.path.join(folder, "totals"), os.path.join(folder, "totals-ck")
    src = {"path": source + "/*"}
    start_totals_stream(spark, src, out, ck, trigger={"availableNow": True}).awaitTermination()
    spark.createDataFrame(rows[:2], MESSAGE_SCHEMA).write.parquet(os.path.join(source, "b"))
    start_totals_stream(spark, src, out, ck, trigger={"availableNow": True}).awaitTermination()
    r = spark.read.parquet(out).first()
    assert (r["total"], r["frauds"]) == (9, 3)
