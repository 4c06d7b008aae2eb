"""Targets, amounts and order of the source mix, and the whole corpus pipeline."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from samples import SCHEMA, documents, texts, words

from cardwatch.llm import mixing


def _targets(sizes: dict) -> dict:
    """Fill the sources in rounds: those above their limit stop there and the others share what is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not over:
            return out | share
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_targets_follow_weights_up_to_twice_the_size(spark):
    rng = random.Random(3)
    for n in (1, 2, 4, 7, 9):
        sizes = {name: rng.choice([0, 1, 10, 500, 9000]) for name in [None, "", "b", "\u00e9", "Z", "a", "c", "\U0001f600", "\uffee"][:n]}
        rows = spark.createDataFrame([(s, v) for s, v in sizes.items()], "source string, size long")
        got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
        assert got == pytest.approx(_targets(sizes))


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    rng = random.Random(11)
    docs = documents(spark, {k: " ".join(words(rng, rng.randint(5, 60))) for k in range(1200)} | {2000: None, 2001: ""})
    plan = mixing.plan_mix(docs)
    rows = plan.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.plan_mix(docs.repartition(3)).collect()))
    assert all(len(r["times"]) <= 2 and all(0 <= t <= 1 for t in r["times"]) for r in rows)
    for source in {r["source"] for r in rows}:
        part = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * len(r["times"]) for r in part) - part[0]["target"]) <= 60


def test_a_rising_weight_is_due_late(spark):
    share = spark.range(11).select((F.col("id") / 10).alias("s"))
    rising, flat = (share.select(mixing.due_time(F.col("s"), F.lit(k))).toPandas().iloc[:, 0] for k in (0.5, 0.0))
    assert flat.tolist() == pytest.approx([k / 10 for k in range(11)])
    assert (rising[1:-1] > flat[1:-1]).all() and rising.iloc[-1] == pytest.approx(1.0)


def test_empty_table(spark):
    assert mixing.plan_mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pipeline_keeps_one_of_each_group_and_the_clean_rest(spark, tmp_path):
    documents(spark, texts()).write.parquet(os.path.join(tmp_path, "documents.parquet"))
    docs = spark.read.parquet(os.path.join(tmp_path, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r[0] for r in kept.select("doc_id").collect()}
    assert len(ids & {0, *range(30, 42)}) == 1 and len(ids & {1, *range(50, 62)}) == 1
    assert not ids & set(range(100, 109)) and set(range(2, 30)) <= ids
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert final.columns == ["doc_id", "source", "n_tokens", "ids"]
    assert {r[0] for r in final.select("doc_id").collect()} <= ids
