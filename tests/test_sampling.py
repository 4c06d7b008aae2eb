"""Properties of the stratified split, the neighbour search and SMOTE.

The rows are made up for the test: a few hundred points with a small
fraud class, some exact duplicates and ties in distance.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.operators.features import feature_array
from cardwatch.operators import sampling
from cardwatch.operators.neighbours import nearest_neighbours
from cardwatch.operators.sampling import lowest_by_hash, seeded_hash, stratified_split
from cardwatch.schema import FEATURES, LABEL


def _rows(n=400, frauds=37, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cls = 1 if i < frauds else 0
        centre = 2.0 if cls else 0.0
        rows.append((i * 3 + 1, *[rng.gauss(centre, 1.0) for _ in FEATURES], cls))
    # Exact copies under new ids, in both classes.
    rows.append((5000, *rows[0][1:-1], 1))
    rows.append((5001, *rows[50][1:-1], 0))
    return rows


@pytest.fixture(scope="module")
def table(spark):
    schema = "row_id long, " + ", ".join(f"{c} double" for c in FEATURES) + f", {LABEL} int"
    return spark.createDataFrame(_rows(), schema)


def test_split_is_exact_disjoint_and_stable(table):
    split = stratified_split(table)
    got = {(r["split"], r[LABEL]): r["n"] for r in split.groupBy("split", LABEL).agg(F.count("*").alias("n")).collect()}
    for cls, n in ((1, 38), (0, 364)):
        test = math.floor(0.2 * n + 0.5)
        assert got[("test", cls)] == test
        assert got[("train", cls)] == n - test
    assert split.count() == table.count()
    assert split.select("row_id").distinct().count() == table.count()
    again = stratified_split(table.repartition(7))
    a = {r["row_id"]: r["split"] for r in split.collect()}
    b = {r["row_id"]: r["split"] for r in again.collect()}
    assert a == b


def test_neighbours_match_brute_force(table):
    pts = table.filter(F.col(LABEL) == 1).select("row_id", feature_array().alias("f"))
    got = nearest_neighbours(pts, k=5, cell=8).collect()
    data = {r["row_id"]: np.array(r["f"]) for r in pts.collect()}
    ids = sorted(data)
    for r in got:
        x = data[r["row_id"]]
        order = sorted((float(((data[j] - x) ** 2).sum()), j) for j in ids if j != r["row_id"])
        assert math.isclose(r["distance"], math.sqrt(order[r["rank"] - 1][0]), rel_tol=1e-9, abs_tol=1e-12)
    assert len(got) == 5 * len(ids)


def _neighbours(data: np.ndarray) -> dict:
    """Per row: the other rows by (distance, id), five of them."""
    found = {}
    for i, x in enumerate(data):
        d2 = ((data - x) ** 2).sum(axis=1)
        d2[i] = np.inf
        found[i] = [(int(j), math.sqrt(d2[j])) for j in np.lexsort((np.arange(len(data)), d2))[:5]]
    return found


def _points(spark, data: np.ndarray):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "row_id long, f array<double>").repartition(7)


@pytest.mark.parametrize("cell", [512, 8192])
def test_exact_neighbours_of_3000_vectors(spark, cell):
    rng = np.random.default_rng(11)
    data = rng.normal(size=(3000, 30)) + 4 * rng.integers(0, 3, (3000, 1))
    data[1500:1600] = data[:100]  # copies
    data[2000:2400] = data[7]  # one vector repeated very often
    want = _neighbours(data)
    got = nearest_neighbours(_points(spark, data), cell=cell).collect()
    assert len(got) == 5 * len(data)
    for r in got:
        neighbour, distance = want[r["row_id"]][r["rank"] - 1]
        assert r["neighbour_id"] == neighbour
        assert math.isclose(r["distance"], distance, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("rows", [40, 3000, 20000])
def test_approximate_neighbours_find_nine_in_ten(spark, rows):
    data = np.random.default_rng(12).normal(size=(rows, 30))
    some = range(0, rows, max(1, rows // 500))
    got = nearest_neighbours(_points(spark, data), exact=False).where(F.col("row_id").isin(list(some))).collect()
    hits = 0
    for i in some:
        d2 = ((data - data[i]) ** 2).sum(axis=1)
        d2[i] = np.inf
        mine = {r["neighbour_id"]: r["distance"] for r in got if r["row_id"] == i}
        assert len(mine) == 5 and i not in mine
        assert all(math.isclose(d, math.sqrt(d2[j]), rel_tol=1e-9) for j, d in mine.items())
        hits += len(set(np.argsort(d2)[:5].tolist()) & set(mine))
    assert hits >= 0.9 * 5 * len(some)


def test_few_rows_have_few_neighbours(spark):
    one = _points(spark, np.zeros((1, 3)))
    assert nearest_neighbours(one).count() == nearest_neighbours(one, exact=False).count() == 0
    assert nearest_neighbours(one.limit(0)).count() == nearest_neighbours(one.limit(0), exact=False).count() == 0
    three = _points(spark, np.arange(9.0).reshape(3, 3))
    assert nearest_neighbours(three).count() == nearest_neighbours(three, exact=False).count() == 6


@pytest.mark.parametrize("fetched", [1, 4096])
def test_quotas_take_the_lowest_hashes(spark, monkeypatch, fetched):
    monkeypatch.setattr(sampling, "FETCHED", fetched)
    rows = spark.range(5000).select(F.col("id").alias("row_id"), F.when(F.col("id") % 7 != 0, F.col("id") % 3).alias("g"))
    quotas = {0: 0, 1: 123, 2: 10**9}
    chosen = lowest_by_hash(rows, F.col("g"), lambda g, n: quotas[g], seed=5)
    got = rows.select("row_id", "g", seeded_hash(5, "row_id").alias("h"), chosen.alias("in")).collect()
    for g, quota in quotas.items():
        lowest = sorted((r["h"], r["row_id"]) for r in got if r["g"] == g)[:quota]
        assert sorted((r["h"], r["row_id"]) for r in got if r["g"] == g and r["in"]) == lowest
    assert not any(r["in"] for r in got if r["g"] is None)


def test_the_split_is_one_projection(table):
    plan = stratified_split(table)._jdf.queryExecution().optimizedPlan().toString()
    assert not any(word in plan for word in ("Join", "Union", "Window", "Sort"))
