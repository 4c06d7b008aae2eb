"""Vector codes compared with full searches in whole numbers; the vectors are made up."""

from __future__ import annotations

import numpy as np
import plain
import pytest
from samples import by_id

from cardwatch.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, near string, error int, `odd name` int"


def _rows(n: int, dims: int = 16) -> list[tuple]:
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(40, dims))
    data = centres[rng.integers(0, 40, n)] + 0.3 * rng.normal(size=(n, dims))
    rows = [(int(k), [float(np.float32(x)) for x in v]) for k, v in zip(rng.permutation(3 * n)[:n], data)]
    rows += [(5000 + k, rows[3][1]) for k in range(n // 3)]
    odd = rows[0][1]
    return rows + [(9000, None), (9001, [None, *odd[1:]]), (9002, [float("nan"), *odd[1:]]), (9003, [float("-inf"), *odd[1:]]), (9004, [0.0] * dims)]


def _table(spark, rows):
    return spark.createDataFrame([(k, v, None if k % 5 else k % 3, "n", 1, 2) for k, v in rows], SCHEMA).repartition(5)


@pytest.mark.parametrize(("n", "parts", "size", "rounds"), [(600, 4, 16, 6), (9, 8, 16, 2), (400, 2, 40, 4)])
def test_codes_equal_full_searches(spark, n, parts, size, rounds):
    rows = _rows(n)
    found, books = vector_codes.fit_codes(_table(spark, rows), parts=parts, size=size, rounds=rounds)
    codes, want = plain.vector_codes(rows, parts, size, rounds)
    assert books.tolist() == want
    assert {k: (bytes(c), e) for k, (c, e) in by_id(found, "vec_id", "code", "error").items()} == codes
    assert found.columns == ["vec_id", "label", "near", "odd name", "code", "error"]


def test_few_entries_are_compared_again():
    # Entries that moved a little leave most parts certain.
    rng = np.random.default_rng(1)
    entries = rng.integers(-4000, 4000, (1, 16, 4))
    x = entries[0, rng.integers(0, 16, 2000)] + rng.integers(-100, 100, (2000, 4))
    of = np.zeros(len(x), int)
    books = vector_codes.Codebooks(entries, np.zeros((1, 16)), 4)
    near, low, outer, _, _ = vector_codes._assign(x, of, books, np.zeros((2000, 4), np.uint8), np.zeros((2000, 4)), np.zeros(2000))
    moved = vector_codes.Codebooks(entries + 2, np.full((1, 16), 4.01), 4, first=False)
    near, _, _, error, reach = vector_codes._assign(x, of, moved, near, low, outer)
    every = ((x[:, None] - moved.entries[0]) ** 2).sum(axis=2)
    assert (near[:, 0] == every.argmin(axis=1)).all() and (error == every.min(axis=1)).all()
    assert (reach == 1).mean() > 0.9


def test_short_vectors_and_empty_tables(spark):
    rows = [(1, [0.5, 0.25, 1.0]), (2, []), (3, [0.5])]
    found, books = vector_codes.fit_codes(_table(spark, rows), parts=2, size=2, rounds=1)
    filled = [(k, v + [0.0] * (4 - len(v))) for k, v in rows]
    codes, want = plain.vector_codes(filled, 2, 2, 1)
    assert books.tolist() == want
    assert {k: (bytes(c), e) for k, (c, e) in by_id(found, "vec_id", "code", "error").items()} == codes
    found, books = vector_codes.fit_codes(_table(spark, [(1, None)]))
    assert found.count() == 0 and books.size == 0
