"""Exact seeded quotas, and the stratified split.

Each row has a 64-bit hash of ``(seed, row_id)``, and a group's quota is
filled with its lowest rows by ``(hash, row_id)``.  The last of them, the
group's cut, is found without sorting: rows are counted by the top bits of
their hash, then only those of the interval that holds the cut by further
bits, until few enough rows are left to fetch.  With the cuts known, every
row is labelled by comparing two numbers, in one projection.

The choice depends only on the seed and the row ids: the same input gives
the same rows however it is partitioned or ordered, and repeated records
under different ids are chosen independently.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import LABEL, SEED

# Hash bits that one count resolves, and rows of an interval that are fetched.
BITS = 12
FETCHED = 4096


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """64-bit hash of the seed and the given columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def uniform01(seed: int, *cols: Column | str) -> Column:
    """A pseudo-random double in [0, 1) fixed by the seed and the columns."""
    h = seeded_hash(seed, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def lowest_by_hash(
    df: DataFrame, group: Column, quota: Callable[[int, int], int], seed: int = SEED, id_col: str = "row_id"
) -> Column:
    """A condition that holds for each group's ``quota(group, rows)`` lowest rows by (hash, id).

    ``group`` is a small whole number, such as a label; a null group selects
    nothing.  Each round of counting returns at most ``2**BITS`` rows per
    group, and the last at most ``FETCHED``.
    """
    h = seeded_hash(seed, id_col)
    keyed = df.select(group.alias("g"), h.alias("h"), F.col(id_col).alias("id")).where("g IS NOT NULL")
    cuts: dict[int, tuple[int, int]] = {}
    needed: dict[int, int] = {}
    within: dict[int, int] = {}  # the interval that holds each open group's cut
    found: dict[int, list[tuple[int, int]]] = {}
    bits = BITS
    counted = keyed
    while True:
        counts = counted.groupBy("g", F.shiftright("h", 64 - bits).alias("b")).count().collect()
        intervals: dict[int, list[tuple[int, int]]] = {}
        for r in counts:
            intervals.setdefault(r["g"], []).append((r["b"], r["count"]))
        if bits == BITS:
            needed = {g: quota(g, sum(n for _, n in held)) for g, held in intervals.items()}
            intervals = {g: held for g, held in intervals.items() if needed[g] > 0}
        crowded = False
        for g, held in intervals.items():
            for b, n in sorted(held):
                if needed[g] <= n:
                    break
                needed[g] -= n
            else:  # the quota takes the whole group
                needed[g], within[g] = 0, b
                cuts[g] = (1 << 63) - 1, (1 << 63) - 1
                continue
            within[g] = b
            crowded |= n > FETCHED
        open_groups = [g for g in intervals if g not in cuts]
        if not open_groups:
            break
        inside = reduce(Column.__or__, [(F.col("g") == g) & (F.shiftright("h", 64 - bits) == within[g]) for g in open_groups])
        counted = keyed.where(inside)
        if not crowded or bits + BITS > 64:
            for r in counted.collect():
                found.setdefault(r["g"], []).append((r["h"], r["id"]))
            cuts |= {g: sorted(found[g])[needed[g] - 1] for g in open_groups}
            break
        bits += BITS
    chosen = [
        (group == g) & ((h < F.lit(cut)) | ((h == F.lit(cut)) & (F.col(id_col) <= F.lit(last))))
        for g, (cut, last) in sorted(cuts.items())
    ]
    return F.coalesce(reduce(Column.__or__, chosen, F.lit(False)), F.lit(False))


def test_quota(n: int) -> int:
    """Rows of a class that go to test: a fifth, halves rounded up."""
    return (2 * n + 5) // 10


def stratified_split(valid: DataFrame, seed: int = SEED, label: str = LABEL) -> DataFrame:
    """Add ``split`` ('train' or 'test') with an exact per-class test quota."""
    chosen = lowest_by_hash(valid, F.col(label), lambda _, n: test_quota(n), seed)
    return valid.withColumn("split", F.when(chosen, F.lit("test")).otherwise(F.lit("train")))


def split_class_counts(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per split and class; all four (split, class) pairs are present."""
    pairs = [(s, c) for s in ("train", "test") for c in (0, 1)]
    counts = split.agg(*[F.count_if((F.col("split") == s) & (F.col(label) == c)).alias(f"{s}{c}") for s, c in pairs])
    rows = [F.struct(F.lit(s).alias("split"), F.lit(c).alias(label), F.col(f"{s}{c}").alias("rows")) for s, c in pairs]
    return counts.select(F.inline(F.array(*rows)))
