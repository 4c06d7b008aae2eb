"""Product quantization: code each part of a vector by its nearest codebook entry.

Codebooks are fitted in rounds of assigning all parts and averaging.  Between
rounds each part keeps its ``b`` closest entries with ordered lower bounds on
their distances, and one outer bound for all others.  When entries move, the
bounds shrink by as much; only parts whose nearest entry is then in doubt are
compared again, in whole numbers, so the result equals a full search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.sources.store import new_folder, remove_folder

#: Whole numbers below this size have exact 64-bit squared distances.
LARGEST = 1 << 24
#: Share of parts that may need a full search because fewer entries are kept.
SPARED = 0.01
#: Relative and absolute room for rounding of bounds.
ROOM, LEAST_ROOM = 1e-6, 1e-3


@dataclass
class Codebooks:
    """``entries[part, entry, place]`` as whole numbers, and how far each entry moved last."""

    entries: np.ndarray
    moved: np.ndarray
    kept: int
    first: bool = True

    def replaced(self, sums: dict[tuple[int, int, int], tuple[int, int]], kept: int) -> Codebooks:
        """The entries' rounded-down means by (sum, count) per part, entry and place; unused entries stay."""
        entries = self.entries.copy()
        for place, (total, count) in sums.items():
            entries[place] = total // count
        moved = np.sqrt(((entries - self.entries) ** 2).sum(axis=2)) * (1 + ROOM)
        return Codebooks(entries, moved, kept, first=False)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of rows of parts to rows of entries."""
    return ((parts - entries) ** 2).sum(axis=-1)


def _assign(x: np.ndarray, of: np.ndarray, books: Codebooks, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
    """Closest entries, bounds, squared error and entries in reach, for parts ``x`` at positions ``of``.

    ``near`` and ``low`` hold the kept entries and their bounds, nearest first.
    Entries in reach are those that had to be compared; all, if the outer
    bound was in doubt.
    """
    size, kept = books.entries.shape[1], books.kept
    error = np.zeros(len(x), np.int64)
    reach = np.full(len(x), size, np.uint8)
    if books.first:
        search = np.ones(len(x), bool)
    else:
        low = low - books.moved[of[:, None], near]
        outer = outer - books.moved.max(axis=1)[of]
        # Bounds of farther entries hold for nearer ones of the list too, in order.
        low = np.minimum.accumulate(np.concatenate([low, outer[:, None]], axis=1)[:, ::-1], axis=1)[:, ::-1][:, :-1]
        error = _distances(x, books.entries[of, near[:, 0]])
        limit = np.sqrt(error) * (1 + ROOM) + LEAST_ROOM
        low[:, 0] = np.sqrt(error)
        search = outer <= limit
        reach[~search] = 1 + (low[~search, 1:] <= limit[~search, None]).sum(axis=1)
        again = np.flatnonzero(~search & (reach > 1))
        if len(again):
            exact = np.stack([_distances(x[again], books.entries[of[again], near[again, k]]) for k in range(near.shape[1])], axis=1)
            order = np.lexsort((near[again], exact), axis=1)
            exact = np.take_along_axis(exact, order, axis=1)
            near[again] = np.take_along_axis(near[again], order, axis=1)
            low[again], error[again] = np.sqrt(exact), exact[:, 0]
        if kept < near.shape[1]:
            outer = np.minimum(outer, low[:, kept:].min(axis=1))
            near, low = near[:, :kept], low[:, :kept]
    where = np.flatnonzero(search)
    if len(where):
        exact = np.stack([_distances(x[where], books.entries[of[where], k]) for k in range(size)], axis=1)
        order = np.argsort(exact, axis=1, kind="stable")
        exact = np.take_along_axis(exact, order, axis=1)
        near[where], low[where], error[where] = order[:, :kept], np.sqrt(exact[:, :kept]), exact[:, 0]
        outer[where] = np.sqrt(exact[:, kept]) if kept < size else np.inf
    return near, low, outer, error, reach


def _assigner(books: Codebooks, held: int):
    """A function that assigns the parts of each vector; ``held`` is how many entries its rows keep so far."""
    n_parts = len(books.entries)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = len(batch)
            if not rows:
                continue
            column = dict(zip(batch.schema.names, batch.columns))
            x = column["vector"].flatten().to_numpy(zero_copy_only=False).reshape(rows * n_parts, -1).astype(np.int64)
            if x.size and np.abs(x).max() >= LARGEST:
                raise ValueError(f"scaled components must lie within {LARGEST}")
            of = np.tile(np.arange(n_parts), rows)
            if books.first:
                near = np.zeros((len(of), books.kept), np.uint8)
                low, outer = np.zeros(near.shape), np.zeros(len(of))
            else:
                near, low, outer = (
                    np.frombuffer(b"".join(column[name].to_pylist()), kind).reshape(shape)
                    for name, kind, shape in (("near", "u1", (-1, held)), ("low", "<f4", (-1, held)), ("outer", "<f4", -1))
                )
                near, low, outer = near.copy(), low.astype(float), outer.astype(float)
            near, low, outer, error, reach = _assign(x, of, books, near, low, outer)
            packed = {
                "near": near, "reach": reach,
                "low": np.nextafter(low.astype("<f4"), np.float32(-np.inf)),
                "outer": np.nextafter(outer.astype("<f4"), np.float32(-np.inf)),
            }
            column |= {k: pa.array([r.tobytes() for r in v.reshape(rows, -1)], pa.binary()) for k, v in packed.items()}
            column["error"] = pa.array(error.reshape(rows, n_parts).sum(axis=1))
            names = [*(f for f in batch.schema.names if f not in STATE), *STATE]
            yield pa.RecordBatch.from_arrays([column[k] for k in names], names=names)

    return assign


#: What each vector keeps between rounds, and its squared error.
STATE = {"near": "binary", "low": "binary", "outer": "binary", "reach": "binary", "error": "long"}


def _sums(n_parts: int):
    """A function that adds up a task's parts by entry and place, and counts parts by entries in reach as part -1."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple[int, int], list] = {}
        for batch in batches:
            rows = len(batch)
            if not rows:
                continue
            x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows, n_parts, -1).astype(np.int64)
            near = np.frombuffer(b"".join(batch.column("near").to_pylist()), "u1").reshape(rows, n_parts, -1)[:, :, 0]
            for part in range(n_parts):
                for entry in np.unique(near[:, part]):
                    mine = x[near[:, part] == entry, part]
                    held = total.setdefault((part, int(entry)), [0, 0])
                    held[0], held[1] = held[0] + mine.sum(axis=0), held[1] + len(mine)
            reach, count = np.unique(np.frombuffer(b"".join(batch.column("reach").to_pylist()), "u1"), return_counts=True)
            for entries, n in zip(reach.tolist(), count.tolist()):
                held = total.setdefault((-1, entries), [np.zeros(1, np.int64), 0])
                held[1] += n
        rows = [(p, e, k, int(s), n) for (p, e), (sums, n) in total.items() for k, s in enumerate(sums)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["part", "entry", "place", "total", "n"])

    return add


def _enough(reach: dict[int, int], kept: int, size: int) -> int:
    """How many entries to keep: all that a part needed, but for ``SPARED`` of those that needed no full search."""
    counts = [reach.get(k, 0) for k in range(1, kept + 1)]
    within = np.cumsum(counts)
    if not within[-1]:
        return kept
    return max(2, size // 8, 1 + int(np.searchsorted(within, (1 - SPARED) * within[-1])))


def fit_codes(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
    parts: int = 8, size: int = 16, rounds: int = 6, scale: int = 4096,
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` (one byte per part) and ``error`` for its vectors, and the codebooks.

    Rows whose vector is null or holds a null or a number that is not finite
    are dropped.  Components become whole numbers, ``scale`` times as large
    and rounded down.  A vector shorter than the longest, or whose length is
    no multiple of ``parts``, counts as if zeros followed.  The first
    codebooks are the parts of the vectors with the ``size`` least ids; with
    fewer vectors there are fewer entries.  Ties go to the lower entry.  Other
    columns pass through, except for any called ``code`` or ``error``.
    Without vectors the codebooks have no entries and the table no rows.
    """
    if not 1 <= size <= 256:
        raise ValueError("a code has one byte for each part, so 256 entries at most")
    spark = vectors.sparkSession
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    kept = vectors.where(vector.isNotNull() & finite)
    longest = kept.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // parts) * parts
    numbers = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    padded = F.concat(numbers, F.array_repeat(F.lit(0), F.lit(width) - F.size(vector)))
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    named = [F.col(c).alias(f"_{c}") for c in others]
    start = kept.select(*named, padded.alias("vector"))
    least = start.orderBy(f"_{id_col}", "vector").limit(size).select("vector").collect()
    entries = np.array([r["vector"] for r in least], np.int64).reshape(len(least), parts, width // parts).transpose(1, 0, 2)
    back = [F.col(f"_{c}").alias(c) for c in others]
    if not least:
        return start.select(*back, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), entries

    books = Codebooks(entries, np.zeros(entries.shape[:2]), min(len(least), max(2, size // 4)))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in start.schema.fields] + [f"{k} {v}" for k, v in STATE.items()])
    table, folder, held = start, None, books.kept
    for turn in range(rounds + 1):
        path = new_folder(spark, "vector-codes")
        table.mapInArrow(_assigner(books, held), schema).write.parquet(path)
        if folder:
            remove_folder(spark, folder)
        folder, held = path, books.kept
        table = spark.read.parquet(path)
        if turn < rounds:
            added = table.select("vector", "near", "reach").mapInArrow(_sums(parts), "part long, entry long, place long, total long, n long")
            # As many rows as the codebooks have numbers, exact however many vectors there are.
            total = F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
            rows = added.groupBy("part", "entry", "place").agg(total, F.sum("n").alias("n")).collect()
            reach = {r["entry"]: r["n"] for r in rows if r["part"] < 0}
            sums = {(r["part"], r["entry"], r["place"]): (int(r["total"]), r["n"]) for r in rows if r["part"] >= 0}
            books = books.replaced(sums, books.kept if books.first else min(books.kept, _enough(reach, books.kept, size)))
    # Each part's nearest entry comes first in its list.
    code = F.concat(*[F.substring("near", 1 + k * held, 1) for k in range(parts)])
    return table.select(*back, code.alias("code"), "error"), books.entries
