"""k-nearest-neighbour search within one class, exact or approximate.

Equal vectors are searched as one.  Distinct vectors are dealt into cells of
bounded size, and tasks compare a cell with a cell as matrices; only the
``k`` nearest of each vector leave a task.

**Exact search.**  Each cell is compared with itself, which bounds how far a
vector's neighbours can be, then with every other cell.  Within a pair of
cells vectors lie in small blocks, nearby ones together, and blocks whose
bounding boxes are farther apart than the worst neighbour found are skipped.
The work grows with the square of the number of vectors.

**Approximate search.**  A graph of near vectors is improved in rounds:
neighbours of one vector are likely each other's neighbours, so each vector's
neighbourhood is compared with itself.  A vector that very many list as their
neighbour has its neighbourhood split, so groups stay bounded.  The work grows
in proportion to the number of vectors.

Order among equal distances goes to the smaller neighbour id.  A row never
lists itself; copies of its record are listed at distance 0.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.schema import SEED
from cardwatch.sources.store import ensure_checkpoint_dir

# Vectors of one cell, of one block within it, and of a group of the first graph.
CELL = 8192
BLOCK = 256
START = 1024
# Neighbours that the graph keeps, members compared at once, and what each gains from one group.
LINKS = 16
GROUP = 100
GAIN = 5
# The graph is done when a round changes less than this share of its links.
SETTLED = 0.05
ROUNDS = 12

PAIRS = "q long, c long, d2 double"


def distinct_vectors(points: DataFrame, keep: int) -> DataFrame:
    """One row per distinct vector: ``f``, ``ids`` (its ``keep`` least row ids) and ``vid`` (the least).

    The rank limit is applied before the shuffle, so a vector repeated by very
    many rows brings ``keep`` rows from each task at most.
    """
    rank = F.row_number().over(Window.partitionBy("f").orderBy("row_id"))
    least = points.withColumn("_rank", rank).where(F.col("_rank") <= keep)
    return least.groupBy("f").agg(F.array_sort(F.collect_list("row_id")).alias("ids")).withColumn("vid", F.col("ids")[0])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _blocks(x: np.ndarray) -> list[np.ndarray]:
    """Row numbers in blocks of at most ``BLOCK``, halving the widest dimension of larger ones."""
    waiting, blocks = [np.arange(len(x))], []
    while waiting:
        at = waiting.pop()
        if len(at) <= BLOCK:
            blocks.append(at)
            continue
        widest = np.argmax(np.ptp(x[at], axis=0))
        order = np.argpartition(x[at, widest], len(at) // 2)
        waiting += [at[order[: len(at) // 2]], at[order[len(at) // 2 :]]]
    return blocks


def _first_of_each(q: np.ndarray, c: np.ndarray, d2: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest per ``q`` by (distance, id), with their ranks from 0."""
    order = np.lexsort((c, d2, q))
    q, c, d2 = q[order], c[order], d2[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    kept = rank < k
    return q[kept], c[kept], d2[kept], rank[kept]


def closest(q_ids: np.ndarray, q: np.ndarray, limit: np.ndarray, c_ids: np.ndarray, c: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Up to ``k`` nearest of ``c`` for each of ``q`` within its squared ``limit``: ids of both, squared distance.

    Matrix products tell which pairs may be near enough; those are measured exactly.
    """
    blocks = _blocks(c)
    low, high = (np.array([f(c[at], axis=0) for at in blocks]) for f in (np.min, np.max))
    length = (c * c).sum(axis=1)
    out = []
    for rows in _blocks(q):
        x, worst = q[rows], limit[rows].copy()
        size = (x * x).sum(axis=1)
        best = tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.float64))
        apart = (np.maximum(0, np.maximum(low - x.max(axis=0), x.min(axis=0) - high)) ** 2).sum(axis=1)
        for b in np.argsort(apart, kind="stable"):
            if apart[b] > worst.max() * (1 + 1e-9):
                break
            at = blocks[b]
            total = size[:, None] + length[at]
            rough = total - 2 * x @ c[at].T
            # A vector may meet itself, so the k nearest others are among the first k + 1.
            far = worst if len(at) <= k + 1 else np.minimum(worst, np.partition(rough, k, axis=1)[:, k])
            i, j = np.nonzero((rough <= far[:, None] + 2e-9 * total) & (q_ids[rows][:, None] != c_ids[at]))
            d2 = ((x[i] - c[at[j]]) ** 2).sum(axis=1)
            near = d2 <= worst[i]
            found = i[near], c_ids[at[j[near]]], d2[near]
            *best, rank = _first_of_each(*map(np.concatenate, zip(best, found)), k)
            last = rank == k - 1
            worst[best[0][last]] = np.minimum(worst[best[0][last]], best[2][last])
        out.append((q_ids[rows[best[0]]], best[1], best[2]))
    return tuple(map(np.concatenate, zip(*out)))


def _table(found: tuple[np.ndarray, ...]) -> pa.Table:
    return pa.table(dict(zip(("q", "c", "d2"), map(pa.array, found))))


def _nearest(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each ``q``; pairs found several times count once.  The limit applies before the shuffle."""
    order = Window.partitionBy("q").orderBy("d2", "c")
    return pairs.withColumn("_rank", F.dense_rank().over(order)).where(F.col("_rank") <= k).drop("_rank").dropDuplicates(["q", "c"])


def exact_neighbours(vectors: DataFrame, k: int, cell: int = CELL) -> DataFrame:
    """The ``k`` nearest vectors of each: ``q, c, d2``, for distinct vectors ``vid, f``."""
    cells = -(-vectors.count() // cell) or 1
    own = vectors.select("vid", "f", F.pmod(F.xxhash64("vid"), F.lit(cells)).cast("int").alias("cell"))

    def within(table: pa.Table) -> pa.Table:
        ids, x = table["vid"].to_numpy(), _matrix(table["f"])
        return _table(closest(ids, x, np.full(len(ids), np.inf), ids, x, k))

    near = own.groupBy("cell").applyInArrow(within, PAIRS)
    if cells == 1:
        return near
    near = near.checkpoint()
    # Fewer than k neighbours within the own cell set no limit.
    limits = near.groupBy("q").agg(F.when(F.count("*") == k, F.max("d2")).alias("far"))
    asking = own.join(limits, own["vid"] == limits["q"], "left").select("vid", "f", "cell", F.coalesce("far", F.lit(float("inf"))).alias("far"))
    others = F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))
    asking = asking.select("*", others.alias("other")).where("cell != other").groupBy("cell", "other")
    asked = own.select(F.col("vid").alias("to"), F.col("f").alias("y"), F.col("cell").alias("other"), others.alias("cell"))
    asked = asked.where("cell != other").groupBy("cell", "other")

    def between(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _table((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)))
        sides = left["vid"].to_numpy(), _matrix(left["f"]), left["far"].to_numpy(), right["to"].to_numpy(), _matrix(right["y"])
        return _table(closest(*sides, k))

    return _nearest(near.unionByName(asking.cogroup(asked).applyInArrow(between, PAIRS)), k)


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each member of a group, up to ``GAIN`` others nearer than its farthest neighbour so far.

    Rows come sorted by group; groups are small, so one that goes on in the next batch waits for it.
    """
    rest = None
    for batch in itertools.chain(batches, [None]):
        table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if table is None or not len(table):
            continue
        hub, part, ids, far = (table[c].to_numpy() for c in ("hub", "part", "vid", "far"))
        x = _matrix(table["f"])
        starts = np.flatnonzero(np.r_[True, (hub[1:] != hub[:-1]) | (part[1:] != part[:-1])])
        ends = np.r_[starts[1:], len(hub)]
        if batch is not None:
            rest = table[int(starts[-1]) :]
            starts, ends = starts[:-1], ends[:-1]
        found = [closest(ids[a:b], x[a:b], far[a:b], ids[a:b], x[a:b], GAIN) for a, b in zip(starts, ends) if b - a > 1]
        if found:
            yield from _table(tuple(map(np.concatenate, zip(*found)))).to_batches()


def _runs(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of a task in order, ``size`` at a time."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        while len(held) >= 2 * size:
            yield held[:size]
            held = held[size:]
    if held is not None and len(held):
        yield held


def _first_graph(vectors: DataFrame, links: int, seed: int) -> DataFrame:
    """Near vectors among those next to each other along one of two random directions."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, START):
            ids, x = run["vid"].to_numpy(), _matrix(run["f"])
            yield from _table(closest(ids, x, np.full(len(ids), np.inf), ids, x, links)).to_batches()

    first = vectors.select(F.size("f").alias("n")).first()
    rng = np.random.default_rng(seed)
    parts = []
    for _ in range(2):
        direction = rng.normal(size=first["n"] if first else 1).tolist()
        along = F.expr(" + ".join(f"f[{i}] * {w!r}D" for i, w in enumerate(direction))).alias("along")
        placed = vectors.select("vid", "f", along).repartitionByRange("along").sortWithinPartitions("along")
        parts.append(placed.select("vid", "f").mapInArrow(compare, PAIRS))
    return _nearest(parts[0].unionByName(parts[1]), links)


def approximate_neighbours(vectors: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Nearly always the ``k`` nearest vectors of each: ``q, c, d2``, for distinct vectors ``vid, f``."""
    links = max(LINKS, 2 * k)
    total = vectors.count()
    graph = _first_graph(vectors, links, seed).checkpoint()
    for _ in range(ROUNDS):
        ends = graph.select(F.col("q").alias("hub"), F.col("c").alias("member"))
        members = ends.unionByName(graph.select(F.col("c").alias("hub"), F.col("q").alias("member")))
        members = members.unionByName(vectors.select(F.col("vid").alias("hub"), F.col("vid").alias("member"))).distinct()
        counts = members.groupBy("hub").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
        part = F.pmod(F.xxhash64("member", "hub"), F.col("parts")).alias("part")
        limits = graph.groupBy("q").agg(F.when(F.count("*") == links, F.max("d2")).alias("far"))
        known = vectors.join(limits, vectors["vid"] == limits["q"], "left").select("vid", "f", F.coalesce("far", F.lit(float("inf"))).alias("far"))
        grouped = members.join(counts, "hub").select("hub", part, F.col("member").alias("vid")).join(known, "vid")
        found = grouped.repartition("hub", "part").sortWithinPartitions("hub", "part").mapInArrow(_compare_groups, PAIRS)
        better = _nearest(graph.unionByName(found), links).checkpoint()
        new = better.join(graph, ["q", "c"], "left_anti").count()
        graph = better
        if new < SETTLED * links * total:
            break
    return _nearest(graph, k)


def nearest_neighbours(points: DataFrame, k: int = 5, exact: bool = True, cell: int = CELL, seed: int = SEED) -> DataFrame:
    """The ``k`` nearest other rows of each row: ``row_id, rank, neighbour_id, distance``.

    ``points`` has ``row_id`` and ``f``, an ``array<double>`` of one length
    throughout.  With ``exact`` the result is the true ``k`` nearest (ties to
    the smaller id); otherwise about one neighbour in twenty or fewer may be
    replaced by one slightly farther away.  Distances are exact either way.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select("row_id", "f")
    vectors = distinct_vectors(points, k + 1).checkpoint()
    known = vectors.select("vid", "f")
    near = exact_neighbours(known, k, cell) if exact else approximate_neighbours(known, k, seed)
    named = near.join(vectors.select(F.col("vid").alias("c"), "ids"), "c")
    entry = F.transform("ids", lambda i: F.struct(F.col("d2").alias("d2"), i.alias("id")))
    listed = named.groupBy("q").agg(F.flatten(F.collect_list(entry)).alias("others"))
    copies = F.transform("ids", lambda i: F.struct(F.lit(0.0).alias("d2"), i.alias("id")))
    full = vectors.join(listed, vectors["vid"] == listed["q"], "left").select(
        "f", F.array_sort(F.concat(copies, F.coalesce("others", F.array()))).alias("listed")
    )
    # An inner join on the vector: adaptive execution splits a vector that very many rows repeat.
    top = F.slice(F.filter("listed", lambda e: e["id"] != F.col("row_id")), 1, k)
    return points.join(full, "f").select("row_id", F.posexplode(top).alias("_at", "_e")).select(
        "row_id",
        (F.col("_at") + 1).cast("int").alias("rank"),
        F.col("_e.id").alias("neighbour_id"),
        F.sqrt("_e.d2").alias("distance"),
    )
