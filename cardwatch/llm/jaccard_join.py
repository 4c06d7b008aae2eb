"""Set-similarity join of documents by their word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at
least three quarters.  The index holds the first 35 percent of each set, in an
order that all sets follow; frequent shingles come last.  Sets that similar
have a tenth of their shingles in common there, so they share one even without
the tenth that most other sets hold.  An entry's position is the number of its
set's indexed shingles that are held by more sets.  The list of sets under each
shingle is read in blocks, and blocks whose sizes or positions rule out a link
are skipped.

Sets under one shingle are often near copies.  Each is first compared with
the list's first set only, then with a few sets next to it in the list that
are not yet connected with it.  Sets that this connects have their component's
answers and are never compared again with each other, so even a large group of
copies that are not all alike is left with few open pairs.  For the rest, the
overlaps and differences computed with the first set bound the overlap
between two others, and only pairs that the bounds leave open are compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components
from cardwatch.llm.scratch import written
from cardwatch.llm.shingles import mix, text_shingles

#: A shingle in more than one of so many documents counts as frequent; there are at most so many times the mean set size.
FREQUENT_SHARE = 2000
#: Sets that one group compares with its first set.
GROUP = 500
#: Entries of a list that are read or skipped together.
BLOCK = 256
#: Sets after it in a list that each set is compared with before all that are left.
NEXT = 24
#: Bits of the filter on texts to compare, 8 MB; with many more documents than bits it passes most texts.
FILTER_BITS = 1 << 26


def _columns(names: str, arrays: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=names.split())


def _set_id(shingles: np.ndarray) -> int:
    """A hash of a whole set; equal sets, and only they, share it."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles + place), dtype=np.uint64)]))[0].astype(np.int64))


def _rest(n):
    """Shingles of a set of ``n`` that the index leaves out; similar sets share over ``n // 10`` of the others."""
    return (3 * n + 3) // 4 - 1 - n // 10


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its set id and size, then the shingles frequent in this task with their counts."""
    counts, docs = Counter(), 0
    for batch in batches:
        sets = [text_shingles(t.as_py()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc_id", "key"]), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array(map(len, sets), pa.int64()), pa.nulls(len(sets), pa.int64())],
            names=["doc_id", "key", "set_id", "n", "shingle"],
        )
        docs += len(sets)
        for k in range(0, len(sets), 2000):
            found, times = np.unique(np.concatenate(sets[k : k + 2000]), return_counts=True)
            often = times >= max(2, min(2000, len(sets) - k) // FREQUENT_SHARE)
            counts.update(dict(zip(found[often].tolist(), times[often].tolist())))
        if len(counts) > 2_000_000:
            counts = Counter({s: c for s, c in counts.items() if c * FREQUENT_SHARE > docs})
    rows = [(s, c) for s, c in counts.items() if c * FREQUENT_SHARE > docs and c > 2]
    if rows:
        shingle, count = (np.array(x, np.uint64) for x in zip(*rows))
        none = pa.nulls(len(rows), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(count.astype(np.int64)), pa.array(shingle.view(np.int64))], names=["doc_id", "key", "set_id", "n", "shingle"]
        )


def _indexer(frequent: np.ndarray) -> Callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The indexed shingles of each distinct set."""
        seen = set()
        for batch in batches:
            shingles, ids, sizes = [], [], []
            for text in batch.column(0):
                found = text_shingles(text.as_py())
                if not len(found) or (key := _set_id(found)) in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(key)
                often = np.isin(found, frequent, assume_unique=True) if len(frequent) else np.zeros(len(found), bool)
                first = np.concatenate([found[~often], found[often]])[: len(found) - _rest(len(found))]
                shingles.append(first)
                ids.append(np.full(len(first), key, np.int64))
                sizes.append(np.full(len(first), len(found), np.int32))
            if ids:
                yield _columns("shingle set_id n", [np.concatenate(shingles).view(np.int64), np.concatenate(ids), np.concatenate(sizes)])

    return index


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Columns of whole groups of ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(key).to_numpy()
        cut = int(np.searchsorted(values, values[-1]))
        if cut or held and held[-1].column(key)[-1].as_py() != values[0]:
            table = pa.Table.from_batches([*held, batch.slice(0, cut)])
            yield {c: table[c].to_numpy() for c in table.column_names}
            held = []
        held.append(batch.slice(cut))
    if held:
        table = pa.Table.from_batches(held)
        yield {c: table[c].to_numpy() for c in table.column_names}


def _groups(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return starts, np.diff(np.append(starts, len(key)))


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists of shingles that several sets hold, each row with the list's least set id and length."""
    for rows in _runs(batches, "shingle"):
        shingle, ids, n = rows["shingle"], rows["set_id"], rows["n"]
        new = np.concatenate([[True], (shingle[1:] != shingle[:-1]) | (ids[1:] != ids[:-1])])
        shingle, ids, n = shingle[new], ids[new], n[new]
        starts, length = _groups(shingle)
        least, shared = np.repeat(ids[starts], length), np.repeat(length > 1, length)
        if shared.any():
            held = np.repeat(length, length)
            yield _columns("shingle set_id n first held", [c[shared] for c in (shingle, ids, n, least, held)])


def _rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's entries without its most frequent ones, with position and root.

    Rows are sorted by set and length of list; a row of length 0 leads the
    sets that have a root and holds it in place of the shingle.
    """
    for rows in _runs(batches, "set_id"):
        shingle, ids, n, held = (rows[c] for c in ("shingle", "set_id", "n", "held"))
        starts, length = _groups(ids)
        root = np.repeat(np.where(held[starts] == 0, shingle[starts], ids[starts]), length)
        position = np.repeat(starts + length, length) - 1 - np.arange(len(ids))
        kept = (held > 0) & (position >= n // 10)
        if kept.any():
            yield _columns("shingle set_id n position root", [c[kept] for c in (shingle, ids, n, position.astype(np.int32), root)])


def _possible(n_a: np.ndarray, n_b: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can link if ``near`` is the lesser position; ``n_b`` is the larger size."""
    least = (3 * (n_a + n_b) + 6) // 7 - np.maximum(_rest(n_a), _rest(n_b)) - 1
    return (3 * n_b <= 4 * n_a) & (near >= least)


def _next_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set with the ``NEXT`` sets after it in a list sorted by set id, if they can link and have other roots."""
    for rows in _runs(batches, "shingle"):
        shingle, ids, n, position, root = (rows[c] for c in ("shingle", "set_id", "n", "position", "root"))
        n = n.astype(np.int64)
        for k in range(1, min(NEXT + 1, len(ids))):
            a, b = slice(None, -k), slice(k, None)
            open_pair = (shingle[a] == shingle[b]) & (root[a] != root[b])
            if not open_pair.any():
                continue
            near = np.minimum(position[a], position[b])
            open_pair &= _possible(np.minimum(n[a], n[b]), np.maximum(n[a], n[b]), near)
            if open_pair.any():
                yield _columns("a b n_a n_b position", [c[open_pair] for c in (ids[a], ids[b], rows["n"][a], rows["n"][b], near)])


def _block_pairs(ids: np.ndarray, n: np.ndarray, position: np.ndarray, root: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Pairs of one list, sorted by size, that sizes and positions leave possible."""
    starts = np.arange(0, len(ids), BLOCK)
    furthest = np.maximum.reduceat(position, starts)
    low, high = np.minimum.reduceat(root, starts), np.maximum.reduceat(root, starts)
    for i, start in enumerate(starts):
        one = slice(start, start + BLOCK)
        largest = n[one][-1] * 4 // 3
        reach = np.searchsorted(n[starts], largest, "right")
        others = np.arange(i, reach)
        # Links need a position of a tenth of the larger set; a block pair of one component has nothing to find.
        useful = np.minimum(furthest[i], furthest[others]) >= n[starts[others]] // 10
        useful &= (np.minimum(low[i], low[others]) != np.maximum(high[i], high[others]))
        for other in starts[others[useful]]:
            two = slice(other, other + BLOCK)
            n_a, n_b = n[one][:, None].astype(np.int64), n[two][None, :].astype(np.int64)
            near = np.minimum(position[one][:, None], position[two][None, :])
            possible = _possible(n_a, n_b, near) & (root[one][:, None] != root[two][None, :])
            x, y = np.nonzero(np.triu(possible, 1) if other == start else possible)
            if len(x):
                near, x, y = near[x, y], x + start, y + other
                swap = ids[y] < ids[x]
                x, y = np.where(swap, y, x), np.where(swap, x, y)
                yield _columns("a b n_a n_b position", [ids[x], ids[y], n[x], n[y], near])


def _open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs under one shingle from different components that can still link, with the lesser position."""
    for rows in _runs(batches, "shingle"):
        columns = [rows[c] for c in ("set_id", "n", "position", "root")]
        starts, length = _groups(rows["shingle"])
        for start, size in zip(starts[length > 1], length[length > 1]):
            yield from _block_pairs(*(c[start : start + size] for c in columns))


def _merged(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The same rows in larger batches."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def _may_link(k: Column) -> Column:
    """Whether sets ``a`` and ``b`` with at most ``k`` common indexed shingles can still link."""
    rest = F.greatest(*[F.expr(f"(3 * n_{s} + 3) div 4 - 1 - n_{s} div 10") for s in "ab"])
    return 7 * F.least(k + rest, F.col("n_a"), F.col("n_b")) >= 3 * (F.col("n_a") + F.col("n_b"))


def _linked(overlap: Column) -> Column:
    """At least three quarters of the union are common."""
    return 7 * overlap >= 3 * (F.col("n_a") + F.col("n_b"))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Common shingles of each group's first set, whose row leads, with every other set of the group."""
    group = first = last = None
    for batch in batches:
        a, b, common = [], [], []
        for key, part, set_id, text in zip(*(batch.column(c) for c in ("a", "part", "set_id", "text"))):
            key, part, set_id = key.as_py(), part.as_py(), set_id.as_py()
            # Rows that repeat an id and a text come with equal keys; one of them is enough.
            if (key, part, set_id) == last:
                continue
            last, found = (key, part, set_id), text_shingles(text.as_py())
            if (key, part) != group:
                group, first = (key, part), None
            if set_id == key:
                first = found
                continue
            at = np.searchsorted(first, found)
            at[at == len(first)] = 0
            a.append(key)
            b.append(set_id)
            common.append(int((first[at] == found).sum()))
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, common)], names=["a", "b", "overlap"])


def _possibly_in(texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``key`` is not in ``needed``, so that fewer are shuffled."""
    bit = F.pmod(F.xxhash64("key"), F.lit(FILTER_BITS))
    listed = needed.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("block"))
    # At most FILTER_BITS / 32768 rows of 4 KB each.
    listed = F.broadcast(listed.agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")))
    found = texts.withColumn("bit", bit).join(listed, F.expr("bit div 32768 = block"))
    byte = "cast(conv(hex(substring(bits, cast(bit % 32768 div 8 as int) + 1, 1)), 16, 10) as int)"
    return found.where(f"getbit({byte}, cast(bit % 8 as int)) = 1").select(texts.columns)


def _compare(pairs: DataFrame, texts: DataFrame, samples: DataFrame) -> DataFrame:
    """``pairs`` of set ids with ``overlap``, from the texts of one document per set."""
    pairs = written(pairs, "set-pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    members = pairs.join(parts, "a").select("a", F.pmod(F.hash("b"), F.col("parts")).alias("part"), F.col("b").alias("set_id"))
    leaders = members.select("a", "part", F.col("a").alias("set_id")).distinct()
    needed = written(members.unionByName(leaders).join(samples.select("set_id", "key"), "set_id"), "set-members")
    full = needed.join(_possibly_in(texts, needed), "key").select("a", "part", "set_id", "text")
    dealt = full.repartition("a", "part").sortWithinPartitions("a", "part", F.col("set_id") != F.col("a"), "set_id")
    found = dealt.mapInArrow(_overlaps, "a long, b long, overlap long")
    return written(found.join(pairs, ["a", "b"]), "set-overlaps")


def _bounded(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Open pairs with ``low`` and ``high`` bounds of their overlap, from a set ``x`` that both were compared with."""
    best = known.groupBy("b").agg(F.max_by(F.struct("a", "overlap", "n_a"), "overlap").alias("x"))
    best = best.select(F.col("b").alias("a"), F.col("x.a").alias("x"), F.col("x.overlap").alias("xa"), F.col("x.n_a").alias("n_x"))
    other = known.select(F.col("a").alias("x"), "b", F.col("overlap").alias("xb"))
    joined = pairs.join(best, "a", "left").join(other, ["x", "b"], "left")
    low = F.col("xa") + F.col("xb") - F.col("n_x")
    high = F.least(F.col("xb") + F.col("n_a") - F.col("xa"), F.col("xa") + F.col("n_b") - F.col("xb"))
    return joined.select(
        "a", "b", "n_a", "n_b", F.coalesce(low, F.lit(0)).alias("low"), F.coalesce(high, F.least("n_a", "n_b")).alias("high")
    )


def _placed(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Entries of the lists with each set's position in them and its root."""
    entries = lists.select("shingle", "set_id", "n", "held").unionByName(
        roots.select(F.col("root").alias("shingle"), F.col("node").alias("set_id"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("held"))
    )
    dealt = entries.repartition("set_id").sortWithinPartitions("set_id", "held", "shingle")
    return dealt.mapInArrow(lambda b: _merged(_rarest(b)), "shingle long, set_id long, n int, position int, root long")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links."""
    links = written(links, "late-links")
    if links.isEmpty():
        return roots
    tree = roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    return written(connected_components(tree.unionByName(links)), "set-roots")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, one row per row of ``docs``.

    ``component_id`` is the least ``doc_id`` reachable over links.  Null or
    empty texts have no shingles and link with nothing; texts below five words
    have one shingle.  Equal sets are one set throughout, however many copies
    there are.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Ids may be null or repeated, so texts are fetched by a hash of the row.
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    described = written(texts.mapInArrow(_describe, "doc_id long, key long, set_id long, n long, shingle long"), "shingle-sets")
    sets = described.where(F.col("shingle").isNull()).drop("shingle")
    total = sets.count()
    often = described.where(F.col("shingle").isNotNull()).groupBy("shingle").agg(F.sum("n").alias("n"))
    # Bounded: a shingle in one of FREQUENT_SHARE documents, so FREQUENT_SHARE times the mean set size.
    frequent = often.where(F.col("n") * FREQUENT_SHARE > total).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    samples = written(sets.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("key").alias("key")), "set-samples")

    index = texts.select("text").mapInArrow(_indexer(np.sort(frequent.view(np.uint64))), "shingle long, set_id long, n int")
    dealt = index.repartition("shingle").sortWithinPartitions("shingle", "set_id")
    lists = written(dealt.mapInArrow(lambda b: _merged(_shared_lists(b)), "shingle long, set_id long, n int, first long, held long"), "shingle-lists")

    sizes = sets.where("n > 0").select(F.col("set_id").alias("a"), F.col("n").alias("n_a")).distinct()
    stars = lists.where("set_id != first").groupBy(F.col("first").alias("a"), F.col("set_id").alias("b")).agg(
        F.count("*").alias("k"), F.first("n").cast("long").alias("n_b")
    )
    stars = stars.join(sizes, "a").where("10 * k >= n_b AND 4 * n_a >= 3 * n_b AND 4 * n_b >= 3 * n_a")
    # One first set for each: that with which it shares most. Other links come from the pairs left open.
    nearest = stars.groupBy("b").agg(F.max(F.struct("k", F.bitwise_not("a").alias("rank"), "a", "n_a", "n_b")).alias("x"))
    stars = nearest.select("x.a", "b", "x.n_a", "x.n_b")
    known = _compare(stars, texts, samples)
    links = known.where(_linked(F.col("overlap"))).select("a", "b")
    roots = written(connected_components(links), "set-roots")

    dealt = _placed(lists, roots).repartition("shingle").sortWithinPartitions("shingle", "set_id")
    beside = dealt.mapInArrow(lambda b: _merged(_next_pairs(b)), "a long, b long, n_a int, n_b int, position int")
    # They may be farther apart in as many other lists; those left out here are counted in full below.
    k = (2 * F.count("*") + F.min("position")).alias("k")
    beside = beside.groupBy("a", "b", "n_a", "n_b").agg(k).where(_may_link(F.col("k"))).drop("k")
    beside = beside.join(known.select("a", "b"), ["a", "b"], "left_anti")
    compared = _compare(beside, texts, samples)
    roots = _joined(roots, compared.where(_linked(F.col("overlap"))).select("a", "b"))

    dealt = _placed(lists, roots).repartition("shingle").sortWithinPartitions("shingle", "n", "set_id")
    pairs = dealt.mapInArrow(lambda b: _merged(_open_pairs(b)), "a long, b long, n_a int, n_b int, position int")
    # Common shingles rarer than the last one counted are all counted; at most its position are left.
    pairs = pairs.groupBy("a", "b", "n_a", "n_b").agg((F.count("*") + F.min("position")).alias("k")).where(_may_link(F.col("k"))).drop("k")
    settled = known.select("a", "b").unionByName(compared.select("a", "b"))
    bounded = written(_bounded(pairs.join(settled, ["a", "b"], "left_anti"), known), "open-pairs")
    undecided = bounded.where(~_linked(F.col("low")) & _linked(F.col("high"))).select("a", "b", "n_a", "n_b")
    more = bounded.where(_linked(F.col("low"))).select("a", "b").unionByName(
        _compare(undecided, texts, samples).where(_linked(F.col("overlap"))).select("a", "b")
    )
    roots = _joined(roots, more)

    placed = samples.join(roots, samples["set_id"] == roots["node"], "left").select(
        "set_id", "doc_id", F.coalesce("root", "set_id").alias("root")
    )
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = placed.join(least, "root").select("set_id", "component_id")
    linked = sets.where("n > 0").join(named, "set_id").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
    empty = sets.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return linked.unionByName(empty)
