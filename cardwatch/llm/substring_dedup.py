"""Remove long strings that occur more than once in a corpus.

Strings of ``LENGTH`` bytes are compared wherever they start.  A string's
anchor is the least hash of its short substrings, so equal strings have
equal anchors.  Neighbouring starts with one anchor form a passage, and
only passages whose anchor occurs again can hold a repeated string.  Equal
passages are counted once; those that differ go together into a collection
whose Burrows-Wheeler order shows, by the prefixes that neighbours share,
which of their strings occur twice.  An anchor with more passages than a
collection gathers has its strings dealt one by one under their digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.collection_bwt import repeated_starts
from cardwatch.llm.scratch import written
from cardwatch.llm.shingles import mix

#: Bytes of a string that must not repeat, and of the substrings that anchor it.
LENGTH, ANCHOR = 200, 32
#: Starts of one passage at most; longer runs are cut, at places that depend on their content only.
STARTS = 256
#: Bytes that one collection gathers before its order is built, and most bytes of one anchor's passages in it.
COLLECTION = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256 + 16, np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each start, for a power of two."""
    found, step = _RANDOM[text], 1
    while step < size:
        found = found[:-step] * _RANDOM[256 + step.bit_length()] + found[step:]
        step *= 2
    return mix(found)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each start."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :]) if width > step else values


def passages(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first start, number of starts, and whether the anchor occurs twice, for each passage of a text."""
    if len(text) < LENGTH:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none.astype(bool)
    hashes = _hashes(np.frombuffer(text, np.uint8), ANCHOR)
    width = LENGTH - ANCHOR + 1
    least = _least(hashes, width)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    count = np.diff(np.append(first, len(least)))
    if count.max() > STARTS:
        first = np.concatenate([np.arange(f, f + n, STARTS) for f, n in zip(first.tolist(), count.tolist())])
        count = np.diff(np.append(first, len(least)))
    anchor = least[first]
    twice = np.fromiter(
        (np.count_nonzero(hashes[f : f + n + width - 1] == a) > 1 for f, n, a in zip(first.tolist(), count.tolist(), anchor)), bool, len(first)
    )
    return anchor, first, count, twice


def _find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
            raw = (text.as_py() or "").encode()
            anchor, first, count, twice = passages(raw)
            digest = [
                hashlib.blake2b(raw[f : f + n + LENGTH - 1], digest_size=8).digest() for f, n in zip(first.tolist(), count.tolist())
            ]
            parts.append((anchor.view(np.int64), np.frombuffer(b"".join(digest), np.int64), np.full(len(first), row), first, count, twice))
        anchor, content, row, first, count, twice = (np.concatenate(c) for c in zip(*parts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(content), pa.array(row), pa.array(first.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(twice)],
            names=["anchor", "content", "row", "first", "n", "twice"],
        )


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages whose anchor occurs again, from rows sorted by anchor and content.

    ``equal`` marks those with an equal passage, ``leads`` the first of each
    content.  Only neighbouring rows are compared, so an anchor may have any
    number of them.
    """

    def judge(batch: pa.RecordBatch, last: tuple, following: tuple) -> pa.RecordBatch:
        anchor, content = batch.column("anchor").to_numpy(), batch.column("content").to_numpy()
        same_anchor = np.concatenate([[last[:1] == (anchor[0],)], anchor[1:] == anchor[:-1], [following[:1] == (anchor[-1],)]])
        same_text = np.concatenate([[last == (anchor[0], content[0])], content[1:] == content[:-1], [following == (anchor[-1], content[-1])]])
        same_text &= same_anchor
        twice = batch.column("twice").to_numpy(zero_copy_only=False)
        again = same_anchor[:-1] | same_anchor[1:] | twice
        out = batch.drop_columns(["content", "twice"])
        out = out.append_column("equal", pa.array(same_text[:-1] | same_text[1:])).append_column("leads", pa.array(~same_text[:-1]))
        return out.filter(pa.array(again))

    def end(batch: pa.RecordBatch, k: int) -> tuple:
        return batch.column("anchor")[k].as_py(), batch.column("content")[k].as_py()

    held, last = None, ()
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            yield judge(held, last, end(batch, 0))
            last = end(held, -1)
        held = batch
    if held is not None:
        yield judge(held, last, ())


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the passages that each document row lists, or a digest for each string of those marked ``large``."""
    types = [pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.binary()]
    for batch in batches:
        for row, text, wanted in zip(batch.column("row").to_pylist(), batch.column("text"), batch.column("wanted").to_pylist()):
            raw, rows = (text.as_py() or "").encode(), []
            for w in wanted:
                first, stop = w["first"], w["first"] + w["n"]
                if w["large"]:
                    digests = [hashlib.blake2b(raw[k : k + LENGTH], digest_size=16).digest() for k in range(first, stop)]
                    keys = np.frombuffer(b"".join(digests), np.int64)[::2].tolist()
                    rows += [(key, row, k, w["equal"], d, None) for key, k, d in zip(keys, range(first, stop), digests)]
                else:
                    rows.append((w["anchor"], row, first, w["equal"], None, raw[first : stop + LENGTH - 1]))
            names = ["key", "row", "first", "equal", "digest", "bytes"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated starts of each passage and the single strings that repeat, from rows sorted by key and digest.

    Passages are put in order a collection of whole anchors at a time; of
    single strings only neighbours are compared.
    """

    def table(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out) if out else [[]] * 4
        types = [pa.int64(), pa.int32(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["row", "first", "n", "starts"])

    def solve(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([r[5] for r in rows], LENGTH)
        return table([(r[1], r[2], len(f), np.packbits(f).tobytes()) for r, f in zip(rows, found) if not r[3] and f.any()])

    held, size = [], 0
    last, alone = None, False
    for batch in batches:
        single = []
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "first", "equal", "digest", "bytes"))):
            if row[4] is not None:
                same = last is not None and last[4] == row[4]
                single += [(r[1], r[2], 1, None) for r in ([last, row] if alone else [row]) if same and not r[3]]
                last, alone = row, not same
                continue
            if size > COLLECTION and row[0] != held[-1][0]:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
        if single:
            yield table(single)
    if held:
        yield solve(held)


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its repeated strings cover."""
    for batch in batches:
        rows = []
        for doc_id, text, repeats in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("repeats").to_pylist()):
            raw = (text.as_py() or "").encode()
            starts = np.zeros(len(raw) + LENGTH, np.int32)
            for r in repeats or ():
                first, n = r["first"], r["n"]
                flags = True if r["starts"] is None else np.unpackbits(np.frombuffer(r["starts"], np.uint8), count=n).astype(bool)
                starts[first : first + n] |= flags
            covered = (np.cumsum(starts) - np.cumsum(np.concatenate([np.zeros(LENGTH, np.int32), starts[:-LENGTH]])))[: len(raw)] > 0
            edges = np.count_nonzero(covered[1:] & ~covered[:-1]) + int(covered[:1].sum())
            kept = np.frombuffer(raw, np.uint8)[~covered].tobytes()
            rows.append((doc_id, len(raw), int(covered.sum()), edges, kept))
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _compared(texts: DataFrame, again: DataFrame) -> DataFrame:
    """What has to be compared under each key: whole passages, or the strings of an anchor that has too many."""
    size = F.sum(F.when(F.col("leads"), F.col("n") + LENGTH - 1))
    unsettled = again.groupBy("anchor").agg(size.alias("size"), F.bool_or(~F.col("equal")).alias("open")).where("open")
    wanted = again.where("leads").join(unsettled.select("anchor", (F.col("size") > COLLECTION).alias("large")), "anchor")
    wanted = wanted.groupBy("row").agg(F.collect_list(F.struct("anchor", "first", "n", "equal", "large")).alias("wanted"))
    return texts.join(wanted, "row").select("row", "text", "wanted").mapInArrow(
        _cut, "key long, row long, first int, equal boolean, digest binary, bytes binary"
    )


def _passages_again(texts: DataFrame) -> DataFrame:
    """Passages of ``texts`` whose anchor occurs again."""
    found = texts.select("row", "text").mapInArrow(_find_passages, "anchor long, content long, row long, first int, n int, twice boolean")
    dealt = found.repartition("anchor").sortWithinPartitions("anchor", "content")
    return written(dealt.mapInArrow(_again, "anchor long, row long, first int, n int, equal boolean, leads boolean"), "passages")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that remain.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts
    elsewhere, in the same text or another.  Null counts as empty.  Rows are
    told apart by id and text, so a row given twice repeats itself.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Rows are numbered by content, so that a repeated computation finds the same numbers.
    row = F.xxhash64("doc_id", "text")
    texts = texts.withColumn("row", row)
    again = _passages_again(texts)
    dealt = _compared(texts, again).repartition("key").sortWithinPartitions("key", "digest")
    starts = dealt.mapInArrow(_order, "row long, first int, n int, starts binary")
    whole = again.where("equal").select("row", "first", "n", F.lit(None).cast("binary").alias("starts"))
    repeats = written(starts.unionByName(whole), "repeats").groupBy("row").agg(F.collect_list(F.struct("first", "n", "starts")).alias("repeats"))
    return texts.join(repeats, "row", "left").select("doc_id", "text", "repeats").mapInArrow(_remove, _RESULT)
