"""Exact deduplication by Grace hashing.

Texts are equal when they are identical without white space.  Records are
partitioned by content hash; a task keeps its share in an open-addressing
table that compares complete contents, and when the table outgrows its
memory it splits the records into spill files by further hash bits and
treats each file the same way.  The same routine runs before the shuffle,
so a text held by a third of all rows leaves each task as one record.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.scratch import SPACES

#: Bytes of text that one table holds before it spills.
TABLE_BYTES = 64 << 20
#: Spill files per level; each level uses one more byte of the digest.
FANOUT = 16

# A record: digest, content, rows it stands for, code points and id of the best row.
Record = tuple[bytes, bytes, int, int, int | None]


def _better(a: tuple[int, int | None], b: tuple[int, int | None]) -> bool:
    """Whether row ``a`` (code points, id) is kept before ``b``: longer, then smaller id, null last."""
    if a[0] != b[0]:
        return a[0] > b[0]
    return a[1] is not None and (b[1] is None or a[1] < b[1])


class ContentTable:
    """Open-addressing hash table from complete contents to merged records."""

    def __init__(self) -> None:
        self.slots: list[list | None] = [None] * 1024
        self.used = 0
        self.bytes = 0

    def add(self, record: Record) -> None:
        digest, content, count, chars, doc_id = record
        at = self._find(digest, content)
        held = self.slots[at]
        if held is None:
            self.slots[at] = list(record)
            self.used += 1
            self.bytes += len(content) + 200
            if self.used * 2 > len(self.slots):
                self._grow()
            return
        held[2] += count
        if _better((chars, doc_id), (held[3], held[4])):
            held[3], held[4] = chars, doc_id

    def _find(self, digest: bytes, content: bytes) -> int:
        mask = len(self.slots) - 1
        at = int.from_bytes(digest[-8:], "little") & mask
        while (held := self.slots[at]) is not None and held[1] != content:
            at = (at + 1) & mask
        return at

    def _grow(self) -> None:
        records = list(self)
        self.slots = [None] * (2 * len(self.slots))
        for held in records:
            self.slots[self._find(held[0], held[1])] = held

    def __iter__(self) -> Iterator[list]:
        return (held for held in self.slots if held is not None)


def merge_equal(records: Iterable[Record], table_bytes: int = TABLE_BYTES, level: int = 0) -> Iterator[Record]:
    """One merged record per distinct content, in memory bounded by ``table_bytes`` and the longest text."""
    table = ContentTable()
    records = iter(records)
    for record in records:
        table.add(record)
        if table.bytes > table_bytes and table.used > 1 and level < 16:
            break
    else:
        yield from map(tuple, table)
        return
    with tempfile.TemporaryDirectory(prefix="grace-") as folder:
        files = [open(f"{folder}/{k}", "w+b") for k in range(FANOUT)]
        try:
            for part in (table, records):
                for record in part:
                    pickle.dump(tuple(record), files[record[0][level] % FANOUT], protocol=5)
            del table
            for file in files:
                file.seek(0)
                yield from merge_equal(_stored(file), table_bytes, level + 1)
                file.truncate(0)
        finally:
            for file in files:
                file.close()


def _stored(file) -> Iterator[Record]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


_SCHEMA = "digest binary, content binary, n long, chars long, keep_id long"
_ARROW = pa.schema(
    [("digest", pa.binary()), ("content", pa.binary()), ("n", pa.int64()), ("chars", pa.int64()), ("keep_id", pa.int64())]
)


def _batches(records: Iterable[Record], batch_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record[1]) + 64
        if size > batch_bytes:
            yield _batch(rows)
            rows, size = [], 0
    if rows:
        yield _batch(rows)


def _batch(rows: list[Record]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW.types)], schema=_ARROW)


def _local_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[Record]:
        drop = SPACES.encode()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                raw = (text.as_py() or "")
                content = raw.encode().translate(None, drop)
                yield hashlib.sha256(content).digest(), content, 1, len(raw), doc_id

    yield from _batches(merge_equal(records()))


def _shuffled_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def records() -> Iterator[Record]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    for batch in _batches(merge_equal(records())):
        yield batch.set_column(1, "content", pa.nulls(len(batch), pa.binary()))


def equal_text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``digest`` (SHA-256 of the text without white space), ``keep_id``, ``n``."""
    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    local = rows.mapInArrow(_local_records, _SCHEMA)
    return local.repartition("digest").mapInArrow(_shuffled_records, _SCHEMA).select("digest", "keep_id", "n")


def normalised_digest(text_col: str = "text"):
    """SHA-256 of the text without white space, as binary; a null text counts as empty."""
    bare = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), SPACES, "")
    return F.unhex(F.sha2(bare.cast("binary"), 256))


def deduplicate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group: ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the one with the most code points stays, then the smallest
    id.  A null text counts as empty.  Rows that repeat an id and a text are
    all marked kept when that id is; columns of ``docs`` with the names of the
    new ones are replaced.  The group table joins on the digest; adaptive
    execution splits the rows of a very frequent text over several tasks.
    """
    groups = equal_text_groups(docs, id_col, text_col).select(
        F.col("digest").alias("__digest"), F.col("keep_id").alias("__keep"), F.col("n").alias("__n")
    )
    rows = docs.withColumn("__of", normalised_digest(text_col))
    joined = rows.join(groups, F.col("__of") == F.col("__digest"))
    return joined.withColumns(
        {
            "keep_id": F.col("__keep"),
            "group_size": F.col("__n"),
            "kept": F.col(id_col).eqNullSafe(F.col("__keep")),
            "text_sha256": F.lower(F.hex("__of")),
        }
    ).drop("__of", "__digest", "__keep", "__n")
