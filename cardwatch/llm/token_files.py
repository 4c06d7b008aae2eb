"""Token ids as Arrow stream files of equal-length sequences.

Documents in ascending id order form one stream of ids, each document
closed by an end id.  Every task writes its range of documents to one file:
record batches of two fixed-size lists, ``ids`` and ``mask``, with the same
number of sequences in each batch but the last.  A reader maps the file and
reaches any sequence without copying.  The mask has one bit for each id,
first id in the highest bit: 0 for the padding that fills a file's last
sequence, else 1.
"""

from __future__ import annotations

import functools
import os
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.bpe import OTHER_SPACE, PIECES
from cardwatch.llm.scratch import shared_filesystem, written

#: Pieces whose ids a worker remembers, in each of two generations.
REMEMBERED = 800_000

INDEX_SCHEMA = "file string, doc_id long, first long, n_tokens long"


class Encoder:
    """The tokenizers library with a memory for the pieces that texts repeat."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        # Ids take 16 bits where the vocabulary allows, half the space of the files.
        self.code = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype(self.code)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array(self.code, x.ids).tobytes() for x in found]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, packed as unsigned integers of the encoder's type.

        The library encodes each new piece alone, as it does within a text;
        texts with rare white space or special tokens go to it whole.
        """
        if OTHER_SPACE.search(text) or any(token in text for token in self.special):
            return self._library([text])[0]
        pieces = PIECES.findall(text)
        packed = list(map(self.known.get, pieces))
        if None in packed:
            self._learn({p for p, ids in zip(pieces, packed) if ids is None})
            packed = [ids or self.known[p] for p, ids in zip(pieces, packed)]
        return b"".join(packed)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces not met lately; the older half of those remembered is forgotten in turn."""
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        unmet = []
        for piece in pieces:
            if (ids := self.older.get(piece)) is None:
                unmet.append(piece)
            else:
                self.known[piece] = ids
        self.known.update(zip(unmet, self._library(unmet)))


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per tokenizer file and worker process."""
    return Encoder(path)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in batches of fixed size."""

    def __init__(self, sink, length: int, batch_rows: int, kind: np.dtype) -> None:
        self.length, self.size = length, length * batch_rows
        ids, mask = pa.list_(pa.from_numpy_dtype(kind), length), pa.list_(pa.uint8(), length // 8)
        self.schema = pa.schema([("ids", ids), ("mask", mask)])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.ids = np.zeros(self.size, kind)
        self.used = self.total = 0

    def add(self, ids: np.ndarray) -> int:
        """Append one document and return the position of its first id in the file."""
        first, at = self.total, 0
        while at < len(ids):
            n = min(len(ids) - at, self.size - self.used)
            self.ids[self.used : self.used + n] = ids[at : at + n]
            at, self.used = at + n, self.used + n
            if self.used == self.size:
                self._flush()
        self.total += len(ids)
        return first

    def _flush(self) -> None:
        n = -(-self.used // self.length) * self.length
        self.ids[self.used : n] = 0
        mask = np.packbits(np.arange(n) < self.used)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(self.ids[:n]), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length // 8),
        ]
        self.stream.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.used = 0

    def close(self) -> None:
        if self.used:
            self._flush()
        self.stream.close()


class SequenceReader:
    """Random access to the sequences of one file, without copies where the file can be mapped."""

    def __init__(self, filesystem, path: str) -> None:
        local = isinstance(filesystem, pa.fs.LocalFileSystem)
        self.source = pa.memory_map(path) if local else pa.BufferReader(filesystem.open_input_file(path).read_buffer())
        self.batches = list(pa.ipc.open_stream(self.source))
        self.flat = [tuple(column.flatten().to_numpy() for column in batch.columns) for batch in self.batches]
        self.size = len(self.flat[0][0]) if self.flat else 1

    def sequence(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``k``, as views of the file."""
        length = self.batches[0].schema.field("ids").type.list_size
        batch, at = divmod(k * length, self.size)
        ids, mask = self.flat[batch]
        return ids[at : at + length], mask[at // 8 : (at + length) // 8]

    def span(self, first: int, n: int) -> Iterator[np.ndarray]:
        """The ids at positions ``first`` to ``first + n``, as views in order."""
        while n > 0:
            batch, at = divmod(first, self.size)
            view = self.flat[batch][0][at : at + n]
            yield view
            first, n = first + len(view), n - len(view)


def write_sequences(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = 0,
    length: int = 2048,
    batch_rows: int = 256,
) -> DataFrame:
    """Encode every text, write the files to ``folder`` and return their index.

    ``length`` is a multiple of eight.  The index has one row per document: ``file``, ``doc_id``, ``first``
    (position in the file), ``n_tokens`` (end id included) and ``start``
    (ids of all documents before it).  A null text is empty and has only its
    end id; a null id sorts first; rows with the same id follow each other in
    text order.  Each attempt of a task writes a file of its own, and the
    stored index names only those of the attempts that ended.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = shared_filesystem(folder)
        filesystem.create_dir(path, recursive=True)
        coder = encoder(tokenizer_file)
        name, rows, writer, sink = f"{uuid.uuid4().hex}.arrows", [], None, None
        end = np.array([end_id], coder.type)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    sink = filesystem.open_output_stream(f"{path}/{name}")
                    writer = SequenceWriter(sink, length, batch_rows, coder.type)
                ids = np.concatenate([np.frombuffer(coder.encode(text.as_py() or ""), coder.type), end])
                rows.append((name, doc_id, writer.add(ids), len(ids)))
        if writer is not None:
            writer.close()
            sink.close()
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, names=["file", "doc_id", "first", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = written(ordered.mapInArrow(write, INDEX_SCHEMA), "token-index")
    files = index.groupBy("file").agg(
        F.min("doc_id").alias("lowest"), F.count_if(F.col("doc_id").isNull()).alias("nulls"), F.sum("n_tokens").alias("n")
    )
    # One row per file: a running total of a few bytes for every hundred megabytes of text.
    before = Window.orderBy(F.col("nulls").desc(), "lowest").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return index.join(starts, "file").select(
        "file", "doc_id", "first", "n_tokens", (F.col("before") + F.col("first")).alias("start")
    )


def checksum_documents(index: DataFrame, folder: str) -> DataFrame:
    """Read the files back: ``index`` with ``ids_crc32``, the CRC-32 of each document's ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = shared_filesystem(folder)
        name = reader = None
        for batch in batches:
            sums = []
            for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(filesystem, f"{path}/{file}")
                value = 0
                for view in reader.span(first, n):
                    value = zlib.crc32(view.astype("<u4"), value)
                sums.append(value)
            yield batch.append_column("ids_crc32", pa.array(sums, pa.int64()))

    schema = ", ".join(f"{name} {kind}" for name, kind in index.dtypes) + ", ids_crc32 long"
    return index.sortWithinPartitions("file", "first").mapInArrow(read, schema)
