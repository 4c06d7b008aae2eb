"""Byte-level BPE encoding and decoding with a segment tree of pair ranks.

The leaves of the tree hold the merge rank of each adjacent pair of
symbols; the root is the leftmost pair of lowest rank.  A merge changes
three leaves, each in logarithmic time, until no pair can merge.  Texts
repeat their words, so each worker process keeps the ids of the words it
has met, up to a fixed number.  The short words that some texts bring new are
merged together, as rows of one array: each step merges one pair of every word.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space that starts a piece; the split above never looks across such a start.
PIECES = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
#: Any other white space; texts that hold it are split in one go.
OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Words whose ids a worker remembers.
REMEMBERED = 400_000
#: Bytes of the longest words that are merged together, and characters of the texts whose new words are.
SHORT, TOGETHER = 16, 1 << 17

NONE = 1 << 62


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if visible in Latin-1, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


class Tokenizer:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocab, merges = stored["model"]["vocab"], stored["model"]["merges"]
        symbols = byte_symbols()
        byte_of = {s: bytes([b]) for b, s in enumerate(symbols)}
        self.byte_ids = [vocab[s] for s in symbols]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        # The same merges as columns, sorted by pair, for many words at once.
        self.pairs = np.array(sorted(self.merges), np.int64)
        found = [self.merges[pair] for pair in self.pairs.tolist()]
        self.ranks = np.array([rank for rank, _ in found], np.int32)
        self.merged = np.zeros(len(merges), np.int32)
        self.merged[self.ranks] = [k for _, k in found]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.token_bytes = [b""] * size
        for token, k in vocab.items():
            self.token_bytes[k] = b"".join(byte_of[c] for c in token)
        for token, k in self.special.items():
            self.token_bytes[k] = token.encode()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word: merge the leftmost pair of lowest rank until none is left."""
        ids = [self.byte_ids[b] for b in word]
        n = len(ids)
        if n < 2:
            return ids
        merges = self.merges
        width = 1 << (n - 2).bit_length() if n > 2 else 1
        tree = [NONE] * (2 * width)
        for i in range(n - 1):
            found = merges.get(ids[i] << 32 | ids[i + 1])
            if found:
                tree[width + i] = found[0] << 32 | i
        for k in range(width - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after = list(range(1, n + 1))
        before = list(range(-1, n - 1))
        find = merges.get
        while (root := tree[1]) != NONE:
            i = root & 0xFFFFFFFF
            j = after[i]
            k = after[j]
            ids[i] = merged = merges[ids[i] << 32 | ids[j]][1]
            ids[j] = -1
            after[i] = k
            value = NONE
            if k < n:
                before[k] = i
                if found := find(merged << 32 | ids[k]):
                    value = found[0] << 32 | i
                if tree[width + j] != NONE:
                    self._update(tree, width + j, NONE)
            self._update(tree, width + i, value)
            if i:
                h = before[i]
                found = find(ids[h] << 32 | merged)
                value = found[0] << 32 | h if found else NONE
                if tree[width + h] != value:
                    self._update(tree, width + h, value)
        return [k for k in ids if k >= 0]

    @staticmethod
    def _update(tree: list[int], at: int, value: int) -> None:
        """Set one leaf and the minima above it."""
        tree[at] = value
        while at > 1:
            other = tree[at ^ 1]
            at >>= 1
            if other < value:
                value = other
            if tree[at] == value:
                return
            tree[at] = value

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of ids, or the number of merges if there is none; ids below 0 stand for no symbol."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], len(self.merged)).astype(np.int32)

    def merge_together(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of words of 1 to ``SHORT`` bytes, as ``merge`` finds them."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.full((len(words), SHORT + 1), -1, np.int32)
        ids[np.arange(SHORT + 1) < sizes[:, None]] = np.array(self.byte_ids, np.int32)[np.frombuffer(b"".join(words), np.uint8)]
        done, rows = ids.copy(), np.arange(len(words))
        none, place = len(self.merged), np.arange(SHORT + 1)
        ranks = np.full(ids.shape, none, np.int32)
        if none:
            ranks[:, :-1] = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            more = least < none
            done[rows[~more]] = ids[~more]
            rows, ids, ranks, at, least = rows[more], ids[more], ranks[more], at[more], least[more]
            # The symbols after the pair move up by one place.
            moved = place > at[:, None]
            ids[:, :-1] = np.where(moved[:, :-1], ids[:, 1:], ids[:, :-1])
            ranks[:, :-1] = np.where(moved[:, :-1], ranks[:, 1:], ranks[:, :-1])
            row = np.arange(len(rows))
            ids[row, at] = self.merged[least]
            ranks[row, at] = self._pair_ranks(ids[row, at], ids[row, at + 1])
            inner = row[at > 0]
            ranks[inner, at[inner] - 1] = self._pair_ranks(ids[inner, at[inner] - 1], ids[inner, at[inner]])
        kept = done >= 0
        packed, ends = done[kept].astype("<u4").tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _meet(self, pieces: set[str]) -> None:
        """Remember the packed ids of ``pieces``."""
        new = pieces.difference(self.known)
        again = {p: self.older[p] for p in new if p in self.older}
        self.known.update(again)
        split = {p: WORDS.findall(p) for p in new if p not in again}
        words = set(itertools.chain.from_iterable(split.values())).difference(self.words)
        coded = [(w, raw) for w in words if len(raw := w.encode()) <= SHORT]
        met = dict(zip([w for w, _ in coded], self.merge_together([raw for _, raw in coded]))) if coded else {}
        for piece, parts in split.items():
            self.known[piece] = b"".join([met.get(w) or self._word(w) for w in parts])
        if len(self.words) + len(met) > REMEMBERED:
            self.words.clear()
        self.words.update(met)

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """``encode`` of each text; the new words of several texts are merged together."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size >= TOGETHER:
                yield from self._encode_held(held)
                held, size = [], 0
        yield from self._encode_held(held)

    def _encode_held(self, texts: list[str]) -> list[bytes]:
        plain = [not OTHER_SPACE.search(t) and not (self.special_split and "<" in t and self.special_split.search(t)) for t in texts]
        split = [PIECES.findall(t) if p else None for t, p in zip(texts, plain)]
        pieces = set().union(*[s for s in split if s])
        self._meet(pieces)
        known = self.known
        out = [self.encode(t) if s is None else b"".join([known[p] for p in s]) for t, s in zip(texts, split)]
        for piece in pieces:
            if len(piece) > 64:
                known.pop(piece, None)
        if len(self.known) >= REMEMBERED:
            self.older, self.known = self.known, {}
        return out

    def _learn(self, piece: str) -> bytes:
        """The packed ids of a piece not met lately; short ones are remembered, the older half forgotten in turn."""
        if (packed := self.older.get(piece)) is None:
            packed = b"".join([self._word(word) for word in WORDS.findall(piece)])
        if len(piece) <= 64:
            if len(self.known) >= REMEMBERED:
                self.older, self.known = self.known, {}
            self.known[piece] = packed
        return packed

    def _word(self, word: str) -> bytes:
        if (packed := self.words.get(word)) is None:
            ids = self.merge(word.encode())
            packed = struct.pack(f"<{len(ids)}I", *ids)
            if len(word) <= 32:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.special_split and "<" in text:
            parts = self.special_split.split(text)
            if len(parts) > 1:
                return b"".join(
                    self.special[p].to_bytes(4, "little") if k % 2 else self._plain(p) for k, p in enumerate(parts)
                )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if OTHER_SPACE.search(text):
            return self._learn(text)
        known, learn = self.known.get, self._learn
        return b"".join([known(p) or learn(p) for p in PIECES.findall(text)])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        table = self.token_bytes
        return b"".join([table[k] for k in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@functools.cache
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and worker process."""
    return Tokenizer(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col``: each whole text's ids, packed as little-endian unsigned 32-bit integers.

    A null text has no ids (an empty binary).  A column already named
    ``ids_col`` is replaced; all others pass through.
    """

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encoded = tokenizer(tokenizer_file).encode_all(t.as_py() or "" for t in texts)
        return pa.array(encoded, pa.binary())

    return docs.withColumn(ids_col, ids(F.col(text_col).cast("string")))


def decode_ids(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with ``text_col``: the text of the packed ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        decode = tokenizer(tokenizer_file).decode
        return pa.array([decode(k.as_py() or b"") for k in ids], pa.string())

    return docs.withColumn(text_col, text(F.col(ids_col)))
