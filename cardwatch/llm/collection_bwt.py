"""Burrows-Wheeler order and common prefixes of many strings, built column by column.

Each round puts one more symbol before every string's current suffix and
inserts the longer suffixes into the sorted order of all shorter ones.  The
order is held as two columns, rewritten front to back each round in
external files: each suffix's first symbol with the place of the rest, which
is the inverse of the transform's symbol ranks, and the length of the prefix
it shares with the suffix before it.  Memory follows the collection's size.

A symbol is a word of several bytes.  A string is read once from each of its
first bytes, so that its suffixes from every byte are in the order, while
there are as many times fewer rounds as a word has bytes.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import numpy as np

#: The part of an entry that holds the place of the rest; the first symbol stands above it.
_REST = (1 << 32) - 1


class _Columns:
    """The two columns of one round in a pair of files."""

    def __init__(self, folder: Path, name: str, rows: int) -> None:
        self.entry = np.memmap(folder / f"{name}.entry", np.int64, "w+", shape=rows)
        self.common = np.memmap(folder / f"{name}.common", np.uint16, "w+", shape=rows + 1)


def _range_minima(values: np.ndarray, after: np.ndarray, upto: np.ndarray) -> np.ndarray:
    """The least value at positions ``after + 1`` to ``upto`` for every pair."""
    out = np.empty(len(after), values.dtype)
    # Two stretches of the greatest power of two that fits cover a range.
    power = np.frexp(upto - after)[1] - 1
    for p in range(int(power.max(initial=-1)) + 1):
        here = np.flatnonzero(power == p)
        out[here] = np.minimum(values[after[here] + 1], values[upto[here] + 1 - (1 << p)])
        values = np.minimum(values[: -(1 << p)], values[1 << p :])
    return out


def _symbols(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for the ``width`` bytes from each place, equal for equal bytes, and how often each number occurs."""
    words, step = np.frombuffer(text, np.uint8).astype(np.uint64), 1
    while step < width:
        words = words[:-step] << np.uint64(8 * step) | words[step:]
        step *= 2
    return np.unique(words, return_inverse=True, return_counts=True)[1:]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, whether the ``length`` bytes from each start also begin elsewhere in the collection."""
    width = next(w for w in (8, 4, 2, 1) if length % w == 0)
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    # One byte stands between strings, so that from every start one word runs across it.
    ends = np.cumsum(sizes + 1) - 1
    text = b"\0".join([*strings, b""])
    found = np.zeros(len(text), bool)
    if len(text) >= length:
        symbols, times = _symbols(text, width)
        # No repeated bytes hold a symbol that occurs once, so strings are cut there, as they are at their ends.
        inside = np.zeros((len(text) // width + 1) * width, bool)
        inside[: len(symbols)] = times[symbols] > 1
        across = ends[:, None] - np.arange(width)
        inside[across[across >= 0]] = False
        edges = np.flatnonzero(np.diff(inside.reshape(-1, width).T, axis=1, prepend=False, append=False))
        row, column = np.divmod(edges, len(inside) // width + 1)
        first, count = (row + width * column)[::2], np.diff(column)[::2]
        by_size = np.argsort(-count, kind="stable")[: np.count_nonzero(count >= length // width)]
        if len(by_size):
            _mark(found, symbols, first[by_size], count[by_size], width, length // width)
    return [found[end - n : end - min(n, length - 1)] for end, n in zip(ends.tolist(), sizes.tolist())]


def _mark(found: np.ndarray, symbols: np.ndarray, first: np.ndarray, count: np.ndarray, width: int, depth: int) -> None:
    """Mark where ``depth`` symbols start that also start elsewhere, in strings of ``count`` symbols, longest first."""
    m, total = len(first), int(count.sum()) + len(first)
    with tempfile.TemporaryDirectory(prefix="columns-") as folder:
        now, then = (_Columns(Path(folder), name, total) for name in "ab")
        # The empty suffixes come first; they end differently, so they share nothing.
        now.entry[:m] = -1 << 32
        now.common[: m + 1] = 0
        place, n = np.arange(m), m
        for column in range(1, int(count[0]) + 1):
            active = int(np.searchsorted(-count, -column, "right"))
            n = _insert(now, then, n, symbols[first[:active] + width * (count[:active] - column)], place)
            now, then = then, now
        # Follow each string from its whole to its shorter suffixes and note which share enough with a neighbour.
        entry, common = np.asarray(now.entry[:n]), np.asarray(now.common[: n + 1])
        for k in range(int(count[0]) - depth + 1):
            active = int(np.searchsorted(-count, -(depth + k), "right"))
            here = place[:active]
            found[first[:active] + width * k] = (common[here] >= depth) | (common[here + 1] >= depth)
            place[:active] = entry[here] & _REST


def _insert(now: _Columns, then: _Columns, n: int, symbols: np.ndarray, place: np.ndarray) -> int:
    """Add ``symbols`` before the suffixes at ``place``, in place."""
    entry, common = np.asarray(now.entry[:n]), np.asarray(now.common[: n + 1])
    k = len(symbols)
    added = symbols.astype(np.int64) << 32 | place[:k]
    order = np.argsort(added)
    added = added[order]
    symbol, old = added >> 32, added & _REST
    at = np.searchsorted(entry, added)

    # The neighbour before is the last new suffix if both fall into one gap, else the old one there.
    joined = np.concatenate([[False], (at[1:] == at[:-1]) & (symbol[1:] == symbol[:-1])])
    above, below = entry[at - 1], entry[np.minimum(at, n - 1)]
    before = np.where(joined, np.concatenate([[0], old[:-1]]), above & _REST)
    has_before = np.flatnonzero(joined | (above >> 32 == symbol))
    last = np.flatnonzero(np.concatenate([~joined[1:], [True]]) & (at < n) & (below >> 32 == symbol))
    least = _range_minima(
        common, np.concatenate([before[has_before], old[last]]), np.concatenate([old[has_before], below[last] & _REST])
    )
    shared = np.zeros(k, np.uint16)
    shared[has_before] = least[: len(has_before)] + 1
    common[at[last]] = least[len(has_before) :] + 1

    moved = np.repeat(np.arange(k + 1, dtype=np.int32), np.diff(at, prepend=0, append=n + 1))
    new = at + np.arange(k)
    kept = np.ones(n + k, bool)
    kept[new] = False
    then.entry[: n + k][kept] = entry + moved.take(entry & _REST)
    then.entry[new] = added + moved[old]
    then.common[: n + k][kept] = common[:n]
    then.common[new] = shared
    then.common[n + k] = 0
    place[k:] += moved[place[k:]]
    place[order] = new
    return n + k
