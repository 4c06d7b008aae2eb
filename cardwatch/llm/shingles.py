"""Hashes of word shingles, computed on whole arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.Generator(np.random.PCG64(20240607))
#: A random number for each byte, and odd multipliers for the words of a shingle.
_BYTES = _RANDOM.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_WORDS = _RANDOM.integers(0, 1 << 63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {1: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the power of 0 to ``n - 1``, modulo 2 ** 64."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        size = 1 << max(12, n.bit_length())
        held = np.full(size, base, np.uint64)
        held[0] = 1
        held = np.multiply.accumulate(held)
        _powers[base] = held
    return held[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    text = np.frombuffer(b"".join(words), np.uint8)
    # A word's sum starts at the power of its place, which the inverse power takes out again.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[text] * _powers_of(_BASE, len(text)), dtype=np.uint64)])
    starts = np.concatenate([[0], ends[:-1]])
    inverse = pow(_BASE, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * _powers_of(inverse, len(text) + 1)[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: list[bytes], size: int = 5) -> np.ndarray:
    """One hash per run of ``size`` words in order; a shorter text has one for all its words, an empty one none."""
    hashes = word_hashes(words)
    size = min(size, len(words))
    if not size:
        return hashes
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total += hashes[k : k + n] * _WORDS[k]
    return mix(total)


def text_shingles(text: str | None, size: int = 5) -> np.ndarray:
    """The sorted distinct shingles of a text with A-Z in lower case; ASCII white space separates words."""
    return np.unique(shingle_hashes((text or "").encode().lower().split(), size))
