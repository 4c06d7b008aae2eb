"""Plain-Python versions of the corpus operators' results, for small inputs."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SPACE = re.compile(r"[\x20\x09-\x0D]")


def removed_bytes(docs: dict, length: int) -> dict:
    """Per id: size, removed bytes, removed runs and digest of the rest, for strings of ``length`` found twice."""
    raw = {k: (t or "").encode() for k, t in docs.items()}
    count = Counter(b[i : i + length] for b in raw.values() for i in range(len(b) - length + 1))
    out = {}
    for k, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if count[b[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[k] = (len(b), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def text_counts(text: str | None) -> tuple:
    """Words, their characters, symbols, repeated lines, words in repeated windows, and whether the base rules fail."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    n, again = len(words), len(inside)
    failed = n < 50 or 100 * again > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again, failed


def exact_groups(docs: list[tuple]) -> dict:
    """Per id: the id kept, group size, whether this one is kept, digest of the text without white space."""
    groups = defaultdict(list)
    for k, t in docs:
        groups[SPACE.sub("", t or "")].append((-len(t or ""), k))
    return {
        k: (min(g)[1], len(g), k == min(g)[1], hashlib.sha256(bare.encode()).hexdigest())
        for bare, g in groups.items()
        for _, k in g
    }


def token_rows(docs: dict, tokenizer) -> dict:
    """Per id, in ascending order: ids before it, ids with the end id 0, and their CRC-32."""
    start, out = 0, {}
    for k in sorted(docs):
        ids = np.array([*tokenizer.encode(docs[k] or "", add_special_tokens=False).ids, 0], "<u4")
        out[k] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    return out


def shingles(text: str | None) -> frozenset:
    """Distinct runs of five words in lower case, or the whole sequence where there are fewer."""
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))


def near_components(docs: dict, percent: int = 75) -> dict:
    """Per id: set size and the smallest id reachable over links of at least ``percent`` similarity."""
    sets = {k: shingles(t) for k, t in docs.items()}
    parent = {k: k for k in docs}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    holders = defaultdict(list)
    for k, s in sets.items():
        for x in s:
            holders[x].append(k)
    for k, s in sets.items():
        for other, common in Counter(o for x in s for o in holders[x] if o > k).items():
            if 100 * common >= percent * (len(s) + len(sets[other]) - common):
                a, b = sorted((root(k), root(other)))
                parent[b] = a
    return {k: (len(sets[k]), root(k)) for k in docs}


def archived_pages(pages: list[tuple]) -> dict:
    """Per page: payload size, SHA-1, record type and the page a revisit refers to."""
    last = {}
    for k, html in pages:
        raw = (html or "").encode()
        last[raw] = max(k, last.get(raw, k))
    out = {}
    for k, html in pages:
        raw = (html or "").encode()
        revisit = len(raw) >= 1000 and last[raw] != k
        out[k] = (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", last[raw] if revisit else None)
    return out


def url_verdict(url: str | None, rules: list[tuple], default: str = "allow") -> tuple:
    """Host, path, rule and verdict of one URL."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, default)))


def one_edit_apart(a: str, b: str) -> bool:
    """One code point inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def spellings(words: list[str | None], shortest: int = 7, least: int = 2, ratio: int = 10) -> dict:
    """Per word: form, root, n, near words and the form's n, comparing all pairs."""
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= shortest and c >= least}
    near = {w: [v for v in n if one_edit_apart(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= ratio * n[w]}
    out = {}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out[w] = (form.get(w), root, n[w], len(near[w]), n.get(form.get(w)))
    return out


def vector_codes(rows: list[tuple], parts: int, size: int, rounds: int, scale: int = 4096) -> tuple[dict, list]:
    """Per id: code and squared error, with the codebooks, by full searches in whole numbers."""
    kept = {k: [int(np.floor(scale * float(x))) for x in v] for k, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {k: [v[p * width : (p + 1) * width] for p in range(parts)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:size]] for p in range(parts)]

    def nearest(x: list[int], book: list[list[int]]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(x, y)), e) for e, y in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = defaultdict(list)
            for v in cut.values():
                groups[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else y for e, y in enumerate(book)]
    found = {k: [nearest(x, books[p]) for p, x in enumerate(v)] for k, v in cut.items()}
    return {k: (bytes(e for _, e in v), sum(d for d, _ in v)) for k, v in found.items()}, books


def share_a_passage(a: str, b: str, least: int = 50) -> bool:
    """Whether any stretch of ``least`` words or more, in equal order, agrees in three quarters of its words."""
    a, b = a.lower().split(), b.lower().split()
    for shift in range(least - len(b), len(a) - least + 1):
        same = [x == y for x, y in zip(a[max(shift, 0) :], b[max(-shift, 0) :])]
        sums = [0]
        for agrees in same:
            sums.append(sums[-1] + (1 if agrees else -3))
        lowest = sums[0]
        for k in range(least, len(sums)):
            lowest = min(lowest, sums[k - least])
            if sums[k] >= lowest:
                return True
    return False
