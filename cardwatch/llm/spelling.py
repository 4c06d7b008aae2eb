"""Group spelling variants: words one edit apart, led to their most frequent form.

Letters are hashed to a few symbols.  A word's reduced form, and every string
one inserted, deleted or replaced symbol away from it, are looked up among the
reduced forms of the vocabulary; words found this way are compared in full.
Two words one edit apart have reduced forms at most one edit apart, so no
pair is missed, and unlike words rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.llm.scratch import written
from cardwatch.llm.shingles import mix

#: Letters of words: basic Latin, and U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
#: Symbols that letters are hashed to.
SYMBOLS = 8
#: Bits of the filter on reduced forms, 16 MB; with more forms than bits it lets most neighbours through.
FILTER_BITS = 1 << 27
#: Letters handled at once.
CHUNK = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def text_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id, word``: each maximal run of at least ``shortest`` letters, with only A-Z in lower case.

    Null texts have no words.
    """
    pattern = F.lit(f"[{LETTERS}]{{{shortest},}}")
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), pattern, F.lit(0))).alias("run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    low = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", upper, upper.lower())).otherwise(F.col("run"))
    return runs.select("doc_id", low.alias("word"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, and their symbols (from 1) as a matrix, in chunks."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        places = np.flatnonzero(lengths == n)
        for part in np.array_split(places, -(-len(places) * int(n) // CHUNK)):
            text = "".join(words.take(pa.array(part)).to_pylist())
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(len(part), n)
            yield part, (codes % SYMBOLS + 1).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(n, _BASE)]))


def _neighbourhood(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Keys of the reduced words and of all strings one edit away, a matrix for each kind of edit."""
    n = symbols.shape[1]
    powers = _powers(n)
    before = np.zeros((len(symbols), n + 1), np.uint64)
    np.cumsum(symbols * powers[:n], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    yield mix(whole)
    yield mix(before[:, :-1] + (whole - before[:, 1:]) * _INVERSE)
    moved = before + (whole - before) * _BASE
    for symbol in np.arange(1, SYMBOLS + 1, dtype=np.uint64):
        yield mix(whole + (symbol - symbols) * powers[:n])
        yield mix(moved + symbol * powers)


@F.arrow_udf(T.LongType())
def _reduced_key(words: pa.Array) -> pa.Array:
    """The key of each word's reduced form."""
    keys = np.zeros(len(words), np.uint64)
    for places, symbols in _by_length(words):
        keys[places] = next(_neighbourhood(symbols))[:, 0]
    return pa.array(keys.view(np.int64))


def _known_keys(vocabulary: DataFrame) -> np.ndarray:
    """One bit for each reduced form of the vocabulary; at most ``FILTER_BITS / 8`` bytes reach the driver."""
    bit = F.pmod("key", F.lit(FILTER_BITS))
    blocks = vocabulary.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").alias("block"))
    found = blocks.agg(F.expr("bitmap_construct_agg(bit % 32768)").alias("bits")).collect()
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found:
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _neighbours(known: np.ndarray):
    """A function from words to ``key, word``: the keys of each word's neighbourhood that the filter knows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, symbols in _by_length(batch.column(0)):
                rows, found = [], []
                for keys in _neighbourhood(symbols):
                    bit = keys & np.uint64(FILTER_BITS - 1)
                    row, column = np.nonzero(known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                    rows.append(row)
                    found.append(keys[row, column])
                row, key = np.concatenate(rows), np.concatenate(found)
                order = np.lexsort((key, row))
                row, key = row[order], key[order]
                # Several edits can give the same string, as when a letter is doubled.
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
                words = batch.column(0).take(pa.array(places[row[new]]))
                yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), words], names=["key", "word"])

    return find


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends.  Every round doubles the steps taken."""
    roots = written(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(
            roots.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each distinct word of a table with one row per occurrence.

    Words count from ``shortest`` code points and ``least`` occurrences ``n``
    on; null words do not.  ``n_near`` counts the words that differ by exactly
    one inserted, deleted or replaced code point.  ``form`` is the one of
    them with the most occurrences, the least in code-point order if equal,
    provided it has ``ratio`` times the word's; else it is null.  ``root`` is
    the end of the chain of forms, the word itself if it has none.  Other
    columns of ``words`` are left out; an empty table gives no rows.
    """
    if shortest < 1 or ratio < 2:
        raise ValueError("words need a letter, and forms at least twice the occurrences, or chains may not end")
    counts = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    vocabulary = written(counts.withColumn("key", _reduced_key("word")), "vocabulary")
    near = vocabulary.select("word").mapInArrow(_neighbours(_known_keys(vocabulary)), "key long, word string")
    pairs = near.join(vocabulary.select("key", F.col("word").alias("other"), "n"), "key")
    pairs = pairs.withColumn("edits", F.levenshtein("word", "other", 1)).where("edits >= 0")
    # A word finds itself too, so words without near ones keep their row.
    apart = F.col("edits") == 1
    best = F.min(F.when(apart, F.struct((-F.col("n")).alias("rank"), F.col("other").alias("form"))))
    found = pairs.groupBy("word").agg(
        F.max(F.when(~apart, F.col("n"))).alias("n"), F.count_if(apart).alias("n_near"), best.alias("best")
    )
    led = -F.col("best.rank") >= ratio * F.col("n")
    found = written(
        found.select(
            "word", "n", "n_near", F.when(led, F.col("best.form")).alias("form"), F.when(led, -F.col("best.rank")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = _last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
