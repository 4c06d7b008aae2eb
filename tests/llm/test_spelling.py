"""Spelling variants compared with a search of all pairs; the words are made up."""

from __future__ import annotations

import random

import plain
import pytest
from samples import by_id

from cardwatch.llm import spelling


def _variants(rng: random.Random, word: str) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abcdé")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


def _table(spark, words):
    return spark.createDataFrame([(w, 1, 2, "f") for w in words], "word string, n int, key int, form string").repartition(5)


def test_variants_equal_a_search_of_all_pairs(spark):
    rng = random.Random(3)
    words: list[str | None] = [None, None, "", "", "short", "short", "x" * 3000, "x" * 3000, "x" * 3001, "x" * 3001]
    for _ in range(25):
        word = "".join(rng.choice("abcdé") for _ in range(rng.randint(6, 12)))
        words += [word] * rng.choice([2, 30, 400])
        for _ in range(6):
            word = _variants(rng, word)
            words += [word] * rng.choice([1, 2, 3, 40])
    # A chain of three forms, and two equally frequent forms of one word.
    words += ["letters"] * 2000 + ["lettess"] * 150 + ["lettss"] + ["lettesss"] * 9 + ["cabbage"] * 50 + ["cabbagf"] * 50 + ["cabbagg"] * 2
    found = spelling.spelling_variants(_table(spark, words))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = by_id(found, "word", "form", "root", "n", "n_near", "form_n")
    assert rows == plain.spellings(words)
    assert rows["lettesss"][:2] == ("lettess", "letters") and rows["cabbagg"][0] == "cabbage"


def test_no_words_and_endless_chains(spark):
    assert spelling.spelling_variants(_table(spark, ["word"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling.spelling_variants(_table(spark, ["word"]), ratio=1)


def test_words_of_texts(spark):
    texts = [None, "", "Straße ÉCOLEMAT écolemat", "a1bcdefghi,JKLMNOP\u0178jklmnop", "x" * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in spelling.text_words(rows).collect())
    assert found == [(2, "Écolemat"), (2, "écolemat"), (3, "bcdefghi"), (3, "jklmnop"), (3, "jklmnop"), (4, "x" * 50)]
