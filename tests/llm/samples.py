"""Small document tables for the corpus tests, all of invented words."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, lang string, key string, n int, row string, part int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def texts() -> dict[int, str | None]:
    """Ids with odd texts, exact copies, near copies, shared passages and repeats within one text."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(60, 160)) for _ in range(30)]
    out = dict(enumerate(map(" ".join, base)))
    out |= {30 + k: " \t".join(base[0]) for k in range(12)}
    for k in range(12):
        near = list(base[1])
        near[3 * k + 2] = "Changed"
        out[50 + k] = " ".join(near)
    passage = " ".join(words(rng, 70))
    out |= {70 + k: " ".join([*words(rng, 40), passage, *words(rng, 40 + k)]) for k in range(10)}
    out |= {90: passage * 3, 91: "ab" * 400, 92: "x" * 900, 93: ("z\n" * 300) + passage}
    odd = [None, "", " \n\t ", "one", "One", "one two three four", "\u00a0a\u2003b\u0085 c\x1c d", "it's 12 3.4\r\n\r\n  caf\u00e9 \U0001f600", "\x00 a\x00"]
    out |= {100 + k: t for k, t in enumerate(odd)}
    out[120] = " ".join(words(rng, 40_000))
    out[121] = out[120] + " end"
    return out


def documents(spark: SparkSession, rows: dict[int, str | None]) -> DataFrame:
    """The rows as a table with columns whose names the operators also use."""
    data = [(k, t, [None, "web", "", "books"][k % 4], [None, "en"][k % 2], "k", 1, "r", 2) for k, t in rows.items()]
    return spark.createDataFrame(data, SCHEMA).repartition(5)


def by_id(df: DataFrame, key: str, *columns: str) -> dict:
    """The named columns of each row under its key; every key occurs once."""
    found = df.select(key, *columns).collect()
    out = {r[0]: tuple(r[1:]) for r in found}
    assert len(out) == len(found)
    return out
