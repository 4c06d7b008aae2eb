"""Quality rules from robust multivariate outliers.

Every text gets a vector of transformed statistics.  For each language and
source a minimum-covariance-determinant estimate finds the centre and
spread of the bulk of its texts: each step keeps the ``CORE`` share of texts
nearest by Mahalanobis distance and estimates again from them, which never
enlarges the determinant.  The search has two starts, medians and plain
averages, and keeps the result with the smaller determinant.

Small groups say little by themselves.  So a group's estimate is a mean of its
own and its language's, and that of the language's own and all texts', where
the own one weighs as the group's size against ``WEIGHT``.  No size switches
anything: one more text changes an estimate a little.

Texts too far from the bulk are rejected.  All statistics and estimates are
DataFrame expressions.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.scratch import SPACES, written

#: Shortest text in words, and the largest percentage of repeated words, that pass the base rules.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Share of texts that each estimate rests on, and number of steps.
CORE, STEPS = 0.75, 4
#: Texts that weigh as much as the estimate of the larger group they belong to.
WEIGHT = 300
#: Most groups whose estimates are sent to every executor; more are joined by key.
MOST_SENT = 20_000
#: Distance, in spreads of the bulk, beyond which a text is rejected.
FARTHEST = 6.0

SYMBOLS = "#*$%&|<>"
MARKS = "!?=~^_+{}[]\\/@"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Statistics of a vector, with the least spread that each is given: a smaller one says nothing about quality.
FLOORS = {"word_length": 0.06, "symbols": 0.04, "marks": 0.04, "capitals": 0.03, "repeats": 0.12, "lines": 0.12}


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice."""

    def covered(windows: Column) -> Column:
        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = lambda x, k: F.get(s, k)["h"].eqNullSafe(x["h"])
            return F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])

        start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda acc, i: F.struct(i.alias("last"), (acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"))
        count = F.aggregate(F.sort_array(_let(pairs, repeated)), start, step, lambda acc: acc["n"])
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(F.lit(0).cast("long"))

    hashes = F.transform(
        F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w),
    )
    return _let(hashes, covered)


def text_statistics(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as a text without words.

    Words are runs of characters other than white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier line.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    counts = _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeat_words(w).alias("n_repeat_words")))
    by_line = _let(
        lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))
    )
    return F.struct(
        counts.alias("by_word"),
        by_line.alias("by_line"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        _count_of(text, MARKS).alias("n_marks"),
        _count_of(text, CAPITALS).alias("n_capitals"),
    )


def _vector() -> dict[str, Column]:
    """The transformed statistics, each near zero to one."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.log1p(F.col("n_symbols") / words),
        "marks": F.log1p(F.col("n_marks") / words),
        "capitals": F.log1p(F.col("n_capitals") / chars),
        "repeats": F.col("n_repeat_words") / words,
        "lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    }


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance of a row from its group's centre ``m_*``, with ``w_*`` the inverse Cholesky factor."""
    total = F.lit(0.0)
    for i, _ in enumerate(names):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"w_{i}_{j}") * (F.col(names[j]) - F.col(f"m_{j}"))
        total = total + part * part
    return total


def _estimate(core: DataFrame, names: list[str]) -> DataFrame:
    """Centre, inverse Cholesky factor and determinant of each group's rows, for each start."""
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = [F.count("*").alias("n"), *[F.sum(n).alias(f"s_{i}") for i, n in enumerate(names)]]
    sums += [F.sum(F.col(names[i]) * F.col(names[j])).alias(f"q_{j}_{i}") for i, j in pairs]
    own = written(core.groupBy("start", "lang_key", "group").agg(*sums), "quality-sums")
    columns = [c for c in own.columns if c[:2] in ("s_", "q_")]
    moments = [f"s_{i} / n AS m_{i}" for i in range(len(names))]
    moments += [f"q_{j}_{i} / n - (s_{i} / n) * (s_{j} / n) AS c_{j}_{i}" for i, j in pairs]
    measured = [f"m_{i}" for i in range(len(names))] + [f"c_{j}_{i}" for i, j in pairs]

    def blended(keys: list[str], wider: DataFrame | None) -> DataFrame:
        """Moments by ``keys``, each averaged with those of the group around it."""
        level = own.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in columns]).selectExpr(*keys, "n", *moments)
        if wider is None:
            return level.drop("n")
        around = wider.select(*keys[:-1], *[F.col(c).alias(f"around_{c}") for c in measured])
        mean = [f"(n * {c} + {WEIGHT} * around_{c}) / (n + {WEIGHT}) AS {c}" for c in measured]
        return level.join(around, keys[:-1]).selectExpr(*keys, *mean)

    table = blended(["start", "lang_key", "group"], blended(["start", "lang_key"], blended(["start"], None)))
    for i, name in enumerate(names):
        table = table.withColumn(f"c_{i}_{i}", F.greatest(f"c_{i}_{i}", F.lit(0.0)) + FLOORS[name] ** 2)
    return _factor(written(table, "covariances"), len(names))


def _factor(table: DataFrame, size: int) -> DataFrame:
    """Columns ``w_i_j``: the inverse of the lower Cholesky factor of the matrix in ``c_i_j``; and its log-determinant, halved."""
    factor: dict[tuple[int, int], str] = {}
    for j in range(size):
        square = F.col(f"c_{j}_{j}")
        for k in range(j):
            square = square - F.col(factor[j, k]) * F.col(factor[j, k])
        table = table.withColumn(f"l_{j}_{j}", F.sqrt(square))
        factor[j, j] = f"l_{j}_{j}"
        below = {}
        for i in range(j + 1, size):
            value = F.col(f"c_{i}_{j}")
            for k in range(j):
                value = value - F.col(factor[i, k]) * F.col(factor[j, k])
            below[f"l_{i}_{j}"] = value / F.col(factor[j, j])
            factor[i, j] = f"l_{i}_{j}"
        table = table.withColumns(below) if below else table
    for i in range(size):
        row = {f"w_{i}_{i}": 1 / F.col(f"l_{i}_{i}")}
        for j in range(i):
            value = F.lit(0.0)
            for k in range(j, i):
                value = value - F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}")
            row[f"w_{i}_{j}"] = value / F.col(f"l_{i}_{i}")
        table = table.withColumns(row)
    size_log = F.expr(" + ".join(f"ln(l_{i}_{i})" for i in range(size))).alias("spread")
    return table.select("start", "group", size_log, *[c for c in table.columns if c[:2] in ("m_", "w_")])


def judge_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the statistics of its text, ``base_failed``, ``distance`` and ``kept``.

    Texts that fail the base rules (too short, or mostly repeated) are out and
    take no part in the estimates; their distance is null.  A null language
    or source is a group of its own.  Rows with equal ids are judged alone.
    """
    stats = docs.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text_statistics(F.col("text")).alias("s")
    ).select("doc_id", "lang", "source", "s.by_word.*", "s.by_line.*", "s.word_chars", "s.n_symbols", "s.n_marks", "s.n_capitals")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = written(stats.withColumn("base_failed", failed), "text-statistics")
    names = list(FLOORS)
    # Keys that are never null: a source named "" and no source differ.
    keys = {"lang_key": F.to_json(F.struct("lang")), "group": F.to_json(F.struct("lang", "source"))}
    rows = written(stats.where(~F.col("base_failed")).withColumns(keys).withColumns(_vector()), "quality-vectors")

    medians = rows.groupBy("group").agg(*[F.percentile_approx(n, 0.5, 1000).alias(f"m_{i}") for i, n in enumerate(names)])
    start = {f"w_{i}_{j}": F.lit(1 / FLOORS[n] if i == j else 0.0) for i, n in enumerate(names) for j in range(i + 1)}
    plain = _estimate(rows.withColumn("start", F.lit(1)), names)
    first = medians.withColumns(start).withColumns({"start": F.lit(0), "spread": F.lit(0.0)})
    estimate = written(first.unionByName(plain), "estimates")
    few = estimate.count() <= MOST_SENT
    sent = F.broadcast if few else lambda df: df
    for _ in range(STEPS):
        placed = rows.join(sent(estimate), "group").select("start", "lang_key", "group", *names, _distance(names).alias("d"))
        edge = placed.groupBy("start", "group").agg(F.percentile_approx("d", CORE, 1000).alias("edge"))
        core = placed.join(sent(edge), ["start", "group"]).where(F.col("d") <= F.col("edge"))
        estimate = written(_estimate(core, names), "estimates")
    tightest = estimate.groupBy("group").agg(F.min(F.struct("spread", "start")).alias("best")).select("group", "best.start")
    estimate = written(estimate.join(tightest, ["group", "start"]), "estimates")

    distance = F.sqrt(_distance(names))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = rows.join(sent(estimate), "group").select(*counts, distance.alias("distance"), (distance <= FARTHEST).alias("kept"))
    out = stats.where("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(out)
