"""Filter URLs by a list of hosts and path prefixes.

Each URL has a few canonical forms that a listed entry could equal: a
suffix of its host with a prefix of its path.  A blocked Bloom filter of
the list, whose bits for one entry all lie in one 64-bit word, drops nearly
all forms that are not listed; those that pass go to an exact hash join,
which removes the false positives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that an entry sets in its word.
BITS = 4
#: The filter has a word for every eight entries, and this many at most (32 MB).
MOST_WORDS = 1 << 22

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> Column:
    """The bits of an entry within its word."""
    steps = [F.shiftright(key, 6 * k + 20).bitwiseAND(F.lit(63)).cast("int") for k in range(BITS)]
    return reduce(lambda a, b: a.bitwiseOR(b), [F.call_function("shiftleft", F.lit(1).cast("long"), s) for s in steps])


def bloom_words(keys: DataFrame, words: int) -> DataFrame:
    """One row with ``words``, the filter of the hashes in column ``key`` as an array of 64-bit words."""
    spark = keys.sparkSession
    word = F.pmod("key", F.lit(words))
    marks = keys.select(word.alias("word"), _bits(F.col("key")).alias("bits"))
    every = spark.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    merged = marks.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return merged.agg(F.transform(ordered, lambda x: x["bits"]).alias("words"))


def match_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host
    and all subdomains of it if the URL's path starts with the rule's path;
    the longest fitting rule decides, then the first in text order.  Without
    one, ``rule`` is null and the verdict is ``default``.  A null URL, or one
    without ``://``, has an empty host and path.  Rules with a null host or
    path are ignored.
    """
    rule_path, rule_host = F.col("path"), F.translate("host", _UPPER, _LOWER)
    listed = rules.where(F.col("host").isNotNull() & F.col("path").isNotNull()).select(
        F.xxhash64(rule_host, rule_path).alias("key"),
        rule_host.alias("rule_host"),
        rule_path.alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.size(F.split(rule_host, r"\.")).alias("labels"),
        F.length(rule_path).alias("chars"),
    )
    # Shapes are pairs of small numbers: labels in a host and characters in a path.
    shapes = [(r["labels"], r["chars"], r["n"]) for r in listed.groupBy("labels", "chars").agg(F.count("*").alias("n")).collect()]
    entries = sum(n for _, _, n in shapes)
    words = min(MOST_WORDS, 1 << max(6, (entries // 8).bit_length()))
    urls = pages.select(
        "page_id",
        F.monotonically_increasing_id().alias("row"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    bloom = bloom_words(listed, words).scalar()

    def listed_form(labels: int, chars: int) -> Column:
        """The URL's form of one shape, null if its path is too short or the filter does not hold it."""
        host, path = F.substring_index("host", ".", -labels), F.substring("path", 1, chars)
        key = F.xxhash64(host, path)
        held = F.get(bloom, F.pmod(key, F.lit(words)).cast("int")).bitwiseAND(_bits(key)) == _bits(key)
        return F.when((F.length("path") >= chars) & held, F.struct(host.alias("h"), path.alias("p")))

    forms = [listed_form(labels, chars) for labels, chars, _ in shapes]
    possible = F.array_compact(F.array(*forms)) if forms else F.array().cast("array<struct<h:string,p:string>>")
    tried = urls.select("*", F.explode_outer(possible).alias("form"))
    found = tried.join(listed, (F.col("form.h") == F.col("rule_host")) & (F.col("form.p") == F.col("rule_path")), "left")
    text = F.concat("rule_host", "rule_path")
    # The least struct is the longest rule; a page without a rule has only nulls.
    best = F.min(F.when(text.isNotNull(), F.struct((-F.length(text)).alias("n"), text.alias("rule"), F.col("rule_verdict").alias("verdict"))))
    judged = found.groupBy("row", "page_id", "host", "path").agg(best.alias("best"))
    return judged.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
