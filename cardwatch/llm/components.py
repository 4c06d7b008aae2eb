"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.scratch import written


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or its smaller) neighbours, and itself, to the least of its neighbours."""
    if large:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = sides.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if large else joined.where(F.col("b") != F.col("least"))
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not large:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it reaches, for every node of a link table ``a``, ``b``.

    Each round halves the distances and stores its links; the rounds end when
    the links no longer change.  Stars are aggregated before the shuffle, so a
    node with very many links does not slow a round.
    """
    links = written(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    state = None
    while True:
        links = written(_stars(_stars(links, large=True), large=False), "links")
        total = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if tuple(total) == state:
            break
        state = tuple(total)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
