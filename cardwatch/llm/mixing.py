"""Mix sources to target weights along a time-varying curriculum.

Every source gets a share of the training words by weight, at most
``MOST_REPEATS`` times its own size.  Its weight may rise or fall during
training: integrating that schedule gives the share of its words due by any
time, and inverting the integral gives each document the time at which its
words are due.  Sorting by that time puts the documents in training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.scratch import written

#: Weights by source in code point order, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How a source's weight changes over training, in the same order: +1 grows from nothing, -1 fades to nothing.
SLOPES = (-0.5, 0.0, 0.5)
#: Words of the mix as a multiple of all words.
SHARE = 1.5
#: Times that a document may be taken.
MOST_REPEATS = 2
#: Ranges of the shuffle order within a source; running totals are kept per range, so no task holds a source.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    bare = F.coalesce(text.cast("string"), F.lit(""))
    return F.regexp_count(bare, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target`` and ``slope`` from rows of ``source`` and ``size``.

    Shares follow the weights.  Sources that would exceed their limit stop at
    it and the rest share the excess by weight, which ends at the level where
    each source has the smaller of its limit and its weight's share.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (order % len(values) + 1).cast("int"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.select("source", "source_size", pick(WEIGHTS).alias("weight"), pick(SLOPES).alias("slope"))
    limit = F.col("source_size") * float(MOST_REPEATS)
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    levels = sources.withColumn("limit", limit).withColumn("level", level)
    stops = F.col("limit") <= F.col("level") * F.col("weight")
    # The first source that does not stop has the shared level; those after it, ties included, compute lower ones.
    shared = F.max(F.when(~stops, F.col("level"))).over(everything)
    target = F.when(stops, F.col("limit")).otherwise(F.least(F.col("limit"), shared * F.col("weight")))
    return levels.select("source", "source_size", target.alias("target"), "slope")


def due_time(share: Column, slope: Column) -> Column:
    """When a source has given ``share`` of its words, with a weight of ``1 + slope * (2 t - 1)`` at time ``t``.

    The integral is ``t + slope * (t * t - t)``; this is its inverse on 0 to 1.
    """
    linear = 1 - slope
    return F.when(share <= 0, 0.0).otherwise(2 * share / (linear + F.sqrt(linear * linear + 4 * slope * share)))


def plan_mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``times``.

    ``times`` has a training time between 0 and 1 for each copy taken.  A
    source's documents follow each other in a seeded random order, again from
    the first after the last, until its target is reached; a copy counts if
    its middle word lies before the target.  Null or empty texts have size 0
    and are never taken.  Rows with equal ids are told apart by size only.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    source = F.col("source").cast("string")
    sizes = written(
        docs.select("doc_id", source.alias("source"), word_count(F.col("text")).alias("size"), order.alias("order")),
        "document-sizes",
    )
    # A join key that is never null: a source named "" and no source differ.
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), F.col("source")))
    sizes = sizes.withColumns({"key": key, "range": F.shiftrightunsigned("order", 64 - (RANGES - 1).bit_length())})
    earlier = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sizes.groupBy("key", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.select("key", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("before"))
    targets = source_targets(sizes).withColumn("key", key).drop("source")
    inside = Window.partitionBy("key", "range").orderBy("order", "doc_id", "size")
    placed = sizes.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    placed = placed.join(ranges.join(targets, "key"), ["key", "range"])
    middle = F.col("before") + F.col("inside") - F.col("size") / 2
    times = [
        F.when((F.col("size") > 0) & (at < F.col("target")), due_time(at / F.col("target"), F.col("slope")))
        for at in (middle + F.col("source_size") * k for k in range(MOST_REPEATS))
    ]
    taken = F.array_compact(F.array(*times))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.alias("times"))


def in_training_order(rows: DataFrame, time: str = "time") -> DataFrame:
    """``rows`` range-partitioned and sorted by training time; equal times, and rows without one, are spread by id."""
    spread = F.xxhash64("doc_id")
    return rows.repartitionByRange(time, spread).sortWithinPartitions(time, spread)


def mix(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus in training order: every taken copy of a document as a row with the columns of ``docs``.

    Rows that share an id are taken equally often.
    """
    plan = plan_mix(docs, seed).where(F.size("times") > 0).dropDuplicates(["doc_id"])
    plan = written(plan.select(F.col("doc_id").alias("__id"), F.col("times").alias("__times")), "mix-plan")
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("__id"))).withColumn("__time", F.explode("__times"))
    return in_training_order(taken, "__time").select(*[taken[c] for c in docs.columns])
