"""How far two samples of the same features have drifted apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.running import running_totals


def distribution_distance(history: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """``feature, history_rows, live_rows, drift``, one row per feature.

    ``drift`` is the two-sample Kolmogorov-Smirnov distance: the greatest
    difference, over all values, between the shares of both samples at or
    below the value.  It is exact, and null if a sample has no rows.  Values
    are finite numbers.  Equal values of a feature are counted before the
    shuffle.
    """
    entries = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).alias("value")) for i, c in enumerate(features)])
    sides = [
        df.select(F.inline(entries)).select("at", "value", F.lit(h).alias("h"), F.lit(1 - h).alias("l")) for df, h in ((history, 1), (live, 0))
    ]
    values = sides[0].unionByName(sides[1]).groupBy("at", "value").agg(F.sum("h").alias("h"), F.sum("l").alias("l"))
    summed = running_totals(values, ["at", "value"], ["h", "l"])
    # Totals run over all features; what earlier features hold is the least total less its own count.
    ends = summed.groupBy("at").agg(
        *[F.min(F.col(f"{c}_upto") - F.col(c)).alias(f"{c}_before") for c in "hl"], *[F.sum(c).alias(f"{c}_rows") for c in "hl"]
    )
    share = {c: F.try_divide(F.col(f"{c}_upto") - F.col(f"{c}_before"), F.col(f"{c}_rows")) for c in "hl"}
    apart = summed.join(F.broadcast(ends), "at").groupBy("at").agg(
        F.max("h_rows").alias("history_rows"), F.max("l_rows").alias("live_rows"), F.max(F.abs(share["h"] - share["l"])).alias("drift")
    )
    names = history.sparkSession.createDataFrame(list(enumerate(features)), "at int, feature string")
    return names.join(apart, "at", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("history_rows", "live_rows")], "drift"
    )
