"""Standardization of Amount and Time: fit, apply, save and load.

Each column keeps its own statistics: the mean and the *population*
standard deviation of its non-null finite values, a deviation of 0 counting
as 1.  (Spark ML's ``StandardScaler`` uses the sample deviation and does
not centre by default, so it is not used.)  Fitting is one aggregation
with map-side partial aggregates; applying is plain column arithmetic with
the statistics as literals, so it runs unchanged on streams.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.functions.jsonfields import is_finite
from cardwatch.schema import SCALED

STATS_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType(), False),
        T.StructField("mean", T.DoubleType(), True),
        T.StructField("scale", T.DoubleType(), False),
    ]
)


def scaler_stats(df: DataFrame, columns: list[str] = list(SCALED)) -> DataFrame:
    """One row per column: ``column``, ``mean``, ``scale``.

    ``scale`` is the population deviation, 1 when it is 0 or undefined.
    """
    aggs = []
    for c in columns:
        x = F.when(is_finite(F.col(c)), F.col(c))
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs)
    pairs = []
    for c in columns:
        sd = F.col(f"s_{c}")
        scale = F.when(sd.isNull() | (sd == F.lit(0.0)), F.lit(1.0)).otherwise(sd)
        pairs.append(F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("mean"), scale.alias("scale")))
    return row.select(F.inline(F.array(*pairs)))


def fit_scaler(df: DataFrame, columns: list[str] = list(SCALED)) -> dict[str, tuple[float | None, float]]:
    """Statistics as ``{column: (mean, scale)}``; one small row reaches the driver."""
    return {r["column"]: (r["mean"], r["scale"]) for r in scaler_stats(df, columns).collect()}


def scaled_column(c: str, stats: dict[str, tuple[float | None, float]]) -> Column:
    """``(x - mean) / scale`` for a finite ``x``; null otherwise."""
    mean, scale = stats[c]
    if mean is None:
        return F.lit(None).cast("double")
    x = F.col(c)
    return F.when(is_finite(x), (x - F.lit(mean)) / F.lit(scale))


def standardize(df: DataFrame, stats: dict[str, tuple[float | None, float]]) -> DataFrame:
    """Add ``Amount_scaled`` and ``Time_scaled`` from the given statistics."""
    return df.withColumns({SCALED[c]: scaled_column(c, stats) for c in SCALED if c in stats})


def _literal(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def scaler_transformer(stats: dict[str, tuple[float | None, float]]) -> SQLTransformer:
    """A Spark ML stage that adds the scaled columns; it saves and runs on streams."""
    parts = []
    for c, out in SCALED.items():
        mean, scale = stats[c]
        if mean is None:
            parts.append(f"CAST(NULL AS DOUBLE) AS {out}")
            continue
        finite = f"(NOT isnan({c}) AND abs({c}) != CAST('Infinity' AS DOUBLE))"
        parts.append(
            f"CASE WHEN {finite} THEN ({c} - {_literal(mean)}) / {_literal(scale)} END AS {out}"
        )
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def save_scaler(spark: SparkSession, stats: dict[str, tuple[float | None, float]], path: str) -> None:
    """Write the statistics as a two-row table for scoring jobs."""
    rows = [(c, m, s) for c, (m, s) in stats.items()]
    spark.createDataFrame(rows, STATS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def load_scaler(spark: SparkSession, path: str) -> dict[str, tuple[float | None, float]]:
    """Read statistics written by ``save_scaler``."""
    return {r["column"]: (r["mean"], r["scale"]) for r in spark.read.parquet(path).collect()}
