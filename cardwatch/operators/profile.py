"""Profiles of the labelled table: size, label mix and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import LABEL, RAW_COLUMNS

SALTS = 64


def dataset_profile(txns: DataFrame) -> DataFrame:
    """One row: ``rows``, ``columns`` (raw columns, ``row_id`` excluded),
    ``frauds`` and ``fraud_pct`` over rows with a known label."""
    width = len([c for c in txns.columns if c != "row_id"])
    return txns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("frauds"),
        F.count(LABEL).alias("_known"),
    ).select(
        F.col("rows").cast("long"),
        F.lit(width).cast("int").alias("columns"),
        F.col("frauds").cast("long"),
        F.try_divide(F.col("frauds") * F.lit(100.0), F.col("_known").cast("double")).alias("fraud_pct"),
    )


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, null as its own group."""
    return df.groupBy(label).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def duplicate_records(txns: DataFrame, columns: list[str] = RAW_COLUMNS) -> DataFrame:
    """Groups of two or more rows with equal records under different ids.

    Grouping compares null with null and NaN with NaN, and treats 0.0 and
    -0.0 as equal (Spark normalizes floating keys).  The first stage groups
    by record and a salt taken from the row id, with map-side partial
    counts, so a record repeated by a large share of the table is still
    spread over many tasks; the second stage merges at most ``SALTS``
    partial rows per record.  Only groups with copies keep their id lists.
    """
    salt = F.pmod(F.xxhash64("row_id"), F.lit(SALTS))
    keys = [F.col(f"`{c}`") for c in columns]
    partial = txns.groupBy(*keys, salt.alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("row_id").alias("_first"),
        F.collect_list("row_id").alias("_ids"),
    )
    merged = partial.groupBy(*keys).agg(
        F.sum("_n").alias("copies"),
        F.min("_first").alias("first_row_id"),
        F.flatten(F.collect_list("_ids")).alias("_ids"),
    )
    return merged.filter(F.col("copies") >= 2).select(
        F.col("first_row_id").cast("long"),
        F.col("copies").cast("long"),
        F.array_sort("_ids").alias("row_ids"),
    )
