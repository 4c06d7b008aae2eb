"""Rows each input holds back from the model, per input and reason.

Every scoring and training path quarantines the rows that fail its checks
before they reach the model: labelled rows on ingest, request bodies before
request scoring, and message values before stream scoring.  This job applies
the same checks to all three inputs and counts the held-back rows per reason,
so an operator can see what the quarantines hold without reading them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.validation import validate_card_txns, validate_messages, validate_requests
from cardwatch.sources.tables import read_card_txns, read_messages, read_requests, table_path

# Input tables with the check that guards each one before scoring.
_CHECKS = (
    ("card_txns", read_card_txns, validate_card_txns),
    ("score_requests", read_requests, validate_requests),
    ("txn_messages", read_messages, validate_messages),
)


def quarantined_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (held-back row, reason): ``source, reason``."""
    parts = [
        check(read(spark, table_path(tables_dir, name)))
        .filter(~F.col("valid"))
        .select(F.lit(name).alias("source"), F.explode("errors").alias("reason"))
        for name, read, check in _CHECKS
    ]
    return reduce(DataFrame.unionByName, parts)


def quarantine_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, reason, rows``: held-back rows per input and failed check.

    A row that fails several checks counts once under each of them.  The
    grouping has a handful of keys, so partial aggregation before the shuffle
    leaves one small row per key and task however skewed the reasons are.
    """
    return (
        quarantined_reasons(spark, tables_dir)
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
