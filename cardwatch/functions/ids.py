"""Identifier and clock expressions of the message feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.schema import TXN_PREFIX


def transaction_id(row_id: Column | str = "row_id") -> Column:
    """``txn_`` followed by the row id in plain decimal, unpadded."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    return F.concat(F.lit(TXN_PREFIX), rid.cast("string"))


def epoch_seconds(ts: Column | None = None) -> Column:
    """Fractional epoch seconds of a timestamp; the query's start time if none.

    ``current_timestamp()`` is fixed once per query (once per micro-batch on
    a stream), so every row of one publication carries the same send time.
    """
    ts = F.current_timestamp() if ts is None else ts
    return F.unix_micros(ts.cast("timestamp")) / F.lit(1_000_000.0)
