"""Building and summarizing transaction messages.

Messages have the layout a Kafka source delivers: ``key`` and ``value``
bytes plus topic, partition, offset and broker timestamp.  Encoding is one
projection (``to_json`` over a struct of the value fields), so a table of
any size is published by a plain write with no driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.ids import epoch_seconds, transaction_id
from cardwatch.functions.jsonfields import is_json_object, json_type, parse_object
from cardwatch.operators.validation import validate_messages
from cardwatch.schema import FEATURES, LABEL

SALTS = 64


def message_value(send_time: Column | None = None) -> Column:
    """The JSON value of a scaled labelled row, as UTF-8 bytes.

    Fields in order: V1..V28, Amount_scaled, Time_scaled, Class as a
    double, transaction_id and timestamp (send time, epoch seconds).  Null
    fields are left out of the object.  Non-finite numbers are written as
    the tokens ``NaN`` and ``Infinity``, which never decode as finite.
    """
    fields = [F.col(c).cast("double").alias(c) for c in FEATURES]
    fields.append(F.col(LABEL).cast("double").alias(LABEL))
    fields.append(F.col("transaction_id"))
    fields.append(epoch_seconds(send_time).alias("timestamp"))
    return F.encode(F.to_json(F.struct(*fields)), "UTF-8")


def encode_messages(scaled: DataFrame, send_time: Column | None = None) -> DataFrame:
    """One ``key, value`` message per scaled labelled row.

    ``scaled`` has ``row_id``, V1..V28, Amount_scaled, Time_scaled and Class.
    The key is the UTF-8 transaction id ``txn_<row_id>``.
    """
    with_id = scaled.withColumn("transaction_id", transaction_id("row_id"))
    return with_id.select(
        F.encode(F.col("transaction_id"), "UTF-8").alias("key"),
        message_value(send_time).alias("value"),
    )


def repeated_transaction_ids(messages: DataFrame) -> DataFrame:
    """Ids held by two or more messages: count, distinct values, first and last time.

    The key decodes as UTF-8.  A hot key (one sender re-sending its first
    record) can hold a large share of all messages, so values are first
    reduced per (id, value hash salt) with map-side partial aggregation; the
    distinct count is then exact because equal values share a salt.  Null
    values count as one value.
    """
    keyed = messages.filter(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("transaction_id"),
        "value",
        "timestamp",
    )
    salt = F.pmod(F.xxhash64(F.coalesce(F.col("value"), F.lit(b"").cast("binary"))), F.lit(SALTS))
    partial = keyed.groupBy("transaction_id", salt.alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"),
        (F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))).alias("_d"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return (
        partial.groupBy("transaction_id")
        .agg(
            F.sum("_n").cast("long").alias("messages"),
            F.sum("_d").cast("long").alias("distinct_values"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .filter(F.col("messages") >= 2)
    )


def latest_per_transaction(messages: DataFrame) -> DataFrame:
    """Each transaction id's latest message by timestamp, then partition, then offset; columns unchanged.

    The rank limit applies before the shuffle, so an id that is sent very
    often brings one row from each task.
    """
    newest = Window.partitionBy("transaction_id").orderBy(*[F.col(c).desc() for c in ("timestamp", "partition", "offset")])
    return messages.withColumn("_rank", F.row_number().over(newest)).where("_rank = 1").drop("_rank")


def reject_reasons(messages: DataFrame) -> DataFrame:
    """Messages per rejection reason, plus ``accepted`` for valid ones."""
    checked = validate_messages(messages).select("valid", "errors")
    reasons = checked.select(
        F.explode(
            F.when(F.col("valid"), F.array(F.lit("accepted"))).otherwise(F.col("errors"))
        ).alias("reason")
    )
    return reasons.groupBy("reason").agg(F.count(F.lit(1)).cast("long").alias("messages"))


def fraud_flag(value: Column) -> Column:
    """1 when the value is one JSON object whose Class is a number other than 0.

    A missing, null, string or NaN Class counts as 0, as does a value that is
    not an object.
    """
    text = value.cast("string")
    parsed = parse_object(text, [], [LABEL])
    obj = is_json_object(text)
    kind = json_type(parsed[LABEL])
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    number = F.try_variant_get(parsed[LABEL], "$", "double")
    hit = obj & numeric & ~F.isnan(number) & (number != F.lit(0.0))
    return F.coalesce(hit, F.lit(False)).cast("int")


def totals(messages: DataFrame) -> DataFrame:
    """One row: every message record counted, and those carrying a fraud label."""
    return messages.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.coalesce(F.sum(fraud_flag(F.col("value"))), F.lit(0)).cast("long").alias("frauds"),
    )
