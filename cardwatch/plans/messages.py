"""Jobs over the transaction message log and publishing to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators.drift import distribution_distance
from cardwatch.operators.messages import encode_messages, latest_per_transaction, reject_reasons, repeated_transaction_ids
from cardwatch.operators.validation import decode_message_values, split_valid, validate_card_txns, validate_messages
from cardwatch.plans.labelled import whole_table_scaled
from cardwatch.schema import FEATURES, LABEL, MESSAGE_VALUE_FIELDS
from cardwatch.sources.messages import write_messages
from cardwatch.sources.store import new_folder
from cardwatch.sources.tables import read_messages, table_path


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored message log in Kafka's column layout."""
    return read_messages(spark, table_path(tables_dir, "txn_messages"))


def json_decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 33 typed value fields of each message and a corrupt flag."""
    decoded = decode_message_values(message_log(spark, tables_dir))
    return decoded.select("partition", "offset", *MESSAGE_VALUE_FIELDS, "corrupt")


def check_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each message may be scored, with reasons."""
    checked = validate_messages(message_log(spark, tables_dir))
    return checked.select("partition", "offset", "transaction_id", "valid", "errors")


def message_reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per rejection reason, and accepted ones."""
    return reject_reasons(message_log(spark, tables_dir))


def repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids sent more than once."""
    return repeated_transaction_ids(message_log(spark, tables_dir))


def sent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid messages with their decoded fields and the broker's ``timestamp``, ``partition`` and ``offset``."""
    log = message_log(spark, tables_dir).withColumn("_sent", F.col("timestamp"))
    valid = validate_messages(log).where("valid")
    return valid.select("transaction_id", *FEATURES, LABEL, F.col("_sent").alias("timestamp"), "partition", "offset")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of live messages have drifted from the labelled history."""
    history = split_valid(validate_card_txns(whole_table_scaled(spark, tables_dir)))[0]
    return distribution_distance(history, latest_per_transaction(sent_messages(spark, tables_dir)), FEATURES)


def publish_txn_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every labelled row as a keyed message, write them to a message
    folder, and return the written ``key, value`` pairs."""
    messages = encode_messages(whole_table_scaled(spark, tables_dir))
    folder = new_folder(spark, "messages")
    write_messages(messages, {"path": folder})
    return spark.read.parquet(folder).select("key", "value")


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the job above returns; tests compare the job with it.

REPEATED_TRANSACTION_IDS_SQL = """
SELECT decode(key) AS transaction_id, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS distinct_values,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM txn_messages WHERE key IS NOT NULL
GROUP BY key HAVING count(*) >= 2
"""
