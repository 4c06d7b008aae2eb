"""Hourly traffic, alerts and missed frauds, kept up to date by a stream.

A message counts in the hour it was sent, however late it arrives, so an
hour is never closed.  Each micro-batch stores its counts per hour and
transaction, then adds up the hours it touched from all stored counts; that
keeps the number of distinct transactions exact without any state in memory.
Both are written under the batch's number.  A batch that is replayed after a
failure replaces what its first attempt left, so no message counts twice.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.functions.decisions import threshold_prediction
from cardwatch.operators import model as M
from cardwatch.operators.predictions import PROB, is_fraud
from cardwatch.operators.validation import validate_messages
from cardwatch.schema import LABEL
from cardwatch.sources.messages import message_table_source, read_message_stream
from cardwatch.sources.store import new_folder
from cardwatch.sources.tables import read_if_there

COUNTS = ["messages", "alerts", "frauds", "missed"]
_COUNTED = "hour timestamp, transaction_id string, messages long, alerts long, frauds long, missed long, batch_id long, day date"
_HOURS = "hour timestamp, messages long, transactions long, alerts long, frauds long, missed long, batch_id long"
#: Seconds from 1970 to the year 10000; later send times can't be dates.
_LAST_SECOND = 253_402_300_800


def send_hour(sent: Column, received: Column) -> Column:
    """Start of the UTC hour of ``sent`` (epoch seconds), or of the timestamp ``received`` if that is no usable number."""
    seconds = F.when(F.abs(sent) < F.lit(_LAST_SECOND), sent.cast("double")).otherwise(F.unix_seconds(received).cast("double"))
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def count_transactions(messages: DataFrame, scorer: PipelineModel) -> DataFrame:
    """Valid messages, alerts, frauds and missed frauds per hour of sending and transaction."""
    valid = validate_messages(messages.withColumn("_received", F.col("timestamp"))).where("valid")
    timed = valid.withColumn("hour", send_hour(F.col("timestamp"), F.col("_received")))
    alert, fraud = threshold_prediction(F.col(PROB)) == 1, F.coalesce(is_fraud(), F.lit(False))
    return M.score(scorer, timed, ["hour", "transaction_id", LABEL]).groupBy("hour", "transaction_id").agg(
        F.count("*").alias("messages"), F.count_if(alert).alias("alerts"), F.count_if(fraud).alias("frauds"), F.count_if(fraud & ~alert).alias("missed")
    )


def start_hourly_monitor(
    spark: SparkSession, source: dict, pipeline: PipelineModel, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the hours in ``output`` up to date; the folder belongs to this ``checkpoint`` alone."""
    scorer = M.scaled_input_scorer(pipeline)
    counted = os.path.join(output, "transactions")

    def write(batch: DataFrame, batch_id: int) -> None:
        new = count_transactions(batch, scorer).withColumn("day", F.to_date("hour"))
        place = os.path.join(counted, f"batch_id={batch_id}")
        new.write.mode("overwrite").partitionBy("day").parquet(place)
        stored = read_if_there(batch.sparkSession, counted, _COUNTED).where(F.col("batch_id") <= batch_id)
        touched = stored.where(F.col("batch_id") == batch_id).select("day", "hour").distinct()
        hours = stored.join(touched, ["day", "hour"], "left_semi").groupBy("hour").agg(
            F.count_distinct("transaction_id").alias("transactions"), *[F.sum(c).alias(c) for c in COUNTS]
        )
        # One file, so that readers see all hours of a batch or none.
        hours.repartition(1).write.mode("overwrite").parquet(os.path.join(output, "hours", f"batch_id={batch_id}"))

    stream = read_message_stream(spark, source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"processingTime": "1 minute"})).start()


def read_hours(spark: SparkSession, output: str) -> DataFrame:
    """The newest counts of every hour with a valid message."""
    stored = read_if_there(spark, os.path.join(output, "hours"), _HOURS)
    columns = ["messages", "transactions", "alerts", "frauds", "missed"]
    return stored.groupBy("hour").agg(F.max_by(F.struct(*columns), "batch_id").alias("x")).select("hour", "x.*")


def hourly_fraud_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic, alerts and missed frauds per hour of the whole message log, read as a stream."""
    from cardwatch.plans.training import trained_run

    pipeline = PipelineModel.load(trained_run(spark, tables_dir).model_path)
    folder = new_folder(spark, "hourly")
    output = os.path.join(folder, "output")
    start_hourly_monitor(
        spark, message_table_source(tables_dir), pipeline, output, os.path.join(folder, "checkpoint"), {"availableNow": True}
    ).awaitTermination()
    return read_hours(spark, output)
