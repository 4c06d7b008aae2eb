"""Jobs that join the labelled history, the live feed and the stored predictions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.ids import transaction_id
from cardwatch.operators import model as M
from cardwatch.operators.messages import encode_messages, latest_per_transaction
from cardwatch.operators.scoring import predictions_from_messages
from cardwatch.plans.labelled import valid_rows
from cardwatch.plans.messages import sent_messages
from cardwatch.plans.stored import stored_predictions
from cardwatch.plans.training import trained_run
from cardwatch.schema import LABEL, PREDICTION_SCHEMA, RAW_COLUMNS
from cardwatch.sources.messages import write_messages
from cardwatch.sources.store import new_folder
from cardwatch.sources.tables import read_if_there
from cardwatch.streaming.scoring import read_predictions, start_scoring_stream


def replay(history: DataFrame, pipeline: PipelineModel, folder: str, source: dict | None = None) -> DataFrame:
    """Send labelled rows through the live path and set each stored score beside the batch score.

    The rows are scaled by the pipeline's own first stage, published as
    messages, scored as a stream and stored, all below ``folder``; running it
    again there goes on where it stopped.  ``source`` may bound the
    micro-batches.  Returns ``row_id, transaction_id, stream_probability,
    batch_probability, Class``; a row that the stream lost would have a null score.
    """
    spark = history.sparkSession
    topic = os.path.join(folder, "topic")
    if read_if_there(spark, topic, "key binary, value binary").isEmpty():
        write_messages(encode_messages(pipeline.stages[0].transform(history)), {"path": topic})
    outputs = {name: os.path.join(folder, name) for name in ("predictions", "quarantine", "batches")}
    query = start_scoring_stream(
        spark, {"path": topic, **(source or {})}, pipeline, outputs, os.path.join(folder, "checkpoint"), trigger={"availableNow": True}
    )
    query.awaitTermination()
    stored = read_predictions(spark, outputs).select("transaction_id", F.col(M.PROB).alias("stream_probability"), LABEL)
    scored = M.score(pipeline, history.select("row_id", *RAW_COLUMNS), ["row_id"]).select(
        "row_id", transaction_id("row_id").alias("transaction_id"), F.col(M.PROB).alias("batch_probability")
    )
    return scored.join(stored, "transaction_id", "left").select(
        "row_id", "transaction_id", "stream_probability", "batch_probability", LABEL
    )


def replay_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled history replayed as a live feed, each stored score beside the batch score."""
    pipeline = PipelineModel.load(trained_run(spark, tables_dir).model_path)
    return replay(valid_rows(spark, tables_dir), pipeline, new_folder(spark, "replay"))


def backfill(messages: DataFrame, stored: DataFrame, scorer: PipelineModel, target: str) -> DataFrame:
    """Score the latest message of each transaction without a stored prediction and append the results to ``target``.

    ``target`` is a folder of the predictions table and counts as stored too,
    so a second run adds nothing.  Returns all rows of ``target``.
    """
    spark = messages.sparkSession
    added = read_if_there(spark, target, PREDICTION_SCHEMA)
    known = stored.select("transaction_id").unionByName(added.select("transaction_id")).distinct()
    missed = latest_per_transaction(messages).join(known, "transaction_id", "left_anti")
    stamp = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    predictions_from_messages(missed, scorer, stamp).write.mode("append").parquet(target)
    return read_if_there(spark, target, PREDICTION_SCHEMA)


def backfill_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions for the transactions that the live consumer missed, as added to the stored ones."""
    scorer = M.scaled_input_scorer(PipelineModel.load(trained_run(spark, tables_dir).model_path))
    target = new_folder(spark, "backfilled-predictions")
    return backfill(sent_messages(spark, tables_dir), stored_predictions(spark, tables_dir), scorer, target)
