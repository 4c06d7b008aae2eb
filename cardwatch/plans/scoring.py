"""On-demand scoring of raw requests, and scoring with an outside model.

Raw requests carry unscaled ``Amount`` and ``Time``.  They are validated
first (rejected requests are written to a quarantine with their reasons
and never reach the model), then scored by the full saved pipeline, whose
first stage scales each column with its own training statistics.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import external
from cardwatch.operators import model as M
from cardwatch.operators.features import feature_array
from cardwatch.operators.scoring import request_decisions
from cardwatch.operators.validation import validate_messages, validate_requests
from cardwatch.plans.messages import message_log
from cardwatch.plans.training import trained_run
from cardwatch.schema import REQUEST_FIELDS
from cardwatch.sources.store import new_folder
from cardwatch.sources.tables import read_requests, table_path


def score_requests(requests: DataFrame, pipeline: PipelineModel, quarantine: str | None = None) -> DataFrame:
    """Validate and score raw requests; write rejected ones to ``quarantine``.

    Returns ``request_id, prediction, fraud_probability, alert,
    risk_level`` for every valid request; a repeated body scores the same.
    """
    checked = validate_requests(requests)
    if quarantine is not None:
        checked.filter(~F.col("valid")).select("request_id", "received_at", "body", "errors").write.mode(
            "overwrite"
        ).parquet(quarantine)
    valid = checked.filter(F.col("valid")).select("request_id", *REQUEST_FIELDS)
    return request_decisions(M.score(pipeline, valid, ["request_id"]))


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_requests(spark, table_path(tables_dir, "score_requests"))


def check_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``request_id, valid, errors`` for every raw request."""
    return validate_requests(requests_table(spark, tables_dir)).select("request_id", "valid", "errors")


def score_raw_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every valid raw request with the saved training pipeline."""
    run = trained_run(spark, tables_dir)
    pipeline = PipelineModel.load(run.model_path)
    out = new_folder(spark, "requests")
    scored = score_requests(requests_table(spark, tables_dir), pipeline, os.path.join(out, "quarantine"))
    scored.write.mode("overwrite").parquet(os.path.join(out, "scored"))
    return spark.read.parquet(os.path.join(out, "scored"))


def score_with_external_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score valid messages with the newest classifier that was trained outside the cluster.

    ``partition, offset, transaction_id, fraud_probability``.  The exported
    network is stored as a model and loaded from there, as any object with
    ``predict_proba`` can be; it takes the features in its own order.
    """
    exported = spark.read.parquet(table_path(tables_dir, "outside_models")).orderBy(F.col("model_id").desc()).first()
    path = new_folder(spark, "outside-model")
    external.save_model(spark, external.HiddenLayerModel.from_row(exported), exported["feature_cols"], path)
    features, probability = external.load_scorer(spark, path)
    valid = validate_messages(message_log(spark, tables_dir)).filter(F.col("valid"))
    return valid.select("partition", "offset", "transaction_id", probability(feature_array(features)).alias(M.PROB))
