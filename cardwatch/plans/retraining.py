"""Retraining with newly labelled live messages, and promotion of the better model."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.decisions import at_least
from cardwatch.operators import model as M
from cardwatch.operators.messages import latest_per_transaction
from cardwatch.operators.metrics import confusion_counts, exact_roc_auc, with_rates
from cardwatch.operators.sampling import stratified_split
from cardwatch.operators.smote import smote
from cardwatch.plans.labelled import prepare
from cardwatch.plans.messages import sent_messages
from cardwatch.plans.training import append_run_record, trained_run
from cardwatch.schema import FEATURES, LABEL, SEED, TRAINING_PARAMS
from cardwatch.sources.store import store_path
from cardwatch.sources.tables import read_if_there

COMPARISON_SCHEMA = (
    "model string, test_rows long, test_frauds long, tp long, fp long, fn long, tn long, "
    "precision double, recall double, f1 double, roc_auc double, promoted boolean"
)
PROMOTION_SCHEMA = "promoted_at timestamp, run_id string, model_path string"


def labelled_messages(messages: DataFrame) -> DataFrame:
    """``row_id``, features and label of each transaction's latest message, if that says fraud or legit.

    Row ids are negative, one for each partition and offset, so they never
    meet those of the labelled history.
    """
    known = latest_per_transaction(messages.where(F.col(LABEL).isin(0.0, 1.0)))
    partitions = (messages.agg(F.max("partition")).first()[0] or 0) + 1
    row_id = -(F.col("offset") * partitions + F.col("partition")) - 1
    return known.select(row_id.alias("row_id"), *FEATURES, F.col(LABEL).cast("int").alias(LABEL))


def compare(pipelines: dict[str, PipelineModel], test: DataFrame) -> dict[str, dict]:
    """Counts, rates and exact ROC-AUC of each scoring pipeline on scaled, labelled rows."""
    measured = {}
    for name, pipeline in pipelines.items():
        scored = M.score(M.scaled_input_scorer(pipeline), test, [LABEL])
        actual = F.col(LABEL) == 1
        rates = with_rates(confusion_counts(scored, actual, at_least(M.PROB, 0.5))).first().asDict()
        measured[name] = rates | exact_roc_auc(scored, actual, F.col(M.PROB)).first().asDict()
    return measured


def promoted_model(spark: SparkSession) -> str | None:
    """Location of the pipeline promoted last, or null before the first comparison."""
    promotions = read_if_there(spark, store_path(spark, "promotions"), PROMOTION_SCHEMA)
    last = promotions.orderBy(F.col("promoted_at").desc()).first()
    return last and last["model_path"]


def retrain(spark: SparkSession, tables_dir: str, messages: DataFrame, params: dict = TRAINING_PARAMS, seed: int = SEED) -> DataFrame:
    """Train on the history's training rows and four fifths of the labelled messages; compare on the rest.

    One row for the ``current`` model and one for the ``retrained`` one, both
    measured on the same unseen messages.  The one with the higher recall is
    promoted, the current one if equal.  The retrained pipeline is saved under
    its own run id with a run record.
    """
    started = dt.datetime.now(dt.timezone.utc)
    current = trained_run(spark, tables_dir, params, seed)
    history = prepare(spark, tables_dir, seed)
    # Several steps read the messages, which take long to decode.
    dealt = stratified_split(labelled_messages(messages.checkpoint()), seed).checkpoint()
    learned = history.train.unionByName(dealt.where("split = 'train'").drop("split"))
    fitted = M.fit_classifier(smote(learned, seed=seed).checkpoint(), params)
    run_id = uuid.uuid4().hex
    path = store_path(spark, "runs", run_id, "model")
    retrained = M.scoring_pipeline(history.stats, fitted)
    retrained.write().save(path)

    measured = compare({"current": current.pipeline, "retrained": retrained}, dealt.where("split = 'test'").drop("split"))
    append_run_record(spark, run_id, "retrained-from-feed", started, params, measured["retrained"], path)
    better = "retrained" if measured["retrained"]["recall"] > measured["current"]["recall"] else "current"
    chosen = (run_id, path) if better == "retrained" else (current.run_id, current.model_path)
    promotion = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), *chosen)], PROMOTION_SCHEMA)
    promotion.coalesce(1).write.mode("append").parquet(store_path(spark, "promotions"))
    rows = [
        (name, m["rows"], m["tp"] + m["fn"], *(m[c] for c in ("tp", "fp", "fn", "tn", "precision", "recall", "f1", "roc_auc")), name == better)
        for name, m in measured.items()
    ]
    return spark.createDataFrame(rows, COMPARISON_SCHEMA)


def retrain_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current model and one retrained with labelled live messages, compared on unseen messages."""
    return retrain(spark, tables_dir, sent_messages(spark, tables_dir))
