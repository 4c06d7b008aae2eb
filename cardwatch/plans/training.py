"""Training the fraud model end to end, and the jobs that use the trained run.

``train`` runs validate -> stratified split -> scaling fitted on the
training split -> SMOTE on the training split -> boosted trees -> hold-out
evaluation, then saves one scoring pipeline (scaling, assembly and model)
under the run id and appends a run record.  Evaluation outputs (confusion
matrix, per-class report, log-loss per round, hold-out scores) are written
beside the model.

Jobs that need "the model of this table" reuse its last run.  The registry of
runs in the store is keyed by the table's contents, the parameters and the
seed, so a changed table is never answered by a model of the old one,
whatever its files are called.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.decisions import at_least, threshold_prediction
from cardwatch.operators import model as M
from cardwatch.operators.metrics import (
    classification_report,
    confusion_counts,
    confusion_matrix,
    exact_roc_auc,
    with_rates,
)
from cardwatch.operators.smote import smote
from cardwatch.operators.validation import split_valid, validate_card_txns
from cardwatch.plans.labelled import Prepared, card_txns, prepare
from cardwatch.schema import (
    EXPERIMENT,
    FEATURES,
    LABEL,
    MODEL_RUN_SCHEMA,
    RAW_COLUMNS,
    SEED,
    TRAINING_PARAMS,
)
from cardwatch.sources.store import ensure_checkpoint_dir, store_path
from cardwatch.sources.tables import read_if_there

# Runs trained by this process: they still have the fitted pipeline in memory.
_FITTED: dict[tuple[str, str], "TrainedRun"] = {}

REGISTRY_SCHEMA = "run_id string, model_path string, summary string"


@dataclass
class TrainedRun:
    """A finished training run: ids, locations and the in-memory pipeline."""

    run_id: str
    folder: str
    model_path: str
    pipeline: PipelineModel
    summary: dict

    def table(self, name: str) -> str:
        return os.path.join(self.folder, name)


def contents_key(table: DataFrame, params: dict, seed: int) -> str:
    """A key of the table's rows in any order, the parameters and the seed; one pass over the table."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(table.columns)])
    seen = table.agg(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.sum(F.xxhash64(row).cast("decimal(38,0)"))).first()
    return hashlib.sha256(json.dumps([*map(str, seen), params, seed], sort_keys=True).encode()).hexdigest()


def train(
    spark: SparkSession,
    tables_dir: str,
    params: dict = TRAINING_PARAMS,
    seed: int = SEED,
    run_name: str = "gbt-smote",
) -> TrainedRun:
    """Train, evaluate and save one run over ``card_txns`` in ``tables_dir``."""
    ensure_checkpoint_dir(spark)
    run_id = uuid.uuid4().hex
    folder = store_path(spark, "runs", run_id)
    started = dt.datetime.now(dt.timezone.utc)

    # Quarantine: invalid rows with their reasons, kept beside the run.
    _, rejected = split_valid(validate_card_txns(card_txns(spark, tables_dir)))
    rejected.write.mode("overwrite").parquet(os.path.join(folder, "quarantine"))

    prep: Prepared = prepare(spark, tables_dir, seed)
    balanced = smote(prep.train, k=5, seed=seed).checkpoint()
    gbt = M.fit_classifier(balanced, params)
    pipeline = M.scoring_pipeline(prep.stats, gbt)
    model_path = os.path.join(folder, "model")
    pipeline.write().overwrite().save(model_path)

    scored_path = os.path.join(folder, "test_scores")
    M.score(pipeline, prep.test_raw, ["row_id", LABEL]).write.mode("overwrite").parquet(scored_path)
    scored = spark.read.parquet(scored_path)

    actual = F.col(LABEL) == 1
    counts = confusion_counts(scored, actual, at_least(M.PROB, 0.5))
    confusion_matrix(counts).write.mode("overwrite").parquet(os.path.join(folder, "confusion_matrix"))
    classification_report(counts).write.mode("overwrite").parquet(os.path.join(folder, "classification_report"))
    losses = M.logloss_by_round(gbt, prep.test)
    spark.createDataFrame(
        [(i + 1, v) for i, v in enumerate(losses)], "round int, log_loss double"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "logloss_by_round"))

    rates = with_rates(counts).first()
    auc = exact_roc_auc(scored, actual, F.col(M.PROB)).first()["roc_auc"]
    train_rows = balanced.count()
    summary = {
        "run_id": run_id,
        "train_rows": int(train_rows),
        "test_rows": int(rates["rows"]),
        "test_frauds": int(rates["tp"] + rates["fn"]),
        "accuracy": rates["accuracy"],
        "precision": rates["precision"],
        "recall": rates["recall"],
        "f1": rates["f1"],
        "roc_auc": auc,
    }
    append_run_record(spark, run_id, run_name, started, params, summary, model_path)
    return TrainedRun(run_id, folder, model_path, pipeline, summary)


def append_run_record(spark, run_id, run_name, started, params, summary, model_path) -> None:
    """Add one finished run with its parameters and metrics to the run records."""
    metrics = tuple(summary[m] for m in ("accuracy", "precision", "recall", "f1", "roc_auc"))
    p = params
    record = (
        run_id,
        EXPERIMENT,
        run_name,
        started,
        "FINISHED",
        (
            int(p["n_estimators"]),
            int(p["max_depth"]),
            float(p["learning_rate"]),
            float(p["scale_pos_weight"]),
            bool(p["use_label_encoder"]),
            str(p["eval_metric"]),
            int(p["random_state"]),
        ),
        metrics,
        list(FEATURES),
        model_path,
    )
    runs = store_path(spark, "model_runs")
    spark.createDataFrame([record], MODEL_RUN_SCHEMA).coalesce(1).write.mode("append").parquet(runs)


def _train_and_register(spark: SparkSession, tables_dir: str, key: str, params: dict, seed: int) -> TrainedRun:
    run = train(spark, tables_dir, params, seed)
    entry = spark.createDataFrame([(run.run_id, run.model_path, json.dumps(run.summary))], REGISTRY_SCHEMA)
    entry.coalesce(1).write.mode("overwrite").json(store_path(spark, "trained", key))
    _FITTED[spark.sparkContext.applicationId, key] = run
    return run


def trained_run(
    spark: SparkSession, tables_dir: str, params: dict = TRAINING_PARAMS, seed: int = SEED, fitted_here: bool = False
) -> TrainedRun:
    """The last run trained on the table's present contents with these parameters; trains one if there is none.

    With ``fitted_here`` the run's pipeline is the one that was fitted, still in
    memory, not a copy loaded from the store.
    """
    key = contents_key(card_txns(spark, tables_dir), params, seed)
    if run := _FITTED.get((spark.sparkContext.applicationId, key)):
        return run
    known = None if fitted_here else read_if_there(spark, store_path(spark, "trained", key), REGISTRY_SCHEMA, "json").first()
    if known is None:
        return _train_and_register(spark, tables_dir, key, params, seed)
    path = known["model_path"]
    return TrainedRun(known["run_id"], os.path.dirname(path), path, PipelineModel.load(path), json.loads(known["summary"]))


SUMMARY_COLUMNS = "run_id string, train_rows bigint, test_rows bigint, test_frauds bigint, " \
    "accuracy double, precision double, recall double, f1 double, roc_auc double"


def train_fraud_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a new run, make it the table's current one, and return its summary row."""
    key = contents_key(card_txns(spark, tables_dir), TRAINING_PARAMS, SEED)
    s = _train_and_register(spark, tables_dir, key, TRAINING_PARAMS, SEED).summary
    cols = [c.split()[0] for c in SUMMARY_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(s[c] for c in cols)], SUMMARY_COLUMNS)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out rows with their fraud probability from the trained model."""
    run = trained_run(spark, tables_dir)
    return spark.read.parquet(run.table("test_scores")).select(
        "row_id", F.col(LABEL).cast("int"), M.PROB
    )


def logloss_by_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out log-loss after each boosting round."""
    return spark.read.parquet(trained_run(spark, tables_dir).table("logloss_by_round"))


def predict_card_txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid labelled row scored with the saved pipeline."""
    run = trained_run(spark, tables_dir)
    pipeline = PipelineModel.load(run.model_path)
    valid, _ = split_valid(validate_card_txns(card_txns(spark, tables_dir)))
    scored = M.score(pipeline, valid.select("row_id", *RAW_COLUMNS), ["row_id"])
    return scored.select("row_id", M.PROB, threshold_prediction(M.PROB).alias("prediction"))


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores from the pipeline in memory and from its saved copy, side by side.

    Both copies score the same input in one projection (the reloaded
    stages work on renamed columns), so no join is needed.
    """
    run = trained_run(spark, tables_dir, fitted_here=True)
    reloaded = PipelineModel.load(run.model_path)
    valid, _ = split_valid(validate_card_txns(card_txns(spark, tables_dir)))
    rows = valid.select("row_id", *RAW_COLUMNS)
    before = M.score(run.pipeline, rows, ["row_id", *RAW_COLUMNS]).withColumnRenamed(M.PROB, "before")
    after = M.score(reloaded, before, ["row_id", "before"]).withColumnRenamed(M.PROB, "after")
    return after.select("row_id", "before", "after")
