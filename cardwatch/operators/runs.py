"""Training-run records: flattening, choosing the best run, appending new runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import EXPERIMENT


def run_history(runs: DataFrame) -> DataFrame:
    """One row per run with its main parameters and metrics flattened."""
    return runs.select(
        "run_id",
        "experiment",
        "run_name",
        "started_at",
        "status",
        F.col("params.n_estimators").alias("n_estimators"),
        F.col("params.max_depth").alias("max_depth"),
        F.col("params.learning_rate").alias("learning_rate"),
        *[F.col(f"metrics.{m}").alias(m) for m in ("accuracy", "precision", "recall", "f1", "roc_auc")],
    )


def best_run(runs: DataFrame, experiment: str = EXPERIMENT) -> DataFrame:
    """The finished run of ``experiment`` with the highest recall.

    Ties go to the higher ROC-AUC (null lowest), then the later start, then
    the smaller run id.  ``orderBy`` then ``limit(1)`` plans as a top-k in
    each task followed by one small merge, never a global sort.
    """
    eligible = runs.filter(
        (F.col("experiment") == F.lit(experiment))
        & (F.col("status") == F.lit("FINISHED"))
        & F.col("metrics.recall").isNotNull()
    )
    return eligible.select(
        "run_id",
        "run_name",
        "started_at",
        F.col("metrics.recall").alias("recall"),
        F.col("metrics.roc_auc").alias("roc_auc"),
        "model_path",
    ).orderBy(
        F.col("recall").desc(),
        F.col("roc_auc").desc_nulls_last(),
        F.col("started_at").desc(),
        F.col("run_id").asc(),
    ).limit(1)
