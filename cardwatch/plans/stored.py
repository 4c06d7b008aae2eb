"""Jobs over stored predictions and training-run records."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import predictions as P
from cardwatch.operators.calibration import fit_calibration, outcomes_by_probability
from cardwatch.operators.runs import best_run, run_history
from cardwatch.sources.store import new_folder
from cardwatch.sources.tables import read_model_runs, read_stored_predictions, table_path


def stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predictions table; empty with the six columns when it is missing."""
    return read_stored_predictions(spark, table_path(tables_dir, "predictions"))


def recent_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest stored predictions."""
    return P.recent(stored_predictions(spark, tables_dir), 20)


def evaluate_stored_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, rates and exact ROC-AUC of labelled stored predictions."""
    return P.evaluate(stored_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled stored predictions per (actual, predicted) pair."""
    return P.stored_confusion_matrix(stored_predictions(spark, tables_dir))


def _rate(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return P.stored_rates(stored_predictions(spark, tables_dir)).select(F.col(name).cast("double"))


def accuracy_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the stored predictions on labelled rows."""
    return _rate(spark, tables_dir, "accuracy")


def precision_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud precision of the stored predictions."""
    return _rate(spark, tables_dir, "precision")


def recall_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud recall of the stored predictions."""
    return _rate(spark, tables_dir, "recall")


def f1_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud F1 of the stored predictions."""
    return _rate(spark, tables_dir, "f1")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC-AUC of stored probabilities."""
    return P.stored_roc_auc(stored_predictions(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned ROC-AUC of stored probabilities."""
    return P.stored_binned_roc_auc(stored_predictions(spark, tables_dir))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frauds caught and false alerts at every possible alert threshold."""
    return P.stored_threshold_curve(stored_predictions(spark, tables_dir))


def calibrate_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the map from stored probabilities to true fraud rates; return it at every stored probability."""
    outcomes = outcomes_by_probability(stored_predictions(spark, tables_dir)).persist()
    if outcomes.isEmpty():
        return outcomes.withColumn("calibrated", F.lit(None).cast("double"))
    folder = new_folder(spark, "calibration")
    fit_calibration(outcomes).save(folder)
    return IsotonicRegressionModel.load(folder).transform(outcomes)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class report of the stored predictions."""
    return P.stored_classification_report(stored_predictions(spark, tables_dir))


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean log-loss of stored probabilities."""
    return P.stored_log_loss(stored_predictions(spark, tables_dir))


def threshold_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored probability as a 0/1 prediction at 0.5."""
    return P.with_threshold(stored_predictions(spark, tables_dir))


def alert_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored probability as FRAUD or LEGIT."""
    return P.with_alert(stored_predictions(spark, tables_dir))


def risk_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored probability graded HIGH, MEDIUM or LOW."""
    return P.with_risk_level(stored_predictions(spark, tables_dir))


def round_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored probability rounded to four places."""
    return P.with_rounded(stored_predictions(spark, tables_dir), 4)


def risk_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, labelled rows and frauds per risk level."""
    return P.risk_level_counts(stored_predictions(spark, tables_dir))


def alert_counts_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch rows, alerts, frauds and alert rate."""
    return P.alert_counts_per_batch(stored_predictions(spark, tables_dir))


def latest_prediction_per_transaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current prediction per transaction id."""
    return P.latest_per_transaction(stored_predictions(spark, tables_dir))


def model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored training-run records."""
    return read_model_runs(spark, table_path(tables_dir, "model_runs"))


def model_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One flat row per stored training run."""
    return run_history(model_runs(spark, tables_dir))


def best_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished main-experiment run with the best recall."""
    return best_run(model_runs(spark, tables_dir))


# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the jobs above return; tests compare the jobs with it.

_P = "fraud_probability"


def _nan(x: str) -> str:
    # NaN tested on the text form: a Parquet scan may fold isnan() from column statistics.
    return f"(lower(CAST({x} AS VARCHAR)) LIKE '%nan')"


_AT_LEAST = "coalesce(CASE WHEN " + _nan("{p}") + " THEN false ELSE {p} >= {t} END, false)"
_RISK = (
    f"CASE WHEN {_AT_LEAST.format(p=_P, t=0.8)} THEN 'HIGH' "
    f"WHEN {_AT_LEAST.format(p=_P, t=0.5)} THEN 'MEDIUM' ELSE 'LOW' END"
)

THRESHOLD_PREDICTION_SQL = f"""
SELECT transaction_id, processed_at, {_P},
       CAST(CASE WHEN {_AT_LEAST.format(p=_P, t=0.5)} THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM predictions
"""

ALERT_LABEL_SQL = f"""
SELECT transaction_id, processed_at, {_P},
       CASE WHEN {_AT_LEAST.format(p=_P, t=0.5)} THEN 'FRAUD' ELSE 'LEGIT' END AS alert
FROM predictions
"""

RISK_LEVEL_SQL = f"""
SELECT transaction_id, processed_at, {_P}, {_RISK} AS risk_level FROM predictions
"""

RISK_LEVEL_COUNTS_SQL = f"""
WITH g AS (SELECT {_RISK} AS risk_level, Class FROM predictions),
     l AS (SELECT * FROM (VALUES ('HIGH'), ('MEDIUM'), ('LOW')) t(risk_level))
SELECT l.risk_level, CAST(count(g.risk_level) AS BIGINT) AS rows,
       CAST(count(g.Class) AS BIGINT) AS labelled,
       CAST(count(*) FILTER (WHERE g.Class = 1) AS BIGINT) AS frauds
FROM l LEFT JOIN g ON l.risk_level = g.risk_level
GROUP BY l.risk_level
"""

ALERT_COUNTS_PER_BATCH_SQL = """
SELECT processed_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE alert = 'FRAUD') AS BIGINT) AS alerts,
       CAST(count(*) FILTER (WHERE Class = 1) AS BIGINT) AS frauds,
       CAST(count(*) FILTER (WHERE alert = 'FRAUD') AS DOUBLE) / count(*) AS alert_rate
FROM predictions GROUP BY processed_at
"""

LATEST_PREDICTION_PER_TRANSACTION_SQL = f"""
SELECT transaction_id, {_P}, prediction, alert, Class, processed_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY processed_at DESC,
             CASE WHEN {_nan(_P)} THEN NULL ELSE {_P} END DESC NULLS LAST,
             Class DESC NULLS LAST) AS rn
  FROM predictions) WHERE rn = 1
"""

_CELLS = """
WITH l AS (SELECT CASE WHEN Class = 1 THEN 1 ELSE 0 END AS actual,
                  CASE WHEN prediction = 1 THEN 1 ELSE 0 END AS predicted
           FROM predictions WHERE Class IS NOT NULL),
     c AS (SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
                  count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn,
                  count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn FROM l)
"""

CONFUSION_MATRIX_SQL = _CELLS + """
SELECT CAST(a AS INTEGER) AS actual, CAST(p AS INTEGER) AS predicted, CAST(n AS BIGINT) AS rows
FROM c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(a, p),
     LATERAL (SELECT CASE WHEN a = 0 AND p = 0 THEN tn WHEN a = 0 THEN fp
                          WHEN p = 0 THEN fn ELSE tp END AS n)
"""

ACCURACY_SCORE_SQL = _CELLS + """
SELECT CAST(tp + tn AS DOUBLE) / nullif(tp + fp + fn + tn, 0) AS accuracy FROM c
"""

PRECISION_SCORE_SQL = _CELLS + """
SELECT coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), CAST(0 AS DOUBLE)) AS precision FROM c
"""

RECALL_SCORE_SQL = _CELLS + """
SELECT coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), CAST(0 AS DOUBLE)) AS recall FROM c
"""

F1_SCORE_SQL = _CELLS + """
SELECT coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), CAST(0 AS DOUBLE)) AS f1 FROM c
"""

_SCORED = f"""
WITH s AS (SELECT CASE WHEN Class = 1 THEN 1 ELSE 0 END AS y, {_P} AS p
           FROM predictions WHERE Class IS NOT NULL AND {_P} IS NOT NULL AND NOT {_nan(_P)})
"""

ROC_AUC_SQL = _SCORED + """,
     g AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
           FROM s GROUP BY p),
     r AS (SELECT pos, neg, sum(neg) OVER (ORDER BY p ROWS UNBOUNDED PRECEDING) AS cneg FROM g)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
            ELSE CAST(sum(pos * (cneg - neg / 2.0)) / (sum(pos) * sum(neg)) AS DOUBLE) END AS roc_auc
FROM r
"""

PRECISION_RECALL_CURVE_SQL = _SCORED + """,
     g AS (SELECT p + 0.0 AS p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
           FROM s GROUP BY p + 0.0),
     r AS (SELECT p, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM g WINDOW w AS (ORDER BY p DESC))
SELECT p AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(tp AS DOUBLE) / (tp + fp) AS precision,
       coalesce(CAST(tp AS DOUBLE) / nullif((SELECT sum(pos) FROM g), 0), CAST(0 AS DOUBLE)) AS recall
FROM r
"""

# The best non-decreasing rate at i is the greatest, over starts up to i, of the least mean from there to i or later.
CALIBRATE_PROBABILITIES_SQL = f"""
WITH counts AS (
    SELECT fraud_probability + 0.0 AS p, count(*) AS n, count(*) FILTER (Class = 1) AS k
    FROM predictions WHERE Class IS NOT NULL AND fraud_probability IS NOT NULL AND NOT {_nan("fraud_probability")}
    GROUP BY fraud_probability + 0.0),
summed AS (SELECT *, sum(n) OVER (ORDER BY p) AS n_upto, sum(k) OVER (ORDER BY p) AS k_upto FROM counts),
means AS (
    SELECT b.p, b.n, b.k, min((b.k_upto - a.k_upto + a.k) / (b.n_upto - a.n_upto + a.n)) OVER (
        PARTITION BY a.p ORDER BY b.p ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS least
    FROM summed a JOIN summed b ON a.p <= b.p)
SELECT p AS fraud_probability, CAST(n AS BIGINT) AS rows, CAST(k AS BIGINT) AS frauds, CAST(max(least) AS DOUBLE) AS calibrated
FROM means GROUP BY p, n, k
"""

LOG_LOSS_SQL = _SCORED + """
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg(CASE WHEN y = 1 THEN -ln(greatest(least(p, 1 - 1e-15), 1e-15))
                ELSE -ln(1 - greatest(least(p, 1 - 1e-15), 1e-15)) END) AS log_loss
FROM s
"""

MODEL_RUN_HISTORY_SQL = """
SELECT run_id, experiment, run_name, started_at, status,
       params.n_estimators AS n_estimators, params.max_depth AS max_depth,
       params.learning_rate AS learning_rate,
       metrics.accuracy AS accuracy, metrics.precision AS precision, metrics.recall AS recall,
       metrics.f1 AS f1, metrics.roc_auc AS roc_auc
FROM model_runs
"""

BEST_MODEL_RUN_SQL = """
SELECT run_id, run_name, started_at, metrics.recall AS recall, metrics.roc_auc AS roc_auc, model_path
FROM model_runs
WHERE experiment = 'txn-risk' AND status = 'FINISHED' AND metrics.recall IS NOT NULL
ORDER BY metrics.recall DESC, metrics.roc_auc DESC NULLS LAST, started_at DESC, run_id
LIMIT 1
"""
