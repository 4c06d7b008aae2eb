"""Jobs with a stated result compared with reference SQL run by DuckDB.

Every job runs over the whole small table and over the odd copy, whose
nulls, NaNs, repeated rows and repeated keys exercise the edge rules.
"""

from __future__ import annotations

import pytest

from cardwatch.plans import labelled, messages, stored
from compare import assert_same

CASES = {
    "dataset_profile": (labelled.profile, labelled.DATASET_PROFILE_SQL),
    "class_distribution": (labelled.label_counts, labelled.CLASS_DISTRIBUTION_SQL),
    "scaler_fit": (labelled.scaler_fit, labelled.SCALER_FIT_SQL),
    "standardize_features": (labelled.standardize_features, labelled.STANDARDIZE_FEATURES_SQL),
    "feature_projection": (labelled.project_features, labelled.FEATURE_PROJECTION_SQL),
    "transaction_ids": (labelled.transaction_ids, labelled.TRANSACTION_IDS_SQL),
    "split_class_counts": (labelled.split_counts, labelled.SPLIT_CLASS_COUNTS_SQL),
    "balanced_class_distribution": (labelled.balanced_counts, labelled.BALANCED_CLASS_DISTRIBUTION_SQL),
    "duplicate_card_txns": (labelled.duplicates, labelled.DUPLICATE_CARD_TXNS_SQL),
    "repeated_transaction_ids": (messages.repeated_ids, messages.REPEATED_TRANSACTION_IDS_SQL),
    "threshold_prediction": (stored.threshold_prediction, stored.THRESHOLD_PREDICTION_SQL),
    "alert_label": (stored.alert_label, stored.ALERT_LABEL_SQL),
    "risk_level": (stored.risk_level, stored.RISK_LEVEL_SQL),
    "risk_level_counts": (stored.risk_level_counts, stored.RISK_LEVEL_COUNTS_SQL),
    "alert_counts_per_batch": (stored.alert_counts_per_batch, stored.ALERT_COUNTS_PER_BATCH_SQL),
    "latest_prediction_per_transaction": (
        stored.latest_prediction_per_transaction,
        stored.LATEST_PREDICTION_PER_TRANSACTION_SQL,
    ),
    "confusion_matrix": (stored.confusion_matrix, stored.CONFUSION_MATRIX_SQL),
    "accuracy_score": (stored.accuracy_score, stored.ACCURACY_SCORE_SQL),
    "precision_score": (stored.precision_score, stored.PRECISION_SCORE_SQL),
    "recall_score": (stored.recall_score, stored.RECALL_SCORE_SQL),
    "f1_score": (stored.f1_score, stored.F1_SCORE_SQL),
    "roc_auc": (stored.roc_auc, stored.ROC_AUC_SQL),
    "precision_recall_curve": (stored.precision_recall_curve, stored.PRECISION_RECALL_CURVE_SQL),
    "calibrate_probabilities": (stored.calibrate_probabilities, stored.CALIBRATE_PROBABILITIES_SQL),
    "log_loss": (stored.log_loss, stored.LOG_LOSS_SQL),
    "model_run_history": (stored.model_run_history, stored.MODEL_RUN_HISTORY_SQL),
    "best_model_run": (stored.best_model_run, stored.BEST_MODEL_RUN_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, tables_dir), tables_dir, sql)
