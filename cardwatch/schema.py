"""Column names, schemas and fixed decision values shared by every job.

The model consumes 30 features in one fixed order: the 28 decorrelated
components, then the standardized amount, then the standardized time
(amount before time).  Every path that builds a feature vector takes the
order from ``FEATURES`` so training and scoring can never disagree.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 anonymised components, V1..V28, in numeric order.
COMPONENTS = [f"V{i}" for i in range(1, 29)]

# Raw numeric inputs of a labelled transaction, in table order.
RAW_INPUTS = ["Time", *COMPONENTS, "Amount"]

# Label column; 1 is fraud, 0 is legitimate.
LABEL = "Class"

# Raw columns of a labelled transaction, in table order (row_id excluded).
RAW_COLUMNS = [*RAW_INPUTS, LABEL]

# Columns that are standardized before scoring, and their output names.
SCALED = {"Amount": "Amount_scaled", "Time": "Time_scaled"}

# Model features in the order the model expects them: amount before time.
FEATURES = [*COMPONENTS, "Amount_scaled", "Time_scaled"]

# Fields a raw scoring request must carry, in the order errors are listed.
REQUEST_FIELDS = [*COMPONENTS, "Amount", "Time"]

# Decision thresholds on the fraud probability.
ALERT_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.8

# Labels written by the scorer.
FRAUD = "FRAUD"
LEGIT = "LEGIT"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
RISK_LEVELS = [HIGH, MEDIUM, LOW]

# Prefix of the message transaction id.
TXN_PREFIX = "txn_"

# Default seed of every pseudo-random choice (split, oversampling, trees).
SEED = 42

# Labelled transactions as ingested: an ingest id plus the raw columns.
CARD_TXN_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(c, T.DoubleType(), True) for c in RAW_INPUTS]
    + [T.StructField(LABEL, T.IntegerType(), True)]
)

# The JSON value of one transaction message: 33 nullable fields.
MESSAGE_VALUE_FIELDS = [*FEATURES, LABEL, "transaction_id", "timestamp"]
MESSAGE_VALUE_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType(), True) for c in FEATURES]
    + [
        T.StructField(LABEL, T.DoubleType(), True),
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("timestamp", T.DoubleType(), True),
    ]
)

# Raw message layout as a Kafka source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Stored stream predictions.
PREDICTION_COLUMNS = [
    "transaction_id",
    "fraud_probability",
    "prediction",
    "alert",
    LABEL,
    "processed_at",
]
PREDICTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("fraud_probability", T.DoubleType(), True),
        T.StructField("prediction", T.IntegerType(), True),
        T.StructField("alert", T.StringType(), True),
        T.StructField(LABEL, T.DoubleType(), True),
        T.StructField("processed_at", T.TimestampType(), True),
    ]
)

# Raw scoring requests: one JSON body per request.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Training parameters of the boosted-tree classifier.
TRAINING_PARAMS = {
    "n_estimators": 100,
    "max_depth": 6,
    "learning_rate": 0.1,
    "scale_pos_weight": 1.0,
    "use_label_encoder": False,
    "eval_metric": "logloss",
    "random_state": SEED,
}

# Stored training-run records.
RUN_PARAMS_TYPE = T.StructType(
    [
        T.StructField("n_estimators", T.IntegerType(), True),
        T.StructField("max_depth", T.IntegerType(), True),
        T.StructField("learning_rate", T.DoubleType(), True),
        T.StructField("scale_pos_weight", T.DoubleType(), True),
        T.StructField("use_label_encoder", T.BooleanType(), True),
        T.StructField("eval_metric", T.StringType(), True),
        T.StructField("random_state", T.IntegerType(), True),
    ]
)
RUN_METRICS_TYPE = T.StructType(
    [
        T.StructField(m, T.DoubleType(), True)
        for m in ["accuracy", "precision", "recall", "f1", "roc_auc"]
    ]
)
MODEL_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType(), False),
        T.StructField("experiment", T.StringType(), False),
        T.StructField("run_name", T.StringType(), True),
        T.StructField("started_at", T.TimestampType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("params", RUN_PARAMS_TYPE, False),
        T.StructField("metrics", RUN_METRICS_TYPE, True),
        T.StructField("feature_cols", T.ArrayType(T.StringType(), True), False),
        T.StructField("model_path", T.StringType(), True),
    ]
)

# Experiment that production runs are recorded under.
EXPERIMENT = "txn-risk"
