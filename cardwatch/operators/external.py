"""Scoring with a model that was trained outside the cluster, as a batched UDF.

Such a model is any Python object with ``predict_proba``.  It is stored as one
row of a model table.  For scoring, its bytes travel with the function, and
each worker process loads the object once; Spark then sends Arrow batches of
feature arrays, and the model scores each as one matrix.  A model must be
small (a fitted model, never data).  Loading one runs its code, so store only
models that you trust.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Row, SparkSession
from pyspark.sql import types as T


@dataclass
class HiddenLayerModel:
    """A network with one hidden layer: tanh units, then one output through the logistic function."""

    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: float

    @staticmethod
    def from_row(row: Row) -> HiddenLayerModel:
        """The network that was exported as plain numbers."""
        weights, bias, output = (np.array(row[c], float) for c in ("hidden_weights", "hidden_bias", "output_weights"))
        return HiddenLayerModel(weights, bias, output, float(row["output_bias"]))

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        """``(n, 2)`` class probabilities for an ``(n, features)`` matrix."""
        margin = np.tanh(x @ self.hidden_weights.T + self.hidden_bias) @ self.output_weights + self.output_bias
        p = 1 / (1 + np.exp(-margin))
        return np.column_stack([1 - p, p])


def save_model(spark: SparkSession, model, features: list[str], path: str) -> None:
    """Store an object with ``predict_proba`` and the features it takes, in their order."""
    row = (cloudpickle.dumps(model), list(features))
    spark.createDataFrame([row], "model binary, feature_cols array<string>").coalesce(1).write.parquet(path)


def load_scorer(spark: SparkSession, path: str, batch_size: int = 4096):
    """A stored model's features, and a function from their array to P(class 1)."""
    stored = spark.read.parquet(path).first()
    return stored["feature_cols"], model_udf(bytes(stored["model"]), len(stored["feature_cols"]), batch_size)


def model_udf(stored: bytes, n_features: int, batch_size: int = 4096):
    """A column function: feature array -> P(class 1) from the stored model's ``predict_proba``."""

    def load():
        model = pickle.loads(stored)  # once in each worker process

        def predict(x: np.ndarray) -> np.ndarray:
            proba = np.asarray(model.predict_proba(x))
            return proba[:, 1] if proba.ndim == 2 else proba

        return predict

    return predict_batch_udf(load, return_type=T.DoubleType(), batch_size=batch_size, input_tensor_shapes=[[n_features]])
