"""A plain-Python copy of a saved boosted-tree model, to stand for one trained elsewhere."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


@dataclass
class TreeEnsemble:
    """Binary boosted trees: ``p = sigmoid(2 * sum(w_t * leaf_t(x)))``.

    Arrays are indexed ``[tree, node]``; a leaf has ``left == -1``.  A row
    goes left when ``x[feature] <= threshold``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    weights: np.ndarray
    depth: int

    def margin(self, x: np.ndarray) -> np.ndarray:
        n = x.shape[0]
        trees = self.feature.shape[0]
        rows = np.arange(n)[:, None]
        cols = np.arange(trees)[None, :]
        idx = np.zeros((n, trees), dtype=np.int64)
        for _ in range(self.depth):
            left = self.left[cols, idx]
            leaf = left < 0
            if leaf.all():
                break
            feat = np.where(leaf, 0, self.feature[cols, idx])
            go_left = x[rows, feat] <= self.threshold[cols, idx]
            nxt = np.where(go_left, left, self.right[cols, idx])
            idx = np.where(leaf, idx, nxt)
        return (self.value[cols, idx] * self.weights[None, :]).sum(axis=1)

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        """``(n, 2)`` class probabilities for an ``(n, features)`` matrix."""
        p = 1.0 / (1.0 + np.exp(-2.0 * self.margin(np.asarray(x, dtype=np.float64))))
        return np.column_stack([1.0 - p, p])

    @staticmethod
    def from_saved_gbt(spark: SparkSession, pipeline_path: str) -> "TreeEnsemble":
        """Read the tree stage of a saved scoring pipeline.

        Only the model's nodes reach the driver: trees times nodes, bounded
        by ``2 ** (depth + 1)`` per tree, independent of the data size.
        """
        stage = f"{pipeline_path}/stages/*GBTClassifi*"
        nodes = (
            spark.read.parquet(f"{stage}/data")
            .toDF("treeID", "nodeData")
            .select(
                "treeID",
                F.col("nodeData.id").alias("id"),
                F.col("nodeData.prediction").alias("value"),
                F.col("nodeData.leftChild").alias("left"),
                F.col("nodeData.rightChild").alias("right"),
                F.col("nodeData.split.featureIndex").alias("feature"),
                F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
            )
            .toPandas()
        )
        # Columns are (tree id, tree metadata, weight); some versions store them unnamed.
        meta = spark.read.parquet(f"{stage}/treesMetadata")
        meta = meta.toDF("treeID", "metadata", "weights").select("treeID", "weights").toPandas()
        trees = int(meta["treeID"].max()) + 1
        width = int(nodes["id"].max()) + 1
        shape = (trees, width)
        feature = np.zeros(shape, dtype=np.int64)
        threshold = np.zeros(shape)
        left = np.full(shape, -1, dtype=np.int64)
        right = np.full(shape, -1, dtype=np.int64)
        value = np.zeros(shape)
        t, i = nodes["treeID"].to_numpy(), nodes["id"].to_numpy()
        inner = nodes["left"].to_numpy() >= 0
        feature[t, i] = np.where(inner, nodes["feature"].to_numpy(), 0)
        threshold[t, i] = np.where(inner, nodes["threshold"].fillna(0.0).to_numpy(), 0.0)
        left[t, i] = nodes["left"].to_numpy()
        right[t, i] = nodes["right"].to_numpy()
        value[t, i] = nodes["value"].to_numpy()
        weights = np.zeros(trees)
        weights[meta["treeID"].to_numpy()] = meta["weights"].to_numpy()
        # A path visits at most every node once; the walk stops when all rows sit on leaves.
        depth = width
        return TreeEnsemble(feature, threshold, left, right, value, weights, depth)
