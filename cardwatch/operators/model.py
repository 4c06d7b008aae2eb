"""The boosted-tree classifier: fitting, the saved scoring pipeline, scoring.

The saved artifact is one Spark ML ``PipelineModel`` of three stages:

1. a ``SQLTransformer`` holding the scaling statistics of raw Amount and
   Time as literals (``scaling.scaler_transformer``),
2. a ``VectorAssembler`` over the 30 features in model order,
3. the fitted ``GBTClassificationModel``.

It needs no custom persistence, runs unchanged on batch and streaming
DataFrames, and every scoring path (tables, raw requests, messages) uses
the same stages, so training and scoring cannot disagree on scaling or
feature order.  Messages carry features that were already scaled by the
sender; they go through stages 2 and 3 only (``scaled_input_scorer``).

Spark's GBT gives ``p = sigmoid(2 * margin)``; the fraud probability is
element 1 of its probability vector.  Spark ML's own ``prediction`` column
(``p > 0.5``) is dropped: decisions use ``p >= 0.5`` everywhere.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.scaling import scaler_transformer
from cardwatch.schema import FEATURES, LABEL, TRAINING_PARAMS

PROB = "fraud_probability"
#: Most rows of one task while trees are fitted, and rows that a task goes through faster than it starts.
TASK_ROWS = 1_000_000
FEW_ROWS = 20_000


def classifier(params: dict = TRAINING_PARAMS, label: str = "_label", weight: str | None = None) -> GBTClassifier:
    """A ``GBTClassifier`` configured from the run parameters."""
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol=label,
        maxIter=int(params["n_estimators"]),
        maxDepth=int(params["max_depth"]),
        stepSize=float(params["learning_rate"]),
        seed=int(params["random_state"]),
        predictionCol="_prediction",
    )
    gbt.setRawPredictionCol("_raw").setProbabilityCol("_probability")
    if weight is not None:
        gbt.setWeightCol(weight)
    return gbt


def assembler(features: list[str] = FEATURES) -> VectorAssembler:
    """Packs the features, in model order, into one vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def evenly_dealt(rows: DataFrame) -> DataFrame:
    """The same rows in parts of equal size, as many for each core; small parts stay as they are.

    Every level of every tree waits for its largest task.  Synthetic rows are
    made from few fraud rows, so they come in few, large parts.
    """
    parts = rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
    largest, total = parts.agg(F.max("n"), F.sum("n")).first()
    if (largest or 0) <= FEW_ROWS:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores * -(-total // (cores * TASK_ROWS)))


def fit_classifier(balanced: DataFrame, params: dict = TRAINING_PARAMS, features: list[str] = FEATURES):
    """Fit boosted trees on scaled, rebalanced rows, which are read several times; returns the GBT model.

    A positive-class weight other than 1 is applied through a weight column.
    """
    pos_weight = float(params.get("scale_pos_weight", 1.0))
    data = assembler(features).transform(evenly_dealt(balanced)).withColumn(
        "_label", F.col(LABEL).cast("double")
    )
    weight = None
    if pos_weight != 1.0:
        data = data.withColumn(
            "_w", F.when(F.col(LABEL) == 1, F.lit(pos_weight)).otherwise(F.lit(1.0))
        )
        weight = "_w"
    return classifier(params, weight=weight).fit(data.select("features", "_label", *([weight] if weight else [])))


def scoring_pipeline(stats: dict, gbt_model, features: list[str] = FEATURES) -> PipelineModel:
    """Scaling, assembly and model as one pipeline over raw transactions."""
    return PipelineModel(stages=[scaler_transformer(stats), assembler(features), gbt_model])


def scaled_input_scorer(pipeline: PipelineModel) -> PipelineModel:
    """The pipeline without its scaling stage, for already scaled features."""
    return PipelineModel(stages=list(pipeline.stages[1:]))


def fraud_probability() -> Column:
    """Element 1 of the model's probability vector."""
    return vector_to_array(F.col("_probability"))[1]


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the unrounded ``fraud_probability``."""
    return model.transform(df).select(*keep, fraud_probability().alias(PROB))


def gbt_stage(pipeline: PipelineModel):
    """The fitted tree ensemble inside a scoring pipeline."""
    return pipeline.stages[-1]


def logloss_by_round(gbt_model, scaled_test: DataFrame, features: list[str] = FEATURES) -> list[float]:
    """Mean hold-out log-loss after each boosting round, rounds 1..n.

    Spark's GBT log loss per row is ``2 * log(1 + exp(-2 * y * margin))``
    with ``y`` in {-1, 1}, which is twice ``-ln(p of the true class)``, so
    the values are halved.  The computation is one distributed pass over
    the test rows.
    """
    data = assembler(features).transform(scaled_test).withColumn("_label", F.col(LABEL).cast("double"))
    losses = gbt_model.evaluateEachIteration(data.select("features", "_label"))
    return [float(v) / 2.0 for v in losses]
