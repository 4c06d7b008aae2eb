"""Analytics over stored stream predictions.

Every function takes a predictions DataFrame (six columns, see
``schema.PREDICTION_SCHEMA``) and returns a DataFrame.  Decisions are
re-derived from the unrounded probability where the question is about the
probability, and read from the stored columns where it is about what the
scorer wrote.  Grouped outputs with a fixed set of keys (risk levels, the
confusion cells) are built from one aggregation so empty groups still
appear with zero counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.decisions import (
    alert_label,
    at_least,
    risk_level,
    round_probability,
    threshold_prediction,
)
from cardwatch.operators.metrics import (
    AUC_BINS,
    classification_report,
    confusion_counts,
    confusion_matrix,
    exact_roc_auc,
    binned_roc_auc,
    log_loss,
    threshold_curve,
    with_rates,
)
from cardwatch.schema import (
    ALERT_THRESHOLD,
    FRAUD,
    LABEL,
    PREDICTION_COLUMNS,
    RISK_LEVELS,
)

PROB = "fraud_probability"


def labelled(pred: DataFrame) -> DataFrame:
    """Rows whose true label is known."""
    return pred.filter(F.col(LABEL).isNotNull())


def scored_and_labelled(pred: DataFrame) -> DataFrame:
    """Labelled rows with a usable (non-null, non-NaN) probability."""
    return labelled(pred).filter(F.col(PROB).isNotNull() & ~F.isnan(PROB))


def is_fraud() -> Column:
    """Whether the true label is fraud."""
    return F.col(LABEL) == F.lit(1.0)


def _stored_predicted() -> Column:
    return F.col("prediction") == F.lit(1)


def stored_confusion(pred: DataFrame) -> DataFrame:
    """Counts of labelled rows against the stored prediction column."""
    return confusion_counts(labelled(pred), is_fraud(), _stored_predicted())


def with_threshold(pred: DataFrame) -> DataFrame:
    """``transaction_id, processed_at, fraud_probability, prediction`` from ``p >= 0.5``."""
    return pred.select(
        "transaction_id", "processed_at", PROB, threshold_prediction(PROB).alias("prediction")
    )


def with_alert(pred: DataFrame) -> DataFrame:
    """``transaction_id, processed_at, fraud_probability, alert`` from ``p >= 0.5``."""
    return pred.select("transaction_id", "processed_at", PROB, alert_label(PROB).alias("alert"))


def with_risk_level(pred: DataFrame) -> DataFrame:
    """``transaction_id, processed_at, fraud_probability, risk_level``."""
    return pred.select("transaction_id", "processed_at", PROB, risk_level(PROB).alias("risk_level"))


def with_rounded(pred: DataFrame, digits: int = 4) -> DataFrame:
    """``transaction_id, processed_at, probability_4``: rounded half to even."""
    return pred.select(
        "transaction_id", "processed_at", round_probability(PROB, digits).alias("probability_4")
    )


def risk_level_counts(pred: DataFrame) -> DataFrame:
    """Rows, labelled rows and frauds per risk level; all three levels present."""
    level = risk_level(PROB)
    aggs = []
    for lv in RISK_LEVELS:
        hit = level == F.lit(lv)
        aggs += [
            F.count_if(hit).alias(f"{lv}_rows"),
            F.count_if(hit & F.col(LABEL).isNotNull()).alias(f"{lv}_labelled"),
            F.count_if(hit & is_fraud()).alias(f"{lv}_frauds"),
        ]
    one = pred.agg(*aggs)
    return one.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(lv).alias("risk_level"),
                        F.col(f"{lv}_rows").cast("long").alias("rows"),
                        F.col(f"{lv}_labelled").cast("long").alias("labelled"),
                        F.col(f"{lv}_frauds").cast("long").alias("frauds"),
                    )
                    for lv in RISK_LEVELS
                ]
            )
        )
    )


def alert_counts_per_batch(pred: DataFrame) -> DataFrame:
    """Per micro-batch (distinct ``processed_at``): rows, alerts, frauds, alert rate."""
    return (
        pred.groupBy("processed_at")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("alert") == F.lit(FRAUD)).alias("alerts"),
            F.count_if(is_fraud()).alias("frauds"),
        )
        .withColumn("alert_rate", F.col("alerts").cast("double") / F.col("rows").cast("double"))
    )


def latest_per_transaction(pred: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the one from its latest micro-batch.

    Ties go to the greater probability (null and NaN lowest), then the
    greater Class (null lowest).  ``max_by`` over a struct ordering key is a
    hash aggregate with map-side partial results, so a transaction id that
    holds a large share of all rows never lands whole in one task, unlike a
    window partitioned by the id.
    """
    usable = F.when(~F.isnan(PROB), F.col(PROB))
    order_key = F.struct(
        F.col("processed_at").alias("t"),
        F.coalesce(usable.isNotNull(), F.lit(False)).alias("has_p"),
        usable.alias("p"),
        F.col(LABEL).isNotNull().alias("has_c"),
        F.col(LABEL).alias("c"),
    )
    row = F.struct(*[F.col(c) for c in PREDICTION_COLUMNS])
    best = pred.groupBy("transaction_id").agg(F.max_by(row, order_key).alias("_r"))
    return best.select(*[F.col(f"_r.{c}").alias(c) for c in PREDICTION_COLUMNS])


def recent(pred: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest rows by ``processed_at`` then ``transaction_id``, both descending.

    ``orderBy`` followed by ``limit`` plans as ``TakeOrderedAndProject``: each
    task keeps its own top ``n`` and only those reach the final merge.
    Strings order by their UTF-8 bytes, which is binary string order.
    """
    return pred.select(*PREDICTION_COLUMNS).orderBy(
        F.col("processed_at").desc(), F.col("transaction_id").desc()
    ).limit(n)


def evaluate(pred: DataFrame, threshold: float = ALERT_THRESHOLD) -> DataFrame:
    """Live quality: counts, rates and exact ROC-AUC on labelled, scored rows.

    The prediction is re-derived as ``p >= threshold``; the stored column is
    not used.  With no rows the counts are 0 and the ratios null.
    """
    rows = scored_and_labelled(pred)
    counts = confusion_counts(rows, is_fraud(), at_least(PROB, threshold))
    rates = with_rates(counts)
    none_if_empty = {
        c: F.when(F.col("rows") > 0, F.col(c)).cast("double") for c in ("precision", "recall", "f1")
    }
    rates = rates.withColumns(none_if_empty)
    auc = exact_roc_auc(rows, is_fraud(), F.col(PROB))
    # Both sides are single rows; a constant key keeps this a one-row equi-join.
    one = F.lit(0).alias("_one")
    return rates.select("*", one).join(auc.select("*", one), "_one").select(
        F.col("rows").cast("long"),
        *[F.col(c).cast("long") for c in ("tp", "fp", "fn", "tn")],
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
    )


def stored_confusion_matrix(pred: DataFrame) -> DataFrame:
    """Four rows ``actual, predicted, rows`` from the stored prediction."""
    return confusion_matrix(stored_confusion(pred))


def stored_rates(pred: DataFrame) -> DataFrame:
    """One row of counts and accuracy, precision, recall, F1 (stored prediction)."""
    return with_rates(stored_confusion(pred))


def stored_classification_report(pred: DataFrame) -> DataFrame:
    """Per-class report from the stored prediction."""
    return classification_report(stored_confusion(pred))


def stored_roc_auc(pred: DataFrame) -> DataFrame:
    """Exact ROC-AUC of stored probabilities against known labels."""
    return exact_roc_auc(scored_and_labelled(pred), is_fraud(), F.col(PROB))


def stored_binned_roc_auc(pred: DataFrame, bins: int = AUC_BINS) -> DataFrame:
    """ROC-AUC from a binned curve; cheap at any scale and repeatable."""
    return binned_roc_auc(scored_and_labelled(pred), is_fraud(), F.col(PROB), bins=bins)


def stored_threshold_curve(pred: DataFrame) -> DataFrame:
    """What each possible alert threshold would have caught and falsely flagged."""
    return threshold_curve(scored_and_labelled(pred), is_fraud(), F.col(PROB))


def stored_log_loss(pred: DataFrame) -> DataFrame:
    """Mean log-loss of stored probabilities against known labels."""
    out = log_loss(scored_and_labelled(pred), is_fraud(), F.col(PROB))
    return out.select(F.col("rows").cast("long"), F.col("log_loss").cast("double"))


__all__ = [
    "alert_counts_per_batch",
    "evaluate",
    "latest_per_transaction",
    "recent",
    "risk_level_counts",
    "stored_binned_roc_auc",
    "stored_classification_report",
    "stored_confusion_matrix",
    "stored_log_loss",
    "stored_rates",
    "stored_roc_auc",
    "stored_threshold_curve",
    "with_alert",
    "with_risk_level",
    "with_rounded",
    "with_threshold",
]
