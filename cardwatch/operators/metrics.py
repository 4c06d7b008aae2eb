"""Classification quality measures as single-pass aggregations.

All counts come from one aggregation with ``count_if`` (partial aggregates
on the map side, one row out), so empty cells stay 0 and nothing throws:
ratios use ``try_divide`` because ANSI mode makes a division by zero fail.
Precision, recall and F1 are 0 when their divisor is 0.

The exact ROC-AUC is the probability that a random positive scores above
a random negative, a tie counting one half.  It needs, for every distinct
score, the number of negatives below it, and the curve of all alert
thresholds needs the rows above it: both come from running totals over the
distinct scores, in ranges that follow the scores.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.running import running_totals

AUC_BINS = 1024
LOG_LOSS_EPS = 1e-15


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(_ratio(num, den), F.lit(0.0))


def confusion_counts(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """One row: ``rows, tp, fp, fn, tn`` for boolean ``actual``/``predicted``."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add ``accuracy`` (null without rows), ``precision``, ``recall``, ``f1``."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, F.col("rows")),
            "precision": _ratio_or_zero(tp, tp + fp),
            "recall": _ratio_or_zero(tp, tp + fn),
            "f1": _ratio_or_zero(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
        }
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Long form: ``actual, predicted, rows`` for the four 0/1 pairs."""
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).cast("int").alias("actual"),
                        F.lit(p).cast("int").alias("predicted"),
                        F.col(c).cast("long").alias("rows"),
                    )
                    for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))
                ]
            )
        )
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy and averages.

    ``Legit`` treats class 0 as the positive class.  ``accuracy`` holds the
    accuracy in ``f1`` with null precision and recall.  Averages have the
    support of all rows.
    """
    tp, fp, fn, tn, n = (F.col(c) for c in ("tp", "fp", "fn", "tn", "rows"))
    p1, r1 = _ratio_or_zero(tp, tp + fp), _ratio_or_zero(tp, tp + fn)
    f1_1 = _ratio_or_zero(F.lit(2) * tp, F.lit(2) * tp + fp + fn)
    p0, r0 = _ratio_or_zero(tn, tn + fn), _ratio_or_zero(tn, tn + fp)
    f1_0 = _ratio_or_zero(F.lit(2) * tn, F.lit(2) * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn

    def weighted(a: Column, b: Column) -> Column:
        return F.coalesce(_ratio(a * s0 + b * s1, n), F.lit(0.0))

    def row(label, p, r, f, s):
        return F.struct(
            F.lit(label).alias("label"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("long").alias("support"),
        )

    none = F.lit(None).cast("double")
    return counts.select(
        F.inline(
            F.array(
                row("Legit", p0, r0, f1_0, s0),
                row("Fraud", p1, r1, f1_1, s1),
                row("accuracy", none, none, _ratio(tp + tn, n), n),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
            )
        )
    )


def _by_score(df: DataFrame, actual: Column, score: Column) -> DataFrame:
    """``p, pos, neg``: positives and negatives per distinct score."""
    rows = df.select(actual.alias("y"), score.alias("p"))
    return rows.groupBy("p").agg(F.count_if("y").alias("pos"), F.count_if(~F.col("y")).alias("neg"))


def _area(below: DataFrame) -> DataFrame:
    """One row ``roc_auc`` from ``pos, neg`` and the negatives ``below`` per score or bin."""
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    totals = below.agg(F.sum(pos).alias("p"), F.sum(neg).alias("n"), F.sum(pos * (F.col("below") + neg / 2)).alias("u"))
    return totals.select(F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p") * F.col("n"))).alias("roc_auc"))


def exact_roc_auc(df: DataFrame, actual: Column, score: Column) -> DataFrame:
    """One row ``roc_auc``: exact, ties count half; null if a class is absent."""
    summed = running_totals(_by_score(df, actual, score), ["p"], ["neg"])
    return _area(summed.withColumn("below", F.col("neg_upto") - F.col("neg")))


def binned_roc_auc(df: DataFrame, actual: Column, score: Column, bins: int = AUC_BINS) -> DataFrame:
    """One row ``roc_auc`` with scores cut into about ``bins`` bins of equally many rows.

    Scores within a bin count as tied, so the error is at most half the
    share of (fraud, legit) pairs that share a bin.  The bins follow the
    scores, however crowded: a bin holds one frequent score, or a share of
    ``1 / bins`` of the rows.  The only shuffle carries one partial count per
    bin and task.  Null when a class is absent.
    """
    rows = df.select(actual.alias("y"), score.alias("p"))
    cuts = rows.stat.approxQuantile("p", [k / bins for k in range(1, bins)], 1 / (4 * bins))
    edges = [-float("inf"), *sorted({c for c in cuts if abs(c) != float("inf")}), float("inf")]
    placed = Bucketizer(splits=edges, inputCol="p", outputCol="bin").transform(rows)
    per_bin = placed.groupBy("bin").agg(F.count_if("y").alias("pos"), F.count_if(~F.col("y")).alias("neg"))
    lower = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    return _area(per_bin.withColumn("below", F.coalesce(F.sum("neg").over(lower), F.lit(0))))


def threshold_curve(df: DataFrame, actual: Column, score: Column) -> DataFrame:
    """``threshold, tp, fp, precision, recall`` for every distinct score, alerting from it up.

    Recall is 0 without positives.
    """
    # In order of falling scores the running totals are the alerts.
    falling = _by_score(df, actual, score).withColumn("down", -F.col("p"))
    summed = running_totals(falling, ["down"], ["pos", "neg"])
    frauds = summed.agg(F.sum("pos").alias("all")).first()["all"]
    tp, fp = F.col("pos_upto"), F.col("neg_upto")
    return summed.select(
        F.col("p").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
        _ratio(tp, tp + fp).alias("precision"), _ratio_or_zero(tp, F.lit(frauds)).alias("recall"),
    )


def log_loss(df: DataFrame, actual: Column, score: Column, eps: float = LOG_LOSS_EPS) -> DataFrame:
    """One row: ``rows`` and the mean log-loss with ``p`` clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(score, F.lit(eps)), F.lit(1.0 - eps))
    loss = F.when(actual, -F.log(p)).otherwise(-F.log(F.lit(1.0) - p))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))
