"""Holdout metrics from confusion counts, with spam (label 1) as the positive class.

accuracy (TP+TN)/n; precision TP/(TP+FP), 0 without predicted positives; recall TP/(TP+FN), 0 without
positives; f1 2PR/(P+R), NULL when P+R is 0; r2 = 1 - (FP+FN)n/((TP+FN)(TN+FP)) for 0/1 labels, or
1 if all correct else 0 when the labels are constant, NULL under two rows. Everything is NULL at n=0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("r2", "accuracy", "precision", "recall", "f1")


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Aggregates TP, FP, FN and TN over rows that have a prediction."""
    has = prediction.isNotNull()
    return [
        F.count_if(has & (prediction == 1) & (label == 1)).alias("tp"),
        F.count_if(has & (prediction == 1) & (label == 0)).alias("fp"),
        F.count_if(has & (prediction == 0) & (label == 1)).alias("fn"),
        F.count_if(has & (prediction == 0) & (label == 0)).alias("tn"),
    ]


def metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    some = n > 0
    precision = F.when(some, F.when(tp + fp > 0, tp / (tp + fp)).otherwise(F.lit(0.0)))
    recall = F.when(some, F.when(tp + fn > 0, tp / (tp + fn)).otherwise(F.lit(0.0)))
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall))
    spread = (tp + fn) * (tn + fp)
    r2 = F.when(n >= 2, F.when(spread == 0, F.when(fp + fn == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        1 - (fp + fn) * n / spread
    ))
    return [
        r2.cast("double").alias("r2"),
        F.when(some, (tp + tn) / n).cast("double").alias("accuracy"),
        precision.cast("double").alias("precision"),
        recall.cast("double").alias("recall"),
        f1.cast("double").alias("f1"),
    ]
