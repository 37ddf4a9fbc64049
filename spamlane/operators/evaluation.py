"""Per-batch holdout evaluation of a learner's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamlane.functions.metrics import confusion_counts, metric_columns


def batch_metrics(predicted: DataFrame, batch_col: str = "batch_id", only_with_holdout: bool = True) -> DataFrame:
    """From rows (batch, label, holdout, prediction) to one row per batch with holdout rows (every
    batch with ``only_with_holdout=False``): n_train, n_test and the five metrics over holdout rows
    that have a prediction."""
    hold = F.col("holdout")
    label = F.when(hold, F.col("label"))
    pred = F.when(hold, F.col("prediction"))
    agg = predicted.groupBy(batch_col).agg(
        F.count_if(~hold).alias("n_train"), F.count_if(hold).alias("n_test"), *confusion_counts(label, pred)
    )
    if only_with_holdout:
        agg = agg.filter(F.col("n_test") > 0)
    return agg.select(
        batch_col, "n_train", "n_test", *metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    )
