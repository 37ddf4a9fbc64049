"""Email rows: the fixed projection, label validation and indexing, and the train/holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamlane.functions.hashing import is_train
from spamlane.functions.labels import label_value, rejection_reason
from spamlane.functions.text import projected_text, untrimmed_length

DEFAULT_SEED = 42
TRAIN_SHARE = 0.8


def project(messages: DataFrame, key_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Body length before trimming, then subject, body and label trimmed of spaces, NULL as 'nan'."""
    return messages.select(
        *key_cols,
        untrimmed_length(F.col("body")).alias("length"),
        projected_text("subject").alias("subject"),
        projected_text("body").alias("body"),
        projected_text("label").alias("label"),
    )


def validate(messages: DataFrame, key_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """label_value (0, 1 or NULL), accepted and the rejection reason for every row."""
    raw = F.col("label")
    return messages.select(
        *key_cols,
        label_value(raw).alias("label_value"),
        label_value(raw).isNotNull().alias("accepted"),
        rejection_reason(raw).alias("reason"),
    )


def with_label_value(df: DataFrame, label_col: str = "label") -> DataFrame:
    return df.withColumn("label_value", label_value(F.col(label_col)))


def accepted(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows whose label is spam or ham, with ``label_value``."""
    return with_label_value(df, label_col).filter(F.col("label_value").isNotNull())


def frequency_label_index(batched: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Per batch, distinct labels (spaces trimmed, case kept, NULL as 'nan') ranked by descending
    count, ties by code point order, numbered from 0; returns the rows with ``label`` and
    ``label_index``. A batch holds few distinct labels, so the ranking window stays small."""
    labelled = batched.withColumn("label", projected_text("label"))
    counts = labelled.groupBy(*batch_cols, "label").agg(F.count(F.lit(1)).alias("_n"))
    rank = Window.partitionBy(*batch_cols).orderBy(F.col("_n").desc(), F.col("label"))
    index = counts.select(*batch_cols, "label", (F.row_number().over(rank) - 1).cast("int").alias("label_index"))
    return labelled.join(index, [*batch_cols, "label"])


def split(df: DataFrame, seed: int = DEFAULT_SEED, train_share: float = TRAIN_SHARE, key: str = "msg_id") -> DataFrame:
    """Adds ``is_train``: about ``train_share`` of rows, decided by the seed and the row key alone."""
    return df.withColumn("is_train", is_train(seed, F.col(key), train_share))
