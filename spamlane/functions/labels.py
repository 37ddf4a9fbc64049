"""Label rules: spam and ham compared after trimming spaces and ignoring case; ham is 0, spam 1."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HAM, SPAM = 0, 1


def clean_label(raw: Column) -> Column:
    return F.lower(F.trim(raw))


def label_value(raw: Column) -> Column:
    """0 for ham, 1 for spam, NULL for any other or missing label."""
    cleaned = clean_label(raw)
    return F.when(cleaned == "ham", F.lit(HAM)).when(cleaned == "spam", F.lit(SPAM)).cast("int")


def rejection_reason(raw: Column) -> Column:
    """NULL for an accepted label, 'missing_label' for NULL or blank, 'unknown_label' otherwise."""
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("missing_label"))
        .when(label_value(raw).isNull(), F.lit("unknown_label"))
        .cast("string")
    )


def label_class(raw: Column) -> Column:
    """'ham', 'spam' or 'rejected'."""
    v = label_value(raw)
    return F.when(v == HAM, F.lit("ham")).when(v == SPAM, F.lit("spam")).otherwise(F.lit("rejected"))
