"""Image records from split files: flat pixel arrays and nested matrices, with their labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.operators.positions import number_rows

SPLIT_ORDER = ("data_batch_1", "data_batch_2", "data_batch_3", "data_batch_4", "data_batch_5", "test_batch")


def split_numbers(df: DataFrame, file_col: str = "source_file", order: tuple[str, ...] = SPLIT_ORDER) -> Column:
    """0-based position of each row's file: listed files at their listed place, present or not,
    then any others by name.

    Only the distinct file names (one per split file) reach the driver."""
    names = sorted(r[0] for r in df.select(file_col).distinct().collect())
    ranked = [*order] + [n for n in names if n not in order]
    expr = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(ranked))):
        expr = F.when(F.col(file_col) == name, F.lit(i)).otherwise(expr)
    return expr.cast("int")


def union_splits(images: DataFrame, key: str = "image_id") -> DataFrame:
    """Adds ``split_no``, ``pos`` within the file and ``global_pos`` over the files concatenated in
    order; duplicates across files are kept."""
    with_split = images.withColumn("split_no", split_numbers(images))
    return number_rows(with_split, [key], ["split_no"], pos_col="pos", global_pos_col="global_pos")


def record_width(images: DataFrame) -> int:
    """Length of the first image that has data, in split-file order; at least 1."""
    with_split = images.withColumn("split_no", split_numbers(images))
    first = with_split.filter(F.col("data").isNotNull()).agg(
        F.min_by(F.size("data"), F.struct("split_no", "image_id")).alias("w")
    ).collect()[0]["w"]
    return max(first or 0, 1)


def feature_map(data: Column, width: int) -> Column:
    """'feature0'..'feature<w-1>' mapped to the value at that index, NULL past the array's end."""
    names = F.lit([f"feature{j}" for j in range(width)])
    values = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.get(data, i))
    return F.map_from_arrays(names, values)
