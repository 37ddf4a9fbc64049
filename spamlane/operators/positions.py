"""Row positions without an unpartitioned window.

The rows are range-partitioned on (group, order) keys and sorted within each partition; every row
gets its partition id and Spark's monotonically increasing id, whose low bits count rows inside the
partition. That numbered table is written once to the shared run folder, so every later use sees the
same numbering even if a task is retried. A small table of per-(group, partition) counts then gives
each partition's offset, and the position is that offset plus the row's index inside the partition.
The counts table has fewer rows than partitions plus groups; it is broadcast when a count confirms
it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spamlane.operators.state_join import sized_broadcast
from spamlane.session import new_run_dir, shuffle_partitions

_PID, _MID = "_pos_pid", "_pos_mid"
_PARTITION_SHIFT = 1 << 33
MAX_OFFSET_ROWS = 1_000_000


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    pos_col: str = "pos",
    global_pos_col: str | None = None,
    group_size_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds 0-based ``pos_col`` counting rows in ``order_cols`` order within each group.

    ``global_pos_col`` numbers rows over the whole table ordered by (groups, order keys);
    ``group_size_col`` holds the number of rows of the row's group.
    """
    group_cols, order_cols = list(group_cols), list(order_cols)
    keys = group_cols + order_cols
    n = num_partitions or shuffle_partitions(df.sparkSession)
    spark = df.sparkSession
    path = new_run_dir(spark, "positions")
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .write.parquet(path)
    )
    ranged = spark.read.parquet(path)
    counts = ranged.groupBy(*group_cols, _PID).agg(F.min(_MID).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if group_size_col:
        offsets = offsets.withColumn(group_size_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
    if global_pos_col:
        per_pid = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
        totals = counts.groupBy(_PID).agg(F.sum("_n").alias("_pn"))
        totals = totals.withColumn("_global_offset", F.coalesce(F.sum("_pn").over(per_pid), F.lit(0)))
        offsets = offsets.join(totals.select(_PID, "_global_offset"), _PID)
    out = ranged.join(sized_broadcast(offsets.drop("_n"), MAX_OFFSET_ROWS), [*group_cols, _PID])
    out = out.withColumn(pos_col, (F.col("_offset") + F.col(_MID) - F.col("_first")).cast("long"))
    if global_pos_col:
        within = F.col(_MID) - F.col(_PID).cast("long") * F.lit(_PARTITION_SHIFT)
        out = out.withColumn(global_pos_col, (F.col("_global_offset") + within).cast("long"))
    return out.drop(_PID, _MID, "_first", "_offset", "_global_offset")


def number_in_scan_order(
    df: DataFrame,
    group_cols: Sequence[str],
    split_cols: Sequence[str],
    pos_col: str = "pos",
    group_rows_col: str | None = None,
) -> DataFrame:
    """Numbers rows in the order a file scan reads them, from 0 within each group.

    ``df`` must come straight from a file scan and carry ``monotonically_increasing_id`` taken at the
    scan, named ``_scan_id``. ``split_cols`` identify a file split and order the splits within the
    group, e.g. (``_metadata.file_path``, ``_metadata.file_block_start``). Rows of one split are
    contiguous in one task, so per-split counts ordered by split give each split's offset; the
    counts table has one row per split.
    """
    group_cols, split_cols = list(group_cols), list(split_cols)
    counts = df.groupBy(*group_cols, *split_cols).agg(
        F.min("_scan_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group_cols).orderBy(*split_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if group_rows_col:
        offsets = offsets.withColumn(group_rows_col, F.sum("_n").over(Window.partitionBy(*group_cols)))
    out = df.join(offsets.drop("_n"), [*group_cols, *split_cols])
    out = out.withColumn(pos_col, (F.col("_offset") + F.col("_scan_id") - F.col("_first")).cast("long"))
    return out.drop("_first", "_offset", "_scan_id")
