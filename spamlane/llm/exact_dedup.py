"""Exact deduplication: a Bloom filter of repeated digests decides which rows have to shuffle.

The first pass sets three cells per text digest and keeps the cells that were set more than once.
The second pass tests every row against them. A row with a cell that was set only once has a text
that no other row has, so it passes straight through; all other rows are grouped by digest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.llm.storage import stored

#: Bits of one bitmap, as built by ``bitmap_construct_agg``.
BLOCK_BITS = 32768
CELLS = 3


def _cell(digest: Column, i: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(digest, F.lit("cell")), 15 * i).bitwiseAND(BLOCK_BITS - 1)


def _is_set(bits: Column, cell: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(cell / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (cell % 8).cast("int")) == 1


def repeat_filter(digests: DataFrame, blocks: int) -> DataFrame:
    """One row (block, bits) per filter block that holds cells set by more than one row."""
    cells = digests.select(
        F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.array_distinct(F.array(*[_cell(F.col("digest"), i) for i in range(CELLS)]))).alias("cell"),
    )
    repeated = cells.groupBy("block", "cell").count().filter("count > 1")
    return repeated.groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bits"))


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    bits_per_row: int = 16, max_filter_mb: int = 64,
) -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct), with its text's ``digest`` (SHA-256, hex), the
    ``keep_id`` of the row that stays among equal texts, their number ``group_size``, whether this row
    is ``kept``, and whether it is ``alone`` by the filter.

    The largest id stays. A NULL text counts as empty; a NULL id stays only where all ids of its group
    are NULL. Rows that share text and id with the row that stays are all marked kept. Columns of
    ``docs`` may have any names. The filter is broadcast and never exceeds ``max_filter_mb``: with more
    rows than it has room for, more rows take the shuffled way and the result is the same.
    """
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("digest"),
    )
    wanted = docs.count() * bits_per_row // BLOCK_BITS + 1
    blocks = min(wanted, max_filter_mb * 2**20 * 8 // BLOCK_BITS)
    bits = stored(repeat_filter(rows, blocks), "repeat_filter")
    tested = rows.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks)).cast("int")).join(
        F.broadcast(bits), "block", "left"
    )
    all_set = reduce(Column.__and__, [_is_set(F.col("bits"), _cell(F.col("digest"), i)) for i in range(CELLS)])
    tested = tested.withColumn("repeated", F.coalesce(all_set, F.lit(False))).drop("bits", "block")

    alone = tested.filter(~F.col("repeated")).select(
        "row", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.lit(True).alias("alone"),
    )
    repeated = tested.filter("repeated").drop("repeated")
    groups = stored(
        repeated.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")),
        "copy_groups",
    )
    grouped = repeated.join(groups, "digest").select(
        "row", "digest", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lit(False).alias("alone"),
    )
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the row with the largest id, and any one of
    them where rows share that id too. Columns stay as they are."""
    marked = mark_copies(docs, id_col, text_col).filter("kept")
    once = marked.filter("alone").select("row")
    others = marked.filter("not alone").dropDuplicates(["digest"]).select("row")
    return once.unionByName(others).select("row.*")
