"""Sharding by extendible hashing: a directory of hash prefixes whose oversized buckets alone split."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.llm.storage import stored
from spamlane.session import shuffle_partitions

#: Directory entries that are broadcast at most; a larger directory is joined by shuffle.
BROADCAST_ENTRIES = 200_000


def _top_bits(value: Column, drop: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", value, F.lit(drop).cast("int"))


def directory(entries: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """The bucket of each entry of a directory of ``depth`` bits.

    ``entries`` holds the ``bytes`` and ``rows`` of each ``leaf`` (a hash prefix of ``depth`` bits)
    below each ``path`` (the bits used before). A bucket splits on its next bit only while it exceeds
    ``max_bytes``. Returns (path, leaf, shard, shard_bytes, fits): ``fits`` is false where a bucket of
    several rows is still too large at full depth.
    """
    levels = entries.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(depth)))).withColumn(
        "prefix", _top_bits(F.col("leaf"), F.lit(depth) - F.col("depth"))
    )
    buckets = levels.groupBy("path", "depth", "prefix").agg(
        F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows")
    )
    small_enough = (F.col("shard_bytes") <= max_bytes) | (F.col("depth") == depth)
    chosen = levels.join(buckets.filter(small_enough), ["path", "depth", "prefix"]).groupBy("path", "leaf").agg(
        F.min(F.struct("depth", "prefix", "shard_bytes", "shard_rows")).alias("b")
    )
    bits = F.when(F.col("b.depth") == 0, "").otherwise(
        F.lpad(F.conv(F.col("b.prefix").cast("string"), 10, 2), F.col("b.depth"), F.lit("0"))
    )
    return chosen.select(
        "path", "leaf", F.concat("path", bits).alias("shard"), F.col("b.shard_bytes").alias("shard_bytes"),
        ((F.col("b.shard_bytes") <= max_bytes) | (F.col("b.shard_rows") == 1)).alias("fits"),
    )


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_bytes: int = 64 * 2**20
) -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct) with its ``shard`` (a string of hash bits, '' for a
    single shard), its text's ``bytes`` in UTF-8 and the ``shard_bytes`` of all texts in the shard.

    Buckets split on the bits of the id's hash and, where one id alone exceeds the limit, on those of a
    number given to each row. Only a single row larger than ``max_bytes`` exceeds the limit, in a shard
    of its own. A NULL text has no bytes; a NULL id hashes like any other value.
    """
    pending = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("nonce"),
        F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("bytes"), F.lit("").alias("path"),
    )
    total = pending.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(total, 1) / max_bytes))) + 4
    out, level = None, 0
    while True:
        key = F.xxhash64("id") if level == 0 else F.xxhash64("id", "nonce", F.lit(level))
        pending = pending.withColumn("leaf", _top_bits(key, 64 - depth))
        entries = pending.groupBy("path", "leaf").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        found = stored(directory(stored(entries, "shard_entries"), depth, max_bytes), "shard_directory")
        small = found.count() <= BROADCAST_ENTRIES
        placed = pending.join(F.broadcast(found) if small else found, ["path", "leaf"])
        ready = placed.filter("fits").select("row", "shard", "bytes", "shard_bytes")
        out = ready if out is None else out.unionByName(ready)
        if found.filter("not fits").isEmpty():
            return out
        pending = placed.filter("not fits").select("row", "id", "nonce", "bytes", F.col("shard").alias("path"))
        level += 1


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the rows of ``assign_shards`` below ``path``: a folder ``name=b<bits>`` with one file for each shard.

    The number of writing tasks grows with that of the shards."""
    named = assigned.withColumn("name", F.concat(F.lit("b"), "shard"))
    shards = max(1, assigned.agg(F.approx_count_distinct("shard")).first()[0])
    named.repartition(max(shards, shuffle_partitions(assigned.sparkSession)), "name").write.partitionBy("name").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The rows that ``write_shards`` wrote."""
    return spark.read.parquet(path).drop("name")
