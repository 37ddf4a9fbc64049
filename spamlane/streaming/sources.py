"""Streaming sources: folders that files arrive in, read each file once in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def envelope_files(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """One row per arriving file: file_name and value, the file's bytes as UTF-8 text, unchanged.

    A file below a folder ``file_name=<name>``, as Spark's partitioned text writer lays it out, has that name,
    and the line end that the writer adds is taken off. Spark's file sources yield no row for an empty file."""
    raw = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
    given, text = F.regexp_extract("path", r"/file_name=([^/]+)/[^/]+$", 1), F.col("content").cast("string")
    return raw.select(
        F.when(given != "", given).otherwise(F.regexp_extract("path", r"[^/]+$", 0)).alias("file_name"),
        F.when(given != "", F.regexp_replace(text, r"\n\z", "")).otherwise(text).alias("value"),
    )


def envelope_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Envelope lines from a text socket, one line per envelope. A socket carries no file names, so
    each line is keyed by the md5 of its text; a socket cannot replay, so restarts may lose lines."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.md5("value").alias("file_name"), "value")


MESSAGE_SCHEMA = "msg_id long, source_file string, subject string, body string, label string, sent_at timestamp"


def messages(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Labelled emails from parquet files arriving in ``folder``."""
    return spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


FEATURE_ROW_SCHEMA = "row_id long, batch_id long, features array<double>, label int, holdout boolean"


def feature_batches(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Featurized rows from parquet files arriving in ``folder``."""
    return (
        spark.readStream.schema(FEATURE_ROW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)
    )


def run_available(
    stream: DataFrame, process, checkpoint: str, processing_time: str | None = None, output_mode: str = "append"
) -> StreamingQuery:
    """Runs ``process(batch_df, batch_id)`` on every micro-batch. Without ``processing_time`` it
    drains what is available and stops; with it, the query keeps running on that interval."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    query = writer.start()
    if processing_time is None:
        query.awaitTermination()
    return query
