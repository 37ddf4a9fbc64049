"""Streams of mail that keep their own state: counts per day, mass mailings, and a trained filter applied to what
arrives."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.labels import label_value
from spamlane.operators.word_filter import load
from spamlane.sources import envelopes as V
from spamlane.streaming.sources import envelope_files, messages, run_available

MICROS_PER_DAY = 86_400_000_000


def utc_day(sent_at: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(sent_at) / MICROS_PER_DAY).cast("int"))


def spam_by_day(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Emails, spam and ham per UTC day of sending, from message files that arrive in ``source_dir``.

    The counts live in the stream's state store: one row per day, without a watermark, so mail counts on its
    day however late it comes. Every trigger writes the whole table of days again, and a restart goes on from
    the checkpoint. Emails without a time form the row with a NULL day; rejected labels count in
    ``n_emails`` only. Without any mail the result is empty.
    """
    run_dir, value = run_dir.rstrip("/"), label_value(F.col("label"))
    days = messages(spark, source_dir, max_files_per_trigger).groupBy(utc_day(F.col("sent_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_emails"), F.count_if(value == 1).alias("n_spam"), F.count_if(value == 0).alias("n_ham")
    )

    def process(table: DataFrame, epoch_id: int) -> None:
        # Not coalesced: that would put the state of all days' partitions into one task.
        table.repartition(1).write.mode("overwrite").parquet(f"{run_dir}/days/epoch={epoch_id}")

    run_available(days, process, f"{run_dir}/checkpoint", output_mode="complete")
    try:
        table = spark.read.parquet(f"{run_dir}/days")
    except AnalysisException:
        table = spark.createDataFrame([], "day date, n_emails long, n_spam long, n_ham long, epoch int")
    last = table.agg(F.max("epoch")).first()[0]
    share = F.try_divide("n_spam", F.col("n_spam") + F.col("n_ham"))
    return table.filter(F.col("epoch") == F.lit(last)).select("day", "n_emails", "n_spam", "n_ham", share.alias("spam_share"))


CAMPAIGNS = "subject string, first_sent timestamp, last_sent timestamp, n_emails long, n_spam long, n_ham long"


def campaigns(spark: SparkSession, source_dir: str, run_dir: str, gap_seconds: int = 86_400, max_files_per_trigger: int = 1) -> DataFrame:
    """Subjects that were sent again and again, each time within ``gap_seconds`` of the email before, from message
    files that arrive in ``source_dir``.

    The state store holds one session for each subject and run of emails, without a watermark, so a late email
    counts and can join two campaigns. Subjects are compared without outer spaces and in lower case; missing
    ones ('nan' too) and emails without a time take no part. Rejected labels count in ``n_emails`` only."""
    run_dir, value = run_dir.rstrip("/"), label_value(F.col("label"))
    subject = F.lower(F.trim("subject"))
    mail = messages(spark, source_dir, max_files_per_trigger).withColumn("subject", subject)
    mail = mail.filter("subject not in ('', 'nan') and sent_at is not null")
    # Sessions that touch are merged, but emails a whole gap apart are not of one campaign.
    within = F.session_window("sent_at", f"{gap_seconds * 1_000_000 - 1} microseconds")
    found = mail.groupBy("subject", within).agg(
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"), F.count(F.lit(1)).alias("n_emails"),
        F.count_if(value == 1).alias("n_spam"), F.count_if(value == 0).alias("n_ham"),
    ).filter("n_emails > 1").drop("session_window")

    def process(table: DataFrame, epoch_id: int) -> None:
        table.write.mode("overwrite").parquet(f"{run_dir}/campaigns/epoch={epoch_id}")
        spark.createDataFrame([(epoch_id,)], "epoch int").coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/last")

    run_available(found, process, f"{run_dir}/checkpoint", output_mode="complete")
    try:
        last = spark.read.parquet(f"{run_dir}/last").first()[0]
    except AnalysisException:
        return spark.createDataFrame([], CAMPAIGNS)
    return spark.read.schema(CAMPAIGNS).parquet(f"{run_dir}/campaigns/epoch={last}")


PREDICTIONS = "file_name string, row_key int, log_odds double, prediction int"


def filter_stream(spark: SparkSession, filter_dir: str, source_dir: str, run_dir: str, max_files_per_trigger: int = 10) -> DataFrame:
    """Classify every email of the envelope files that arrive in ``source_dir`` with the word filter saved in
    ``filter_dir``.

    File names that were seen stay in the stream's state store, so a file delivered twice adds nothing and a
    trigger costs no more as history grows. Each trigger appends its predictions under its own number, which a
    repeated trigger replaces; undecodable lines go to a quarantine table.
    """
    run_dir, known = run_dir.rstrip("/"), load(spark, filter_dir)
    files = envelope_files(spark, source_dir, max_files_per_trigger).dropDuplicates(["file_name"])

    def process(lines: DataFrame, epoch_id: int) -> None:
        lines = lines.persist()
        decoded = V.decode(lines)
        known.score(decoded.records, ["file_name", "row_key"]).write.mode("overwrite").parquet(f"{run_dir}/predictions/epoch={epoch_id}")
        decoded.quarantine.write.mode("overwrite").parquet(f"{run_dir}/quarantine/epoch={epoch_id}")
        lines.unpersist()

    run_available(files, process, f"{run_dir}/checkpoint")
    try:
        return spark.read.parquet(f"{run_dir}/predictions").drop("epoch")
    except AnalysisException:
        return spark.createDataFrame([], PREDICTIONS)
