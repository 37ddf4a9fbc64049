"""Jobs over the ``messages`` table: the fixed email projection, label checks, batching and the split.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables; the tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.labels import label_class
from spamlane.operators import emails as E
from spamlane.operators.batching import fixed_batches as cut_batches
from spamlane.session import new_run_dir, read_table

DEFAULT_BATCH = 100


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "messages")


def email_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw email rows in the fixed email schema: untrimmed body length, trimmed texts, 'nan' for NULL."""
    return E.project(messages(spark, tables_dir))


EMAIL_PROJECTION_SQL = """
SELECT msg_id,
       CAST(coalesce(length(body), 3) AS BIGINT) AS length,
       coalesce(trim(subject, ' '), 'nan') AS subject,
       coalesce(trim(body, ' '), 'nan') AS body,
       coalesce(trim(label, ' '), 'nan') AS label
FROM messages
"""


def email_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accepted rows get label_value 0 (ham) or 1 (spam); the others a reason. Rejected emails are
    written, projected and with their reason, to their own quarantine table."""
    msgs = messages(spark, tables_dir)
    checked = E.validate(msgs)
    quarantine = quarantine_dir or f"{new_run_dir(spark, 'email_validation')}/quarantine"
    projected = E.project(msgs).join(checked.filter(~F.col("accepted")).select("msg_id", "reason"), "msg_id")
    projected.write.mode("overwrite").parquet(quarantine)
    return checked


EMAIL_VALIDATION_SQL = """
SELECT msg_id,
       CAST(CASE lower(trim(label, ' ')) WHEN 'ham' THEN 0 WHEN 'spam' THEN 1 END AS INTEGER) AS label_value,
       coalesce(lower(trim(label, ' ')) IN ('ham', 'spam'), false) AS accepted,
       CASE WHEN label IS NULL OR trim(label, ' ') = '' THEN 'missing_label'
            WHEN lower(trim(label, ' ')) IN ('ham', 'spam') THEN NULL
            ELSE 'unknown_label' END AS reason
FROM messages
"""


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` projected emails by msg_id, for inspection (a top-n, not a scan of everything)."""
    return E.project(messages(spark, tables_dir)).orderBy("msg_id").limit(n).select("msg_id", "subject", "body", "label")


PREVIEW_ROWS_SQL = """
SELECT msg_id, coalesce(trim(subject, ' '), 'nan') AS subject, coalesce(trim(body, ' '), 'nan') AS body,
       coalesce(trim(label, ' '), 'nan') AS label
FROM messages ORDER BY msg_id LIMIT 20
"""


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fixed label order: ham 0, spam 1; rows with other labels are left out."""
    return E.accepted(messages(spark, tables_dir)).select("msg_id", "label_value")


LABEL_INDEX_SQL = """
SELECT msg_id, CAST(CASE lower(trim(label, ' ')) WHEN 'ham' THEN 0 ELSE 1 END AS INTEGER) AS label_value
FROM messages WHERE lower(trim(label, ' ')) IN ('ham', 'spam')
"""


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = E.DEFAULT_SEED) -> DataFrame:
    """About 80% of emails train and 20% are held out, decided by the seed and msg_id alone."""
    return E.split(messages(spark, tables_dir).select("msg_id"), seed)


TRAIN_TEST_SPLIT_SQL = """
SELECT msg_id,
       (CAST(('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8)) AS BIGINT) + 0.5) / 4294967296.0 < 0.8
         AS is_train
FROM messages
"""


def fixed_batches(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Consecutive batches of b rows per source file in msg_id order; the short tail is kept."""
    rows = messages(spark, tables_dir).select("msg_id", "source_file")
    return cut_batches(rows, batch_size).select("msg_id", "source_file", "batch_no", "row_idx")


_POSITIONS_SQL = """
  SELECT *, ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY msg_id) - 1 AS pos,
         COUNT(*) OVER (PARTITION BY source_file) AS file_rows
  FROM messages
"""

FIXED_BATCHES_SQL = f"""
SELECT msg_id, source_file, CAST(pos // 100 AS BIGINT) AS batch_no, CAST(pos % 100 AS INTEGER) AS row_idx
FROM ({_POSITIONS_SQL})
"""


def fixed_batches_replay_tail(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Batches as a fixed-size replay feed cuts them: a short tail survives only with b-1 rows."""
    rows = messages(spark, tables_dir).select("msg_id", "source_file")
    return cut_batches(rows, batch_size, tail="replay").select("msg_id", "source_file", "batch_no", "row_idx")


FIXED_BATCHES_REPLAY_TAIL_SQL = f"""
SELECT msg_id, source_file, CAST(pos // 100 AS BIGINT) AS batch_no, CAST(pos % 100 AS INTEGER) AS row_idx
FROM ({_POSITIONS_SQL})
WHERE least(100, file_rows - (pos // 100) * 100) >= 99
"""


def batch_class_counts(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Spam, ham and rejected rows per fixed-size batch, flagging batches that hold a single class."""
    rows = messages(spark, tables_dir).select("msg_id", "source_file", "label")
    batched = cut_batches(rows, batch_size).withColumn("_class", label_class(F.col("label")))
    agg = batched.groupBy("source_file", "batch_no").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_class") == "ham").alias("n_ham"),
        F.count_if(F.col("_class") == "spam").alias("n_spam"),
        F.count_if(F.col("_class") == "rejected").alias("n_rejected"),
    )
    return agg.withColumn("single_class", (F.col("n_ham") > 0) != (F.col("n_spam") > 0))


BATCH_CLASS_COUNTS_SQL = f"""
SELECT source_file, CAST(pos // 100 AS BIGINT) AS batch_no, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE lower(trim(label, ' ')) = 'ham') AS n_ham,
       COUNT(*) FILTER (WHERE lower(trim(label, ' ')) = 'spam') AS n_spam,
       COUNT(*) FILTER (WHERE coalesce(lower(trim(label, ' ')) NOT IN ('ham', 'spam'), true)) AS n_rejected,
       (COUNT(*) FILTER (WHERE lower(trim(label, ' ')) = 'ham') > 0)
         <> (COUNT(*) FILTER (WHERE lower(trim(label, ' ')) = 'spam') > 0) AS single_class
FROM ({_POSITIONS_SQL})
GROUP BY 1, 2
"""


def label_index_by_frequency(spark: SparkSession, tables_dir: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Per batch, the most frequent label text gets 0 (ties in code point order), as a per-batch
    string indexer would number them."""
    rows = messages(spark, tables_dir).select("msg_id", "source_file", "label")
    batched = cut_batches(rows, batch_size)
    indexed = E.frequency_label_index(batched, ["source_file", "batch_no"])
    return indexed.select("msg_id", "source_file", "batch_no", "label", "label_index")


LABEL_INDEX_BY_FREQUENCY_SQL = f"""
WITH b AS (
  SELECT msg_id, source_file, CAST(pos // 100 AS BIGINT) AS batch_no, coalesce(trim(label, ' '), 'nan') AS label
  FROM ({_POSITIONS_SQL})
), c AS (
  SELECT source_file, batch_no, label, COUNT(*) AS n FROM b GROUP BY ALL
), r AS (
  SELECT source_file, batch_no, label,
         CAST(ROW_NUMBER() OVER (PARTITION BY source_file, batch_no ORDER BY n DESC, label) - 1 AS INTEGER)
           AS label_index
  FROM c
)
SELECT b.msg_id, b.source_file, b.batch_no, b.label, r.label_index
FROM b JOIN r USING (source_file, batch_no, label)
"""
