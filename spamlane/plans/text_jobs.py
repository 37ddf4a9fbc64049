"""Text-feature jobs over ``messages`` (and the pretrained ``bigram_vectors`` table).

The ``*_SQL`` constants state each result in DuckDB SQL. DuckDB lower-cases two letters differently
from Spark (Turkish dotted capital I and Greek final sigma), so the SQL spells Spark's mapping out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.text import STOP_WORDS, projected_text
from spamlane.operators import emails as E
from spamlane.operators import features as X
from spamlane.plans.learners import materialize
from spamlane.session import new_run_dir, read_table

KEY = ["msg_id"]


def projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.project(read_table(spark, tables_dir, "messages"))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens of subject and body, split at every whitespace character."""
    return X.token_lists(projected(spark, tables_dir))


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens without English stop words and the hyphen token, order and repeats kept."""
    return X.stop_filtered(projected(spark, tables_dir))


def bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent-token bigrams of the stop-filtered tokens of subject and body."""
    return X.bigram_lists(projected(spark, tables_dir))


def bigram_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 0) -> DataFrame:
    """Every distinct bigram per field with its occurrences and the number of emails holding it."""
    return X.vocabulary(X.bigram_lists(projected(spark, tables_dir)), min_count)


def spam_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each bigram of subjects and bodies points to spam (ratio above 1) or ham (below 1).

    The ratio compares the shares of spam and ham emails that hold the bigram, each with one email with and
    one without it added, so that rare bigrams stay near 1."""
    emails = E.accepted(projected(spark, tables_dir))
    spam, ham = F.count_if(F.col("label_value") == 1), F.count_if(F.col("label_value") == 0)
    total = emails.agg(spam.alias("spam"), ham.alias("ham")).first()
    held = X.bigram_lists(emails, ("label_value",)).select("label_value", "field", F.explode(F.array_distinct("bigrams")).alias("bigram"))
    counts = held.groupBy("field", "bigram").agg(spam.alias("n_spam"), ham.alias("n_ham"))
    share = lambda c, n: (F.col(c) + 1) / F.lit(float(n + 2))
    return counts.withColumn("spam_ratio", share("n_spam", total["spam"]) / share("n_ham", total["ham"]))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bigrams per field (HyperLogLog++, 1% standard error) and exact occurrences,
    to size an embedding vocabulary before fitting it."""
    return X.approx_vocabulary_size(X.bigram_lists(projected(spark, tables_dir)))


def _vectors_wide(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    emails = X.with_bigrams(projected(spark, tables_dir))
    return X.document_vectors(emails, read_table(spark, tables_dir, "bigram_vectors"), KEY, carry)


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean pretrained vector of each email's subject and body bigrams; unknown bigrams count in the
    divisor."""
    wide = _vectors_wide(spark, tables_dir)
    return X.long_vectors(wide, KEY, ["n_bigrams", "n_known", "vector"])


def _scaled_wide(spark: SparkSession, tables_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Scaled vectors; the per-email vectors (a few numbers per email) are written once so that
    fitting the ranges and applying them do not tokenize the texts twice."""
    wide = materialize(_vectors_wide(spark, tables_dir, carry), f"{new_run_dir(spark, 'document_vectors')}/vectors")
    cols = ["subject_vector", "body_vector"]
    return X.apply_minmax(wide, X.fit_minmax(wide, cols), cols)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document vectors scaled per field and dimension to [0, 1] over the whole table."""
    scaled = _scaled_wide(spark, tables_dir)
    return X.long_vectors(scaled, KEY, ["vector_scaled"]).withColumnRenamed("vector_scaled", "scaled")


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten scaled values per accepted email, subject first, with the numeric label."""
    scaled = E.accepted(_scaled_wide(spark, tables_dir, carry=("label",)))
    return scaled.select("msg_id", X.assemble(scaled).alias("features"), "label_value")


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def _tokens_sql(text: str) -> str:
    low = f"lower(regexp_replace(replace({text}, 'İ', 'i̇'), '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g'))"
    return (
        f"CASE WHEN regexp_full_match({low}, '[\\s\\x0b]+') THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array(regexp_replace({low}, '[\\s\\x0b]+$', ''), '[\\s\\x0b]') END"
    )


_STOP = _sql_list(STOP_WORDS)


def _field_rows_sql(expr_of) -> str:
    parts = []
    for f in ("subject", "body"):
        text = f"coalesce(trim({f}, ' '), 'nan')"
        parts.append(f"SELECT msg_id, '{f}' AS field, {expr_of(text)} AS v FROM messages")
    return " UNION ALL ".join(parts)


def _filtered_sql(text: str) -> str:
    return f"list_filter({_tokens_sql(text)}, lambda w: NOT list_contains({_STOP}, w))"


def _bigrams_sql(text: str) -> str:
    t = _filtered_sql(text)
    return f"(SELECT list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) FROM (SELECT {t} AS t))"


TOKENIZE_SQL = f"SELECT msg_id, field, v AS tokens FROM ({_field_rows_sql(_tokens_sql)})"
STOP_WORDS_SQL = f"SELECT msg_id, field, v AS tokens FROM ({_field_rows_sql(_filtered_sql)})"
BIGRAMS_SQL = f"SELECT msg_id, field, v AS bigrams FROM ({_field_rows_sql(_bigrams_sql)})"

BIGRAM_VOCABULARY_SQL = f"""
WITH bg AS ({BIGRAMS_SQL}), ex AS (SELECT msg_id, field, unnest(bigrams) AS bigram FROM bg)
SELECT field, bigram, COUNT(*) AS occurrences, COUNT(DISTINCT msg_id) AS n_messages FROM ex GROUP BY ALL
"""

SPAM_BIGRAMS_SQL = f"""
WITH lab AS (
  SELECT msg_id, lower(trim(label, ' ')) = 'spam' AS spam FROM messages WHERE lower(trim(label, ' ')) IN ('spam', 'ham')
), n AS (SELECT count_if(spam) AS spam, count_if(NOT spam) AS ham FROM lab),
held AS (SELECT DISTINCT msg_id, field, unnest(bigrams) AS bigram FROM ({BIGRAMS_SQL})),
c AS (
  SELECT field, bigram, CAST(count_if(spam) AS BIGINT) AS n_spam, CAST(count_if(NOT spam) AS BIGINT) AS n_ham
  FROM held JOIN lab USING (msg_id) GROUP BY ALL
)
SELECT c.*, ((n_spam + 1) / (n.spam + 2)) / ((n_ham + 1) / (n.ham + 2)) AS spam_ratio FROM c, n
"""

DOCUMENT_VECTORS_SQL = f"""
WITH bg AS ({BIGRAMS_SQL}),
ex AS (SELECT msg_id, field, unnest(bigrams) AS bigram FROM bg),
j AS (SELECT ex.msg_id, ex.field, v.vector FROM ex LEFT JOIN bigram_vectors v USING (bigram)),
agg AS (
  SELECT msg_id, field, COUNT(vector) AS n_known,
         sum(vector[1]) AS s1, sum(vector[2]) AS s2, sum(vector[3]) AS s3, sum(vector[4]) AS s4, sum(vector[5]) AS s5
  FROM j GROUP BY ALL
)
SELECT bg.msg_id, bg.field, CAST(len(bg.bigrams) AS INTEGER) AS n_bigrams,
       CAST(coalesce(agg.n_known, 0) AS INTEGER) AS n_known,
       CASE WHEN len(bg.bigrams) = 0 THEN [0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]
            ELSE [coalesce(s1, 0) / len(bg.bigrams), coalesce(s2, 0) / len(bg.bigrams), coalesce(s3, 0) / len(bg.bigrams),
                  coalesce(s4, 0) / len(bg.bigrams), coalesce(s5, 0) / len(bg.bigrams)]::DOUBLE[] END AS vector
FROM bg LEFT JOIN agg USING (msg_id, field)
"""

_SCALED_SQL = f"""
WITH dv AS ({DOCUMENT_VECTORS_SQL}),
r AS (
  SELECT field, {', '.join(f'min(vector[{j}]) AS lo{j}, max(vector[{j}]) AS hi{j}' for j in range(1, 6))}
  FROM dv GROUP BY field
)
SELECT dv.msg_id, dv.field,
       [{', '.join(f'CASE WHEN hi{j} = lo{j} THEN 0.5 ELSE (vector[{j}] - lo{j}) / (hi{j} - lo{j}) END' for j in range(1, 6))}]
         AS scaled
FROM dv JOIN r USING (field)
"""

MINMAX_SCALE_SQL = _SCALED_SQL

ASSEMBLE_FEATURES_SQL = f"""
WITH s AS ({_SCALED_SQL})
SELECT m.msg_id, list_concat(a.scaled, b.scaled) AS features,
       CAST(CASE lower(trim(m.label, ' ')) WHEN 'ham' THEN 0 ELSE 1 END AS INTEGER) AS label_value
FROM messages m
JOIN s a ON a.msg_id = m.msg_id AND a.field = 'subject'
JOIN s b ON b.msg_id = m.msg_id AND b.field = 'body'
WHERE lower(trim(m.label, ' ')) IN ('ham', 'spam')
"""


def bigram_vocabulary_drift(spark: SparkSession, tables_dir: str, batch_size: int = 100) -> DataFrame:
    """Per field and fixed batch (train.csv first), the bigram occurrences and how many of them
    belong to bigrams seen in no earlier batch: how fast a vocabulary fitted on early batches goes
    stale. Counts are aggregated per (bigram, batch) and then per bigram, so a bigram present in
    every email collapses map-side and no per-occurrence join is needed."""
    from spamlane.operators.batching import file_rank
    from spamlane.operators.batching import fixed_batches as cut_batches

    msgs = read_table(spark, tables_dir, "messages").select("msg_id", "source_file", "subject", "body")
    batched = cut_batches(msgs, batch_size)
    seq = (file_rank() * F.lit(1 << 40) + F.col("batch_no")).alias("seq")
    emails = batched.select(
        "msg_id", "source_file", "batch_no", seq,
        projected_text("subject").alias("subject"), projected_text("body").alias("body"),
    )
    rows = X.bigram_lists(emails, ("msg_id", "source_file", "batch_no", "seq"))
    per = rows.select("field", "source_file", "batch_no", "seq", F.explode("bigrams").alias("bigram")).groupBy(
        "field", "bigram", "seq", "source_file", "batch_no"
    ).agg(F.count(F.lit(1)).alias("occ"))
    first = per.groupBy("field", "bigram").agg(F.min_by(F.struct("source_file", "batch_no", "occ"), "seq").alias("f"))
    new = first.groupBy("field", F.col("f.source_file").alias("source_file"), F.col("f.batch_no").alias("batch_no")).agg(
        F.sum("f.occ").alias("n_new")
    )
    totals = per.groupBy("field", "source_file", "batch_no").agg(F.sum("occ").alias("n_bigrams"))
    out = totals.join(new, ["field", "source_file", "batch_no"], "left")
    return out.select(
        "field", "source_file", "batch_no", F.col("n_bigrams").cast("long"),
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        (F.coalesce("n_new", F.lit(0)) / F.col("n_bigrams")).alias("share_new"),
    )


BIGRAM_VOCABULARY_DRIFT_SQL = f"""
WITH p AS ({_field_rows_sql(_bigrams_sql)}),
b AS (
  SELECT msg_id, source_file, (ROW_NUMBER() OVER (PARTITION BY source_file ORDER BY msg_id) - 1) // 100 AS batch_no
  FROM messages
),
e AS (
  SELECT p.field, b.source_file, CAST(b.batch_no AS BIGINT) AS batch_no,
         CASE b.source_file WHEN 'train.csv' THEN 0 WHEN 'test.csv' THEN 1 ELSE 2 END * 1099511627776 + b.batch_no AS seq,
         unnest(p.v) AS bigram
  FROM p JOIN b USING (msg_id)
),
f AS (SELECT field, bigram, min(seq) AS first_seq FROM e GROUP BY ALL)
SELECT e.field, e.source_file, e.batch_no, COUNT(*) AS n_bigrams,
       COUNT(*) FILTER (WHERE e.seq = f.first_seq) AS n_new,
       COUNT(*) FILTER (WHERE e.seq = f.first_seq) / COUNT(*) AS share_new
FROM e JOIN f USING (field, bigram)
GROUP BY ALL
"""
