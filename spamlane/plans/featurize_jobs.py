"""Featurizing emails with learned bigram embeddings: fit once on training rows, or refit on every
batch so that each batch is featurized only from its own rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.text import TEXT_FIELDS
from spamlane.operators import embeddings as W
from spamlane.operators import emails as E
from spamlane.operators import features as X
from spamlane.operators.batching import fixed_batches as cut_batches
from spamlane.plans.learners import materialize
from spamlane.session import new_run_dir, read_table, shuffle_partitions

SEED = 42
VECTOR_COLS = ["subject_vector", "body_vector"]


def _field_sentences(emails: DataFrame, field: str) -> DataFrame:
    return emails.select("msg_id", F.col(f"{field}_bigrams").alias("bigrams"))


def word2vec_fit(spark: SparkSession, tables_dir: str, seed: int = SEED, min_count: int = 0) -> DataFrame:
    """Skip-gram embeddings of 5 values for every bigram, fitted separately on subjects and bodies."""
    emails = X.with_bigrams(E.project(read_table(spark, tables_dir, "messages")))
    run_dir = new_run_dir(spark, "word2vec")
    emails = materialize(emails.select("msg_id", "subject_bigrams", "body_bigrams"), f"{run_dir}/bigrams")
    W.require_bigrams(emails)
    parts = []
    for f in TEXT_FIELDS:
        vec = W.fit_vectors(_field_sentences(emails, f), seed, min_count=min_count)
        parts.append(vec.select(F.lit(f).alias("field"), "bigram", "vector"))
    return reduce(DataFrame.unionByName, parts)


def word2vec_fit_sampled(
    spark: SparkSession, tables_dir: str, seed: int = SEED, max_vocabulary: int = 50_000, max_sentences: int = 1_000_000
) -> DataFrame:
    """Embeddings fitted within a bounded vocabulary: the minimum count is raised until at most
    ``max_vocabulary`` bigrams remain, and sentences are sampled (seeded) down to about
    ``max_sentences`` when there are more. Reports the minimum count and sampling fraction used."""
    messages = read_table(spark, tables_dir, "messages")
    W.require_bigrams(X.with_bigrams(E.project(messages)))
    run_dir = new_run_dir(spark, "word2vec_sampled")
    n = messages.count()
    fraction = min(1.0, max_sentences / n) if n else 1.0
    # Sampled as texts, so that only the emails to learn from are cut into bigrams.
    emails = X.with_bigrams(E.project(messages if fraction == 1.0 else messages.sample(fraction=fraction, seed=seed)))
    emails = materialize(emails.select("msg_id", "subject_bigrams", "body_bigrams"), f"{run_dir}/bigrams")
    parts = []
    for f in TEXT_FIELDS:
        sentences = _field_sentences(emails, f)
        min_count = W.bounded_min_count(sentences, max_vocabulary)
        vec = W.fit_vectors(sentences, seed, min_count=min_count)
        parts.append(vec.select(
            F.lit(f).alias("field"), "bigram", "vector",
            F.lit(min_count).alias("min_count"), F.lit(float(fraction)).alias("sample_fraction"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _accepted_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_table(spark, tables_dir, "messages")
    return E.accepted(E.project(msgs, ("msg_id", "source_file")))


def featurize_fit_once(spark: SparkSession, tables_dir: str, seed: int = SEED, run_dir: str | None = None) -> DataFrame:
    """Embeddings and scaling ranges fitted once on training rows, then applied to every accepted
    email, clipped to [0, 1]. The fitted featurizer (vectors and ranges) is saved with the run."""
    run_dir = run_dir or new_run_dir(spark, "featurize_once")
    emails = E.split(X.with_bigrams(_accepted_emails(spark, tables_dir)), seed)
    emails = materialize(emails.select("msg_id", "label_value", "is_train", "subject_bigrams", "body_bigrams"), f"{run_dir}/bigrams")
    train = emails.filter("is_train")
    W.require_bigrams(train)
    parts = []
    for f in TEXT_FIELDS:
        vec = W.fit_vectors(_field_sentences(train, f), seed)
        parts.append(vec.select(F.lit(f).alias("field"), "bigram", "vector"))
    vocab = materialize(reduce(DataFrame.unionByName, parts), f"{run_dir}/featurizer/vectors")
    dv = materialize(X.document_vectors(emails, vocab, ["msg_id"], carry=["label_value", "is_train"]), f"{run_dir}/vectors")
    ranges = materialize(X.fit_minmax(dv.filter("is_train"), VECTOR_COLS), f"{run_dir}/featurizer/ranges")
    scaled = X.apply_minmax(dv, ranges, VECTOR_COLS, clip=True)
    return scaled.select("msg_id", X.assemble(scaled).alias("features"), "label_value", "is_train")


def per_batch_features(
    spark: SparkSession, emails: DataFrame, batch_cols: list[str], run_dir: str, seed: int = SEED
) -> DataFrame:
    """Refits embeddings and min-max ranges on every batch of ``emails`` (accepted rows with
    subject/body bigrams and ``label_value``) and returns the 10 scaled features per email.

    One job fits the embeddings of all batches and averages them per email; a second one scales per batch. Only
    the emails themselves are shuffled. A batch's features depend only on its own rows."""
    dv = materialize(W.group_document_vectors(emails, batch_cols, TEXT_FIELDS, seed), f"{run_dir}/vectors")
    return _scaled_per_batch(dv, batch_cols)


def pretrained_features(emails: DataFrame, vectors: DataFrame, key_cols: list[str], batch_cols: list[str], run_dir: str) -> DataFrame:
    """Mean pretrained bigram vectors per email, min-max scaled within each batch: 10 features per email.

    The means are saved before they are scaled, so the texts are read and looked up once."""
    # The batch is part of the key: carried text columns would make Spark sort every single bigram.
    dv = X.document_vectors(emails, vectors, [*key_cols, *batch_cols], carry=["label_value"])
    dv = materialize(dv.select(*key_cols, *batch_cols, "label_value", *VECTOR_COLS), f"{run_dir}/vectors")
    return _scaled_per_batch(dv, batch_cols)


def _scaled_per_batch(dv: DataFrame, batch_cols: list[str]) -> DataFrame:
    ranges = X.fit_minmax(dv, VECTOR_COLS, group_cols=batch_cols)
    scaled = X.apply_minmax(dv, ranges, VECTOR_COLS, group_cols=batch_cols)
    return scaled.withColumn("features", X.assemble(scaled)).drop(*[f"{c}{s}" for c in VECTOR_COLS for s in ("", "_scaled")])


def batched_emails(spark: SparkSession, tables_dir: str, batch_size: int) -> DataFrame:
    """Accepted emails with their fixed batch (per source file, msg_id order, counted over all rows)."""
    msgs = read_table(spark, tables_dir, "messages").select("msg_id", "source_file", "subject", "body", "label")
    batched = cut_batches(msgs, batch_size)
    return E.accepted(E.project(batched, ("msg_id", "source_file", "batch_no")))


def batch_bigrams(spark: SparkSession, tables_dir: str, batch_size: int) -> DataFrame:
    """The bigrams of :func:`batched_emails`, with each batch in one task, one after the other. The texts are shuffled
    and sorted before they grow to bigrams."""
    emails = batched_emails(spark, tables_dir, batch_size).repartition(shuffle_partitions(spark), "source_file", "batch_no")
    emails = emails.sortWithinPartitions("source_file", "batch_no")
    return X.with_bigrams(emails).select("msg_id", "source_file", "batch_no", "label_value", "subject_bigrams", "body_bigrams")


def featurize_per_batch(spark: SparkSession, tables_dir: str, batch_size: int = 100, seed: int = SEED) -> DataFrame:
    """Embeddings and scalers refitted on every batch of b emails, each batch featurized with its own."""
    run_dir = new_run_dir(spark, "featurize_batches")
    emails = batch_bigrams(spark, tables_dir, batch_size)
    out = per_batch_features(spark, emails, ["source_file", "batch_no"], run_dir, seed)
    return out.select("msg_id", "batch_no", "features", "label_value")
