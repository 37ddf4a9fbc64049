"""Corpus jobs over the ``documents`` and ``pages`` tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.llm import alignment, bpe, packing, quality_model, secrets, sharding, similarity_join, token_matrices, trie_codes, warc
from spamlane.llm import exact_dedup as dedup
from spamlane.llm import quality_rules as rules
from spamlane.llm.storage import stored
from spamlane.session import new_run_dir, read_table


def tokenizer() -> str:
    """Contents of the vocabulary file ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of which, and the one of each group that stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup.mark_copies(docs).select(
        F.col("row.doc_id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdicts of the line-first quality rules for every document."""
    out = rules.measure(read_table(spark, tables_dir, "documents"))
    return out.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_chars",
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards of at most 64 MB of text and list what each shard file holds."""
    assigned = sharding.assign_shards(read_table(spark, tables_dir, "documents"))
    path = f"{new_run_dir(spark, 'document_shards')}/shards"
    sharding.write_shards(assigned, path)
    return sharding.read_shards(spark, path).select(F.col("row.doc_id").alias("doc_id"), "shard", "bytes", "shard_bytes")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds secrets, by fixed patterns and by how random a string looks."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), count(0).alias("n_assign"), count(1).alias("n_access"),
        count(2).alias("n_hex"), F.sha2(secrets.spans_text(F.col("base")), 256).alias("base_sha256"),
        secrets.spans_text(F.col("spans")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    found = bpe.round_trip(read_table(spark, tables_dir, "documents"), tokenizer())
    return found.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1024 tokens, one row per piece."""
    pieces = packing.pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer(), limits=packing.Limits(segments=1024)
    )
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset",
    )


def document_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in packed token-id rows of 2048, with segment lengths and position resets."""
    out = token_matrices.token_matrices(read_table(spark, tables_dir, "documents"), tokenizer())
    return out.withColumnRenamed("ids", "doc_ids")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and describe every capture that is read back from them."""
    path = f"{new_run_dir(spark, 'page_archives')}/warc"
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    captures = warc.read_captures(spark, path)
    response, metadata = F.col("response"), F.col("metadata")
    read_back = F.when(response["type"] == "response", F.sha1(response["payload"]))
    return captures.select(
        warc.field(metadata, "key").cast("long").alias("page_id"), response["payload_bytes"].alias("payload_bytes"),
        F.coalesce(read_back, F.regexp_replace(response["payload_digest"], "^sha1:", "")).alias("payload_digest"),
        response["type"].alias("record_type"), warc.field(metadata, "revisit-of").cast("long").alias("refers_to"),
        F.col("request.start_line").alias("request_line"),
    )


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones outside the held-out third."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    net = quality_model.train(*quality_model.sample(docs, labels))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_model.score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, directly or over others between them."""
    found = similarity_join.near_copies(read_table(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as a code of eight codebook entries, with the error that this brings."""
    vectors, width = trie_codes.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    vectors = stored(vectors.select("vec_id", "label", "whole"), "whole_vectors")
    books = trie_codes.train(vectors, width)
    listed = ",".join(str(x) for book in books for entry in book for x in entry)
    if not listed:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = vectors.select("vec_id", "label", trie_codes.codes(F.col("whole"), books).alias("found"))
    coded = stored(coded.select("vec_id", "label", "found.code", "found.error"), "vector_codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(similarity_join.small(by_label), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256")
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model line up in every document."""
    pieces = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    found = alignment.align_tokens(read_table(spark, tables_dir, "documents"), tokenizer(), pieces)
    return found.select(
        F.col("id").alias("doc_id"), F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", "n_links",
        "n_best", "count_sum", "groups_sha256",
    )
