"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir) that returns a DataFrame. ``run`` writes every
result to the cluster's shared folder and reads it again, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.llm import exact_dedup, packing, quality_model, secrets, similarity_join
from spamlane.llm.queries import is_held_out, tokenizer
from spamlane.llm.storage import stored
from spamlane.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality network rejects."""
    labels = read_table(spark, tables_dir, "labels").filter(~is_held_out(F.col("doc_id")))
    net = quality_model.train(*quality_model.sample(docs, labels))
    scored = docs.select(F.struct("*").alias("row"), quality_model.score(F.col("text"), net).alias("score"))
    return scored.filter("score >= 0.5").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return similarity_join.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts and correct ``n_chars``; documents without any stay as they are."""
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    masked = F.when(F.size("spans") > 0, secrets.redact(F.col("row.text"), F.col("spans"))).otherwise(F.col("row.text"))
    found = found.select("row", "spans", masked.alias("masked"))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("row.n_chars"))
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1024, one row per piece."""
    return packing.pack_documents(docs, tokenizer()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
