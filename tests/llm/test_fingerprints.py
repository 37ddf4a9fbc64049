"""Fingerprints of made-up texts: equal texts, edited copies and unrelated ones."""

import random

import pytest
from pyspark.sql import functions as F

from spamlane.llm import fingerprints


def made_up(rng, n):
    return " ".join("".join(rng.choice("aeioustrnl") for _ in range(4)) for _ in range(n))


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(3)
    rows = []
    for k in range(60):
        text = made_up(rng, rng.randrange(40, 400))
        quarter = len(text) // 4
        rows.append((k, text, text[:-quarter] + made_up(rng, 400)[:quarter], made_up(rng, 200)))
    odd = [None, "", " \n\t", "one", "the same word " * 3000]
    rows += [(100 + k, t, t, "something else") for k, t in enumerate(odd)]
    table = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    lexicon = fingerprints.lexicon(table, most=1.0)
    marks = [fingerprints.marks(F.col(c), lexicon).alias(c) for c in ("text", "edited", "other")]
    marked = table.select("doc_id", *marks).cache()
    return {r["doc_id"]: r for r in marked.select(
        "doc_id", fingerprints.fingerprint(F.col("text")).alias("own"), fingerprints.fingerprint(F.col("edited")).alias("copy"),
        fingerprints.likeness(F.col("text"), F.col("edited")).alias("near"),
        fingerprints.likeness(F.col("text"), F.col("other")).alias("far"),
    ).collect()}


def test_edited_copies_are_nearer_than_other_texts(pairs):
    edited = [pairs[k] for k in range(60)]
    assert all(r["near"] > r["far"] for r in edited)
    assert sum(r["near"] for r in edited) / 60 > 0.6 and max(r["far"] for r in edited) < 0.3


def test_equal_texts_have_equal_fingerprints(pairs):
    for k in range(100, 105):
        assert pairs[k]["own"] == pairs[k]["copy"] and pairs[k]["near"] == 1.0 and pairs[k]["far"] == 0.0
    assert pairs[100]["own"] == pairs[101]["own"] == pairs[102]["own"] == ""


def test_lexicon_keeps_the_band(spark):
    rows = [(f"common {'middle' if k < 10 else 'x'} rare{k}",) for k in range(100)]
    table = spark.createDataFrame(rows, "text string")
    bitmap = fingerprints.lexicon(table, least=0.05, most=0.5)
    assert sum(bin(x & 2**64 - 1).count("1") for x in bitmap) == 2
    assert not any(fingerprints.lexicon(table.limit(0)))
