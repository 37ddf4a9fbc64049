"""Token ids of texts with very long white space, and loss-free prompts in packed sequences."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spamlane.llm import bpe, packing
from spamlane.llm.token_ids import document_ids


@pytest.fixture(scope="module")
def spec():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text("utf-8")


def test_long_white_space_has_the_ids_of_the_tokenizer(spec):
    known, gap = Tokenizer.from_str(spec), 20_000
    for text in (" " * gap, f"a{' ' * gap}b", f"a{chr(10) * gap}b", f"{' ' * gap}{chr(10)}'s <|endoftext|>", f"x {chr(9) * gap} y{' ' * gap}"):
        assert document_ids(text, spec, 0).tolist() == [*known.encode(text, add_special_tokens=False).ids, 0]
    assert len(document_ids("a" + " " * 5_000_000 + "b", spec, 0)) == 5_000_002


def test_round_trip_in_one_pass(spark, spec):
    known, texts = Tokenizer.from_str(spec), [None, "", "a  b\n c", "é漢 <|endoftext|>", "word " * 200_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.round_trip(docs, spec).collect():
        text = texts[r["id"]] or ""
        assert r["decoded"] == text and r["ids"] == known.encode(text, add_special_tokens=False).ids
    assert bpe.round_trip(docs.limit(0), spec).collect() == []


def test_prompts_bear_no_loss(spark, spec):
    # Made-up examples: ten words each, of which the prompt takes most or none.
    docs = spark.createDataFrame([(k, "one two three four five six seven eight nine ten", 9 * (k % 2)) for k in range(40)], "doc_id long, text string, prompt int")
    limits = packing.Limits(tokens=60, segments=60, loss_tokens=16)
    pieces = packing.pack_documents(docs, spec, limits=limits, prompt_tokens_col="prompt").collect()
    loss = {}
    for p in pieces:
        bearing = np.arange(p["start"], p["start"] + p["length"]) >= 9 * (p["id"] % 2)
        loss[p["sequence_id"]] = loss.get(p["sequence_id"], 0) + int(bearing.sum())
    assert max(loss.values()) <= 16 and sum(loss.values()) == 20 * 11 + 20 * 2
    assert sum(p["length"] for p in pieces) == 40 * 11


def test_empty_texts_fill_a_sequence(spark, spec):
    docs = spark.range(2048).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text")).coalesce(1)
    pieces = packing.pack_documents(docs, spec, limits=packing.Limits(segments=1024))
    assert pieces.select("sequence_id").distinct().count() == 2
