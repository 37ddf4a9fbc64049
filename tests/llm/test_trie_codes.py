"""Vector codes against plain distance calculations, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from spamlane.llm import trie_codes


def plain(rows, parts=8, entries=16, rounds=6):
    """Codes and errors by comparing every part with every entry."""
    rows = [(k, v) for k, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    numbers = np.array([[math.floor(4096 * x) for x in v] for _, v in sorted(rows, key=lambda r: r[0])])
    split = np.split(numbers, parts, axis=1)
    books = [p[:entries].copy() for p in split]
    for turn in range(rounds + 1):
        away = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(split, books)]
        nearest = [d.argmin(1) for d in away]
        for p, b, n in zip(split, books, nearest if turn < rounds else []):
            for e in set(n.tolist()):
                b[e] = p[n == e].sum(0) // (n == e).sum()
    keys = sorted(k for k, _ in rows)
    codes = ["".join(f"{n[i]:02x}" for n in nearest) for i in range(len(keys))]
    return {k: (c, int(e)) for k, c, e in zip(keys, codes, sum(d.min(1) for d in away))}, [b.tolist() for b in books]


def coded(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whole2 string").repartition(4)
    vectors, width = trie_codes.whole_vectors(table)
    books = trie_codes.train(vectors, width)
    if not books[0]:
        return {}, books
    found = vectors.select("vec_id", trie_codes.codes(F.col("whole"), books).alias("c")).select("vec_id", "c.*").collect()
    return {r["vec_id"]: (r["code"], r["error"]) for r in found}, books


def test_codes_equal_a_plain_calculation(spark):
    rng = random.Random(1)
    rows = [(k, [round(rng.gauss(0, 0.2), 2) for _ in range(24)], "x") for k in range(400)]
    rows += [(k, rows[7][1], None) for k in range(400, 700)]
    rows += [(700, None, ""), (701, [0.1] * 23 + [None], ""), (702, [float("nan")] * 24, ""), (703, [float("inf")] * 24, "")]
    want, books = plain([r[:2] for r in rows])
    got, trained = coded(spark, rows)
    assert got == want and trained == books


def test_few_or_no_vectors(spark):
    rows = [(k, [0.5 * k] * 8, "") for k in range(3)]
    got, books = coded(spark, rows)
    assert got == {k: (f"{k:02x}" * 8, 0) for k in range(3)} and len(books[0]) == 3
    assert coded(spark, [(1, None, "")]) == ({}, [[]] * 8)


def test_short_and_huge_vectors(spark):
    got, _ = coded(spark, [(1, [1e300] * 8, ""), (2, [1.0], ""), (3, [], "")])
    assert sorted(got) == [1, 2, 3] and all(error == 0 for _, error in got.values())


def test_walk_agrees_with_all_distances_beyond_one_block(monkeypatch):
    monkeypatch.setattr(trie_codes, "LEAVES", 50)
    rng = np.random.default_rng(2)
    leaves, place = trie_codes.sorted_parts(rng.integers(-3, 4, (2000, 4)))
    entries = rng.integers(-3, 4, (16, 4))
    nearest, distance = trie_codes.walk(leaves, entries)
    away = ((leaves[:, None] - entries) ** 2).sum(2)
    assert (nearest == away.argmin(1)).all() and (distance == away.min(1)).all() and len(place) == 2000
