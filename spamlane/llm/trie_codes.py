"""Short codes for vectors: each of eight parts becomes the number of its nearest codebook entry.

Distinct parts form a trie in lexicographic order: two parts share a node for every leading component they
have in common. A depth-first walk carries each node's summed distances to all entries, so a shared prefix
is compared with the codebook once; at a leaf the nearest entry is read off and its weighted sums grow.

Components are whole numbers, so results don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.llm.storage import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components beyond this size are held at it; squared distances of long parts then still fit 64 bits.
LARGEST = 2**27
#: Leaves that are walked at a time; it bounds the memory of the carried distances.
LEAVES = 8192

Codebook = list[list[int]]


def sorted_parts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, and the place of each given row among them."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(1)) if len(rows) else np.zeros(0, bool)
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place


def walk(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry (ties: the first) and squared distance of each of the distinct, sorted ``parts``.

    Leaves come in depth-first order, and a run of them is walked together, from the root down. ``fresh`` tells where a leaf leaves the path
    of the one before it; only there does a node begin, and only nodes are compared with the codebook.
    """
    nearest, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for at in range(0, len(parts), LEAVES):
        leaves = parts[at : at + LEAVES]
        fresh = np.zeros(len(leaves), bool)
        fresh[0] = True
        node = np.zeros(len(leaves), np.int64)
        carried = np.zeros((1, len(entries)), np.int64)
        for depth in range(parts.shape[1]):
            fresh[1:] |= leaves[1:, depth] != leaves[:-1, depth]
            first = np.flatnonzero(fresh)
            step = leaves[first, depth, None] - entries[:, depth]
            carried = carried[node[first]] + step * step
            node = np.cumsum(fresh) - 1
        best = carried.argmin(1)
        nearest[at : at + LEAVES] = best[node]
        distance[at : at + LEAVES] = carried[np.arange(len(best)), best][node]
    return nearest, distance


def whole_numbers(vector: Column) -> Column:
    """The vector's components times ``SCALE``, rounded down; NULL where one is NULL or not finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    whole = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(LARGEST)), F.lit(-LARGEST))).cast("int")
    return F.when(~F.exists(vector, odd), F.transform(vector, whole))


def whole_vectors(table: DataFrame, vector_col: str = "embedding", parts: int = PARTS) -> tuple[DataFrame, int]:
    """``table`` with ``whole``, its vectors in whole numbers, without rows whose vector is NULL or holds a NULL or
    an infinite or undefined component; and the number of components, a multiple of ``parts``.

    Shorter vectors are filled up with zeros.
    """
    kept = table.withColumn("whole", whole_numbers(F.col(vector_col))).filter(F.col("whole").isNotNull())
    longest = kept.agg(F.max(F.size("whole"))).first()[0] or 0
    width = max(-(-longest // parts), 1) * parts
    return kept.withColumn("whole", F.concat("whole", F.array_repeat(F.lit(0), F.lit(width) - F.size("whole")))), width


def _split(whole: pa.Array, width: int, parts: int) -> list[np.ndarray]:
    rows = whole.flatten().to_numpy().reshape(-1, width)
    return [p.astype(np.int64) for p in np.split(rows, parts, axis=1)]


def train(vectors: DataFrame, width: int, id_col: str = "vec_id", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[Codebook]:
    """One codebook per part of the ``whole`` vectors: the first ``entries`` by id (NULL ids last), each then moved
    ``rounds`` times to the rounded-down mean of the parts nearest to it. An entry without any stays. Fewer
    vectors give fewer entries, and an empty table gives none."""
    chosen = vectors.orderBy(F.col(id_col).asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    if not chosen:
        return [[] for _ in range(parts)]
    size = width // parts
    books = [[r["whole"][p * size : (p + 1) * size] for r in chosen] for p in range(parts)]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted_parts(rows) for rows in _split(batch.column("whole"), width, parts)]
            columns = range(parts), [t.astype("<i4").tobytes() for t, _ in found], [np.bincount(p).astype("<i4").tobytes() for _, p in found]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names, types = ["part", "trie", "weights"], [pa.int32(), pa.binary(), pa.binary()]
    tries = stored(vectors.select("whole").mapInArrow(build, "part int, trie binary, weights binary"), "part_tries")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, len(chosen), size + 1), np.int64)
        for batch in batches:
            for part, trie, weights in zip(*(batch.column(c).to_pylist() for c in names)):
                leaves = np.frombuffer(trie, "<i4").astype(np.int64).reshape(-1, size)
                weight = np.frombuffer(weights, "<i4").astype(np.int64)[:, None]
                nearest, _ = walk(leaves, np.array(books[part], np.int64))
                counted = np.hstack([leaves * weight, weight])
                for entry in np.unique(nearest):
                    total[part, entry] += counted[nearest == entry].sum(0)
        at = [*np.nonzero(total), total[np.nonzero(total)]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in at], names=["part", "entry", "place", "total"])

    for _ in range(rounds):
        moved = tries.mapInArrow(sums, "part long, entry long, place long, total long")
        found = moved.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
        total = {(r["part"], r["entry"], r["place"]): int(r["total"]) for r in found}
        books = [[
            [total.get((p, e, d), 0) // n for d in range(size)] if (n := total.get((p, e, size), 0)) else entry
            for e, entry in enumerate(book)
        ] for p, book in enumerate(books)]
    return books


def codes(whole: Column, books: list[Codebook]) -> Column:
    """For a column of ``whole`` vectors: their ``code``, two hex digits per part, and the summed squared distance
    (``error``) of their parts to the entries named there."""

    @F.arrow_udf("code string, error long")
    def nearest(vectors: pa.Array) -> pa.Array:
        width = len(books) * len(books[0][0])
        names, error = np.empty((len(vectors), len(books)), np.uint8), np.zeros(len(vectors), np.int64)
        for p, rows in enumerate(_split(vectors, width, len(books))):
            leaves, place = sorted_parts(rows)
            entry, distance = walk(leaves, np.array(books[p], np.int64))
            names[:, p] = entry[place]
            error += distance[place]
        return pa.StructArray.from_arrays([pa.array([n.tobytes().hex() for n in names], pa.string()), pa.array(error)], names=["code", "error"])

    return nearest.asNondeterministic()(whole)
