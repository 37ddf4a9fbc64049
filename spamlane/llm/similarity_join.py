"""Jaccard similarity join of documents on word shingles, and the groups that its links form.

Two sets that are similar enough share a token among the first tokens of each, under any order of all
tokens. Candidates share one when rare tokens come first; they must also share enough of them under
two further orders, and only then are their texts compared.

Large groups of near copies never become all their pairs: each document is first compared with one
document that shares its rare tokens, and later comparisons are made only between groups that are
still apart. Documents with equal sets count as one throughout.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from spamlane.llm.storage import stored

#: Words of a shingle, and the similarity of linked documents as a fraction.
WORDS, OVER, UNDER = 5, 4, 5
#: Counters of the token frequency sketch, and the slices in which tasks hand it on.
COUNTERS, SLICES = 2**20, 16
#: Rows of (id) or (id, id) that are broadcast at most; larger tables are joined by shuffle.
BROADCAST_ROWS = 1_000_000
#: A token that more documents share is worked off in blocks of so many documents.
FEW, BLOCK = 64, 512
#: Characters of text that a task turns into sets at a time.
CHARACTERS = 1_000_000


class WordHashes(dict):
    """64-bit hashes of words, kept for the words seen lately."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """The text's set of shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text of fewer than five
    words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out += hashes[k : len(hashes) - width + 1 + k] * FACTORS[k]
        out ^= out >> np.uint64(29)
    out *= FACTORS[0]
    return np.unique(out ^ (out >> np.uint64(32)))


def prefix_size(n: int) -> int:
    """How many first tokens of a set of ``n`` must include one of any similar set."""
    return n - -(-OVER * n // UNDER) + 1


def similar(common: int, n: int, m: int) -> bool:
    return n > 0 and UNDER * common >= OVER * (n + m - common)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and sets of some documents at a time."""
    for batch in batches:
        keys, sets, size = [], [], 0
        for key, text in zip(*batch.columns):
            text = text.as_py()
            keys.append(key.as_py())
            sets.append(shingles(text))
            size += len(text or "")
            if size >= CHARACTERS:
                yield keys, sets
                keys, sets, size = [], [], 0
        if keys:
            yield keys, sets
    HASHES.clear()


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per document (id, text): (id, n, digest of its set, NULL where empty); and, in rows with ``slice``, how
    often tokens fall on each counter of the frequency sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.uint32)
        for keys, sets in _batches(batches):
            counts += np.bincount(counter(np.concatenate(sets)), minlength=COUNTERS).astype(np.uint32)
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            columns = [keys, list(map(len, sets)), digests, [None] * len(keys), [None] * len(keys)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        if counts.any():
            parts = [c.astype("<u4").tobytes() for c in np.split(counts, SLICES)]
            columns = [[None] * SLICES, [None] * SLICES, [None] * SLICES, list(range(SLICES)), parts]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names, types = ["id", "n", "digest", "slice", "counts"], [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    return docs.mapInArrow(run, "id long, n long, digest binary, slice int, counts binary")


def counter(tokens: np.ndarray) -> np.ndarray:
    """The sketch counter of each token."""
    return (tokens >> np.uint64(44)).astype(np.int64)


def frequency_classes(described: DataFrame) -> np.ndarray:
    """For each counter of the sketch, how frequent its tokens are over all documents, on a log scale (one byte)."""

    def total(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS // SLICES, np.int64)
        for part in parts:
            for some in part.column("counts"):
                counts += np.frombuffer(some.as_py(), "<u4" if len(some.as_py()) == 4 * len(counts) else "<i8")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([counts.tobytes()])], names=["slice", "counts"])

    parts = described.filter("slice is not null").select("slice", "counts", (F.rand(1) * 16).cast("int").alias("part"))
    some = parts.groupBy("slice", "part").applyInArrow(total, "slice int, counts binary")
    rows = some.groupBy("slice").applyInArrow(total, "slice int, counts binary").collect()
    counts = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for r in rows:
        counts[r["slice"]] = np.frombuffer(r["counts"], np.int64)
    return np.minimum(4 * np.log2(counts.ravel() + 1), 255).astype(np.uint8)


def prefixes(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """Per document (id, text) with words: (id, n, ``tokens``: its first tokens when rare ones come first,
    ``short``: 16 bits of every token, by ascending hash)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, sets in _batches(batches):
            rows = []
            for key, s in zip(keys, sets):
                if n := len(s):
                    p = prefix_size(n)
                    order = (classes[counter(s)].astype(np.uint64) << np.uint64(56)) | (s >> np.uint64(8))
                    first = s[np.argpartition(order, p - 1)[:p]] if p < n else s
                    rows.append((key, n, first.view(np.int64), s.astype("<u2").tobytes()))
            if rows:
                ids, sizes, tokens, short = zip(*rows)
                ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))
                columns = [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), lists, pa.array(short, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "tokens", "short"])

    return docs.mapInArrow(run, "id long, n long, tokens array<long>, short binary")


def least_common(n: int, m: int) -> int:
    """How many tokens sets of ``n`` and ``m`` must share to be similar."""
    return -(-OVER * (n + m) // (OVER + UNDER))


@F.arrow_udf(BooleanType())
def shares_prefixes(n: pa.Array, short: pa.Array, m: pa.Array, short2: pa.Array) -> pa.Array:
    """Whether two sets can be similar: they share enough first tokens by ascending and by descending hash,
    and enough tokens in all. Equal 16 bits of different tokens only ever let more pairs pass."""
    marked, out = np.zeros(2**16, bool), []
    for a, x, b, y in zip(n.to_pylist(), short, m.to_pylist(), short2):
        ok = UNDER * min(a, b) >= OVER * max(a, b)
        if ok:
            p, q, least = prefix_size(a), prefix_size(b), least_common(a, b)
            first, second = np.frombuffer(x.as_py(), "<u2"), np.frombuffer(y.as_py(), "<u2")
            in_prefix = least - max(a - p, b - q)
            orders = (first[:p], second[:q], in_prefix), (first[-p:], second[-q:], in_prefix), (first, second, least)
            for s, t, enough in orders:
                marked[t] = True
                ok = ok and int(marked[s].sum()) >= enough
                marked[t] = False
        out.append(ok)
    return pa.array(out, pa.bool_())


@F.arrow_udf(BooleanType())
def similar_texts(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether the shingle sets of two texts are similar, compared in full."""
    known = functools.lru_cache(maxsize=64)(shingles)
    out = []
    for x, y in zip(a, b):
        s, t = known(x.as_py()), known(y.as_py())
        out.append(similar(len(np.intersect1d(s, t, assume_unique=True)), len(s), len(t)))
    return pa.array(out, pa.bool_())


def small(table: DataFrame) -> DataFrame:
    """``table`` with a broadcast hint if a count shows that it is small."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def links(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose documents are similar."""
    side = lambda x, y: sets.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}"), F.col("short").alias(f"short_{x}"))
    checked = pairs.join(side("a", "n"), "a").join(side("b", "m"), "b")
    checked = checked.filter(shares_prefixes("n_a", "short_a", "n_b", "short_b")).select("a", "b")
    checked = stored(checked, "candidates")
    first = docs.join(small(checked), F.col("id") == F.col("a")).select("a", "b", F.col("text").alias("text_a"))
    wanted = small(checked.select(F.col("b").alias("id")).distinct())
    second = docs.join(wanted, "id", "left_semi").select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return stored(first.join(second, "b").filter(similar_texts("text_a", "text_b")).select("a", "b"), "links")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b): the smallest id that it reaches."""
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(
            F.min("component").alias("near")
        )
        nearer = labels.join(near, "id").select("id", F.least("component", "near").alias("next"), "component")
        nearer = stored(nearer, "nearer")
        far = nearer.select(F.col("id").alias("next"), F.col("next").alias("far"))
        moved = stored(nearer.join(far, "next").select("id", F.col("far").alias("component"), F.col("component").alias("old")), "labels")
        labels = moved.select("id", "component")
        if moved.filter("component <> old").isEmpty():
            return labels


def _relabel(labels: DataFrame, found: DataFrame) -> DataFrame:
    """``labels`` (id, component) after the ``found`` links have joined some components."""
    of = lambda x: labels.select(F.col("id").alias(x), F.col("component").alias(f"{x}_in"))
    edges = found.join(of("a"), "a").join(of("b"), "b").select(F.col("a_in").alias("a"), F.col("b_in").alias("b")).filter("a <> b")
    joined = components(edges).select(F.col("id").alias("component"), F.col("component").alias("to"))
    return stored(labels.join(joined, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "labels")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: (id, n_shingles, component_id), the smallest id that it reaches over links.

    Two documents link when the Jaccard similarity of their sets of five-word shingles is at least 0.8.
    A NULL or empty text has an empty set and links with nothing. Ids should be unique: rows that share
    one are taken as one document. A row with a NULL id gets the component of the documents with an equal
    set, or NULL.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = stored(describe_sets(docs), "sets")
    classes = frequency_classes(described)
    described = described.filter("slice is null").select("id", "n", "digest")
    equal = stored(described.filter("digest is not null").groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n_equal")
    ).filter("n_equal > 1").select("digest", "first"), "equal_sets")
    small_equal = small(equal)
    repeats = stored(described.join(small_equal, "digest").filter("id <> first").select("id"), "repeats")
    distinct = docs.filter("id is not null").join(small(repeats), "id", "left_anti")

    sets = stored(prefixes(distinct, classes), "prefixes")
    tokens = sets.select("id", "n", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    mixed = tokens.join(stored(shared, "shared_tokens"), "token").withColumn("component", F.col("id"))
    mixed = stored(mixed, "token_members")

    labels = mixed.select("id", "component").distinct()
    compared, useful = None, True
    while useful:
        central = stored(_with_central(mixed, compared), "central_pairs")
        compared = central if compared is None else compared.unionByName(central)
        linked = links(central, sets, distinct)
        labels = _relabel(labels, linked)
        mixed = _mixed(mixed.drop("component", "held"), labels)
        useful = _many(mixed) and 10 * linked.count() >= central.count()
    labels = _relabel(labels, links(_apart(mixed, sets), sets, distinct))

    out = described.join(small_equal, "digest", "left").withColumn("set_id", F.coalesce("first", "id"))
    out = out.join(labels.select(F.col("id").alias("set_id"), "component"), "set_id", "left")
    return out.select("id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id. Rows with a NULL id stay."""
    found = near_copies(docs, id_col, text_col)
    dropped = stored(found.filter("id <> component_id").select(F.col("id").alias("dropped_id")).distinct(), "near_copies")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"))
    return rows.join(small(dropped), F.col("id") == F.col("dropped_id"), "left_anti").select("row.*")


def _mixed(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows (token, id, n) whose token lies in several components, with their component and how many
    rows have the token."""
    placed = members.join(small(labels), "id")
    spread = placed.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("held")
    )
    return stored(placed.join(stored(spread.filter("low < high").select("token", "held"), "spread"), "token"), "mixed")


def _many(mixed: DataFrame) -> bool:
    """Whether comparing all rows of each token would take more than a few comparisons per row."""
    rows, pairs = mixed.agg(F.count(F.lit(1)), F.sum("held")).first()
    return rows > 0 and pairs > 8 * rows


def _with_central(mixed: DataFrame, compared: DataFrame | None) -> DataFrame:
    """For each document (a), of those in other components the one (b) that shares most tokens with others.

    The most connected document of each token stands for all of them; of several, the one met for most
    tokens is taken. Documents that were taken before are left out.
    """
    weight = mixed.groupBy("id").agg(F.sum("held").alias("weight"))
    if compared is not None:
        weight = weight.join(compared.select(F.col("b").alias("id")).distinct(), "id", "left_anti")
    best = mixed.join(small(stored(weight, "weights")), "id").groupBy("token").agg(
        F.max(F.struct("weight", "id", "component")).alias("best")
    )
    pairs = mixed.join(stored(best, "central"), "token").filter(F.col("component") != F.col("best.component"))
    counted = pairs.groupBy("id", F.col("best.id").alias("b")).count()
    return counted.groupBy(F.col("id").alias("a")).agg(F.max_by("b", F.struct("count", "b")).alias("b"))


def _apart(mixed: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that share a rare token but no component, and whose sizes allow a link.

    Tokens that many documents share are worked off in blocks, which hand on only pairs that can be similar.
    """
    few = mixed.filter(F.col("held") <= FEW)
    other = few.select("token", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("in_b"))
    pairs = few.join(other, "token").filter(
        (F.col("component") < F.col("in_b")) & (UNDER * F.least("n", "m") >= OVER * F.greatest("n", "m"))
    ).select(F.col("id").alias("a"), "b")

    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    many = mixed.filter(F.col("held") > FEW).withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    many = many.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "token", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "n", "component"
    ).join(sets.select("id", "short"), "id")
    return pairs.unionByName(many.groupBy("token", "i", "j").applyInArrow(_block_pairs, "a long, b long")).distinct()


def _block_pairs(block: pa.Table) -> pa.Table:
    """Pairs of a block, or between two blocks, that lie in different components and can be similar."""
    ids, n, component, own = (block.column(c).to_numpy() for c in ("id", "n", "component", "own"))
    short = [np.frombuffer(x.as_py(), "<u2") for x in block.column("short")]
    tokens, starts = np.concatenate(short), np.cumsum(n) - n
    marked, a, b = np.zeros(2**16, bool), [], []
    for k, s in enumerate(short):
        marked[s] = True
        common = np.add.reduceat(marked[tokens].astype(np.int64), starts)
        marked[s] = False
        near = ((OVER + UNDER) * common >= OVER * (n + n[k])) & (component > component[k])
        near &= (own != own[k]) | (own.min() == own.max())
        a += [ids[k]] * int(near.sum())
        b += ids[near].tolist()
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
