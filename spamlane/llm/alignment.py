"""Which tokens of two tokenizers stand for the same bytes, and how often each pair of ids does so in a corpus.

Tasks align blocks of documents. A block's links leave it as runs: the sorted id pairs of one radix class of the
first side, each with the number of documents that hold it, compressed with zstd. Per class, a heap merges all
runs and sums each pair's documents. Pairs come in the order of their first id, so that id's highest count is
known when its last pair has passed. A second pass over the runs hands the counts back to the blocks they came
from. Spark's sorted shuffles do the partitioning and the spilling; a task holds one merged class or one block.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamlane.llm.storage import stored
from spamlane.llm.token_ids import encoding, text_ids

#: Classes of first-side ids; the pairs of one class fit a task's memory whatever the corpus size.
CLASSES = 256
#: Characters and documents of a block, characters that are split at a time, and runs that are merged at a time.
BLOCK_CHARACTERS, BLOCK_DOCUMENTS, STRETCH, FAN_IN = 4_000_000, 20_000, 500_000, 64
#: Characters whose new words are learned together.
LEARNED = 500_000
#: Blocks that one task of the last step reads.
BLOCKS_PER_TASK = 8
#: Both tokenizers start anew at a space between visible characters, so words before and after are independent.
CUT = re.compile(r"(?<=[^ ]) (?=\S)")
#: Second-side ids take the lower bits of a pair's key.
LOW = 24


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places ``start`` to ``start + size`` of every range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Side:
    """One tokenizer's tokens: their bytes, and their ids as text before a comma or before another mark."""

    def __init__(self, of_id: list[bytes], mark: str):
        self.bytes = of_id
        self.sizes = np.fromiter(map(len, of_id), np.int64, len(of_id))
        self.texts = [f"{i}{m}" for i in range(len(of_id)) for m in (",", mark)]


class Aligner:
    """Aligns words and remembers them. ``limit`` bounds the characters that are remembered."""

    def __init__(self, first: str, second: bytes, limit: int = 2_000_000):
        self.encoding, self.pieces = encoding(first), sentencepiece.SentencePieceProcessor(model_proto=second)
        piece = lambda i: self.pieces.id_to_piece(i)
        self.first = Side([self.encoding.decode_single_token_bytes(i) for i in range(self.encoding.n_vocab)], "|")
        self.second = Side([
            bytes([int(piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.pieces.get_piece_size())
        ], ";")
        self.marked = self.first.texts + self.second.texts
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.texts: list[str] = []
        self.counts = np.zeros((0, 5), np.int64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.keys, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, words: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Ids of both sides, and which words a tokenizer changes; those have no ids."""
        one = [self.encoding.encode_ordinary(" " + w) if len(w) < 10_000 else text_ids(" " + w, self.encoding, special=False).tolist() for w in words]
        two = self.pieces.encode(words, num_threads=1)
        joined = lambda side, ids: b"".join(map(side.bytes.__getitem__, chain.from_iterable(ids)))
        changed = np.zeros(len(words), bool)
        if not joined(self.first, one) == joined(self.second, two) == "".join(" " + w for w in words).encode():
            for k, word in enumerate(words):
                if not joined(self.first, one[k : k + 1]) == joined(self.second, two[k : k + 1]) == (" " + word).encode():
                    changed[k], one[k], two[k] = True, [], []
        return one, two, changed

    def _learn(self, words: list[str]) -> None:
        """Groups, links and their text for new words, all at once: no token crosses from one word to the next."""
        *encoded, changed = self._encode(words)
        tokens = [np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded]
        words_of = [np.repeat(np.arange(len(words)), list(map(len, ids))) for ids in encoded]
        ends = [np.cumsum(side.sizes[t]) for side, t in zip((self.first, self.second), tokens)]
        common = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(common, e) for e in ends]
        word_of_group = np.zeros(len(common), np.int64)
        word_of_group[groups[0]] = words_of[0]

        # Equal tokens of a group count once, with how many they are; then each meets all of the other side.
        distinct = []
        for t, g in zip(tokens, groups):
            key, n = np.unique(g << LOW | t, return_counts=True)
            distinct.append((key >> LOW, key & 2**LOW - 1, n))
        (g, a, n), (h, b, m) = distinct
        others = np.bincount(h, minlength=len(common))
        met = spread((np.cumsum(others) - others)[g], others[g])
        keys, times = np.repeat(a, others[g]) << LOW | b[met], np.repeat(n, others[g]) * m[met]
        held = np.bincount(word_of_group[g], others[g], len(words)).astype(np.int64)
        links = np.bincount(np.repeat(word_of_group[g], others[g]), times, len(words)).astype(np.int64)

        # The groups' text: tokens by group, first side first, each with the mark that follows it.
        last = [np.append(np.diff(x), 1) > 0 for x in groups]
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        places = np.concatenate([2 * tokens[0] + last[0], 2 * tokens[1] + last[1] + len(self.first.texts)])[order]
        marked = list(map(self.marked.__getitem__, places.tolist()))
        sizes = np.fromiter(map(len, marked), np.int64, len(marked))
        until = np.cumsum(np.bincount(np.concatenate(words_of)[order], sizes, len(words)).astype(np.int64)).tolist()
        joined = "".join(marked)
        self.texts += [joined[x : y - 1] if y > x else "" for x, y in zip([0, *until], until)]

        counts = [*(np.bincount(w, minlength=len(words)) for w in words_of), np.bincount(word_of_group, minlength=len(words)), links, changed]
        self.counts = np.concatenate([self.counts, np.column_stack(counts).astype(np.int64)])
        self.starts = np.append(self.starts, len(self.keys) + np.cumsum(held) - held)
        self.sizes = np.append(self.sizes, held)
        self.keys, self.times = np.append(self.keys, keys), np.append(self.times, times)
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.characters += sum(map(len, words))

    def _measure(self, stretches: Iterator[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, str]]:
        """For each stretch: five counts, id pairs, how often they are linked, and the groups' text."""
        while some := list(take_characters(stretches, LEARNED)):
            split = [CUT.split(s) for s in some]
            if self.characters > self.limit:
                self._forget()
            if new := list(dict.fromkeys(w for words in split for w in words if w not in self.known)):
                self._learn(new)
            for words in split:
                index = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
                at = spread(self.starts[index], self.sizes[index])
                text = ";".join(map(self.texts.__getitem__, index.tolist()))
                yield self.counts[index].sum(0), *summed(self.keys[at], self.times[at]), text

    def documents(self, texts: list[str]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """Per text: counts (tokens of both sides, groups, links), digest of the groups, id pairs and how often they
        are linked."""
        split = [stretches(t) for t in texts]
        measured = self._measure(chain.from_iterable(split))
        for some in split:
            digest, total, found = hashlib.sha256(), np.zeros(5, np.int64), []
            for counts, keys, times, text in islice(measured, len(some)):
                digest.update((";" if found else "").encode() + text.encode())
                total += counts
                found.append((keys, times))
            if not found or total[4]:
                yield np.zeros(4, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
            else:
                yield total[:4], digest.hexdigest(), *(summed(*map(np.concatenate, zip(*found))) if len(found) > 1 else found[0])


def stretches(text: str) -> list[str]:
    """The text in parts of about ``STRETCH`` characters, without the spaces at which it is cut."""
    out, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + STRETCH) if len(text) - at > STRETCH else None
        out.append(text[at : cut.start() if cut else len(text)])
        at += len(out[-1]) + 1
    return out


def take_characters(texts: Iterator[str], limit: int) -> Iterator[str]:
    """The next texts, until they have ``limit`` characters."""
    size = 0
    while size < limit and (text := next(texts, None)) is not None:
        size += len(text)
        yield text


@functools.lru_cache(maxsize=1)
def load(first: str, second: bytes) -> Aligner:
    """The aligner for two tokenizer files' contents; each Python worker builds it once."""
    return Aligner(first, second)


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values, "<i8").tobytes())


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "<i8")


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One run from several: a heap takes the lowest pair of all, and equal pairs' documents add up."""
    rows = heapq.merge(*(zip(keys.tolist(), n.tolist()) for keys, n in runs))
    flat = np.fromiter((x for row in rows for x in row), np.int64).reshape(-1, 2)
    return summed(flat[:, 0], flat[:, 1])


RUNS = "block long, class int, keys binary, counts binary"
DOCUMENTS = "ids array<long>, numbers binary, digests array<string>, sizes binary, times binary"


def _rows(columns: list[list], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def align_blocks(docs: DataFrame, first: str, second: bytes) -> DataFrame:
    """Blocks of documents (id, text): a row without ``class`` that holds the documents, whose ``keys`` are places among
    the block's pairs, and one run per class."""
    names = ["block", "class", "keys", "counts", "ids", "numbers", "digests", "sizes", "times"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.string()), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner, block = load(first, second), TaskContext.get().partitionId() << 32
        held: list[tuple] = []

        def close() -> Iterator[pa.RecordBatch]:
            nonlocal block
            ids, numbers, digests, keys, times = zip(*held)
            pairs, places, documents = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
            rows = [[block, None, pack(places), None, ids, pack(np.concatenate(numbers)), digests, pack(np.array(list(map(len, keys)))), pack(np.concatenate(times))]]
            kind = (pairs >> LOW) % CLASSES
            for k in np.unique(kind).tolist():
                rows.append([block, k, pack(pairs[kind == k]), pack(documents[kind == k]), *[None] * 5])
            yield _rows(list(zip(*rows)), names, types)
            held.clear()
            block += 1

        size = 0
        for batch in batches:
            ids = iter(batch.column("id").to_pylist())
            texts = (t.as_py() or "" for t in batch.column("text"))
            while some := list(take_characters(texts, LEARNED)):
                held += [(next(ids), *found) for found in aligner.documents(some)]
                size += sum(map(len, some))
                if size >= BLOCK_CHARACTERS or len(held) >= BLOCK_DOCUMENTS:
                    yield from close()
                    size = 0
        if held:
            yield from close()

    return docs.mapInArrow(run, f"{RUNS}, {DOCUMENTS}")


def count_pairs(runs: DataFrame) -> DataFrame:
    """Per class, all its pairs in ``keys`` and, in ``counts``, the documents that hold them; negative where no other
    pair with the same first id has more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def close() -> pa.RecordBatch:
            keys, counts = merged(held)
            first = np.flatnonzero(np.diff(keys >> LOW, prepend=-1))
            most = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(keys))))
            return _rows([[None], [current], [pack(keys)], [pack(np.where(counts == most, -counts, counts))]], names, types)

        for batch in batches:
            for kind, keys, counts in zip(*(batch.column(c) for c in ("class", "keys", "counts"))):
                if held and kind.as_py() != current:
                    yield close()
                    held = []
                current = kind.as_py()
                held.append((unpack(keys.as_py()), unpack(counts.as_py())))
                if len(held) == FAN_IN:
                    held = [merged(held)]
        if held:
            yield close()

    names, types = ["block", "class", "keys", "counts"], [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return runs.repartition("class").sortWithinPartitions("class").mapInArrow(run, RUNS)


def hand_back(runs: DataFrame, counted: DataFrame) -> DataFrame:
    """The ``runs`` with their pairs' corpus-wide counts (signed as above) in place of the block's own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for block, kind, keys, counts in zip(*batch.columns):
                pairs = unpack(keys.as_py())
                if not block.is_valid:
                    every, total = pairs, unpack(counts.as_py())
                else:
                    rows.append((block.as_py(), kind.as_py(), keys.as_py(), pack(total[np.searchsorted(every, pairs)])))
            if rows:
                yield _rows(list(zip(*rows)), names, [f.type for f in batch.schema])

    names = ["block", "class", "keys", "counts"]
    both = runs.unionByName(counted).repartition("class").sortWithinPartitions("class", F.col("block").asc_nulls_first())
    return both.mapInArrow(run, RUNS)


ALIGNED = "id long, n_first long, n_second long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"


def align_tokens(docs: DataFrame, first: str, second: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How two tokenizers cut each text: one row per row of ``docs``.

    ``first`` is the content of a byte-level ``tokenizers`` file and ``second`` that of a sentencepiece model. A
    space is put before each text, as the latter does by itself, and strings of special tokens count as text.
    Tokens form groups that end where tokens of both sides end, and within a group every token is linked with
    every one of the other side. Columns: the id; tokens of each side, groups and links; ``groups_sha256``, a
    digest of the groups as ``a1,a2|b1;a3|b2``; ``n_best``, links whose id pair is held by as many documents as
    any pair with the same first id; and ``count_sum``, the number of documents that hold the link's pair, over
    all links. A text that is NULL, empty or changed by a tokenizer has zeros and an empty digest. Repeated rows
    count as documents of their own; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = stored(align_blocks(rows, first, second), "aligned_blocks")
    runs = blocks.filter("class is not null").select("block", "class", "keys", "counts")
    counts = stored(hand_back(runs, stored(count_pairs(runs), "pair_counts")), "block_counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, found = None, [], []
        for batch in batches:
            for row in zip(*batch.columns):
                block, kind, some, n, ids, numbers, digests, sizes, times = (c.as_py() for c in row)
                if block != current:
                    current, keys, found = block, [], []
                if kind is not None:
                    keys.append(unpack(some))
                    found.append(unpack(n))
                    continue
                total = np.concatenate(found)[np.argsort(np.concatenate(keys))][unpack(some)] if keys else np.zeros(0, np.int64)
                times, ends = unpack(times), np.append(0, np.cumsum(unpack(sizes)))
                over = lambda x: np.diff(np.append(0, np.cumsum(x))[ends])
                columns = [ids, *unpack(numbers).reshape(-1, 4).T, digests, over(times * (total < 0)), over(times * np.abs(total))]
                yield _rows(columns, names, types)

    names = [c.split()[0] for c in ALIGNED.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in ALIGNED.split(", ")]
    documents = blocks.filter("class is null")
    both = counts.unionByName(documents, allowMissingColumns=True).select(*blocks.columns)
    tasks = documents.count() // BLOCKS_PER_TASK + 1
    return both.repartition(tasks, "block").sortWithinPartitions("block", F.col("class").asc_nulls_last()).mapInArrow(run, ALIGNED)
