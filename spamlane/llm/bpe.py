"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Words merge in contiguous arrays: one row per word holds its parts, a second one the ranks of
neighbouring parts. The lowest rank is merged, the boundary deleted and the two neighbouring ranks
looked up again, for many words at a time. Words met before come from a bounded cache.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Unicode white space, as the split pattern below sees it.
WHITE = "\t\n\x0b\x0c\r \x85\xa0  -     　"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: A space before a visible character always starts a word.
CHUNK_START = re.compile(f" (?=[^{WHITE}])")
OTHER_SPACE = re.compile(rf" (?:[{WHITE}]|\Z)")
NO_RANK = np.int32(2**31 - 1)
#: Words of more bytes merge one at a time, by a heap.
SHORT = 32


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to ids and back. ``cached_words`` bounds the cache, not the vocabulary."""

    def __init__(self, spec: dict, cached_words: int = 150_000):
        vocab, to_byte = spec["model"]["vocab"], byte_characters()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        self.bytes_of = {i: bytes(to_byte[c] for c in s) for s, i in vocab.items() if s not in self.added}
        self.bytes_of |= {i: s.encode() for s, i in self.added.items()}
        self.byte_ids = np.zeros(256, np.int32)
        for c, b in to_byte.items():
            self.byte_ids[b] = vocab[c]
        self.width = np.int64(max(self.bytes_of) + 2)
        self.merges = {(vocab[a], vocab[b]): (r, vocab[a + b]) for r, (a, b) in enumerate(pairs)}
        keys = np.array([a * self.width + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.int64(2**62))
        self.ranks = np.append(order.astype(np.int32), NO_RANK)
        self.merged = np.array([new for _, new in self.merges.values()], np.int32)
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict = {}
        self.pool, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def _merge_short(self, words: list[bytes], width: int) -> list[np.ndarray]:
        """Merge words of at most ``width`` bytes, all in step. Unused places hold ``self.width - 1``."""
        n, none = len(words), int(self.width) - 1
        sizes = np.fromiter(map(len, words), np.int64, n)
        parts = np.full((n, width + 2), none, np.int64)
        parts[:, :width][np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self._pair_ranks(parts[:, :-1], parts[:, 1:])
        out: list = [None] * n
        live, columns = np.arange(n), np.arange(width + 1)
        while len(live):
            at = ranks.argmin(1)
            row = np.arange(len(live))
            best = ranks[row, at]
            for i in np.flatnonzero(best == NO_RANK):
                out[live[i]] = parts[i, : sizes[i]].astype(np.int32)
            go = best != NO_RANK
            live, parts, ranks, sizes, at, best = live[go], parts[go], ranks[go], sizes[go] - 1, at[go], best[go]
            row = np.arange(len(live))
            parts[row, at] = self.merged[best]
            keep = columns + (columns > at[:, None])
            parts = np.concatenate([np.take_along_axis(parts, keep, 1), np.full((len(live), 1), none)], 1)
            ranks = np.take_along_axis(ranks, np.minimum(keep, width), 1)
            ranks[row, at] = self._pair_ranks(parts[row, at], parts[row, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[row, before] = self._pair_ranks(parts[row, before], parts[row, before + 1])
        return out

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Merge one word of any length: the heap holds the ranks, links hold the boundaries."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(*self.merges[p], i, *p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.merges]
        heap = [(rank, i, new, a, b) for rank, new, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = new, -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < n and (found := self.merges.get((parts[x], parts[y]))):
                    heapq.heappush(heap, (found[0], x, found[1], parts[x], parts[y]))
        return np.array([p for p in parts if p >= 0], np.int32)

    def _merge(self, words: Iterable[bytes]) -> dict[bytes, np.ndarray]:
        by_width: dict[int, list[bytes]] = {}
        for w in words:
            by_width.setdefault(next((k for k in (4, 8, 16, SHORT) if len(w) <= k), 0), []).append(w)
        out = {w: self._merge_long(w) for w in by_width.pop(0, [])}
        for width, group in by_width.items():
            out |= zip(group, self._merge_short(group, width))
        return out

    def _learn(self, chunks: set) -> None:
        """Add chunks to the cache. A string stands for itself after a space, a 1-tuple for a bare start."""
        split = {c: [w.encode() for w in WORDS.findall(c[0] if isinstance(c, tuple) else " " + c)] for c in chunks}
        ids = self._merge({w for ws in split.values() for w in ws})
        pieces, first = [ids[w] for ws in split.values() for w in ws], len(self.starts)
        sizes = np.fromiter((sum(len(ids[w]) for w in ws) for ws in split.values()), np.int64, len(split))
        self.starts = np.append(self.starts, len(self.pool) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.pool = np.concatenate([self.pool, *pieces])
        self.known.update(zip(split, range(first, first + len(split))))

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, which hold no added tokens, and the number of ids of each."""
        chunks: list = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                found: list = CHUNK_START.split(text) if OTHER_SPACE.search(text) else text.split(" ")
                if text[0] == " " and not found[0]:
                    found = found[1:]
                else:
                    found[0] = (found[0],)
                chunks += found
                counts[i] = len(found)
        if len(self.known) > self.cached_words:
            self._forget()
        if new := set(chunks).difference(self.known):
            self._learn(new)
        index = np.fromiter(map(self.known.__getitem__, chunks), np.int64, len(chunks))
        sizes = self.sizes[index]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.pool[np.repeat(self.starts[index] - ends + sizes, sizes) + np.arange(total)]
        upto = np.append(0, ends)[np.cumsum(counts)]
        return ids, np.diff(upto, prepend=0)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (int32, one text after the other) and the number of ids of each.

        None counts as empty. The strings of added tokens become their ids.
        """
        texts = [t or "" for t in texts]
        if not self.added or not any(a in t for t in texts for a in self.added):
            return self._encode_plain(texts)
        split = [self.added_pattern.split(t) for t in texts]
        flat = [p for ps in split for p in ps]
        ids, sizes = self._encode_plain(["" if p in self.added else p for p in flat])
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        parts = [np.array([self.added[p]], np.int32) if p in self.added else x for p, x in zip(flat, parts)]
        lengths, k = np.zeros(len(texts), np.int64), 0
        for i, ps in enumerate(split):
            lengths[i] = sum(map(len, parts[k : k + len(ps)]))
            k += len(ps)
        return np.concatenate(parts), lengths

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ``ids``, added tokens included."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def load(spec: str) -> ByteBpe:
    """The encoder for the contents of a tokenizer file; each Python worker builds it once."""
    return ByteBpe(json.loads(spec))


def slices(texts: pa.Array, limit: int = 500_000) -> Iterator[list[str | None]]:
    """The texts in lists of about ``limit`` characters at most, or one longer text."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1] or "")
        if size >= limit:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode(text: Column, spec: str) -> Column:
    """Token ids (array<int>) of a text column; NULL and empty texts have none."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        bpe, parts, sizes = load(spec), [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for some in slices(texts):
            found, lengths = bpe.encode(some)
            parts.append(found)
            sizes.append(lengths)
        offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))

    # Spark then never repeats the encoding for each use of the ids.
    return ids.asNondeterministic()(text)


def decode(ids: Column, spec: str) -> Column:
    """The text of a column of token ids; NULL gives NULL."""

    @F.arrow_udf("string")
    def text(rows: pa.Array) -> pa.Array:
        bpe = load(spec)
        return pa.array([None if not r.is_valid else bpe.decode(r.values.to_numpy().tolist()) for r in rows], pa.string())

    return text(ids)


def round_trip(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, the text's token ``ids`` and the text that they ``decoded`` to.

    A NULL text counts as empty. Results leave the task after every 500,000 characters or one longer text.
    """
    names = ["id", "ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(spec)
        for batch in batches:
            at = 0
            for some in slices(batch.column("text")):
                found, lengths = bpe.encode(some)
                ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
                decoded = [bpe.decode(found[x:y].tolist()) for x, y in zip(ends, ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(some)), lists, pa.array(decoded, pa.string())], names=names)
                at += len(some)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, ids array<int>, decoded string")
