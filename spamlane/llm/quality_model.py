"""A byte-level convolutional network that scores how good a text is, in numpy.

Learned filters slide over the whole text. Their largest responses are taken in overlapping chunks,
averaged over the chunks and combined into one probability. Repeated words look good to every filter,
so the combination also weighs how much each block repeats itself.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes from one filter position to the next; a filter sees twice as many.
STEP = 4
#: Bytes of a block. A chunk is two neighbouring blocks, so each block lies in two chunks.
BLOCK = 512
EMBEDDING, FILTERS = 8, 16
#: Longest distance in bytes at which a repetition is noticed.
FARTHEST = 64
#: Bytes that are compared at one distance.
PIECE = 128
#: Blocks of a long text that are looked at together, which bounds the memory that it takes.
WINDOW = 1000
#: Brings repetition to the size of the filters' responses.
SCALE = 40


@dataclass
class Blocks:
    """Texts as zero-padded bytes: which blocks are a text's first ones, and how many it has."""

    data: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes | str]) -> Blocks:
        raw = [t if isinstance(t, bytes) else utf8(t) for t in texts]
        count = np.array([blocks_of(r) for r in raw], np.int64)
        padded = b"".join(r.ljust(n * BLOCK, b"\0") for r, n in zip(raw, count.tolist()))
        return cls(np.frombuffer(padded + bytes(STEP), np.uint8), np.cumsum(count) - count, count)


def blocks_of(raw: bytes) -> int:
    return (len(raw) + STEP) // BLOCK + 1


def utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def repetition(data: np.ndarray) -> np.ndarray:
    """How much each block repeats itself: the share of bytes that equal the byte a fixed distance before,
    at the best distance of each piece. It is small in varied text and near 1 for one word over and over."""
    now = data[: len(data) // BLOCK * BLOCK]
    before = np.where(now == 0, np.uint8(255), now)  # padding equals nothing: 255 is in no UTF-8 text
    same, most = np.zeros(len(now), np.uint8), np.zeros(len(now) // PIECE, np.uint8)
    for distance in range(1, FARTHEST + 1):
        np.equal(now[distance:], before[:-distance], out=same[distance:].view(bool))
        same.reshape(-1, BLOCK)[:, :distance] = 0
        # Adds eight bytes at a time; no sum exceeds PIECE, which fits a byte.
        counts = same.view(np.uint64).reshape(-1, PIECE // 8).sum(1)
        most = np.maximum(most, counts.view(np.uint8).reshape(-1, 8).sum(1, dtype=np.uint8))
    return most.reshape(-1, BLOCK // PIECE).sum(1) / np.maximum(np.count_nonzero(now.reshape(-1, BLOCK), axis=1), 1)


def text_means(features: np.ndarray, blocks: Blocks) -> np.ndarray:
    return np.add.reduceat(features, blocks.first) / blocks.count[:, None]


class QualityNet:
    """Scores texts between 0 and 1. ``weights`` can be pickled and sent to tasks."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def start(cls, seed: int = 0) -> QualityNet:
        rng, size = np.random.default_rng(seed), STEP * EMBEDDING
        make = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls({
            "embedding": make(256, EMBEDDING, scale=0.5), "left": make(size, FILTERS, scale=0.15),
            "right": make(size, FILTERS, scale=0.15), "bias": np.zeros(FILTERS, np.float32),
            "out": make(FILTERS, scale=0.3), "repeats": np.zeros(1, np.float32), "out_bias": np.zeros(1, np.float32),
        })

    def _forward(self, blocks: Blocks) -> dict[str, np.ndarray]:
        w = self.weights
        embedding = w["embedding"].copy()
        embedding[0] = 0  # padding
        x = embedding[blocks.data].reshape(-1, STEP * EMBEDDING)
        response = (x[:-1] @ w["left"] + x[1:] @ w["right"]).reshape(-1, BLOCK // STEP, FILTERS)
        response[blocks.first + blocks.count - 1, -1] = -np.inf  # half of it lies in the next text
        at = response.argmax(1)
        top = np.take_along_axis(response, at[:, None], 1)[:, 0]
        text = np.repeat(np.arange(len(blocks.count)), blocks.count)
        here = np.arange(len(text))
        after = np.minimum(here + 1, (blocks.first + blocks.count - 1)[text])
        winner = np.where(top >= top[after], here[:, None], after[:, None])
        chunks = np.maximum(np.take_along_axis(top, winner, 0) + w["bias"], 0)
        features = np.column_stack([chunks, SCALE * repetition(blocks.data)])
        means = text_means(features, blocks)
        return {
            "x": x, "at": at, "text": text, "winner": winner, "chunks": chunks, "features": features, "means": means,
            "score": self._probability(means),
        }

    def _probability(self, means: np.ndarray) -> np.ndarray:
        w = self.weights
        return 1 / (1 + np.exp(-np.clip(means @ np.concatenate([w["out"], w["repeats"]]) + w["out_bias"], -30, 30)))

    def _long_means(self, raw: bytes) -> np.ndarray:
        """The mean features of one text, summed up window by window."""
        count, total = blocks_of(raw), np.zeros(FILTERS + 1)
        for at in range(0, count, WINDOW):
            # A chunk reaches into the next block, whose last position needs the block after it.
            seen = self._forward(Blocks.of([raw[at * BLOCK : (at + WINDOW + 2) * BLOCK]]))["features"]
            total += seen[: min(WINDOW, count - at)].sum(0, dtype=float)
        return total / count

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of good quality of each text; None counts as empty."""
        means, short = np.zeros((len(texts), FILTERS + 1)), {}
        for k, text in enumerate(texts):
            raw = utf8(text)
            if blocks_of(raw) > WINDOW:
                means[k] = self._long_means(raw)
            else:
                short[k] = raw
        if short:
            blocks = Blocks.of(list(short.values()))
            means[list(short)] = self._forward(blocks)["means"]
        return self._probability(means)

    def gradients(self, blocks: Blocks, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, f = self.weights, self._forward(blocks)
        means = f["means"]
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        chunk = (error[:, None] * w["out"] / blocks.count[:, None])[f["text"]] * (f["chunks"] > 0)
        top = np.zeros(f["at"].shape, np.float32)
        columns = np.broadcast_to(np.arange(FILTERS), chunk.shape)
        np.add.at(top, (f["winner"], columns), chunk)
        place = np.arange(len(top))[:, None] * (BLOCK // STEP) + f["at"]
        embedding = np.zeros_like(w["embedding"])
        out = {"out": means[:, :-1].T @ error, "repeats": means[:, -1:].T @ error, "out_bias": error.sum(keepdims=True), "bias": chunk.sum(0)}
        for side, shift in (("left", 0), ("right", 1)):
            out[side] = np.einsum("bf,bfd->df", top, f["x"][place + shift])
            seen = blocks.data[((place + shift) * STEP)[..., None] + np.arange(STEP)]
            np.add.at(embedding, seen, top[..., None, None] * w[side].T.reshape(FILTERS, STEP, EMBEDDING))
        return out | {"embedding": embedding}

    def fit(self, texts: list[str | None], labels: list[int], epochs: int = 12, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over shuffled batches; the rate falls to zero."""
        rng, labels = np.random.default_rng(seed), np.array(labels, np.float32)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        raw = [utf8(t) for t in texts]
        steps, t = epochs * -(-len(texts) // batch), 0
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for k in range(0, len(order), batch):
                some, t = order[k : k + batch], t + 1
                for name, g in self.gradients(Blocks.of([raw[i] for i in some]), labels[some]).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.99 * square[name] + 0.01 * g * g
                    move = mean[name] / (1 - 0.9**t) / (np.sqrt(square[name] / (1 - 0.99**t)) + 1e-8)
                    self.weights[name] = (self.weights[name] - rate * (1 - t / (steps + 1)) * move).astype(np.float32)


def sample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    rows: int = 2000, longest: int = 50_000,
) -> tuple[list[str], list[int]]:
    """Texts and labels to train on: at most ``rows``, half of each label.

    Rows are chosen by a hash of their id. Of a text over ``longest`` characters, a passage of that length is
    taken from a place that the hash decides. NULL ids, texts and labels are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    chosen = [known.filter(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(rows // 2) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    start = F.pmod(F.xxhash64("id"), F.greatest(F.length("text") - longest, F.lit(0)) + 1) + 1
    passage = F.col("text").substr(start.cast("int"), F.lit(longest))
    found = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", passage.alias("text"), "label")
    got = sorted(map(tuple, found.limit(2 * rows).collect()))
    return [t for _, t, _ in got], [k for _, _, k in got]


def train(texts: list[str], labels: list[int]) -> QualityNet:
    """A network fitted to the samples; with one label or none, a constant score for that label (or 0.5).

    A short excerpt of each text is learned as well, so that short texts are not judged by their length.
    """
    net = QualityNet.start()
    if len(set(labels)) < 2:
        net.weights["out"][:] = 0
        net.weights["out_bias"][:] = 3 * (2 * labels[0] - 1) if labels else 0
    else:
        rng = random.Random(0)
        starts = [rng.randrange(max(1, len(t) - 20)) for t in texts]
        excerpts = [t[at : at + rng.randrange(20, 200)] for t, at in zip(texts, starts)]
        net.fit(texts + excerpts, labels + labels)
    return net


def score(text: Column, net: QualityNet, characters: int = 500_000) -> Column:
    """The network's probability for a text column; NULL counts as empty.

    A task scores texts of about ``characters`` at a time, or one longer text.
    """
    weights = net.weights

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        model = QualityNet(weights)
        return pa.array(np.concatenate([np.zeros(0), *(model.score(some) for some in slices(texts, characters))]))

    return scores(text)


def slices(texts: pa.Array, characters: int) -> Iterator[list[str | None]]:
    held, size = [], 0
    for text in texts.to_pylist():
        held.append(text)
        size += len(text or "")
        if size >= characters:
            yield held
            held, size = [], 0
    if held:
        yield held
