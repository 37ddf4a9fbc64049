"""Incremental linear classifier with hinge loss and L2 penalty, trained by plain SGD.

Per training row, in (batch, row) order, with y = +1 for spam and -1 for ham and t rows seen so far:
eta = 1 / (alpha * (alpha^-0.75 + t)); u = eta*y when y*(w.x + b) <= 1, else 0;
w <- max(0, 1 - eta*alpha)*w + u*x; b <- b + u; t <- t + 1. t carries across batches.

The rule is sequential, so training runs as a chain of Spark jobs with the weights passed between
them. Consecutive batches are packed into chunks of at most ``shard_rows`` training rows, and each
chunk is folded in one task over its sorted rows, emitting the state at every batch end. A batch larger than ``shard_rows`` is folded in consecutive
ranges of its rows, with the weights handed on, so its size never changes the result. Only where
``shards_per_batch`` asks for it, shards start from the same weights, fold in parallel and are averaged
by their size (iterative parameter mixing); t then advances by the largest shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.operators.state_join import join_batch_state

DEFAULT_ALPHA = 1e-4
DEFAULT_SHARD_ROWS = 20_000
STATE_TYPE = "array<struct<batch_id:bigint,w:array<double>,b:double,t:bigint>>"
STATES = pa.schema({"n": pa.int64(), "states": pa.list_(pa.struct(
    {"batch_id": pa.int64(), "w": pa.list_(pa.float64()), "b": pa.float64(), "t": pa.int64()}
))})


@dataclass
class LinearState:
    weights: list[float]
    intercept: float = 0.0
    t: int = 0

    @classmethod
    def zeros(cls, dim: int) -> "LinearState":
        return cls([0.0] * dim, 0.0, 0)


def fold(rows: Iterable[tuple], start: LinearState, alpha: float) -> list[dict]:
    """Learns from sorted (batch_id, row_id, x, y) rows, one after the other, from ``start``; returns the state after
    each batch present."""
    w, b, t = list(start.weights), float(start.intercept), int(start.t)
    dims, cur, out = range(1, len(w)), None, []
    for batch, _, x, y in rows:
        if cur is not None and cur != batch:
            out.append({"batch_id": cur, "w": w, "b": b, "t": t})
        cur = batch
        eta = 1.0 / (alpha * (alpha ** -0.75 + t))
        score = w[0] * x[0]
        for j in dims:
            score += w[j] * x[j]
        u = eta * y if y * (score + b) <= 1.0 else 0.0
        decay = max(0.0, 1.0 - eta * alpha)
        w, b, t = [decay * v + u * z for v, z in zip(w, x)], b + u, t + 1
    if cur is not None:
        out.append({"batch_id": cur, "w": w, "b": b, "t": t})
    return out


def _fold_rows(rows: DataFrame, start: LinearState, alpha: float, group: Column | None = None) -> list:
    """For each group, or all rows together, their number and the states after each of their batches; nothing
    without rows. A group is folded in one task."""

    def learn(part: pa.Table) -> pa.Table:
        ordered = sorted(zip(*[part.column(c).to_pylist() for c in ("batch_id", "row_id", "features", "y")]))
        return pa.Table.from_pylist([{"n": len(ordered), "states": fold(ordered, start, alpha)}], STATES)

    keyed = rows.select(
        (F.lit(0) if group is None else group).alias("_shard"), F.col("batch_id").cast("long").alias("batch_id"),
        F.col("row_id").cast("long").alias("row_id"), "features",
        F.when(F.col("label") == 1, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("y"),
    )
    return keyed.groupBy("_shard").applyInArrow(learn, f"n long, states {STATE_TYPE}").collect()


def plan_chunks(counts: Iterable[tuple[int, int]], shard_rows: int) -> Iterator[list[tuple[int, int]]]:
    """Groups (batch, training rows), in batch order, into runs of consecutive batches with at most
    ``shard_rows`` training rows together; a batch over the limit is a run of its own. Batches
    without training rows join the current run. Consumes the counts as a stream."""
    run: list[tuple[int, int]] = []
    total = 0
    for b, n in counts:
        if run and n > 0 and (total + n > shard_rows or n > shard_rows):
            yield run
            run, total = [], 0
        run.append((b, n))
        total += n
    if run:
        yield run


def _ranges(rows: DataFrame, n: int, fold) -> Iterator:
    """``fold`` of about ``n`` consecutive row_id ranges of ``rows``, one after the other."""
    cuts = rows.approxQuantile("row_id", [k / n for k in range(1, n)], 0.1 / n) if n > 1 else []
    edges = [None, *sorted({int(c) for c in cuts}), None]
    for low, high in zip(edges, edges[1:]):
        piece = rows if low is None else rows.filter(F.col("row_id") > low)
        yield fold(piece if high is None else piece.filter(F.col("row_id") <= high))


def train_batches(
    train: DataFrame,
    counts: Iterable[tuple[int, int]],
    start: LinearState,
    alpha: float = DEFAULT_ALPHA,
    dim: int = 10,
    shard_rows: int = DEFAULT_SHARD_ROWS,
    shards_per_batch: int | None = None,
    seed: int = 17,
) -> Iterator[tuple[int, LinearState, int]]:
    """Trains on ``train`` (batch_id, row_id, features, label; training rows only), whose per-batch
    training-row counts arrive as ``counts`` in batch order. Yields (batch, state after it, shards
    used) for every batch in ``counts``, one chunk job at a time."""
    state = start
    runs = ([[c]] for c in counts) if shards_per_batch else ([r] for r in plan_chunks(counts, shard_rows))
    for (run,) in runs:
        trained = [(b, n) for b, n in run if n > 0]
        if not trained:
            for b, _ in run:
                yield b, state, 0
            continue
        lo, hi = trained[0][0], trained[-1][0]
        n = sum(c for _, c in trained)
        part = train.filter((F.col("batch_id") >= lo) & (F.col("batch_id") <= hi))
        shards = shards_per_batch or (1 if n <= shard_rows else math.ceil(n / shard_rows))
        after: dict[int, tuple[LinearState, int]] = {}
        if not shards_per_batch:
            for found in _ranges(part, shards, lambda piece: _fold_rows(piece, state, alpha)):
                for s in (s for row in found for s in row["states"]):
                    state = LinearState(list(s["w"]), s["b"], s["t"])
                    after[s["batch_id"]] = (state, 1)
        else:
            shard = F.pmod(F.xxhash64(F.lit(seed), F.col("row_id")), F.lit(shards))
            results = _fold_rows(part, state, alpha, group=shard)
            total = sum(r["n"] for r in results)
            ends = [r["states"][-1] for r in results]
            w = [sum(r["n"] * e["w"][j] for r, e in zip(results, ends)) / total for j in range(dim)]
            b = sum(r["n"] * e["b"] for r, e in zip(results, ends)) / total
            after[lo] = (LinearState(w, b, state.t + max(r["n"] for r in results)), len(results))
        for b, _ in run:
            if b in after:
                state, used = after[b]
                yield b, state, used
            else:
                yield b, state, 0


def score(rows: DataFrame, state: DataFrame, dim: int = 10, batch_col: str = "batch_id") -> DataFrame:
    """Adds ``score`` = w.x + b with the weights after each row's batch, and ``prediction``."""
    joined = join_batch_state(rows, state.select(batch_col, "weights", "intercept"), batch_col)
    s = F.col("intercept")
    for j in range(dim):
        s = s + F.get("weights", j) * F.get("features", j)
    out = joined.withColumn("score", s).withColumn("prediction", F.when(s.isNotNull(), (s > 0).cast("int")))
    return out.select(*rows.columns, "score", "prediction")
