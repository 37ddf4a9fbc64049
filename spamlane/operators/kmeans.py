"""Mini-batch k-means with two centres, updated one batch at a time; labels are not used.

For each batch in order, every training row goes to the nearer of the centres held before the batch
(squared Euclidean, ties to cluster 0); a centre with m assigned rows summing to S moves to
(n*c + S) / (n + m) and its count becomes n + m; a centre with no rows stays. Each batch is one
data-parallel Spark job (assign, then aggregate per cluster); only the two centres travel between
jobs. The per-cluster count of spam rows is kept too, so a cluster can be mapped to its majority
training label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.functions.hashing import seeded_uniform
from spamlane.functions.vectors import squared_distance
from spamlane.operators.state_join import join_batch_state

K = 2
#: The centres of one model after one batch.
STEP_TYPE = "model int, batch_id long, c array<array<double>>, n array<long>, spam array<long>"
STEP = pa.schema({
    "model": pa.int32(), "batch_id": pa.int64(), "c": pa.list_(pa.list_(pa.float64())),
    "n": pa.list_(pa.int64()), "spam": pa.list_(pa.int64()),
})


@dataclass
class Centres:
    centroids: list[list[float]]
    counts: list[int]
    spam_counts: list[int]

    @classmethod
    def start(cls, centroids: list[list[float]]) -> "Centres":
        return cls([list(c) for c in centroids], [0] * len(centroids), [0] * len(centroids))


def nearest(x: Column, centroids: list[list[float]] | list[list[Column]], dim: int) -> Column:
    """Index of the nearest centre, ties to the lower index."""
    d = [squared_distance(x, c, dim) for c in centroids]
    best = F.lit(0)
    best_d = d[0]
    for k in range(1, len(d)):
        closer = d[k] < best_d
        best = F.when(closer, F.lit(k)).otherwise(best)
        best_d = F.when(closer, d[k]).otherwise(best_d)
    return best.cast("int")


def first_rows_init(train: DataFrame, k: int = K) -> list[list[float]]:
    """Default start: the features of the training rows with the smallest row ids."""
    rows = train.orderBy("row_id").select("features").limit(k).collect()
    if not rows:
        raise ValueError("k-means needs at least one training row to start")
    feats = [list(r["features"]) for r in rows]
    while len(feats) < k:
        feats.append(list(feats[-1]))
    return feats


def plus_plus_seed(train: DataFrame, seed: int, dim: int) -> list[list[float]]:
    """Distance-weighted seeding of two centres: the first row uniformly at random, the second with
    probability proportional to its squared distance from the first (exponential race keys)."""
    u1 = seeded_uniform(f"{seed}:first", F.col("row_id"))
    first = train.agg(F.min_by("features", u1).alias("c")).collect()[0]["c"]
    if first is None:
        raise ValueError("k-means seeding needs at least one training row")
    d2 = squared_distance(F.col("features"), list(first), dim)
    u2 = seeded_uniform(f"{seed}:second", F.col("row_id"))
    race = -F.log(u2) / d2
    second = train.filter(d2 > 0).agg(F.min_by("features", race).alias("c")).collect()[0]["c"]
    return [list(first), list(second if second is not None else first)]


def drawn_starts(train: DataFrame, starts: int, seed: int, dim: int) -> list[tuple[list[int], list[list[float]]]]:
    """For each start, the row ids and features of two training rows drawn as in :func:`plus_plus_seed`, all in two jobs.

    Where no row differs from the first, the second is any other row, or the same one if it is alone. Without
    rows there are no starts."""
    row = F.struct("row_id", "features")
    draw = lambda s, part: seeded_uniform(f"{seed}:{s}:{part}", F.col("row_id"))
    first = train.agg(*[F.min_by(row, F.struct(draw(s, "first"), "row_id")).alias(str(s)) for s in range(starts)]).first()
    if not starts or first["0"] is None:
        return []

    def race(s: int) -> Column:
        d2 = squared_distance(F.col("features"), first[str(s)]["features"], dim)
        same = F.when(F.col("row_id") == first[str(s)]["row_id"], F.lit(2)).otherwise(F.lit(1))
        rank = F.when(d2 > 0, F.lit(0)).otherwise(same)
        return F.struct(rank, F.when(d2 > 0, -F.log(draw(s, "second")) / d2).otherwise(draw(s, "second")), "row_id")

    second = train.agg(*[F.min_by(row, race(s)).alias(str(s)) for s in range(starts)]).first()
    pairs = [(first[str(s)], second[str(s)]) for s in range(starts)]
    return [([a["row_id"], b["row_id"]], [list(a["features"]), list(b["features"])]) for a, b in pairs]


def update(centres: Centres, batch_rows: DataFrame, dim: int) -> Centres:
    """One mini-batch step over ``batch_rows`` (features, label)."""
    return update_all([centres], batch_rows, dim)[0]


def update_all(models: list[Centres], batch_rows: DataFrame, dim: int) -> list[Centres]:
    """One mini-batch step of several models, in one job."""
    x = F.col("features")
    clusters = F.array(*[F.struct(F.lit(m).alias("model"), nearest(x, c.centroids, dim).alias("cluster")) for m, c in enumerate(models)])
    stats = (
        batch_rows.select(F.explode(clusters).alias("in"), "features", "label").select("in.*", "features", "label")
        .groupBy("model", "cluster")
        .agg(
            F.count(F.lit(1)).alias("m"),
            F.count_if(F.col("label") == 1).alias("spam"),
            *[F.sum(F.get("features", j)).alias(f"s{j}") for j in range(dim)],
        )
        .collect()
    )
    moved = [Centres([list(c) for c in m.centroids], list(m.counts), list(m.spam_counts)) for m in models]
    for r in stats:
        out, k, m = moved[r["model"]], r["cluster"], r["m"]
        n = out.counts[k]
        out.centroids[k] = [(n * out.centroids[k][j] + r[f"s{j}"]) / (n + m) for j in range(dim)]
        out.counts[k] = n + m
        out.spam_counts[k] += r["spam"]
    return moved


def assign(rows: DataFrame, state: DataFrame, dim: int = 10, batch_col: str = "batch_id") -> DataFrame:
    """Adds ``cluster``: the nearer centre after each row's batch, from a state table with one row per
    batch holding ``centroids`` (array of the two centres). A batch without state gives NULL."""
    joined = join_batch_state(rows, state.select(batch_col, "centroids", "majority"), batch_col)
    cents = [[F.get(F.get("centroids", k), j) for j in range(dim)] for k in range(K)]
    out = joined.withColumn("cluster", F.when(F.col("centroids").isNotNull(), nearest(F.col("features"), cents, dim)))
    return out.withColumn("aligned", F.coalesce(F.get("majority", F.col("cluster")), F.col("cluster"))).select(
        *rows.columns, "cluster", "aligned"
    )


def majority_label(spam: int, n: int, cluster: int) -> int:
    """Majority training label of a cluster; ties give 0 and an empty cluster keeps its id."""
    if n == 0:
        return cluster
    return 1 if spam > n - spam else 0


def fold(batches: list[tuple[int, np.ndarray, np.ndarray]], start: Centres) -> list[tuple[int, Centres]]:
    """One mini-batch step for each (batch, features, spam flags), in the given order; returns (batch, centres after it)."""
    out, held = [], start
    for batch, x, spam in batches:
        nearest_to, best = np.zeros(len(x), int), None
        for k, centre in enumerate(held.centroids):
            d = np.zeros(len(x))
            for j, c in enumerate(centre):
                d += (x[:, j] - c) ** 2
            closer = np.ones(len(x), bool) if best is None else d < best
            nearest_to, best = np.where(closer, k, nearest_to), d if best is None else np.where(closer, d, best)
        moved = Centres([list(c) for c in held.centroids], list(held.counts), list(held.spam_counts))
        for k, n in enumerate(held.counts):
            mine = nearest_to == k
            if m := int(mine.sum()):
                moved.centroids[k] = ((n * np.array(held.centroids[k]) + x[mine].sum(0)) / (n + m)).tolist()
                moved.counts[k], moved.spam_counts[k] = n + m, held.spam_counts[k] + int(spam[mine].sum())
        out.append((batch, held := moved))
    return out


def fold_chunk(chunk_rows: DataFrame, start: Centres, dim: int) -> list[tuple[int, Centres]]:
    """One task folds a chunk of consecutive small batches; returns (batch, centres after it)."""
    return fold_chunk_all(chunk_rows, [start], dim)[0]


def fold_chunk_all(chunk_rows: DataFrame, starts: list[Centres], dim: int) -> list[list[tuple[int, Centres]]]:
    """:func:`fold_chunk` for several models over the same rows, in one job."""

    def learn(part: pa.Table) -> pa.Table:
        part = part.sort_by([("batch_id", "ascending"), ("row_id", "ascending")])
        x = part.column("features").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)[:, :dim]
        spam = part.column("spam").to_numpy()
        ids, first = np.unique(part.column("batch_id").to_numpy(), return_index=True)
        batches = list(zip(ids.tolist(), np.split(x, first[1:]), np.split(spam, first[1:])))
        steps = [(m, b, c.centroids, c.counts, c.spam_counts) for m, s in enumerate(starts) for b, c in fold(batches, s)]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*steps), STEP.types)], schema=STEP)

    rows = chunk_rows.select(
        F.lit(0).alias("_all"), F.col("batch_id").cast("long").alias("batch_id"), F.col("row_id").cast("long").alias("row_id"),
        "features", F.when(F.col("label") == 1, 1).otherwise(0).alias("spam"),
    )
    steps = rows.groupBy("_all").applyInArrow(learn, STEP_TYPE).collect()
    out: list[list[tuple[int, Centres]]] = [[] for _ in starts]
    for s in sorted(steps, key=lambda s: s["batch_id"]):
        out[s["model"]].append((s["batch_id"], Centres([list(c) for c in s["c"]], list(s["n"]), list(s["spam"]))))
    return out


def judge(rows: DataFrame, models: list[Centres], dim: int) -> list[tuple[float, float | None]]:
    """(inertia, accuracy) of each model, from one pass over ``rows`` (features, label, holdout).

    Inertia sums training rows' squared distances to the nearer centre. A holdout row is predicted as the
    majority training label at its nearest centre; without holdout rows the accuracy is None."""
    x = F.col("features")
    near = F.array(*[F.struct(
        F.lit(m).alias("model"), nearest(x, c.centroids, dim).alias("cluster"),
        F.least(*[squared_distance(x, centre, dim) for centre in c.centroids]).alias("d2"),
    ) for m, c in enumerate(models)])
    found = rows.select(F.explode(near).alias("in"), "label", "holdout").groupBy("in.model", "in.cluster", "holdout", "label").agg(
        F.count(F.lit(1)).alias("n"), F.sum("in.d2").alias("d2")
    ).collect()
    out = []
    for m in range(len(models)):
        own = [r for r in found if r["model"] == m]
        count = lambda k, holdout, label: sum(r["n"] for r in own if (r["cluster"], r["holdout"], r["label"]) == (k, holdout, label))
        right = 0
        for k in range(K):
            spam, ham = count(k, False, 1), count(k, False, 0)
            right += count(k, True, majority_label(spam, spam + ham, k))
        tested = sum(r["n"] for r in own if r["holdout"])
        out.append((sum(r["d2"] for r in own if not r["holdout"]), right / tested if tested else None))
    return out
