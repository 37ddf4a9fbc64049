"""Incremental naive Bayes, multinomial and Bernoulli, over batches of feature rows.

Both states are sums over training rows, so the state after batch k is a running sum of per-batch
class statistics: one aggregation over all rows and a running sum over the small per-batch table.
Any regrouping of the same training rows gives the same final state.

Multinomial (alpha): theta_cj = (S_cj + alpha) / (sum_j S_cj + alpha*d), S_cj the feature sums;
score ln(N_c/N) + sum_j x_j ln theta_cj.
Bernoulli (alpha, binarize): z_j = [x_j > binarize], p_cj = (A_cj + alpha) / (N_c + 2 alpha), A_cj the
active counts; score ln(N_c/N) + sum_j (z_j ln p_cj + (1 - z_j) ln(1 - p_cj)).
Classes without training rows yet are skipped, ties go to the lowest class, and with no training rows
at all the prediction is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.operators.cumulative import running_sums
from spamlane.operators.state_join import join_batch_state

MULTINOMIAL, BERNOULLI = "multinomial", "bernoulli"
CLASSES = (0, 1)


def _stat_cols(dim: int) -> list[str]:
    return [f"_s{j}" for j in range(dim)]


def per_batch_class_stats(
    rows: DataFrame, kind: str, dim: int, binarize: float = 0.0, batch_col: str = "batch_id"
) -> DataFrame:
    """Per (batch, label) over training rows: row count and per-dimension sums or active counts."""
    x = F.col("features")
    if kind == MULTINOMIAL:
        stats = [F.sum(F.get(x, j)).alias(f"_s{j}") for j in range(dim)]
    else:
        stats = [F.count_if(F.get(x, j) > F.lit(binarize)).alias(f"_s{j}") for j in range(dim)]
    return rows.filter(~F.col("holdout")).groupBy(batch_col, "label").agg(F.count(F.lit(1)).alias("n_rows"), *stats)


def cumulative_state(
    rows: DataFrame,
    kind: str,
    dim: int = 10,
    alpha: float = 1.0,
    binarize: float = 0.0,
    classes: Sequence[int] = CLASSES,
    batch_col: str = "batch_id",
) -> DataFrame:
    """State after every batch of ``rows`` (batch_col, features, label, holdout), one row per
    (batch, declared class), batches without training rows repeating the previous state.

    Columns: batch_col, label, n_rows, then ``sums`` and ``theta`` (multinomial) or ``active`` and
    ``p`` (Bernoulli).
    """
    stats = per_batch_class_stats(rows, kind, dim, binarize, batch_col)
    grid = rows.select(batch_col).distinct().select(
        batch_col, F.explode(F.array(*[F.lit(int(c)) for c in classes])).alias("label")
    )
    zero = {"n_rows": 0, **{c: (0.0 if kind == MULTINOMIAL else 0) for c in _stat_cols(dim)}}
    filled = grid.join(stats, [batch_col, "label"], "left").fillna(zero)
    cum = running_sums(filled, ["label"], batch_col, ["n_rows", *_stat_cols(dim)])
    s = [F.col(c) for c in _stat_cols(dim)]
    if kind == MULTINOMIAL:
        total = s[0]
        for c in s[1:]:
            total = total + c
        theta = [(c + F.lit(alpha)) / (total + F.lit(alpha * dim)) for c in s]
        return cum.select(batch_col, "label", "n_rows", F.array(*s).alias("sums"), F.array(*theta).alias("theta"))
    n = F.col("n_rows").cast("double")
    p = [(c.cast("double") + F.lit(alpha)) / (n + F.lit(2.0 * alpha)) for c in s]
    return cum.select(
        batch_col, "label", "n_rows", F.array(*[c.cast("long") for c in s]).alias("active"), F.array(*p).alias("p")
    )


def _pivot_state(state: DataFrame, kind: str, dim: int, classes: Sequence[int], batch_col: str) -> DataFrame:
    """One row per batch holding, per class, the count and the log parameters the score needs."""
    aggs = []
    for c in classes:
        mine = F.col("label") == F.lit(int(c))
        aggs.append(F.max(F.when(mine, F.col("n_rows"))).alias(f"n_{c}"))
        if kind == MULTINOMIAL:
            for j in range(dim):
                aggs.append(F.max(F.when(mine, F.log(F.get("theta", j)))).alias(f"lt_{c}_{j}"))
        else:
            for j in range(dim):
                aggs.append(F.max(F.when(mine, F.log(F.get("p", j)))).alias(f"lp_{c}_{j}"))
                aggs.append(F.max(F.when(mine, F.log(1 - F.get("p", j)))).alias(f"lq_{c}_{j}"))
    return state.groupBy(batch_col).agg(*aggs)


def _argmax(scores: dict[int, Column], valid: dict[int, Column]) -> Column:
    """Class with the highest score among valid ones; ties to the lowest class; NULL if none."""
    best = F.greatest(*[F.when(valid[c], F.struct(scores[c].alias("s"), F.lit(-int(c)).alias("c"))) for c in scores])
    return (-best["c"]).cast("int")


def predict(
    rows: DataFrame,
    state: DataFrame,
    kind: str,
    dim: int = 10,
    binarize: float = 0.0,
    classes: Sequence[int] = CLASSES,
    batch_col: str = "batch_id",
) -> DataFrame:
    """Adds ``prediction`` to ``rows`` using the state reached after each row's own batch."""
    pivot = _pivot_state(state, kind, dim, classes, batch_col)
    joined = join_batch_state(rows, pivot, batch_col)
    x = F.col("features")
    total = None
    for c in classes:
        total = F.col(f"n_{c}") if total is None else total + F.col(f"n_{c}")
    scores, valid = {}, {}
    for c in classes:
        n_c = F.col(f"n_{c}")
        valid[c] = n_c > 0
        prior = F.log(n_c.cast("double") / total.cast("double"))
        if kind == MULTINOMIAL:
            terms = [F.get(x, j) * F.col(f"lt_{c}_{j}") for j in range(dim)]
        else:
            terms = [
                F.when(F.get(x, j) > F.lit(binarize), F.col(f"lp_{c}_{j}")).otherwise(F.col(f"lq_{c}_{j}"))
                for j in range(dim)
            ]
        score = prior
        for t in terms:
            score = score + t
        scores[c] = F.when(valid[c], score)
    out = joined.withColumn("prediction", _argmax(scores, valid))
    return out.select(*rows.columns, "prediction")
