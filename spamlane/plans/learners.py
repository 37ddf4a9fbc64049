"""Incremental learners over batches of featurized emails.

Input rows carry ``batch_id, row_id, features (array<double>), label (0 ham / 1 spam), holdout``.
Training rows update the model batch by batch; each holdout row is scored with the state reached
after its own batch. Every run writes its per-batch state table to the run folder and reads it back,
so predictions join a small materialized table rather than recomputing the training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.operators import kmeans as km
from spamlane.operators import naive_bayes as nb
from spamlane.operators import sgd
from spamlane.operators.evaluation import batch_metrics

MODELS = ("bNB", "mNB", "SGD", "KMC")
DEFAULT_ALPHA = {"bNB": 1.0, "mNB": 1.0, "SGD": sgd.DEFAULT_ALPHA}
DIM = 10


@dataclass
class LearnerRun:
    """``state``: per-batch model state; ``predicted``: input rows plus ``prediction``; ``metrics``:
    one row per batch with holdout rows."""

    state: DataFrame
    predicted: DataFrame
    metrics: DataFrame


def materialize(df: DataFrame, path: str, sort_cols: list[str] | None = None) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back, cutting the lineage."""
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def in_batch_order(rows: DataFrame, path: str) -> DataFrame:
    """The columns that learners read, written in batch order, so that a job on a few batches reads only their files."""
    rows = rows.select("batch_id", "row_id", "features", "label", "holdout").repartitionByRange("batch_id", "row_id")
    return materialize(rows, path, ["batch_id", "row_id"])


def batch_training_counts(rows: DataFrame) -> Iterator[tuple[int, int]]:
    """(batch, training rows) for every batch, in batch order, streamed to the driver one partition
    at a time."""
    agg = rows.groupBy("batch_id").agg(F.count_if(~F.col("holdout")).alias("n")).orderBy("batch_id")
    for r in agg.toLocalIterator():
        yield r["batch_id"], r["n"]


class StateWriter:
    """Appends per-batch state rows to a table in groups of ``flush_rows``, so a long history never
    sits whole on the driver."""

    def __init__(self, spark: SparkSession, path: str, schema: str, flush_rows: int = 10_000):
        self.spark, self.path, self.schema, self.flush_rows = spark, path, schema, flush_rows
        self.rows: list[tuple] = []
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)

    def add(self, row: tuple) -> None:
        self.rows.append(row)
        if len(self.rows) >= self.flush_rows:
            self.flush()

    def flush(self) -> None:
        if self.rows:
            self.spark.createDataFrame(self.rows, self.schema).write.mode("append").parquet(self.path)
            self.rows = []

    def table(self) -> DataFrame:
        self.flush()
        return self.spark.read.parquet(self.path)


def run_naive_bayes(
    rows: DataFrame, kind: str, run_dir: str, alpha: float = 1.0, binarize: float = 0.0, dim: int = DIM
) -> LearnerRun:
    state = nb.cumulative_state(rows, kind, dim, alpha, binarize)
    state = materialize(state, f"{run_dir}/state", ["batch_id", "label"])
    predicted = nb.predict(rows, state, kind, dim, binarize)
    return LearnerRun(state, predicted, batch_metrics(predicted))


def run_sgd(
    rows: DataFrame,
    run_dir: str,
    alpha: float = sgd.DEFAULT_ALPHA,
    dim: int = DIM,
    shard_rows: int = sgd.DEFAULT_SHARD_ROWS,
    shards_per_batch: int | None = None,
) -> LearnerRun:
    spark = rows.sparkSession
    ordered = in_batch_order(rows, f"{run_dir}/ordered")
    train = ordered.filter(~F.col("holdout")).drop("holdout")
    schema = "batch_id long, weights array<double>, intercept double, t long, n_shards int"
    writer = StateWriter(spark, f"{run_dir}/state", schema)
    states = sgd.train_batches(
        train, batch_training_counts(ordered), sgd.LinearState.zeros(dim), alpha, dim,
        shard_rows=shard_rows, shards_per_batch=shards_per_batch,
    )
    for b, st, shards in states:
        writer.add((int(b), [float(v) for v in st.weights], float(st.intercept), int(st.t), int(shards)))
    state = writer.table()
    predicted = sgd.score(rows, state, dim)
    return LearnerRun(state, predicted, batch_metrics(predicted))


def kmeans_history(
    rows: DataFrame, dim: int = DIM, start: km.Centres | list[list[float]] | None = None, chunk_rows: int = 20_000
) -> Iterator[tuple[int, km.Centres]]:
    """(batch, centres after it) for every batch in order; nothing without a start and training rows."""
    if start is None:
        train = rows.filter(~F.col("holdout"))
        if train.isEmpty():
            return
        start = km.first_rows_init(train)
    centres = start if isinstance(start, km.Centres) else km.Centres.start(start)
    for b, (after,) in kmeans_histories(rows, [centres], dim, chunk_rows):
        yield b, after


def kmeans_histories(
    rows: DataFrame, starts: list[km.Centres], dim: int = DIM, chunk_rows: int = 20_000
) -> Iterator[tuple[int, list[km.Centres]]]:
    """(batch, centres of every model after it) for every batch in order; all models read the rows together.

    Runs of consecutive batches with at most ``chunk_rows`` training rows together are folded in one task; a
    larger batch is one data-parallel assign-and-aggregate job."""
    train = rows.filter(~F.col("holdout")).select("batch_id", "row_id", "features", "label")
    models = starts
    for run in sgd.plan_chunks(batch_training_counts(rows), chunk_rows):
        trained = [(b, n) for b, n in run if n > 0]
        after: dict[int, list[km.Centres]] = {}
        if len(trained) == 1 and trained[0][1] > chunk_rows:
            after[trained[0][0]] = km.update_all(models, train.filter(F.col("batch_id") == trained[0][0]), dim)
        elif trained:
            lo, hi = trained[0][0], trained[-1][0]
            part = train.filter((F.col("batch_id") >= lo) & (F.col("batch_id") <= hi))
            after = {steps[0][0]: [c for _, c in steps] for steps in zip(*km.fold_chunk_all(part, models, dim))}
        for b, _ in run:
            models = after.get(b, models)
            yield b, models


def run_kmeans(
    rows: DataFrame, run_dir: str, dim: int = DIM, aligned: bool = False, start: list[list[float]] | None = None
) -> LearnerRun:
    spark = rows.sparkSession
    schema = "batch_id long, centroids array<array<double>>, counts array<long>, majority array<int>"
    writer = StateWriter(spark, f"{run_dir}/state", schema)
    for b, c in kmeans_history(in_batch_order(rows, f"{run_dir}/ordered"), dim, start):
        majority = [km.majority_label(c.spam_counts[k], c.counts[k], k) for k in range(km.K)]
        writer.add((int(b), [[float(v) for v in cen] for cen in c.centroids], [int(n) for n in c.counts], majority))
    state = writer.table()
    assigned = km.assign(rows, state, dim)
    predicted = assigned.withColumn("prediction", F.col("aligned") if aligned else F.col("cluster"))
    return LearnerRun(state, predicted, batch_metrics(predicted))


def kmeans_state_rows(state: DataFrame) -> DataFrame:
    """Long form of a k-means state table: one row per (batch_id, cluster)."""
    return state.select(
        "batch_id", F.posexplode(F.arrays_zip(F.col("counts").alias("n_rows"), F.col("centroids").alias("centroid")))
    ).select("batch_id", F.col("pos").cast("int").alias("cluster"), F.col("col.n_rows").alias("n_rows"), F.col("col.centroid").alias("centroid"))


def run_model(rows: DataFrame, model: str, run_dir: str, alpha: float | None = None, **kw) -> LearnerRun:
    if model == "bNB":
        return run_naive_bayes(rows, nb.BERNOULLI, run_dir, alpha if alpha is not None else 1.0, kw.get("binarize", 0.0))
    if model == "mNB":
        return run_naive_bayes(rows, nb.MULTINOMIAL, run_dir, alpha if alpha is not None else 1.0)
    if model == "SGD":
        return run_sgd(rows, run_dir, alpha if alpha is not None else sgd.DEFAULT_ALPHA)
    if model == "KMC":
        return run_kmeans(rows, run_dir)
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


def mean_metrics(metrics: DataFrame) -> DataFrame:
    """Batches with holdout rows and unweighted means over them, NULL values skipped."""
    return metrics.agg(
        F.count(F.lit(1)).alias("n_batches"),
        *[F.avg(m).alias(m) for m in ("accuracy", "precision", "recall", "f1")],
    )


def rebatch_by_row(rows: DataFrame, batch_size: int) -> DataFrame:
    """Ignores ``batch_id`` and cuts consecutive batches of ``batch_size`` rows in row_id order."""
    from spamlane.operators.positions import number_rows

    numbered = number_rows(rows, ["row_id"], pos_col="_pos")
    return numbered.withColumn("batch_id", F.floor(F.col("_pos") / F.lit(batch_size)).cast("long")).drop("_pos")
