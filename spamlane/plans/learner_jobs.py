"""Jobs over ``feature_rows``: featurized emails with a batch number and a holdout flag.

Each job takes the Spark session and the folder holding the input tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.operators import kmeans as km
from spamlane.operators import naive_bayes as nb
from spamlane.plans import learners as L
from spamlane.session import new_run_dir, read_table

METRIC_COLS = ["batch_id", "n_train", "n_test", "r2", "accuracy", "precision", "recall", "f1"]


def feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feature_rows").select("row_id", "batch_id", "features", "label", "holdout")


def class_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels present among the training rows of the lowest batch that has any."""
    train = feature_rows(spark, tables_dir).filter(~F.col("holdout"))
    first = train.agg(F.min("batch_id").alias("batch_id"))
    return train.join(first, "batch_id", "left_semi").select("label").distinct().orderBy("label")


def mnb_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative multinomial naive Bayes state after every batch."""
    run = L.run_naive_bayes(feature_rows(spark, tables_dir), nb.MULTINOMIAL, new_run_dir(spark, "mnb_state"))
    return run.state


def mnb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of multinomial naive Bayes with the state reached after each row's batch."""
    run = L.run_naive_bayes(feature_rows(spark, tables_dir), nb.MULTINOMIAL, new_run_dir(spark, "mnb_predict"))
    return run.predicted.filter("holdout").select("row_id", "batch_id", "prediction")


def mnb_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well an incrementally trained multinomial naive Bayes classifies each batch's holdout."""
    run = L.run_naive_bayes(feature_rows(spark, tables_dir), nb.MULTINOMIAL, new_run_dir(spark, "mnb_metrics"))
    return run.metrics.select(*METRIC_COLS)


def bnb_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative Bernoulli naive Bayes state (binarize 0) after every batch."""
    run = L.run_naive_bayes(feature_rows(spark, tables_dir), nb.BERNOULLI, new_run_dir(spark, "bnb_state"))
    return run.state


def bnb_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of Bernoulli naive Bayes with the state reached after each row's batch."""
    run = L.run_naive_bayes(feature_rows(spark, tables_dir), nb.BERNOULLI, new_run_dir(spark, "bnb_predict"))
    return run.predicted.filter("holdout").select("row_id", "batch_id", "prediction")


def bnb_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well an incrementally trained Bernoulli naive Bayes classifies each batch's holdout."""
    run = L.run_naive_bayes(feature_rows(spark, tables_dir), nb.BERNOULLI, new_run_dir(spark, "bnb_metrics"))
    return run.metrics.select(*METRIC_COLS)


def binarize_sweep(spark: SparkSession, tables_dir: str, thresholds: tuple[float, ...] = (0.0, 0.5)) -> DataFrame:
    """Bernoulli naive Bayes holdout accuracy with each activation threshold, on the same batches."""
    rows = feature_rows(spark, tables_dir)
    parts = []
    for t in thresholds:
        run = L.run_naive_bayes(rows, nb.BERNOULLI, new_run_dir(spark, "binarize_sweep"), binarize=t)
        parts.append(
            run.metrics.agg(F.count(F.lit(1)).alias("n_batches"), F.avg("accuracy").alias("mean_accuracy")).select(
                F.lit(float(t)).alias("binarize"), "n_batches", "mean_accuracy"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def sgd_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear hinge-loss classifier weights after every batch, one sequential pass per batch."""
    run = L.run_sgd(feature_rows(spark, tables_dir), new_run_dir(spark, "sgd_state"))
    return run.state.select("batch_id", "weights", "intercept", "t")


def sgd_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout scores w.x + b with the weights after each row's batch; spam when positive."""
    run = L.run_sgd(feature_rows(spark, tables_dir), new_run_dir(spark, "sgd_predict"))
    return run.predicted.filter("holdout").select("row_id", "batch_id", "score", "prediction")


def sgd_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the incrementally trained linear hinge-loss classifier classifies each batch's holdout."""
    run = L.run_sgd(feature_rows(spark, tables_dir), new_run_dir(spark, "sgd_metrics"))
    return run.metrics.select(*METRIC_COLS)


def sgd_parallel_mixing(spark: SparkSession, tables_dir: str, shards_per_batch: int = 4) -> DataFrame:
    """Weights after every batch when each batch is split into shards that train in parallel from the
    saved weights and are averaged by size; with their holdout accuracy."""
    rows = feature_rows(spark, tables_dir)
    run = L.run_sgd(rows, new_run_dir(spark, "sgd_mixing"), shards_per_batch=shards_per_batch)
    acc = run.metrics.select("batch_id", "n_test", "accuracy")
    return run.state.join(acc, "batch_id", "left").select(
        "batch_id", "n_shards", "weights", "intercept", "t", "n_test", "accuracy"
    )


def kmeans_seed(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Two starting centres from the first training batch by distance-weighted random seeding."""
    train = feature_rows(spark, tables_dir).filter(~F.col("holdout"))
    first = train.agg(F.min("batch_id").alias("batch_id"))
    batch = train.join(first, "batch_id", "left_semi")
    centres = km.plus_plus_seed(batch, seed, L.DIM)
    return spark.createDataFrame([(k, [float(v) for v in c]) for k, c in enumerate(centres)], "cluster int, centroid array<double>")


def kmeans_state(spark: SparkSession, tables_dir: str, init: list[list[float]] | None = None) -> DataFrame:
    """Two-centre mini-batch k-means: centres and counts after every batch.

    ``init`` holds the two starting centres, for example those of :func:`kmeans_seed`; by default they are
    the training rows with the smallest ids."""
    run = L.run_kmeans(feature_rows(spark, tables_dir), new_run_dir(spark, "kmeans_state"), start=init)
    return L.kmeans_state_rows(run.state)


def kmeans_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each holdout row's nearer centre after its batch, used directly as the predicted label."""
    run = L.run_kmeans(feature_rows(spark, tables_dir), new_run_dir(spark, "kmeans_assign"))
    return run.predicted.filter("holdout").select("row_id", "batch_id", "cluster", "prediction")


def kmeans_aligned_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster assignment with each cluster's majority training label as the prediction."""
    run = L.run_kmeans(feature_rows(spark, tables_dir), new_run_dir(spark, "kmeans_aligned"), aligned=True)
    return run.predicted.filter("holdout").select("row_id", "batch_id", "cluster", "prediction")


def kmeans_batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout metrics per batch when raw two-centre k-means cluster ids are scored as labels."""
    run = L.run_kmeans(feature_rows(spark, tables_dir), new_run_dir(spark, "kmeans_metrics"))
    return run.metrics.select(*METRIC_COLS)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four learners on the same batches, by their mean holdout metrics."""
    rows = feature_rows(spark, tables_dir)
    parts = []
    for model in L.MODELS:
        run = L.run_model(rows, model, new_run_dir(spark, f"compare_{model}"))
        parts.append(L.mean_metrics(run.metrics).select(F.lit(model).alias("model"), "*"))
    return reduce(DataFrame.unionByName, parts)


def batch_size_sweep(
    spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = (1000, 5000, 10000, 15000)
) -> DataFrame:
    """Every learner retrained on consecutive batches of each size, compared by mean holdout metrics."""
    rows = feature_rows(spark, tables_dir)
    parts = []
    for size in sizes:
        run_dir = new_run_dir(spark, f"sweep_{size}")
        batched = L.materialize(L.rebatch_by_row(rows, size), f"{run_dir}/rows", ["batch_id", "row_id"])
        for model in L.MODELS:
            run = L.run_model(batched, model, f"{run_dir}/{model}")
            parts.append(
                L.mean_metrics(run.metrics).select(
                    F.lit(model).alias("model"), F.lit(size).alias("batch_size"), "*"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def alpha_sweep(spark: SparkSession, tables_dir: str, batch_size: int = 10000, second_alpha: float = 0.5) -> DataFrame:
    """Classifiers retrained with a second alpha on batches of 10,000 rows, against their default."""
    rows = feature_rows(spark, tables_dir)
    run_dir = new_run_dir(spark, "alpha_sweep")
    batched = L.materialize(L.rebatch_by_row(rows, batch_size), f"{run_dir}/rows", ["batch_id", "row_id"])
    parts = []
    for model in ("bNB", "mNB", "SGD"):
        for alpha in (L.DEFAULT_ALPHA[model], second_alpha):
            run = L.run_model(batched, model, f"{run_dir}/{model}_{alpha}", alpha=alpha)
            parts.append(
                run.metrics.agg(F.count(F.lit(1)).alias("n_batches"), F.avg("accuracy").alias("mean_accuracy")).select(
                    F.lit(model).alias("model"), F.lit(float(alpha)).alias("alpha"), "n_batches", "mean_accuracy"
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _nb_state_sql(kind: str, binarize: float = 0.0) -> str:
    if kind == nb.MULTINOMIAL:
        stats = ", ".join(f"sum(features[{j}]) AS s{j}" for j in range(1, 11))
    else:
        stats = ", ".join(f"count(*) FILTER (WHERE features[{j}] > {binarize}) AS s{j}" for j in range(1, 11))
    cum = ", ".join(f"sum(coalesce(s{j}, 0)) OVER w AS c{j}" for j in range(1, 11))
    total = " + ".join(f"c{j}" for j in range(1, 11))
    if kind == nb.MULTINOMIAL:
        arrays = (
            f"[{', '.join(f'CAST(c{j} AS DOUBLE)' for j in range(1, 11))}] AS sums, "
            f"[{', '.join(f'(c{j} + 1.0) / ({total} + 10.0)' for j in range(1, 11))}] AS theta"
        )
    else:
        arrays = (
            f"[{', '.join(f'CAST(c{j} AS BIGINT)' for j in range(1, 11))}] AS active, "
            f"[{', '.join(f'(c{j} + 1.0) / (n_rows + 2.0)' for j in range(1, 11))}] AS p"
        )
    return f"""
WITH g AS (SELECT DISTINCT batch_id, label FROM (SELECT batch_id FROM feature_rows), (SELECT unnest([0, 1]) AS label)),
s AS (SELECT batch_id, label, COUNT(*) AS n, {stats} FROM feature_rows WHERE NOT holdout GROUP BY ALL),
c AS (
  SELECT g.batch_id, g.label, CAST(sum(coalesce(s.n, 0)) OVER w AS BIGINT) AS n_rows, {cum}
  FROM g LEFT JOIN s USING (batch_id, label)
  WINDOW w AS (PARTITION BY g.label ORDER BY g.batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT batch_id, label, n_rows, {arrays} FROM c
"""


def _nb_predictions_sql(kind: str, binarize: float = 0.0) -> str:
    if kind == nb.MULTINOMIAL:
        terms = "list_sum(list_transform(range(1, 11), lambda j: r.features[j] * ln(s.theta[j])))"
    else:
        terms = (
            f"list_sum(list_transform(range(1, 11), lambda j: CASE WHEN r.features[j] > {binarize} "
            "THEN ln(s.p[j]) ELSE ln(1 - s.p[j]) END))"
        )
    return f"""
WITH st AS ({_nb_state_sql(kind, binarize)}),
sc AS (
  SELECT r.row_id, r.batch_id, r.label, r.holdout, s.label AS c, s.n_rows,
         sum(s.n_rows) OVER (PARTITION BY r.row_id) AS total,
         CASE WHEN s.n_rows > 0 THEN ln(s.n_rows / sum(s.n_rows) OVER (PARTITION BY r.row_id)) + {terms} END AS score
  FROM feature_rows r JOIN st s ON s.batch_id = r.batch_id
),
pr AS (
  SELECT row_id, batch_id, label, holdout,
         CASE WHEN max(total) = 0 THEN NULL
              WHEN max(n_rows) FILTER (WHERE c = 0) = 0 THEN 1
              WHEN max(n_rows) FILTER (WHERE c = 1) = 0 THEN 0
              WHEN max(score) FILTER (WHERE c = 1) > max(score) FILTER (WHERE c = 0) THEN 1 ELSE 0 END AS prediction
  FROM sc GROUP BY ALL
)
SELECT * FROM pr
"""


def _metrics_sql(predictions: str) -> str:
    return f"""
WITH p AS ({predictions}),
a AS (
  SELECT batch_id, COUNT(*) FILTER (WHERE NOT holdout) AS n_train, COUNT(*) FILTER (WHERE holdout) AS n_test,
         CAST(COUNT(*) FILTER (WHERE holdout AND prediction = 1 AND label = 1) AS DOUBLE) AS tp,
         CAST(COUNT(*) FILTER (WHERE holdout AND prediction = 1 AND label = 0) AS DOUBLE) AS fp,
         CAST(COUNT(*) FILTER (WHERE holdout AND prediction = 0 AND label = 1) AS DOUBLE) AS fn,
         CAST(COUNT(*) FILTER (WHERE holdout AND prediction = 0 AND label = 0) AS DOUBLE) AS tn
  FROM p GROUP BY batch_id
),
m AS (
  SELECT *, tp + fp + fn + tn AS n,
         CASE WHEN tp + fp + fn + tn > 0 THEN CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END END AS pr,
         CASE WHEN tp + fp + fn + tn > 0 THEN CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END END AS re
  FROM a WHERE n_test > 0
)
SELECT batch_id, n_train, n_test,
       CASE WHEN n < 2 THEN NULL
            WHEN (tp + fn) * (tn + fp) = 0 THEN CASE WHEN fp + fn = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - (fp + fn) * n / ((tp + fn) * (tn + fp)) END AS r2,
       CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy, pr AS precision, re AS recall,
       CASE WHEN pr + re > 0 THEN 2 * pr * re / (pr + re) END AS f1
FROM m
"""


CLASS_SET_SQL = """
SELECT DISTINCT label FROM feature_rows
WHERE NOT holdout AND batch_id = (SELECT min(batch_id) FROM feature_rows WHERE NOT holdout)
"""
MNB_STATE_SQL = _nb_state_sql(nb.MULTINOMIAL)
BNB_STATE_SQL = _nb_state_sql(nb.BERNOULLI)
MNB_PREDICT_SQL = f"SELECT row_id, batch_id, CAST(prediction AS INTEGER) AS prediction FROM ({_nb_predictions_sql(nb.MULTINOMIAL)}) WHERE holdout"
BNB_PREDICT_SQL = f"SELECT row_id, batch_id, CAST(prediction AS INTEGER) AS prediction FROM ({_nb_predictions_sql(nb.BERNOULLI)}) WHERE holdout"
MNB_BATCH_METRICS_SQL = _metrics_sql(_nb_predictions_sql(nb.MULTINOMIAL))
BNB_BATCH_METRICS_SQL = _metrics_sql(_nb_predictions_sql(nb.BERNOULLI))
BINARIZE_SWEEP_SQL = f"""
SELECT 0.0 AS binarize, COUNT(*) AS n_batches, avg(accuracy) AS mean_accuracy FROM ({_metrics_sql(_nb_predictions_sql(nb.BERNOULLI, 0.0))})
UNION ALL
SELECT 0.5, COUNT(*), avg(accuracy) FROM ({_metrics_sql(_nb_predictions_sql(nb.BERNOULLI, 0.5))})
"""


def _sgd_states_sql(alpha: float = 1e-4) -> str:
    x = "tr.x"
    eta = f"(1.0 / ({alpha} * ({alpha ** -0.75} + s.t)))"
    u = f"(CASE WHEN tr.y * (list_sum(list_transform(range(1, 11), lambda j: s.w[j] * {x}[j])) + s.b) <= 1 THEN {eta} * tr.y ELSE 0.0 END)"
    return f"""
WITH RECURSIVE tr AS (
  SELECT ROW_NUMBER() OVER (ORDER BY batch_id, row_id) AS k, batch_id, features AS x,
         CASE WHEN label = 1 THEN 1.0 ELSE -1.0 END AS y
  FROM feature_rows WHERE NOT holdout
),
s(k, batch_id, w, b, t) AS (
  SELECT 0, NULL::BIGINT, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[], 0.0::DOUBLE, 0::BIGINT
  UNION ALL
  SELECT tr.k, tr.batch_id,
         list_transform(range(1, 11), lambda j: greatest(0.0, 1 - {eta} * {alpha}) * s.w[j] + {u} * {x}[j]),
         s.b + {u}, s.t + 1
  FROM s JOIN tr ON tr.k = s.k + 1
),
b AS (SELECT DISTINCT batch_id FROM feature_rows),
last AS (
  SELECT b.batch_id, max(s.k) AS k FROM b LEFT JOIN s ON s.batch_id <= b.batch_id AND s.k > 0 GROUP BY b.batch_id
)
SELECT last.batch_id,
       coalesce(s.w, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[]) AS weights,
       coalesce(s.b, 0.0) AS intercept, CAST(coalesce(s.t, 0) AS BIGINT) AS t
FROM last LEFT JOIN s ON s.k = last.k
"""


SGD_STATE_SQL = _sgd_states_sql()
_SGD_SCORES_SQL = f"""
SELECT r.row_id, r.batch_id, r.label, r.holdout,
       list_sum(list_transform(range(1, 11), lambda j: st.weights[j] * r.features[j])) + st.intercept AS score
FROM feature_rows r JOIN ({SGD_STATE_SQL}) st USING (batch_id)
"""
SGD_PREDICT_SQL = f"""
SELECT row_id, batch_id, score, CAST(CASE WHEN score > 0 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM ({_SGD_SCORES_SQL}) WHERE holdout
"""
SGD_BATCH_METRICS_SQL = _metrics_sql(
    f"SELECT row_id, batch_id, label, holdout, CASE WHEN score > 0 THEN 1 ELSE 0 END AS prediction FROM ({_SGD_SCORES_SQL})"
)


def kmeans_start_comparison(spark: SparkSession, tables_dir: str, starts: int = 3, seed: int = 42) -> DataFrame:
    """Incremental k-means from several drawn pairs of training rows, and which start ends with the lowest inertia.

    All starts train and are measured together, so more starts add no jobs. Without training rows the result
    is empty."""
    rows = feature_rows(spark, tables_dir)
    train = rows.filter(~F.col("holdout"))
    first_batch = train.agg(F.min("batch_id")).first()[0]
    drawn = km.drawn_starts(train.filter(F.col("batch_id") == F.lit(first_batch)), starts, seed, L.DIM)
    schema = (
        "start int, first_row_id long, second_row_id long, centroids array<array<double>>, inertia double, accuracy double, best boolean"
    )
    models = [km.Centres.start(centres) for _, centres in drawn]
    if not models:
        return spark.createDataFrame([], schema)
    for _, models in L.kmeans_histories(rows, models):
        pass
    judged = km.judge(rows, models, L.DIM)
    best = min(range(len(judged)), key=lambda s: judged[s][0])
    return spark.createDataFrame([
        (s, *ids, model.centroids, float(inertia), accuracy, s == best)
        for s, ((ids, _), model, (inertia, accuracy)) in enumerate(zip(drawn, models, judged))
    ], schema)
