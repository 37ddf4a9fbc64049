import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from spamlane.functions.metrics import confusion_counts, metric_columns
from spamlane.operators import kmeans as km
from spamlane.operators import naive_bayes as nb
from spamlane.operators import sgd
from spamlane.plans import learner_jobs as LJ
from spamlane.plans import learners as L
from spamlane.session import new_run_dir, read_table

ROWS = [(0, 0, [1.0, 0.0], 0), (0, 1, [0.5, 0.0], 0), (0, 2, [0.0, 1.0], 1), (1, 3, [0.25, 0.75], 1), (1, 4, [1.0, 0.5], 0)]


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(
        [(b, i, x, y, False) for b, i, x, y in ROWS], "batch_id long, row_id long, features array<double>, label int, holdout boolean"
    )


def state_of(df, batch, label):
    return [r for r in df.collect() if r["batch_id"] == batch and r["label"] == label][0]


def test_multinomial_state(spark, tiny):
    st = nb.cumulative_state(tiny, nb.MULTINOMIAL, dim=2)
    assert state_of(st, 0, 0)["n_rows"] == 2 and state_of(st, 1, 1)["n_rows"] == 2
    assert np.allclose(state_of(st, 0, 0)["theta"], [5 / 7, 2 / 7])
    assert np.allclose(state_of(st, 0, 1)["theta"], [1 / 3, 2 / 3])
    assert np.allclose(state_of(st, 1, 0)["theta"], [0.7, 0.3])
    assert np.allclose(state_of(st, 1, 1)["theta"], [0.3125, 0.6875])


def test_bernoulli_state(spark, tiny):
    st = nb.cumulative_state(tiny, nb.BERNOULLI, dim=2)
    assert np.allclose(state_of(st, 0, 0)["p"], [0.75, 0.25])
    assert np.allclose(state_of(st, 0, 1)["p"], [1 / 3, 2 / 3])
    assert np.allclose(state_of(st, 1, 0)["p"], [0.8, 0.4])
    assert np.allclose(state_of(st, 1, 1)["p"], [0.5, 0.75])


def test_naive_bayes_independent_of_batching(spark, tiny):
    one = tiny.withColumn("batch_id", F.lit(7).cast("long"))
    a = state_of(nb.cumulative_state(tiny, nb.MULTINOMIAL, dim=2), 1, 1)["sums"]
    b = state_of(nb.cumulative_state(one, nb.MULTINOMIAL, dim=2), 7, 1)["sums"]
    assert np.allclose(a, b)


def test_sgd_fixture(spark, tiny):
    run = L.run_sgd(tiny, new_run_dir(spark, "t_sgd"), dim=2)
    st = {r["batch_id"]: r for r in run.state.collect()}
    assert np.allclose(st[0]["weights"], [-9.980040, 9.980040], atol=1e-6)
    assert math.isclose(st[0]["intercept"], -0.019960, abs_tol=1e-6) and st[0]["t"] == 3
    assert np.allclose(st[1]["weights"], [-9.960159, 9.960159], atol=1e-6)
    assert math.isclose(st[1]["intercept"], -0.019960, abs_tol=1e-6) and st[1]["t"] == 5


def test_kmeans_fixture(spark, tiny):
    hist = dict(L.kmeans_history(tiny, dim=2, start=[[1.0, 0.0], [0.0, 1.0]]))
    assert np.allclose(hist[0].centroids, [[0.75, 0.0], [0.0, 1.0]]) and hist[0].counts == [2, 1]
    assert np.allclose(hist[1].centroids, [[5 / 6, 1 / 6], [0.125, 0.875]]) and hist[1].counts == [3, 2]


def _table(spark, sf):
    pdf = read_table(spark, sf, "feature_rows").toPandas().sort_values(["batch_id", "row_id"])
    return pdf, read_table(spark, sf, "feature_rows").select("row_id", "batch_id", "features", "label", "holdout")


def test_sgd_matches_sequential_numpy(spark, sf001):
    pdf, rows = _table(spark, sf001)
    run = L.run_sgd(rows, new_run_dir(spark, "t_sgd_np"))
    got = {r["batch_id"]: r for r in run.state.collect()}
    w, b, t, alpha = np.zeros(10), 0.0, 0, 1e-4
    for batch, part in pdf.groupby("batch_id", sort=True):
        for _, r in part[~part["holdout"]].iterrows():
            x, y = np.asarray(r["features"]), (1.0 if r["label"] == 1 else -1.0)
            eta = 1.0 / (alpha * (alpha ** -0.75 + t))
            u = eta * y if y * (w @ x + b) <= 1 else 0.0
            w = max(0.0, 1 - eta * alpha) * w + u * x
            b += u
            t += 1
        assert np.allclose(got[batch]["weights"], w, rtol=1e-9, atol=1e-9)
        assert math.isclose(got[batch]["intercept"], b, rel_tol=1e-9, abs_tol=1e-9) and got[batch]["t"] == t


def test_kmeans_and_nb_match_numpy(spark, sf001):
    pdf, rows = _table(spark, sf001)
    train = pdf[~pdf["holdout"]]
    first = train.sort_values("row_id").head(2)
    c = np.array([np.asarray(v) for v in first["features"]])
    n = np.zeros(2)
    hist = dict(L.kmeans_history(rows))
    sums = {0: np.zeros(10), 1: np.zeros(10)}
    state = {(r["batch_id"], r["label"]): r for r in nb.cumulative_state(rows, nb.MULTINOMIAL).collect()}
    for batch, part in pdf.groupby("batch_id", sort=True):
        tr = part[~part["holdout"]]
        xs = np.array([np.asarray(v) for v in tr["features"]]).reshape(-1, 10)
        if len(xs):
            d = ((xs[:, None, :] - c[None, :, :]) ** 2).sum(-1)
            k = np.where(d[:, 1] < d[:, 0], 1, 0)
            for j in (0, 1):
                m = (k == j).sum()
                if m:
                    c[j] = (n[j] * c[j] + xs[k == j].sum(0)) / (n[j] + m)
                    n[j] += m
        assert np.allclose(hist[batch].centroids, c) and hist[batch].counts == list(n.astype(int))
        for y in (0, 1):
            sums[y] = sums[y] + (xs[tr["label"].to_numpy() == y].sum(0) if len(xs) else 0)
            assert np.allclose(state[(batch, y)]["sums"], sums[y])


def test_mnb_predictions_match_numpy(spark, sf001):
    pdf, rows = _table(spark, sf001)
    run = L.run_naive_bayes(rows, nb.MULTINOMIAL, new_run_dir(spark, "t_mnb"))
    pred = {r["row_id"]: r["prediction"] for r in run.predicted.filter("holdout").collect()}
    states = {(r["batch_id"], r["label"]): r for r in run.state.collect()}
    for _, r in pdf[pdf["holdout"]].iterrows():
        n = {y: states[(r["batch_id"], y)]["n_rows"] for y in (0, 1)}
        total = n[0] + n[1]
        if total == 0:
            assert pred[r["row_id"]] is None
            continue
        scores = {
            y: math.log(n[y] / total) + float(np.dot(r["features"], np.log(states[(r["batch_id"], y)]["theta"])))
            for y in (0, 1) if n[y] > 0
        }
        best = max(scores, key=lambda y: (scores[y], -y))
        assert pred[r["row_id"]] == best


@pytest.mark.parametrize(
    "labels,preds,want",
    [
        ([1, 1, 1, 0, 0], [1, 1, 0, 1, 0], (-2 / 3, 0.6, 2 / 3, 2 / 3, 2 / 3)),
        ([1, 0], [0, 0], (-1.0, 0.5, 0.0, 0.0, None)),
        ([1, 1], [1, 1], (1.0, 1.0, 1.0, 1.0, 1.0)),
        ([1, 1], [1, 0], (0.0, 0.5, 1.0, 0.5, 2 / 3)),
        ([1], [1], (None, 1.0, 1.0, 1.0, 1.0)),
    ],
)
def test_metric_formulas(spark, labels, preds, want):
    df = spark.createDataFrame(list(zip(labels, preds)), "label int, prediction int")
    agg = df.agg(*confusion_counts(F.col("label"), F.col("prediction")))
    row = agg.select(*metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))).collect()[0]
    for got, exp in zip(row, want):
        assert (got is None and exp is None) or math.isclose(got, exp, abs_tol=1e-12)


def test_no_holdout_prediction_gives_null_metrics(spark):
    df = spark.createDataFrame([(1, None)], "label int, prediction int")
    agg = df.agg(*confusion_counts(F.col("label"), F.col("prediction")))
    row = agg.select(*metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))).collect()[0]
    assert all(v is None for v in row)


def test_kmeans_chunked_fold_equals_per_batch_jobs(spark, sf001):
    _, rows = _table(spark, sf001)
    folded = dict(L.kmeans_history(rows, chunk_rows=20_000))
    per_batch = dict(L.kmeans_history(rows, chunk_rows=5))
    assert folded.keys() == per_batch.keys()
    for b in folded:
        assert np.allclose(folded[b].centroids, per_batch[b].centroids)
        assert folded[b].counts == per_batch[b].counts and folded[b].spam_counts == per_batch[b].spam_counts


def test_several_kmeans_starts_equal_separate_runs(spark, sf001):
    rows = read_table(spark, sf001, "feature_rows")
    got = LJ.kmeans_start_comparison(spark, sf001, starts=4, seed=3).orderBy("start").collect()
    table = {r["row_id"]: r for r in rows.collect()}
    train = [r for r in table.values() if not r["holdout"]]
    x, labels = np.array([r["features"] for r in train]), np.array([r["label"] for r in train])
    held = [r for r in table.values() if r["holdout"]]
    near = lambda x, c: ((x[:, None] - c) ** 2).sum(2)
    for r in got:
        first, second = table[r["first_row_id"]], table[r["second_row_id"]]
        assert first["batch_id"] == second["batch_id"] == min(t["batch_id"] for t in train) and not first["holdout"]
        *_, (_, alone) = L.kmeans_history(rows, start=[first["features"], second["features"]])
        centres = np.array(r["centroids"])
        assert np.allclose(centres, alone.centroids)
        away = near(x, centres)
        assert math.isclose(r["inertia"], away.min(1).sum(), rel_tol=1e-9)
        mine = away.argmin(1)
        majority = [int(2 * labels[mine == k].sum() > (mine == k).sum()) if (mine == k).any() else k for k in (0, 1)]
        where = near(np.array([h["features"] for h in held]), centres).argmin(1)
        assert math.isclose(r["accuracy"], np.mean([majority[k] == h["label"] for k, h in zip(where, held)]))
    assert [r["best"] for r in got].count(True) == 1 and min(got, key=lambda r: r["inertia"])["best"]
    assert len({(r["first_row_id"], r["second_row_id"]) for r in got}) > 1


def test_large_batches_move_all_models_alike(spark, sf001):
    rows = read_table(spark, sf001, "feature_rows")
    starts = [L.km.Centres.start([[a] * 10, [b] * 10]) for a, b in ((0.1, 0.9), (0.4, 0.5))]
    *_, (_, folded) = L.kmeans_histories(rows, starts)
    *_, (_, moved) = L.kmeans_histories(rows, starts, chunk_rows=5)
    assert all(np.allclose(a.centroids, b.centroids) and a.counts == b.counts for a, b in zip(folded, moved))


def test_kmeans_without_training_rows(spark, tiny, tmp_path):
    held = tiny.withColumn("holdout", F.lit(True)).withColumn("features", F.array_repeat(F.lit(0.5), 10))
    held.write.parquet(f"{tmp_path}/feature_rows.parquet")
    assert LJ.kmeans_start_comparison(spark, str(tmp_path)).collect() == []
    assert LJ.kmeans_state(spark, str(tmp_path)).collect() == []
    assert {r["prediction"] for r in LJ.kmeans_assign(spark, str(tmp_path)).collect()} == {None}


def test_learners_fold_batches_from_the_state_before():
    start = km.Centres([[0.0], [10.0]], [0, 0], [0, 0])
    batches = [(3, np.array([[1.0], [3.0], [5.0]]), np.array([1, 0, 1])), (7, np.array([[9.0], [3.0]]), np.array([1, 0]))]
    (b1, one), (b2, two) = km.fold(batches, start)
    assert (b1, one.centroids, one.counts, one.spam_counts) == (3, [[3.0], [10.0]], [3, 0], [2, 0])
    assert (b2, two.centroids, two.counts, two.spam_counts) == (7, [[3.0], [9.0]], [4, 1], [2, 1])
    states = sgd.fold([(3, 1, [1.0], 1.0), (3, 2, [1.0], 1.0), (7, 3, [1.0], -1.0)], sgd.LinearState([0.0]), 1.0)
    # Steps of 1, 1/2 and 1/3. The second row is classified well enough to change nothing but the weight's decay.
    assert [(s["batch_id"], s["t"]) for s in states] == [(3, 2), (7, 3)]
    assert np.allclose([*states[0]["w"], states[0]["b"]], [0.5, 1.0]) and np.allclose([*states[1]["w"], states[1]["b"]], [0.0, 2 / 3])


def test_rows_are_kept_in_batch_order_for_the_learners(spark, tmp_path):
    rows = spark.range(4000).selectExpr(
        "id row_id", "id % 40 batch_id", "array(double(id)) features", "0 label", "id % 5 = 0 holdout"
    )
    ordered = L.in_batch_order(rows, f"{tmp_path}/ordered")
    spans = ordered.groupBy(F.input_file_name()).agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high")).orderBy("low", "high").collect()
    assert ordered.count() == 4000 and all(a["high"] <= b["low"] for a, b in zip(spans, spans[1:]))
    assert [r[0] for r in spark.read.parquet(ordered.inputFiles()[0]).select("batch_id").collect()][:100] == [spans[0]["low"]] * 100
