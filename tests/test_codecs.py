import json
import math

import numpy as np
from pyspark.sql import functions as F
from spamlane.plans import featurize_jobs as FJ
from spamlane.plans import learner_jobs as LJ
from spamlane.plans import text_jobs as T
from spamlane.session import read_table


def nan(c):
    return F.coalesce(F.col(c), F.lit("nan"))


def test_approx_vocabulary_within_five_percent(spark, sf001):
    approx = {r["field"]: r for r in T.approx_vocabulary_size(spark, sf001).collect()}
    exact = T.bigram_vocabulary(spark, sf001).groupBy("field").agg(F.count(F.lit(1)).alias("n"), F.sum("occurrences").alias("occ"))
    for r in exact.collect():
        assert abs(approx[r["field"]]["n_bigrams"] - r["n"]) <= 0.05 * r["n"]
        assert approx[r["field"]]["n_occurrences"] == r["occ"]


def test_word2vec_vocabulary_and_features(spark, sf0001):
    vec = FJ.word2vec_fit(spark, sf0001)
    vocab = T.bigram_vocabulary(spark, sf0001)
    assert {(r["field"], r["bigram"]) for r in vec.collect()} == {(r["field"], r["bigram"]) for r in vocab.collect()}
    assert all(len(r["vector"]) == 5 and all(math.isfinite(v) for v in r["vector"]) for r in vec.collect())
    once = FJ.featurize_fit_once(spark, sf0001).collect()
    assert once and all(len(r["features"]) == 10 and all(0.0 <= v <= 1.0 for v in r["features"]) for r in once)
    per = FJ.featurize_per_batch(spark, sf0001, batch_size=40)
    for b, rows in per.toPandas().groupby("batch_no"):
        m = np.array(rows["features"].tolist())
        lo, hi = m.min(0), m.max(0)
        assert np.all(((lo == 0) & (hi == 1)) | ((lo == 0.5) & (hi == 0.5)))


def test_kmeans_seed_picks_rows_of_first_batch(spark, sf001):
    seeds = LJ.kmeans_seed(spark, sf001).orderBy("cluster").collect()
    rows = read_table(spark, sf001, "feature_rows").filter(~F.col("holdout"))
    first = rows.agg(F.min("batch_id")).collect()[0][0]
    feats = [list(r["features"]) for r in rows.filter(F.col("batch_id") == first).collect()]
    assert [r["cluster"] for r in seeds] == [0, 1]
    assert all(list(r["centroid"]) in feats for r in seeds) and seeds[0]["centroid"] != seeds[1]["centroid"]
    assert LJ.kmeans_seed(spark, sf001).collect() == LJ.kmeans_seed(spark, sf001).collect()
