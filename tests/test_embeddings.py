import numpy as np
import pytest
from pyspark.sql import functions as F
from spamlane.plans import featurize_jobs as FJ


def test_pretrained_features_look_every_email_up_once(spark):
    read = spark.sparkContext.accumulator(0)
    noted = F.udf(lambda words: read.add(1) or words, "array<string>")
    rows = [(b, i, i % 2, ["a b"] * i, ["b c"] * (3 - i)) for b in (1, 2) for i in range(4)]
    emails = spark.createDataFrame(rows, "batch_no long, msg_id long, label_value int, subject_bigrams array<string>, body_bigrams array<string>")
    vectors = spark.createDataFrame([("a b", [1.0, 2.0, 3.0, 4.0, 5.0])], "bigram string, vector array<double>")
    run = FJ.new_run_dir(spark, "pretrained")
    got = FJ.pretrained_features(emails.withColumn("body_bigrams", noted("body_bigrams")), vectors, ["msg_id"], ["batch_no"], run)
    assert {(r["batch_no"], r["msg_id"], r["label_value"], *r["features"]) for r in got.collect()} == {
        (b, i, i % 2, *[float(i > 0)] * 5, *[0.5] * 5) for b in (1, 2) for i in range(4)
    }
    assert read.value == len(rows)


def test_only_sampled_emails_are_cut_into_bigrams(spark, sf0001, monkeypatch):
    saved, save = [], FJ.materialize
    monkeypatch.setattr(FJ, "materialize", lambda df, path: saved.append(save(df, path)) or saved[-1])
    fitted = FJ.word2vec_fit_sampled(spark, sf0001, max_sentences=20)
    n = FJ.read_table(spark, sf0001, "messages").count()
    assert 0 < saved[0].count() < n
    assert fitted.select("sample_fraction").distinct().collect() == [(20 / n,)]
