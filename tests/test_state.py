import os
import time

import numpy as np
import pytest
from spamlane.session import new_run_dir, read_table
from spamlane.streaming import jobs as J


def rows(spark, sf):
    return read_table(spark, sf, "feature_rows").select("row_id", "batch_id", "features", "label", "holdout")


def test_envelope_stream_counts_each_file_once(spark, sf0001):
    env = read_table(spark, sf0001, "envelopes").dropDuplicates(["file_name"]).orderBy("file_name").collect()
    run = new_run_dir(spark, "t_env")
    folder = f"{run}/in"
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    for i, r in enumerate(env):
        path = os.path.join(folder.replace("file:", ""), r["file_name"])
        with open(path, "wb") as fh:
            fh.write(r["value"].encode("utf-8"))
        os.utime(path, (time.time() - 100 + i,) * 2)
    first = J.ingest_envelopes(spark, folder, f"{run}/job", max_files_per_trigger=2).count()
    again = J.ingest_envelopes(spark, folder, f"{run}/job", max_files_per_trigger=2).count()
    from spamlane.sources import envelopes as V

    want = V.decode(read_table(spark, sf0001, "envelopes").dropDuplicates(["file_name"])).records.count()
    assert first == again == want


def by_batch(table, *cols):
    return {tuple(r[c] for c in ("batch_id", *cols)): r for r in table.collect()}


def test_sgd_is_sequential_however_small_its_ranges_are(spark, sf0001):
    from spamlane.operators import sgd

    train = rows(spark, sf0001).filter("not holdout and batch_id <= 2").drop("holdout").cache()
    counts = [(r["batch_id"], r["count"]) for r in train.groupBy("batch_id").count().orderBy("batch_id").collect()]
    whole, ranges = (list(sgd.train_batches(train, counts, sgd.LinearState.zeros(10), shard_rows=n)) for n in (10**6, 5))
    assert [(b, s.t) for b, s, _ in whole] == [(b, s.t) for b, s, _ in ranges]
    assert all(np.allclose(a[1].weights, b[1].weights) for a, b in zip(whole, ranges))
