import math

from spamlane.plans import report_jobs as R
from spamlane.sources import metric_logs as ML
from spamlane.session import new_run_dir


def logs(spark, lines):
    return spark.createDataFrame(lines, "log_path string, line_no int, line string")


def test_nan_counts_as_zero_in_comparison_and_is_skipped_in_averages(spark):
    # Made-up log lines for the test.
    parsed = ML.parse_logs(logs(spark, [("runs/r1/1k/mNB.csv", 1, "0.1,0.5,0.5,0.5,1.0"), ("runs/r1/1k/mNB.csv", 2, "0.2,0.5,0.5,0.5,nan")]))
    rows = parsed.collect()
    assert [r["batch_no"] for r in sorted(rows, key=lambda r: r["batch_no"])] == [1, 2]
    assert rows[0]["model"] == "mNB" and rows[0]["batch_size"] == 1000 and rows[0]["kind"] == "classifier"
    f1 = [r["f1"] for r in rows]
    assert sum(v or 0.0 for v in f1) / len(f1) == 0.5
    assert [v for v in f1 if v is not None] == [1.0]


def test_paths_blank_lines_headers_and_repeats(spark):
    # Made-up log lines for the test, with a blank line, a header and a re-appended repeat.
    lines = [
        ("runs/r2/hyperparameter/SGD_10k_alpha0.5.csv", 1, "-0.1,0.7,NaN,,1.0E-4"),
        ("runs/r2/hyperparameter/SGD_10k_alpha0.5.csv", 2, ""),
        ("runs/r2/hyperparameter/SGD_10k_alpha0.5.csv", 3, "-0.1,0.7,NaN,,1.0E-4"),
        ("runs/r3/kmeans/KMC.csv", 1, "score,acc,precision,recall,f1"),
        ("runs/r3/kmeans/KMC.csv", 2, "0.5,0.25,0.1,0.2,0.3"),
    ]
    parsed = {(r["log_path"], r["batch_no"]): r for r in ML.parse_logs(logs(spark, lines)).collect()}
    a = parsed[("runs/r2/hyperparameter/SGD_10k_alpha0.5.csv", 2)]
    assert a["alpha"] == 0.5 and a["batch_size"] == 10000 and a["precision"] is None and a["recall"] is None
    assert math.isclose(a["f1"], 1e-4)
    k = parsed[("runs/r3/kmeans/KMC.csv", 1)]
    assert k["kind"] == "kmeans" and k["batch_size"] is None and k["accuracy"] == 0.25
    acc = ML.kmeans_accuracy(logs(spark, lines)).collect()
    assert [(r["run"], r["batch_no"], r["accuracy"]) for r in acc] == [("r3", 1, 0.25)]


def test_centroid_files(spark):
    # Made-up snapshot files for the test.
    nums = " ".join(str(i / 100) for i in range(20))
    files = spark.createDataFrame(
        [("centroids/r1/batch3_kmeans.txt", nums), ("centroids/r1/batch3_kmeans.txt", nums),
         ("centroids/r1/batch4_kmeans.txt", ""), ("centroids/r1/batch5_kmeans.txt", " ".join(nums.split()[:19])),
         ("centroids/r1/batch6_kmeans.txt", nums.replace("0.05", "x"))],
        "path string, content string",
    )
    snaps = ML.parse_centroids(files)
    got = {r["cluster"]: r["centroid"] for r in snaps.centres.collect()}
    assert got[0] == [i / 100 for i in range(10)] and got[1] == [i / 100 for i in range(10, 20)]
    assert {r["path"]: r["reason"] for r in snaps.rejected.collect()} == {
        "centroids/r1/batch4_kmeans.txt": "empty",
        "centroids/r1/batch5_kmeans.txt": "wrong_count",
        "centroids/r1/batch6_kmeans.txt": "unparsable",
    }


def test_metric_log_rewrite_replaces(spark):
    parsed = ML.parse_logs(logs(spark, [("runs/r1/5k/bNB.csv", 1, "0.1,0.5,0.5,0.5,nan"), ("runs/r1/5k/bNB.csv", 2, "0.2,0.6,0.5,0.5,0.5")]))
    root = new_run_dir(spark, "t_logs")
    R.write_metric_logs(parsed, root)
    R.write_metric_logs(parsed, root)
    back = sorted(R.read_metric_logs(spark, root).collect(), key=lambda r: r["batch_no"])
    assert [(r["batch_no"], r["accuracy"], r["f1"]) for r in back] == [(1, 0.5, None), (2, 0.6, 0.5)]
