"""Per-batch metric logs of training runs and k-means centre snapshots.

A metric log is a CSV file of ``score,accuracy,precision,recall,f1`` lines, one per batch, found at
``runs/<run>/<n>k/<model>.csv`` (a classifier run with batches of n thousand rows),
``runs/<run>/hyperparameter/<model>_<n>k_alpha<a>.csv`` (a run with another alpha) or
``runs/<run>/kmeans/KMC.csv`` (a clustering run, whose first line is a header). Values may be
``nan``, ``NaN`` or empty for an undefined metric. Blank lines and headers are skipped; the data
lines of a file, in line order, are batches 1, 2, ...; a restarted run that re-appended earlier
lines therefore shows them again as further batches.

A centre snapshot ``centroids/<run>/batch<b>_kmeans.txt`` holds two centres of ten values each,
separated by any whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.operators.positions import number_rows

FIELDS = ("score", "accuracy", "precision", "recall", "f1")
METRICS = ("accuracy", "precision", "recall", "f1")
CLASSIFIER_PATH = r"^runs/([^/]+)/([0-9]+)k/([^/]+)\.csv$"
ALPHA_PATH = r"^runs/([^/]+)/hyperparameter/([^/]+?)_([0-9]+)k_alpha([^/]+)\.csv$"
KMEANS_PATH = r"^runs/([^/]+)/kmeans/KMC\.csv$"
CENTROID_PATH = r"^centroids/([^/]+)/batch([0-9]+)_kmeans\.txt$"
CENTRES, CENTRE_DIM = 2, 10


def metric_value(text: Column) -> Column:
    """A logged value as a double; 'nan' in any case, or an empty field, is NULL."""
    t = F.trim(text)
    return F.when(t.isNull() | (t == "") | (F.lower(t) == "nan"), F.lit(None).cast("double")).otherwise(
        t.try_cast("double")
    )


def path_parts(path: Column) -> list[Column]:
    """run, kind, model, batch_size and alpha from a log path."""
    is_cls, is_alpha, is_km = (F.regexp_like(path, F.lit(p)) for p in (CLASSIFIER_PATH, ALPHA_PATH, KMEANS_PATH))
    run = (
        F.when(is_cls, F.regexp_extract(path, CLASSIFIER_PATH, 1))
        .when(is_alpha, F.regexp_extract(path, ALPHA_PATH, 1))
        .when(is_km, F.regexp_extract(path, KMEANS_PATH, 1))
    )
    kind = F.when(is_cls, F.lit("classifier")).when(is_alpha, F.lit("alpha")).when(is_km, F.lit("kmeans"))
    model = (
        F.when(is_cls, F.regexp_extract(path, CLASSIFIER_PATH, 3))
        .when(is_alpha, F.regexp_extract(path, ALPHA_PATH, 2))
        .when(is_km, F.lit("KMC"))
    )
    thousands = F.when(is_cls, F.regexp_extract(path, CLASSIFIER_PATH, 2)).when(is_alpha, F.regexp_extract(path, ALPHA_PATH, 3))
    batch_size = (thousands.cast("int") * F.lit(1000)).cast("int")
    alpha = F.when(is_alpha, F.regexp_extract(path, ALPHA_PATH, 4).try_cast("double"))
    return [run.alias("run"), kind.alias("kind"), model.alias("model"), batch_size.alias("batch_size"), alpha.alias("alpha")]


def _is_data_line(line: Column) -> Column:
    first = F.lower(F.trim(F.split(line, ",").getItem(0)))
    return (F.trim(line) != "") & (first != "score")


def parse_logs(lines: DataFrame) -> DataFrame:
    """Typed rows keyed by (log_path, batch_no) from (log_path, line_no, line) rows."""
    data = lines.filter(_is_data_line(F.col("line")))
    numbered = number_rows(data, ["line_no"], ["log_path"], pos_col="_pos")
    parts = F.split(F.col("line"), ",")
    return numbered.select(
        "log_path", *path_parts(F.col("log_path")),
        (F.col("_pos") + 1).cast("int").alias("batch_no"),
        *[metric_value(F.get(parts, i)).alias(name) for i, name in enumerate(FIELDS)],
    )


def kmeans_accuracy(lines: DataFrame) -> DataFrame:
    """Accuracy by batch from headed clustering logs: the column named ``acc`` of the header."""
    km = lines.filter(F.regexp_like(F.col("log_path"), F.lit(KMEANS_PATH)))
    nonblank = km.filter(F.trim(F.col("line")) != "")
    header = nonblank.groupBy("log_path").agg(F.min_by("line", "line_no").alias("_header"), F.min("line_no").alias("_hline"))
    header = header.withColumn("_acc", F.array_position(F.transform(F.split("_header", ","), lambda c: F.trim(c)), "acc"))
    data = nonblank.join(header, "log_path").filter((F.col("line_no") != F.col("_hline")) & _is_data_line(F.col("line")))
    numbered = number_rows(data, ["line_no"], ["log_path"], pos_col="_pos")
    value = F.when(F.col("_acc") > 0, metric_value(F.get(F.split("line", ","), (F.col("_acc") - 1).cast("int"))))
    return numbered.select(
        F.regexp_extract("log_path", KMEANS_PATH, 1).alias("run"),
        (F.col("_pos") + 1).cast("int").alias("batch_no"),
        value.cast("double").alias("accuracy"),
    )


@dataclass
class Snapshots:
    centres: DataFrame
    rejected: DataFrame


def parse_centroids(files: DataFrame) -> Snapshots:
    """Two ten-value centres per (run, batch) from snapshot files with exactly 20 numbers; other
    files are rejected with a reason. Copies of a file share its path and are read once."""
    distinct = files.dropDuplicates(["path"])
    stripped = F.regexp_replace(F.col("content"), r"^\s+|\s+$", "")
    tokens = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"\s+"))
    numbers = F.transform(tokens, lambda t: t.try_cast("double"))
    parsed = distinct.select(
        "path",
        F.regexp_extract("path", CENTROID_PATH, 1).alias("run"),
        F.regexp_extract("path", CENTROID_PATH, 2).alias("_b"),
        tokens.alias("_tokens"), numbers.alias("_numbers"),
    )
    n = CENTRES * CENTRE_DIM
    reason = (
        F.when(F.col("_b") == "", F.lit("bad_path"))
        .when(F.size("_tokens") == 0, F.lit("empty"))
        .when(F.exists("_numbers", lambda v: v.isNull()), F.lit("unparsable"))
        .when(F.size("_numbers") != n, F.lit("wrong_count"))
    )
    checked = parsed.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull())
    centres = good.select(
        "run", F.col("_b").cast("int").alias("batch_no"),
        F.inline(F.array(*[
            F.struct(F.lit(k).alias("cluster"), F.slice("_numbers", k * CENTRE_DIM + 1, CENTRE_DIM).alias("centroid"))
            for k in range(CENTRES)
        ])),
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select("path", "reason", F.size("_tokens").alias("n_numbers"))
    return Snapshots(centres, rejected)
