"""Experiment reports: the tables behind the comparison charts, from metric logs of training runs
and from k-means centre snapshots.

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.operators.positions import number_in_scan_order
from spamlane.plans.learners import materialize
from spamlane.sources import metric_logs as ML
from spamlane.session import new_run_dir, read_table

GRID_SIZES = (1000, 5000, 10000, 15000)
DEFAULT_ALPHAS = {"bNB": 1.0, "mNB": 1.0, "SGD": 0.0001}


def parsed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ML.parse_logs(read_table(spark, tables_dir, "metric_logs"))


def metric_log_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric log lines as typed rows keyed by run, model, batch size, alpha and batch number."""
    return parsed_logs(spark, tables_dir)


def _long(parsed: DataFrame) -> DataFrame:
    return parsed.unpivot(
        ["log_path", "run", "kind", "model", "batch_size", "alpha", "batch_no"], list(ML.METRICS), "metric", "value"
    )


def metric_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per logged batch of every run, one row per value."""
    return _series(parsed_logs(spark, tables_dir))


def _series(parsed: DataFrame) -> DataFrame:
    return _long(parsed).select("log_path", "run", "model", "batch_size", "batch_no", "metric", "value")


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each metric per batch size and classifier over all logged batches, an undefined
    value counting as zero."""
    return _comparison(parsed_logs(spark, tables_dir))


def _comparison(parsed: DataFrame) -> DataFrame:
    rows = _long(parsed).filter(F.col("kind") == "classifier")
    return rows.groupBy("batch_size", "model", "metric").agg(
        F.avg(F.coalesce(F.col("value"), F.lit(0.0))).alias("mean_value"), F.count(F.lit(1)).alias("n_batches")
    )


def run_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accuracy, precision, recall and F1 of every logged run, undefined values skipped."""
    return _averages(parsed_logs(spark, tables_dir))


def _averages(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("log_path", "run", "model", "batch_size", "alpha").agg(
        F.count(F.lit(1)).alias("n_batches"), *[F.avg(m).alias(m) for m in ML.METRICS]
    )


def batch_size_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per classifier and metric, the mean at batch sizes 1k, 5k, 10k and 15k side by side."""
    return _grid(parsed_logs(spark, tables_dir))


def _grid(parsed: DataFrame) -> DataFrame:
    rows = _long(parsed).filter(
        (F.col("kind") == "classifier") & F.col("batch_size").isin(list(GRID_SIZES))
    )
    grid = rows.groupBy("model", "metric").pivot("batch_size", list(GRID_SIZES)).agg(F.avg("value"))
    return grid.select("model", "metric", *[F.col(str(s)).cast("double").alias(f"bs_{s}") for s in GRID_SIZES])


def alpha_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean accuracy per classifier and alpha: runs with another alpha against base runs at batch
    size 10k, which use each model's real default (1 for the naive Bayes models, 0.0001 for SGD)."""
    return _alphas(parsed_logs(spark, tables_dir))


def _alphas(parsed: DataFrame) -> DataFrame:
    default = F.lit(None).cast("double")
    for model, a in DEFAULT_ALPHAS.items():
        default = F.when(F.col("model") == model, F.lit(a)).otherwise(default)
    base = parsed.filter((F.col("kind") == "classifier") & (F.col("batch_size") == 10000)).withColumn("alpha", default)
    runs = parsed.filter(F.col("kind") == "alpha").unionByName(base)
    return runs.groupBy("model", "alpha").agg(F.avg("accuracy").alias("mean_accuracy"), F.count(F.lit(1)).alias("n_batches"))


def kmeans_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy by batch of every k-means run, from its headed clustering log."""
    return ML.kmeans_accuracy(read_table(spark, tables_dir, "metric_logs"))


def centroid_scan(spark: SparkSession, tables_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """Two ten-value centres per run and batch; malformed snapshot files are reported as rejected."""
    snaps = ML.parse_centroids(read_table(spark, tables_dir, "centroid_files"))
    snaps.rejected.write.mode("overwrite").parquet(rejected_dir or f"{new_run_dir(spark, 'centroid_scan')}/rejected")
    return snaps.centres


def centroid_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every centre value after each batch of each k-means run, one row per dimension."""
    snaps = ML.parse_centroids(read_table(spark, tables_dir, "centroid_files")).centres
    return snaps.select("run", "batch_no", "cluster", F.posexplode("centroid").alias("dim", "value")).select(
        "run", "batch_no", "cluster", F.col("dim").cast("int").alias("dim"), "value"
    )


def write_metric_logs(parsed: DataFrame, root: str) -> None:
    """One headerless CSV per log_path (score, accuracy, precision, recall, f1 in batch order, NULL as
    nan). Only the logs present in ``parsed`` are replaced, so rewriting a run's batches replaces
    its file instead of appending to it."""
    one_file_each = parsed.repartition("log_path").sortWithinPartitions("log_path", "batch_no")
    (
        one_file_each.select("log_path", *ML.FIELDS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("nullValue", "nan")
        .option("header", "false")
        .partitionBy("log_path")
        .csv(root)
    )


def read_metric_logs(spark: SparkSession, root: str) -> DataFrame:
    """Reads logs written by :func:`write_metric_logs` back, numbering lines from 1 per log."""
    schema = ", ".join(f"{f} double" for f in ML.FIELDS) + ", log_path string"
    raw = spark.read.schema(schema).option("nullValue", "nan").option("header", "false").csv(root)
    scanned = raw.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_id"),
    )
    numbered = number_in_scan_order(scanned, ["log_path"], ["_file", "_block"], pos_col="_pos")
    return numbered.select("log_path", (F.col("_pos") + 1).alias("batch_no"), *ML.FIELDS)


def metric_log_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Parsed metric logs written back as headerless five-column CSV files, one per log, and read
    back."""
    target = root or f"{new_run_dir(spark, 'metric_logs')}/logs"
    write_metric_logs(parsed_logs(spark, tables_dir), target)
    return read_metric_logs(spark, target)


REPORT_COLUMNS = ("report", "run", "model", "batch_size", "alpha", "batch_no", "cluster", "dim", "metric", "value")


def _as_report(df: DataFrame, name: str) -> DataFrame:
    types = {"run": "string", "model": "string", "batch_size": "int", "alpha": "double", "batch_no": "int",
             "cluster": "int", "dim": "int", "metric": "string", "value": "double"}
    cols = [F.lit(name).alias("report")]
    for c in REPORT_COLUMNS[1:]:
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c))
    return df.select(*cols)


def experiment_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every comparison table behind the experiment charts, from all metric logs and centre
    snapshots, in one long table (written to the run folder as well). The logs are parsed once for all tables."""
    parsed = materialize(parsed_logs(spark, tables_dir), f"{new_run_dir(spark, 'report_logs')}/parsed")
    grid = _grid(parsed).unpivot(
        ["model", "metric"], [f"bs_{s}" for s in GRID_SIZES], "_bs", "value"
    ).withColumn("batch_size", F.regexp_extract("_bs", r"([0-9]+)", 1).cast("int"))
    parts = [
        _as_report(_series(parsed), "metric_series"),
        _as_report(_comparison(parsed).withColumnRenamed("mean_value", "value"), "classifier_comparison"),
        _as_report(
            _averages(parsed).unpivot(
                ["log_path", "run", "model", "batch_size", "alpha", "n_batches"], list(ML.METRICS), "metric", "value"
            ),
            "run_averages",
        ),
        _as_report(grid, "batch_size_grid"),
        _as_report(_alphas(parsed).withColumn("metric", F.lit("accuracy")).withColumnRenamed("mean_accuracy", "value"), "alpha_comparison"),
        _as_report(centroid_history(spark, tables_dir), "centroid_history"),
        _as_report(kmeans_accuracy(spark, tables_dir).withColumn("metric", F.lit("accuracy")).withColumnRenamed("accuracy", "value").withColumn("model", F.lit("KMC")), "kmeans_accuracy"),
    ]
    report = reduce(DataFrame.unionByName, parts)
    target = out_dir or f"{new_run_dir(spark, 'experiment_report')}/report"
    report.write.mode("overwrite").partitionBy("report").parquet(target)
    return spark.read.parquet(target).select(*REPORT_COLUMNS)


def _value_sql(i: int) -> str:
    p = f"split_part(line, ',', {i})"
    return f"CASE WHEN trim({p}) = '' OR lower(trim({p})) = 'nan' THEN NULL ELSE TRY_CAST(trim({p}) AS DOUBLE) END"


_C, _A, _K = ML.CLASSIFIER_PATH, ML.ALPHA_PATH, ML.KMEANS_PATH

METRIC_LOG_SCAN_SQL = f"""
WITH d AS (
  SELECT * FROM metric_logs WHERE trim(line) <> '' AND lower(trim(split_part(line, ',', 1))) <> 'score'
), n AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY log_path ORDER BY line_no) AS bn FROM d
)
SELECT log_path,
  CASE WHEN regexp_matches(log_path, '{_C}') THEN regexp_extract(log_path, '{_C}', 1)
       WHEN regexp_matches(log_path, '{_A}') THEN regexp_extract(log_path, '{_A}', 1)
       WHEN regexp_matches(log_path, '{_K}') THEN regexp_extract(log_path, '{_K}', 1) END AS run,
  CASE WHEN regexp_matches(log_path, '{_C}') THEN 'classifier' WHEN regexp_matches(log_path, '{_A}') THEN 'alpha'
       WHEN regexp_matches(log_path, '{_K}') THEN 'kmeans' END AS kind,
  CASE WHEN regexp_matches(log_path, '{_C}') THEN regexp_extract(log_path, '{_C}', 3)
       WHEN regexp_matches(log_path, '{_A}') THEN regexp_extract(log_path, '{_A}', 2)
       WHEN regexp_matches(log_path, '{_K}') THEN 'KMC' END AS model,
  CAST(CASE WHEN regexp_matches(log_path, '{_C}') THEN CAST(regexp_extract(log_path, '{_C}', 2) AS INTEGER) * 1000
       WHEN regexp_matches(log_path, '{_A}') THEN CAST(regexp_extract(log_path, '{_A}', 3) AS INTEGER) * 1000 END AS INTEGER)
    AS batch_size,
  CASE WHEN regexp_matches(log_path, '{_A}') THEN TRY_CAST(regexp_extract(log_path, '{_A}', 4) AS DOUBLE) END AS alpha,
  CAST(bn AS INTEGER) AS batch_no,
  {_value_sql(1)} AS score, {_value_sql(2)} AS accuracy, {_value_sql(3)} AS precision,
  {_value_sql(4)} AS recall, {_value_sql(5)} AS f1
FROM n
"""

_LONG_SQL = f"""
SELECT log_path, run, kind, model, batch_size, alpha, batch_no, metric, value
FROM ({METRIC_LOG_SCAN_SQL}) UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, f1))
"""

METRIC_SERIES_SQL = f"SELECT log_path, run, model, batch_size, batch_no, metric, value FROM ({_LONG_SQL})"

CLASSIFIER_COMPARISON_SQL = f"""
SELECT batch_size, model, metric, avg(coalesce(value, 0.0)) AS mean_value, COUNT(*) AS n_batches
FROM ({_LONG_SQL}) WHERE kind = 'classifier' GROUP BY ALL
"""

RUN_AVERAGES_SQL = f"""
SELECT log_path, run, model, batch_size, alpha, COUNT(*) AS n_batches,
       avg(accuracy) AS accuracy, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1
FROM ({METRIC_LOG_SCAN_SQL}) GROUP BY ALL
"""

BATCH_SIZE_GRID_SQL = f"""
SELECT model, metric,
  {', '.join(f'avg(value) FILTER (WHERE batch_size = {s}) AS bs_{s}' for s in GRID_SIZES)}
FROM ({_LONG_SQL}) WHERE kind = 'classifier' AND batch_size IN {tuple(GRID_SIZES)} GROUP BY ALL
"""

ALPHA_COMPARISON_SQL = f"""
WITH p AS ({METRIC_LOG_SCAN_SQL}),
r AS (
  SELECT model, alpha, accuracy FROM p WHERE kind = 'alpha'
  UNION ALL
  SELECT model, CASE model WHEN 'bNB' THEN 1.0 WHEN 'mNB' THEN 1.0 WHEN 'SGD' THEN 0.0001 END, accuracy
  FROM p WHERE kind = 'classifier' AND batch_size = 10000
)
SELECT model, alpha, avg(accuracy) AS mean_accuracy, COUNT(*) AS n_batches FROM r GROUP BY ALL
"""

_CENTRE_TOKENS_SQL = """
  SELECT DISTINCT path, content FROM centroid_files
"""

CENTROID_SCAN_SQL = f"""
WITH f AS ({_CENTRE_TOKENS_SQL}),
t AS (
  SELECT path, regexp_extract(path, '{ML.CENTROID_PATH}', 1) AS run, regexp_extract(path, '{ML.CENTROID_PATH}', 2) AS b,
         CASE WHEN regexp_replace(content, '^\\s+|\\s+$', '', 'g') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(content, '^\\s+|\\s+$', '', 'g'), '\\s+') END AS toks
  FROM f
),
n AS (SELECT run, b, list_transform(toks, lambda x: TRY_CAST(x AS DOUBLE)) AS nums FROM t WHERE b <> '')
SELECT run, CAST(b AS INTEGER) AS batch_no, k AS cluster, nums[k * 10 + 1 : k * 10 + 10] AS centroid
FROM n, (SELECT unnest([0, 1]) AS k)
WHERE len(nums) = 20 AND list_count(nums) = 20
"""

CENTROID_HISTORY_SQL = f"""
SELECT run, batch_no, cluster, CAST(d - 1 AS INTEGER) AS dim, centroid[d] AS value
FROM ({CENTROID_SCAN_SQL}), (SELECT unnest(range(1, 11)) AS d)
"""

KMEANS_ACCURACY_SQL = f"""
WITH k AS (SELECT * FROM metric_logs WHERE regexp_matches(log_path, '{_K}') AND trim(line) <> ''),
h AS (
  SELECT log_path, min(line_no) AS hline, arg_min(line, line_no) AS header FROM k GROUP BY log_path
),
d AS (
  SELECT k.log_path, k.line_no, k.line, list_position(list_transform(string_split(h.header, ','), lambda c: trim(c)), 'acc') AS idx
  FROM k JOIN h USING (log_path)
  WHERE k.line_no <> h.hline AND lower(trim(split_part(k.line, ',', 1))) <> 'score'
)
SELECT regexp_extract(log_path, '{_K}', 1) AS run,
       CAST(ROW_NUMBER() OVER (PARTITION BY log_path ORDER BY line_no) AS INTEGER) AS batch_no,
       CASE WHEN trim(split_part(line, ',', idx)) = '' OR lower(trim(split_part(line, ',', idx))) = 'nan' THEN NULL
            ELSE TRY_CAST(trim(split_part(line, ',', idx)) AS DOUBLE) END AS accuracy
FROM d
"""
