"""Streaming jobs.

Feature batches: rows of one ``batch_id`` form one training step. Envelope files: each decodable,
non-empty envelope is one batch of emails; it is featurized, split about 80/20, learned from and
scored. Outputs are keyed by batch (a batch's last complete save counts, snapshots commit last), and the
snapshot commits record which batch or file they cover, so a replayed micro-batch skips what is
already committed and a restart resumes from the newest complete snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.hashing import is_train
from spamlane.functions.labels import label_class, label_value
from spamlane.functions.text import projected_text, untrimmed_length
from spamlane.operators import features as X
from spamlane.operators.evaluation import batch_metrics
from spamlane.session import shuffle_partitions
from spamlane.sources import envelopes as V
from spamlane.sources.snapshots import SnapshotStore
from spamlane.streaming.sources import envelope_files, feature_batches, run_available

METRICS = ["r2", "accuracy", "precision", "recall", "f1"]


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class FeatureStreamTrainer:
    """Trains ``model`` on a stream of feature batches, one ``batch_id`` at a time in ascending order
    however files and micro-batches group their rows. Writes ``state`` snapshots and ``metrics`` rows.

    Arrived rows are kept with the run. When rows come late, for a batch that was trained on before or
    for an earlier one, training starts again from that batch, and its later states and metrics are
    replaced. A row delivered again (same ``row_id``) counts once."""

    def __init__(self, spark: SparkSession, model, run_dir: str):
        self.spark, self.model, self.run_dir = spark, model, run_dir.rstrip("/")
        self.store = SnapshotStore(spark, f"{self.run_dir}/state")
        self.store.check_params(model.params())

    def _keep(self, batch: DataFrame, epoch_id: int) -> tuple[int | None, bool]:
        """Adds the rows to those of the run. Returns the first batch that has new rows, if any, and
        whether earlier triggers brought rows of that batch or later ones."""
        arrived = _try_read(self.spark, f"{self.run_dir}/rows")
        new = batch
        if arrived is not None:
            new = batch.join(arrived.filter(F.col("epoch") != epoch_id).select("row_id"), "row_id", "left_anti")
        first = new.agg(F.min("batch_id")).first()[0]
        late = first is not None and arrived is not None and not arrived.filter(F.col("batch_id") >= first).isEmpty()
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("epoch").parquet(f"{self.run_dir}/rows")
        return first, late

    def _arrived(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.run_dir}/rows").drop("epoch").dropDuplicates(["row_id"])

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        """Advances the model through every batch_id from the first one with new rows, in order;
        scores, logs and snapshots them with one job each, whatever their number."""
        batch = batch.persist()
        try:
            first, late = self._keep(batch, epoch_id)
            if first is None:
                return
            before = self.store.latest(before=first)
            state = self.model.start() if before is None else self.model.from_rows(self.store.rows(before))
            fresh = batch.filter(F.col("batch_id") >= first).dropDuplicates(["row_id"])
            if before is not None and not self.model.ready(state):
                state, fresh = self.model.start(), self._arrived()
            elif late:
                fresh = self._arrived().filter(F.col("batch_id") >= first)
            ids = [r["batch_id"] for r in fresh.select("batch_id").distinct().orderBy("batch_id").collect()]
            steps = self.model.advance(state, fresh, ids)
            rows = [(int(b), *r) for b, st in steps for r in self.model.to_rows(st)]
            table = self.spark.createDataFrame(rows, f"batch_id long, {self.model.schema}")
            metrics = batch_metrics(self.model.predict_table(fresh, table), only_with_holdout=False)
            save = self.store.next_save()
            metrics = metrics.select("batch_id", "n_train", "n_test", *METRICS)
            metrics.write.mode("overwrite").parquet(f"{self.run_dir}/metrics/save={save}")
            self.store.write_many(save, table, ids)
        finally:
            batch.unpersist()

    def run(self, source_dir: str, max_files_per_trigger: int = 1, processing_time: str | None = None):
        """Drains the files present, or with ``processing_time`` keeps running and returns the query."""
        stream = feature_batches(self.spark, source_dir, max_files_per_trigger)
        return run_available(stream, self.process, f"{self.run_dir}/checkpoint", processing_time)

    def states(self) -> DataFrame | None:
        return self.store.read_all()

    def metrics(self) -> DataFrame | None:
        return self.store.current(f"{self.run_dir}/metrics")


def _decoded(lines: DataFrame) -> V.Decoded:
    return V.decode(lines.dropDuplicates(["file_name"]))


def _projected(records: DataFrame) -> DataFrame:
    return records.select(
        "file_name", "row_key", untrimmed_length(F.col("body")).alias("length"),
        projected_text("subject").alias("subject"), projected_text("body").alias("body"),
        projected_text("label").alias("label"),
    )


class EnvelopeStreamTrainer:
    """Featurizes, trains and scores ``model`` on a stream of email envelope files.

    Each decodable envelope with at least one record is a batch, numbered from 1 in file-name
    order. Emails with labels other than spam or ham are rejected. Features are 5-value bigram
    embeddings of subject and body, fitted on the batch (Word2Vec) or looked up in pretrained
    ``vectors`` (bigram, vector), min-max scaled within the batch, subject first. About 80% of each batch trains the model (decided by a hash of file name and row
    key), which then scores the rest."""

    def __init__(
        self, spark: SparkSession, model, run_dir: str, seed: int = 42, train_share: float = 0.8,
        vectors: DataFrame | None = None,
    ):
        self.spark, self.model, self.run_dir = spark, model, run_dir.rstrip("/")
        self.seed, self.train_share, self.vectors = seed, train_share, vectors
        self.store = SnapshotStore(spark, f"{self.run_dir}/state")
        featurizer = "word2vec" if vectors is None else "pretrained"
        self.store.check_params({**model.params(), "seed": seed, "train_share": train_share, "featurizer": featurizer})

    def _features(self, accepted: DataFrame, epoch_id: int) -> DataFrame:
        from spamlane.plans.featurize_jobs import per_batch_features, pretrained_features

        cols = ["msg_id", "file_name", "row_key", "label_value", "subject_bigrams", "body_bigrams"]
        emails, folder = accepted.select(*cols), f"{self.run_dir}/features/epoch={epoch_id}"
        if self.vectors is None:
            return per_batch_features(self.spark, emails, ["file_name"], folder, self.seed)
        return pretrained_features(emails, self.vectors, ["row_key"], ["file_name"], folder)

    def process(self, lines: DataFrame, epoch_id: int) -> None:
        parsed = V.parse(lines.dropDuplicates(["file_name"])).persist()
        try:
            self._train(V.split(parsed), epoch_id)
        finally:
            parsed.unpersist()

    def _train(self, decoded: V.Decoded, epoch_id: int) -> None:
        decoded.quarantine.write.mode("overwrite").parquet(f"{self.run_dir}/quarantine/epoch={epoch_id}")
        sizes = decoded.sizes.filter(F.col("n_rows") > 0).orderBy("file_name").collect()
        names = self.spark.createDataFrame([(r["file_name"],) for r in sizes], "source string")
        done = self.store.committed_sources(names)
        todo = [r["file_name"] for r in sizes if r["file_name"] not in done]
        if not todo:
            return
        latest = self.store.latest()
        saved = [] if latest is None else self.store.rows(latest)
        state = self.model.from_rows(saved) if saved else self.model.start()
        emails = _projected(decoded.records.filter(F.col("file_name").isin(todo)))
        emails = emails.withColumn("label_value", label_value(F.col("label")))
        emails = emails.filter(F.col("label_value").isNotNull())
        # Every file's emails in one task, and the files spread over all tasks.
        accepted = X.with_bigrams(emails.repartition(shuffle_partitions(self.spark), "file_name"))
        accepted = accepted.withColumn("msg_id", F.concat_ws(":", "file_name", F.col("row_key").cast("string")))
        feats = self._features(accepted, epoch_id)
        first = (latest or 0) + 1
        ids = list(range(first, first + len(todo)))
        # One row per new file of this trigger, so the broadcast is bounded by the trigger size.
        numbers = self.spark.createDataFrame(list(zip(todo, ids)), "file_name string, batch_id long")
        rows = feats.join(F.broadcast(numbers), "file_name").select(
            "batch_id", F.col("row_key").cast("long").alias("row_id"), "features", F.col("label_value").alias("label"),
            (~is_train(self.seed, F.concat_ws(":", "file_name", F.col("row_key").cast("string")), self.train_share)).alias("holdout"),
        ).persist()
        try:
            steps = self.model.advance(state, rows, ids)
            snap = [(int(b), *r) for b, st in steps for r in self.model.to_rows(st)]
            table = self.spark.createDataFrame(snap, f"batch_id long, {self.model.schema}")
            measured = batch_metrics(self.model.predict_table(rows, table), only_with_holdout=False)
            out = numbers.join(measured, "batch_id", "left").select(
                F.col("batch_id").alias("batch_no"), "file_name",
                (F.coalesce("n_train", F.lit(0)) + F.coalesce("n_test", F.lit(0))).cast("long").alias("n_rows"),
                F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), *METRICS,
            )
            save = self.store.next_save()
            out.write.mode("overwrite").parquet(f"{self.run_dir}/metrics/save={save}")
            self.store.write_many(save, table, ids, todo)
        finally:
            rows.unpersist()

    def run(
        self, source_dir: str, max_files_per_trigger: int = 1, processing_time: str | None = None, progress: str = "checkpoint"
    ):
        """Drains the files present, or with ``processing_time`` keeps running and returns the query. Sources that
        are read one after the other need a ``progress`` folder each."""
        stream = envelope_files(self.spark, source_dir, max_files_per_trigger)
        return run_available(stream, self.process, f"{self.run_dir}/{progress}", processing_time)

    def metrics(self) -> DataFrame | None:
        return self.store.current(f"{self.run_dir}/metrics", "batch_no")


def ingest_envelopes(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Decodes arriving envelope files into an email table (file_name, row_key, length, subject,
    body, label), quarantining undecodable lines. Each micro-batch writes its own partition of
    the tables, so a replayed micro-batch replaces its rows; a file name already ingested by an
    earlier micro-batch is skipped."""
    run_dir = run_dir.rstrip("/")

    def process(lines: DataFrame, epoch_id: int) -> None:
        earlier = _try_read(spark, f"{run_dir}/files")
        fresh = lines.dropDuplicates(["file_name"])
        if earlier is not None:
            fresh = fresh.join(earlier.filter(F.col("epoch") != epoch_id).select("file_name"), "file_name", "left_anti")
        fresh = V.parse(fresh).persist()
        decoded = V.split(fresh)
        _projected(decoded.records).write.mode("overwrite").parquet(f"{run_dir}/emails/epoch={epoch_id}")
        decoded.quarantine.write.mode("overwrite").parquet(f"{run_dir}/quarantine/epoch={epoch_id}")
        # Every later micro-batch reads these names again, so they are kept in one file.
        fresh.select("file_name").coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/files/epoch={epoch_id}")
        fresh.unpersist()

    run_available(envelope_files(spark, source_dir, max_files_per_trigger), process, f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/emails").drop("epoch")


def read_envelope_stream(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Every arriving file once, with its content as text."""
    run_dir = run_dir.rstrip("/")

    def process(lines: DataFrame, epoch_id: int) -> None:
        lines.write.mode("overwrite").parquet(f"{run_dir}/files/epoch={epoch_id}")

    run_available(envelope_files(spark, source_dir, max_files_per_trigger), process, f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/files").drop("epoch").dropDuplicates(["file_name"])


def count_batches(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Numbers the envelope files holding at least one record 1, 2, ... in file-name order; empty
    and undecodable files get no number. The counter continues from the earlier micro-batches'
    numbers, so it survives restarts."""
    run_dir = run_dir.rstrip("/")

    def process(lines: DataFrame, epoch_id: int) -> None:
        earlier = _try_read(spark, f"{run_dir}/batches")
        decoded = _decoded(lines)
        decoded.quarantine.write.mode("overwrite").parquet(f"{run_dir}/quarantine/epoch={epoch_id}")
        sizes = decoded.sizes.filter(F.col("n_rows") > 0)
        last = 0
        if earlier is not None:
            prior = earlier.filter(F.col("epoch") < epoch_id)
            last = prior.agg(F.max("batch_no")).collect()[0][0] or 0
            sizes = sizes.join(prior.select("file_name"), "file_name", "left_anti")
        rows = []
        for r in sizes.orderBy("file_name").collect():
            last += 1
            rows.append((last, r["file_name"], r["n_rows"]))
        out = spark.createDataFrame(rows, "batch_no long, file_name string, n_rows long")
        out.coalesce(1).write.mode("overwrite").parquet(f"{run_dir}/batches/epoch={epoch_id}")

    run_available(envelope_files(spark, source_dir, max_files_per_trigger), process, f"{run_dir}/checkpoint")
    return spark.read.parquet(f"{run_dir}/batches").drop("epoch")


def label_counts(spark: SparkSession, source_dir: str, run_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Count of spam, ham and rejected email records over the stream. Each micro-batch keeps its own
    counts, so a replayed one replaces them; undecodable lines go to a quarantine table."""
    run_dir = run_dir.rstrip("/")

    def process(lines: DataFrame, epoch_id: int) -> None:
        decoded = _decoded(lines)
        decoded.quarantine.write.mode("overwrite").parquet(f"{run_dir}/quarantine/epoch={epoch_id}")
        counts = decoded.records.groupBy(label_class(F.col("label")).alias("label_class")).agg(F.count(F.lit(1)).alias("n_records"))
        counts.write.mode("overwrite").parquet(f"{run_dir}/label_counts/epoch={epoch_id}")

    run_available(envelope_files(spark, source_dir, max_files_per_trigger), process, f"{run_dir}/checkpoint")
    classes = spark.createDataFrame([("spam",), ("ham",), ("rejected",)], "label_class string")
    got = _try_read(spark, f"{run_dir}/label_counts")
    if got is None:
        return classes.withColumn("n_records", F.lit(0).cast("long"))
    got = got.groupBy("label_class").agg(F.sum("n_records").alias("n_records"))
    return classes.join(got, "label_class", "left").select("label_class", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"))


def export_metric_csv(metrics: DataFrame, path: str) -> None:
    """The metric table as a headerless CSV log in batch order: r2 (the score), accuracy,
    precision, recall, f1; an undefined value is written as nan."""
    ordered = metrics.orderBy("batch_id").select("r2", "accuracy", "precision", "recall", "f1")
    ordered.coalesce(1).write.mode("overwrite").option("nullValue", "nan").option("header", "false").csv(path)
