"""How well the word filter does: at every threshold, and on the mail of later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.metrics import confusion_counts, metric_columns
from spamlane.operators import emails as E
from spamlane.operators import word_filter
from spamlane.operators.cumulative import running_sums
from spamlane.operators.positions import number_rows
from spamlane.operators.state_join import sized_broadcast
from spamlane.session import new_run_dir, read_table
from spamlane.streaming.mail import utc_day

CURVE = "threshold double, n_flagged long, n_spam long, n_ham long, precision double, recall double, ham_blocked double"


def spam_threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much spam the filter catches, and how much ham it blocks, at every threshold that tells emails apart.

    The filter learns from train.csv; each distinct log-odds of an email of test.csv is a threshold, which flags
    the emails with at least those odds. Without spam or without ham to learn from, the result is empty."""
    messages = read_table(spark, tables_dir, "messages")
    known = word_filter.train(messages.filter("source_file = 'train.csv'"), f"{new_run_dir(spark, 'threshold_curve')}/filter")
    if not (known.spam and known.ham):
        return spark.createDataFrame([], CURVE)
    return threshold_curve(known, E.accepted(messages.filter("source_file = 'test.csv'")))


def threshold_curve(known: word_filter.WordFilter, emails: DataFrame) -> DataFrame:
    """The curve of a filter that knows both classes over emails (msg_id, subject, body, label_value)."""
    scored = known.score(emails, ["msg_id", "label_value"]).withColumn("threshold", F.round("log_odds", 6))
    steps = scored.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("n_flagged"), F.sum("label_value").cast("long").alias("n_spam"),
    )
    ordered = number_rows(steps.withColumn("_down", -F.col("threshold")), ["_down"], pos_col="_pos")
    curve = running_sums(ordered, [], "_pos", ["n_flagged", "n_spam"]).withColumn("n_ham", F.col("n_flagged") - F.col("n_spam"))
    total = emails.agg(F.count_if(F.col("label_value") == 1).alias("spam"), F.count_if(F.col("label_value") == 0).alias("ham")).first()
    return curve.select(
        "threshold", "n_flagged", "n_spam", "n_ham", F.try_divide("n_spam", "n_flagged").alias("precision"),
        F.try_divide("n_spam", F.lit(total["spam"])).alias("recall"), F.try_divide("n_ham", F.lit(total["ham"])).alias("ham_blocked"),
    )


def filter_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a filter trained on one month's mail does on every later month, to tell how often to retrain it."""
    return aging(read_table(spark, tables_dir, "messages"), f"{new_run_dir(spark, 'filter_aging')}/words")


AGING = (
    "train_month date, test_month date, months_later int, n_train long, n_test long, accuracy double, precision double, "
    "recall double, f1 double"
)


def aging(messages: DataFrame, folder: str) -> DataFrame:
    """All monthly filters at once: each word carries one weight per month, and each email gets one score per month.

    ``messages`` holds msg_id, subject, body, label and sent_at; ``folder`` keeps the words of every month. Emails
    without a time or with another label than spam or ham take no part. A month with one class predicts it. The
    months, at most twelve a year, are the only thing that reaches the driver."""
    spark = messages.sparkSession
    emails = E.accepted(messages).filter("sent_at is not null").withColumn("month", F.trunc(utc_day(F.col("sent_at")), "month"))
    spam, ham = F.count_if(F.col("label_value") == 1), F.count_if(F.col("label_value") == 0)
    counts = emails.groupBy("month").agg(spam.alias("spam"), ham.alias("ham")).orderBy("month").collect()
    if len(counts) < 2:
        return spark.createDataFrame([], AGING)

    words = emails.select("month", "label_value", F.explode(word_filter.email_words()).alias("word"))
    words.groupBy("month", "word").agg(spam.alias("n_spam"), ham.alias("n_ham")).write.parquet(folder)
    words = spark.read.parquet(folder)
    sizes = words.groupBy("month").agg(
        (F.sum("n_spam") + F.count(F.lit(1))).alias("all_spam"), (F.sum("n_ham") + F.count(F.lit(1))).alias("all_ham")
    )
    share = lambda c: F.log((F.col(f"n_{c}") + 1) / F.col(f"all_{c}"))
    weighted = words.join(F.broadcast(sizes), "month").select("word", "month", (share("spam") - share("ham")).alias("weight"))
    months = F.array(*[F.lit(r["month"]) for r in counts])
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "weight")))
    weights = weighted.groupBy("word").agg(by_month.alias("_w")).select("word", F.transform(months, lambda m: F.col("_w")[m]).alias("weights"))

    tested = emails.select("msg_id", "month", "label_value", F.explode_outer(word_filter.email_words()).alias("word"))
    sums = [F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)) for k in range(len(counts))]
    scores = tested.join(sized_broadcast(weights), "word", "left").groupBy("msg_id", "month", "label_value").agg(F.array(*sums).alias("scores"))

    filters = spark.createDataFrame(
        [(k, r["month"], r["spam"], r["ham"]) for k, r in enumerate(counts)], "k int, train_month date, spam long, ham long"
    )
    each = scores.select("month", "label_value", F.posexplode("scores").alias("k", "weight")).join(F.broadcast(filters), "k")
    each = each.filter(F.col("train_month") < F.col("month"))
    odds = F.log(F.col("spam") / F.nullif("ham", F.lit(0))) + F.col("weight")
    prediction = F.when((F.col("spam") > 0) & (F.col("ham") > 0), (odds > 0).cast("int")).otherwise((F.col("spam") > 0).cast("int"))
    confusion = each.groupBy("train_month", F.col("month").alias("test_month"), (F.col("spam") + F.col("ham")).alias("n_train")).agg(
        F.count(F.lit(1)).alias("n_test"), *confusion_counts(F.col("label_value"), prediction)
    )
    later = F.months_between("test_month", "train_month").cast("int").alias("months_later")
    measured = confusion.select("*", later, *metric_columns(*[F.col(c) for c in ("tp", "fp", "fn", "tn")]))
    return measured.select(
        "train_month", "test_month", "months_later", "n_train", "n_test", "accuracy", "precision", "recall", "f1"
    )
