"""A spam filter over words, with an open vocabulary that stays a table.

Every word of an accepted email adds to its class. A word's weight is the logarithm of its smoothed share of
all spam words over that of all ham words; an email's log-odds are the weights of its words plus the logarithm
of spam over ham emails. The filter is saved as a table keyed by word, so it may outgrow any single machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spamlane.functions.text import projected_text, tokens, without_stop_words
from spamlane.operators import emails as E


def email_words(subject: str = "subject", body: str = "body") -> Column:
    """All words of an email's subject and body, without stop words; missing texts read 'nan'."""
    return F.concat(*[without_stop_words(tokens(projected_text(c))) for c in (subject, body)])


@dataclass
class WordFilter:
    """``weights`` (word, weight) and the numbers of ``spam`` and ``ham`` emails that it learned from."""

    weights: DataFrame
    spam: int
    ham: int

    def score(self, emails: DataFrame, key_cols: list[str]) -> DataFrame:
        """``log_odds`` and ``prediction`` (1 if they are positive) of emails (keys, subject, body).

        Unknown words don't count. A filter that knows one class predicts it, without log-odds; one that knows
        none predicts NULL. Keys must be unique."""
        if not (self.spam and self.ham):
            only = F.lit(None) if not (self.spam or self.ham) else F.lit(1 if self.spam else 0)
            return emails.select(*key_cols, F.lit(None).cast("double").alias("log_odds"), only.cast("int").alias("prediction"))
        words = emails.select(*key_cols, F.explode_outer(email_words()).alias("word"))
        # A broadcast would pass the words through the driver again for every lot of emails that arrives.
        known = words.join(self.weights.hint("merge"), "word", "left").groupBy(*key_cols).agg(F.sum("weight").alias("weight"))
        odds = F.log(F.lit(self.spam / self.ham)) + F.coalesce("weight", F.lit(0.0))
        return known.select(*key_cols, odds.alias("log_odds")).withColumn("prediction", (F.col("log_odds") > 0).cast("int"))


def train(messages: DataFrame, folder: str) -> WordFilter:
    """Learn from messages (subject, body, label) with an accepted label, repeats included, and save to ``folder``."""
    emails = E.accepted(messages)
    spam, ham = F.count_if(F.col("label_value") == 1), F.count_if(F.col("label_value") == 0)
    emails.agg(spam.alias("spam"), ham.alias("ham")).write.mode("overwrite").parquet(f"{folder}/emails")
    words = emails.select("label_value", F.explode(email_words()).alias("word"))
    words.groupBy("word").agg(spam.alias("n_spam"), ham.alias("n_ham")).write.mode("overwrite").parquet(f"{folder}/words")
    return load(emails.sparkSession, folder)


def load(spark: SparkSession, folder: str) -> WordFilter:
    """The filter saved in ``folder``."""
    counts = spark.read.parquet(f"{folder}/words")
    total = counts.agg(F.count(F.lit(1)).alias("words"), F.sum("n_spam").alias("spam"), F.sum("n_ham").alias("ham")).first()
    share = lambda c: F.log((F.col(f"n_{c}") + 1) / F.lit(float((total[c] or 0) + total["words"])))
    emails = spark.read.parquet(f"{folder}/emails").first()
    return WordFilter(counts.select("word", (share("spam") - share("ham")).alias("weight")), emails["spam"], emails["ham"])
