"""Stateful mail streams against plain calculations over all rows, with restarts and late mail. All mail is made up."""

import collections
import datetime as dt
import math
import tempfile

from pyspark.sql import functions as F

from spamlane.operators import word_filter
from spamlane.streaming import mail
from spamlane.streaming.sources import MESSAGE_SCHEMA

AT = lambda day, hour: dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)
MAIL = [
    (1, "train.csv", "Win a prize", "prize inside", "spam", AT(1, 23)), (2, "train.csv", "Lunch", "at noon ", " HAM", AT(2, 0)),
    (3, "train.csv", None, "prize", "Spam ", AT(1, 1)), (4, "test.csv", "", "  ", None, AT(1, 5)), (5, "test.csv", "x", "y", "junk", None),
    (6, "test.csv", "Lunch", "again - noon", "ham", AT(2, 3)), (7, "test.csv", "Win a prize", "prize inside", "spam", AT(1, 23)),
]


def counts(rows):
    days = collections.defaultdict(lambda: [0, 0, 0])
    for *_, label, at in rows:
        day = days[at and at.date()]
        day[0] += 1
        for k, name in ((1, "spam"), (2, "ham")):
            day[k] += (label or "").strip(" ").lower() == name
    return {d: (*n, n[1] / (n[1] + n[2]) if n[1] + n[2] else None) for d, n in days.items()}


def test_days_follow_late_mail_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="spamlane-days-")
    table = spark.createDataFrame(MAIL, MESSAGE_SCHEMA)
    for keep in (F.col("msg_id") % 2 == 0, F.col("msg_id") % 2 == 1):
        table.filter(keep).repartition(3, "msg_id").write.mode("append").parquet(f"{root}/in")
        got = {r[0]: tuple(r)[1:] for r in mail.spam_by_day(spark, f"{root}/in", f"{root}/job").collect()}
    assert got == counts(MAIL)
    again = mail.spam_by_day(spark, f"{root}/in", f"{root}/job")
    assert {r[0]: tuple(r)[1:] for r in again.collect()} == got


def test_day_counts_stay_spread_over_tasks(spark, monkeypatch):
    root, runs, run = tempfile.mkdtemp(prefix="spamlane-days-"), [], mail.run_available
    monkeypatch.setattr(mail, "run_available", lambda *a, **kw: runs.append(run(*a, **kw)))
    spark.createDataFrame(MAIL, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{root}/in")
    mail.spam_by_day(spark, f"{root}/in", f"{root}/job")
    jobs = spark.sparkContext.statusTracker()
    stages = {s for job in jobs.getJobIdsForGroup(str(runs[0].runId)) for s in jobs.getJobInfo(job).stageIds}
    assert max(jobs.getStageInfo(s).numTasks for s in stages) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def plain_odds(words):
    """Log-odds of a list of words by the filter trained on the accepted emails of MAIL."""
    spam = ["win", "prize", "prize", "inside"] * 2 + ["nan", "prize"]
    ham = ["lunch", "noon", "lunch", "noon"]
    size = len(set(spam + ham))
    share = lambda side, w: (side.count(w) + 1) / (len(side) + size)
    return math.log(3 / 2) + sum(math.log(share(spam, w) / share(ham, w)) for w in words if w in spam + ham)


ENVELOPES = {
    "a.json": '{"0": {"feature0": "Prize  win", "feature1": "unknown", "feature2": "ham"}, "1": {"feature0": "lunch", "feature1": NaN, "feature2": "x"}}',
    "b.json": '{"0": {"feature0": "noon noon", "feature1": " ", "feature2": null}}', "c.json": '{"0": {"fea', "d.json": "{}",
}


def test_filter_on_a_stream(spark):
    root = tempfile.mkdtemp(prefix="spamlane-filter-")
    word_filter.train(spark.createDataFrame(MAIL, MESSAGE_SCHEMA), f"{root}/filter")
    files = spark.createDataFrame(list(ENVELOPES.items()), "file_name string, value string")
    for names in (["a.json", "c.json"], ["a.json", "b.json", "d.json"]):
        some = files.filter(F.col("file_name").isin(names))
        some.write.mode("append").partitionBy("file_name").text(f"{root}/in")
        got = {tuple(r)[:2]: tuple(r)[2:] for r in mail.filter_stream(spark, f"{root}/filter", f"{root}/in/*", f"{root}/job").collect()}
    want = {("a.json", 0): ["prize", "", "win"], ("a.json", 1): ["lunch", "nan"], ("b.json", 0): ["noon", "noon"]}
    assert got.keys() == want.keys()
    for key, words in want.items():
        assert math.isclose(got[key][0], plain_odds(words)) and got[key][1] == (plain_odds(words) > 0)
    rejected = spark.read.parquet(f"{root}/job/quarantine")
    assert [(r["file_name"], r["reason"]) for r in rejected.collect()] == [("c.json", "malformed")]


def test_filter_with_one_class_or_none(spark):
    root = tempfile.mkdtemp(prefix="spamlane-filter-")
    table = spark.createDataFrame(MAIL, MESSAGE_SCHEMA)
    for keep, expected in (("msg_id = 1", 1), ("msg_id = 2", 0), ("msg_id = 5", None)):
        known = word_filter.train(table.filter(keep), f"{root}/{expected}")
        assert {(r["log_odds"], r["prediction"]) for r in known.score(table, ["msg_id"]).collect()} == {(None, expected)}


def test_filter_words_are_not_broadcast(spark):
    weights = spark.createDataFrame([("offer", 1.0), ("meeting", -2.0)], "word string, weight double")
    mail = spark.createDataFrame([(1, "Offer", "meeting offer"), (2, "other", None)], "id long, subject string, body string")
    scored = word_filter.WordFilter(weights, spam=1, ham=1).score(mail, ["id"])
    assert {r["id"]: (r["log_odds"], r["prediction"]) for r in scored.collect()} == {1: (0.0, 0), 2: (0.0, 0)}
    assert "Broadcast" not in scored._jdf.queryExecution().executedPlan().toString()
