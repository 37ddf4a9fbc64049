"""Filter reports and mass mailings against plain calculations over all rows. All mail is made up."""

import collections
import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from spamlane.operators import emails as E
from spamlane.operators import word_filter
from spamlane.plans import filter_jobs
from spamlane.streaming import mail
from spamlane.streaming.sources import MESSAGE_SCHEMA

WORDS = {"spam": "prize win cash click now lunch".split(), "ham": "lunch noon report team now click".split()}


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(3), []
    for k in range(240):
        label = rng.choice(["spam", "ham", " HAM ", "Spam", "junk", None])
        pool = WORDS.get((label or "").strip().lower(), ["x"])
        at = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=rng.randrange(150 * 1440))
        subject = rng.choice([None, "", " NaN", "Big  sale", " big  SALE ", "Ünï", *pool])
        out.append((k, rng.choice(["train.csv", "test.csv"]), subject, " ".join(rng.choices(pool, k=6)), label, rng.choice([at] * 15 + [None])))
    # The first month has spam alone.
    return [r for r in out if not (r[5] and r[5].month == 11 and (r[4] or "").strip().lower() == "ham")]


def label_of(row):
    return {"spam": 1, "ham": 0}.get((row[4] or "").strip(" ").lower())


def words_of(row):
    """Words of subject and body; "now" is the only stop word among them."""
    return [w for t in row[2:4] for w in ("nan" if t is None else t).strip(" ").lower().split(" ") if w != "now"]


def odds(train, row):
    """Log-odds by the filter that learned from ``train``, or None if that lacks a class."""
    side = {k: [w for r in train if label_of(r) == k for w in words_of(r)] for k in (0, 1)}
    n = collections.Counter(map(label_of, train))
    if not (n[0] and n[1]):
        return None
    known = {*side[0], *side[1]}
    share = lambda k, w: (side[k].count(w) + 1) / (len(side[k]) + len(known))
    return math.log(n[1] / n[0]) + sum(math.log(share(1, w) / share(0, w)) for w in words_of(row) if w in known)


def test_threshold_curve(spark, rows):
    table, root = spark.createDataFrame(rows, MESSAGE_SCHEMA), tempfile.mkdtemp(prefix="spamlane-curve-")
    known = word_filter.train(table.filter("source_file = 'train.csv'"), root)
    got = filter_jobs.threshold_curve(known, E.accepted(table.filter("source_file = 'test.csv'"))).collect()
    usable = [r for r in rows if label_of(r) is not None]
    train, test = ([r for r in usable if r[1] == f"{name}.csv"] for name in ("train", "test"))
    scored = [(odds(train, r), label_of(r)) for r in test]
    spam = sum(k for _, k in scored)
    assert len(got) == len({round(o, 5) for o, _ in scored}) and max(r["n_flagged"] for r in got) == len(test)
    for r in got:
        flagged = [k for o, k in scored if o > r["threshold"] - 2e-6]
        assert (r["n_flagged"], r["n_spam"], r["n_ham"]) == (len(flagged), sum(flagged), len(flagged) - sum(flagged))
        assert math.isclose(r["recall"], sum(flagged) / spam) and math.isclose(r["precision"], sum(flagged) / len(flagged))
        assert math.isclose(r["ham_blocked"], r["n_ham"] / (len(test) - spam))


def test_aging(spark, rows):
    root = tempfile.mkdtemp(prefix="spamlane-aging-")
    table = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {(r["train_month"], r["test_month"]): r for r in filter_jobs.aging(table, f"{root}/words").collect()}
    months = collections.defaultdict(list)
    for r in rows:
        if label_of(r) is not None and r[5]:
            months[r[5].date().replace(day=1)].append(r)
    assert got.keys() == {(a, b) for a in months for b in months if a < b} and len(got) >= 10
    for (a, b), r in got.items():
        only = None if {0, 1} <= {label_of(x) for x in months[a]} else label_of(months[a][0])
        hits = [(only if only is not None else int(odds(months[a], x) > 0)) == label_of(x) for x in months[b]]
        assert (r["n_train"], r["n_test"]) == (len(months[a]), len(months[b]))
        assert r["months_later"] == (b.year - a.year) * 12 + b.month - a.month
        assert math.isclose(r["accuracy"], sum(hits) / len(hits))
    assert filter_jobs.aging(table.limit(0), f"{root}/none").collect() == []


def plain_campaigns(rows, gap):
    groups, out = collections.defaultdict(list), {}
    for r in rows:
        subject = (r[2] or "").strip(" ").lower()
        if subject not in ("", "nan") and r[5]:
            groups[subject].append(r)
    for subject, sent in groups.items():
        runs = []
        for r in sorted(sent, key=lambda r: r[5]):
            if runs and r[5] - runs[-1][-1][5] < gap:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in (x for x in runs if len(x) > 1):
            labels = collections.Counter(map(label_of, run))
            out[subject, run[0][5].replace(tzinfo=None)] = (run[-1][5].replace(tzinfo=None), len(run), labels[1], labels[0])
    return out


def test_campaigns_join_over_late_mail(spark, rows):
    noon = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
    # Exactly a day apart, a little less than a day apart, and one that comes late and joins two runs.
    edge = [("exact", 0), ("exact", 86_400), ("close", 0), ("close", 86_399.999999), ("late", 0), ("late", 3600), ("late", 170_000), ("late", 171_000)]
    extra = [(1000 + 2 * k, "train.csv", s, "", "spam", noon + dt.timedelta(seconds=t)) for k, (s, t) in enumerate(edge)]
    extra.append((2001, "train.csv", "Late ", "", "ham", noon + dt.timedelta(seconds=86_500)))
    root, every = tempfile.mkdtemp(prefix="spamlane-campaigns-"), rows + extra
    table = spark.createDataFrame(every, MESSAGE_SCHEMA)
    for odd in (0, 1):
        table.filter(F.col("msg_id") % 2 == odd).coalesce(1).write.mode("append").parquet(f"{root}/in")
        got = mail.campaigns(spark, f"{root}/in", f"{root}/job").collect()
    want = plain_campaigns(every, dt.timedelta(days=1))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    assert ("exact", noon.replace(tzinfo=None)) not in want and want["late", noon.replace(tzinfo=None)][1] == 5
