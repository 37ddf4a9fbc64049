import json
import math
import os
from pathlib import Path

from pyspark.sql import functions as F

from spamlane.operators.emails import project
from spamlane.sources import envelopes as V
from spamlane.streaming import jobs

# Made-up envelopes for the test, including deliberately broken lines.
FIXTURE = (
    '{"0": {"feature0": " Win cash now ", "feature1": " Claim the free prize today", "feature2": "spam"}, '
    '"1": {"feature0": "meeting", "feature1": "Agenda - budget  review", "feature2": "ham"}, '
    '"2": {"feature0": NaN, "feature1": NaN, "feature2": "ham"}, '
    '"3": {"feature0": "The offer", "feature1": "", "feature2": "spam"}}'
)


def test_decode_fixture_and_dirty_lines(spark):
    keys = ", ".join(f'"{i}": {{"feature0": "s{i}", "feature1": "b\tody", "feature2": " ham"}}' for i in range(12))
    lines = [("a", FIXTURE), ("b", "{" + keys + "}"), ("c", "{}"), ("d", '{"0": {"feature0": "tr'), ("e", ""), ("f", "[1]")]
    decoded = V.decode(spark.createDataFrame(lines, "file_name string, value string"))
    recs = {(r["file_name"], r["row_key"]): r for r in decoded.records.collect()}
    assert recs[("a", 2)]["subject"] == "nan" and recs[("a", 2)]["body"] == "nan"
    assert recs[("a", 0)]["subject"] == " Win cash now "
    assert recs[("b", 11)]["body"] == "b\tody" and recs[("b", 11)]["label"] == " ham"
    assert sorted(k for f, k in recs if f == "b") == list(range(12))
    sizes = {r["file_name"]: r["n_rows"] for r in decoded.sizes.collect()}
    assert sizes == {"a": 4, "b": 12, "c": 0}
    bad = {r["file_name"]: r["reason"] for r in decoded.quarantine.collect()}
    assert bad == {"d": "malformed", "e": "empty", "f": "malformed"}


def test_two_envelopes_both_count(spark):
    lines = [("x", FIXTURE), ("y", FIXTURE)]
    decoded = V.decode(spark.createDataFrame(lines, "file_name string, value string"))
    assert decoded.records.count() == 8


def test_encode_round_trip(spark):
    # Made-up rows with quotes, newlines, tabs, non-ASCII text and missing values.
    rows = [(0, 0, 'say "hi"\r\nthere', "é\tß", None), (0, 1, None, "", "NaN"), (1, 0, "x", "\\", " ham")]
    df = spark.createDataFrame(rows, "b long, i long, subject string, body string, label string")
    packed = V.pack(df, ["b"], "i", V.email_member(F.col("subject"), F.col("body"), F.col("label")))
    values = {r["b"]: r["value"] for r in packed.collect()}
    assert math.isnan(json.loads(values[0])["1"]["feature0"])
    back = V.decode(packed.select(F.col("b").cast("string").alias("file_name"), "value")).records
    got = sorted((r["file_name"], r["row_key"], r["subject"], r["body"], r["label"]) for r in back.collect())
    want = sorted((str(b), i, s if s is not None else "nan", bo, la if la is not None else "nan") for b, i, s, bo, la in rows)
    assert got == want


def test_texts_that_look_like_missing_values_stay(spark):
    # Made-up texts that hold the word NaN, quoted or with JSON around it.
    texts = ['"NaN"', "NaN", '{"feature0": NaN, "feature1": NaN}', '\\": NaN}', 'x": NaN,']
    value = json.dumps({str(i): {"feature0": t, "feature1": math.nan, "feature2": None} for i, t in enumerate(texts)})
    lines = [("a", value), ("b", value.replace('"4"', '"2000000000"')), ("c", value.replace('"4"', '"3000000000"'))]
    decoded = V.decode(spark.createDataFrame(lines, "file_name string, value string"))
    got = {(r["file_name"], r["row_key"]): r for r in decoded.records.collect()}
    assert [got["a", i]["subject"] for i in range(5)] == texts
    assert {r["body"] for r in got.values()} == {r["label"] for r in got.values()} == {"nan"}
    assert ("b", 2_000_000_000) in got
    assert [(r["file_name"], r["reason"]) for r in decoded.quarantine.collect()] == [("c", "bad_key")]


def test_ingest_keeps_the_names_of_a_micro_batch_in_one_file(spark, tmp_path):
    # Made-up envelopes.
    Path(tmp_path, "in").mkdir()
    for k in range(12):
        Path(tmp_path, "in", f"mail-{k:02d}.json").write_text('{"0": {"feature0": "a", "feature1": "b", "feature2": "ham"}}')
    for _ in range(2):
        assert jobs.ingest_envelopes(spark, f"{tmp_path}/in", f"{tmp_path}/run", max_files_per_trigger=6).count() == 12
    for epoch in (0, 1):
        (names,) = Path(tmp_path, f"run/files/epoch={epoch}").glob("*.parquet")
        assert spark.read.parquet(str(names)).count() == 6
