"""Long strings that only look like keys: none of them is a secret."""

from spamlane.llm import secrets

#: Made-up lines as they stand in plain documents.
ORDINARY = [
    "=" * 30, "-" * 60, "_" * 25, "/" * 40, "12345678901234567890", "1/2/3/4/5/6/7/8/9/10/11/12", "2026/03/01/00/00/00/123456",
    "31415926535897932384626433832795", "=-" * 20,
]


def test_separators_and_numbers_are_no_secrets(spark):
    docs = spark.createDataFrame([(k, f"before {t} after") for k, t in enumerate(ORDINARY)], "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_samples(docs))
    found = {r["row"]["text"]: r["spans"] for r in secrets.find_secrets(docs, ratios).collect() if r["spans"]}
    assert {t: s for t, s in found.items() if any(x["kind"] == 3 for x in s)} == {}
