"""Finds secrets in texts: fixed patterns first, then strings that look random to a character model.

Two Markov models of character pairs, one of random strings and one of ordinary identifiers, are
counted from labelled samples. A candidate is a secret when the log-likelihood ratio per pair is high.
All steps are column expressions.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.llm.quality_rules import let

#: Patterns whose leftmost matches are secrets, with the least length of the tested part.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
ASSIGN_LEAST = 6
KINDS = ("assign", "access", "hex", "random")
#: What the character models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
SIZE = len(ALPHABET) + 1
#: Most words of the documents that the ordinary class learns beside the identifiers.
WORDS = 20_000
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """(start, kind, end) of the pattern's matches, in code points, for those that ``keep(match)`` accepts."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        out = F.concat(acc["out"], span)
        if keep is not None:
            out = F.when(keep(pair["match"]), out).otherwise(acc["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    pairs = let(matches, lambda m: F.zip_with(
        F.slice(gaps, F.lit(1), F.size(m)), m, lambda g, x: F.struct(g.alias("gap"), x.alias("match"))
    ))
    found = F.aggregate(pairs, start, step, lambda acc: acc["out"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> list[Column]:
    """Spans of the fixed patterns: assignments, access keys and hexadecimal strings."""
    long_enough = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= ASSIGN_LEAST
    return [_spans(text, ASSIGN, 0, long_enough), _spans(text, ACCESS, 1), _spans(text, HEX, 2)]


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 2000) -> DataFrame:
    """(token, random) to train on. Ordinary are the names in ``identifiers.txt``, separator lines, plain numbers
    and words of about ``rows`` documents; random are digests of numbers in several notations.

    Documents and words are chosen by hashes, so their order does not matter. Words are shorter than a
    candidate and have no digits, which keeps keys that stand in the texts out of the ordinary class.
    """
    names = resources.files("spamlane.llm").joinpath("identifiers.txt").read_text(encoding="utf-8").strip()
    names = docs.sparkSession.range(1).select(F.explode(F.split(F.lit(names), "\n")).alias("token"))
    number = F.concat(*[F.abs(F.xxhash64("id", F.lit(k))).cast("string") for k in range(2)])
    parts = F.array_join(F.transform(F.sequence(F.col("id"), F.col("id") + 12), lambda i: i.cast("string")), "/")
    lines = [F.repeat(F.lit(c), 40) for c in "=-_/+"]
    plain = docs.sparkSession.range(200).select(F.explode(F.array(number, parts, *lines)).alias("token"))
    highest = min(2**64 * rows // max(docs.count(), 1), 2**64 - 1) - 2**63
    some = docs.filter(F.xxhash64(id_col, text_col) <= F.lit(highest).cast("long"))
    words = some.select(F.explode(F.split(text_col, r"[^A-Za-z0-9+/_=-]+")).alias("token")).filter(F.col("token").rlike("^[A-Za-z-]{4,19}$"))
    words = words.distinct().orderBy(F.xxhash64("token"), "token").limit(WORDS)

    digest = F.sha2(F.col("id").cast("string"), 512)
    both = F.regexp_replace(F.base64(F.unhex(digest)), "=+$", "")
    letters = F.regexp_replace(both, "[^A-Za-z]", "")
    notations = F.array(digest, F.upper(digest), both, F.lower(both), letters, F.lower(letters), F.upper(letters))
    noise = docs.sparkSession.range(2000).select(F.explode(notations).alias("token"))
    return names.unionByName(plain).unionByName(words).withColumn("random", F.lit(False)).unionByName(noise.withColumn("random", F.lit(True)))


def _codes(token: Column) -> Column:
    return F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios, random against ordinary, of all character pairs (``SIZE`` squared values)."""
    pairs = samples.select("random", F.explode(let(_codes(F.col("token")), lambda c: F.zip_with(
        F.slice(c, F.lit(1), F.greatest(F.size(c) - 1, F.lit(0))), F.slice(c, F.lit(2), F.size(c)), lambda a, b: a * SIZE + b
    ))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.groupBy("random", "pair").count().collect()}

    single, first = {}, {}
    for (random, pair), n in counts.items():
        single[random, pair % SIZE] = single.get((random, pair % SIZE), 0) + n
        first[random, pair // SIZE] = first.get((random, pair // SIZE), 0) + n
    total = {k: sum(first.get((k, c), 0) for c in range(SIZE)) for k in (False, True)}

    def log_share(random: bool, pair: int) -> float:
        """Share of the pair among those with its first character; rare ones lean on how frequent the second is."""
        alone = (single.get((random, pair % SIZE), 0) + 0.5) / (total[random] + 0.5 * SIZE)
        return math.log((counts.get((random, pair), 0) + 5 * alone) / (first.get((random, pair // SIZE), 0) + 5))

    return [round(log_share(True, p) - log_share(False, p), 4) for p in range(SIZE * SIZE)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs; positive where it looks random."""
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    return let(_codes(token), lambda c: F.when(F.size(c) < 2, F.lit(-1.0)).otherwise(F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(c) - 1, F.lit(1))), F.lit(0.0),
        lambda a, i: a + F.get(table, F.get(c, i - 1) * SIZE + F.get(c, i)), lambda a: a / (F.size(c) - 1),
    )))


def find_secrets(
    docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Every row of ``docs`` as ``row`` (a struct), with ``base`` (spans of the fixed patterns) and ``spans``,
    which adds those of random-looking strings that no base span touches. Spans are sorted by start and
    kind. A NULL or empty text has none."""
    text = F.col("text")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = rows.select("row", "text", F.sort_array(F.concat(*base_spans(text))).alias("base"))
    looks_random = lambda m: randomness(m, ratios) > threshold
    free = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    more = F.filter(_spans(text, CANDIDATE, 3, looks_random), free)
    return found.select("row", "base", F.sort_array(F.concat("base", more)).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each run of overlapping spans replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        added = F.when(s["start"] >= acc["at"], F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), added.alias("out"))

    return F.aggregate(spans, start, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
