"""Line-first quality rules: clean a text line by line, then judge it by how much is left.

All rules are column expressions. Words are runs of anything but ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Site furniture that carries no content; a line with one of these phrases fails when it is short.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|privacy policy|cookie policy|terms of (use|service)|accept (all )?cookies|"
    r"enable javascript|click here|read more|sign up|log ?in|subscribe (now|to)|share this|back to top|skip to content)\b"
)
#: What sets the items of a navigation bar apart; a line with three or more of them fails.
SEPARATOR = r"\s[|»›•]\s"


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(tokens: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""

    def covered(sorted_windows: Column) -> Column:
        n = F.size(sorted_windows)

        def twice(x: Column, i: Column) -> Column:
            before = F.get(sorted_windows, i - 1)["h"] == x["h"]
            after = F.get(sorted_windows, i + 1)["h"] == x["h"]
            return F.coalesce(before, F.lit(False)) | F.coalesce(after, F.lit(False))

        starts = F.sort_array(F.transform(F.filter(sorted_windows, twice), lambda x: x["i"]))
        return F.when(n == 0, 0).otherwise(
            let(starts, lambda s: F.aggregate(
                F.transform(s, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - x, F.lit(window)))),
                F.lit(0), lambda a, x: a + x,
            ))
        )

    def windows(w: Column) -> Column:
        last = F.size(w) - window
        return F.when(last < 0, F.array().cast("array<struct<h:bigint,i:int>>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.struct(
                F.xxhash64(*[F.get(w, i + k) for k in range(window)]).alias("h"), i.alias("i")
            ))
        )

    return let(tokens, lambda w: let(F.sort_array(windows(w)), covered))


def line_fails(line: Column, max_punctuation: float = 0.2, short_line: int = 20) -> Column:
    """Whether a line is mostly punctuation, a navigation bar or site boilerplate."""
    solid = F.length(F.regexp_replace(line, r"\s+", ""))
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    furniture = line.rlike(BOILERPLATE) & (F.size(F.split(line, SPACE)) <= short_line)
    return (marks > max_punctuation * solid) | (F.size(F.split(line, SEPARATOR)) > 3) | furniture


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Per row of ``docs``: its id, ``clean_text`` without failing lines, counts, and the verdict.

    ``base_failed``: under 50 words, or over half of them in repeated 3-word windows. ``kept`` is false
    for those and where cleaning removes more than ``max_lost`` of the characters. A NULL text has no
    words and fails. Columns: id, clean_text, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, lost_chars, kept.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    full_lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    good_lines = F.filter(F.split(text, "\n"), lambda x: ~line_fails(x))
    counted = rows.select(
        "id", F.length(text).cast("long").alias("chars"),
        F.array_join(good_lines, "\n").alias("clean_text"),
        let(words(text), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(full_lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    n_words, repeats = F.col("w.n_words"), F.col("w.n_repeat_words")
    lost = F.col("chars") - F.length("clean_text")
    failed = (n_words < 50) | (100 * repeats > 50 * n_words)
    return counted.select(
        "id", "clean_text", n_words.alias("n_words"), "word_chars", "n_symbols", "n_dup_lines",
        repeats.alias("n_repeat_words"), failed.alias("base_failed"), lost.alias("lost_chars"),
        (~failed & (lost <= max_lost * F.col("chars"))).alias("kept"),
    )
