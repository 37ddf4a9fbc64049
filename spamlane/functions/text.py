"""Text rules of the email featurizer, as native Spark column expressions.

Tokenizing lower-cases the text, drops trailing whitespace and splits at every single whitespace
character (space, tab, LF, VT, FF, CR), so leading and repeated whitespace give empty tokens.
Text that is all whitespace gives no tokens, while the empty text gives one empty token. Stop words
are removed by exact match and bigrams join adjacent surviving tokens with one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop-word list (pyspark.ml.feature.StopWordsRemover, "english"), in its own
# order; the featurizer removes these and the hyphen token.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she "
    "her hers herself it its itself they them their theirs themselves what which who whom this that "
    "these those am is are was were be been being have has had having do does did doing a an the and "
    "but if or because as until while of at by for with about against between into through during "
    "before after above below to from up down in out on off over under again further then once here "
    "there when where why how all any both each few more most other some such no nor not only own same "
    "so than too very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've you've they've "
    "isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't "
    "shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's "
    "when's where's who's why's would"
).split()
EXTRA_STOP_WORDS = ("-",)
STOP_WORDS = tuple(ENGLISH_STOP_WORDS) + EXTRA_STOP_WORDS

MISSING_TEXT = "nan"
TEXT_FIELDS = ("subject", "body")


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def projected_text(c: str | Column) -> Column:
    """Leading and trailing U+0020 spaces removed (tabs and newlines stay); NULL becomes 'nan'."""
    return F.coalesce(F.trim(as_column(c)), F.lit(MISSING_TEXT))


def untrimmed_length(c: str | Column) -> Column:
    """Characters of the text before trimming; a missing text counts as 'nan', 3 characters."""
    return F.coalesce(F.length(as_column(c)), F.lit(len(MISSING_TEXT))).cast("long")


def tokens(c: str | Column) -> Column:
    lowered = F.lower(as_column(c))
    return F.when(F.regexp_like(lowered, F.lit(r"^\s+\z")), F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(lowered, r"\s+\z", ""), r"\s", -1)
    )


def without_stop_words(token_list: Column, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    words = list(stop_words)
    return F.filter(token_list, lambda w: ~w.isin(words))


def bigrams(token_list: Column) -> Column:
    """Adjacent tokens joined by one space; fewer than two tokens give an empty list.

    ``token_list`` should be a column reference: the lambda reads it once per element."""
    tail = F.slice(token_list, 2, F.greatest(F.size(token_list) - 1, F.lit(0)))
    return F.transform(tail, lambda w, i: F.concat(F.get(token_list, i), F.lit(" "), w))


