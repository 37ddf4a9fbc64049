"""Text features of emails: tokens, stop-filtered tokens and bigrams per field, the bigram
vocabulary, document vectors from bigram embeddings, min-max scaling and the 10-value feature row.

Subject and body stay side by side in one row per email (``subject_*`` and ``body_*`` columns); the
per-field long form, one row per (email, field), is derived from it where a result needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.functions.text import TEXT_FIELDS, bigrams, tokens, without_stop_words

VECTOR_SIZE = 5
#: Larger lookup tables are joined by a shuffle: the driver would have to hold a broadcast one whole.
MAX_BROADCAST_VOCABULARY = 200_000


def per_field(df: DataFrame, key_cols: Sequence[str], make: Callable[[Column], Column], out_col: str) -> DataFrame:
    """One row per (key, field) with ``make`` applied to that field's text."""
    entries = [
        F.struct(F.lit(f).alias("field"), make(F.col(f)).alias(out_col)) for f in TEXT_FIELDS
    ]
    return df.select(*key_cols, F.inline(F.array(*entries)))


def token_lists(emails: DataFrame, key_cols: Sequence[str] = ("msg_id",)) -> DataFrame:
    return per_field(emails, key_cols, tokens, "tokens")


def stop_filtered(emails: DataFrame, key_cols: Sequence[str] = ("msg_id",)) -> DataFrame:
    return per_field(emails, key_cols, lambda c: without_stop_words(tokens(c)), "tokens")


def bigram_lists(emails: DataFrame, key_cols: Sequence[str] = ("msg_id",)) -> DataFrame:
    filtered = stop_filtered(emails, key_cols)
    return filtered.select(*key_cols, "field", bigrams(F.col("tokens")).alias("bigrams"))


def with_bigrams(emails: DataFrame) -> DataFrame:
    """Adds ``subject_bigrams`` and ``body_bigrams`` from the projected texts.

    The stop-filtered tokens are a column of their own first: the bigram lambda reads the list once
    per element, and over a column reference that is a lookup rather than a re-tokenization."""
    out = emails
    for f in TEXT_FIELDS:
        out = out.withColumn(f"_{f}_tokens", without_stop_words(tokens(F.col(f))))
    for f in TEXT_FIELDS:
        out = out.withColumn(f"{f}_bigrams", bigrams(F.col(f"_{f}_tokens")))
    return out.drop(*[f"_{f}_tokens" for f in TEXT_FIELDS])


def vocabulary(bigram_rows: DataFrame, min_count: int = 0) -> DataFrame:
    """Per (field, bigram): occurrences over all rows and the number of rows holding it.

    Each row contributes one entry per occurrence and one per distinct bigram, so a single explode
    and a partially aggregated shuffle give both counts; hot bigrams collapse map-side."""
    entries = F.concat(
        F.transform("bigrams", lambda b: F.struct(b.alias("bigram"), F.lit(1).alias("occ"), F.lit(0).alias("msg"))),
        F.transform(
            F.array_distinct("bigrams"), lambda b: F.struct(b.alias("bigram"), F.lit(0).alias("occ"), F.lit(1).alias("msg"))
        ),
    )
    exploded = bigram_rows.select("field", F.inline(entries))
    vocab = exploded.groupBy("field", "bigram").agg(
        F.sum("occ").cast("long").alias("occurrences"), F.sum("msg").cast("long").alias("n_messages")
    )
    return vocab.filter(F.col("occurrences") >= F.lit(min_count))


def approx_vocabulary_size(bigram_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per field: HyperLogLog++ estimate of distinct bigrams (relative standard deviation ``rsd``)
    and the exact number of bigram occurrences."""
    exploded = bigram_rows.select("field", F.explode_outer("bigrams").alias("bigram"))
    return exploded.groupBy("field").agg(
        F.approx_count_distinct("bigram", rsd).cast("long").alias("n_bigrams"),
        F.count("bigram").cast("long").alias("n_occurrences"),
    )


def vector_side(vectors: DataFrame, max_rows: int = MAX_BROADCAST_VOCABULARY) -> DataFrame:
    """The embedding table as the lookup side of a join, broadcast when a count proves it small."""
    n = vectors.limit(max_rows + 1).count()
    return F.broadcast(vectors) if n <= max_rows else vectors


def document_vectors(
    df: DataFrame,
    vectors: DataFrame,
    key_cols: Sequence[str],
    carry: Sequence[str] = (),
    dim: int = VECTOR_SIZE,
    vector_keys: Sequence[str] = (),
) -> DataFrame:
    """Mean bigram embedding of subject and body.

    ``df`` holds ``subject_bigrams`` and ``body_bigrams``; ``vectors`` holds ``bigram``, ``vector``
    (plus ``field`` when each field has its own embeddings, and any ``vector_keys`` such as a batch
    number shared with ``df``). vector[j] = sum of known bigrams' value j / number of all bigrams,
    unknown ones included; an empty list gives zeros. Adds ``<field>_n_bigrams``,
    ``<field>_n_known`` and ``<field>_vector`` for both fields; ``carry`` columns pass through.
    """
    per_field_vectors = "field" in vectors.columns
    tagged = [F.transform(f"{f}_bigrams", _tag_with(f)) for f in TEXT_FIELDS]
    exploded = df.select(
        *key_cols, *carry, *vector_keys,
        *[F.size(f"{f}_bigrams").alias(f"_{f}_n") for f in TEXT_FIELDS],
        F.explode_outer(F.concat(*tagged)).alias("_e"),
    ).select("*", F.col("_e.field").alias("field"), F.col("_e.bigram").alias("bigram")).drop("_e")
    join_keys = [*vector_keys, "bigram"] + (["field"] if per_field_vectors else [])
    side = vectors.select(*join_keys, F.col("vector").alias("_v"))
    joined = exploded.join(vector_side(side), join_keys, "left")
    aggs = [F.max(c).alias(c) for c in carry]
    for f in TEXT_FIELDS:
        mine = F.col("field") == F.lit(f)
        aggs.append(F.max(f"_{f}_n").alias(f"{f}_n_bigrams"))
        aggs.append(F.count_if(mine & F.col("_v").isNotNull()).alias(f"{f}_n_known"))
        aggs += [F.sum(F.when(mine, F.get("_v", j))).alias(f"_{f}_s{j}") for j in range(dim)]
    agg = joined.groupBy(*key_cols).agg(*aggs)
    out = agg
    for f in TEXT_FIELDS:
        n = F.col(f"{f}_n_bigrams")
        vec = F.array(*[
            F.when(n > 0, F.coalesce(F.col(f"_{f}_s{j}"), F.lit(0.0)) / n.cast("double")).otherwise(F.lit(0.0))
            for j in range(dim)
        ])
        out = out.withColumn(f"{f}_vector", vec).withColumn(f"{f}_n_bigrams", n.cast("int")).withColumn(
            f"{f}_n_known", F.col(f"{f}_n_known").cast("int")
        )
    return out.drop(*[f"_{f}_s{j}" for f in TEXT_FIELDS for j in range(dim)])


def _tag_with(field: str) -> Callable[[Column], Column]:
    def tag(b: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), b.alias("bigram"))

    return tag


def long_vectors(wide: DataFrame, key_cols: Sequence[str], suffixes: Sequence[str]) -> DataFrame:
    """Per-field long form of the ``<field>_<suffix>`` columns."""
    entries = [
        F.struct(F.lit(f).alias("field"), *[F.col(f"{f}_{s}").alias(s) for s in suffixes]) for f in TEXT_FIELDS
    ]
    return wide.select(*key_cols, F.inline(F.array(*entries)))


def fit_minmax(df: DataFrame, vector_cols: Sequence[str], dim: int = VECTOR_SIZE, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per group, the minimum and maximum of every dimension of every vector column."""
    aggs = []
    for c in vector_cols:
        aggs += [F.min(F.get(c, j)).alias(f"_min_{c}_{j}") for j in range(dim)]
        aggs += [F.max(F.get(c, j)).alias(f"_max_{c}_{j}") for j in range(dim)]
    return df.groupBy(*group_cols).agg(*aggs)


def scaled(vec: Column, mins: list, maxs: list, dim: int = VECTOR_SIZE, clip: bool = False) -> Column:
    """(x - min) / (max - min) per dimension, 0.5 for a constant dimension; optionally clipped to [0, 1]."""
    out = []
    for j in range(dim):
        lo = mins[j] if isinstance(mins[j], Column) else F.lit(mins[j])
        hi = maxs[j] if isinstance(maxs[j], Column) else F.lit(maxs[j])
        v = F.when(hi == lo, F.lit(0.5)).otherwise((F.get(vec, j) - lo) / (hi - lo))
        if clip:
            v = F.least(F.lit(1.0), F.greatest(F.lit(0.0), v))
        out.append(v)
    return F.array(*out)


def apply_minmax(
    df: DataFrame, ranges: DataFrame, vector_cols: Sequence[str], dim: int = VECTOR_SIZE,
    group_cols: Sequence[str] = (), clip: bool = False, suffix: str = "_scaled",
) -> DataFrame:
    """Scales ``vector_cols`` with ranges from :func:`fit_minmax`.

    Without groups the ranges are one row of numbers and are inlined as literals; with groups they
    are joined on the group keys (one row per group).
    """
    if not group_cols:
        r = ranges.collect()[0]
        out = df
        for c in vector_cols:
            mins = [r[f"_min_{c}_{j}"] for j in range(dim)]
            maxs = [r[f"_max_{c}_{j}"] for j in range(dim)]
            out = out.withColumn(f"{c}{suffix}", scaled(F.col(c), mins, maxs, dim, clip))
        return out
    joined = df.join(vector_side(ranges), list(group_cols), "left")
    for c in vector_cols:
        mins = [F.col(f"_min_{c}_{j}") for j in range(dim)]
        maxs = [F.col(f"_max_{c}_{j}") for j in range(dim)]
        joined = joined.withColumn(f"{c}{suffix}", scaled(F.col(c), mins, maxs, dim, clip))
    return joined.drop(*[c for c in ranges.columns if c.startswith("_min_") or c.startswith("_max_")])


def assemble(df: DataFrame, subject_col: str = "subject_vector_scaled", body_col: str = "body_vector_scaled") -> Column:
    """Five subject values, then five body values."""
    return F.concat(F.col(subject_col), F.col(body_col))
