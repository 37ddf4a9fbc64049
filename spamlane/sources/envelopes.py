"""JSON batch envelopes: one line per batch, ``{"0": {"feature0": subject, "feature1": body,
"feature2": label}, "1": ...}`` with row keys counting from "0" in row order.

Decoding is lenient the way the stream producer needs: raw control characters inside strings and
bare ``NaN`` are accepted, and ``NaN`` or ``null`` text becomes 'nan'. Lines that are empty,
truncated or not an object of objects are quarantined with a reason; ``{}`` is a valid empty batch.
Encoding writes every field, with a missing text as bare ``NaN``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spamlane.functions.text import MISSING_TEXT

EMAIL_FIELDS = ("feature0", "feature1", "feature2")
EMAIL_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in EMAIL_FIELDS])
EMAIL_ENVELOPE = T.MapType(T.StringType(), EMAIL_RECORD)
LENIENT_JSON = {"allowNonNumericNumbers": "true", "allowUnquotedControlChars": "true", "mode": "PERMISSIVE"}
# A bare NaN as a member's value. Inside a string a backslash stands before each quote, so texts never match.
BARE_NAN = r'(?<!\\)("\s*:\s*)NaN(?=\s*[,}])'


@dataclass
class Decoded:
    """``records``: one row per inner record; ``sizes``: records per decodable line (including
    ``{}``); ``quarantine``: undecodable lines with their reason."""

    records: DataFrame
    sizes: DataFrame
    quarantine: DataFrame


def parse(lines: DataFrame, key_cols: tuple[str, ...] = ("file_name",), value_col: str = "value") -> DataFrame:
    """Every line with its records ``_m`` and the ``reason`` why it is no envelope (NULL for a good one).

    The explode of one element keeps Spark from parsing a line again for each use of the result."""
    records = F.from_json(F.regexp_replace(value_col, BARE_NAN, "$1null"), EMAIL_ENVELOPE, LENIENT_JSON)
    parsed = lines.select(*key_cols, value_col, F.explode(F.array(records)).alias("_m"))
    m = F.col("_m")
    reason = (
        F.when(F.col(value_col).isNull() | (F.trim(F.col(value_col)) == ""), F.lit("empty"))
        .when(m.isNull(), F.lit("malformed"))
        .when(~F.forall(F.map_keys(m), lambda k: k.rlike("^[0-9]+$") & k.try_cast("int").isNotNull()), F.lit("bad_key"))
        .when(F.exists(F.map_values(m), lambda v: v.isNull()), F.lit("bad_record"))
    )
    return parsed.withColumn("reason", reason)


def decode(lines: DataFrame, key_cols: tuple[str, ...] = ("file_name",), value_col: str = "value") -> Decoded:
    return split(parse(lines, key_cols, value_col), key_cols, value_col)


def split(checked: DataFrame, key_cols: tuple[str, ...] = ("file_name",), value_col: str = "value") -> Decoded:
    """Records, sizes and rejected lines of the result of :func:`parse`."""
    good = checked.filter(F.col("reason").isNull())
    entries = good.select(*key_cols, F.explode("_m").alias("_k", "_r"))
    records = entries.select(
        *key_cols,
        F.col("_k").cast("int").alias("row_key"),
        *[F.coalesce(f"_r.{f}", F.lit(MISSING_TEXT)).alias(n) for f, n in zip(EMAIL_FIELDS, ("subject", "body", "label"))],
    )
    sizes = good.select(*key_cols, F.size("_m").cast("long").alias("n_rows"))
    quarantine = checked.filter(F.col("reason").isNotNull()).select(*key_cols, "reason", value_col)
    return Decoded(records, sizes, quarantine)


def json_string(c: Column) -> Column:
    """The JSON text of a string value (quoted and escaped), or bare NaN for NULL."""
    wrapped = F.to_json(F.struct(c.alias("v")))
    return F.when(c.isNull(), F.lit("NaN")).otherwise(F.regexp_replace(wrapped, r'^\{"v":|\}$', ""))


def email_member(subject: Column, body: Column, label: Column) -> Column:
    return F.concat(
        F.lit('{"feature0": '), json_string(subject),
        F.lit(', "feature1": '), json_string(body),
        F.lit(', "feature2": '), json_string(label), F.lit("}"),
    )


def pack(rows: DataFrame, batch_cols: list[str], index_col: str, member: Column) -> DataFrame:
    """One envelope per batch: ``value`` keyed '0'..'n-1' in ``index_col`` order, plus ``n_rows``.

    A batch is at most the batch size, so each collected group is bounded."""
    entries = rows.select(*batch_cols, F.struct(F.col(index_col).cast("long").alias("i"), member.alias("m")).alias("_e"))
    grouped = entries.groupBy(*batch_cols).agg(F.array_sort(F.collect_list("_e")).alias("_es"))
    body = F.array_join(
        F.transform("_es", lambda e: F.concat(F.lit('"'), e["i"].cast("string"), F.lit('": '), e["m"])), ", "
    )
    return grouped.select(*batch_cols, F.size("_es").cast("long").alias("n_rows"), F.concat(F.lit("{"), body, F.lit("}")).alias("value"))


def _by_index(a: Column, b: Column) -> Column:
    return F.when(a["i"] < b["i"], F.lit(-1)).when(a["i"] > b["i"], F.lit(1)).otherwise(F.lit(0))


def pack_json(rows: DataFrame, batch_cols: list[str], index_col: str, member: Column) -> DataFrame:
    """Like :func:`pack` for members that ``to_json`` can write (structs, maps and arrays)."""
    entries = rows.select(*batch_cols, F.struct(F.col(index_col).cast("long").alias("i"), member.alias("m")).alias("_e"))
    grouped = entries.groupBy(*batch_cols).agg(F.array_sort(F.collect_list("_e"), _by_index).alias("_es"))
    as_map = F.map_from_entries(F.transform("_es", lambda e: F.struct(e["i"].cast("string"), e["m"])))
    return grouped.select(
        *batch_cols, F.size("_es").cast("long").alias("n_rows"), F.to_json(as_map, {"ignoreNullFields": "false"}).alias("value")
    )


#: Envelope files that one task writes.
FILES_PER_TASK = 500


def write_stream_folder(envelopes: DataFrame, folder: str) -> None:
    """Add every ``value`` to ``folder`` as a text file of its own, for a stream to read.

    ``seq`` counts the envelopes from 0. File names sort in that order, and each task writes its run of
    consecutive files one after another."""
    tasks = (envelopes.agg(F.max("seq")).first()[0] or 0) // FILES_PER_TASK + 1
    placed = envelopes.repartitionById(tasks, F.floor(F.col("seq") / FILES_PER_TASK).cast("int"))
    placed.sortWithinPartitions("seq").select("value").write.mode("append").option("maxRecordsPerFile", 1).text(folder)


def file_runs(last: int | None) -> list[str]:
    """Patterns for the files that :func:`write_stream_folder` wrote up to ``seq`` ``last``, one per run of
    consecutive files, in order."""
    return [] if last is None else [f"part-{n:05d}-*" for n in range(last // FILES_PER_TASK + 1)]


def sequence_of(file_name: Column) -> Column:
    """The ``seq`` of a file that :func:`write_stream_folder` named."""
    part = lambda pattern: F.regexp_extract(file_name, pattern, 1).cast("long")
    return part(r"^part-([0-9]+)-") * FILES_PER_TASK + part(r"-c([0-9]+)\.txt$")
