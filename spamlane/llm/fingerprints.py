"""Document fingerprints that survive edits: I-Match over many random parts of a lexicon.

The lexicon holds the terms that are neither rare nor common in the corpus. A part of it keeps the terms of
one hash class; a document's distinct terms in that part, sorted, give one hash. An edit changes only the
hashes of the parts that its terms fall into. How fine the parts are follows from the number of a document's
terms, so that each part catches about one; the next finer parts are hashed too, and two documents are
compared at the sizes they share.

All steps are column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spamlane.llm.quality_rules import SPACE, let

#: Parts of the lexicon that are hashed at each size, and the groups they are compared in.
PARTS, GROUPS = 32, 8
#: Bits of a term's hash that choose its part; the others choose its two cells in the lexicon's bitmap.
PART_BITS, CELL_BITS = 20, 22
MARKS = "array<struct<size:int,hashes:array<bigint>>>"


def terms(text: Column) -> Column:
    """Hashes of a text's distinct terms: lower-case runs of anything but ASCII white space."""
    found = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACE), ""))
    return F.transform(found, lambda t: F.xxhash64(t))


def _cells(term: Column, bits: int) -> list[Column]:
    return [F.shiftrightunsigned(term, PART_BITS + i * CELL_BITS).bitwiseAND(2**bits - 1) for i in range(2)]


def lexicon(docs: DataFrame, text_col: str = "text", least: float = 0.001, most: float = 0.2) -> list[int]:
    """The terms held by a share of ``least`` to ``most`` of all documents, as a bitmap of 64-bit numbers.

    No more than (mean distinct terms of a document) / ``least`` terms can pass, and the bitmap never exceeds
    512 KB, so it can travel with the jobs. A few terms outside the band pass as well, the same ones each time.
    """
    rows = docs.count()
    held = docs.select(F.explode(terms(F.col(text_col))).alias("term")).groupBy("term").count()
    band = held.filter(F.col("count").between(least * rows, max(most * rows, 1))).select("term")
    cells = band.select(F.explode(F.array(*_cells(F.col("term"), CELL_BITS))).alias("cell"))
    numbers = cells.groupBy(F.shiftright("cell", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("bits")
    )
    bitmap = [0] * 2 ** (CELL_BITS - 6)
    for r in numbers.toLocalIterator():
        bitmap[r["place"]] = r["bits"]
    return bitmap


def marks(text: Column, lexicon: list[int]) -> Column:
    """The fingerprint of a text as (size, hashes) for two sizes of parts; a part without terms has no hash.

    A text without terms of the lexicon is described by all its terms. One without any, or NULL, has no marks.
    """
    # Kept sparse: most numbers of a small corpus's bitmap are 0.
    bitmap = F.split(F.lit(",".join(map(str, lexicon))), ",").cast("array<bigint>")
    is_set = lambda cell: F.getbit(F.get(bitmap, F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(63).cast("int")) == 1
    known = lambda t: reduce(Column.__and__, map(is_set, _cells(t, CELL_BITS)))

    def at_size(found: Column, size: Column) -> Column:
        part = lambda t: t.bitwiseAND(F.expr("1L") * F.pow(F.lit(2), size).cast("bigint") - 1)
        near = F.sort_array(F.filter(found, lambda t: part(t) < PARTS))

        def hashed(some: Column, k: Column) -> Column:
            return let(F.filter(some, lambda t: part(t) == k), lambda x: F.when(F.size(x) > 0, F.xxhash64(x).bitwiseAND(2**32 - 1)))

        hashes = let(near, lambda some: F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda k: hashed(some, k)))
        return F.struct(size.alias("size"), hashes.alias("hashes"))

    def both_sizes(found: Column) -> Column:
        size = F.least(F.floor(F.log2(F.size(found))).cast("int"), F.lit(PART_BITS - 1))
        return F.when(F.size(found) == 0, F.array().cast(MARKS)).otherwise(
            let(size, lambda s: F.array(at_size(found, s), at_size(found, s + 1)))
        )

    in_band = lambda found: let(F.filter(found, known), lambda b: F.when(F.size(b) > 0, b).otherwise(found))
    return let(let(terms(text), in_band), both_sizes)


def fingerprint(found: Column) -> Column:
    """Marks as one string: ``size:hash,hash,...`` for both sizes, in hexadecimal, ``-`` for a part without terms."""
    hashes = lambda m: F.array_join(F.transform(m["hashes"], lambda h: F.lower(F.hex(h))), ",", "-")
    return F.array_join(F.transform(found, lambda m: F.concat_ws(":", m["size"], hashes(m))), ";")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, how alike the documents of two columns of marks are; 1 for equal marks.

    Parts are compared in groups, and a group agrees when one of its hashes does. Documents of very different
    sizes share no size of parts and get 0, as do those of which only one has marks. NULL gives NULL.
    """

    def groups(x: Column, y: Column) -> Column:
        def group(g: Column) -> Column:
            pairs = [(F.get(x["hashes"], g + k), F.get(y["hashes"], g + k)) for k in range(0, PARTS, GROUPS)]
            agrees = reduce(Column.__or__, [F.coalesce(p == q, F.lit(False)) for p, q in pairs])
            used = F.coalesce(*[h for pair in pairs for h in pair]).isNotNull()
            return F.when(used, agrees.cast("int"))

        return F.transform(F.sequence(F.lit(0), F.lit(GROUPS - 1)), group)

    same_size = lambda x: F.flatten(F.transform(F.filter(b, lambda y: y["size"] == x["size"]), lambda y: groups(x, y)))
    votes = F.filter(F.flatten(F.transform(a, same_size)), lambda v: v.isNotNull())
    share = let(votes, lambda v: F.when(F.size(v) == 0, 0.0).otherwise(F.aggregate(v, F.lit(0), lambda n, x: n + x) / F.size(v)))
    return F.when(a == b, 1.0).otherwise(share)
