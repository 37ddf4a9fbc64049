"""Vector bin packing of training examples into sequences.

A sequence is limited in tokens, in segments and in loss-bearing tokens at once. The open sequence
takes the example whose demands, as shares of the limits, have the largest dot product with the room
that is left. When nothing fits whole, an example is cut to fill it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamlane.llm.token_ids import document_ids

#: Examples that a task holds while it chooses; what they leave open is filled from the next ones.
POOL = 1024
#: Gaps below this many tokens stay padding where filling them would split an example.
SMALLEST_CUT = 4


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 1024
    segments: int = 128
    loss_tokens: int = 1024


@dataclass
class Piece:
    """Tokens ``start`` to ``end`` of an example; those before ``prompt`` bear no loss."""

    example: int
    start: int
    end: int
    prompt: int = 0

    def demand(self) -> tuple[int, int, int]:
        return self.end - self.start, 1, max(0, self.end - max(self.start, self.prompt))

    def cut(self, tokens: int, loss_tokens: int) -> int:
        """Where to cut so that the first part takes at most so many tokens and loss-bearing tokens."""
        return min(self.end, self.start + tokens, max(self.start, self.prompt) + loss_tokens)


class Packer:
    """Packs pieces as they come. ``place(sequence, offset, piece)`` is called once for each final piece."""

    def __init__(self, limits: Limits, place: Callable[[int, int, Piece], None]):
        if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")
        self.place = place
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.free, self.sequence = self.limits.copy(), 0
        self.pieces: list[Piece] = []

    def add(self, piece: Piece) -> None:
        """Take one example; what fills whole sequences alone is placed when it is reached."""
        self.pieces.append(piece)
        if len(self.pieces) >= 2 * POOL:
            self.pack(POOL)

    def _put(self, piece: Piece) -> None:
        self.place(self.sequence, int(self.limits[0] - self.free[0]), piece)
        self.free -= piece.demand()

    def _close(self) -> None:
        if (self.free < self.limits).any():
            self.sequence += 1
            self.free = self.limits.copy()

    def pack(self, leave: int = 0) -> None:
        """Place pieces until only ``leave`` of them wait; with 0, the last sequence is closed too."""
        pieces = self.pieces
        demand = np.array([p.demand() for p in pieces], float).reshape(-1, 3)
        shares = demand / self.limits
        waiting = len(pieces)
        while waiting > leave:
            fits = (demand <= self.free).all(1)
            score = np.where(fits, shares @ (self.free / self.limits), -1)
            best = int(score.argmax())
            if score[best] >= 0:
                self._put(pieces[best])
                demand[best] = np.inf
                waiting -= 1
                continue
            room = self.free.astype(int)
            if room[1] and room[0] >= min(SMALLEST_CUT, self.limits[0]) and room[2]:
                best = int(np.where(np.isinf(demand[:, 0]), -1, demand[:, 0]).argmax())
                piece = pieces[best]
                at = piece.cut(room[0], room[2])
                self._put(Piece(piece.example, piece.start, at, piece.prompt))
                pieces[best] = Piece(piece.example, at, piece.end, piece.prompt)
                demand[best] = pieces[best].demand()
                shares[best] = demand[best] / self.limits
                if self.free[0] and self.free[2]:
                    continue
            self._close()
        self.pieces = [p for p, d in zip(pieces, demand[:, 0]) if not np.isinf(d)]
        if not leave:
            self._close()


PIECES = ("id long, start long, length long, ids binary, example_tokens long, sequence_id long, offset long")


def pack_documents(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", limits: Limits = Limits(), end_id: int = 0,
    prompt_tokens_col: str | None = None,
) -> DataFrame:
    """Every document's token ids (``end_id`` last) in sequences, one row per piece.

    Returns (id, start, length, ids, example_tokens, sequence_id, offset): ``ids`` holds little-endian
    unsigned 32-bit numbers, ``offset`` is the piece's place in its sequence. Each token is in exactly one
    piece. A NULL or empty text has only its end id; repeated rows are packed each; an empty table gives
    no rows. ``prompt_tokens_col`` names how many leading tokens bear no loss (NULL: none). Each task
    packs the rows it reads, so nothing shuffles and only its last sequence is left short.
    """
    prompt = F.coalesce(F.col(prompt_tokens_col).cast("long"), F.lit(0)) if prompt_tokens_col else F.lit(0).cast("long")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        held: dict[int, list] = {}
        out: list[tuple] = []

        def place(sequence: int, offset: int, piece: Piece) -> None:
            key, ids, left = held[piece.example]
            n = piece.end - piece.start
            out.append((key, piece.start, n, ids[piece.start : piece.end].tobytes(), len(ids), first + sequence, offset))
            held[piece.example][2] = left - n
            if left == n:
                del held[piece.example]

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            if len(out) >= least:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), SCHEMA.types)]
                out.clear()
                yield pa.RecordBatch.from_arrays(columns, schema=SCHEMA)

        packer, number = Packer(limits, place), 0
        for batch in batches:
            for key, text, before in zip(*batch.columns):
                ids = document_ids(text.as_py(), spec, end_id)
                held[number] = [key.as_py(), ids, len(ids)]
                packer.add(Piece(number, 0, len(ids), min(max(before.as_py(), 0), len(ids))))
                number += 1
                yield from ready(POOL)
        packer.pack()
        yield from ready(1)

    return rows.mapInArrow(run, PIECES)


SCHEMA = pa.schema([
    ("id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("example_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
