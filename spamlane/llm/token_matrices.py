"""Documents as packed token-id matrices: best-fit decreasing, with a segment tree over free room.

Documents longer than a row are split without loss. Each row of the result carries the cumulative
lengths of its segments, for attention that stays within a segment, and where position ids restart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spamlane.llm.token_ids import document_ids

#: Tokens that a task gathers before it packs them.
GATHERED = 4_000_000


class RoomTree:
    """Open rows by their free room; finds the smallest room that is large enough."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of the tightest row with at least this room."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Best-fit decreasing: which items (of at most ``length``) share a row, in the order they are put there."""
    tree, rows = RoomTree(length), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = tree.take(sizes[item])
        if found is None:
            found = (length, len(rows))
            rows.append([])
        rows[found[1]].append(item)
        tree.add(found[0] - sizes[item], found[1])
    return rows


MATRICES = "row_id long, input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, ids array<long>, starts array<long>"


def token_matrices(
    docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text", length: int = 2048,
    end_id: int = 0, pad_id: int = 0,
) -> DataFrame:
    """Rows of ``length`` token ids that hold every document whole or in parts.

    Columns: ``row_id``; ``input_ids``, ``length`` little-endian unsigned numbers (2 bytes each, or 4
    where the vocabulary needs them), padded with ``pad_id``; ``n_tokens`` before the padding;
    ``cu_seqlens`` from 0 to ``n_tokens``; ``position_resets``, the places where position ids restart
    from 0; and per segment the document's id (``ids``) and the number of its tokens before the segment
    (``starts``). A NULL or empty text is its end id alone; repeated rows are kept; an empty table gives
    no rows.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from spamlane.llm.token_ids import encoding

        kind = np.dtype("<u2" if encoding(spec).max_token_value < 2**16 else "<u4")
        row_id = TaskContext.get().partitionId() << 33
        parts: list[tuple[int, int, np.ndarray]] = []
        held = 0

        def pack() -> Iterator[pa.RecordBatch]:
            nonlocal row_id
            packed = best_fit([len(p[2]) for p in parts], length)
            for k in range(0, len(packed), 1000):
                some = packed[k : k + 1000]
                matrix = np.full((len(some), length), pad_id, kind)
                ends = []
                for line, items in zip(matrix, some):
                    together = np.concatenate([parts[i][2] for i in items])
                    line[: len(together)] = together
                    ends.append([0, *np.cumsum([len(parts[i][2]) for i in items]).tolist()])
                columns = [
                    range(row_id, row_id + len(some)), [line.tobytes() for line in matrix], [e[-1] for e in ends], ends,
                    [e[:-1] for e in ends], [[parts[i][0] for i in items] for items in some],
                    [[parts[i][1] for i in items] for items in some],
                ]
                row_id += len(some)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, SCHEMA.types)], schema=SCHEMA)
            parts.clear()

        for batch in batches:
            for key, text in zip(*batch.columns):
                ids = document_ids(text.as_py(), spec, end_id).astype(kind)
                parts += [(key.as_py(), at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= GATHERED:
                    yield from pack()
                    held = 0
        if parts:
            yield from pack()

    return rows.mapInArrow(run, MATRICES)


SCHEMA = pa.schema([
    ("row_id", pa.int64()), ("input_ids", pa.binary()), ("n_tokens", pa.int32()), ("cu_seqlens", pa.list_(pa.int32())),
    ("position_resets", pa.list_(pa.int32())), ("ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())),
])
