"""Packed token-id matrices, by best-fit decreasing.

Texts become token ids; texts longer than a row are split without loss.  The pieces
of a batch are placed from the longest to the shortest, each into the row that it
leaves with the least room.  A segment tree over the rows' free room finds that row
in a number of steps that grows with the logarithm of the row length.  A task packs
what it reads, a bounded number of tokens at a time, so nothing is shuffled and
at most the last row of each batch has much room left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.bin_completion import _tokenizer

#: Tokens packed together: bounds a task's memory.
BATCH_TOKENS = 4_000_000

SCHEMA = (
    "ids binary, cu_seqlens array<int>, positions binary, "
    "segments array<struct<doc_id: bigint, start: bigint>>"
)
_TYPES = [pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64())]))]


class Capacities:
    """Rows by free room.  A segment tree counts the rows under each node."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(size + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, row)`` with the least room of at least ``length``."""
        node = length + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up until something lies to the right
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:  # down to the leftmost
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], size: int) -> list[list[int]]:
    """Rows of at most ``size``, as lists of indexes into ``lengths``."""
    rows: list[list[int]] = []
    free = Capacities(size)
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        room, row = free.take(lengths[k]) or (size, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        free.add(room - lengths[k], row)
    return rows


def _matrix(pieces: list[tuple[int | None, int, np.ndarray]], size: int, pad_id: int) -> pa.RecordBatch:
    out: list[list] = [[], [], [], []]
    for row in best_fit_decreasing([len(ids) for _, _, ids in pieces], size):
        ids, positions, ends = np.full(size, pad_id, dtype="<u4"), np.zeros(size, dtype="<u4"), [0]
        for k in row:
            own, at = pieces[k][2], ends[-1]
            ids[at : at + len(own)] = own
            positions[at : at + len(own)] = np.arange(len(own))
            ends.append(at + len(own))
        for column, value in zip(out, (ids.tobytes(), ends, positions.tobytes(), [{"doc_id": pieces[k][0], "start": pieces[k][1]} for k in row]), strict=True):
            column.append(value)
    return pa.record_batch([pa.array(c, t) for c, t in zip(out, _TYPES, strict=True)], names=["ids", "cu_seqlens", "positions", "segments"])


def packed_matrix(docs: DataFrame, tokenizer_file: str, size: int = 2048, end_id: int = 1, pad_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows of ``size`` token ids that hold all texts: ``ids, cu_seqlens, positions, segments``.

    * ``ids``: ``size`` little-endian unsigned 32-bit ids, filled up with ``pad_id``
    * ``cu_seqlens``: where segments start, and where the last one ends
    * ``positions``: like ``ids``; positions begin at 0 in each segment
    * ``segments``: each one's document, and its place among that document's ids

    Every text ends in ``end_id``; a null or empty one is ``end_id`` alone.  Repeated rows and
    null ids are packed like others; an empty table gives an empty result.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, pieces, held = _tokenizer(definition.value), [], 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(end_id))
                pieces += [(doc_id, start, ids[start : start + size]) for start in range(0, len(ids), size)]
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield _matrix(pieces, size, pad_id)
                    pieces, held = [], 0
        if pieces:
            yield _matrix(pieces, size, pad_id)

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, SCHEMA)
