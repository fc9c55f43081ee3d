"""Packing tokenised documents into full sequences by bin completion.

A packing only depends on how many pieces there are of each length, and there are
no more lengths than tokens in a sequence.  So the search runs over that small
histogram whatever the number of documents: it completes a sequence around the
largest piece left, and uses the same filling as often as the lengths allow.  The
best-fit-decreasing packing is the first solution, which others have to beat.
The pieces are then numbered within their length, which tells each its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.graph import stored
from hourglass.llm.word_tokens import WordTokenizer

#: Fillings looked at while completing one sequence, and sequences completed in all while
#: looking for a better packing.  Both bound the search, not what is packed.
FILLINGS = 2_000
COMPLETIONS = 20_000
#: Fillings of one sequence that are worth coming back to.
_KEPT = 4
#: Pieces numbered by one task at a time, about.
_NUMBERED = 20_000


def _fillings(room: int, lengths: list[int], left: list[int]) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` from the ``left`` pieces, the least waste first.

    A filling is dominated when one of its pieces, or two together, can be exchanged for
    a single larger piece (or one of equal size for two) that still fits.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    looked = 0  # pieces of equal length are taken in one step, so the search is never deep

    def largest(most: int) -> int:
        k = bisect_right(lengths, most) - 1
        while k >= 0 and not left[k]:
            k -= 1
        return k

    def dominated(filling: tuple[int, ...], waste: int) -> bool:
        ones = Counter(filling)
        for one in ones:
            k = largest(one + waste)
            if k >= 0 and lengths[k] > one:
                return True
        for one, other in combinations_with_replacement(ones, 2):
            if one != other or ones[one] > 1:
                k = largest(one + other + waste)
                if k >= 0 and lengths[k] >= one + other:
                    return True
        return False

    def search(room: int, most: int, chosen: tuple[int, ...]) -> bool:
        """True once nothing better can be found."""
        nonlocal looked
        k, tried = largest(min(room, most)), 0
        if k < 0:
            looked += 1
            if (len(found) < _KEPT or room < max(found)[0]) and not dominated(chosen, room):
                found.append((room, chosen))
            return room == 0 or looked >= FILLINGS
        while k >= 0 and tried < 8:  # the next smaller pieces leave more and more waste
            most = min(left[k], room // lengths[k])
            for n in range(most, max(0, most - 3), -1):
                left[k] -= n
                done = search(room - n * lengths[k], lengths[k] - 1, (*chosen, *[lengths[k]] * n))
                left[k] += n
                if done:
                    return True
            k, tried = largest(lengths[k] - 1), tried + 1
        return False

    search(room, room, ())
    return [f for _, f in sorted(found, key=lambda x: x[0])[:_KEPT]] or [()]


def best_fit(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """The best-fit-decreasing packing of ``{length: number of pieces}``, as :func:`complete_bins` returns it.

    A piece goes where it leaves the least room, and so do the equal ones after it: they
    fill one sequence after the other of those with the same room.
    """
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted((k for k, n in histogram.items() if n), reverse=True):
        n = histogram[length]
        while n:
            room = min((r for r in rooms if r >= length), default=size)
            filling, times = rooms[room].pop() if room in rooms else ((), n)
            if room in rooms and not rooms[room]:
                del rooms[room]
            each = min(n, room // length)
            used = min(times, n // each)
            rooms.setdefault(room - each * length, []).append(((*filling, *[length] * each), used))
            if filling and times > used:
                rooms.setdefault(room, []).append((filling, times - used))
            n -= each * used
    return [own for some in rooms.values() for own in some]


def complete_bins(histogram: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``{length: number of pieces}`` into as few sequences of ``size`` as the search finds.

    Returns ``(lengths in one sequence, number of such sequences)``.  The first solution is
    :func:`best_fit`'s, so the result never needs more.  The search takes the fullest completion
    first.  Branches are cut off when their waste shows that they can't need fewer sequences,
    and the search ends once no packing could, or after ``COMPLETIONS`` sequences.
    """
    lengths = sorted(k for k, n in histogram.items() if n)
    left = [histogram[k] for k in lengths]
    total = sum(k * n for k, n in zip(lengths, left, strict=True))
    fewest = -(-total // size)
    best = best_fit(histogram, size)
    best_n = sum(times for _, times in best)
    steps = 0
    # Every level: the fillings still to try, and what was taken.
    stack: list[tuple[list[tuple[int, ...]], int]] = []
    taken: list[tuple[tuple[int, ...], int]] = []
    used = waste = 0

    def change(filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            left[bisect_left(lengths, length)] += times

    while True:
        top = next((k for k in range(len(lengths) - 1, -1, -1) if left[k]), -1)
        if top < 0 and used < best_n:
            best, best_n = taken.copy(), used
        if best_n <= fewest or steps > COMPLETIONS:
            return best
        if top >= 0 and waste <= (best_n - 1) * size - total:
            head = lengths[top]
            left[top] -= 1
            stack.append(([(head, *f) for f in _fillings(size - head, lengths, left)], 0))
            left[top] += 1
        else:
            stack.append(([], 0))
        while stack and stack[-1][1] == len(stack[-1][0]):
            stack.pop()
            if not stack:
                return best
            filling, times = taken.pop()
            change(filling, times)
            used -= times
            waste -= times * (size - sum(filling))
        options, k = stack[-1]
        stack[-1] = (options, k + 1)
        filling = options[k]
        times = min(left[bisect_left(lengths, length)] // filling.count(length) for length in set(filling))
        change(filling, -times)
        taken.append((filling, times))
        used += times
        waste += times * (size - sum(filling))
        steps += 1


class _Places:
    """Where the pieces of each length go, by their number within the length."""

    def __init__(self, packing: list[tuple[tuple[int, ...], int]]):
        next_of: dict[int, int] = {}
        rows, sequence = [], 0
        for filling, times in packing:
            offset = 0
            for length in filling:
                number = next_of.get(length, 0)
                rows.append((length << 40 | number, sequence, offset))
                next_of[length] = number + times
                offset += length
            sequence += times
        self.keys, self.sequences, self.offsets = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T

    def of(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length << 40 | number
        k = np.searchsorted(self.keys, key, side="right") - 1
        return self.sequences[k] + key - self.keys[k], self.offsets[k]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def _pieces(definition: str, size: int, end_id: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenizer, end = _tokenizer(definition), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        rows = []
        for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(batch.column(1)), strict=True):
            found = ids.astype("<u4").tobytes() + end
            for k, start in enumerate(range(0, len(found), size * 4)):
                piece = found[start : start + size * 4]
                rows.append((doc_id, k, start // 4, len(piece) // 4, zlib.crc32(piece)))
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)], names=_PIECE)


_PIECE = ["doc_id", "piece", "start", "length", "ids_crc32"]
_PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def pack_sequences(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document's tokens go: ``<id>, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its text's ids and ``end_id``; a null text is ``end_id`` alone.
    Only documents longer than ``size`` are cut.  Pieces lie in their sequence
    without gaps from offset 0.  Repeated rows and ids are packed like others,
    null ids too; an empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = stored(
        docs.mapInArrow(lambda it: _pieces(definition.value, size, end_id, it), "doc_id long, piece int, start long, length long, ids_crc32 long"),
        "token-pieces",
    )
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # `size` rows at most
    places = spark.sparkContext.broadcast(_Places(complete_bins(histogram, size)))

    # Number the pieces of each length in groups, so that a length many documents share has many tasks.
    groups = 1 + sum(histogram.values()) // _NUMBERED
    pieces = pieces.withColumn("part", F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {groups})"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "part").count().select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("number", F.row_number().over(within) - 1).join(starts, ["length", "part"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.of(batch["length"].to_numpy(), batch["number"].to_numpy())
            yield pa.record_batch([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*_PIECE, "sequence_id", "offset"])

    out = numbered.select(*_PIECE, (F.col("first") + F.col("number")).alias("number")).mapInArrow(
        placed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
    return out.withColumnRenamed("doc_id", id_col)
