"""Hard negatives for contrastive training, by an inverted multi-index.

An anchor's positives are its nearest vectors of the same label.  Its hard negatives are
the nearest vectors of other labels whose score lies in a window below a positive's.

Vectors are split in two halves, and each half has a codebook.  The codes of both halves
form the cells of an index.  For an anchor, each code has a bound: its centre's score, plus
what the code's radius can add.  A heap visits the cells by the sum of both bounds, from the
highest, and stops when no cell left can change the result, so results are exact.

Vectors lie in blocks of bounded size, each with an index of its own.  Groups of anchors meet
every block in a task of their own, and the best of all blocks are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.graph import stored

#: Vectors in a block and anchors in a group, about.
BLOCK = 8192
ANCHORS = 1024
#: Codes of each half.
CODES = 16
#: Vectors that the codebooks are fitted on, about.  All vectors are indexed with them.
FITTED = 4096
#: Vectors scored in one go, at least, while visiting cells.
AT_ONCE = 256
#: Partitions for the meetings of anchors and blocks, at most.
MOST_PARTITIONS = 20_000
_LONG = 2**63 - 1


def products(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond a long are cut to its range."""
    if len(vectors) and len(anchor) * np.abs(vectors).max() * np.abs(anchor).max() >= 2**53:
        own = [int(x) for x in anchor]
        exact = (sum(int(x) * y for x, y in zip(row, own, strict=True)) for row in vectors)
        return np.array([max(-_LONG, min(_LONG, s)) for s in exact], dtype=np.int64)
    return (vectors @ anchor).astype(np.int64)


def codebook(half: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Centres of ``half`` by k-means."""
    centres = half[np.random.default_rng(5).permutation(len(half))[:codes]]
    for _ in range(rounds):
        nearest = _nearest(half, centres)
        centres = np.array([half[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
    return centres


def _nearest(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres * centres).sum(axis=1) - 2 * half @ centres.T, axis=1)


class MultiIndex:
    """The vectors of a block by the codes of their halves."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        middle = books[0].shape[1]
        self.halves = (slice(None, middle), slice(middle, None))
        self.books = books
        codes = [_nearest(vectors[:, half], book) for half, book in zip(self.halves, books, strict=True)]
        self.radii = []
        for half, book, code in zip(self.halves, books, codes, strict=True):
            radii = np.full(len(book), -np.inf)  # a code without vectors comes last and ends the visit
            np.maximum.at(radii, code, np.sqrt(((vectors[:, half] - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radii)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.bounds = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Rows of the next cells, with the most that any row after them can score."""
        order, scores = [], []
        for half, book, radii in zip(self.halves, self.books, self.radii, strict=True):
            own = anchor[half]
            reach = book @ own + np.where(np.isinf(radii), -np.inf, radii * np.sqrt(own @ own))
            order.append(np.argsort(-reach))
            scores.append(reach[order[-1]])
        slack = 1 + 1e-9 * (np.abs(self.vectors).max() * np.abs(anchor).sum())  # rounding of the bounds
        heap, seen, rows, held = [(-(scores[0][0] + scores[1][0]), 0, 0)], {(0, 0)}, [], 0
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == np.inf:
                break
            if held >= AT_ONCE:
                yield -bound + slack, np.concatenate(rows)
                rows, held = [], 0
            cell = order[0][i] * len(self.books[1]) + order[1][j]
            start, end = self.bounds[cell], self.bounds[cell + 1]
            if end > start:
                rows.append(np.arange(start, end))
                held += end - start
            for a, b in ((i + 1, j), (i, j + 1)):
                if a < len(scores[0]) and b < len(scores[1]) and (a, b) not in seen:
                    seen.add((a, b))
                    heapq.heappush(heap, (-(scores[0][a] + scores[1][b]), a, b))
        if rows:
            yield -np.inf, np.concatenate(rows)


@dataclass
class Best:
    """The ``n`` best rows seen with a score from ``low`` to ``high``: higher scores first, then smaller ids."""

    n: int
    low: int = -_LONG
    high: int = _LONG
    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, dtype=np.int64))

    def see(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        if fits.any():
            ids, scores = np.append(self.ids, ids[fits]), np.append(self.scores, scores[fits])
            first = np.lexsort((ids, -scores))[: self.n]
            self.ids, self.scores = ids[first], scores[first]

    def certain(self, bound: float) -> bool:
        """Whether no row that scores at most ``bound`` can change the result."""
        return self.low > self.high or bound < self.low or (len(self.ids) == self.n and self.scores[-1] > bound)


def search(index: MultiIndex, anchor: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list[Best]) -> None:
    """Fill ``windows`` with the best rows of the index that are ``wanted``."""
    for bound, rows in index.visit(anchor):
        rows = rows[wanted(rows)]
        scores = products(index.vectors[rows], anchor)
        for window in windows:
            window.see(index.ids[rows], scores)
        if all(window.certain(bound) for window in windows):
            return


def _whole_numbers(scale: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes of doubles that hold whole numbers."""
    for batch in batches:
        packed = [np.floor(scale * v.values.to_numpy()).tobytes() for v in batch.column(3)]
        yield pa.record_batch([*batch.columns[:3], pa.array(packed, pa.binary())], names=["id", "asked", "label", "v"])


def _arrays(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    blobs = rows.field("v").to_pylist()
    return rows.field("id").to_numpy(), rows.field("label").to_numpy(), np.frombuffer(b"".join(blobs), dtype=np.float64).reshape(len(blobs), -1)


def _met(books: tuple[np.ndarray, np.ndarray], batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[MultiIndex, int, int, np.ndarray, list]]:
    """Every anchor with the index of each block it meets, and its positives where they are known."""
    for batch in batches:
        for anchors, rows in zip(batch.column(0), batch.column(1), strict=True):
            index = MultiIndex(*_arrays(rows.values), books)
            known = anchors.values.field("positives").to_pylist()
            for own in zip(*_arrays(anchors.values), known, strict=True):
                yield index, *own


def _tables(names: list[str], parts: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Many small results as a few tables; a single number holds for all rows of its part."""
    while some := list(islice(parts, 1000)):
        columns = np.concatenate([np.array(np.broadcast_arrays(*p)) for p in some], axis=1)
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=names)


def _longs(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names)


def _meetings(anchors: DataFrame, blocks: DataFrame, n_groups: int, n_blocks: int) -> DataFrame:
    """Every group of anchors beside every block, in about as many partitions as there are meetings."""
    tasks = min(4 * n_groups * n_blocks, MOST_PARTITIONS)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    group = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(n_groups)).cast("int")
    asked = anchors.groupBy(group.alias("group")).agg(F.collect_list(F.struct("id", "label", "v", "positives")).alias("anchors"))
    asked = asked.withColumn("block", every(n_blocks)).repartition(tasks, "group", "block")
    met = blocks.withColumn("group", every(n_groups)).repartition(tasks, "group", "block")
    return asked.join(met.hint("merge"), ["group", "block"]).select("anchors", "rows")


def _mined(rows: DataFrame, positives: int, negatives: int, window: tuple[int, int]) -> DataFrame:
    """Hard negatives among vectors of one length."""
    n, n_anchors = rows.agg(F.count("*"), F.count_if("asked")).first()
    n_blocks, n_groups = -(-n // BLOCK), max(1, -(-n_anchors // ANCHORS))
    fitted = rows.where(F.pmod(F.xxhash64("id", F.lit(3)), F.lit(n)) < FITTED).select("v").collect()  # about FITTED rows, whatever n is
    fitted = np.array([np.frombuffer(r["v"], dtype=np.float64) for r in fitted or rows.select("v").take(1)])
    middle = fitted.shape[1] // 2
    books = (codebook(fitted[:, :middle]), codebook(fitted[:, middle:]))

    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_blocks)).cast("int")
    blocks = stored(rows.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "label", "v")).alias("rows")), "vector-blocks")
    anchors = rows.where("asked").select("id", "label", "v")

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for index, anchor_id, label, v, _ in _met(books, batches):
            best = Best(positives)
            search(index, v, lambda r: (index.labels[r] == label) & (index.ids[r] != anchor_id), [best])
            yield anchor_id, best.ids, best.scores

    def hard(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        low, high = window
        for index, anchor_id, label, v, known in _met(books, batches):
            windows = [Best(negatives, -(-low * p["score"] // 100), high * p["score"] // 100) for p in known]
            search(index, v, lambda r: index.labels[r] != label, windows)
            for p, best in zip(known, windows, strict=True):
                yield anchor_id, p["positive"], p["score"], best.ids, best.scores

    alone = anchors.withColumn("positives", F.lit(None).cast("array<struct<positive: long, score: long>>"))
    pairs = ["id", "positive", "score"]
    found = _meetings(alone, blocks, n_groups, n_blocks).mapInArrow(lambda it: _tables(pairs, nearest(it)), _longs(pairs))
    first = Window.partitionBy("id").orderBy(F.desc("score"), "positive")
    found = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= positives)
    known = stored(found.groupBy("id").agg(F.collect_list(F.struct("positive", "score")).alias("positives")), "positives")

    triples = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    candidates = _meetings(anchors.join(known, "id"), blocks, n_groups, n_blocks).mapInArrow(lambda it: _tables(triples, hard(it)), _longs(triples))
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return candidates.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= negatives)


def hard_negatives(
    table: DataFrame,
    anchors: Column,
    *,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that pass ``anchors``.

    Components become ``floor(scale * x)``, and a score is the inner product of these whole numbers.
    An anchor's positives are its ``positives`` best other vectors of the same label.  For each, the
    ``negatives`` best vectors of other labels follow whose score lies between the two percentages
    ``window`` of the positive's.  Of equal scores the smaller id comes first.

    Rows without id or label take no part, nor do vectors that are null, empty, or hold a null or
    non-finite component; vectors of different lengths never meet.  Of rows that repeat an id,
    one takes part: the least by label, then by its stored vector.  A null ``anchors`` is false.  An anchor
    without positives, or a positive without negatives in its window, has no rows; so has an empty table.
    Other columns are ignored.
    """
    rows = table.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(anchors, F.lit(False)).alias("asked"),
        F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"),
    ).where("id IS NOT NULL AND label IS NOT NULL AND size(v) > 0 AND forall(v, x -> x IS NOT NULL AND abs(x) < double('Infinity'))")
    packed = rows.mapInArrow(lambda batches: _whole_numbers(scale, batches), "id long, asked boolean, label long, v binary")
    once = packed.groupBy("id").agg(F.min(F.struct("label", "v", "asked")).alias("row")).select("id", "row.*")
    once = stored(once, "vectors")
    mined = None
    for (size,) in once.select(F.length("v")).distinct().collect():  # one pass for each length in use
        own = _mined(once.where(F.length("v") == size), positives, negatives, window)
        mined = own if mined is None else mined.unionByName(own)
    if mined is None:
        mined = table.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
