"""Several different segmentations of each text, sampled without replacement.

A text has many segmentations into SentencePiece pieces.  Adding Gumbel noise to
their log-probabilities and taking the ``k`` largest samples ``k`` different ones.
A best-first search over the lattice of pieces finds them without listing the rest:
the best score of a set of segmentations is drawn first and then handed down to its
parts, so a set's score bounds all that it holds, and the first ``k`` complete ones
reached are the largest.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from math import exp, expm1, inf, log
from random import Random

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places in words that a process learns before it forgets words it hasn't met since it last did, at
#: about 0.7 kB each.  Twice as many are held.
CACHED_PLACES = 150_000
#: Log-weight of a byte piece, for characters without a piece of their own.
_BYTE_WEIGHT = -12.0
_WORD = re.compile("▁+[^▁]*|[^▁]+")

_SAMPLES = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())]))


class Place:
    """The ways on from a place in a word: ``(end, ids, log-probability, log-probability of all others)``.

    ``until`` adds up the probabilities, relative to those of all ways that are left.
    """

    __slots__ = ("until", "ways")

    def __init__(self, ways: list[tuple[int, tuple[int, ...], float]], shares: list[float]):
        """``shares`` are the ways' probabilities, or proportional to them."""
        if len(ways) == 1:
            self.ways, self.until = [(*ways[0], -inf)], [inf]
            return
        total = sum(shares)
        scale = exp(ways[0][2]) / shares[0] if shares[0] else 1.0
        self.ways = [(*w, log(max(total - x, 1e-300) * scale)) for w, x in zip(ways, shares)]
        self.until = [x / total for x in accumulate(shares)]
        self.until[-1] = inf

    def without(self, ends: tuple[int, ...]) -> Place:
        left = [w[:3] for w in self.ways if w[0] not in ends]
        return Place(left, [exp(w[2]) for w in left])


class Lattices(dict):
    """For each word, its places with the pieces that may follow.

    A piece weighs ``1 / rank``, as word frequencies do by Zipf's law, to the power ``sharpness``.  A
    probability is that of the piece given the place, over all ways to finish the word.
    """

    def __init__(self, model: bytes, sharpness: float):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.get_piece_size()
        plain = [k for k in range(size) if not (self.pieces.is_control(k) or self.pieces.is_unknown(k) or self.pieces.is_byte(k) or self.pieces.is_unused(k))]
        # Beginnings of pieces that are none themselves have no ids: a search for longer ones ends where there is no entry.
        self.weights = {self.pieces.id_to_piece(k): ((k,), -sharpness * log(2 + rank)) for rank, k in enumerate(plain)}
        for piece in list(self.weights):
            for end in range(1, len(piece)):
                self.weights.setdefault(piece[:end], ((), 0.0))
        self.bytes = [self.pieces.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.places = 0
        self.before: dict[str, list[Place]] = {}

    def __missing__(self, word: str) -> list[Place]:
        if self.places > CACHED_PLACES:
            self.before = dict(self)
            self.clear()
            self.places = 0
        self.places += len(word)
        if known := self.before.get(word):
            self[word] = known
            return known
        rest = [0.0] * (len(word) + 1)  # log of the summed weight of all ways to finish
        found = [None] * len(word)
        pieces = self.weights
        for at in range(len(word) - 1, -1, -1):
            ways, weights = [], []
            for end in range(at + 1, len(word) + 1):
                piece = pieces.get(word[at:end])
                if piece is None:
                    break
                if piece[0]:
                    ways.append((end, piece[0]))
                    weights.append(piece[1] + rest[end])
            if not ways or ways[0][0] > at + 1:
                own = word[at].encode()
                ways.append((at + 1, tuple(self.bytes[b] for b in own)))
                weights.append(_BYTE_WEIGHT * len(own) + rest[at + 1])
            top = max(weights)
            shares = [exp(w - top) for w in weights]
            rest[at] = whole = top + log(sum(shares))
            found[at] = Place([(*way, w - whole) for way, w in zip(ways, weights)], shares)
        self[word] = found
        return found


def _below(score: float, weight: float, random: Random) -> float:
    """The best score in a set of this log-probability, given that it is less than ``score``."""
    return weight - log(exp(min(700.0, weight - score)) - log(random.random() or 1e-300))


def _walk(words: list[list[Place]], taken: list[tuple], probability: float, word: int, at: int, random: Random) -> float:
    """Finish a segmentation at random and return its log-probability; ``taken`` gets each step."""
    uniform = random.random
    for own in range(word, len(words)):
        places = words[own]
        while at < len(places):
            place = places[at]
            way = place.ways[bisect_right(place.until, uniform())] if len(place.ways) > 1 else place.ways[0]
            taken.append((probability, own, at, way))
            probability += way[2]
            at = way[0]
        at = 0
    return probability


def sample(text: str, lattices: Lattices, k: int, random: Random) -> list[dict]:
    """Up to ``k`` different segmentations of ``text``, the largest perturbed score first.

    ``inclusion`` is the probability that a sample of this size holds the segmentation, given
    the score of the best one left out; it is 1 when none is.
    """
    if not text:
        return [{"ids": [], "log_prob": 0.0, "inclusion": 1.0}]
    words = [lattices[w] for w in _WORD.findall("▁" + text.replace(" ", "▁"))]
    # Sets of segmentations as (-best score, a number to break ties, steps, first free step, ruled out).
    # With a first free step, a set holds what leaves these steps there or later, but not at a step
    # ruled out.  Without one, it holds what goes on after all but the last step, but not to an end ruled out.
    done, heap, number = [], [], 0

    def add(score: float, weight: float, *rest: object) -> None:
        nonlocal number
        number += 1
        heapq.heappush(heap, (-_below(score, weight, random), number, *rest))

    def finish(score: float, taken: list[tuple], probability: float, word: int, at: int) -> None:
        """The best segmentation that begins like this has the score; the others form a set."""
        free = len(taken)
        whole = _walk(words, taken, probability, word, at, random)
        done.append((whole, taken))
        if whole < probability:
            add(score, probability + log(-expm1(whole - probability)), taken, free, ())

    finish(-log(-log(random.random() or 1e-300)), [], 0.0, 0, 0)
    while heap and len(done) < k:
        score, _, taken, free, out = heapq.heappop(heap)
        score = -score
        if free is not None:
            # Where does the best one leave the steps?  As likely as all that leave there.
            leaving = [(0.0 if i in out else exp(t[0] + t[3][3] - taken[free][0])) for i, t in enumerate(taken[free:], free)]
            until = list(accumulate(leaving))
            step = free + min(bisect_right(until, random.random() * until[-1]), len(leaving) - 1)
            rest = sum(leaving[: step - free]) + sum(leaving[step - free + 1 :])
            if rest > 0:
                add(score, taken[free][0] + log(rest), taken, free, (*out, step))
            taken, out = taken[: step + 1], (taken[step][3][0],)
        probability, word, at, _ = taken[-1]
        place = words[word][at].without(out)
        way = place.ways[bisect_right(place.until, random.random())]
        if len(place.ways) > 1:
            add(score, probability + way[3], taken, None, (*out, way[0]))
        finish(score, [*taken[:-1], (probability, word, at, way)], probability + way[2], word, way[0])
    limit = -heap[0][0] if heap else -inf
    return [
        {
            "ids": [i for step in taken for i in step[3][1]],
            "log_prob": probability,
            "inclusion": -expm1(-exp(min(700.0, probability - limit))) if heap else 1.0,
        }
        for probability, taken in done
    ]


@lru_cache(maxsize=1)
def _lattices(model: bytes, sharpness: float) -> Lattices:
    return Lattices(model, sharpness)


def sampled_segmentations(table: DataFrame, model_file: str, key: list[str], text_col: str = "text", k: int = 3, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """The columns ``key`` and ``samples``: up to ``k`` different segmentations of each text.

    Random numbers depend on ``seed`` and the row's key alone, so a row gets the same samples wherever and
    whenever it is computed; rows that repeat a key and a text get the same ones.  A null text has
    null samples, an empty one a single empty segmentation.  Null keys count as a value.
    """
    with open(model_file, "rb") as f:
        model = table.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<struct<ids: array<int>, log_prob: double, inclusion: double>>")
    def sampled(keys: pa.Array, texts: pa.Array) -> pa.Array:
        lattices = _lattices(model.value, sharpness)
        rows = zip(keys.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array([None if t is None else sample(t, lattices, k, Random(f"{seed}:{own}")) for own, t in rows], _SAMPLES)

    own = F.to_json(F.struct(*key), {"ignoreNullFields": "false"})
    return table.select(*key, sampled(own, table[text_col].cast("string")).alias("samples"))


def decoded(ids: Column, model: bytes) -> Column:
    """The text of each array of piece ids; null stays null."""

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        pieces = _lattices(model, 1.0).pieces
        return pa.array([None if r is None else pieces.decode(r) for r in rows.to_pylist()], pa.string())

    return texts(ids)
