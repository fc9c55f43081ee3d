"""Packing into sequences, against listing all packings and against best fit."""

import os
import random
from collections import Counter
from functools import lru_cache

import pytest

from hourglass.llm.bin_completion import best_fit, complete_bins, pack_sequences


def _fewest(lengths, size):
    """The fewest sequences that hold all lengths, by trying every way."""

    @lru_cache(maxsize=None)
    def search(left, rooms):
        if not left:
            return 0
        head, rest = left[0], left[1:]
        ways = [search(rest, tuple(sorted((*rooms[:k], r - head, *rooms[k + 1 :])))) for k, r in enumerate(rooms) if r >= head and r not in rooms[:k]]
        return min([1 + search(rest, tuple(sorted((*rooms, size - head)))), *ways])

    return search(tuple(sorted(lengths, reverse=True)), ())


def _best_fit_one_by_one(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append(min(fits, default=size) - length)
    return len(rooms)


def _checked(packing, lengths, size):
    """The number of sequences of a packing that holds exactly these lengths."""
    held = Counter()
    for filling, times in packing:
        assert sum(filling) <= size and times > 0
        for length in filling:
            held[length] += times
    assert held == Counter(lengths)
    return sum(times for _, times in packing)


def test_no_packing_needs_fewer_sequences():
    rng = random.Random(2)
    for _ in range(300):
        size = rng.randint(5, 30)
        lengths = [rng.randint(1, size) for _ in range(rng.randint(0, 9))]
        assert _checked(complete_bins(Counter(lengths), size), lengths, size) == _fewest(lengths, size)


def test_best_fit_in_groups_equals_one_by_one():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randint(11, 60)
        lengths = [rng.choice([1, 2, 3, 7, 11, size // 2, size // 3 + 1, size]) for _ in range(rng.randint(0, 200))]
        simple = _best_fit_one_by_one(lengths, size)
        assert _checked(best_fit(Counter(lengths), size), lengths, size) == simple
        assert _checked(complete_bins(Counter(lengths), size), lengths, size) <= simple


@pytest.mark.parametrize("histogram", [{1: 5000}, {1: 10**9, 4096: 10**6}, {1: 5000, 2: 5000, 3: 3, 4000: 7}])
def test_very_many_short_pieces(histogram):
    packing = complete_bins(histogram, 4096)
    assert sum(times for _, times in packing) == -(-sum(k * n for k, n in histogram.items()) // 4096)


def test_many_empty_documents_fill_two_sequences(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "if(id % 2 = 0, '', NULL) AS text", "1 AS length")
    places = pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).collect()
    assert Counter(r["sequence_id"] for r in places).most_common() in ([(0, 4096), (1, 904)], [(1, 4096), (0, 904)])
    assert len({(r["sequence_id"], r["offset"]) for r in places}) == 5000 and {r["length"] for r in places} == {1}
