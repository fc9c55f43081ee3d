"""Sampled segmentations, against a full listing for short words."""

import os
from collections import Counter
from math import exp
from random import Random

import pytest

from hourglass.llm import sampled_pieces
from hourglass.llm.sampled_pieces import Lattices, sample


@pytest.fixture(scope="module")
def lattices():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return Lattices(f.read(), 1.0)


def _all(lattices, word):
    """Every segmentation of a word with its probability."""
    weights = {}

    def search(at, ids, weight):
        if at == len(word):
            weights[ids] = exp(weight)
        for end in range(at + 1, len(word) + 1):
            own, more = lattices.weights.get(word[at:end], ((), 0.0))
            if own:
                search(end, ids + own, weight + more)

    search(0, (), 0.0)
    total = sum(weights.values())
    return {ids: w / total for ids, w in weights.items()}


def test_samples_follow_a_full_listing(lattices):
    listed = _all(lattices, "▁than")
    draws, n = [], 20_000
    for seed in range(n):
        own = sample("than", lattices, 3, Random(seed))
        draws.append([tuple(s["ids"]) for s in own])
        assert len(set(draws[-1])) == 3
        assert all(abs(exp(s["log_prob"]) - listed[tuple(s["ids"])]) < 1e-9 for s in own)
    first, pairs = Counter(d[0] for d in draws), Counter((d[0], d[1]) for d in draws)
    for a, p in listed.items():
        assert abs(first[a] / n - p) < 0.015
        for b, q in listed.items():
            if a != b:
                assert abs(pairs[a, b] / n - p * q / (1 - p)) < 0.015


def test_inclusion_weighs_samples_right(lattices):
    """Probability divided by inclusion adds up to the share of all segmentations that a test picks."""
    listed = _all(lattices, "▁than")
    short = sum(p for ids, p in listed.items() if len(ids) < 3)
    found, n = 0.0, 20_000
    for seed in range(n):
        found += sum(exp(s["log_prob"]) / s["inclusion"] for s in sample("than", lattices, 3, Random(seed)) if len(s["ids"]) < 3)
    assert abs(found / n - short) < 0.02


def test_few_and_no_segmentations(lattices):
    every = sample("than", lattices, 10_000, Random(1))
    assert {tuple(s["ids"]) for s in every} == set(_all(lattices, "▁than")) and {s["inclusion"] for s in every} == {1.0}
    assert sample("", lattices, 3, Random(1)) == [{"ids": [], "log_prob": 0.0, "inclusion": 1.0}]


def test_the_cache_is_bounded(lattices, monkeypatch):
    monkeypatch.setattr(sampled_pieces, "CACHED_PLACES", 500)
    for k in range(300):
        text = f"word{k} 漢字{k} the"
        assert lattices.pieces.decode(sample(text, lattices, 1, Random(k))[0]["ids"]) == text
        assert sum(map(len, lattices)) + sum(map(len, lattices.before)) <= 1040
