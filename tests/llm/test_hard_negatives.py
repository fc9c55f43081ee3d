"""Hard negatives, against scoring every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int, rank int"


def _expected(rows, is_anchor, n_positives=5, n_negatives=10, window=(30, 90)):
    usable = {}
    for vec_id, v, label in rows:
        if vec_id is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v):
            usable.setdefault(vec_id, (label, [math.floor(256 * float(np.float32(x))) for x in v]))
    for a, (label, v) in usable.items():
        if is_anchor(a):
            scored = [(-sum(x * y for x, y in zip(v, w)), b, l) for b, (l, w) in usable.items() if b != a and len(w) == len(v)]
            scored.sort()
            for p_score, p, _ in [s for s in scored if s[2] == label][:n_positives]:
                fits = [s for s in scored if s[2] != label and window[0] * -p_score <= 100 * -s[0] <= window[1] * -p_score]
                for rank, (n_score, n, _) in enumerate(fits[:n_negatives], 1):
                    yield a, p, rank, n, -p_score, -n_score


def _rows(n, dims):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, dims))
    rows = []
    for k in range(n):
        v = centres[k % 6] * rng.uniform(0, 2) + rng.normal(size=dims)
        rows.append((k, (v / np.linalg.norm(v)).tolist(), int(k % 5)))
    rows += [(n + k, rows[k % 7][1], k % 3) for k in range(40)]  # copies: equal scores
    return rows


ODD = [
    (10_000, None, 1),
    (10_010, [], 1),
    (10_020, [None] + [0.1] * 11, 1),
    (10_030, [float("nan")] * 12, 1),
    (10_040, [float("inf")] * 12, 1),
    (10_050, [0.0] * 12, 1),
    (10_060, [0.5] * 12, None),
    (None, [0.5] * 12, 1),
    (10_070, [0.5, 0.5, 0.5], 1),
    (10_080, [0.4, 0.5, 0.5], 1),
    (10_090, [0.2, 0.3, 0.1], 2),
    (10_100, [-0.2] * 12, 9),
]


@pytest.mark.parametrize("block", [64, 8192])
def test_rows_equal_scoring_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    monkeypatch.setattr(H, "ANCHORS", 20)
    rows = _rows(500, 12) + ODD
    table = spark.createDataFrame([(*r, "x", 1, 1) for r in [*rows, rows[0]]], SCHEMA)
    got = sorted(map(tuple, H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()))
    want = sorted(_expected(rows, lambda i: i % 10 == 0))
    assert len(want) > 500 and got == want
    assert H.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_a_certified_search_leaves_far_cells_unread():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 8)) * 300
    vectors = np.floor(centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 8)) * 3)
    ids = np.arange(4000)
    index = H.MultiIndex(ids, ids % 2, vectors, (H.codebook(vectors[:, :4]), H.codebook(vectors[:, 4:])))
    for anchor in vectors[:50]:
        best, read = H.Best(5), []
        H.search(index, anchor, lambda r: (read.append(len(r)), r >= 0)[1], [best])
        scores = vectors @ anchor
        assert best.ids.tolist() == np.lexsort((ids, -scores))[:5].tolist()
        assert sum(read) < 3000


def test_scores_stay_exact_for_large_components():
    big, anchor = np.array([[2.0**40, 3.0], [1e300, 1.0]]), np.array([2.0**20 + 1, 1.0])
    assert H.products(big, anchor).tolist() == [2**60 + 2**40 + 3, 2**63 - 1]
