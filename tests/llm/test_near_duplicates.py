"""Groups of equal and similar documents and vectors, against plain-Python versions."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourglass.llm.exact_dedup import exact_groups
from hourglass.llm.near_vectors import vector_groups
from hourglass.llm.ngram_join import Similarity, ngram_components

DOCS = "doc_id long, text string, label string, n long"


def _texts():
    """Families of edited texts, with odd rows, made up for the test."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE  two"), (None, "one two"), (905, "x" * 50_000)]
    shared = [word() for _ in range(30)]
    for family in range(12):
        base = [word() for _ in range(60)] + shared
        for copy in range(8):
            own = base.copy()
            for _ in range(copy % 5):
                own[rng.randrange(60)] = word()
            rows.append((family * 10 + copy, " ".join(own)))
    return rows + [rows[-1], (3, "another text under a repeated id")]


def _components(links, ids):
    group = {k: {k} for k in range(len(ids))}
    for a, b in links:
        if group[a] is not group[b]:
            group[a] |= group[b]
            for k in group[b]:
                group[k] = group[a]
    smallest = lambda k: min((ids[j] for j in group[k] if ids[j] is not None), default=None)
    return [smallest(k) for k in range(len(ids))]


@pytest.mark.parametrize("rule", [Similarity(), Similarity(words=4, share=85)])
def test_ngram_groups_equal_comparing_all_pairs(spark, rule):
    rows = _texts()
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + rule.words]) for k in range(max(1, len(w) - rule.words + 1))} if w else set())
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and rule.linked(len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))]
    want = sorted(zip([str(r[0]) for r in rows], map(len, sets), map(str, _components(links, [r[0] for r in rows]))))
    docs = spark.createDataFrame([(*r, "class", 1) for r in rows], DOCS)
    got = sorted((str(r[0]), r[1], str(r[2])) for r in ngram_components(docs, rule).collect())
    assert len(links) > 50 and got == want
    assert ngram_components(docs.limit(0), rule).collect() == []


def test_exact_groups_check_all_bytes_behind_a_digest(spark, scratch):
    rows = _texts()
    spark.createDataFrame([(*r, "row", 1) for r in rows], DOCS).repartition(3).write.parquet(f"{scratch}/docs")
    docs = spark.read.parquet(f"{scratch}/docs")
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows]
    want = sorted(
        (str(i), str(min((rows[k][0] for k in range(len(rows)) if plain[k] == t and rows[k][0] is not None), default=None)), plain.count(t))
        for (i, _), t in zip(rows, plain)
    )
    for digest in (lambda t: F.sha2(t, 256), lambda t: F.substring(t, 1, 1)):  # the second one collides all the time
        found = exact_groups(docs, digest=digest).collect()
        assert sorted((str(r["doc_id"]), str(r["keep_id"]), r["group_size"]) for r in found) == want
        assert sum(r["kept"] for r in found) == len(set(plain))


def test_vector_groups_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(2)
    rows = []
    for family in range(40):
        base = rng.normal(size=16)
        rows += [(family * 10 + k, (base + rng.normal(size=16) * 0.12).tolist()) for k in range(1 + family % 9)]
    x = np.array([v for _, v in rows], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    want = _components([(a, b) for a, b in np.argwhere(near)], [r[0] for r in rows])
    odd = [(990, None), (991, []), (992, [0.0] * 16), (993, [float("nan")] * 16), (994, [None, 1.0]), (995, [1.0, 1.0]), (996, [2.0, 2.0]), (996, [2.0, 2.0])]
    table = spark.createDataFrame([(*r, 5) for r in rows + odd], "vec_id long, embedding array<float>, links int")
    got = sorted(tuple(r) for r in vector_groups(table).collect())
    want = [(i, int(n) - 1, c, i == c) for (i, _), n, c in zip(rows, near.sum(axis=1), want)]
    want += [(k, 0, k, True) for k in range(990, 995)] + [(995, 2, 995, True), (996, 2, 995, False), (996, 2, 995, False)]
    assert got == sorted(want)


def test_rare_links_are_found_in_a_larger_table(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(40_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    other = x[:1000] + rng.normal(size=(1000, 64)) * 0.31 / 8  # a cosine of about 0.955
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    linked = np.flatnonzero((x[:1000] * other).sum(axis=1) >= 0.9501)
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([x, other[linked]]))]
    found = vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    pairs = found.where("NOT kept").select("vec_id", "component_id").collect()
    assert len(linked) > 500 and sorted(map(tuple, pairs)) == [(40_000 + k, int(i)) for k, i in enumerate(linked)]
