"""The stages of the corpus pipeline on odd tables, made up for the test."""

import random

import pytest

import corpus_pipeline as P
from hourglass.llm.graph import stored

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, file string, row long,"
    " clean_text string, document string, place long, clean string"
)
KEY = "api_key = k3J9xQ2mZ7vB4nT8"  # made up for the test


def _table(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8)))
    base = [word() for _ in range(80)]
    near = [*base[:-1], "changed"]
    texts = [
        (1, " ".join(base)),
        (2, " ".join(base)),
        (3, " ".join(near)),
        (3, " ".join(word() for _ in range(80))),
        (4, None),
        (5, ""),
        (6, " ".join(word() for _ in range(30)) + f" {KEY}"),
        (None, " ".join(word() for _ in range(30))),
        (7, " ".join(word() for _ in range(30_000))),
    ]
    rows = [(i, t, None, "s", len(t or ""), 0.25, "own", "own", 9, "own", "own", 3, "own") for i, t in texts]
    return stored(spark.createDataFrame(rows, SCHEMA), "odd-documents")


def _texts(docs):
    return sorted((str(r["doc_id"]), r["text"] or "") for r in docs.collect())


def test_each_stage_keeps_columns_and_clean_documents(spark, scratch):
    docs = _table(spark)
    given = _texts(docs)
    own = dict(zip(docs.columns[5:], (0.25, "own", "own", 9, "own", "own", 3, "own")))
    for name, stage in P.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        assert all({c: r[c] for c in own} == own for r in found.collect()), name
        assert stage(spark, stored(docs.limit(0), "no-documents"), scratch).collect() == [], name
    assert _texts(P.keep_known_languages(spark, docs, scratch)) == [t for t in given if t[1]]
    gone = lambda found: sorted(set(given) - set(_texts(found)))
    assert [i for i, _ in gone(P.drop_exact_copies(spark, docs, scratch))] == ["2", "5"]
    near = _texts(P.drop_near_copies(spark, docs, scratch))
    assert len(near) == len(given) - 2 and sum(i == "3" for i, _ in near) == 1
    cleaned = {i: t for i, t in _texts(P.remove_secrets(spark, docs, scratch)) if (i, t) not in given}
    assert list(cleaned) == ["6"] and KEY not in cleaned["6"]


@pytest.mark.parametrize("n", [0, 9])
def test_run_packs_what_the_stages_keep(spark, scratch, n):
    _table(spark).limit(n).write.parquet(f"{scratch}/documents.parquet")
    packed = P.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == ({1, 3, 6, 7, None} if n else set())
