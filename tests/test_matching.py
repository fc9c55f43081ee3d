"""Predicates checked against brute force over small, made-up texts."""
import itertools
import random

import pytest
from pyspark.sql import functions as F

from hourglass.functions import matching as M
from hourglass.functions.text import tokens


def docs(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return df.withColumn("tokens", tokens("text"))


def ids(df, pred):
    return sorted(r.id for r in df.where(pred).select("id").collect())


def test_reference_round_trips(spark):
    d = docs(spark, ["banana", "mango", "coconut", "coconut oil"])
    assert ids(d, M.term("coconut")) == [2, 3]
    assert ids(d, M.term("Coconut")) == []
    assert ids(d, M.match_all()) == [0, 1, 2, 3]
    assert ids(d, M.match_none()) == []


def test_phrase_and_slop(spark):
    d = docs(spark, ["Coconut OIL!", "oil coconut", "coconut the oil"])
    assert ids(d, M.phrase(["coconut", "oil"])) == [0]
    assert ids(d, M.phrase_slop(["coconut", "oil"], 1)) == [0, 2]
    assert ids(d, M.phrase_slop(["coconut", "oil"], 2)) == [0, 1, 2]


def test_boolean_null_text(spark):
    d = docs(spark, [None, "coconut"])
    assert ids(d, M.boolean(must=[M.match_all()], must_not=[M.term("coconut")])) == [0]
    assert ids(d, M.boolean(must_not=[M.term("coconut")])) == []
    assert ids(d, M.boolean(should=[M.term("x"), M.term("coconut")])) == [1]


def test_min_should_counts_repeats(spark):
    d = docs(spark, ["a b", "a", "c"])
    assert ids(d, M.min_should_match([M.term("a"), M.term("a")], 2)) == [0, 1]
    assert ids(d, M.min_should_match([M.term("a"), M.term("b")], 2)) == [0]
    assert ids(d, M.min_should_match([M.term("a")], 2)) == []


def test_wildcard_and_regexp(spark):
    # Tokens given directly: the analyzer would split at "%".
    rows = [(0, ["thenly"]), (1, ["then"]), (2, ["th%n_ly"]), (3, ["unsicherheit"])]
    d = spark.createDataFrame(rows, "id int, tokens array<string>")
    assert ids(d, M.wildcard("th?n*ly")) == [0, 2]
    assert ids(d, M.wildcard("th%n_ly")) == [2]
    assert ids(d, M.wildcard("th\\?n")) == []
    assert ids(d, M.regexp("(un|ver)[a-z]+heit")) == [3]
    assert ids(d, M.regexp("heit")) == []


def test_fuzzy_and_ranges(spark):
    d = docs(spark, ["morel", "mörrel", "morrell", "mroel", "quistal"])
    assert ids(d, M.fuzzy("morrel", 1)) == [0, 1, 2]
    assert ids(d, M.fuzzy("morrel", 1, prefix_length=2)) == [0, 2]
    assert ids(d, M.term_range("mo", "mp", True, False)) == [0, 2]
    assert ids(d, M.term_range(None, "mz", True, False)) == [0, 2, 3]
    assert ids(d, M.term_range("z", "a")) == []


def _slop_brute(toks, terms, slop):
    k = len(terms)
    places = [[p for p, t in enumerate(toks) if t == term] for term in terms]
    for choice in itertools.product(*places):
        if len(set(choice)) < k:
            continue
        q = [p - i for i, p in enumerate(choice)]
        if max(q) - min(q) <= slop:
            return True
    return False


def _span_brute(toks, slots, gap, in_order, exclude):
    k = len(slots)
    places = [[p for p, t in enumerate(toks) if t in s] for s in slots]
    for choice in itertools.product(*places):
        if len(set(choice)) < k:
            continue
        if in_order and list(choice) != sorted(choice):
            continue
        lo, hi = min(choice), max(choice)
        if (hi - lo + 1) - k > gap:
            continue
        if exclude is not None and exclude in toks[lo : hi + 1]:
            continue
        return True
    return False


@pytest.fixture(scope="module")
def random_docs(spark):
    rnd = random.Random(7)
    words = ["a", "b", "c", "d"]
    texts = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 9))) for _ in range(300)]
    return texts, docs(spark, texts)


@pytest.mark.parametrize("terms,slop", [(["a", "b"], 1), (["a", "b", "a"], 2), (["b", "a", "c"], 3), (["a", "a"], 1)])
def test_phrase_slop_brute_force(random_docs, terms, slop):
    texts, d = random_docs
    want = [i for i, t in enumerate(texts) if _slop_brute(t.split(), terms, slop)]
    assert ids(d, M.phrase_slop(terms, slop)) == want


@pytest.mark.parametrize(
    "slots,gap,in_order,exclude",
    [([["a"], ["b"]], 1, True, None), ([["a"], ["b", "c"]], 2, False, None), ([["a"], ["b"]], 3, False, "d"),
     ([["a"], ["a"], ["b"]], 2, False, None), ([["a", "b"], ["b", "c"], ["b"]], 1, False, "d"), ([["a", "b"], ["a"], ["a", "c"], ["c"]], 0, False, None),
     ([["a"]], 0, False, "a"), ([["b"], ["c"]], 9, False, "b"), ([["a"], ["b"], ["c"], ["d"], ["a"], ["b"]], 2, False, None)],
)
def test_span_near_brute_force(random_docs, slots, gap, in_order, exclude):
    texts, d = random_docs
    want = [i for i, t in enumerate(texts) if _span_brute(t.split(), slots, gap, in_order, exclude)]
    assert ids(d, M.span_near(slots, gap, in_order, exclude)) == want


def test_multi_phrase_and_span_first(random_docs):
    texts, d = random_docs
    want = [
        i for i, t in enumerate(texts)
        if any(a in ("a", "b") and b == "c" for a, b in zip(t.split(), t.split()[1:]))
    ]
    assert ids(d, M.multi_phrase([["a", "b"], ["c"]])) == want
    want_first = [i for i, t in enumerate(texts) if "d" in t.split()[:3]]
    assert ids(d, M.span_first(["d"], n=3)) == want_first
    want_range = [i for i, t in enumerate(texts) if "d" in t.split()[2:5]]
    assert ids(d, M.span_first(["d"], start=2, end=5)) == want_range


def test_keyword_and_exists(spark):
    df = spark.createDataFrame(
        [(1, "Bob", ["x"], 3), (2, " bob", [], None), (3, None, None, 5)],
        "id int, author string, hashtags array<string>, likes long",
    )
    assert ids(df, M.keyword("author", "Bob")) == [1]
    assert ids(df, M.keyword("hashtags", "x")) == [1]
    assert ids(df, M.exists("hashtags")) == [1]
    assert ids(df, M.exists("likes")) == [1, 3]
    assert ids(df, M.numeric_range("likes", 3, 5)) == [1, 3]
    assert ids(df, M.numeric_set("likes", [5])) == [3]
    assert ids(df, M.custom(F.col("likes") > 4)) == [3]
