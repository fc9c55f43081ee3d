"""Passages and name lists on made-up records."""

import pytest

from hourglass.functions import matching as M
from hourglass.operators import index as ix
from hourglass.operators import mentions

HOUR = "2021-03-12-01"


def docs(spark, *texts):
    rows = [(i, t, HOUR if i < 90 else "2021-03-12-05") for i, t in enumerate(texts)]
    return ix.analyze(spark.createDataFrame([*rows, *rows[:1]], "post_id long, text string, date string"))


def test_passages_are_cut_from_the_text_as_written(spark):
    long = "One,  TWO\nthree... İstanbul! Go-go GO; fin. "
    d = docs(spark, long, "go", None, "", "no such word", "(Go?)")
    got = {(r["post_id"], r["position"], r["passage"]) for r in mentions.passages(d, ["go"], width=1).collect()}
    assert got == {(0, 4, "İstanbul! Go-go"), (0, 5, "Go-go GO"), (0, 6, "go GO; fin"), (1, 0, "go"), (5, 0, "Go")}
    both = mentions.passages(d, ["go", "go"], width=0).collect()  # overlapping places, and one row of two copies
    assert sorted((r["position"], r["passage"]) for r in both) == [(4, "Go-go"), (5, "go GO")]
    whole = mentions.passages(d, ["two"], width=99).first()
    assert whole["passage"] == "One,  TWO\nthree... İstanbul! Go-go GO; fin"
    assert mentions.passages(d, ["GO"]).count() == 0
    assert mentions.passages(d, ["go"], start="2021-03-12-02").count() == 0
    assert mentions.passages(d, ["go"], end=HOUR, start=HOUR, width=0).count() == 5
    with pytest.raises(ValueError):
        mentions.passages(d, [])


def test_every_name_is_found_wherever_a_phrase_search_finds_it(spark):
    d = docs(spark, "ann ANN ann lee", "Ann-Lee met bob", "annlee", None, "", "lee ann", "the the")
    authors = spark.createDataFrame([("Ann ",), ("ann",), ("Ann Lee",), ("ann ann",), ("BOB",), ("the",), ("?!",), (None,), ("a b c d e f g h",)], "author string")
    names = mentions.names_of(authors, "author")
    assert names.count() == 6
    got = {(r["post_id"], r["name"]): r["n_times"] for r in mentions.names_mentioned(d, names).collect()}
    assert got == {
        (0, "ann"): 3, (0, "ann ann"): 2, (0, "ann lee"): 1, (1, "ann"): 1, (1, "ann lee"): 1, (1, "bob"): 1, (5, "ann"): 1, (6, "the"): 2,
    }
    for (name,) in names.collect():
        phrase = {r["post_id"] for r in d.where(M.phrase(name.split(" "))).collect()}
        assert phrase == {i for i, n in got if n == name}
    nobody = mentions.names_mentioned(d, names.limit(0))
    assert nobody.count() == 0 and nobody.columns == ["post_id", "name", "n_times"]
