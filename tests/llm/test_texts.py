"""Languages, secrets, page texts, token ids and tool calls on rows made up for the tests."""

import json
import os
import string
from collections import Counter
from math import exp
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from hourglass.llm import language_id, secret_scan
from hourglass.llm.bin_completion import complete_bins, pack_sequences
from hourglass.llm.main_text import main_text, train
from hourglass.llm.packed_ids import packed_matrix
from hourglass.llm.sampled_pieces import Lattices, sample, sampled_segmentations
from hourglass.llm.tool_calls import linked_calls, linked_messages

WORDS = {"en": "the of and that with from house water", "de": "der und nicht über straße schön werden ich"}
ODD = [None, "", "It's  12 o'clock!\n(ΟΔΟΣ) a\x1cb", "é é x\x01y", "long " * 9000, "long " * 9000]


def _vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_language_of_held_out_texts(spark):
    rng = Random(1)
    rows = [(k, " ".join(rng.choices(WORDS[lang].split(), k=40)), lang) for k in range(300) for lang in [("en", "de")[k % 2]]]
    docs = spark.createDataFrame([*rows, (300, None, "en"), (301, "12 34 !", "en"), (None, "the of and", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify(docs, language_id.fit(docs)).withColumn("held", language_id.held_out(F.col("doc_id"))).collect()}
    held = [found[k]["lang_pred"] == lang for k, _, lang in rows if found[k]["held"]]
    assert len(held) > 50 and np.mean(held) > 0.95
    assert [found[k]["lang_pred"] for k in (300, 301)] == ["und", "und"]
    assert language_id.fit(docs.limit(0)) is None


def test_random_keys_of_any_form_stand_out_from_words(spark):
    corpus = spark.createDataFrame([("the quick brown fox and its many friends",), (None,)], "text string")
    ratios = secret_scan.fit(corpus)
    rng = np.random.default_rng(1)
    for size, least in ((12, 0.7), (20, 0.93)):
        for alphabet in (string.ascii_letters + string.digits, string.ascii_letters):  # keys made up for the test
            keys = ["".join(rng.choice(list(alphabet), size)) for _ in range(300)]
            found = secret_scan.find(" ".join(keys), ratios)
            assert len(found) >= least * len(keys) and {k for _, _, k in found} == {secret_scan.LEARNED}
    ordinary = (
        "Czechoslovakia's responsibilities, internationalization of max_results_per_page; Schwarzenegger in Massachusetts "
        "über Bevölkerungsdichte und Wahrscheinlichkeit, getElementById, user_id_12345678, 2026-02-10T11, ------------- "
        "extraordinairement, HTTP_PROXY_TIMEOUT, docs/reference/index_of_functions, 123456789012345"
    )
    assert secret_scan.find(ordinary, ratios) == []


def test_secrets_by_rule_and_by_model():
    ratios = secret_scan.train([], "theory of ordinary identifiers and their usual parts".split())
    key = "AKIA" + "Q7" * 9  # all credentials here are made up
    text = f'é Token: "abc123" {key} {"0af3" * 7} password=abc q9ZxT4vLk2WmPb7RsY1dHg8N ordinary_identifiers_2019'
    kinds = [(k, text[a:b]) for a, b, k in secret_scan.find(text, ratios)]
    assert kinds == [("assign", 'Token: "abc123'), ("access", key), ("hex", "0af3" * 7), ("random", "q9ZxT4vLk2WmPb7RsY1dHg8N")]
    assert secret_scan.find("", ratios) == []


def test_main_text_leaves_out_what_is_no_article():
    page = """<title>T</title><nav><a href=x>Home</a></nav><div class="cookie-notice"><p>We use cookies to make this better for all.</p></div>
      <main><h1>Big  title</h1><p>First words &amp; more of them.<div class=ad>Buy these great things now please</div><p>Second <b>li</b>ne<br>here.</main>
      <div id="comments"><p>I liked this article a lot, thank you</p></div><footer>Some people 2020</footer>"""
    weights = train()
    assert main_text(page, weights) == "Big title\nFirst words & more of them.\nSecond line here."
    assert main_text(None, weights) == main_text("<p", weights) == ""


def test_packing_is_lossless_and_tight(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(_vocabulary())
    want = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(ODD)}
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(ODD)], "doc_id long, text string, offset int")

    got = {k: {} for k in want}
    for row in packed_matrix(docs, _vocabulary()).collect():
        ids, positions, ends = np.frombuffer(row["ids"], np.uint32), np.frombuffer(row["positions"], np.uint32), row["cu_seqlens"]
        for a, b, s in zip(ends, ends[1:], row["segments"]):
            got[s["doc_id"]][s["start"]] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert {k: [i for _, part in sorted(v.items()) for i in part] for k, v in got.items()} == want

    rows = pack_sequences(docs, _vocabulary()).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        assert [a for a, _ in sorted(places)] == [sum(n for _, n in sorted(places)[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 4096
    assert len(sequences) == -(-sum(map(len, want.values())) // 4096)
    assert pack_sequences(docs.limit(0), _vocabulary()).collect() == []


def test_bin_completion_beats_best_fit():
    sizes = Counter([6, 5, 5, 4, 4, 3, 3, 7, 3])  # fills four rows of ten exactly
    packing = complete_bins(sizes, 10)
    assert sum(n for _, n in packing) == 4
    assert sum((Counter({k: v * n for k, v in Counter(f).items()}) for f, n in packing), Counter()) == sizes


def test_sampled_segmentations(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(model, "rb") as f:
        lattices = Lattices(f.read(), 1.0)
    seen, chance = Counter(), {}
    for k in range(4000):
        first, *rest = sample("the", lattices, 2, Random(k))
        assert all(r["ids"] != first["ids"] for r in rest)
        seen[tuple(first["ids"])] += 1
        chance[tuple(first["ids"])] = exp(first["log_prob"])
    assert all(abs(n / 4000 - chance[ids]) < 0.03 for ids, n in seen.items())
    table = spark.createDataFrame([(k, t) for k, t in enumerate(["a  b\n日 😀", "", None])], "id long, text string")
    rows = {r["id"]: r["samples"] for r in sampled_segmentations(table, model, ["id"]).collect()}
    assert {lattices.pieces.decode(s["ids"]) for s in rows[0]} == {"a  b\n日 😀"} and rows[2] is None
    assert [s["ids"] for s in rows[1]] == [[]]


def test_tool_calls_are_ordered_checked_and_canonical(spark):
    calls = [
        (1, 5, "a", "add", '{"y": 2, "x": 1}', "b"), (1, 9, "b", "add", '{"x":1,"y":"2"}', None), (1, 2, "c", "add", '{"x":1}', "a"),
        (1, 1, "d", "none", "{}", "e"), (1, 1, "e", "add", "no json", "d"), (2, 1, "a", "add", '{"x":1,"y":2,"z":3}', "gone"), (None, 1, "a", "add", "{}", None),
    ]
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, builds_on string")
    results = spark.createDataFrame([(1, 6, "a", "3"), (1, 7, "a", "later"), (1, 9, "b", "3"), (2, 2, "a", None)], "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    rows = linked_calls(calls, results, tools).collect()
    assert [(r["conv_id"], r["step"], r["call_id"], r["problem"]) for r in rows] == [
        (1, None, "d", "circle of calls"), (1, None, "e", "circle of calls"), (1, 0, "b", "wrong type of y"), (1, 1, "a", None),
        (1, 2, "c", "missing argument"), (2, 0, "a", "unexpected argument z"),
    ]
    assert rows[3]["message"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"3"}'
    assert json.loads(rows[1]["message"])["arguments"] == "no json"
    assert linked_calls(calls.limit(0), results, tools).collect() == []


def test_every_call_and_result_is_in_the_messages(spark):
    calls = [(1, 1, "a", "f", "{}", None), (1, 3, "a", "f", '{"x":1}', None), (None, 4, "b", "f", "{}", None)]  # made up for the test
    calls = spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, builds_on string")
    results = [(1, 0, None, "first"), (1, 2, "a", "one"), (1, 2, "a", "one"), (1, 5, "c", "lost"), (None, 6, "b", None)]
    results = spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string")
    tools = spark.createDataFrame([("f", None, None, None)], "name string, parameter string, type string, required boolean")
    rows = linked_messages(calls, results, tools).collect()
    assert [(r["conv_id"], r["turn"], r["problem"], json.loads(r["message"])["result"]) for r in rows] == [
        (None, 4, "call without an id", None), (None, 6, "no call", None), (1, 0, "no call", "first"), (1, 2, "repeated result", "one"),
        (1, 3, "repeated call", None), (1, 5, "no call", "lost"), (1, 1, None, "one"),
    ]
    assert json.loads(rows[4]["message"])["arguments"] == {"x": 1}


def test_main_text_keeps_numbered_lists_and_linked_headings():
    page = """<nav><ul><li><a href=x>Home</a></ul></nav><article><h1><a href=x>A linked title</a></h1><p>Some words that introduce the steps below.</p>
      <ol><li>Open the box with care.<li>Read all of the notes.</ol><dl><dt>Box<dd>What holds the parts.</dl><h2><a href=y>Sources</a></h2>
      <ul><li><a href=z>The book of boxes</a></ul></article><div><ul><li><a href=x>Next page</a></ul></div><footer>Some people 2020</footer>"""
    assert main_text(page, train()).splitlines() == [
        "A linked title", "Some words that introduce the steps below.", "Open the box with care.", "Read all of the notes.",
        "Box", "What holds the parts.", "Sources", "The book of boxes",
    ]


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "the house", None), (2, "12 !", None), (3, None, None), (4, "das Haus", None)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [1, 4]
