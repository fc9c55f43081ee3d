"""Alignment of two tokenizers, against comparing all tokens of a text with each other."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from hourglass.llm.token_alignment import aligned_tokens, alignment_summary

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "Zwölf Boxkämpfer jagen Viktor quer über den großen Sylter Deich.",
    "tabs\tand\n\nlines,   runs of  spaces and 1234567 digits",
    "<|endoftext|> and </s> are plain text here",
    "emoji 👩‍👩‍👧‍👦 漢字かな交じり文 ﬁ",
    "the sign ▁ stands for a space in one of them",
    "the cat sat on the mat and the dog sat on the log " * 400,
    "x" * 3000,
]


def _tokens():
    """Every text's tokens of both kinds as ``id, first byte, end``, by the two libraries themselves."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    for text in TEXTS:
        sides = [[], []]
        if text:
            encoded = a.encode(" " + text, add_special_tokens=False)
            letters = {c: bytes([k]) for c, k in zip(_letters(), range(256), strict=True)}
            parts = [[(i, b"".join(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)], []]
            for i in b.encode(text):
                piece = b.id_to_piece(i)
                parts[1].append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
            if all(b"".join(p for _, p in side) == (" " + text).encode() for side in parts):
                for side, own in zip(sides, parts, strict=True):
                    at = 0
                    for i, p in own:
                        side.append((i, at, at + len(p)))
                        at += len(p)
        yield sides


def _letters():
    """The letter that stands for each byte in a byte-level vocabulary."""
    stand_in = {c: None for c in range(256)}
    rest = 0
    for k in range(256):
        if chr(k).isprintable() and k > 32 and k != 173 and not 127 <= k <= 160:
            stand_in[k] = chr(k)
        else:
            stand_in[k] = chr(256 + rest)
            rest += 1
    return stand_in.values()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, 7, "x") for k, text in enumerate(TEXTS)] + [(None, "no id", 7, "x"), (4, TEXTS[4], 7, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_links long, batch string")


def test_links_and_cuts_equal_comparing_all_tokens(docs):
    got = {r["doc_id"]: r for r in aligned_tokens(docs, *FILES).collect()}
    for k, (a, b) in enumerate(_tokens()):
        assert (got[k]["a_ids"], got[k]["b_ids"]) == ([t[0] for t in a], [t[0] for t in b])
        if len(a) < 1000:
            links = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[1] < y[2] and y[1] < x[2]]
            assert [tuple(p) for p in got[k]["links"]] == links
            assert [tuple(p) for p in got[k]["cuts"]] == [(i, j) for i, j in links if a[i][2] == b[j][2]]


def test_summary_counts_pairs_over_all_texts(docs):
    tokens = list(_tokens())
    rows = [*enumerate(tokens), (4, tokens[4])]
    linked = []
    for _, (a, b) in rows:
        own, j = [], 0
        for i, start, end in a:
            while b[j][2] <= start:
                j += 1
            own += [(i, y[0]) for y in b[j : j + 200] if y[1] < end and start < y[2]]
        linked.append(own)
    extra = aligned_tokens(docs.where("doc_id IS NULL"), *FILES).first()
    linked.append([(extra["a_ids"][x["a"]], extra["b_ids"][x["b"]]) for x in extra["links"]])
    counts = Counter(pair for own in linked for pair in own)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    want = []
    for (k, (a, b)), own in zip(rows, linked[:-1], strict=True):
        ends, groups = sorted({t[2] for t in a} & {t[2] for t in b}), []
        for start, end in zip([0, *ends[:-1]], ends, strict=True) if ends else ():
            groups.append("|".join(",".join(str(t[0]) for t in side if start <= t[1] < end) for side in (a, b)))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        want.append((k, len(a), len(b), len(groups), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), digest))
    summary = alignment_summary(docs, *FILES)
    assert sorted(tuple(r) for r in summary.where("doc_id IS NOT NULL").collect()) == sorted(want)
    assert summary.count() == len(TEXTS) + 2
    assert alignment_summary(docs.limit(0), *FILES).collect() == []
