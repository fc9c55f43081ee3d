"""Secrets in texts: rules for known forms, and Markov models for strings that look random.

Two models give the probability of a string's characters, each given the two
before it: one of random strings, one of ordinary identifiers.  A token of 12 or more
characters whose log-likelihood ratio clearly favours the first is a secret of no known
form.  The models are counts, trained from labelled samples: values that the rules found
and strings drawn at random on one side, words and identifiers joined from them
on the other.  The words come from the corpus and from Python's own manual, so that
a corpus of few words doesn't make every other word look random.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pydoc_data.topics import topics as manual

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each kind with its pattern, the group whose length counts, and the least length.
RULES = {
    "assign": (re.compile(r"""(?ia:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
LEARNED = "random"
#: Tokens that the models judge: any with a letter, from a length on at which random strings stand out.
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}")
#: What a word looks like; one that is random must stand out twice as clearly.
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Different texts in the training sample, about, and characters of each.
SAMPLE_TEXTS = 2_000
SAMPLE_CHARS = 4_000
#: How often the manual's words count, so that they suffice where the corpus has few.
MANUAL_COUNTS = 4

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CODE = np.zeros(256, dtype=np.int64)
_CODE[[ord(c) for c in _ALPHABET]] = np.arange(len(_ALPHABET))


def _log_probabilities(strings: Iterable[str]) -> np.ndarray:
    """log P(character | the two before it), smoothed by what follows the one before it."""
    n = len(_ALPHABET)
    pairs, triples = np.full((n, n), 0.5), np.zeros((n, n, n))
    for s in strings:
        code = _CODE[np.frombuffer(s.encode(), dtype=np.uint8)]
        np.add.at(pairs, (code[:-1], code[1:]), 1)
        np.add.at(triples, (code[:-2], code[1:-1], code[2:]), 1)
    given_one = pairs / pairs.sum(axis=1, keepdims=True)
    triples += 5 * given_one[None, :, :]
    return np.log(triples / triples.sum(axis=2, keepdims=True)).astype(np.float32)


def train(secrets: list[str], words: list[str], seed: int = 3) -> np.ndarray:
    """The log-likelihood ratio of every character given the two before it: random against ordinary."""
    rng = np.random.default_rng(seed)
    sets = [_ALPHABET[:62], _ALPHABET[:64], _ALPHABET[26:62], "0123456789abcdef", _ALPHABET[:26] + _ALPHABET[52:62]]
    drawn = ["".join(rng.choice(list(sets[k % len(sets)]), 40)) for k in range(10_000)]
    known = [w for t in manual.values() for w in re.findall(r"[A-Za-z]+", t)]
    ordinary = [w for w in words + known * MANUAL_COUNTS if len(w) > 2]
    joined = []
    for _ in range(10_000):
        own = [ordinary[k] for k in rng.integers(len(ordinary), size=3)]
        form = rng.integers(4)
        number = str(rng.integers(1, 2030)) if rng.random() < 0.5 else ""
        joined.append(("".join(w.title() for w in own) if form == 0 else "_-/"[form - 1].join(own)) + number)
    return _log_probabilities(secrets + drawn) - _log_probabilities(ordinary + joined)


def fit(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Train on a bounded sample of texts, picked by a hash of their content; copies count once."""
    rows = docs.where(docs[text_col].isNotNull()).select(F.substring(docs[text_col], 1, SAMPLE_CHARS).alias("text"))
    picked = rows.where(F.pmod(F.xxhash64("text"), F.lit(max(1, rows.count()))) < SAMPLE_TEXTS)
    texts = sorted(r["text"] for r in picked.distinct().collect())
    secrets = [m[rule[1]] for t in texts for rule in RULES.values() for m in rule[0].finditer(t) if len(m[rule[1]]) >= rule[2]]
    secrets = [re.sub(r"[^A-Za-z0-9+/_=-]", "", s) for s in secrets]
    return train([s for s in secrets if len(s) > 2], [w for t in texts for w in re.findall(r"[A-Za-z]+", t)])


def looks_random(text: str, start: int, end: int, ratios: np.ndarray) -> bool:
    """Whether the token at this place is more likely random than ordinary, by a margin that grows with its length."""
    token = text[start:end]
    is_word = _WORD.fullmatch(token) is not None
    if is_word and (text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()):
        return False  # part of a word with other letters
    code = _CODE[np.frombuffer(token.encode(), dtype=np.uint8)]
    return ratios[code[:-2], code[1:-1], code[2:]].sum() > (2 if is_word else 1) * len(token) + 10


def find(text: str, ratios: np.ndarray) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret, by start and then kind; ends are exclusive.

    Rules find leftmost matches that don't overlap within a kind.  A random-looking
    token counts only where no rule has matched.
    """
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        found += [(m.start(), place, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    ruled, at, reach = sorted(found), 0, 0
    for m in _TOKEN.finditer(text):
        while at < len(ruled) and ruled[at][0] < m.end():
            reach, at = max(reach, ruled[at][2]), at + 1
        if reach > m.start():
            continue
        if looks_random(text, m.start(), m.end(), ratios):
            found.append((m.start(), len(RULES), m.end(), LEARNED))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def secret_spans(text: Column, ratios: np.ndarray) -> Column:
    """The secrets of each text: an array of ``kind, start, end`` in code points; null texts have none."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for a, b, k in find(t, ratios)] if t else [] for t in texts.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return spans(text.cast("string"))


def redacted(text: Column, ratios: np.ndarray, mark: str = "[removed]") -> Column:
    """Each text with its secrets replaced by ``mark``; others, and null, stay as they are."""

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            spans = find(text, ratios) if text else []
            if spans:
                parts, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        parts += [text[at:start], mark]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    return cleaned(text.cast("string"))
