"""Token ids of whole texts under a word-level BPE vocabulary.

The vocabulary never merges across white space, so a text's ids are those of its
words in order, and a word is encoded only once by each process: words are
hashed with numpy and looked up in sorted arrays.  New words are split as the
vocabulary's file says and merged by ``tiktoken``, which applies the same merges
as ``tokenizers`` several times faster.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex

from hourglass.llm.shingles import text_chunks, word_hashes

#: Words a process remembers; beyond it the cache starts anew.
CACHED_WORDS = 2_000_000
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_END = "\x01"


def _byte_letters() -> dict[str, int]:
    """The printable stand-ins that byte-level vocabularies use, with the bytes they mean."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordTokenizer:
    """Encodes texts as ``tokenizers`` does from the same definition, without special tokens.

    ``definition`` is the content of a ``tokenizers`` JSON file of a lower-case BPE
    model whose pieces end in ``</w>``.  Strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        import tiktoken
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters, vocabulary = _byte_letters(), parts["model"]["vocab"]
        single = [t for t in vocabulary if t in letters]
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in parts["model"]["merges"]]
        ranks, ids = {}, []
        for token in [*single, *(t + "</w>" for t in single), *merged]:
            end = token.endswith("</w>")
            ranks[bytes(letters[c] for c in token.removesuffix("</w>")) + _END.encode() * end] = len(ids)
            ids.append(vocabulary[token])
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{_END}]*{_END}", mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array(ids, dtype=np.uint32)
        self.ends = np.array([k.endswith(_END.encode()) for k in ranks])
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, dtype=np.uint64)  # sorted; beside each, where its ids lie
        self.starts = self.counts = np.zeros(0, dtype=np.int64)
        self.known = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        pieces, n_pieces, odd = [], [], {}
        for k, word in enumerate(words):
            head = word.rstrip(_PUNCTUATION)
            if head.isalpha() and "Σ" not in head and (low := unicodedata.normalize("NFC", head).lower()).isalpha():
                own = [low] if len(head) == len(word) else [low, word[len(head) :]]
            elif _END in word or "Σ" in word:
                odd[k] = self.tokenizer.encode(word, add_special_tokens=False).ids
                own = []
            else:
                own = self.pieces.findall(unicodedata.normalize("NFC", word).lower())
            pieces += own
            n_pieces.append(len(own))
        found = np.array(self.merges.encode_ordinary(_END.join(pieces) + _END), dtype=np.int64) if pieces else np.zeros(0, np.int64)
        piece_ends = np.append(0, np.flatnonzero(self.ends[found]) + 1)
        word_ends = piece_ends[np.cumsum(n_pieces)]
        counts, ids = np.diff(word_ends, prepend=0), self.ids[found]
        if odd:
            split = np.split(ids, word_ends[:-1])
            for k, own in odd.items():
                split[k], counts[k] = np.array(own, dtype=np.uint32), len(own)
            ids = np.concatenate(split)
        return ids, counts

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) > CACHED_WORDS:
            self._forget()
        ids, counts = self._encode_words(words)
        while self.used + len(ids) > len(self.known):
            self.known = np.append(self.known, np.zeros_like(self.known))
        self.known[self.used : self.used + len(ids)] = ids
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, at, counts)
        self.used += len(ids)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), dtype=bool)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, in order; null counts as empty."""
        for data, bounds in text_chunks(texts):
            hashes, starts, lengths, before = word_hashes(data, bounds)
            if not len(hashes):
                yield from (np.zeros(0, dtype=np.uint32) for _ in bounds[1:])
                continue
            order = np.argsort(hashes)
            new = np.append(True, np.diff(hashes[order]) != 0)
            first = order[new]  # one occurrence of each distinct word
            distinct = hashes[first]
            at, there = self._find(distinct)
            if not there.all():
                content, missing = data.tobytes(), first[~there]
                words = [content[a : a + n].decode() for a, n in zip(starts[missing].tolist(), lengths[missing].tolist(), strict=True)]
                size = len(self.hashes)
                self._learn(distinct[~there], words)
                if len(self.hashes) < size:  # the cache began anew: the words it had go back in
                    again = first[there]
                    self._learn(distinct[there], [content[a : a + n].decode() for a, n in zip(starts[again].tolist(), lengths[again].tolist(), strict=True)])
                at, _ = self._find(distinct)
            word = np.empty(len(hashes), dtype=np.int64)
            word[order] = at[np.cumsum(new) - 1]
            counts = self.counts[word]
            ends = np.cumsum(counts)
            ids = self.known[np.arange(ends[-1]) + np.repeat(self.starts[word] - ends + counts, counts)]
            cuts = np.append(0, ends)[before]
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                yield ids[a:b]
