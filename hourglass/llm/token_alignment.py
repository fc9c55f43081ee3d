"""Alignment of two tokenizers over the same texts.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) split each text in two
ways.  Both splits cover the same bytes, so their tokens are merged like two sorted
lists of end offsets: where a token of A and one of B overlap there is a link, and where
both end there is a cut.  All texts of a batch are merged in lockstep: one state vector
holds the pointers into A and B of every unfinished text, each step emits its links and
cuts and moves the pointers on, and finished texts leave the vector.  A long text takes
several places in it, each for a stretch of its tokens, so none holds up its batch.

How often two ids are linked is counted over the whole corpus.  A batch first counts its
own links, so the shuffle carries each pair once for a batch and not once for a link.
"""

from __future__ import annotations

import base64
import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.graph import stored
from hourglass.llm.word_tokens import _byte_letters

#: Tokens of A that one place in the state vector merges.
STRETCH = 256
#: Characters of text aligned together: bounds a task's memory, not the texts.
BATCH_CHARS = 1_500_000
#: How byte-level vocabularies split texts before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class Alignment:
    """The tokens of some texts in a row, where each text's tokens end, and what connects them.

    ``links`` and ``cuts`` are pairs of token indexes, in text order.
    """

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_until: np.ndarray
    b_until: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    cuts: tuple[np.ndarray, np.ndarray]


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, a_until: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Links and cuts between two splits of the same bytes.

    ``a_ends`` and ``b_ends`` are the offsets where tokens end; ``a_until`` says how many
    tokens of A there are up to the end of each text, at which both splits have an end.
    """
    firsts = np.append(0, a_until[:-1])
    parts = -(-(a_until - firsts) // STRETCH)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    a = np.repeat(firsts, parts) + nth * STRETCH
    last = np.minimum(a + STRETCH, np.repeat(a_until, parts))
    b = np.searchsorted(b_ends, np.append(0, a_ends)[a], side="right")
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        open_ = a < last
        if not open_.all():
            a, b, last = a[open_], b[open_], last[open_]
    link_a, link_b = (np.concatenate(x) for x in zip(*links, strict=True))
    order = np.argsort(link_a + link_b, kind="stable")  # each step moves on, so no two links of a text share a sum
    cut_a, cut_b = (np.sort(np.concatenate(x)) for x in zip(*cuts, strict=True))
    return (link_a[order], link_b[order]), (cut_a, cut_b)


class TokenizerPair:
    """Encodes texts with both tokenizers; strings of special tokens are ordinary text."""

    def __init__(self, a_definition: str, b_model: bytes):
        import sentencepiece
        import tiktoken

        letters = _byte_letters()
        vocabulary = json.loads(a_definition)["model"]["vocab"]
        special = {t["content"] for t in json.loads(a_definition)["added_tokens"]}
        pieces = {bytes(letters[c] for c in t): k for t, k in vocabulary.items() if t not in special}
        self.a = tiktoken.Encoding("a", pat_str=_SPLIT, mergeable_ranks=pieces, special_tokens={})
        self.a_sizes = np.zeros(max(pieces.values()) + 1, dtype=np.int64)
        self.a_sizes[list(pieces.values())] = [len(p) for p in pieces]
        self.b = sentencepiece.SentencePieceProcessor(model_proto=b_model)
        self.b_bytes = [self._b_bytes(k) for k in range(self.b.get_piece_size())]
        self.b_sizes = np.array([len(p) for p in self.b_bytes])

    def _b_bytes(self, k: int) -> bytes:
        piece = self.b.id_to_piece(k)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> Alignment:
        """Texts that are null or empty, or that B changes, have no tokens."""
        asked = [k for k, text in enumerate(texts) if text]
        a_parts, b_parts = [], []
        a_counts, b_counts = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        for k, b_own in zip(asked, self.b.encode([texts[k] for k in asked], num_threads=1), strict=True):
            spaced = " " + texts[k]
            if b"".join(map(self.b_bytes.__getitem__, b_own)) == spaced.encode():
                a_parts.append(self.a.encode_to_numpy(spaced))
                b_parts.append(np.array(b_own, dtype=np.int64))
                a_counts[k], b_counts[k] = len(a_parts[-1]), len(b_own)
        nothing = np.zeros(0, dtype=np.int64)
        a_ids, b_ids = np.concatenate([nothing, *a_parts]).astype(np.int64), np.concatenate([nothing, *b_parts])
        a_until = np.cumsum(a_counts)
        links, cuts = merge_in_lockstep(np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids]), a_until)
        return Alignment(a_ids, b_ids, a_until, np.cumsum(b_counts), links, cuts)


@lru_cache(maxsize=1)
def _pair(a_definition: str, b_model: str) -> TokenizerPair:
    return TokenizerPair(a_definition, base64.b64decode(b_model))


def _broadcast_pair(df: DataFrame, a_file: str, b_file: str):
    """Both vocabularies for all tasks; their size doesn't depend on the data."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        return df.sparkSession.sparkContext.broadcast((a.read(), base64.b64encode(b.read()).decode()))


def _some_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts, a bounded number of characters at a time or a single longer text."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        sizes = np.cumsum(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < len(ids):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + BATCH_CHARS, side="right")))
            yield ids[at:to], texts[at:to].to_pylist()
            at = to


def _within(until: np.ndarray, index: np.ndarray) -> np.ndarray:
    """How many of the ascending ``index`` belong to the texts up to each."""
    return np.searchsorted(index, until, side="left")


_PAIRS = pa.struct([("a", pa.int32()), ("b", pa.int32())])


def _lists(values: pa.Array, until: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, until), pa.int32()), values)


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Both token lists of every text and how they overlap: ``<id>, a_ids, b_ids, links, cuts``.

    ``links`` holds the indexes of every two tokens that share bytes, ``cuts`` those of
    tokens that end together.  A token's bytes include the space put before each text.
    Null and empty texts have no tokens, nor have those that B's normalisation changes.
    Null and repeated ids are kept; an empty table gives an empty result.  Other columns are ignored.
    """
    files = _broadcast_pair(docs, a_file, b_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _some_texts(batches):
            found = _pair(*files.value).align(texts)
            own = [pa.array(found.a_ids, pa.int32()), pa.array(found.b_ids, pa.int32())]
            columns = [ids, _lists(own[0], found.a_until), _lists(own[1], found.b_until)]
            for a, b in (found.links, found.cuts):
                until = _within(found.a_until, a)
                counts = np.diff(until, prepend=0)
                first_a, first_b = (np.repeat(np.append(0, u[:-1]), counts) for u in (found.a_until, found.b_until))
                places = pa.StructArray.from_arrays([pa.array(a - first_a, pa.int32()), pa.array(b - first_b, pa.int32())], fields=list(_PAIRS))
                columns.append(_lists(places, until))
            yield pa.record_batch(columns, names=["id", "a_ids", "b_ids", "links", "cuts"])

    pairs = "array<struct<a: int, b: int>>"
    schema = f"id long, a_ids array<int>, b_ids array<int>, links {pairs}, cuts {pairs}"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(align, schema).withColumnRenamed("id", id_col)


def _groups(found: Alignment) -> pa.Array:
    """Each text's groups between cuts as ``a1,a2|b1;a3|b2,b3``."""
    sides = []
    for ids, cuts in ((found.a_ids, found.cuts[0]), (found.b_ids, found.cuts[1])):
        sides.append(pc.binary_join(_lists(pa.array(ids).cast(pa.string()), cuts + 1), ","))
    return pc.binary_join(_lists(pc.binary_join_element_wise(*sides, "|"), _within(found.a_until, found.cuts[0])), ";")


_BATCH_SCHEMA = (
    "batch long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "groups_sha256 array<string>, links binary, pairs array<struct<a: int, b: int, n: long>>"
)


def _summed_batches(found: Alignment, batch: int, ids: pa.Array) -> pa.RecordBatch:
    """One row for all texts of a batch: their own numbers, their links, and how often each pair of ids is linked."""
    link_a, link_b = found.links
    pairs, link, counts = np.unique(found.a_ids[link_a] << 32 | found.b_ids[link_b], return_inverse=True, return_counts=True)
    until = [found.a_until, found.b_until, _within(found.a_until, found.cuts[0]), _within(found.a_until, link_a)]
    digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in _groups(found).to_pylist()]
    links = pa.compress(link.astype(np.uint32).tobytes(), codec="zstd", asbytes=True)
    own = pa.StructArray.from_arrays([pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()), pa.array(counts, pa.int64())], names=["a", "b", "n"])
    whole = lambda values: _lists(values, np.array([len(values)]))
    columns = [pa.array([batch]), whole(ids), *(whole(pa.array(np.diff(u, prepend=0))) for u in until), whole(pa.array(digests, pa.string()))]
    return pa.record_batch([*columns, pa.array([links], pa.binary()), whole(own)], names=["batch", "ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "pairs"])


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each text again, with its links rated by the counts of the whole corpus."""
    for rows in batches:
        for row in range(rows.num_rows):
            ids, n_a, n_b, n_groups, n_links, digests = (rows.column(k)[row].values for k in range(6))
            counts = n_links.to_numpy()
            total = int(counts.sum())
            best = summed = np.zeros(len(counts), dtype=np.int64)
            if total:
                link = np.frombuffer(pa.decompress(rows.column(6)[row].as_buffer(), decompressed_size=4 * total, codec="zstd"), dtype=np.uint32)
                rating = rows.column(7)[row].values
                ends = np.cumsum(counts)
                best, summed = (
                    np.diff(np.append(0, np.cumsum(rating.field(name).to_numpy(zero_copy_only=False).astype(np.int64)[link]))[ends], prepend=0)
                    for name in ("best", "total")
                )
            yield pa.record_batch([ids, n_a, n_b, n_groups, n_links, pa.array(best), pa.array(summed), digests], names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def alignment_summary(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well both token lists of every text fit: ``<id>, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    Two ids are linked as often as their tokens overlap in the whole table.  ``n_best`` counts
    a text's links whose ids are linked at least as often as any other id of A with that of B;
    ``count_sum`` adds up how often the ids of each link are linked.  ``groups_sha256`` is a
    digest of the ids between cuts, written ``a1,a2|b1;a3|b2,b3``; empty without tokens.
    Odd rows are treated as by :func:`aligned_tokens`.
    """
    files = _broadcast_pair(docs, a_file, b_file)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for k, (ids, texts) in enumerate(_some_texts(batches)):
            yield _summed_batches(_pair(*files.value).align(texts), first + k, ids)

    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    aligned = stored(texts.mapInArrow(align, _BATCH_SCHEMA), "alignments")
    counted = aligned.select("batch", F.posexplode("pairs").alias("place", "pair")).select("batch", "place", "pair.*")
    counted = stored(counted.withColumn("total", F.sum("n").over(Window.partitionBy("a", "b"))), "linked-ids").drop("n", "a")
    most = counted.groupBy("b").agg(F.max("total").alias("most"))  # at most one row for each id of B
    rated = counted.join(F.broadcast(most), "b").select("batch", F.struct("place", "total", (F.col("total") == F.col("most")).cast("long").alias("best")).alias("rating"))
    ratings = rated.groupBy("batch").agg(F.sort_array(F.collect_list("rating")).alias("ratings"))
    columns = ["ids", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "ratings"]
    schema = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return aligned.join(ratings, "batch", "left").select(columns).mapInArrow(_rated, schema).withColumnRenamed("id", id_col)
