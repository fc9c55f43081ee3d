"""Hashed word shingles of whole Arrow string columns, computed with numpy.

Words are maximal runs of anything but ASCII white space, after lowering A-Z.
A word's hash is a polynomial over its bytes modulo 2**64; a shingle's hash
mixes the hashes of its words in order.  Everything is vectorised over a batch,
so the cost is a few nanoseconds for each byte of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.default_rng(20240229)
_BYTE_CODES = _RNG.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z hash as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NO_WORD = np.uint64(0x5851F42D4C957F2D)  # stands in for the missing words of a short text
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: Bytes of text hashed at once: bounds the temporary arrays, not the texts.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE, dtype=np.uint64))


_POWERS = _powers(256)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the concatenated texts: hashes, starts, lengths; and the words before each bound."""
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges] = inside[edges]  # a text never continues the last word of the one before
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, starts, np.zeros(len(bounds), dtype=np.int64)
    heads = np.flatnonzero(first[inside])
    lengths = np.diff(heads, append=int(inside.sum()))
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    place = np.arange(heads[-1] + lengths[-1]) - np.repeat(heads, lengths)
    values = _BYTE_CODES[data[inside]] * powers[place]
    return mix(np.add.reduceat(values, heads)), starts, lengths, np.searchsorted(starts, bounds)


def text_chunks(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes of some texts at a time with the bounds of each; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        for chunk in texts.chunks:
            yield from text_chunks(chunk)
        return
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        bounds = offsets[at : to + 1]
        yield data[bounds[0] : bounds[-1]], bounds - bounds[0]
        at = to


def _shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in text order, and how many each text has."""
    n_shingles = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    first_word = np.cumsum(counts) - counts
    ends = np.cumsum(n_shingles)
    at = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(first_word - (ends - n_shingles), n_shingles)
    last = np.repeat(first_word + counts, n_shingles)
    padded = np.append(words, np.full(size, _NO_WORD))
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        out = mix(out + np.where(at + k < last, padded[at + k], _NO_WORD))
    return out, n_shingles


def shingle_sets(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, in order; empty for null or wordless texts.

    A text of fewer than ``size`` words has one shingle, its whole word sequence.
    """
    for data, bounds in text_chunks(texts):
        words, _, _, before = word_hashes(data, bounds)
        hashes, n = _shingle_hashes(words, np.diff(before), size)
        end = 0
        for k in n.tolist():
            own = np.sort(hashes[end : end + k])
            end += k
            yield own[np.append(True, own[1:] != own[:-1])] if k else own
