"""Text analysis: lowercase word tokens with positions.

The analyzer lowercases with the Unicode default mapping and keeps every
maximal, non-overlapping match of :data:`TOKEN_PATTERN`, left to right.  It
does no stemming, stop-word removal or accent folding.  A token's position is
its 0-based index in the array.  Null or blank text gives an empty array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximation of Unicode word boundaries: runs of letters and marks joined by
# . : ' or ’, or runs of digits joined by . , ; ' or ’, with underscores kept
# on either side and between such runs.
TOKEN_PATTERN = (
    r"_*(?:(?:[\p{L}\p{M}]+(?:[.:'’][\p{L}\p{M}]+)*|\p{Nd}+(?:[.,;'’]\p{Nd}+)*)_*)+"
)
# The same matches without backtracking: every run is taken whole, so one unbroken string of any
# length can't exhaust the stack.
_RUNS = (
    r"_*+(?:(?:[\p{L}\p{M}]++(?:[.:'’][\p{L}\p{M}]++)*+|\p{Nd}++(?:[.,;'’]\p{Nd}++)*+)_*+)++"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text) -> Column:
    """Array of tokens of a text column; never null."""
    t = _col(text)
    found = F.regexp_extract_all(F.lower(t), F.lit(_RUNS), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def tokens_as_written(text) -> Column:
    """A text's tokens before lowercasing: ``words``, and ``spaced``, each with what follows it up to the next.

    Letters stay letters in either case, so the words are those of :func:`tokens`, one for one.
    """
    t = _col(text)
    words = F.regexp_extract_all(t, F.lit(_RUNS), 0)
    between = F.split(t, _RUNS, -1)  # one more than there are words: the first stands before them
    spaced = F.zip_with(words, F.slice(between, 2, F.size(words)), lambda word, after: F.concat(word, after))
    return F.struct(words.alias("words"), spaced.alias("spaced"))


def token_count(token_array) -> Column:
    """Number of tokens in a token array column (0 for empty)."""
    return F.coalesce(F.size(_col(token_array)), F.lit(0))


def positions_of(token_array, term: str) -> Column:
    """Ascending 0-based positions at which ``term`` occurs."""
    toks = _col(token_array)
    idx = F.filter(
        F.transform(toks, lambda t, i: F.when(t == F.lit(term), i)),
        lambda p: p.isNotNull(),
    )
    return idx
