"""Where in texts something is said: passages around a phrase, and names out of a long list.

Both answers are exact and hold every place, overlapping ones included.  Copies of a record
(equal ``post_id``) count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import matching as M
from hourglass.functions.text import tokens, tokens_as_written
from hourglass.functions.hours import key_of
from hourglass.operators.search import hour_between


def passages(docs: DataFrame, terms: Sequence[str], *, width: int = 10, start=None, end=None) -> DataFrame:
    """Every place where ``terms`` stand side by side, with up to ``width`` words on either side as written.

    Returns ``post_id, date, position, passage``, positions counted in tokens from 0.  ``start`` and
    ``end`` bound the hours searched, both included.  The passage is cut from the original text, with its
    letter case, punctuation and line breaks.
    """
    if not terms or width < 0:
        raise ValueError("a passage needs a term and a width of 0 or more")
    in_range = hour_between(key_of(start) if start is not None else None, key_of(end) if end is not None else None)
    hits = docs.where(in_range & M.phrase(terms)).dropDuplicates(["post_id"])

    def begins_at(p):
        return reduce(lambda a, b: a & b, [F.get("tokens", p + i) == F.lit(t) for i, t in enumerate(terms)])

    starts = F.filter(F.sequence(F.lit(0), F.size("tokens") - len(terms)), begins_at)

    def cut(parts, p):
        first = F.greatest(F.lit(0), p - width)
        last = F.least(F.size(parts["words"]) - 1, p + (len(terms) - 1 + width))
        before = F.array_join(F.slice(parts["spaced"], first + 1, last - first), "")
        return F.struct(p.alias("position"), F.concat(before, F.get(parts["words"], last)).alias("passage"))

    # The text is taken apart once for each record: the lambda's argument holds its parts.
    parts = F.array(tokens_as_written("text"))
    found = F.flatten(F.transform(parts, lambda whole: F.transform(starts, lambda p: cut(whole, p))))
    return hits.select("post_id", "date", F.inline(found))


def names_of(records: DataFrame, column: str) -> DataFrame:
    """The distinct names in a column, as tokens joined by spaces; values without a token are no names."""
    return records.select(F.array_join(tokens(column), " ").alias("name")).where("name <> ''").distinct()


def names_mentioned(docs: DataFrame, names: DataFrame) -> DataFrame:
    """Which records hold which names of a list, however long: ``post_id, name, n_times``.

    ``names`` has distinct ``name``s, tokens joined by spaces.  A record's runs of one, two or more
    tokens, as many as some name has, are counted within the record and then joined with the list,
    so the work grows with the texts and not with texts times names.
    """
    lengths = names.select(F.size(F.split("name", " ")).alias("n")).distinct().collect()  # a few small numbers

    def runs(n):
        if n == 1:
            return F.col("tokens")
        begins = F.when(F.size("tokens") >= n, F.sequence(F.lit(0), F.size("tokens") - n))
        return F.coalesce(F.transform(begins, lambda p: F.array_join(F.slice("tokens", p + 1, n), " ")), F.array().cast("array<string>"))

    if not lengths:
        return docs.select("post_id", F.lit("").alias("name"), F.lit(0).cast("long").alias("n_times")).limit(0)
    records = docs.select("post_id", "tokens").dropDuplicates(["post_id"])
    said = records.select("post_id", F.explode(F.concat(*[runs(r["n"]) for r in lengths])).alias("name"))
    return said.groupBy("post_id", "name").agg(F.count("*").alias("n_times")).join(names, "name").select("post_id", "name", "n_times")
