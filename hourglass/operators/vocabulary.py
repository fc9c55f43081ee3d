"""Index vocabulary: term statistics, fuzzy expansion and vocabulary size.

Term expansion (fuzzy, swap-aware fuzzy) works on the *distinct* terms of the
index, which is far smaller than the token stream: each distinct term is
tested once, and matching records are then found by an equi-join on the
surviving terms instead of testing every token of every record.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.operators.index import complete_postings
from pyspark.sql import types as T


def record_terms(docs: DataFrame) -> DataFrame:
    """(post_id, date, term, tf): one row per distinct term of each record.

    Delivered copies of a record (equal post_id) count once.
    """
    recs = docs.select("post_id", "date", "tokens").dropDuplicates(["post_id"])
    return (
        recs.select("post_id", "date", F.explode("tokens").alias("term"))
        .groupBy("post_id", "date", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def term_dictionary(docs: DataFrame) -> DataFrame:
    """Per term: document frequency, collection frequency, first and last hour."""
    return record_terms(docs).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum("tf").alias("cf"),
        F.min("date").alias("first_hour"),
        F.max("date").alias("last_hour"),
    )


def term_bursts(docs: DataFrame, least: int = 5, ratio: int = 3) -> DataFrame:
    """Terms that an hour's records use at least ``ratio`` times as often as all other hours together.

    Returns ``date, term, n_records, n_hour, n_elsewhere, n_rest``: records with the term and all
    records, in the hour and elsewhere.  A term counts from ``least`` records in its hour on.
    Copies of a record count once.
    """
    per_hour = docs.select("post_id", "date").dropDuplicates(["post_id"]).groupBy("date").agg(F.count("*").alias("n_hour"))
    everywhere = F.sum("n_hour").over(Window.partitionBy())  # one row for each hour
    used = record_terms(docs).groupBy("term", "date").agg(F.count("*").alias("n_records"))
    used = used.withColumn("n_elsewhere", F.sum("n_records").over(Window.partitionBy("term")) - F.col("n_records"))
    found = used.where(F.col("n_records") >= least).join(per_hour.withColumn("n_rest", everywhere - F.col("n_hour")), "date")
    return found.where(F.expr(f"n_records * n_rest >= {int(ratio)} * n_elsewhere * n_hour")).select(
        "date", "term", "n_records", "n_hour", "n_elsewhere", "n_rest"
    )


def distinct_terms(docs: DataFrame, postings: DataFrame | None = None) -> DataFrame:
    """The distinct tokens of the index, one column ``term``.

    Read from the postings when given (one row per hour, token list and term,
    far fewer than the tokens), else exploded from the documents.
    """
    if postings is not None:
        return postings.select("term").distinct()
    return docs.select(F.explode("tokens").alias("term")).distinct()


def osa_distance(a: str, b: str, limit: int | None = None) -> int:
    """Optimal string alignment distance in code points.

    Insertions, deletions, substitutions and swaps of two neighbouring
    characters each cost 1; no substring is edited twice.  With ``limit``,
    returns ``limit + 1`` as soon as the distance must exceed it.
    """
    n, m = len(a), len(b)
    if limit is not None and abs(n - m) > limit:
        return limit + 1
    prev2: list[int] = []
    prev = list(range(m + 1))
    for i in range(1, n + 1):
        cur = [i] + [0] * m
        row_min = cur[0]
        for j in range(1, m + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            v = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                v = min(v, prev2[j - 2] + 1)
            cur[j] = v
            row_min = min(row_min, v)
        if limit is not None and row_min > limit:
            return limit + 1
        prev2, prev = prev, cur
    return prev[m]


def fuzzy_terms(
    terms: DataFrame,
    value: str,
    max_edits: int = 2,
    prefix_length: int = 0,
    transpositions: bool = False,
) -> DataFrame:
    """Distinct terms within ``max_edits`` of ``value``, with their ``distance``.

    Terms must share ``value``'s first ``prefix_length`` characters.  Without
    transpositions the distance is Spark's Levenshtein distance.  With them it
    is the optimal string alignment distance: Levenshtein first keeps the
    terms within ``2 * max_edits`` plain edits (a swap costs two plain edits),
    then an Arrow-batched pandas UDF computes the exact distance of the few
    survivors.
    """
    if not 0 <= max_edits <= 2:
        raise ValueError("max_edits must be 0, 1 or 2")
    head = F.lit(value[:prefix_length])
    q = F.lit(value)
    t = F.col("term")
    plain_limit = 2 * max_edits if transpositions else max_edits
    near = terms.where(
        F.startswith(t, head) & (F.abs(F.length(t) - F.lit(len(value))) <= plain_limit)
    ).withColumn("_lev", F.levenshtein(t, q, plain_limit))
    near = near.where(F.col("_lev") >= 0)
    if not transpositions:
        return near.withColumnRenamed("_lev", "distance").withColumn(
            "distance", F.col("distance").cast("int")
        )

    limit = max_edits

    @F.pandas_udf(T.IntegerType())
    def osa(col: pd.Series) -> pd.Series:
        return col.map(lambda s: osa_distance(s, value, limit)).astype("int32")

    return (
        near.drop("_lev")
        .withColumn("distance", osa(t))
        .where(F.col("distance") <= F.lit(limit))
    )


def term_matches(docs: DataFrame, terms: DataFrame, postings: DataFrame | None = None) -> DataFrame:
    """Rows of ``docs`` that hold at least one term of ``terms`` (column ``term``).

    The (hour, token list) keys holding a wanted term are found by an
    equi-join on the term (against ``postings`` when given, else against the
    documents' distinct terms), then the documents with those keys are kept
    by a semi join, so delivered copies stay as they are.
    """
    if postings is not None:
        keyed = complete_postings(docs, postings).select("date", "_key", "term")
    else:
        keyed = docs.select("date", "_key", F.explode(F.array_distinct("tokens")).alias("term"))
    keys = (
        keyed.join(terms.select("term").distinct(), "term", "left_semi")
        .select("date", "_key")
        .distinct()
    )
    return docs.join(keys, ["date", "_key"], "left_semi")


def approx_distinct_terms(docs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour: records (exact) and an HyperLogLog++ estimate of distinct terms.

    The relative standard deviation ``rsd`` defaults to 1%, so estimates stay
    well within a 5% error.  An hour whose records have no tokens gives 0.
    """
    per_row = docs.select("date", F.explode_outer("tokens").alias("term"))
    counts = docs.groupBy("date").agg(F.count(F.lit(1)).alias("n_records"))
    approx = per_row.groupBy("date").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms")
    )
    return counts.join(approx, "date").select("date", "n_records", "approx_terms")
