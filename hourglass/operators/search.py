"""Searches over an index's documents.

Every search is one lazy scan: an hour-range predicate on the ``date``
partition column (pruned from the file listing) combined with a ``Column``
predicate.  There is no paging loop and no driver-side gathering: a search
returns *all* of its hits however many there are, and the result is an
ordinary DataFrame that can feed further Spark work.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions.hours import key_of
from hourglass.operators.index import hours_without_postings, key_column, read_docs, read_postings

RESULT_COLUMNS = ["post_id", "author", "text", "timestamp", "date"]


def restore(docs: DataFrame, columns: list[str] = RESULT_COLUMNS) -> DataFrame:
    """Typed records of a search result, without the index's internal columns."""
    return docs.select(*columns)


def hour_between(start_key: str | None, end_key: str | None, *, open_start: bool = False) -> Column:
    """Hour-key range predicate on ``date``; either end may be None (unbounded).

    ``open_start`` excludes the start hour itself.
    """
    from hourglass.functions.matching import column_ref

    cond = None
    d = column_ref("date")
    if start_key is not None:
        cond = (d > F.lit(start_key)) if open_start else (d >= F.lit(start_key))
    if end_key is not None:
        upper = d <= F.lit(end_key)
        cond = upper if cond is None else cond & upper
    return F.lit(True) if cond is None else cond


def search_hour(docs: DataFrame, predicate: Column, *, hour: str) -> DataFrame:
    """All matches within one hour; a missing hour gives an empty result."""
    return docs.where((F.col("date") == F.lit(key_of(hour))) & predicate)


def search_timeline(docs: DataFrame, predicate: Column, *, start, end) -> DataFrame:
    """All matches in the inclusive hour range [start, end].

    Bounds are hour keys, epoch milliseconds or datetimes in any zone; each is
    cut down to its UTC hour.  Start after end gives an empty result.
    """
    return docs.where(hour_between(key_of(start), key_of(end)) & predicate)


def load_time_range(spark: SparkSession, root: str, *, start, end) -> DataFrame:
    """Raw indexed records of the hours after ``start`` up to and including ``end``."""
    docs = read_docs(spark, root)
    return restore(docs.where(hour_between(key_of(start), key_of(end), open_start=True)))


def search_indexed(
    spark: SparkSession,
    root: str,
    predicate: Column,
    *,
    terms: Sequence[str] | Mapping[str, Sequence[str]],
    start=None,
    end=None,
) -> DataFrame:
    """Search through the postings, then recheck the predicate on the candidates.

    ``terms`` names terms of which every hit holds at least one; for fields other
    than ``text``, such terms by field.  Candidate
    (hour, token list) keys come from the postings of the searched hours;
    documents are fetched by a semi join on those keys and the full predicate
    is rechecked, so a hash collision can never add a wrong hit.  Hours that
    have documents but no postings are scanned instead.  The result equals a
    full scan of the same hours.
    """
    lo = key_of(start) if start is not None else None
    hi = key_of(end) if end is not None else None
    in_range = hour_between(lo, hi)
    docs = read_docs(spark, root).where(in_range)
    postings = read_postings(spark, root, None).where(in_range)
    via_postings = docs
    for field, own in (terms if isinstance(terms, Mapping) else {"text": terms}).items():
        held = postings.where((F.col("field") == field) & F.col("term").isin(*dict.fromkeys(own)))
        keys = held.select("date", F.col("_key").alias(key_column(field))).distinct()
        via_postings = via_postings.join(keys, keys.columns, "left_semi")
    scanned = docs.where(hours_without_postings(docs, postings))
    return via_postings.unionByName(scanned).where(predicate)


def union_hits(*results: DataFrame) -> DataFrame:
    """Concatenate search results, keeping every copy; columns are matched by name."""
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def hits_per_hour(docs: DataFrame, predicate: Column, *, start, end) -> DataFrame:
    """Per hour of [start, end] that holds records: records and hits (may be 0)."""
    rng = docs.where(hour_between(key_of(start), key_of(end)))
    return rng.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(predicate).alias("n_hits")
    )


def export_hits(hits: DataFrame, path: str) -> DataFrame:
    """Write search hits as Parquet partitioned by hour and return what was written.

    An empty result still writes its schema (in an unpartitioned empty file),
    so later jobs can read the folder.
    """
    spark = hits.sparkSession
    hits.write.mode("overwrite").partitionBy("date").parquet(path)
    written = spark.read.schema(hits.schema).option("basePath", path).parquet(path)
    if written.limit(1).count() == 0:
        # No hour folder was written: leave one empty file that carries the schema.
        hits.limit(0).coalesce(1).write.mode("overwrite").parquet(path)
        written = spark.read.schema(hits.schema).parquet(path)
    return written.select(hits.columns)
