"""Small searches and reports against answers written by hand."""

import datetime as dt

from pyspark.sql import functions as F

from hourglass.functions import matching as M
from hourglass.functions.hours import instant_to_millis, millis_to_instant
from hourglass.operators import index as ix
from hourglass.operators import search, vocabulary
from hourglass.plans import jobs
from hourglass.sources.feed import POSTS_SCHEMA

H1 = 1615510800000  # 2021-03-12 01:00 UTC
HOUR = 3600000
A, B, C, D = (f"2021-03-12-0{h}" for h in range(1, 5))


def feed(spark, rows):
    """rows: (post_id, text, timestamp, date[, minutes from the end of the first hour to arrival])."""
    end = dt.datetime(2021, 3, 12, 2, tzinfo=dt.timezone.utc)
    arrival = lambda r: end + dt.timedelta(minutes=r[4] if len(r) > 4 else 0)
    return spark.createDataFrame([(r[0], "a", r[1], r[2], r[3], None, None, None, None, 0, arrival(r)) for r in rows], POSTS_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_record_postings_hold_positions_once_for_copies(spark):
    docs = ix.analyze(feed(spark, [(1, "to be or not to be", H1, A), (1, "to be or not to be", H1, A), (2, None, H1, A), (3, "Be", H1, B)]))
    want = [(A, "text", "be", 1, [1, 5]), (A, "text", "not", 1, [3]), (A, "text", "or", 1, [2]), (A, "text", "to", 1, [0, 4]), (B, "text", "be", 3, [0])]
    assert rows_of(ix.record_postings(docs)) == want


def test_term_dictionary_counts_records_and_occurrences(spark):
    docs = ix.analyze(feed(spark, [(1, "a b a", H1, B), (1, "a b a", H1, B), (2, "a", H1, A), (3, "", H1, C)]))
    assert rows_of(vocabulary.term_dictionary(docs)) == [("a", 2, 3, A, B), ("b", 1, 1, B, B)]


def test_search_of_one_hour_counts_and_union(spark):
    docs = ix.analyze(feed(spark, [(1, "oil", H1, A), (1, "oil", H1, A), (2, "soup", H1, A), (3, "oil", H1, B), (4, "x", H1, D)]))
    hits = search.search_hour(docs, M.term("oil"), hour=A)
    assert [r["post_id"] for r in hits.collect()] == [1, 1]
    assert search.search_hour(docs, M.term("oil"), hour=C).collect() == []
    assert rows_of(search.hits_per_hour(docs, M.term("oil"), start=A, end=C)) == [(A, 3, 2), (B, 1, 1)]
    swapped = hits.select(*reversed(hits.columns))
    assert sorted(r["post_id"] for r in search.union_hits(hits, swapped, docs.where("post_id = 4")).collect()) == [1, 1, 1, 1, 4]


def test_instants_and_milliseconds_round_trip(spark):
    values = [0, -1, 1, H1 + 999, -62135596800000, None]
    df = spark.createDataFrame([(v,) for v in values], "ms long").withColumn("at", millis_to_instant("ms"))
    assert [r[0] for r in df.select(instant_to_millis("at")).collect()] == values
    cut = df.limit(1).select(instant_to_millis(F.expr("timestamp_micros(1999)")), instant_to_millis(F.expr("timestamp_micros(-1)"))).first()
    assert tuple(cut) == (1, -1)


def test_hour_key_problems_name_the_first_reason(spark):
    posts = feed(spark, [(1, "x", H1, A), (2, "x", None, None), (3, "x", H1, None), (4, "x", H1, "2021-03-12T01"), (5, "x", H1, B), (5, "x", H1, B)])
    want = [(2, "null_timestamp", None, None), (3, "null_date", None, A), (4, "malformed_date", "2021-03-12T01", A), (5, "hour_mismatch", B, A)]
    assert rows_of(jobs.hour_key_problems(posts)) == want


def test_late_records_join_their_old_hour(spark, scratch):
    posts = feed(spark, [(1, "on time", H1, A, 60), (2, "late", H1, A, 61), (3, "later hour", H1, B, 61)])
    ix.write_index(posts.where("post_id <> 2"), scratch)
    assert [(r["post_id"], r["lateness_ms"]) for r in jobs.append_late(posts, scratch).collect()] == [(2, 61 * 60000)]
    assert sorted((r["post_id"], r["date"]) for r in ix.read_docs(spark, scratch).collect()) == [(1, A), (2, A), (3, B)]
    assert {r["status"] for r in ix.audit(spark, scratch).collect()} == {"ok"}
