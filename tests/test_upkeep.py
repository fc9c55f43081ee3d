"""Jobs that repair, complete or explain an index, on made-up records."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from hourglass.functions import matching as M
from hourglass.operators import index as ix
from hourglass.operators import search, threads, vocabulary
from hourglass.plans import jobs
from hourglass.sources.feed import POSTS_SCHEMA, split_valid

H1 = 1615510800000  # 2021-03-12 01:00 UTC
HOUR = 3600000
HOURS = [f"2021-03-12-{h:02d}" for h in range(24)]
UTC = dt.timezone.utc


def feed(spark, rows):
    """rows: dicts of feed columns; hour and timestamp default to the first hour."""
    plain = {"author": "a", "timestamp": H1, "date": HOURS[1], "likes": 0, "ingest_ts": dt.datetime(2021, 3, 12, 2, tzinfo=UTC)}
    return spark.createDataFrame([tuple((plain | r).get(f) for f in POSTS_SCHEMA.fieldNames()) for r in rows], POSTS_SCHEMA)


def ids(df):
    return sorted(r["post_id"] for r in df.collect())


def statuses(spark, root):
    return {r["status"] for r in ix.audit(spark, root).collect()}


def shard_doc(k, text, ts, shard="s1", date=HOURS[5], **more):
    fields = [("text", text), ("timestamp", str(ts)), *((name, str(v)) for name, v in more.items())]
    return (shard, date, k, [f for f in fields if f[1] != "None"])


def test_threads_follow_replies_both_ways(spark):
    replies = {1: None, 2: 1, 3: 2, 4: 1, 5: 6, 6: 5, 7: 7, 8: 999, 9: 999, 10: None, 11: 10}
    texts = {3: "coconut", 5: "coconut", 7: "coconut", 8: "coconut"}
    rows = [{"post_id": i, "reply_to": r, "text": texts.get(i, "other")} for i, r in replies.items()]
    docs = ix.analyze(feed(spark, [*rows, rows[1]]))
    found = {r["post_id"]: (r["thread_id"], r["is_hit"]) for r in threads.threads_with(docs, M.term("coconut")).collect()}
    assert found == {1: (1, False), 2: (1, False), 3: (1, True), 4: (1, False), 5: (5, True), 6: (5, False), 7: (7, True), 8: (8, True)}
    assert threads.threads_with(docs, M.term("Coconut")).collect() == []


def test_records_of_another_shape_with_two_text_fields(spark, scratch):
    rows = [(1, "error disk", "full disk", 1.5), (2, "disk", None, None), (3, None, "error", 2.0), (4, "error", "disk", 0.0), (4, "error", "disk", 0.0)]
    events = spark.createDataFrame(rows, "event_id long, kind string, body string, value double").withColumn("date", F.lit(HOURS[1]))
    fields = ["kind", "body"]
    docs = ix.write_index(events, scratch, text_fields=fields)
    for clauses, want in (({"kind": "error", "body": "disk"}, [1, 4, 4]), ({"body": "error"}, [3]), ({"kind": "disk"}, [1, 2])):
        test = M.boolean(must=[M.term(t, f) for f, t in clauses.items()])
        found = ix.stored_records(search.search_indexed(spark, scratch, test, terms={f: [t] for f, t in clauses.items()}), fields)
        assert found.columns == ["event_id", "kind", "body", "value", "date"]
        assert sorted(r["event_id"] for r in found.collect()) == want == sorted(r["event_id"] for r in docs.where(test).collect())
    assert statuses(spark, scratch) == {"ok"} and ix.text_fields_of(spark, scratch) == fields


def test_hours_are_never_posted_in_part(spark, scratch):
    part = lambda *posts: feed(spark, [{"post_id": i, "text": text, "date": hour} for i, text, hour in posts])
    ix.write_index(part((1, "coconut", HOURS[1])), scratch)
    ix.write_index(part((2, "coconut oil", HOURS[1]), (3, "coconut", HOURS[2])), scratch, postings=False)
    find = lambda: ids(search.search_indexed(spark, scratch, M.term("coconut"), terms=["coconut"]))
    assert find() == [1, 2, 3]
    assert {r["date"] for r in ix.read_postings(spark, scratch).collect()} == {HOURS[1]}
    ix.write_index(part((4, "mango", HOURS[2])), scratch)
    assert find() == [1, 2, 3] and statuses(spark, scratch) == {"ok"}


def test_file_sizes_equal_the_files(spark, scratch):
    ix.write_index(feed(spark, [{"post_id": i, "text": "x" * i, "date": HOURS[i % 2]} for i in range(40)]), scratch, max_docs=7)
    got = ix.file_sizes(ix.read_docs(spark, scratch)).collect()
    assert {r["date"] for r in got} == set(HOURS[:2])
    for r in got:
        sizes = sorted(os.path.getsize(f) for f in glob.glob(f"{scratch}/docs/date={r['date']}/*.parquet"))
        assert sizes == sorted(f["n_bytes"] for f in r["files"]) and sum(sizes) == r["n_bytes"]
        assert len(sizes) == r["n_files"] and sum(f["n_docs"] for f in r["files"]) == r["n_docs"] == 20


def test_backfill_leaves_held_hours_alone(spark, scratch):
    posts = feed(spark, [{"post_id": i, "text": "x", "date": HOURS[i]} for i in range(1, 6)] + [{"post_id": 9, "date": None}])
    held = spark.createDataFrame([(HOURS[3],)], "date string")
    ix.write_index(feed(spark, [{"post_id": 40, "text": "held", "date": HOURS[4]}]), scratch)
    assert ids(jobs.index_backfill(posts, scratch, held, start=HOURS[2])) == [2, 5]
    assert ids(ix.read_docs(spark, scratch)) == [2, 5, 40] and statuses(spark, scratch) == {"ok"}
    assert jobs.index_backfill(posts, scratch, held, start=HOURS[2]).collect() == []
    assert [r["reason"] for r in jobs.read_quarantine(spark, scratch, f"backfill={HOURS[2]}").collect()] == ["null_date"]


def test_bursts_compare_an_hour_with_the_rest(spark):
    rows = [{"post_id": i, "text": "storm storm rain" if i < 3 else "rain", "date": HOURS[1 + i // 4]} for i in range(12)]
    docs = ix.analyze(feed(spark, [*rows, rows[0], {"post_id": 20, "text": None}, {"post_id": 21, "text": "storm", "date": HOURS[3]}]))
    found = lambda **limits: {tuple(r) for r in vocabulary.term_bursts(docs, **limits).collect()}
    assert found(least=3, ratio=4) == {(HOURS[1], "storm", 3, 5, 1, 9)}
    assert found(least=3, ratio=6) == found(least=4, ratio=2) == set()
