"""Streaming index: replayed batches and restarts never duplicate records."""
import os

from pyspark.sql import functions as F

from hourglass.operators import index as ix
from hourglass.sources.feed import POSTS_SCHEMA
from hourglass.streaming import indexer, matcher

H1 = 1615510800000  # 2021-03-12 01:00 UTC


def feed_rows(spark, rows):
    full = [(pid, "a", text, ts, date, None, None, None, None, 0, None) for pid, text, ts, date in rows]
    return spark.createDataFrame(full, POSTS_SCHEMA)


def test_replayed_batch_is_written_once(spark, scratch):
    batch = feed_rows(spark, [(1, "coconut oil", H1, "2021-03-12-01"), (2, "x", None, "2021-03-12-01")])
    write = indexer._batch_writer(scratch)
    write(batch, 0)
    write(batch, 0)  # the same micro-batch again, as after a failure
    docs = ix.read_docs(spark, scratch)
    assert [r.post_id for r in docs.collect()] == [1]
    assert indexer.read_stream_quarantine(spark, scratch).count() == 1
    assert {r.status for r in ix.audit(spark, scratch).collect()} == {"ok"}


def test_stop_and_restart(spark, scratch):
    source, root, ckpt = f"{scratch}/in", f"{scratch}/idx", f"{scratch}/ckpt"
    first = feed_rows(spark, [(1, "a", H1, "2021-03-12-01"), (2, "b", H1 + 3600000, "2021-03-12-02")])
    first.write.parquet(f"{source}/part-1")
    indexer.run_index_stream(spark, source + "/*", root, ckpt, max_files_per_trigger=1)
    # A late record for the first hour arrives after the stop; it is made up for the test.
    late = feed_rows(spark, [(3, "late", H1 + 60000, "2021-03-12-01"), (4, "bad", H1, "2021-3-12")])
    late.write.parquet(f"{source}/part-2")
    indexer.run_index_stream(spark, source + "/*", root, ckpt, max_files_per_trigger=1)
    indexer.run_index_stream(spark, source + "/*", root, ckpt, max_files_per_trigger=1)
    docs = ix.read_docs(spark, root)
    got = sorted((r.post_id, r.date) for r in docs.collect())
    assert got == [(1, "2021-03-12-01"), (2, "2021-03-12-02"), (3, "2021-03-12-01")]
    assert docs.where(F.col("post_id") == 3).first().tokens == ["late"]
    assert os.path.isdir(f"{root}/docs/date=2021-03-12-01")


def request(rid, kind, terms, **more):
    return dict.fromkeys(("must_not", "slop", "in_order", "max_edits", "prefix_length", "min_should", "start_hour", "end_hour")) | {"request_id": rid, "kind": kind, "field": "text", "terms": terms} | more


def test_replayed_batch_is_matched_once(spark, scratch):
    # Records and requests are made up for the test.
    batch = feed_rows(spark, [(1, "coconut oil", H1, "2021-03-12-01"), (2, "oil, coconut", H1, "2021-03-12-01"), (2, "oil, coconut", H1, "2021-03-12-01"), (3, None, H1, "2021-03-12-02")])
    accepted = [request(7, "phrase", ["coconut", "oil"], slop=0), request(8, "prefix", ["coc"]), request(9, "all", [], start_hour="2021-03-12-02")]
    assert matcher.read_matches(spark, f"{scratch}/out").count() == 0
    write = matcher._match_writer(accepted, f"{scratch}/out")
    write(batch, 0)
    write(batch, 0)  # the same micro-batch again, as after a failure
    write(batch.where("post_id = 1"), 1)
    assert matcher.read_matches(spark, f"{scratch}/out").columns == ["request_id", "post_id", "date"]
    found = sorted((r.request_id, r.post_id) for r in matcher.read_matches(spark, f"{scratch}/out").collect())
    assert found == [(7, 1), (7, 1), (8, 1), (8, 1), (8, 2), (8, 2), (9, 3)]
