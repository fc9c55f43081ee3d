"""Index writes, layout, appends, window jobs and indexed search on made-up records."""
import os

import pytest
from pyspark.sql import functions as F

from hourglass.functions import matching as M
from hourglass.operators import index as ix
from hourglass.operators import search
from hourglass.plans import jobs
from hourglass.sources.feed import POSTS_SCHEMA

H1 = 1615510800000  # 2021-03-12 01:00 UTC


def records(spark, rows):
    """rows: (post_id, text, timestamp[, date]); other feed columns are filled in."""
    full = []
    for r in rows:
        pid, text, ts = r[:3]
        date = r[3] if len(r) > 3 else None
        full.append((pid, "a", text, ts, date, None, None, None, None, 0, None))
    return spark.createDataFrame(full, POSTS_SCHEMA)


def hour_dirs(root):
    return sorted(d for d in os.listdir(os.path.join(root, ix.DOCS)) if d.startswith("date="))


def test_layout_one_folder_per_hour(spark, scratch):
    df = records(spark, [(i, "abc", H1 + i * 3600000) for i in range(3)]).drop("date")
    ix.write_index(df, scratch)
    assert hour_dirs(scratch) == ["date=2021-03-12-01", "date=2021-03-12-02", "date=2021-03-12-03"]


def test_every_row_in_its_own_hour(spark, scratch):
    df = records(spark, [(i, f"t{i}", H1 + i * 3600000) for i in range(24)]).drop("date").repartition(4)
    docs = ix.write_index(df, scratch)
    assert len(hour_dirs(scratch)) == 24
    located = docs.select("date", ix.hour_of_location(F.col("_metadata.file_path")).alias("loc"))
    assert located.where(F.col("date") != F.col("loc")).count() == 0


def test_malformed_hour_fails(spark, scratch):
    df = records(spark, [(1, "x", H1, "2021-3-12-1")])
    with pytest.raises(Exception):
        ix.write_index(df, scratch)


def test_empty_input_writes_no_hour(spark, scratch):
    df = records(spark, [(1, "x", H1)]).drop("date").limit(0)
    docs = ix.write_index(df, scratch)
    assert docs.count() == 0
    assert "tokens" in docs.columns


def test_capped_files_and_append_keeps_copies(spark, scratch):
    df = records(spark, [(i, "same text", H1) for i in range(25)]).drop("date")
    ix.write_index(df, scratch, max_docs=10)
    counts = ix.file_counts(ix.read_docs(spark, scratch)).first()
    assert counts.n_docs == 25 and counts.n_files >= 3
    ix.write_index(df, scratch, max_docs=10)
    assert ix.read_docs(spark, scratch).count() == 50


def test_window_job_replaces_its_hours(spark, scratch):
    rows = [(i, f"w{i}", H1 + (i % 3) * 3600000) for i in range(9)]
    df = records(spark, rows)
    df = df.withColumn("date", F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd-HH"))
    start, end = H1, H1 + 2 * 3600000
    first = jobs.index_window(df, scratch, start=start, end=end).count()
    again = jobs.index_window(df, scratch, start=start, end=end).count()
    assert first == again == 6
    with pytest.raises(ValueError):
        jobs.index_window(df, scratch, start=start + 1, end=end)
    with pytest.raises(ValueError):
        jobs.index_window(df, scratch, start=end, end=start)


def test_search_indexed_equals_scan(spark, scratch):
    texts = ["coconut oil", "banana", "coconut", "mango coconut", "oil", None]
    df = records(spark, [(i, t, H1 + (i % 2) * 3600000) for i, t in enumerate(texts)]).drop("date")
    ix.write_index(df, scratch)
    pred = M.term_set(["coconut", "oil"])
    indexed = search.search_indexed(spark, scratch, pred, terms=["coconut", "oil"], start="2021-03-12-00", end="2021-03-12-05")
    docs = ix.read_docs(spark, scratch)
    scanned = search.search_timeline(docs, pred, start="2021-03-12-00", end="2021-03-12-05")
    assert sorted(r.post_id for r in indexed.collect()) == sorted(r.post_id for r in scanned.collect()) == [0, 2, 3, 4]


def test_audit_flags_missing_postings(spark, scratch):
    df = records(spark, [(1, "a b", H1), (2, "a b", H1), (3, "c", H1 + 3600000)]).drop("date")
    ix.write_index(df, scratch, postings=False)
    status = {r.date: r.status for r in ix.audit(spark, scratch).collect()}
    assert set(status.values()) == {"missing"}
    ix.rebuild_postings(spark, scratch, ix.read_docs(spark, scratch).select("date"))
    audit = ix.audit(spark, scratch).collect()
    assert {r.status for r in audit} == {"ok"}
    first = [r for r in audit if r.date == "2021-03-12-01"][0]
    assert first.n_docs == 2 and first.n_postings == 2


def test_load_bounds_are_open_closed(spark, scratch):
    df = records(spark, [(i, "abc", H1 + i * 3600000) for i in range(3)]).drop("date")
    ix.write_index(df, scratch)
    got = search.load_time_range(spark, scratch, start=H1 + 1800000, end=H1 + 2 * 3600000 + 600000)
    assert sorted(r.date for r in got.collect()) == ["2021-03-12-02", "2021-03-12-03"]
    with pytest.raises(FileNotFoundError):
        search.load_time_range(spark, scratch + "/missing", start=H1, end=H1)


def test_compact_index_in_place(spark, scratch):
    df = records(spark, [(i, f"t{i % 7}", H1 + (i % 2) * 3600000) for i in range(45)]).drop("date")
    ix.write_index(df, scratch, max_docs=4)
    before = sorted((r.post_id, r.text) for r in ix.read_docs(spark, scratch).collect())
    counts = {r.date: (r.n_docs, r.n_files) for r in ix.compact_index(spark, scratch, cap=10).collect()}
    assert counts == {"2021-03-12-01": (23, 3), "2021-03-12-02": (22, 3)}
    after = sorted((r.post_id, r.text) for r in ix.read_docs(spark, scratch).collect())
    assert after == before
    assert {r.status for r in ix.audit(spark, scratch).collect()} == {"ok"}


def test_to_documents_roles(spark):
    df = records(spark, [(7, "Hello World", H1, "2021-03-12-01")])
    docs = ix.to_documents(df, text_fields=["text"], keyword_fields=["author"], stored=["post_id"], as_text=["timestamp"])
    row = docs.first()
    assert docs.columns == ["post_id", "date", "text", "text_tokens", "author", "timestamp_text"]
    assert row.text_tokens == ["hello", "world"] and row.timestamp_text == str(H1) and row.author == "a"


def test_late_arrival_profile(spark):
    import datetime as dt

    utc = dt.timezone.utc
    hour_end = dt.datetime(2021, 3, 12, 2, tzinfo=utc)
    rows = [
        (1, "x", H1, "2021-03-12-01", None, None, None, None, 0, hour_end + dt.timedelta(minutes=5)),
        (2, "x", H1, "2021-03-12-01", None, None, None, None, 0, hour_end + dt.timedelta(hours=3)),
        (3, "x", H1, "2021-3-12-1", None, None, None, None, 0, hour_end + dt.timedelta(hours=9)),
    ]
    df = spark.createDataFrame([(r[0], "a", *r[1:]) for r in rows], POSTS_SCHEMA)
    got = jobs.late_arrival_profile(df).collect()
    assert [(r.date, r.n_records, r.n_late, r.max_lateness_ms) for r in got] == [("2021-03-12-01", 2, 1, 3 * 3600000)]


def test_export_keeps_schema_when_empty(spark, scratch):
    df = records(spark, [(1, "coconut", H1)]).drop("date")
    ix.write_index(df, scratch + "/idx")
    docs = ix.read_docs(spark, scratch + "/idx")
    out = search.export_hits(search.restore(docs.where(M.term("mango"))), scratch + "/out")
    assert out.count() == 0
    files = [f for f in os.listdir(scratch + "/out") if f.endswith(".parquet")]
    assert files
    assert spark.read.parquet(scratch + "/out").columns == ["post_id", "author", "text", "timestamp", "date"]
    hit = search.export_hits(search.restore(docs.where(M.term("coconut"))), scratch + "/out2")
    assert [r.post_id for r in hit.collect()] == [1]
    assert os.path.isdir(scratch + "/out2/date=2021-03-12-01")


def test_roles_saved_with_index(spark, scratch):
    df = records(spark, [(1, "abc", H1)]).drop("date")
    ix.write_index(df, scratch)
    assert ix.text_fields_of(spark, scratch) == ["text"]
    assert "tokens" in ix.load_schema(spark, scratch).fieldNames()


def test_appends_add_only_new_token_lists(spark, scratch):
    ix.write_index(records(spark, [(1, "coconut oil", H1), (2, "", H1)]).drop("date"), scratch)
    folder = f"{scratch}/postings/date=2021-03-12-01"
    old = {f for f in os.listdir(folder) if f.endswith(".parquet")}
    ix.write_index(records(spark, [(3, "Coconut OIL", H1), (4, "mango", H1)]).drop("date"), scratch)
    assert old < {f for f in os.listdir(folder) if f.endswith(".parquet")}
    assert sorted(r.term for r in ix.read_postings(spark, scratch).collect()) == ["coconut", "mango", "oil"]
    assert [r.status for r in ix.audit(spark, scratch).collect()] == ["ok"]


def test_bulk_writes_make_few_files(spark, scratch):
    ix.write_index(records(spark, [(i, f"t{i % 50}", H1) for i in range(5000)]).drop("date"), scratch)
    assert ix.file_counts(ix.read_docs(spark, scratch)).first().n_files < 5


def test_simple_conditions_reach_the_reader(spark, scratch):
    from hourglass.sources.feed import in_window

    records(spark, [(1, "x", H1)]).write.parquet(scratch + "/t")
    stored = spark.read.parquet(scratch + "/t")
    for condition, column in ((in_window(H1, H1 + 1), "timestamp"), (M.numeric_range("timestamp", 0, H1), "timestamp"), (M.boolean(must=[M.keyword("author", "a")]), "author")):
        hits = stored.where(condition)
        pushed = hits._jdf.queryExecution().executedPlan().toString().split("PushedFilters: [")[1]
        assert f"({column}," in pushed.split("]")[0] and hits.count() == 1


def test_busy_hour_is_posted_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(ix, "SORTED_TOGETHER", 100)
    texts = [f"b{i} a b{i}" for i in range(60)] * 2
    ix.write_index(records(spark, [(i, t, H1) for i, t in enumerate(texts)]).drop("date"), scratch)
    posted = ix.read_postings(spark, scratch)
    assert posted.select("_metadata.file_path").distinct().count() > 1
    found = sorted((r.term, r.positions) for r in posted.collect())
    assert found == sorted([("a", [1])] * 60 + [(f"b{i}", [0, 2]) for i in range(60)])
    assert [(r.n_doc_terms, r.status) for r in ix.audit(spark, scratch).collect()] == [(120, "ok")]
    posted.where("term <> 'b7'").unionByName(posted.where("term = 'b8'")).write.partitionBy("date").parquet(f"{scratch}/changed/postings")
    ix.read_docs(spark, scratch).write.partitionBy("date").parquet(f"{scratch}/changed/docs")
    ix._save_schema(spark, f"{scratch}/changed", ix.load_schema(spark, scratch))
    assert [(r.n_postings, r.status) for r in ix.audit(spark, f"{scratch}/changed").collect()] == [(120, "stale")]


def test_no_task_gets_more_postings_than_it_can_sort(monkeypatch):
    monkeypatch.setattr(ix, "SORTED_TOGETHER", 100)
    lengths = {"a": 30, "b": 60, "c": 20, "d": 250, "e": 90, "f": 10}
    shares, tasks = ix._shares(lengths, 2)
    assert shares == [("a", 0, 1), ("b", 0, 1), ("c", 1, 1), ("d", 2, 3), ("e", 5, 1), ("f", 5, 1)] and tasks == 6
    assert ix._shares({}, 2) == ([], 1)


def test_appended_postings_of_an_hour_go_to_one_file(spark, scratch):
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k) for k in settings}
    rows = [(i, f"word{i}", H1 + i % 2 * 3600000) for i in range(80)]
    ix.write_index(records(spark, rows[:40]).drop("date"), scratch)
    for k, v in settings.items():  # as for an hour with many records
        spark.conf.set(k, v)
    try:
        ix.write_index(records(spark, rows[20:]).drop("date"), scratch)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    files = ix.read_postings(spark, scratch).groupBy("date").agg(F.countDistinct("_metadata.file_path").alias("n"), F.count("*").alias("terms"))
    assert sorted((r.n, r.terms) for r in files.collect()) == [(2, 40), (2, 40)]
