"""Ready-to-run jobs over a folder of feed tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
feed tables as Parquet (``posts``, ``shard_docs``, ``search_requests``,
``index_windows``), runs one job of the library with fixed example
parameters, and returns a DataFrame.  Jobs that write take a fresh folder
under the session's shared checkpoint folder.  They serve as worked examples
and as the regression suite of the library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import matching as M
from hourglass.functions.hours import HOUR_KEY_FORMAT, HOUR_MS, hour_key, instant_to_millis, millis_to_instant, parse_hour
from hourglass.functions.text import TOKEN_PATTERN, tokens
from hourglass.operators import index as ix
from hourglass.operators import legacy, mentions, rank, search, threads, vocabulary
from hourglass.plans import jobs, requests, upkeep
from hourglass.session import new_work_dir
from hourglass.sources.feed import read_posts, split_valid, time_window, valid_rows
from hourglass.sources.legacy import read_shard_docs
from hourglass.sources.logs import read_index_windows, read_search_requests

UTC = dt.timezone.utc

# Example parameters.
COMMON_TERM = "velmora"
RARE_TERMS = ["tarnak", "quistal", "morel"]
RANK_TERMS = ["velmora", "ombra", "tarnak"]
BUSY_HOUR = "2026-02-10-11"
WINDOW_START = dt.datetime(2026, 2, 3, tzinfo=UTC)
WINDOW_END = dt.datetime(2026, 2, 4, tzinfo=UTC)
RANGE_START = dt.datetime(2026, 2, 3, 5, 30, tzinfo=UTC)
RANGE_END = dt.datetime(2026, 2, 5, 3, 10, tzinfo=UTC)
FIRST_HOUR, LAST_HOUR = "2026-02-03-00", "2026-02-05-23"
APPEND_CUTOFF = dt.datetime(2026, 2, 9, tzinfo=UTC)
JOB_WINDOW = (dt.datetime(2026, 2, 10, tzinfo=UTC), dt.datetime(2026, 2, 11, tzinfo=UTC))
FILE_CAP = 50
COMPACT_CAP = 100
FEED_ONLY_FROM = "2026-02-06-00"
BACKFILL_FROM = "2026-02-04-00"
PAGE = 10
REGEXP = "(un|ver|gr)[a-zä]+(heit|ly)"
RANGE_LO, RANGE_HI = "ve", "vf"
PASSAGE_TERMS, PASSAGE_WIDTH = ["ombra", "lesk"], 3
ERASED_AUTHORS = [" Dailyfeed_Relay ", "tovpelekk7500"]
EVENT_TEXT_FIELDS = ["event_type", "props"]
EVENT_CLAUSES = {"event_type": "click", "props": "9"}
EVENT_HOURS = ("2024-01-03-00", "2024-01-25-23")


def table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, table(tables_dir, "posts"))


def shard_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shard_docs(spark, table(tables_dir, "shard_docs"))


def feed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed's valid rows as index rows (tokens and key), computed lazily."""
    return ix.analyze(valid_rows(posts(spark, tables_dir)))


_FEED_INDEX: dict[tuple[str, str], str] = {}


def feed_index(spark: SparkSession, tables_dir: str) -> str:
    """Root of an hourly index of the feed, written once per session and folder."""
    key = (spark.sparkContext.applicationId, tables_dir)
    root = _FEED_INDEX.get(key)
    if root is None or not ix.path_exists(spark, f"{root}/{ix.SCHEMA_DIR}"):
        root = new_work_dir(spark, "feed-index")
        ix.write_index(valid_rows(posts(spark, tables_dir)), root)
        _FEED_INDEX[key] = root
    return root


def indexed_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed index's documents, with tokens as stored (nothing re-analyzed)."""
    return ix.read_docs(spark, feed_index(spark, tables_dir))


def _hits(docs: DataFrame, predicate) -> DataFrame:
    return search.restore(docs.where(predicate))


# ---- sources, writes and layout ---------------------------------------------------------------


def source_time_window(spark, tables_dir):
    """Feed rows of one day by event time, read with the explicit schema."""
    return time_window(posts(spark, tables_dir), WINDOW_START, WINDOW_END)


def index_write_hourly(spark, tables_dir):
    """Index the valid feed rows by hour and read the index back."""
    root = new_work_dir(spark, "index-write")
    docs = ix.write_index(valid_rows(posts(spark, tables_dir)), root)
    return docs.select(*jobs.INDEX_COLUMNS)


def index_append(spark, tables_dir):
    """Index rows that arrived before a cutoff, then append the rest."""
    root = new_work_dir(spark, "index-append")
    valid = valid_rows(posts(spark, tables_dir))
    cutoff = F.lit(APPEND_CUTOFF).cast("timestamp")
    ix.write_index(valid.where(F.col("ingest_ts") < cutoff), root)
    docs = ix.write_index(valid.where(F.col("ingest_ts") >= cutoff), root)
    return docs.select(*jobs.INDEX_COLUMNS)


def index_capped_files(spark, tables_dir):
    """Write the index with at most FILE_CAP documents per file; report files per hour."""
    root = new_work_dir(spark, "index-capped")
    docs = ix.write_index(valid_rows(posts(spark, tables_dir)), root, max_docs=FILE_CAP)
    return ix.file_counts(docs)


def index_compact(spark, tables_dir):
    """Take over the older index's documents, then repack each hour in place into ceil(n / COMPACT_CAP) files."""
    sd = shard_docs(spark, tables_dir)
    root = new_work_dir(spark, "older-index")
    ix.import_docs(sd, root)
    packed = ix.compact_index(spark, root, cap=COMPACT_CAP, order=["shard", "doc_no"])
    before = sd.groupBy("date").agg(F.countDistinct("shard").alias("shards_before"))
    return packed.join(before, "date").select(
        "date", "n_docs", "shards_before", F.col("n_files").alias("files_after")
    )


def index_file_sizes(spark, tables_dir):
    """Bytes and rows of every file of the feed index."""
    return ix.file_sizes(indexed_docs(spark, tables_dir))


def index_erase_author(spark, tables_dir):
    """Index the feed, then erase all that two accounts wrote, however their handles are spelt."""
    root = new_work_dir(spark, "erase")
    ix.write_index(valid_rows(posts(spark, tables_dir)), root)
    return upkeep.erase_authors(spark, root, ERASED_AUTHORS)


def index_fill_gaps(spark, tables_dir):
    """Migrate the older index, then append the feed records that its hours lack."""
    root = new_work_dir(spark, "fill-gaps")
    ix.write_index(legacy.migrate(shard_docs(spark, tables_dir))[0].drop("tokens"), root)
    return upkeep.fill_gaps(posts(spark, tables_dir), root)


def index_repair_hours(spark, tables_dir):
    """Index the feed under the hours it was sent with, then refile all that belongs elsewhere."""
    root = new_work_dir(spark, "repair")
    valid, rejected = split_valid(posts(spark, tables_dir))
    jobs._quarantine(rejected, root, "feed")
    ix.write_index(valid, root)
    return upkeep.repair_hours(spark, root, "feed")


def legacy_index_dedupe(spark, tables_dir):
    """Migrate the older index, then keep each of its records once."""
    root = new_work_dir(spark, "dedupe")
    ix.write_index(legacy.migrate(shard_docs(spark, tables_dir))[0].drop("tokens"), root)
    return upkeep.drop_copies(spark, root).select("date", "timestamp", "text", "post_id", "author")


def reindex_plan(spark, tables_dir):
    """Hours whose last launch missed records that arrived after it."""
    return upkeep.rerun_plan(posts(spark, tables_dir), read_index_windows(spark, table(tables_dir, "index_windows")))


def index_catalog(spark, tables_dir):
    """Hours of the older index with shard and document counts."""
    return ix.shard_catalog(shard_docs(spark, tables_dir))


def index_postings(spark, tables_dir):
    """Record-level postings written by hour, sorted by term, read back."""
    path = new_work_dir(spark, "record-postings")
    return ix.write_record_postings(ix.record_postings(indexed_docs(spark, tables_dir)), path)


def load_time_range(spark, tables_dir):
    """Raw indexed records of the hours after RANGE_START up to RANGE_END."""
    return search.load_time_range(spark, feed_index(spark, tables_dir), start=RANGE_START, end=RANGE_END)


def doc_project(spark, tables_dir):
    """Records as documents: text tokens, the author keyword, timestamp as digits."""
    docs = ix.to_documents(
        valid_rows(posts(spark, tables_dir)),
        text_fields=["text"],
        keyword_fields=["author"],
        stored=["post_id", "timestamp", "text"],
        as_text=["timestamp"],
    )
    return docs.select("post_id", "timestamp", "date", "text", "text_tokens", "author", "timestamp_text")


def doc_restore(spark, tables_dir):
    """Typed records from the older index's stored fields."""
    return legacy.restored_records(shard_docs(spark, tables_dir))


def index_window_job(spark, tables_dir):
    """Index one day window (run twice: the rerun changes nothing)."""
    root = new_work_dir(spark, "window-job")
    p = posts(spark, tables_dir)
    jobs.index_window(p, root, start=JOB_WINDOW[0], end=JOB_WINDOW[1], max_doc=100)
    return jobs.index_window(p, root, start=JOB_WINDOW[0], end=JOB_WINDOW[1], max_doc=100)


def index_backfill(spark, tables_dir):
    """Index hours since BACKFILL_FROM that the older index does not hold."""
    root = new_work_dir(spark, "backfill")
    held = shard_docs(spark, tables_dir).select("date")
    return jobs.index_backfill(posts(spark, tables_dir), root, held, start=BACKFILL_FROM)


def index_schedule_replay(spark, tables_dir):
    """The index left by the launch log of hourly indexing jobs."""
    root = new_work_dir(spark, "replay")
    windows = read_index_windows(spark, table(tables_dir, "index_windows"))
    return jobs.replay_launches(posts(spark, tables_dir), windows, root)


def index_late_append(spark, tables_dir):
    """Index on-time rows, then append rows that came more than an hour late."""
    root = new_work_dir(spark, "late")
    p = posts(spark, tables_dir)
    late_ids = jobs.late_rows(p).select("post_id").distinct()
    on_time = valid_rows(p).join(late_ids, "post_id", "left_anti")
    ix.write_index(on_time, root)
    return jobs.append_late(p, root)


def late_arrival_profile(spark, tables_dir):
    """Per hour of the feed: records, late records (over an hour) and worst lateness."""
    return jobs.late_arrival_profile(posts(spark, tables_dir))


def legacy_index_migrate(spark, tables_dir):
    """Older documents as typed records, filed by their own hour in a new index."""
    root = new_work_dir(spark, "migrate")
    good, bad = legacy.migrate(shard_docs(spark, tables_dir))
    jobs._quarantine(bad, root, "legacy")
    docs = ix.write_index(good.drop("tokens"), root)
    return docs.select("shard", "doc_no", "text", "timestamp", "post_id", "author", "date", "tokens")


def search_export(spark, tables_dir):
    """Hits of COMMON_TERM in FIRST_HOUR..LAST_HOUR, written by hour."""
    hits = search.search_timeline(
        indexed_docs(spark, tables_dir), M.term(COMMON_TERM), start=FIRST_HOUR, end=LAST_HOUR
    )
    return search.export_hits(search.restore(hits), new_work_dir(spark, "export"))


def partition_path(spark, tables_dir):
    """Per hour folder of the feed index: its name and the rows found there."""
    docs = indexed_docs(spark, tables_dir)
    located = ix.hour_of_location(F.col("_metadata.file_path"))
    return docs.groupBy("date").agg(
        F.count_if(located == F.col("date")).alias("n_rows")
    ).select("date", ix.folder_of(F.col("date")).alias("folder"), "n_rows")


def index_audit(spark, tables_dir):
    """Index the whole feed as one window, then check that every hour's postings agree with its documents."""
    root = new_work_dir(spark, "audit")
    p = posts(spark, tables_dir)
    first, last = p.agg(F.min("timestamp"), F.max("timestamp")).first()
    jobs.index_window(p, root, start=first // HOUR_MS * HOUR_MS, end=(last // HOUR_MS + 1) * HOUR_MS)
    return ix.audit(spark, root)


# ---- searches -----------------------------------------------------------------------------------


def search_hour(spark, tables_dir):
    docs = indexed_docs(spark, tables_dir)
    return search.restore(search.search_hour(docs, M.term(COMMON_TERM), hour=BUSY_HOUR))


def search_timeline(spark, tables_dir):
    docs = indexed_docs(spark, tables_dir)
    return search.restore(
        search.search_timeline(docs, M.term(COMMON_TERM), start=RANGE_START, end=RANGE_END)
    )


def search_drain(spark, tables_dir):
    """All hits of a very common term: no page size limits the result."""
    return _hits(indexed_docs(spark, tables_dir), M.term("the"))


def search_indexed(spark, tables_dir):
    root = feed_index(spark, tables_dir)
    hits = search.search_indexed(
        spark, root, M.term_set(RARE_TERMS), terms=RARE_TERMS, start=FIRST_HOUR, end="2026-02-09-23"
    )
    return search.restore(hits)


def search_passages(spark, tables_dir):
    """Every place where a phrase occurs in FIRST_HOUR..LAST_HOUR, with the words around it."""
    docs = indexed_docs(spark, tables_dir)
    return mentions.passages(docs, PASSAGE_TERMS, width=PASSAGE_WIDTH, start=FIRST_HOUR, end=LAST_HOUR)


def name_list_scan(spark, tables_dir):
    """Which records mention which of all authors."""
    docs = indexed_docs(spark, tables_dir)
    return mentions.names_mentioned(docs, mentions.names_of(docs, "author"))


def search_threads(spark, tables_dir):
    """Every reply thread in which a rare word occurs, whole."""
    found = threads.threads_with(indexed_docs(spark, tables_dir), M.term(RARE_TERMS[0]))
    return found.select("thread_id", "post_id", "reply_to", "author", "text", "timestamp", "date", "is_hit")


def event_log_search(spark, tables_dir):
    """Events of one type whose properties hold a word, from an index of the event log in its own shape.

    Events without a time can't be filed and go to the quarantine.
    """
    events = spark.read.parquet(table(tables_dir, "events"))
    root = new_work_dir(spark, "event-index")
    jobs._quarantine(events.where("ts IS NULL"), root, "events")
    filed = events.where("ts IS NOT NULL").withColumn("date", F.date_format("ts", HOUR_KEY_FORMAT))
    ix.write_index(filed, root, text_fields=EVENT_TEXT_FIELDS)
    clauses = M.boolean(must=[M.term(t, field) for field, t in EVENT_CLAUSES.items()])
    hits = search.search_indexed(spark, root, clauses, terms={field: [t] for field, t in EVENT_CLAUSES.items()}, start=EVENT_HOURS[0], end=EVENT_HOURS[1])
    return ix.stored_records(hits, EVENT_TEXT_FIELDS)


def match_all(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.match_all())


def match_none(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.match_none())


def match_term(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.term(COMMON_TERM))


def match_keyword(spark, tables_dir):
    docs = indexed_docs(spark, tables_dir)
    return _hits(docs, M.keyword("author", "dailyfeed_relay"))


def match_bool(spark, tables_dir):
    docs = indexed_docs(spark, tables_dir)
    inner = M.boolean(should=[M.term("ombra"), M.term("lesk")], must_not=[M.term("tarnak")])
    return _hits(
        docs,
        M.boolean(
            must=[M.term(COMMON_TERM)], filter=[inner], should=[M.term("the")], must_not=[M.term("morrel")]
        ),
    )


def match_min_should(spark, tables_dir):
    terms = ["velmora", "ombra", "lesk", "tarnak"]
    return _hits(indexed_docs(spark, tables_dir), M.min_should_match([M.term(t) for t in terms], 2))


def match_term_set(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.term_set(RARE_TERMS))


def match_phrase(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.phrase(["ombra", "lesk"]))


def match_phrase_slop(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.phrase_slop(["lesk", "ombra"], 2))


def match_multi_phrase(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.multi_phrase([["ombra", "five"], ["lesk", "stories"]]))


def match_prefix(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.prefix("velm"))


def match_wildcard(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.wildcard("v?l*a"))


def match_regexp(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.regexp(REGEXP))


def match_fuzzy(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.fuzzy("morrel", 1, 0))


def match_fuzzy_transpositions(spark, tables_dir):
    """Swap-aware fuzzy match: expand over distinct terms, then join back."""
    docs = indexed_docs(spark, tables_dir)
    postings = _index_postings(spark, tables_dir)
    terms = vocabulary.distinct_terms(docs, postings)
    near = vocabulary.fuzzy_terms(terms, "mroel", 1, 0, transpositions=True)
    return search.restore(vocabulary.term_matches(docs, near, postings))


def match_term_range(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.term_range(RANGE_LO, RANGE_HI, True, False))


def match_numeric(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.numeric_range("likes", 10, 50))


def match_exists(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.exists("reply_to"))


def match_span_near(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.span_near([["ombra"], ["stories", "today"]], 2, True, exclude="five"))


def match_span_first(spark, tables_dir):
    return _hits(indexed_docs(spark, tables_dir), M.span_first([COMMON_TERM], n=5))


def match_custom(spark, tables_dir):
    custom = M.custom((F.size("tokens") > 30) & (F.col("likes") >= 5))
    return _hits(indexed_docs(spark, tables_dir), M.boolean(must=[custom], must_not=[M.term(COMMON_TERM)]))


# ---- ranking and paging ---------------------------------------------------------------------------


def _records(spark, tables_dir):
    return rank.ranking_records(indexed_docs(spark, tables_dir))


def rank_bm25(spark, tables_dir):
    return rank.bm25(_records(spark, tables_dir), RANK_TERMS)


def rank_boost(spark, tables_dir):
    return rank.bm25(_records(spark, tables_dir), RANK_TERMS, boosts=[2.0, 0.5, 1.5])


def rank_constant(spark, tables_dir):
    return rank.constant(_records(spark, tables_dir), [("velmora", 1.0), ("ombra", 2.5), ("tarnak", 1.0)])


def rank_dismax(spark, tables_dir):
    return rank.dismax(_records(spark, tables_dir), RANK_TERMS, 0.3)


def rank_synonym(spark, tables_dir):
    return rank.synonym(_records(spark, tables_dir), ["morrel", "morel", "morrell", "mörrel"])


def search_top_k(spark, tables_dir):
    return rank.top_k(rank_bm25(spark, tables_dir), PAGE)


def search_after(spark, tables_dir):
    """The second page: the cursor is the last row of the first page."""
    scored = rank_bm25(spark, tables_dir)
    first = rank.top_k(scored, PAGE).orderBy("rank").collect()  # one page
    last = first[-1] if first else {"score": 0.0, "post_id": 0}  # nothing matches: the next page is empty too
    return rank.search_after(scored, PAGE, (last["score"], last["post_id"]))


def rank_query(spark, tables_dir):
    """Records on one word, ranked by a phrase, by two rarer words in a nested query, and by a prefix."""
    nested = rank.Query(must=[rank.term_clause("the", 0.5)], should=[rank.term_clause("tarnak"), rank.term_clause("ombra", 1.5)], boost=3.0)
    query = rank.Query(
        must=[rank.term_clause(COMMON_TERM)],
        filter=[rank.constant_clause(M.numeric_range("likes", 0, 500), 1.0)],
        should=[rank.phrase_clause(["ombra", "lesk"], 2.0), nested, rank.constant_clause(M.prefix("quis"), 0.25)],
        must_not=[rank.term_clause("morrel")],
    )
    return rank.ranked(_records(spark, tables_dir), query)


def search_page_walk(spark, tables_dir):
    return rank.page_walk(rank_bm25(spark, tables_dir), PAGE)


# ---- functions ------------------------------------------------------------------------------------


def analyze_text(spark, tables_dir):
    recs = posts(spark, tables_dir).dropDuplicates(["post_id"])
    t = tokens("text")
    return recs.select("post_id", t.alias("tokens"), F.size(t).cast("int").alias("n_tokens"))


def hour_key_query(spark, tables_dir):
    recs = posts(spark, tables_dir).where(F.col("timestamp").isNotNull()).dropDuplicates(["post_id"])
    return recs.select("post_id", "timestamp", hour_key("timestamp").alias("hour_key"))


def hour_key_parse(spark, tables_dir):
    recs = posts(spark, tables_dir).dropDuplicates(["post_id"])
    return recs.select("post_id", "date", parse_hour("date").alias("hour_start"))


def epoch_millis(spark, tables_dir):
    recs = posts(spark, tables_dir).dropDuplicates(["post_id"])
    return recs.select(
        "post_id",
        millis_to_instant("timestamp").alias("event_time"),
        instant_to_millis("ingest_ts").alias("ingest_ms"),
    )


def hour_key_check(spark, tables_dir):
    return jobs.hour_key_problems(posts(spark, tables_dir), new_work_dir(spark, "hour-check"))


# ---- vocabulary and reports ----------------------------------------------------------------------


def term_dictionary(spark, tables_dir):
    return vocabulary.term_dictionary(indexed_docs(spark, tables_dir))


def term_bursts(spark, tables_dir):
    return vocabulary.term_bursts(indexed_docs(spark, tables_dir))


def fuzzy_term_expansion(spark, tables_dir):
    docs = indexed_docs(spark, tables_dir)
    near = vocabulary.fuzzy_terms(vocabulary.distinct_terms(docs), "morrel", 2, 0)
    dfs = vocabulary.record_terms(docs).join(near.select("term"), "term", "left_semi").groupBy("term").agg(
        F.count(F.lit(1)).alias("df")
    )
    return near.join(dfs, "term").select("term", "distance", "df")


def approx_distinct_terms(spark, tables_dir):
    return vocabulary.approx_distinct_terms(indexed_docs(spark, tables_dir))


def union_hits(spark, tables_dir):
    """Hits of COMMON_TERM in the older index and in the feed from FEED_ONLY_FROM."""
    old = legacy.restore(shard_docs(spark, tables_dir)).where(F.col("timestamp").isNotNull())
    old = old.withColumn("tokens", tokens("text")).where(M.term(COMMON_TERM)).select(
        F.lit("legacy").alias("source"), "post_id", "text", "timestamp", F.col("own_hour").alias("date")
    )
    new = indexed_docs(spark, tables_dir).where(
        (F.col("date") >= F.lit(FEED_ONLY_FROM)) & M.term(COMMON_TERM)
    ).select(F.lit("feed").alias("source"), "post_id", "text", "timestamp", "date")
    return search.union_hits(old, new)


def index_coverage(spark, tables_dir):
    return jobs.coverage(posts(spark, tables_dir), shard_docs(spark, tables_dir))


def hits_per_hour(spark, tables_dir):
    return search.hits_per_hour(
        indexed_docs(spark, tables_dir), M.term(COMMON_TERM), start="2026-02-10-00", end="2026-02-10-23"
    )


def legacy_misfiled_docs(spark, tables_dir):
    return legacy.misfiled(shard_docs(spark, tables_dir))


def legacy_duplicate_docs(spark, tables_dir):
    return legacy.duplicates(shard_docs(spark, tables_dir))


def index_consolidate(spark, tables_dir):
    root = new_work_dir(spark, "consolidate")
    return jobs.consolidate(posts(spark, tables_dir), shard_docs(spark, tables_dir), root)


# ---- request logs ---------------------------------------------------------------------------------


def _requests(spark, tables_dir):
    return read_search_requests(spark, table(tables_dir, "search_requests"))


def _index_postings(spark, tables_dir):
    return ix.read_postings(spark, feed_index(spark, tables_dir))


def batch_search_requests(spark, tables_dir):
    """Every hit of every accepted request in the log, through the feed index.

    Rejected requests are written with their reason to a quarantine folder.
    """
    reqs = _requests(spark, tables_dir)
    _, rejected = requests.split_requests(reqs)
    jobs._quarantine(rejected, new_work_dir(spark, "requests"), "rejected")
    return _request_hits(spark, tables_dir, reqs)


def _request_hits(spark, tables_dir, reqs, columns=("post_id", "date")):
    docs, postings = indexed_docs(spark, tables_dir), _index_postings(spark, tables_dir)
    return requests.in_batches(reqs, lambda part: requests.match(docs, requests.collect_accepted(part), columns, postings=postings))


def request_facets(spark, tables_dir):
    """Authors, tags, languages, clients and hours of every request's hits."""
    return requests.facets(_request_hits(spark, tables_dir, _requests(spark, tables_dir), (*requests.FACETS, "hashtags")))


def request_hit_counts(spark, tables_dir):
    reqs = _requests(spark, tables_dir)
    return requests.hit_counts(reqs, _request_hits(spark, tables_dir, reqs))


def request_explain(spark, tables_dir):
    """The hours that each request of the log scans, and the terms its pattern stands for."""
    docs, postings = indexed_docs(spark, tables_dir), _index_postings(spark, tables_dir)
    return requests.in_batches(_requests(spark, tables_dir), lambda part: requests.explain(docs, part, postings))


def request_top_k(spark, tables_dir):
    """The first ranked page of every accepted request in the log."""
    docs, postings = indexed_docs(spark, tables_dir), _index_postings(spark, tables_dir)
    sized = docs.withColumn("_dl", F.size("tokens"))

    def pages(part):
        accepted = requests.collect_accepted(part)
        hits = requests.match(sized, accepted, columns=("post_id", "date", "_key", "_dl"), postings=postings)
        return requests.first_pages(docs, part, accepted, hits, postings)

    return requests.in_batches(_requests(spark, tables_dir), pages)


# ---- reference SQL ------------------------------------------------------------------------------
#
# DuckDB statements stating what each query above returns, over the same
# tables registered as views under their names.  They restate the rules
# (validity, tokens, hour keys) independently of the Spark code, and tests
# compare both.  Queries whose result is not fixed (file layout, estimates)
# or that need a character-level edit distance have none.

# The analyzer's pattern as a SQL string literal body (quotes doubled).
_PATTERN_SQL = TOKEN_PATTERN.replace("'", "''")
_TOKENS_SQL = f"regexp_extract_all(lower(coalesce(text, '')), '{_PATTERN_SQL}')"
_VALID_SQL = (
    "\"timestamp\" IS NOT NULL AND \"date\" IS NOT NULL"
    " AND regexp_full_match(\"date\", '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')"
    " AND try_strptime(\"date\", '%Y-%m-%d-%H') IS NOT NULL"
)
_DOCS_SQL = f"(SELECT *, {_TOKENS_SQL} AS tokens FROM posts WHERE {_VALID_SQL})"
_HIT_COLS = 'post_id, author, text, "timestamp", "date"'
_HOUR_SQL = "strftime(make_timestamp({c} * 1000), '%Y-%m-%d-%H')"


def _has(term: str) -> str:
    return f"list_contains(tokens, '{term}')"


def _hits_sql(where: str) -> str:
    return f"SELECT {_HIT_COLS} FROM {_DOCS_SQL} d WHERE {where}"


def _ms(t: dt.datetime) -> int:
    return int(t.timestamp() * 1000)


_RESTORED_SQL = (
    "(SELECT shard, \"date\", doc_no,"
    " list_filter(fields, lambda f: f.name = 'text')[1].value AS text,"
    " CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'timestamp')[1].value, '-?[0-9]+')"
    " THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'timestamp')[1].value AS BIGINT) END AS \"timestamp\","
    " CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'post_id')[1].value, '-?[0-9]+')"
    " THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'post_id')[1].value AS BIGINT) END AS post_id,"
    " list_filter(fields, lambda f: f.name = 'author')[1].value AS author"
    " FROM shard_docs)"
)

_INDEX_ROWS_SQL = f'SELECT post_id, "date", "timestamp", text, tokens FROM {_DOCS_SQL} d'

SOURCE_TIME_WINDOW_SQL = (
    f'SELECT * FROM posts WHERE "timestamp" >= {_ms(WINDOW_START)} AND "timestamp" < {_ms(WINDOW_END)}'
)
INDEX_WRITE_HOURLY_SQL = _INDEX_ROWS_SQL
INDEX_APPEND_SQL = _INDEX_ROWS_SQL
INDEX_STREAM_SQL = _INDEX_ROWS_SQL
INDEX_COMPACT_SQL = (
    'SELECT "date", count(*) AS n_docs, count(DISTINCT shard) AS shards_before,'
    f" CAST(ceil(count(*) / {COMPACT_CAP}) AS BIGINT) AS files_after FROM shard_docs GROUP BY \"date\""
)
INDEX_CATALOG_SQL = (
    'WITH s AS (SELECT "date", shard, count(*) AS n FROM shard_docs GROUP BY ALL)'
    ' SELECT "date", count(*) AS n_shards, sum(n)::BIGINT AS n_docs, max(n) AS max_shard_docs,'
    ' count(*) FILTER (WHERE n > 1000) AS over_cap FROM s GROUP BY "date"'
)
INDEX_POSTINGS_SQL = (
    f'WITH d AS (SELECT DISTINCT post_id, "date", tokens FROM {_DOCS_SQL} x),'
    ' u AS (SELECT "date", post_id, unnest(tokens) AS term, unnest(range(len(tokens))) AS pos FROM d)'
    " SELECT \"date\", 'text' AS field, term, post_id, CAST(list_sort(list(DISTINCT pos)) AS INTEGER[]) AS positions"
    " FROM u GROUP BY ALL"
)
LOAD_TIME_RANGE_SQL = (
    f"SELECT {_HIT_COLS} FROM {_DOCS_SQL} d WHERE \"date\" > '2026-02-03-05' AND \"date\" <= '2026-02-05-03'"
)
DOC_PROJECT_SQL = (
    f'SELECT post_id, "timestamp", "date", text, tokens AS text_tokens, author,'
    f' CAST("timestamp" AS VARCHAR) AS timestamp_text FROM {_DOCS_SQL} d'
)
DOC_RESTORE_SQL = (
    f'SELECT shard, doc_no, text, "timestamp", {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} AS "date"'
    f" FROM {_RESTORED_SQL} r"
)
INDEX_WINDOW_JOB_SQL = (
    f'{_INDEX_ROWS_SQL} WHERE "timestamp" >= {_ms(JOB_WINDOW[0])} AND "timestamp" < {_ms(JOB_WINDOW[1])}'
    " AND \"date\" BETWEEN '2026-02-10-00' AND '2026-02-10-23'"
)
INDEX_BACKFILL_SQL = (
    f"{_INDEX_ROWS_SQL} WHERE \"date\" >= '{BACKFILL_FROM}'"
    ' AND "date" NOT IN (SELECT DISTINCT "date" FROM shard_docs)'
)
INDEX_SCHEDULE_REPLAY_SQL = (
    "WITH ok AS (SELECT * FROM index_windows WHERE calc_start % 3600000 = 0 AND calc_end % 3600000 = 0"
    " AND calc_start < calc_end),"
    " h AS (SELECT window_id, launched_ts, calc_start, calc_end,"
    " unnest(generate_series(calc_start, calc_end - 3600000, 3600000)) AS hms FROM ok),"
    f" hk AS (SELECT *, {_HOUR_SQL.format(c='hms')} AS hour FROM h),"
    " last AS (SELECT * FROM hk QUALIFY row_number() OVER (PARTITION BY hour ORDER BY launched_ts DESC, window_id DESC) = 1)"
    f' SELECT l.window_id, d.post_id, d."date", d."timestamp", d.text FROM {_DOCS_SQL} d'
    ' JOIN last l ON d."date" = l.hour AND d."timestamp" >= l.calc_start AND d."timestamp" < l.calc_end'
)
INDEX_LATE_APPEND_SQL = (
    'WITH d AS (SELECT post_id, "date", "timestamp", ingest_ts,'
    " epoch_us(ingest_ts) // 1000 - (epoch_ms(strptime(\"date\", '%Y-%m-%d-%H')) + 3600000) AS lateness_ms"
    f" FROM posts WHERE {_VALID_SQL}) SELECT * FROM d WHERE lateness_ms > 3600000"
)
LATE_ARRIVAL_PROFILE_SQL = (
    'WITH d AS (SELECT "date", epoch_us(ingest_ts) // 1000'
    " - (epoch_ms(strptime(\"date\", '%Y-%m-%d-%H')) + 3600000) AS lateness"
    f" FROM posts WHERE {_VALID_SQL})"
    ' SELECT "date", count(*) AS n_records, count(*) FILTER (WHERE lateness > 3600000) AS n_late,'
    ' max(greatest(lateness, 0)) AS max_lateness_ms FROM d GROUP BY "date"'
)
LEGACY_INDEX_MIGRATE_SQL = (
    "SELECT shard, doc_no, text, \"timestamp\", post_id, author,"
    f' {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} AS "date", {_TOKENS_SQL} AS tokens'
    f' FROM {_RESTORED_SQL} r WHERE "timestamp" IS NOT NULL'
)
SEARCH_EXPORT_SQL = _hits_sql(f"\"date\" BETWEEN '{FIRST_HOUR}' AND '{LAST_HOUR}' AND {_has(COMMON_TERM)}")
SEARCH_HOUR_SQL = _hits_sql(f"\"date\" = '{BUSY_HOUR}' AND {_has(COMMON_TERM)}")
SEARCH_TIMELINE_SQL = _hits_sql(f"\"date\" BETWEEN '2026-02-03-05' AND '2026-02-05-03' AND {_has(COMMON_TERM)}")
SEARCH_DRAIN_SQL = _hits_sql(_has("the"))
SEARCH_INDEXED_SQL = _hits_sql(
    f"\"date\" BETWEEN '{FIRST_HOUR}' AND '2026-02-09-23' AND list_has_any(tokens, {RARE_TERMS!r})"
)
MATCH_ALL_SQL = _hits_sql("true")
MATCH_NONE_SQL = _hits_sql("false")
MATCH_TERM_SQL = _hits_sql(_has(COMMON_TERM))
MATCH_KEYWORD_SQL = _hits_sql("author = 'dailyfeed_relay'")
MATCH_BOOL_SQL = _hits_sql(
    f"{_has(COMMON_TERM)} AND ({_has('ombra')} OR {_has('lesk')}) AND NOT {_has('tarnak')} AND NOT {_has('morrel')}"
)
MATCH_MIN_SHOULD_SQL = _hits_sql(
    " + ".join(f"CAST({_has(t)} AS INTEGER)" for t in ["velmora", "ombra", "lesk", "tarnak"]) + " >= 2"
)
MATCH_TERM_SET_SQL = _hits_sql(f"list_has_any(tokens, {RARE_TERMS!r})")
_POS = "range(1, len(tokens) + 1)"
MATCH_PHRASE_SQL = _hits_sql(
    f"len(list_filter({_POS}, lambda i: tokens[i] = 'ombra' AND tokens[i + 1] = 'lesk')) > 0"
)
MATCH_PHRASE_SLOP_SQL = (
    f"WITH p AS (SELECT *, list_filter({_POS}, lambda i: tokens[i] = 'lesk') AS pa,"
    f" list_filter({_POS}, lambda i: tokens[i] = 'ombra') AS pb FROM {_DOCS_SQL} d)"
    f" SELECT {_HIT_COLS} FROM p WHERE len(list_filter(pa, lambda i: len(list_filter(pb,"
    " lambda j: abs((i - 1) - (j - 2)) <= 2)) > 0)) > 0"
)
MATCH_MULTI_PHRASE_SQL = _hits_sql(
    f"len(list_filter({_POS}, lambda i: tokens[i] IN ('ombra', 'five') AND tokens[i + 1] IN ('lesk', 'stories'))) > 0"
)
MATCH_PREFIX_SQL = _hits_sql("len(list_filter(tokens, lambda x: starts_with(x, 'velm'))) > 0")
MATCH_WILDCARD_SQL = _hits_sql("len(list_filter(tokens, lambda x: regexp_full_match(x, 'v.l.*a'))) > 0")
MATCH_REGEXP_SQL = _hits_sql(f"len(list_filter(tokens, lambda x: regexp_full_match(x, '{REGEXP}'))) > 0")
MATCH_TERM_RANGE_SQL = _hits_sql(
    f"len(list_filter(tokens, lambda x: x >= '{RANGE_LO}' AND x < '{RANGE_HI}')) > 0"
)
MATCH_NUMERIC_SQL = _hits_sql("likes BETWEEN 10 AND 50")
MATCH_EXISTS_SQL = _hits_sql("reply_to IS NOT NULL")
MATCH_SPAN_NEAR_SQL = (
    f"WITH p AS (SELECT *, list_filter({_POS}, lambda i: tokens[i] = 'ombra') AS pa,"
    f" list_filter({_POS}, lambda i: tokens[i] IN ('stories', 'today')) AS pb,"
    f" list_filter({_POS}, lambda i: tokens[i] = 'five') AS px FROM {_DOCS_SQL} d)"
    f" SELECT {_HIT_COLS} FROM p WHERE len(list_filter(pa, lambda i: len(list_filter(pb,"
    " lambda j: j > i AND (j - i + 1) - 2 <= 2"
    " AND len(list_filter(px, lambda k: k >= i AND k <= j)) = 0)) > 0)) > 0"
)
MATCH_SPAN_FIRST_SQL = _hits_sql(f"list_contains(tokens[1:5], '{COMMON_TERM}')")
MATCH_CUSTOM_SQL = _hits_sql(f"len(tokens) > 30 AND likes >= 5 AND NOT {_has(COMMON_TERM)}")

_RECORDS_SQL = f"(SELECT DISTINCT post_id, tokens FROM {_DOCS_SQL} x)"
_STATS_SQL = (
    f"(SELECT count(*) FILTER (WHERE len(tokens) > 0) AS n, sum(len(tokens)) AS l FROM {_RECORDS_SQL} r)"
)


def _bm25_sql(terms: list[str], boosts: list[float] | None = None) -> str:
    boosts = boosts or [1.0] * len(terms)
    parts = []
    for t, b in zip(terms, boosts):
        tf = f"len(list_filter(r.tokens, lambda x: x = '{t}'))"
        df = f"(SELECT count(*) FROM {_RECORDS_SQL} q WHERE list_contains(q.tokens, '{t}'))"
        idf = f"ln(1 + (s.n - {df} + 0.5) / ({df} + 0.5))"
        norm = "(1 - 0.75 + 0.75 * len(r.tokens) / (s.l / s.n))"
        parts.append(f"CASE WHEN {tf} > 0 THEN {b} * {idf} * {tf} / ({tf} + 1.2 * {norm}) ELSE 0 END")
    return (
        f"SELECT r.post_id, round({' + '.join(parts)}, 6) AS score FROM {_RECORDS_SQL} r, {_STATS_SQL} s"
        f" WHERE list_has_any(r.tokens, {list(terms)!r})"
    )


RANK_BM25_SQL = _bm25_sql(RANK_TERMS)
RANK_BOOST_SQL = _bm25_sql(RANK_TERMS, [2.0, 0.5, 1.5])
RANK_CONSTANT_SQL = (
    "SELECT post_id, round(CASE WHEN list_contains(tokens, 'velmora') THEN 1.0 ELSE 0 END"
    " + CASE WHEN list_contains(tokens, 'ombra') THEN 2.5 ELSE 0 END"
    " + CASE WHEN list_contains(tokens, 'tarnak') THEN 1.0 ELSE 0 END, 6) AS score"
    f" FROM {_RECORDS_SQL} r WHERE list_has_any(tokens, {RANK_TERMS!r})"
)
_TERM_TF_SQL = "len(list_filter(r.tokens, lambda x: x = '{}'))"


def _clause_sql(terms: list[str], tf: str, boost: float) -> str:
    dfs = [f"(SELECT count(*) FROM {_RECORDS_SQL} q WHERE list_contains(q.tokens, '{t}'))" for t in terms]
    idf = " + ".join(f"ln(1 + (s.n - {df} + 0.5) / ({df} + 0.5))" for df in dfs)
    return f"CASE WHEN {tf} > 0 THEN {boost} * ({idf}) * {tf} / ({tf} + 1.2 * (0.25 + 0.75 * len(r.tokens) / (s.l / s.n))) ELSE 0 END"


def _terms_sql(**boosts: float) -> str:
    return " + ".join(_clause_sql([t], _TERM_TF_SQL.format(t), b) for t, b in boosts.items())


_PHRASE_TF_SQL = "len(list_filter(range(1, len(r.tokens) + 1), lambda i: r.tokens[i] = 'ombra' AND r.tokens[i + 1] = 'lesk'))"
RANK_QUERY_SQL = (
    f"SELECT r.post_id, round({_terms_sql(velmora=1.0)} + {_clause_sql(['ombra', 'lesk'], _PHRASE_TF_SQL, 2.0)}"
    f" + CASE WHEN list_contains(r.tokens, 'the') THEN 3.0 * ({_terms_sql(the=0.5, tarnak=1.0, ombra=1.5)}) ELSE 0 END"
    " + CASE WHEN len(list_filter(r.tokens, lambda x: starts_with(x, 'quis'))) > 0 THEN 0.25 ELSE 0 END, 6) AS score"
    f" FROM (SELECT DISTINCT post_id, tokens, likes FROM {_DOCS_SQL} x) r, {_STATS_SQL} s"
    " WHERE list_contains(r.tokens, 'velmora') AND likes BETWEEN 0 AND 500 AND NOT list_contains(r.tokens, 'morrel')"
)
SEARCH_TOP_K_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY score DESC, post_id) AS INTEGER) AS rank, post_id, score"
    f" FROM ({RANK_BM25_SQL}) ORDER BY score DESC, post_id LIMIT {PAGE}"
)
SEARCH_AFTER_SQL = (
    f"SELECT CAST(rn - {PAGE} AS INTEGER) AS rank, post_id, score FROM (SELECT *, row_number() OVER"
    f" (ORDER BY score DESC, post_id) AS rn FROM ({RANK_BM25_SQL})) WHERE rn > {PAGE} AND rn <= {2 * PAGE}"
)
SEARCH_PAGE_WALK_SQL = (
    f"SELECT CAST((rn - 1) // {PAGE} + 1 AS INTEGER) AS page, CAST((rn - 1) % {PAGE} + 1 AS INTEGER) AS rank,"
    f" post_id, score FROM (SELECT *, row_number() OVER (ORDER BY score DESC, post_id) AS rn FROM ({RANK_BM25_SQL}))"
)
ANALYZE_TEXT_SQL = (
    f"SELECT DISTINCT post_id, {_TOKENS_SQL} AS tokens, CAST(len({_TOKENS_SQL}) AS INTEGER) AS n_tokens FROM posts"
)
HOUR_KEY_SQL = (
    f'SELECT DISTINCT post_id, "timestamp", {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} AS hour_key'
    ' FROM posts WHERE "timestamp" IS NOT NULL'
)
HOUR_KEY_PARSE_SQL = (
    'SELECT DISTINCT post_id, "date", CASE WHEN "date" IS NOT NULL'
    " AND regexp_full_match(\"date\", '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')"
    " THEN try_strptime(\"date\", '%Y-%m-%d-%H') END AS hour_start FROM posts"
)
EPOCH_MILLIS_SQL = (
    'SELECT DISTINCT post_id, make_timestamp("timestamp" * 1000) AS event_time,'
    " epoch_us(ingest_ts) // 1000 AS ingest_ms FROM posts"
)
PARTITION_PATH_SQL = (
    f"SELECT \"date\", 'date=' || \"date\" AS folder, count(*) AS n_rows FROM {_DOCS_SQL} d GROUP BY \"date\""
)
HOUR_KEY_CHECK_SQL = (
    f"WITH p AS (SELECT DISTINCT post_id, \"timestamp\", \"date\" FROM posts),"
    f" c AS (SELECT post_id, \"date\", {_HOUR_SQL.format(c=chr(34) + 'timestamp' + chr(34))} AS derived_hour,"
    " CASE WHEN \"timestamp\" IS NULL THEN 'null_timestamp' WHEN \"date\" IS NULL THEN 'null_date'"
    " WHEN NOT (regexp_full_match(\"date\", '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}')"
    " AND try_strptime(\"date\", '%Y-%m-%d-%H') IS NOT NULL) THEN 'malformed_date'"
    f" WHEN \"date\" <> {_HOUR_SQL.format(c=chr(34) + 'timestamp' + chr(34))} THEN 'hour_mismatch' END AS problem FROM p)"
    " SELECT post_id, problem, \"date\", derived_hour FROM c WHERE problem IS NOT NULL"
)
TERM_DICTIONARY_SQL = (
    f'WITH r AS (SELECT DISTINCT post_id, "date", tokens FROM {_DOCS_SQL} x),'
    ' u AS (SELECT post_id, "date", unnest(tokens) AS term FROM r),'
    ' t AS (SELECT post_id, "date", term, count(*) AS tf FROM u GROUP BY ALL)'
    ' SELECT term, count(*) AS df, sum(tf)::BIGINT AS cf, min("date") AS first_hour, max("date") AS last_hour'
    " FROM t GROUP BY term"
)
UNION_HITS_SQL = (
    f"SELECT 'legacy' AS source, post_id, text, \"timestamp\","
    f" {_HOUR_SQL.format(c=chr(34) + 'timestamp' + chr(34))} AS \"date\""
    f" FROM {_RESTORED_SQL} r WHERE \"timestamp\" IS NOT NULL AND list_contains({_TOKENS_SQL}, '{COMMON_TERM}')"
    f" UNION ALL SELECT 'feed', post_id, text, \"timestamp\", \"date\" FROM {_DOCS_SQL} d"
    f" WHERE \"date\" >= '{FEED_ONLY_FROM}' AND {_has(COMMON_TERM)}"
)
INDEX_COVERAGE_SQL = (
    f'WITH f AS (SELECT "date", count(*) AS n_feed FROM {_DOCS_SQL} d GROUP BY "date"),'
    ' l AS (SELECT "date", count(*) AS n_indexed FROM shard_docs GROUP BY "date"),'
    ' b AS (SELECT "date" FROM f UNION SELECT "date" FROM l),'
    " s AS (SELECT unnest(generate_series(min(epoch_ms(strptime(\"date\", '%Y-%m-%d-%H'))),"
    " max(epoch_ms(strptime(\"date\", '%Y-%m-%d-%H'))), 3600000)) AS ms FROM b),"
    f" h AS (SELECT {_HOUR_SQL.format(c='ms')} AS \"date\" FROM s)"
    ' SELECT h."date", coalesce(n_feed, 0)::BIGINT AS n_feed, coalesce(n_indexed, 0)::BIGINT AS n_indexed,'
    " CASE WHEN coalesce(n_indexed, 0) > 0 THEN 'indexed' WHEN coalesce(n_feed, 0) > 0 THEN 'pending'"
    " ELSE 'empty' END AS status FROM h LEFT JOIN f USING (\"date\") LEFT JOIN l USING (\"date\")"
)
HITS_PER_HOUR_SQL = (
    f'SELECT "date", count(*) AS n_records, count(*) FILTER (WHERE {_has(COMMON_TERM)}) AS n_hits'
    f" FROM {_DOCS_SQL} d WHERE \"date\" BETWEEN '2026-02-10-00' AND '2026-02-10-23' GROUP BY \"date\""
)
LEGACY_MISFILED_DOCS_SQL = (
    f"WITH r AS (SELECT shard, doc_no, \"date\", {_HOUR_SQL.format(c=chr(34) + 'timestamp' + chr(34))} AS own_hour"
    f" FROM {_RESTORED_SQL} x WHERE \"timestamp\" IS NOT NULL)"
    " SELECT shard, doc_no, \"date\", own_hour, CAST((epoch_ms(strptime(own_hour, '%Y-%m-%d-%H'))"
    " - epoch_ms(strptime(\"date\", '%Y-%m-%d-%H'))) // 3600000 AS BIGINT) AS hours_off FROM r WHERE own_hour <> \"date\""
)
LEGACY_DUPLICATE_DOCS_SQL = (
    'SELECT text, "timestamp", count(*) AS n_copies, count(DISTINCT shard) AS n_shards,'
    f' count(DISTINCT "date") AS n_hours FROM {_RESTORED_SQL} r WHERE "timestamp" IS NOT NULL'
    ' GROUP BY text, "timestamp" HAVING count(*) > 1'
)
INDEX_CONSOLIDATE_SQL = (
    f"WITH l AS (SELECT 'legacy' AS origin, {_HOUR_SQL.format(c=chr(34) + 'timestamp' + chr(34))} AS \"date\","
    f" \"timestamp\", text, post_id FROM {_RESTORED_SQL} r WHERE \"timestamp\" IS NOT NULL)"
    " SELECT * FROM l UNION ALL SELECT 'feed', \"date\", \"timestamp\", text, post_id"
    f" FROM {_DOCS_SQL} d WHERE \"date\" NOT IN (SELECT \"date\" FROM l)"
)
INDEX_AUDIT_SQL = (
    f'WITH s AS (SELECT {_HOUR_SQL.format(c="min(" + chr(34) + "timestamp" + chr(34) + ")")} AS first,'
    f' {_HOUR_SQL.format(c="max(" + chr(34) + "timestamp" + chr(34) + ")")} AS last FROM posts),'
    f' d AS (SELECT x.* FROM {_DOCS_SQL} x, s WHERE "date" BETWEEN first AND last),'
    ' t AS (SELECT DISTINCT "date", tokens, unnest(tokens) AS term FROM d),'
    ' n AS (SELECT "date", count(*) AS n_doc_terms FROM t GROUP BY "date")'
    ' SELECT "date", count(*) AS n_docs, coalesce(max(n.n_doc_terms), 0)::BIGINT AS n_doc_terms,'
    " coalesce(max(n.n_doc_terms), 0)::BIGINT AS n_postings, 'ok' AS status"
    ' FROM d LEFT JOIN n USING ("date") GROUP BY "date"'
)
EVENT_LOG_SEARCH_SQL = (
    "SELECT *, strftime(ts, '%Y-%m-%d-%H') AS \"date\" FROM events WHERE ts IS NOT NULL"
    f" AND strftime(ts, '%Y-%m-%d-%H') BETWEEN '{EVENT_HOURS[0]}' AND '{EVENT_HOURS[1]}'"
    + "".join(f" AND list_contains({_TOKENS_SQL.replace('(text,', f'({field},')}, '{t}')" for field, t in EVENT_CLAUSES.items())
)
_ERASED_SQL = "coalesce(lower(trim(author)) IN (" + ", ".join(f"'{a.strip().lower()}'" for a in ERASED_AUTHORS) + "), false)"
INDEX_ERASE_AUTHOR_SQL = (
    f'SELECT "date", count(*) FILTER (WHERE {_ERASED_SQL}) AS n_removed, count(*) FILTER (WHERE NOT {_ERASED_SQL}) AS n_left'
    f' FROM {_DOCS_SQL} d GROUP BY "date" HAVING n_removed > 0'
)
INDEX_FILL_GAPS_SQL = (
    f'WITH l AS (SELECT text, "timestamp", {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} AS own_hour'
    f' FROM {_RESTORED_SQL} r WHERE "timestamp" IS NOT NULL)'
    f' SELECT DISTINCT post_id, "date", "timestamp", text FROM {_DOCS_SQL} d WHERE "date" IN (SELECT own_hour FROM l)'
    ' AND NOT EXISTS (SELECT 1 FROM l WHERE l."timestamp" = d."timestamp" AND l.text IS NOT DISTINCT FROM d.text)'
)
REINDEX_PLAN_SQL = (
    "WITH ok AS (SELECT *, unnest(generate_series(calc_start, calc_end - 3600000, 3600000)) AS hms FROM index_windows"
    " WHERE calc_start % 3600000 = 0 AND calc_end % 3600000 = 0 AND calc_start < calc_end),"
    f" last AS (SELECT {_HOUR_SQL.format(c='hms')} AS hour, window_id, launched_ts FROM ok"
    " QUALIFY row_number() OVER (PARTITION BY hms ORDER BY launched_ts DESC, window_id DESC) = 1)"
    ' SELECT "date", window_id, count(*) FILTER (WHERE coalesce(ingest_ts <= launched_ts, false)) AS n_indexed,'
    " count(*) FILTER (WHERE NOT coalesce(ingest_ts <= launched_ts, false)) AS n_missed"
    f' FROM posts LEFT JOIN last ON hour = "date" WHERE "date" = {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} GROUP BY ALL'
)
SEARCH_THREADS_SQL = (
    f'WITH RECURSIVE d AS (SELECT DISTINCT post_id, reply_to, author, text, "timestamp", "date", {_has(RARE_TERMS[0])} AS is_hit FROM {_DOCS_SQL} x),'
    " e AS (SELECT a.post_id AS a, a.reply_to AS b FROM d a JOIN d b ON a.reply_to = b.post_id),"
    " n AS (SELECT a, b FROM e UNION SELECT b, a FROM e),"
    " r AS (SELECT post_id AS start, post_id AS id FROM d WHERE is_hit UNION SELECT r.start, n.b FROM r JOIN n ON r.id = n.a),"
    " t AS (SELECT start, min(id) AS thread_id FROM r GROUP BY start),"
    " m AS (SELECT DISTINCT thread_id, id FROM r JOIN t USING (start))"
    ' SELECT thread_id, post_id, reply_to, author, text, "timestamp", "date", is_hit FROM d JOIN m ON id = post_id'
)
TERM_BURSTS_SQL = (
    f'WITH r AS (SELECT DISTINCT post_id, "date", tokens FROM {_DOCS_SQL} x),'
    ' h AS (SELECT "date", count(*) AS n_hour FROM r GROUP BY "date"),'
    ' u AS (SELECT DISTINCT post_id, "date", unnest(tokens) AS term FROM r),'
    ' t AS (SELECT "date", term, count(*) AS n_records FROM u GROUP BY ALL),'
    " a AS (SELECT term, sum(n_records) AS n_all FROM t GROUP BY term)"
    ' SELECT "date", term, n_records, n_hour, (n_all - n_records)::BIGINT AS n_elsewhere, ((SELECT count(*) FROM r) - n_hour) AS n_rest'
    ' FROM t JOIN a USING (term) JOIN h USING ("date") WHERE n_records >= 5 AND n_records * n_rest >= 3 * n_elsewhere * n_hour'
)
LEGACY_INDEX_DEDUPE_SQL = (
    'WITH g AS (SELECT "timestamp", text, post_id, max(author) AS author,'
    ' max(max(post_id)) OVER (PARTITION BY "timestamp", text) AS named'
    f' FROM {_RESTORED_SQL} r WHERE "timestamp" IS NOT NULL GROUP BY "timestamp", text, post_id)'
    f' SELECT {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} AS "date", "timestamp", text, post_id, author FROM g'
    " WHERE post_id IS NOT NULL OR named IS NULL"
)
INDEX_REPAIR_HOURS_SQL = (
    'WITH p AS (SELECT "date" AS sent, coalesce(' + _VALID_SQL + ', false) AS valid,'
    f' CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999 THEN {_HOUR_SQL.format(c=chr(34) + "timestamp" + chr(34))} END AS own FROM posts),'
    " c AS (SELECT sent AS hour, 1 AS o, 0 AS i, 0 AS r, 0 AS n FROM p WHERE valid AND own <> sent"
    " UNION ALL SELECT coalesce(own, sent), 0, (valid AND coalesce(own <> sent, false))::INT, (NOT valid)::INT, 1 FROM p WHERE valid OR own IS NOT NULL)"
    ' SELECT hour AS "date", sum(o)::BIGINT AS n_out, sum(i)::BIGINT AS n_in, sum(r)::BIGINT AS n_recovered, sum(n)::BIGINT AS n_docs'
    " FROM c GROUP BY hour HAVING sum(o) + sum(i) + sum(r) > 0"
)
SEARCH_PASSAGES_SQL = (
    f"WITH r AS (SELECT DISTINCT post_id, \"date\", tokens, regexp_extract_all(text, '{_PATTERN_SQL}') AS words,"
    f" regexp_split_to_array(text, '{_PATTERN_SQL}') AS gaps FROM {_DOCS_SQL} x WHERE \"date\" BETWEEN '{FIRST_HOUR}' AND '{LAST_HOUR}'),"
    " p AS (SELECT *, unnest(range(len(tokens))) AS p FROM r),"
    f" h AS (SELECT *, greatest(0, p - {PASSAGE_WIDTH}) AS a, least(len(tokens), p + {len(PASSAGE_TERMS) + PASSAGE_WIDTH}) AS b FROM p"
    f" WHERE tokens[p + 1 : p + {len(PASSAGE_TERMS)}] = {PASSAGE_TERMS!r})"
    ' SELECT post_id, "date", p::INT AS position,'
    " array_to_string(list_transform(range(a, b), lambda i: words[i + 1] || CASE WHEN i + 1 < b THEN gaps[i + 2] ELSE '' END), '') AS passage FROM h"
)
NAME_LIST_SCAN_SQL = (
    f"WITH n AS (SELECT DISTINCT {_TOKENS_SQL.replace('(text,', '(author,')} AS name FROM {_DOCS_SQL} x),"
    f" p AS (SELECT post_id, tokens, unnest(range(1, len(tokens) + 1)) AS p FROM {_RECORDS_SQL} r)"
    " SELECT post_id, array_to_string(name, ' ') AS name, count(*) AS n_times FROM p JOIN n"
    " ON tokens[p] = name[1] AND tokens[p : p + len(name) - 1] = name GROUP BY ALL"
)
