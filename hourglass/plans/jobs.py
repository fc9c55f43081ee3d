"""Indexing jobs: time windows, backfills, launch-log replay, late rows, merges.

Each job reads its inputs once, validates hour keys, sends rejected rows to a
quarantine folder with a reason, and writes the hourly index with one shuffle
on ``date``.  Quarantine writes are keyed by the job's parameters and use
overwrite, so rerunning a job replaces its own quarantine instead of adding
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourglass.functions.hours import HOUR_MS, hour_key, hour_start_millis, instant_to_millis, key_of
from hourglass.operators import index as ix
from hourglass.sources import feed
from hourglass.sources.legacy import restore

INDEX_COLUMNS = ["post_id", "date", "timestamp", "text", "tokens"]
QUARANTINE = "quarantine"


def _quarantine(rejected: DataFrame, root: str, name: str) -> None:
    rejected.write.mode("overwrite").parquet(f"{root}/{QUARANTINE}/{name}")


def read_quarantine(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{QUARANTINE}/{name}")


def window_hours(start_ms: int, end_ms: int) -> list[str]:
    """Hour keys of the hours in [start, end), both on the hour."""
    return [key_of(ms) for ms in range(start_ms, end_ms, HOUR_MS)]


def check_window(start, end) -> tuple[int, int]:
    """Bounds as epoch ms; raises unless both are on the hour and start < end."""
    from hourglass.functions.hours import to_millis

    s, e = to_millis(start), to_millis(end)
    if s % HOUR_MS or e % HOUR_MS:
        raise ValueError("window bounds must lie on the hour")
    if s >= e:
        raise ValueError("window start must come before its end")
    return s, e


def index_window(
    posts: DataFrame, root: str, *, start, end, max_doc: int | None = ix.DEFAULT_MAX_DOCS
) -> DataFrame:
    """Index one time window, replacing the window's hours.

    Selects rows with ``start <= timestamp < end``.  Invalid rows, and valid
    rows whose hour lies outside the window, go to the quarantine with a
    reason.  Afterwards each hour of the window holds exactly the kept rows,
    whatever it held before; other hours are untouched and a rerun changes
    nothing.  Returns the kept rows as indexed.
    """
    s, e = check_window(start, end)
    spark = posts.sparkSession
    hours = window_hours(s, e)
    selected = feed.with_hour(feed.time_window(posts, s, e))
    reason = (
        feed.invalid_reason()
        .when(
            (F.col("date") < F.lit(hours[0])) | (F.col("date") > F.lit(hours[-1])),
            F.lit(feed.OUTSIDE_WINDOW),
        )
    )
    marked = selected.withColumn("reason", reason)
    _quarantine(marked.where(F.col("reason").isNotNull()), root, f"window={s}-{e}")
    kept = marked.where(F.col("reason").isNull()).drop("reason")
    ix.replace_hours(kept, root, hours, max_docs=max_doc)
    docs = ix.read_docs(spark, root)
    return docs.where(F.col("date").between(hours[0], hours[-1])).select(*INDEX_COLUMNS)


def index_backfill(posts: DataFrame, root: str, held_hours: DataFrame, *, start: str) -> DataFrame:
    """Index every hour since ``start`` that is held neither by ``held_hours`` nor by the index.

    Held hours are never rewritten, even when they look partial, and a second
    run adds nothing.  Invalid rows are quarantined.  Returns the rows added, as indexed.
    """
    spark = posts.sparkSession
    start = key_of(start)
    valid, rejected = feed.split_valid(posts)
    _quarantine(rejected, root, f"backfill={start}")
    held = held_hours.select("date")
    if ix.path_exists(spark, f"{root}/{ix.SCHEMA_DIR}"):
        held = held.unionByName(ix.read_docs(spark, root).select("date"))
    # The hours are fixed first, as a list of keys: the index is about to grow.
    wanted = valid.where(F.col("date") >= F.lit(start))
    hours = [r[0] for r in wanted.select("date").distinct().join(held.distinct(), "date", "left_anti").collect()]
    docs = ix.write_index(wanted.where(F.col("date").isin(*hours)), root)
    return docs.where(F.col("date").isin(*hours)).select(*INDEX_COLUMNS)


def accepted_launches(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted launches, rejected launches with a reason)."""
    s, e = F.col("calc_start"), F.col("calc_end")
    reason = (
        F.when((F.pmod(s, F.lit(HOUR_MS)) != 0) | (F.pmod(e, F.lit(HOUR_MS)) != 0), F.lit("bounds_off_hour"))
        .when(s >= e, F.lit("start_not_before_end"))
    )
    marked = windows.withColumn("reason", reason)
    return marked.where(F.col("reason").isNull()).drop("reason"), marked.where(
        F.col("reason").isNotNull()
    )


def launches_by_hour(accepted: DataFrame) -> DataFrame:
    """Every accepted launch once for each hour (``date``) of its window."""
    return accepted.select(
        "window_id",
        "launched_ts",
        "calc_start",
        "calc_end",
        F.coalesce(F.col("max_doc"), F.lit(ix.DEFAULT_MAX_DOCS)).alias("max_doc"),
        F.explode(
            F.sequence(F.col("calc_start"), F.col("calc_end") - F.lit(HOUR_MS), F.lit(HOUR_MS))
        ).alias("_hour_ms"),
    ).withColumn("date", hour_key("_hour_ms")).drop("_hour_ms")


def last_launch_per_hour(accepted: DataFrame) -> DataFrame:
    """For each hour covered by an accepted launch, the last launch covering it.

    Launches run in ``launched_ts`` order, ties by ``window_id``; a later
    launch replaces the hours of its window, so the last one decides.
    """
    latest = Window.partitionBy("date").orderBy(F.desc("launched_ts"), F.desc("window_id"))
    return (
        launches_by_hour(accepted)
        .withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def _not_filed(posts: DataFrame, accepted: DataFrame) -> DataFrame:
    """The rows whose time lies in a launch's window but which can't be filed in it, with ``reason`` and ``window_id``."""
    own_hour = hour_key("timestamp")
    odd = feed.with_hour(posts).withColumn("reason", feed.invalid_reason()).withColumn("_hour", own_hour)
    odd = odd.where(F.col("reason").isNotNull() | (F.col("date") != F.col("_hour")))  # others lie in their window
    launches = launches_by_hour(accepted).select("window_id", "calc_start", "calc_end", F.col("date").alias("_hour"))
    outside = ~F.col("date").between(hour_key("calc_start"), hour_key(F.col("calc_end") - 1))
    selected = odd.join(launches, "_hour").withColumn("reason", F.coalesce("reason", F.when(outside, feed.OUTSIDE_WINDOW)))
    return selected.where(F.col("reason").isNotNull()).drop("_hour", "calc_start", "calc_end")


def replay_launches(posts: DataFrame, windows: DataFrame, root: str) -> DataFrame:
    """The index that running the launch log in order leaves behind.

    Running launch after launch would rewrite an hour once per launch that
    covers it; only the last write survives.  So the whole log is replayed in
    one pass: each hour takes the rows its last launch would select (valid,
    filed under that hour, event time inside that launch's window), and each
    hour is written once with its last launch's file cap.  Rejected launches
    go to the quarantine with a reason and change nothing; so do the rows that a
    launch selects but can't file, with its ``window_id``.
    """
    spark = posts.sparkSession
    accepted, rejected = accepted_launches(windows)
    _quarantine(rejected, root, "launches")
    _quarantine(_not_filed(posts, accepted), root, "launch_rows")
    last = last_launch_per_hour(accepted)
    valid = feed.valid_rows(posts)
    rows = valid.join(last, "date").where(
        (F.col("timestamp") >= F.col("calc_start")) & (F.col("timestamp") < F.col("calc_end"))
    )
    caps = sorted(r[0] for r in last.select("max_doc").distinct().collect())  # a few values
    for cap in caps:
        part = rows.where(F.col("max_doc") == cap).select(*valid.columns)
        hours_of_cap = [r[0] for r in last.where(F.col("max_doc") == cap).select("date").collect()]
        ix.replace_hours(part, root, hours_of_cap, max_docs=int(cap))
    docs = ix.read_docs(spark, root)
    return docs.join(last.select("date", "window_id"), "date").select(
        "window_id", "post_id", "date", "timestamp", "text"
    )


def run_launches_in_order(posts: DataFrame, windows: DataFrame, root: str) -> None:
    """Run each accepted launch of the log as its own window job, in launch order.

    This is the log taken literally, one Spark job per launch; it suits a few
    new launches at a time.  :func:`replay_launches` leaves the same index in
    one pass and suits whole logs.  The launch log is a control table; it is
    brought to the driver to be run step by step.
    """
    accepted, rejected = accepted_launches(windows)
    _quarantine(rejected, root, "launches")
    for w in accepted.orderBy("launched_ts", "window_id").collect():
        cap = ix.DEFAULT_MAX_DOCS if w["max_doc"] is None else int(w["max_doc"])
        index_window(posts, root, start=int(w["calc_start"]), end=int(w["calc_end"]), max_doc=cap)


def late_rows(posts: DataFrame, lag_ms: int = HOUR_MS) -> DataFrame:
    """Valid rows that arrived more than ``lag_ms`` after their hour ended."""
    valid = feed.valid_rows(posts)
    hour_end = hour_start_millis("date") + F.lit(HOUR_MS)
    ingest_ms = instant_to_millis("ingest_ts")
    return valid.withColumn("lateness_ms", ingest_ms - hour_end).where(
        F.col("lateness_ms") > F.lit(lag_ms)
    )


def late_arrival_profile(posts: DataFrame, lag_ms: int = HOUR_MS) -> DataFrame:
    """Per hour: valid records, those arriving more than ``lag_ms`` after the
    hour ended, and the largest lateness, to size reindexing windows.

    Copies of a record each count, as each copy is indexed.
    """
    valid = feed.valid_rows(posts)
    hour_end = hour_start_millis("date") + F.lit(HOUR_MS)
    lateness = instant_to_millis("ingest_ts") - hour_end
    return valid.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(lateness > F.lit(lag_ms)).alias("n_late"),
        F.max(F.greatest(lateness, F.lit(0))).alias("max_lateness_ms"),
    )


def append_late(posts: DataFrame, root: str, lag_ms: int = HOUR_MS) -> DataFrame:
    """Append late rows to their own (already indexed) hours and return them.

    Nothing is replaced; a row appended twice is held twice.  Postings of the
    touched hours are rebuilt.
    """
    late = late_rows(posts, lag_ms)
    ix.write_index(late.drop("lateness_ms"), root)
    return late.select("post_id", "date", "timestamp", "ingest_ts", "lateness_ms")


def consolidate(posts: DataFrame, shard_docs: DataFrame, root: str) -> DataFrame:
    """One hourly index from the older index and the feed, each hour from one source.

    An hour that some restored legacy document belongs to (by its own
    timestamp) holds exactly those documents; every other hour holds the
    valid feed rows filed under it.  Legacy documents without a timestamp that
    has an hour are quarantined.  Postings are built for every hour.
    """
    spark = posts.sparkSession
    r = restore(shard_docs)
    _quarantine(
        r.where(F.col("own_hour").isNull()).select("shard", "doc_no", "date", "fields"),
        root,
        "legacy",
    )
    legacy = r.where(F.col("own_hour").isNotNull()).select(
        F.lit("legacy").alias("origin"),
        F.col("own_hour").alias("date"),
        "timestamp",
        "text",
        "post_id",
    )
    legacy_hours = legacy.select("date").distinct()
    fresh = (
        feed.valid_rows(posts)
        .join(legacy_hours, "date", "left_anti")
        .select(F.lit("feed").alias("origin"), "date", "timestamp", "text", "post_id")
    )
    ix.write_index(legacy.unionByName(fresh), root)
    return ix.read_docs(spark, root).select("origin", "date", "timestamp", "text", "post_id")


def coverage(posts: DataFrame, shard_docs: DataFrame) -> DataFrame:
    """Every hour from the first to the last seen in either source, with counts.

    status: ``indexed`` when the older index holds documents for the hour,
    ``pending`` when only the feed has rows, ``empty`` otherwise.
    """
    feed_counts = feed.valid_rows(posts).groupBy("date").agg(F.count(F.lit(1)).alias("n_feed"))
    legacy_counts = shard_docs.groupBy("date").agg(F.count(F.lit(1)).alias("n_indexed"))
    both = feed_counts.join(legacy_counts, "date", "full_outer")
    bounds = both.agg(
        F.min(hour_start_millis("date")).alias("_lo"), F.max(hour_start_millis("date")).alias("_hi")
    )
    span = bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.lit(HOUR_MS))).alias("_ms")
    ).select(hour_key("_ms").alias("date"))
    out = span.join(both, "date", "left").select(
        "date",
        F.coalesce("n_feed", F.lit(0)).cast("long").alias("n_feed"),
        F.coalesce("n_indexed", F.lit(0)).cast("long").alias("n_indexed"),
    )
    status = (
        F.when(F.col("n_indexed") > 0, F.lit("indexed"))
        .when(F.col("n_feed") > 0, F.lit("pending"))
        .otherwise(F.lit("empty"))
    )
    return out.withColumn("status", status)


def hour_key_problems(posts: DataFrame, root: str | None = None) -> DataFrame:
    """Records that cannot be filed as sent, with the first problem that applies.

    Delivered copies count once.  When ``root`` is given the rejected records
    are also written to its quarantine.
    """
    recs = posts.dropDuplicates(["post_id"])
    found = recs.select(
        "post_id",
        feed.problem().alias("problem"),
        "date",
        hour_key("timestamp").alias("derived_hour"),
    ).where(F.col("problem").isNotNull())
    if root is not None:
        _quarantine(found, root, "hour_keys")
        return read_quarantine(posts.sparkSession, root, "hour_keys")
    return found
