"""Reply threads: records connected through what they answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of ``edges(a, b)``: the smallest node it is connected to.

    Alternates large-star and small-star steps: every node's larger neighbours,
    then its smaller ones, are re-linked to its smallest neighbour, until
    nothing changes.  A step is aggregates and joins, so no task ever holds
    a component.  Self-links are ignored; an empty table gives an empty result.
    """
    now = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "links",
    )
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()
            )
        seen = state
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        now = stored(small.unionByName(low.withColumnRenamed("low", "v")).distinct(), "links")


def threads_with(docs: DataFrame, predicate: Column) -> DataFrame:
    """Every record of each reply thread in which some record matches, with ``thread_id`` and ``is_hit``.

    Two records are linked when one's ``reply_to`` is the other's ``post_id``, and a thread is
    all that links connect, in either direction; ``thread_id`` is its smallest ``post_id``.  A
    reply to an absent record is linked with nothing by it.  Copies of a record (by
    ``post_id``) count once.  Threads are found from ids alone; texts join at the end.
    """
    ids = docs.select("post_id", "reply_to", predicate.alias("is_hit")).dropDuplicates(["post_id"])
    ids = stored(ids, "thread-records")
    answered = ids.select(F.col("post_id").alias("b"))
    links = ids.select(F.col("post_id").alias("a"), F.col("reply_to").alias("b")).join(answered, "b", "left_semi")
    threads = connected_components(links).select(F.col("node").alias("post_id"), "label")
    placed = ids.join(threads, "post_id", "left").select("post_id", "is_hit", F.coalesce("label", "post_id").alias("thread_id"))
    wanted = placed.where("is_hit").select("thread_id").distinct()
    records = docs.dropDuplicates(["post_id"])
    return records.join(placed.join(wanted, "thread_id", "left_semi"), "post_id")
