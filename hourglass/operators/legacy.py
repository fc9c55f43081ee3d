"""Reports and repairs over the older shard index.

The older indexer filed whole batches under one hour folder and sometimes
indexed a window twice.  These jobs restore its stored documents, find what
was misfiled or duplicated, and migrate it into the hourly index layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.hours import hours_between
from hourglass.functions.text import tokens
from hourglass.sources.legacy import restore

NO_TIMESTAMP = "invalid_timestamp"


def restored_records(shard_docs: DataFrame) -> DataFrame:
    """(shard, doc_no, text, timestamp, date): date is the hour of the stored timestamp."""
    r = restore(shard_docs)
    return r.select("shard", "doc_no", "text", "timestamp", F.col("own_hour").alias("date"))


def misfiled(shard_docs: DataFrame) -> DataFrame:
    """Documents whose own hour differs from the folder hour they sit in."""
    r = restore(shard_docs).where(F.col("timestamp").isNotNull())
    return r.where(F.col("own_hour") != F.col("date")).select(
        "shard",
        "doc_no",
        "date",
        "own_hour",
        hours_between(F.col("date"), F.col("own_hour")).alias("hours_off"),
    )


def duplicates(shard_docs: DataFrame) -> DataFrame:
    """Groups of stored copies (equal text and timestamp) with more than one row."""
    r = restore(shard_docs).where(F.col("timestamp").isNotNull())
    return (
        r.groupBy("text", "timestamp")
        .agg(
            F.count(F.lit(1)).alias("n_copies"),
            F.countDistinct("shard").alias("n_shards"),
            F.countDistinct("date").alias("n_hours"),
        )
        .where(F.col("n_copies") > 1)
    )


def migrate(shard_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records filed by their own hour, quarantined documents with a reason).

    Copies of one record in several shards are all kept.
    """
    r = restore(shard_docs)
    good = r.where(F.col("own_hour").isNotNull()).select(
        "shard",
        "doc_no",
        "text",
        "timestamp",
        "post_id",
        "author",
        F.col("own_hour").alias("date"),
        tokens("text").alias("tokens"),
    )
    bad = r.where(F.col("own_hour").isNull()).select(
        "shard", "doc_no", F.col("date").alias("folder_hour"), "fields", F.lit(NO_TIMESTAMP).alias("reason")
    )
    return good, bad
