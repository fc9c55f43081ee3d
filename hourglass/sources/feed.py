"""The record feed: explicit schema, time windows, hour-key validation.

A feed row is *valid* when its ``timestamp`` is not null and its ``date`` is a
well-formed hour key naming a real UTC hour.  A valid row is filed under its
``date`` as sent, even when that disagrees with ``timestamp``.  Rows that fail
are not dropped silently: :func:`split_valid` returns them with a reason so a
job can write them to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.hours import hour_key, is_hour_key, to_millis

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("author", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("reply_to", T.LongType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("likes", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

# Reasons a feed row cannot be filed as sent, in the order they are checked.
NULL_TIMESTAMP = "null_timestamp"
NULL_DATE = "null_date"
MALFORMED_DATE = "malformed_date"
HOUR_MISMATCH = "hour_mismatch"
OUTSIDE_WINDOW = "outside_window"


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read feed records from Parquet with the explicit feed schema (no inference)."""
    return read_feed(spark, path, "parquet")


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read feed records from any Spark source format with the explicit schema.

    ``fmt`` names the source (``parquet``, ``json``, ``csv``, ``orc``, ...) and
    ``options`` are passed to the reader.  Records that a text format cannot
    fit to the schema come back as nulls in the bad fields, as Spark reads them.
    """
    reader = spark.read.format(fmt).schema(POSTS_SCHEMA)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def in_window(start, end, column: str = "timestamp") -> Column:
    """``start <= column < end`` for epoch-ms or datetime bounds; null gives null, which filters drop."""
    lo, hi = to_millis(start), to_millis(end)
    c = F.col(column)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def time_window(posts: DataFrame, start, end) -> DataFrame:
    """Rows whose event time lies in [start, end); columns and repeats unchanged.

    A row exactly at ``end`` belongs to the next window.  ``start >= end``
    gives an empty result with the full schema.
    """
    ms = F.col("timestamp")  # plain comparisons, which file readers can apply
    return posts.where((ms >= F.lit(to_millis(start))) & (ms < F.lit(to_millis(end))))


def problem(timestamp: str = "timestamp", date: str = "date") -> Column:
    """First reason a row cannot be filed under its own key, or null.

    ``hour_mismatch`` (the key differs from the hour of ``timestamp``) is a
    finding for reports; it does not make a row invalid.
    """
    ts, d = F.col(timestamp), F.col(date)
    return (
        F.when(ts.isNull(), F.lit(NULL_TIMESTAMP))
        .when(d.isNull(), F.lit(NULL_DATE))
        .when(~is_hour_key(d), F.lit(MALFORMED_DATE))
        .when(d != hour_key(ts), F.lit(HOUR_MISMATCH))
    )


def is_valid(timestamp: str = "timestamp", date: str = "date") -> Column:
    """A row can be indexed under its ``date``."""
    return F.col(timestamp).isNotNull() & is_hour_key(F.col(date))


def invalid_reason(timestamp: str = "timestamp", date: str = "date") -> Column:
    """Reason a row cannot be indexed at all, or null when it can."""
    ts, d = F.col(timestamp), F.col(date)
    return (
        F.when(ts.isNull(), F.lit(NULL_TIMESTAMP))
        .when(d.isNull(), F.lit(NULL_DATE))
        .when(~is_hour_key(d), F.lit(MALFORMED_DATE))
    )


def valid_rows(posts: DataFrame) -> DataFrame:
    """The rows that can be indexed, with ``date`` derived when the input has none."""
    return with_hour(posts).where(is_valid())


def with_hour(df: DataFrame) -> DataFrame:
    """Keep a sent ``date``; derive it from ``timestamp`` only when the column is absent."""
    if "date" in df.columns:
        return df
    return df.withColumn("date", hour_key("timestamp"))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with a ``reason`` column)."""
    df = with_hour(df)
    reason = invalid_reason()
    return df.where(reason.isNull()), df.withColumn("reason", reason).where(
        F.col("reason").isNotNull()
    )
