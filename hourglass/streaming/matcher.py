"""Standing searches: match logged requests against records as they arrive.

Each micro-batch of arriving records is searched like an index: text requests find
their candidates by term, so a record is tested only against requests whose words it
holds.  The hits of a batch go to ``<output>/batch=<id>/`` with dynamic partition
overwrite, so a replayed batch rewrites exactly its own folder; together with the
stream checkpoint each hit is emitted once across stops and restarts.  There is no
watermark: a late record is matched however late.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourglass.operators.index import analyze, path_exists
from hourglass.plans.requests import BATCH, match
from hourglass.sources import feed

MATCHES_SCHEMA = "request_id long, post_id long, date string"


def _match_writer(accepted: list, output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        docs = analyze(feed.valid_rows(batch)).persist()  # read by each step of the search
        try:
            parts = [match(docs, accepted[i : i + BATCH]) for i in range(0, len(accepted), BATCH)]
            if parts:
                (
                    reduce(DataFrame.unionByName, parts)
                    .withColumn("batch", F.lit(int(batch_id)))
                    .write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch")
                    .parquet(output)
                )
        finally:
            docs.unpersist()

    return write


def start_request_matcher(
    spark: SparkSession,
    source: str,
    accepted: list,
    output: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start matching ``accepted`` requests against records arriving in ``source``."""
    reader = spark.readStream.schema(feed.POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(_match_writer(accepted, output)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_request_matcher(spark: SparkSession, source: str, accepted: list, output: str, checkpoint: str, **kw) -> None:
    """Match everything that has arrived so far, then stop."""
    q = start_request_matcher(spark, source, accepted, output, checkpoint, available_now=True, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """All hits so far; none when no batch had any."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], MATCHES_SCHEMA)
    return spark.read.schema(MATCHES_SCHEMA).parquet(output).select("request_id", "post_id", "date")
