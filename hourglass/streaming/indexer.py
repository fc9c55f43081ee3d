"""Continuous indexing of arriving feed files with Structured Streaming.

The feed folder is read as a file stream with the explicit feed schema and no
watermark, so a late record goes to its own hour however late it is.  Each
micro-batch is written by ``foreachBatch`` in a way that makes a replay of
the same batch harmless:

* documents go to ``docs/date=<hour>/batch=<id>/`` with dynamic partition
  overwrite, so replaying batch ``id`` rewrites exactly its own folders;
* rejected rows go to ``quarantine/stream/batch=<id>/`` the same way;
* the postings of the hours the batch touched are rebuilt from the documents.

Together with the stream checkpoint (which records committed batches and the
files each batch read) a stop and restart neither loses nor repeats a record.
A streamed index root must be owned by its stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourglass.operators import index as ix
from hourglass.sources import feed

BATCH = "batch"


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, rejected = feed.split_valid(batch)
        docs = ix.analyze(ix.checked_hours(valid)).withColumn(BATCH, F.lit(int(batch_id)))
        if not ix.path_exists(spark, f"{root}/{ix.SCHEMA_DIR}"):
            ix._save_schema(spark, root, docs.drop(BATCH).schema)
        ix.add_postings(docs, root)
        (
            docs.hint("rebalance", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date", BATCH)
            .parquet(f"{root}/{ix.DOCS}")
        )
        (
            rejected.withColumn(BATCH, F.lit(int(batch_id)))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(f"{root}/quarantine/stream")
        )

    return write


def start_index_stream(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start indexing the files arriving in ``source`` into the index at ``root``."""
    reader = spark.readStream.schema(feed.POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(_batch_writer(root)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_index_stream(spark: SparkSession, source: str, root: str, checkpoint: str, **kw) -> None:
    """Index everything that has arrived so far, then stop."""
    q = start_index_stream(spark, source, root, checkpoint, available_now=True, **kw)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def read_stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/quarantine/stream")
