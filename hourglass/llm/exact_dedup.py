"""Exact deduplication by a stream whose state never forgets a text.

Each row becomes a fingerprint: the SHA-256 of its normalised text, its id, and
the place of its content (file and row).  A stream folds fingerprints into
keyed state held on disk by RocksDB, without expiry: for every digest the
smallest id, where that row's content lies, and how many rows had the digest.
Rows of a digest are combined before they are shuffled, so a text that a third
of all rows repeat costs its state one update for each task.  The stream can be
stopped and started, and new files only touch the digests they hold.

A digest that returns is a *hit*, and a hit is believed only when all bytes of
both texts are equal; rows that merely share a digest are grouped by their text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm.graph import stored
from hourglass.session import new_work_dir

#: State on disk, without reserving disk ahead of use for each of many small stores.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """Runs of ASCII white space become one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fold(fingerprints: DataFrame, state_dir: str) -> None:
    """Fold a stream of ``digest, doc_id, file, row`` into the state under ``state_dir``.

    Takes all files that have arrived and returns.  Called again with the same
    ``state_dir``, it goes on where it stopped.  ``state_dir/changes`` receives
    the changed digests of each batch; a repeated batch rewrites its own folder.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"))
    groups = fingerprints.groupBy("digest").agg(first.alias("first"), F.count("*").alias("size"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={number}")

    spark = fingerprints.sparkSession
    before = {key: spark.conf.get(key, None) for key in _STATE_STORE}
    for key, value in _STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        query = (
            groups.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", f"{state_dir}/state")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def folded(spark, state_dir: str) -> DataFrame:
    """The state as a table: ``digest, first, size``, the newest entry of each digest."""
    changes = spark.read.parquet(f"{state_dir}/changes")
    return changes.groupBy("digest").agg(F.max_by(F.struct("first", "size"), "size").alias("s")).select("digest", "s.*")


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Groups of equal texts: ``<id>, keep_id, group_size, kept, text_sha256, file, row``.

    ``docs`` is read straight from files.  One row for each of its rows;
    ``file`` and ``row`` say which.  Texts are equal when identical after
    normalisation.  The smallest id stays, null ids last; among rows
    that repeat an id, the first by file and row.  Null texts count as empty.
    An empty table gives an empty result.  Other columns are ignored.
    """
    spark = docs.sparkSession
    place = docs.metadataColumn("_metadata")
    rows = docs.select(
        docs[id_col].cast("long").alias("doc_id"),
        normalised(docs[text_col]).alias("text"),
        place["file_path"].alias("file"),
        place["row_index"].alias("row"),
    )
    fingerprints = rows.select("doc_id", "file", "row", digest(F.col("text")).alias("digest"), F.sha2("text", 256).alias("text_sha256"))
    root = new_work_dir(spark, "exact-dedup")
    fingerprints.write.parquet(f"{root}/fingerprints")
    fingerprints = spark.read.schema(fingerprints.schema).parquet(f"{root}/fingerprints")
    fold(spark.readStream.schema(fingerprints.schema).parquet(f"{root}/fingerprints"), root)

    is_first = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    grouped = stored(fingerprints.join(folded(spark, root), "digest").withColumn("kept", is_first), "exact-groups")

    hits = grouped.where("size > 1").select("file", "row", "digest", "kept")
    texts = rows.select("file", "row", "text").join(hits.hint("shuffle_hash"), ["file", "row"])
    originals = texts.where("kept").select("digest", F.col("text").alias("original"))
    others = texts.where("NOT kept").join(originals, "digest").where("text <> original").select("file", "row", "digest", "text")
    others = stored(others, "exact-collisions")
    if not others.isEmpty():
        grouped = _apart(grouped, others)
    return grouped.select(
        F.col("doc_id").alias(id_col), F.col("first.doc_id").alias("keep_id"), F.col("size").alias("group_size"), "kept", "text_sha256", "file", "row"
    )


def _apart(grouped: DataFrame, others: DataFrame) -> DataFrame:
    """Regroup by their whole text the rows whose digest belongs to another text."""
    others = others.join(grouped.select("file", "row", "doc_id", "text_sha256"), ["file", "row"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file", "row"))
    own = others.groupBy("digest", "text").agg(first.alias("first"), F.count("*").alias("size"))
    is_first = (F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))
    regrouped = others.join(own, ["digest", "text"]).withColumn("kept", is_first)
    left = others.groupBy("digest").agg(F.count("*").alias("gone"))
    rest = grouped.join(others.select("file", "row"), ["file", "row"], "left_anti").join(left, "digest", "left")
    rest = rest.withColumn("size", F.col("size") - F.coalesce("gone", F.lit(0)))
    columns = ["doc_id", "file", "row", "text_sha256", "first", "size", "kept"]
    return rest.select(columns).unionByName(regrouped.select(columns))
