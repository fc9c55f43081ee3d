"""The hourly index: write, append, replace hours, postings, catalog and compaction.

Layout under an index root::

    <root>/_schema/          the docs schema as JSON, so an empty index still reads typed
    <root>/docs/date=<hour>/     stored records + tokens and a key for each text field
    <root>/postings/date=<hour>/ field, term, _key, positions (sorted by term)

Records keep all their own columns.  Each text field has its tokens (``tokens`` for
``text``, ``<field>_tokens`` for others) and a key, the hash of these tokens.  Which
fields are text is saved with the index.

``docs`` is the source of truth and answers every query alone; ``postings``
is a derived accelerator keyed by the hash of a token list, so records with
equal text share one postings row per term.  An hour has the postings of all its
documents or none, and hours without are scanned.  So a new index writes its documents
first, and appends add the postings of token lists that are new to their hours before
the documents: a write that fails in between hides no record.  Replaced hours get new
postings.

Writes rebalance records on ``date`` before they are analyzed: each task writes only the
hours it holds, adaptive execution can split a busy hour over several tasks, and no
tokens are shuffled.  An index
owned by a stream has one more folder level, ``date=<hour>/batch=<id>/``
(see :mod:`hourglass.streaming.indexer`); readers see the same columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourglass.functions.hours import is_hour_key
from hourglass.functions.matching import tokens_column
from hourglass.functions.text import tokens

DOCS = "docs"
POSTINGS = "postings"
SCHEMA_DIR = "_schema"
DEFAULT_MAX_DOCS = 1000
#: An index repeats each text as tokens, which this codec packs far better than the default.
COMPRESSION = "zstd"
#: Characters of text whose postings a task sorts together, some 25 bytes for each.
SORTED_TOGETHER = 12_000_000

POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("_key", T.BinaryType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
        T.StructField("date", T.StringType()),
    ]
)


# ---- filesystem helpers (Hadoop API, so shared storage works) --------------------


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


# ---- analysis ------------------------------------------------------------------------


def checked_hours(records: DataFrame) -> DataFrame:
    """Fail the job on a null or malformed ``date`` instead of misfiling a row."""
    d = F.col("date")
    return records.withColumn(
        "date",
        F.when(is_hour_key(d), d).otherwise(
            F.raise_error(F.concat(F.lit("malformed hour key: "), F.coalesce(d, F.lit("null"))))
        ),
    )


def key_column(field: str = "text") -> str:
    """Name of the column that holds the key of a text field's tokens."""
    return "_key" if field == "text" else f"_{field}_key"


def analyze(records: DataFrame, text_fields: Sequence[str] = ("text",)) -> DataFrame:
    """Add each text field's tokens and their key, a 128-bit hash.

    Tokens hold no white space, so joined by spaces they stay apart.
    """
    for field in text_fields:
        own = tokens_column(field)
        records = records.withColumn(own, tokens(field)).withColumn(key_column(field), F.unhex(F.md5(F.array_join(own, " "))))
    return records


def to_documents(
    records: DataFrame,
    *,
    text_fields: list[str],
    keyword_fields: list[str] = (),
    stored: list[str] = (),
    as_text: list[str] = (),
) -> DataFrame:
    """Documents from records: the searchable and stored parts, chosen by name.

    Each text field gets ``<field>_tokens`` (the analyzer's tokens); keyword
    fields are kept whole, matched exactly and case-sensitively; stored fields
    are kept as they are; each field of ``as_text`` is also indexed as its
    decimal digits in ``<field>_text``.  ``date`` is kept (derived from
    ``timestamp`` when absent) as the hour key.  Other columns are dropped.
    """
    from hourglass.sources.feed import with_hour

    records = with_hour(records)
    cols: list = []
    seen: set[str] = set()

    def keep(name):
        if name not in seen:
            seen.add(name)
            cols.append(F.col(name))

    for name in list(stored) + ["date"]:
        keep(name)
    for name in text_fields:
        keep(name)
        cols.append(tokens(name).alias(f"{name}_tokens"))
    for name in keyword_fields:
        keep(name)
    for name in as_text:
        cols.append(F.col(name).cast("string").alias(f"{name}_text"))
    return records.select(*cols)


# ---- schema file ------------------------------------------------------------------------


def _save_schema(spark: SparkSession, root: str, schema: T.StructType, text_fields: Sequence[str] = ("text",)) -> None:
    """Write the docs schema and the names of the text fields beside the index."""
    payload = json.dumps({"schema": schema.jsonValue(), "text_fields": list(text_fields)})
    spark.createDataFrame([(payload,)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{root}/{SCHEMA_DIR}")


def load_schema(spark: SparkSession, root: str) -> T.StructType:
    """The docs schema saved beside an index; a missing index root raises."""
    if not path_exists(spark, root):
        raise FileNotFoundError(f"no index at {root}")
    return T.StructType.fromJson(_index_info(spark, root)["schema"])


def _index_info(spark: SparkSession, root: str) -> dict:
    info = json.loads(spark.read.text(f"{root}/{SCHEMA_DIR}").first()[0])
    return info if "schema" in info else {"schema": info}  # a file may hold the schema alone


def text_fields_of(spark: SparkSession, root: str) -> list[str]:
    """The text fields that an index was written with."""
    return _index_info(spark, root).get("text_fields", ["text"])


def stored_records(docs: DataFrame, text_fields: Sequence[str]) -> DataFrame:
    """Documents as the records they were written from, with ``date`` last."""
    own = {tokens_column(f) for f in text_fields} | {key_column(f) for f in text_fields} | {"date"}
    return docs.select(*[c for c in docs.columns if c not in own], "date")


# ---- postings -------------------------------------------------------------------------------


def _token_lists(docs: DataFrame, text_fields: Sequence[str]) -> DataFrame:
    """``date, field, _key, words``: the tokens of each document's text fields as one string, without empty ones.

    Tokens hold no white space, and a string takes far less room in a shuffle than an array.
    """
    return reduce(
        DataFrame.unionByName,
        [
            docs.where(F.size(tokens_column(f)) > 0).select(
                "date", F.lit(f).alias("field"), F.col(key_column(f)).alias("_key"), F.array_join(tokens_column(f), " ").alias("words")
            )
            for f in text_fields
        ],
    )


def _postings_of(lists: DataFrame) -> DataFrame:
    """The postings of token lists, each worked out within its own row: nothing is shuffled or grouped."""
    placed = F.transform(F.split("words", " "), lambda t, i: F.struct(t.alias("term"), i.alias("pos")))
    first = "filter(sequence(0, size(_at) - 1), i -> i = 0 OR _at[i].term <> _at[i - 1].term)"
    entry = """transform(_first, (a, n) -> struct(_at[a].term AS term,
        transform(sequence(a, coalesce(get(_first, n + 1), size(_at)) - 1), i -> _at[i].pos) AS positions))"""
    return (
        lists.select("date", "field", "_key", F.sort_array(placed).alias("_at"))
        .select("*", F.expr(first).alias("_first"))
        .select("date", "field", "_key", F.explode(F.expr(entry)).alias("_entry"))
        .select("field", "_entry.term", "_key", "_entry.positions", "date")
    )


def build_postings(docs: DataFrame, text_fields: Sequence[str] = ("text",)) -> DataFrame:
    """Postings of a docs DataFrame: one row per (hour, field, token list, term)."""
    return _postings_of(_token_lists(docs, text_fields).distinct())


def _shares(lengths: dict[str, int], parallelism: int) -> tuple[list[tuple[str, int, int]], int]:
    """For each hour its first task and its number of tasks, and the number of all tasks.

    No task gets more than ``SORTED_TOGETHER`` characters, but for how evenly keys fall.
    """
    together = min(SORTED_TOGETHER, sum(lengths.values()) // parallelism)
    shares, task, filled = [], 0, 0
    for hour, n in sorted(lengths.items()):
        if filled and filled + n > together:
            task, filled = task + 1, 0
        own = -(-n // SORTED_TOGETHER)
        shares.append((hour, task, own))
        task, filled = (task + own, 0) if own > 1 else (task, filled + n)
    return shares, task + 1


def _write_postings(docs: DataFrame, root: str, text_fields: Sequence[str], held: DataFrame | None = None) -> None:
    """Write the postings of ``docs``: over those of its hours, or beside the ``held`` ones if given.

    Token lists, not postings, are dealt to tasks: those of short hours together, and those of
    a long one by their keys to several tasks, so that each task can sort its postings in memory.
    """
    spark = docs.sparkSession
    length = reduce(lambda a, b: a + b, [F.coalesce(F.length(f), F.lit(0)) for f in text_fields])
    sizes = docs.groupBy("date").agg(F.sum(length).alias("n")).collect()  # one row for each hour
    shares, tasks = _shares({r["date"]: r["n"] for r in sizes if r["n"]}, spark.sparkContext.defaultParallelism)
    lists = _token_lists(docs, text_fields)
    if held is not None:  # before lists are dealt, as this join may deal them by key
        lists = lists.join(held.select("date", "field", "_key").distinct(), ["date", "field", "_key"], "left_anti")
    lists = (
        lists.join(F.broadcast(spark.createDataFrame(shares, "date string, _first int, _shares int")), "date")
        .withColumn("_task", (F.col("_first") + F.pmod(F.xxhash64("_key"), "_shares")).cast("int"))
        .repartitionById(tasks, "_task")
        .distinct()
    )
    writer = _postings_of(lists).sortWithinPartitions("date", "term").write.partitionBy("date").option("compression", COMPRESSION)
    if held is None:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(f"{root}/{POSTINGS}")


def rebuild_postings(spark: SparkSession, root: str, hours: DataFrame) -> None:
    """Rebuild the postings of the given hours (a DataFrame with ``date``) from docs."""
    docs = read_docs(spark, root).join(F.broadcast(hours.select("date").distinct()), "date", "left_semi")  # a short key for each hour
    _write_postings(docs, root, text_fields_of(spark, root))


def _dates(df: DataFrame) -> list[str]:
    """The distinct hours of ``df``, at most one short key for each hour."""
    return sorted(r[0] for r in df.select("date").distinct().collect())


def add_postings(docs: DataFrame, root: str, *, new_hours: bool = True) -> None:
    """Add the postings of documents about to be appended; no old row is rewritten.

    Afterwards each hour of ``docs`` has the postings of all it holds.  Hours that have
    none yet get those of their earlier documents too; with ``new_hours=False`` they
    stay without.
    """
    spark = docs.sparkSession
    fields = text_fields_of(spark, root)
    hours = _dates(docs)
    held = read_postings(spark, root, None).where(F.col("date").isin(*hours))
    posted = _dates(held)
    if new_hours:
        earlier = read_docs(spark, root).where(F.col("date").isin(*[h for h in hours if h not in posted]))
        parts = ["date", *fields, *map(key_column, fields), *map(tokens_column, fields)]
        docs = docs.select(parts).unionByName(earlier.select(parts))
    else:
        docs = docs.where(F.col("date").isin(*posted))
    _write_postings(docs, root, fields, held)


def hours_without_postings(docs: DataFrame, postings: DataFrame) -> Column:
    """Whether a row's hour has documents but no postings, as a filter that prunes folders."""
    bare = docs.select("date").distinct().join(postings.select("date").distinct(), "date", "left_anti")
    return F.col("date").isin(*_dates(bare))


def complete_postings(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """``postings``, with those of hours that lack them built from ``docs``."""
    built = build_postings(docs.where(hours_without_postings(docs, postings)))
    return postings.unionByName(built)


# ---- writes -----------------------------------------------------------------------------------


def dealt_by_hour(df: DataFrame) -> DataFrame:
    """The rows of an hour in one task, or in a few if they are many; sorted by hour, as they are written."""
    return df.hint("rebalance", "date").sortWithinPartitions("date")


def _docs_writer(docs: DataFrame, max_docs: int | None):
    w = docs.write.partitionBy("date").option("compression", COMPRESSION)
    if max_docs:
        w = w.option("maxRecordsPerFile", int(max_docs))
    return w


def write_index(
    records: DataFrame,
    root: str,
    *,
    max_docs: int | None = None,
    text_fields: Sequence[str] = ("text",),
    postings: bool = True,
) -> DataFrame:
    """Index records under their own hours, appending to what the hours hold.

    ``records`` needs ``date`` (derived from ``timestamp`` when absent) and the
    ``text_fields``; all its columns are kept.  A null or malformed ``date`` fails the job.
    Existing rows and duplicates are kept.  ``max_docs`` caps the rows of a file.  With
    ``postings=False`` only hours that have postings already get more of them.  Empty
    input writes no hour folder.  Returns the docs read back.
    """
    spark = records.sparkSession
    if "date" not in records.columns:
        from hourglass.sources.feed import with_hour

        records = with_hour(records)
    records = checked_hours(records)
    docs = analyze(dealt_by_hour(records), text_fields)
    if path_exists(spark, f"{root}/{SCHEMA_DIR}"):
        saved = load_schema(spark, root)
        if [(f.name, f.dataType.simpleString()) for f in saved] != [(f.name, f.dataType.simpleString()) for f in docs.schema]:
            raise ValueError("records do not fit the index's schema")
    else:
        _save_schema(spark, root, docs.schema, text_fields)
    is_new = not path_exists(spark, f"{root}/{DOCS}")
    if not is_new:
        add_postings(analyze(records, text_fields), root, new_hours=postings)
    _docs_writer(docs, max_docs).mode("append").parquet(f"{root}/{DOCS}")
    if is_new and postings:
        _write_postings(read_docs(spark, root), root, text_fields)
    return read_docs(spark, root)


def replace_hours(
    records: DataFrame,
    root: str,
    hours: list[str],
    *,
    max_docs: int | None = None,
    text_fields: Sequence[str] = ("text",),
) -> None:
    """Make each hour of ``hours`` hold exactly the given records.

    Hours with records are replaced through dynamic partition overwrite; listed
    hours that get no records but exist are overwritten with an empty file.
    Rows whose ``date`` is not in ``hours`` fail the job.  Hours not listed are
    untouched.  Postings of the listed hours are rebuilt.
    """
    allowed = F.array(*[F.lit(h) for h in hours]) if hours else F.array().cast("array<string>")
    guarded = records.withColumn(
        "date",
        F.when(F.array_contains(allowed, F.col("date")), F.col("date")).otherwise(
            F.raise_error(F.lit("row outside the hours being replaced"))
        ),
    )
    guarded = checked_hours(guarded)
    docs = analyze(dealt_by_hour(guarded), text_fields)
    if not path_exists(docs.sparkSession, f"{root}/{SCHEMA_DIR}"):
        _save_schema(docs.sparkSession, root, docs.schema, text_fields)
    replace_docs(docs, root, hours, written=_dates(guarded), max_docs=max_docs)


def replace_docs(docs: DataFrame, root: str, hours: list[str], *, written: list[str], max_docs: int | None = None) -> None:
    """:func:`replace_hours` for analyzed documents, which may not be read from the same index.

    ``written`` lists those of ``hours`` that ``docs`` has rows for.
    """
    spark = docs.sparkSession
    (
        _docs_writer(docs, max_docs)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(f"{root}/{DOCS}")
    )
    # An empty result writes no folder, so what the hours held before would stay: it is
    # cleared by an empty file, as are the postings of hours that have no terms any more.
    has_terms = reduce(lambda a, b: a | b, [F.size(tokens_column(f)) > 0 for f in text_fields_of(spark, root)])
    termed = _dates(read_docs(spark, root).where(F.col("date").isin(*written) & has_terms))
    for sub, schema, filled in ((DOCS, docs.schema, written), (POSTINGS, POSTINGS_SCHEMA, termed)):
        data = T.StructType([f for f in schema if f.name != "date"])
        for h in hours:
            if h not in filled and path_exists(spark, f"{root}/{sub}/date={h}"):
                spark.createDataFrame([], data).write.mode("overwrite").parquet(f"{root}/{sub}/date={h}")
    rebuild_postings(spark, root, spark.createDataFrame([(h,) for h in termed], "date string"))


# ---- reads ------------------------------------------------------------------------------------


def read_docs(spark: SparkSession, root: str) -> DataFrame:
    """The index's documents with their saved schema; stray files are skipped.

    A missing index root raises; an index with no hours is an empty, typed
    DataFrame.
    """
    schema = load_schema(spark, root)
    path = f"{root}/{DOCS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    from pyspark.errors import AnalysisException

    try:
        found = (
            spark.read.option("basePath", path)
            .option("pathGlobFilter", "*.parquet")
            .parquet(path)
        )
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return spark.createDataFrame([], schema)  # a docs folder with no data files
    return found.select(*[F.col(f.name).cast(f.dataType) for f in schema])


def read_postings(spark: SparkSession, root: str, field: str | None = "text") -> DataFrame:
    """The postings of one text field, or of all with ``field=None``; empty when none were written."""
    path = f"{root}/{POSTINGS}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], POSTINGS_SCHEMA)
    found = (
        spark.read.schema(POSTINGS_SCHEMA)
        .option("basePath", path)
        .option("pathGlobFilter", "*.parquet")
        .parquet(path)
    )
    return found if field is None else found.where(F.col("field") == field)


def record_postings(docs: DataFrame, field: str = "text") -> DataFrame:
    """Record-level postings: one row per (hour, post_id, term) with its positions.

    Repeated copies of a record (equal ``post_id``) give one row.
    """
    exploded = docs.select(
        "date", "post_id", F.posexplode("tokens").alias("pos", "term")
    )
    return (
        exploded.groupBy("date", "post_id", "term")
        .agg(F.sort_array(F.collect_set("pos")).alias("positions"))
        .select("date", F.lit(field).alias("field"), "term", "post_id", "positions")
    )


def write_record_postings(postings: DataFrame, path: str) -> DataFrame:
    """Write record-level postings partitioned by hour, sorted by term within an hour."""
    (
        postings.hint("rebalance", "date")
        .sortWithinPartitions("date", "term")
        .write.mode("overwrite")
        .partitionBy("date")
        .parquet(path)
    )
    spark = postings.sparkSession
    return spark.read.option("basePath", path).parquet(path).select(postings.columns)


# ---- catalog and file layout ------------------------------------------------------------------


def file_counts(docs: DataFrame) -> DataFrame:
    """Per hour: documents and data files, from where each row was read."""
    return docs.select("date", F.col("_metadata.file_path").alias("_file")).groupBy(
        "date"
    ).agg(F.count(F.lit(1)).alias("n_docs"), F.countDistinct("_file").alias("n_files"))


def file_sizes(docs: DataFrame) -> DataFrame:
    """Per hour: documents, data files and their bytes, in all and for each file.

    Sizes come from the metadata that Spark reads with each file.
    """
    file = F.col("_metadata")
    per_file = docs.groupBy("date", file["file_path"].alias("_path"), file["file_size"].alias("n_bytes")).agg(F.count("*").alias("n_docs"))
    return per_file.groupBy("date").agg(
        F.sum("n_docs").alias("n_docs"),
        F.count("*").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.collect_list(F.struct("n_docs", "n_bytes")).alias("files"),
    )


def shard_catalog(shard_docs: DataFrame, cap: int = DEFAULT_MAX_DOCS) -> DataFrame:
    """Per folder hour of a shard index: shards, documents, largest shard, shards over cap."""
    per_shard = shard_docs.groupBy("date", "shard").agg(F.count(F.lit(1)).alias("n"))
    return per_shard.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_shards"),
        F.sum("n").alias("n_docs"),
        F.max("n").alias("max_shard_docs"),
        F.count_if(F.col("n") > cap).alias("over_cap"),
    )


def folder_of(date: Column) -> Column:
    """Index folder of an hour, relative to the index root's docs folder."""
    return F.concat(F.lit("date="), date)


def hour_of_location(file_path: Column) -> Column:
    """The hour recovered from the folder a stored row was read from."""
    return F.regexp_extract(file_path, r"/date=([^/]+)/[^/]*$", 1)


def _dense_offsets(df: DataFrame, group: list[str], order: list[str], salts: int) -> DataFrame:
    """Add ``_idx``: a 0-based position of each row within its group.

    Groups are split over ``salts`` sub-groups so that one huge group never
    lands in a single task; per-sub-group counts (a small table) give each
    sub-group its starting offset.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    counts = salted.groupBy(*group, "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_salt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = salted.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    )
    return (
        numbered.join(offsets, [*group, "_salt"])
        .withColumn("_idx", F.col("_offset") + F.col("_rn") - 1)
        .drop("_salt", "_rn", "_offset")
    )


def compact(
    docs: DataFrame,
    path: str,
    *,
    cap: int = DEFAULT_MAX_DOCS,
    order: list[str],
    salts: int | None = None,
) -> DataFrame:
    """Repack each hour into exactly ceil(n_docs / cap) files of at most ``cap`` rows.

    Rows get a position within their hour; position div cap names a file
    bucket, and each bucket goes whole to one task, so every file except the
    last of an hour is full.  The result is written to ``path`` (a new
    location) and read back.
    """
    spark = docs.sparkSession
    salts = salts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = _dense_offsets(docs, ["date"], order, salts)
    bucketed = numbered.withColumn("_bucket", (F.col("_idx") / F.lit(cap)).cast("long")).drop("_idx")
    (
        bucketed.repartition("date", "_bucket")
        .sortWithinPartitions("date", "_bucket")
        .drop("_bucket")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", cap)
        .partitionBy("date")
        .parquet(path)
    )
    return spark.read.option("basePath", path).parquet(path)


def audit(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: do the postings agree with the documents?

    Expected postings are rebuilt from the documents, and each hour's are compared with
    the stored ones by their number and a 128-bit hash of them all, in any order, so no
    posting is shuffled.  status is ``ok`` when they are equal, ``missing`` when the hour
    has documents but no postings, ``stale`` otherwise.
    """
    docs = read_docs(spark, root)
    parts = ["field", "_key", "term", "positions"]
    # Expected postings are all different, so no others of the same number have the same hash.
    whole = F.struct(F.bit_xor(F.xxhash64(*parts)), F.bit_xor(F.xxhash64(F.lit(1), *parts)))

    def summed(postings: DataFrame, name: str) -> DataFrame:
        return postings.groupBy("date").agg(F.count("*").alias(name), whole.alias(f"_{name}"))

    expected = summed(build_postings(docs, text_fields_of(spark, root)), "n_doc_terms")
    stored = summed(read_postings(spark, root, None), "n_postings")
    out = docs.groupBy("date").agg(F.count("*").alias("n_docs")).join(expected, "date", "full_outer").join(stored, "date", "full_outer")
    out = out.na.fill(0, ["n_docs", "n_doc_terms", "n_postings"])
    status = (
        F.when((F.col("n_doc_terms") == F.col("n_postings")) & F.col("_n_doc_terms").eqNullSafe(F.col("_n_postings")), F.lit("ok"))
        .when((F.col("n_docs") > 0) & (F.col("n_postings") == 0), F.lit("missing"))
        .otherwise(F.lit("stale"))
    )
    return out.select("date", "n_docs", "n_doc_terms", "n_postings", status.alias("status"))


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this run created (never a caller's path)."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def import_docs(docs: DataFrame, root: str) -> None:
    """Take over another index's documents as they are, filed by their ``date``, to lay out their files anew."""
    _save_schema(docs.sparkSession, root, docs.schema, [])
    _docs_writer(dealt_by_hour(docs), None).mode("append").parquet(f"{root}/{DOCS}")


def compact_index(
    spark: SparkSession, root: str, *, cap: int = DEFAULT_MAX_DOCS, hours: list[str] | None = None, order: list[str] | None = None
) -> DataFrame:
    """Repack the docs of an index into ceil(n / cap) files per hour, in place.

    The hours (all, or ``hours``) are first compacted into a staging folder
    this call creates under the shared checkpoint folder; each staged file is
    then written whole, by one task, into the index with dynamic partition
    overwrite, so every compacted hour is replaced at once and other hours are
    untouched.  The staging folder is removed afterwards.  Postings do not
    depend on file layout and stay as they are.  ``order`` names the columns that
    rows are numbered by.  Returns per-hour file counts.
    """
    from hourglass.session import new_work_dir

    docs = read_docs(spark, root)
    if hours is not None:
        docs = docs.where(F.col("date").isin(*hours))
    staging = new_work_dir(spark, "compact-staging")
    try:
        compact(docs, staging, cap=cap, order=order or [c for c in ("_key", "timestamp", "post_id") if c in docs.columns])
        staged = spark.read.option("basePath", staging).parquet(staging)
        (
            staged.withColumn("_file", F.col("_metadata.file_path"))
            .repartition("date", "_file")
            .sortWithinPartitions("date", "_file")
            .drop("_file")
            .select(*[f.name for f in docs.schema])
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", cap)
            .partitionBy("date")
            .parquet(f"{root}/{DOCS}")
        )
    finally:
        _remove_own_folder(spark, staging)
    return file_counts(read_docs(spark, root))
