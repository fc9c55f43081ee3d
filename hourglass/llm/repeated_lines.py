"""Removal of lines that many documents share, with levelled sorted runs.

Documents come in batches, from the largest ids to the smallest.  The hashes of lines
already seen lie in sorted runs.  Each batch merges its own lines with every run and
keeps those that none holds (a merge anti-join): their largest document is in this batch.
These new lines are added as a run of the first level; when a level is full, its runs are
merged into one of the next level, so there are only a few to look through.

A run is a table bucketed and sorted by hash.  Merging a batch with it needs no exchange of
the run, however many lines it holds.  A line that a large part of all documents share
never lands in one task: it is looked up by a small broadcast of the few such lines, and
compared with its keeper by hash and document together.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.llm.graph import stored
from hourglass.session import new_work_dir

#: Batches of documents, and runs of a level that are merged into one of the next.
BATCHES = 6
LEVEL_RUNS = 3
#: A line counts as hot from this share of all lines on, so there are at most as many hot lines as its inverse.
HOT_SHARE = 0.001

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HASH = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """What two equal lines share: the line without white space at its ends, with A-Z lowered."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), _UPPER, _UPPER.lower())


class SortedRuns:
    """Hashes with the document that keeps their line, in levels of sorted runs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        writer = rows.repartition(self.buckets, *_HASH).write.bucketBy(self.buckets, *_HASH).sortBy(*_HASH)
        writer.option("path", new_work_dir(self.spark, "line-run")).saveAsTable(name)
        return name

    def _runs(self) -> list[str]:
        return [name for level in self.levels for name in level]

    def unseen(self, lines: DataFrame) -> DataFrame:
        """The rows of ``lines`` whose hash no run holds."""
        return reduce(lambda left, name: left.join(self.spark.table(name).hint("merge"), _HASH, "left_anti"), self._runs(), lines)

    def add(self, lines: DataFrame) -> None:
        """Add hashes that no run holds as a new run; merge the levels this fills."""
        run, level = self._write(lines), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < LEVEL_RUNS:
                return
            full, self.levels[level] = self.levels[level], []
            run = self._write(reduce(DataFrame.unionByName, map(self.spark.table, full)))
            self._forget(full)
            level += 1

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")  # the entry in the catalog; the files stay in the scratch folder

    def close(self) -> DataFrame:
        """Everything the runs hold, as one plain table."""
        held = stored(reduce(DataFrame.unionByName, map(self.spark.table, self._runs())), "line-keepers")
        for level in self.levels:
            self._forget(level)
        self.levels = []
        return held


def _lines(texts: DataFrame, min_chars: int) -> DataFrame:
    """The lines long enough to be looked at: document, text, place and hash."""
    parts = texts.select("id", "same", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    long = parts.select("id", "same", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    return long.select("id", "same", "place", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _common(lines: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``lines`` whose hash at least ``min_docs`` documents hold."""
    counts = lines.groupBy(*_HASH).agg(F.countDistinct("id").alias("docs"), F.count("*").alias("n"))
    common = stored(counts.where(F.col("docs") >= min_docs), "common-lines")
    least = max(1.0, lines.count() * HOT_SHARE)
    hot, others = common.where(F.col("n") >= least).select(_HASH), common.where(F.col("n") < least).select(_HASH)
    in_hot = lines.join(F.broadcast(hot), _HASH, "left_semi")
    return in_hot.unionByName(lines.join(F.broadcast(hot), _HASH, "left_anti").join(others, _HASH, "left_semi"))


def without_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the lines that many documents share: ``<id>, n_lines, n_dropped, kept_text``.

    Lines end at ``\\n``.  Two are equal when they differ only in white space at their ends and
    in the case of A-Z.  A line of at least ``min_chars`` characters, without that white space, that
    at least ``min_docs`` documents hold stays only in the one with the largest id, there in every
    place.  The other lines stay as they are.

    One row for each row of ``docs``.  A null text counts as empty, which is one empty line.  Rows with
    the same id are one document.  Rows without id are one document too, smaller than all others.
    Texts of any length and number of lines are treated alike.  An empty table gives an empty result.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("id"), F.col(id_col).alias("own_id"), text.alias("text"))
    texts = texts.withColumn("same", F.xxhash64("text"))  # tells rows with the same id apart
    lines = stored(_lines(texts, min_chars), "lines")
    bounds = lines.agg(F.percentile_approx("id", [k / BATCHES for k in range(1, BATCHES)])).first()[0] or []
    batch = reduce(lambda n, bound: n + (F.col("id") <= bound).cast("int"), bounds, F.lit(0))
    common = stored(_common(lines, min_docs).withColumn("batch", batch), "repeated-lines")

    runs = SortedRuns(docs.sparkSession)
    for k in range(len(bounds) + 1):
        own = common.where(F.col("batch") == k).groupBy(*_HASH).agg(F.max("id").alias("id"))
        runs.add(runs.unseen(own))
    dropped = common.join(runs.close(), [*_HASH, "id"], "left_anti")

    # Flags up to a text's last dropped line, so that each line finds its own in one step.
    places = dropped.groupBy("id", "same").agg(F.sort_array(F.collect_set("place")).alias("places"))
    flags = F.expr("flatten(transform(places, (p, i) -> concat(array_repeat(false, p - if(i = 0, 0, places[i - 1] + 1)), array(true))))")
    # A merge join at every size, so that the room its shuffle takes grows in proportion to the texts.
    marked = texts.join(places.select("id", "same", flags.alias("flags")).hint("merge"), ["id", "same"], "left")
    kept = marked.select("own_id", "flags", F.split("text", "\n").alias("lines")).select(
        F.col("own_id").alias(id_col),
        F.size("lines").cast("long").alias("n_lines"),
        F.expr("filter(lines, (line, i) -> NOT coalesce(get(flags, i), false))").alias("kept"),
    )
    return kept.select(id_col, "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("kept_text"))
