"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

The similarity of all pairs is a sparse matrix product: document by n-gram
incidence, times its transpose.  Almost every entry of that product is far below
the threshold, and size-derived bounds tell which before the entry is formed:

* Put all n-grams in one fixed order.  Two sets that are similar enough must
  share an n-gram among the first few of each, so only those columns of the
  incidence matrix are multiplied.
* The order puts n-grams that many documents hold last, so shared passages
  and templates hardly ever become one of those columns.  The order decides the
  amount of work, never the result.
* A pair that first meets at rank ``i`` of one set and ``j`` of the other can
  overlap in at most ``min(n1 - i, n2 - j)`` n-grams; pairs whose bound is
  too low are discarded, as are pairs of too different sizes.

The product is formed in two blocks.  The first multiplies each column's
*pivot* (the document with the fewest rarer n-grams) by the column's other
documents, which joins most groups of near copies with a number of pairs linear
in the rows.  The second takes the pairs of each column that are still in
different groups.  Overlaps are then accumulated over the whole sets, so the
links are exact.  Equal sets are merged into one class beforehand: thousands
of exact copies cost as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.graph import connected_components, stored
from hourglass.llm.shingles import mix, shingle_sets

#: The common n-grams sorted last: at most this many (4 bytes each, broadcast), the most
#: frequent first, and only those that more documents hold.  Both only steer the amount of work.
COMMON_NGRAMS = 1 << 20
COMMON_FROM = 8
#: N-grams a task counts before it passes its counts on.
COUNTED_AT_ONCE = 1 << 22
#: Bits of the filter that picks the texts whose sets are compared.  It is broadcast (16 MB) and
#: never drops a wanted text; a corpus with more wanted texts than this should have more.
WANTED_BITS = 1 << 27


@dataclass(frozen=True)
class Similarity:
    """Two sets link when ``per * overlap >= share * union``, over n-grams of ``words`` words."""

    words: int = 5
    share: int = 80
    per: int = 100

    def prefix(self, n: int) -> int:
        """How many first n-grams of a set of ``n`` must hold one of any similar set."""
        return n - -(-self.share * n // self.per) + 1

    def overlap_sql(self, n1: str, n2: str) -> str:
        """Smallest overlap that links sets of these sizes."""
        return f"ceil({self.share}D * ({n1} + {n2}) / {self.per + self.share} - 1e-9)"

    def may_link_sql(self, a: str, b: str) -> str:
        """Whether sizes and ranks of two entries of a column leave a link possible."""
        return (
            f"{self.per} * least({a}.n, {b}.n) >= {self.share} * greatest({a}.n, {b}.n) AND "
            f"least({a}.n - {a}.place, {b}.n - {b}.place) >= {self.overlap_sql(f'{a}.n', f'{b}.n')}"
        )

    def linked(self, overlap: int, n1: int, n2: int) -> bool:
        return self.per * overlap >= self.share * (n1 + n2 - overlap)


def _class_of(grams: np.ndarray) -> int:
    """A 64-bit fingerprint of a set; equal sets, and practically only those, share it."""
    return int(mix(mix(grams).sum(keepdims=True) + np.uint64(len(grams)))[0].view(np.int64))


def _short(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(32)).astype(np.uint32)


def _documents_and_counts(rule: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document, then rows with counts of the n-grams of this task's classes.

    Counted are those in a prefix under plain hash order and those met twice here.
    """
    seen: set[int] = set()
    whole: list[np.ndarray] = []
    heads: list[np.ndarray] = []

    def counts() -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(whole), return_counts=True)
        keep = n > 1
        keep[np.searchsorted(grams, np.unique(np.concatenate(heads)))] = True
        grams, n = grams[keep], n[keep]
        nothing = pa.nulls(len(grams), pa.int64())
        return pa.record_batch([nothing, nothing, pa.array(n, pa.int32()), pa.array(grams.view(np.int32))], names=_COUNT_FIELDS)

    held = 0
    for batch in batches:
        classes, sizes = [], []
        for grams in shingle_sets(batch.column(1), rule.words):
            sizes.append(len(grams))
            classes.append(_class_of(grams) if len(grams) else None)
            if len(grams) and classes[-1] not in seen:
                seen.add(classes[-1])
                whole.append(_short(grams))
                heads.append(whole[-1][: rule.prefix(len(grams))])
                held += len(grams)
        yield pa.record_batch([batch.column(0), pa.array(classes, pa.int64()), pa.array(sizes, pa.int32()), pa.nulls(len(sizes), pa.int32())], names=_COUNT_FIELDS)
        if held >= COUNTED_AT_ONCE:
            yield counts()
            seen, whole, heads, held = set(), [], [], 0
    if held:
        yield counts()


_COUNT_FIELDS = ["doc_id", "class", "n", "gram"]


def _most_common(counts: DataFrame) -> np.ndarray:
    """The n-grams that most documents hold, at most ``COMMON_NGRAMS``, down to a number of documents that allows it."""
    counts = counts.withColumn("level", F.floor(F.log2("docs") * 16))
    room, lowest = COMMON_NGRAMS, None
    for level, n in sorted(counts.groupBy("level").count().collect(), reverse=True):  # a few hundred levels at most
        room -= n
        if room < 0:
            break
        lowest = level
    found = counts.where(F.col("level") >= F.lit(lowest).cast("long"))
    return found.select("gram").toPandas()["gram"].to_numpy(np.int32)


def _columns(rule: Similarity, common: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The entries of the incidence matrix that are multiplied: each class's first n-grams."""
    seen: set[int] = set()
    for batch in batches:
        out: list[list[np.ndarray]] = [[], [], [], []]
        for grams in shingle_sets(batch.column(0), rule.words):
            if not len(grams) or (key := _class_of(grams)) in seen:
                continue
            seen.add(key)
            take = rule.prefix(len(grams))
            if len(common):
                short = _short(grams)
                last = common[np.minimum(np.searchsorted(common, short), len(common) - 1)] == short
                grams_in_order = grams[~last][:take]
                if len(grams_in_order) < take:
                    grams_in_order = np.append(grams_in_order, grams[last][: take - len(grams_in_order)])
            else:
                grams_in_order = grams[:take]
            for column, values in zip(out, (grams_in_order.view(np.int64), np.full(take, key, np.int64), np.full(take, len(grams), np.int32), np.arange(take, dtype=np.int32)), strict=True):
                column.append(values)
        if len(seen) > 1_000_000:
            seen.clear()
        if out[0]:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in out], names=["gram", "class", "n", "place"])


def _whole_sets(rule: Similarity, wanted: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The n-gram sets of the classes whose bit is set in ``wanted``, eight bytes for each n-gram."""
    seen: set[int] = set()
    for batch in batches:
        keys, sets = [], []
        for grams in shingle_sets(batch.column(0), rule.words):
            if len(grams):
                key = _class_of(grams)
                bit = key % WANTED_BITS
                if wanted[bit >> 3] >> (bit & 7) & 1 and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    sets.append(grams.tobytes())
        yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(sets, pa.binary())], names=["class", "grams"])


def _bits(classes: DataFrame) -> np.ndarray:
    """A bitmap of ``WANTED_BITS`` bits with those of ``classes`` set."""
    bit = F.pmod("class", F.lit(WANTED_BITS)) + 1  # Spark's bitmaps count from 1
    parts = classes.select(F.bitmap_bucket_number(bit).alias("part"), F.bitmap_bit_position(bit).alias("bit"))
    wanted = np.zeros((WANTED_BITS >> 15, 4096), dtype=np.uint8)
    for row in parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect():
        wanted[row["part"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return wanted.ravel()


def _links(rule: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = [], []
        for x, y, p, q in zip(*(batch.column(k).to_pylist() for k in ("a", "b", "grams_a", "grams_b")), strict=True):
            s, t = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            both = np.sort(np.concatenate([s, t]))
            if rule.linked(int((both[1:] == both[:-1]).sum()), len(s), len(t)):
                a.append(x)
                b.append(y)
        yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def ngram_components(docs: DataFrame, rule: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by n-gram similarity: ``<id>, n_shingles, component_id``.

    One row for each row of ``docs``.  ``component_id`` is the smallest id among
    the documents that links lead to, the row's own included.  Null, empty and
    wordless texts have no n-grams and are alone.  Repeated rows and ids are
    kept and grouped like others.  Rows with a null id take part; one whose
    group has no other id gets a null component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    scanned = stored(docs.mapInArrow(lambda it: _documents_and_counts(rule, it), "doc_id long, class long, n int, gram int"), "ngram-sizes")
    rows = scanned.where("gram IS NULL").select("doc_id", "class", "n")
    counts = scanned.where("gram IS NOT NULL").groupBy("gram").agg(F.sum("n").alias("docs")).where(F.col("docs") > COMMON_FROM)
    common = _most_common(stored(counts, "ngram-counts"))
    shared = spark.sparkContext.broadcast(np.sort(common.view(np.uint32)))

    entries = docs.select("text").mapInArrow(lambda it: _columns(rule, shared.value, it), "gram long, class long, n int, place int")
    column = Window.partitionBy("gram")
    ranked = column.orderBy("place", "n", "class")
    entries = (
        entries.withColumns({"p": F.first(F.struct("place", "n", "class")).over(ranked), "before": F.lag("class").over(ranked)})
        .withColumns({"lo": F.min("class").over(column), "hi": F.max("class").over(column)})
        .where("lo < hi AND (before IS NULL OR before <> class)")  # several classes, each once
    )
    columns = stored(entries.select("gram", "class", "n", "place", "p"), "ngram-columns")

    def links(pairs: DataFrame) -> DataFrame:
        """The ``pairs(a, b)`` of classes whose whole sets are similar enough."""
        pairs = stored(pairs.distinct(), "ngram-pairs")
        wanted = spark.sparkContext.broadcast(_bits(pairs.select(F.explode(F.array("a", "b")).alias("class"))))
        sets = docs.select("text").mapInArrow(lambda it: _whole_sets(rule, wanted.value, it), "class long, grams binary")
        sets = stored(sets, "ngram-sets").dropDuplicates(["class"])
        pairs = pairs.join(sets.select(F.col("class").alias("b"), F.col("grams").alias("grams_b")), "b")
        pairs = pairs.join(sets.select(F.col("class").alias("a"), F.col("grams").alias("grams_a")), "a")
        return stored(pairs.mapInArrow(lambda it: _links(rule, it), "a long, b long"), "ngram-links")

    first = columns.alias("x").where("x.class <> x.p.class AND " + rule.may_link_sql("x.p", "x"))
    found = links(first.select(F.least("class", "p.class").alias("a"), F.greatest("class", "p.class").alias("b")))
    groups = stored(connected_components(found), "ngram-groups")

    # Columns that still hold several groups: pairs of members of different groups, except
    # within the column's largest group, which has none.
    labelled = columns.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "gram", "class", "n", "place", F.coalesce("label", "class").alias("label")
    )
    main = labelled.groupBy("gram", "label").agg(F.count("*").alias("k")).groupBy("gram").agg(
        F.max(F.struct("k", "label"))["label"].alias("main"), F.count("*").alias("groups")
    )
    open_columns = stored(labelled.join(main.where("groups > 1"), "gram"), "ngram-open")
    x, y = open_columns.where("label <> main").alias("x"), open_columns.alias("y")
    rest = x.join(y, F.expr("x.gram = y.gram AND x.label <> y.label AND (y.label = y.main OR x.class < y.class) AND " + rule.may_link_sql("x", "y")))
    found = found.unionByName(links(rest.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"))))
    groups = connected_components(found)

    classes = rows.where("class IS NOT NULL").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    members = classes.join(groups.withColumnRenamed("node", "class"), "class", "left").select(
        "class", "doc_id", F.coalesce("label", "class").alias("label")
    )
    smallest = members.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    component = members.join(smallest, "label").select("class", "component_id")
    return rows.join(component, "class", "left").select(
        F.col("doc_id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
