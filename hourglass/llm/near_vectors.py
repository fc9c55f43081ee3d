"""Near-duplicate vectors by NN-descent over a distributed neighbour graph.

Every vector keeps a list of its nearest known neighbours.  Lists start from
random-projection orders, in which near vectors mostly stand close together, and
are refined with the idea that a neighbour's neighbour is likely a neighbour: the
neighbours of each vector, in both directions, are compared with one another.  A
list that is full of links is saturated and may grow to twice its length in each
round.  Two audits look for missing links, and refinement goes on while there are any.
One compares sampled vectors with all others, which shows gaps in dense places.  The
other searches all vectors again in new orders, which shows links that are rare: what
it finds doesn't depend on what was found before.

Links are the edges at or above the threshold.  Their connected components are
found first; then the vectors of a component, in which all their links must lie,
are compared in square tiles, which counts every link without writing any down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.graph import connected_components, stored

#: Neighbours in a list that isn't saturated.
LIST = 8
#: Random-projection orders in a search, at least, and vectors compared side by side in each.
ORDERS = 8
SIDE_BY_SIDE = 128
#: Vectors compared with all others in the audit.
AUDITED = 256
#: Rounds in which saturated lists grow, and rounds after which missing links are an error.
GROWING_ROUNDS = 6
MOST_ROUNDS = 20
#: Side of a tile when counting links.
TILE = 512
_PLANES = 24


def _unit(blobs: list[bytes]) -> np.ndarray:
    """Unit vectors in double precision from stored single-precision ones."""
    x = np.frombuffer(b"".join(blobs), dtype=np.float32).reshape(len(blobs), -1).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small ones in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector as bytes; null when it can't link: null, empty, zero, or with a null or non-finite component."""
    for batch in batches:
        out = []
        for values in batch.column(1):
            blob = None
            if values.is_valid and len(values) and not values.values.null_count:
                x = values.values.to_numpy(zero_copy_only=False).astype(np.float32)
                if np.isfinite(x).all() and x.any():
                    blob = (x + np.float32(0)).tobytes()  # -0.0 becomes 0.0
            out.append(blob)
        yield pa.record_batch([batch.column(0), pa.array(out, pa.binary())], names=["id", "v"])


def _orders(dims: int, orders: int, search: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every vector once for each order, with its place in it: the sides of random planes it lies on."""
    planes = np.random.default_rng([11, search]).normal(size=(dims, orders * _PLANES))
    weights = 1 << np.arange(_PLANES - 1, -1, -1)
    for batch in batches:
        blobs = batch.column(1).to_pylist()
        if blobs:
            sides = (_unit(blobs) @ planes > 0).reshape(len(blobs), orders, _PLANES) @ weights
            place = (sides + (np.arange(orders) << _PLANES)).T.ravel()
            yield pa.record_batch([pa.array(place), pa.array(np.tile(batch.column(0).to_numpy(), orders)), pa.array(blobs * orders, pa.binary())], names=["place", "c", "v"])


def _best(ids: np.ndarray, vectors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's ``n`` nearest among the given ones: ``from, to, cosine``."""
    near = vectors @ vectors.T
    np.fill_diagonal(near, -2)
    n = min(n, len(ids) - 1)
    top = np.argpartition(-near, n - 1, axis=1)[:, :n]
    return np.repeat(ids, n), ids[top].ravel(), np.take_along_axis(near, top, axis=1).ravel()


_EDGES = "a long, b long, near double"


def _edges(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    return pa.record_batch([pa.array(c) for c in columns], names=["a", "b", "near"])


def _side_by_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids: list[int] = []
    blobs: list[bytes] = []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        blobs += batch.column(1).to_pylist()
        found = []
        while len(ids) >= 2 * SIDE_BY_SIDE:
            found.append(_best(np.array(ids[:SIDE_BY_SIDE]), _unit(blobs[:SIDE_BY_SIDE]), LIST // 2))
            del ids[: SIDE_BY_SIDE // 2], blobs[: SIDE_BY_SIDE // 2]  # half of them again with the next
        yield _edges(found)
    if len(ids) > 1:
        yield _edges([_best(np.array(ids), _unit(blobs), LIST // 2)])


def _search(vectors: DataFrame, dims: int, orders: int, search: int) -> DataFrame:
    """Near vectors in ``orders`` random-projection orders; each ``search`` has its own."""
    spread = vectors.select("c", "v").mapInArrow(lambda it: _orders(dims, orders, search, it), "place long, c long, v binary")
    return spread.repartitionByRange("place", "c").sortWithinPartitions("place", "c").select("c", "v").mapInArrow(_side_by_side, _EDGES)


def _among_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for around in batch.column(0).to_pylist():
            own = {x["b"]: x["v"] for x in around}
            if len(own) > 1:
                found.append(_best(np.array(list(own)), _unit(list(own.values())), 2))
        yield _edges(found)


def _merged(edges: DataFrame, threshold: float, most: int) -> DataFrame:
    """Neighbour lists from all edges known: the nearest, and links beyond those up to ``most``."""
    best = Window.partitionBy("a").orderBy(F.desc("near"), "b")
    lists = edges.where("a <> b").dropDuplicates(["a", "b"]).withColumn("place", F.row_number().over(best))
    return lists.where((F.col("place") <= LIST) | ((F.col("place") <= most) & (F.col("near") >= threshold)))


def _audit(vectors: DataFrame, count: int, groups: DataFrame, threshold: float) -> float:
    """The share of links of sampled vectors, found by comparing them with all, that stay in a component."""
    grouped = vectors.join(groups.withColumnRenamed("node", "c"), "c", "left").select("c", "v", F.coalesce("label", "c").alias("label"))
    few = grouped.where(F.pmod(F.xxhash64("c"), F.lit(max(1, count))) < 2 * AUDITED)  # about twice the sample, at any size
    sample = few.orderBy(F.xxhash64("c"), "c").limit(AUDITED).collect()
    asked = vectors.sparkSession.sparkContext.broadcast((np.array([r["c"] for r in sample]), np.array([r["label"] for r in sample]), _unit([r["v"] for r in sample])))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, own = asked.value
        for batch in batches:
            if batch.num_rows:
                c, label = batch.column(0).to_numpy(), batch.column(2).to_numpy()
                links = (_unit(batch.column(1).to_pylist()) @ own.T >= threshold) & (c[:, None] != ids)
                yield pa.record_batch([pa.array([int(links.sum())]), pa.array([int((links & (label[:, None] == labels)).sum())])], names=["links", "found"])

    links, found = grouped.mapInArrow(compared, "links long, found long").agg(F.sum("links"), F.sum("found")).first()
    return found / links if links else 1.0


def _joined(links: DataFrame, groups: DataFrame) -> bool:
    """Whether every link lies within a component."""
    for end in ("a", "b"):
        own = groups.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}"))
        links = links.join(own, end, "left")
    return links.where("label_a IS NULL OR label_b IS NULL OR label_a <> label_b").isEmpty()


def _tiles(threshold: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            links = _unit([x["v"] for x in a]) @ _unit([x["v"] for x in b]).T >= threshold
            own = np.array([x["c"] for x in a])
            links |= own[:, None] == np.array([x["c"] for x in b])  # copies link whatever rounding says
            ids.append(own)
            counts.append(links @ np.array([x["copies"] for x in b]))
        yield pa.record_batch([pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts).astype(np.int64))], names=["c", "links"])


def vector_groups(table: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Vectors linked by a cosine of ``threshold`` or more: ``<id>, n_links, component_id, kept``.

    One row for each row of ``table``.  ``n_links`` counts the other rows linked directly;
    ``component_id`` is the smallest id that links lead to, the row's own included; ``kept``
    marks rows that have it.  A vector that is null, empty, zero, or holds a null or
    non-finite component links with nothing; so do vectors of different lengths.
    Repeated rows link with each other.  Other columns are ignored.
    """
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"))
    rows = stored(rows.mapInArrow(_packed, "id long, v binary").withColumn("c", F.xxhash64("v")), "vectors")
    vectors = stored(rows.where("v IS NOT NULL").groupBy("c").agg(F.any_value("v").alias("v"), F.count("*").alias("copies")), "vector-classes")
    links = None
    for (size,) in vectors.select(F.length("v")).distinct().collect():  # one pass for each length in use
        own = _links(vectors.where(F.length("v") == size), size // 4, threshold)
        links = own if links is None else links.unionByName(own)
    if links is None:
        found = rows.withColumns({"links": F.lit(1), "group": F.lit(None).cast("long")})
    else:
        found = rows.join(links, "c", "left")
    smallest = found.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("smallest"))
    found = found.join(smallest, "group", "left").withColumn("component_id", F.coalesce("smallest", "id"))
    return found.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(1)) - 1).cast("long").alias("n_links"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def _links(vectors: DataFrame, dims: int, threshold: float) -> DataFrame:
    """``c, group, links`` of every class: its component, and rows within the threshold, itself included."""
    count = vectors.count()
    orders = max(ORDERS, count.bit_length())  # near vectors stand close together less often in a larger table
    lists = stored(_merged(_search(vectors, dims, orders, 0), threshold, LIST), "neighbours")
    again = lists.select("a", "b", "near").limit(0)
    for k in range(1, MOST_ROUNDS + 1):
        most = LIST << min(k, GROWING_ROUNDS)
        back = Window.partitionBy("a").orderBy(F.xxhash64("b", F.lit(k)))
        reverse = lists.select(F.col("b").alias("a"), F.col("a").alias("b")).withColumn("place", F.row_number().over(back))
        around = lists.where(F.col("place") <= LIST).select("a", "b").unionByName(reverse.where(F.col("place") <= LIST).select("a", "b"))
        near = around.join(vectors.select(F.col("c").alias("b"), "v"), "b").groupBy("a").agg(F.collect_list(F.struct("b", "v")).alias("around"))
        known = lists.drop("place").unionByName(again).unionByName(near.select("around").mapInArrow(_among_neighbours, _EDGES))
        lists = stored(_merged(known, threshold, most), "neighbours")
        groups = stored(connected_components(lists.where(F.col("near") >= threshold)), "vector-groups")
        again = stored(_search(vectors, dims, orders, k).where((F.col("a") != F.col("b")) & (F.col("near") >= threshold)), "links-again")
        if _joined(again, groups) and _audit(vectors, count, groups, threshold) == 1.0:
            break
    else:
        raise RuntimeError(f"links between vectors are still missing after {MOST_ROUNDS} rounds")

    # All links lie within a component: count them tile by tile.
    sizes = groups.groupBy("label").count()
    tiled = vectors.join(groups.withColumnRenamed("node", "c"), "c", "left").select("c", "v", "copies", F.coalesce("label", "c").alias("group"))
    many = tiled.join(sizes.withColumnRenamed("label", "group"), "group")
    tile = F.pmod(F.xxhash64("c", F.lit(1)), F.ceil(F.col("count") / TILE))
    tiles = stored(many.groupBy("group", tile.alias("tile")).agg(F.collect_list(F.struct("c", "v", "copies")).alias("own")), "vector-tiles")
    pairs = tiles.select("group", F.col("own").alias("x")).join(tiles.select("group", F.col("own").alias("y")), "group")
    counted = pairs.select("x", "y").mapInArrow(lambda it: _tiles(threshold, it), "c long, links long").groupBy("c").agg(F.sum("links").alias("links"))
    return tiled.join(counted, "c", "left").select("c", "group", F.coalesce("links", "copies").alias("links"))
