"""Exact search for the vectors with the highest inner products, by two cover trees.

Data and queries are dealt into blocks around a few pivots, and every pair of a
query block and a data block is searched by a pair of cover trees at once. The
inner product of any query within ``rq`` of a centre ``q`` and any vector within
``rd`` of a centre ``d`` is at most ``q.d + |q| rd + |d| rq + rq rd``. If that is
below the worst kth score in the query node, the pair of nodes is left out. Each
query block first meets the data block that promises most, so that the others
start with good scores to beat.

A data block goes to one task, which builds its tree once. The query blocks, which
are smaller, pass by it one after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import kept, read

PIVOTS = 16
QUERY_BLOCK, DATA_BLOCK = 4_096, 65_536
# Components of a block at most, so that blocks of long vectors have fewer rows.
BLOCK_COMPONENTS = 1 << 22
LEAF, CHILDREN = 1_024, 8
# Sums of products below this are exact in single precision.
SINGLE = 1 << 24


@dataclass
class Node:
    """A cover tree node: rows start to end of its tree lie within radius of the centre."""

    start: int
    end: int
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """Order of the points and the root. Children cover their points with half the radius, if a few can.

    Points that hardly part stay together: many tiny nodes would cost more than they spare.
    """
    order = np.arange(len(points))

    def build(start: int, end: int, centre: np.ndarray) -> Node:
        own = points[order[start:end]]
        away = np.linalg.norm(own - centre, axis=1)
        node = Node(start, end, centre, float(away.max()))
        if end - start > LEAF and node.radius > 0:
            nearest, child, centres = away, np.zeros(end - start, int), [centre]
            while len(centres) < CHILDREN and nearest.max() > node.radius / 2:
                centres.append(own[nearest.argmax()])
                distance = np.linalg.norm(own - centres[-1], axis=1)
                child[distance < nearest] = len(centres) - 1
                nearest = np.minimum(nearest, distance)
            by_child = np.argsort(child, kind="stable")
            order[start:end] = order[start:end][by_child]
            edges = start + np.searchsorted(child[by_child], np.arange(len(centres) + 1))
            spans = [(a, b, c) for a, b, c in zip(edges[:-1], edges[1:], centres) if b > a]
            if max(b - a for a, b, _ in spans) <= 0.75 * (end - start):
                node.children = [build(int(a), int(b), c) for a, b, c in spans]
        return node

    return order, build(0, len(points), points.mean(axis=0, dtype=float))


class Best:
    """The k best (score, id) of each query so far, ties to the smaller id. Scores below ``least`` don't count."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least
        self.score = np.full((len(least), k), -np.inf, least.dtype)
        self.id = np.full((len(least), k), np.iinfo(np.int64).max)

    def to_beat(self, start: int, end: int) -> np.ndarray:
        return np.maximum(self.score[start:end, -1], self.least[start:end])

    def add(self, start: int, end: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Meet the queries start to end with more vectors."""
        good = scores >= self.to_beat(start, end)[:, None]
        if scores.shape[1] > self.k and np.count_nonzero(good) > 2 * self.k * len(scores):
            good &= scores >= np.partition(scores, -self.k, axis=1)[:, -self.k, None]
        row, column = np.nonzero(good)
        score, id_ = scores[row, column], ids[column]
        new = (score > self.score[start + row, -1]) | ((score > -np.inf) & (id_ < self.id[start + row, -1]))
        row, score, id_ = row[new], score[new], id_[new]
        if len(row):
            met = np.unique(row)
            rows = np.concatenate([row, np.repeat(met, self.k)])
            score = np.concatenate([score, self.score[start + met].ravel()])
            id_ = np.concatenate([id_, self.id[start + met].ravel()])
            order = np.lexsort((id_, -score, rows))
            rows = rows[order]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows)
            best = order[place < self.k]
            self.score[start + met], self.id[start + met] = score[best].reshape(-1, self.k), id_[best].reshape(-1, self.k)


class Searched:
    """Vectors in the order of their cover tree."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        order, self.root = cover_tree(points)
        self.ids, self.points = ids[order], points[order]

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, id, score) of each query's best k with a score of at least ``least``, itself left out."""
        order, root = cover_tree(queries)
        query_ids, queries = query_ids[order], queries[order]
        best = Best(least[order].astype(queries.dtype), k)

        def bound(q: Node, d: Node) -> float:
            q_size, d_size = np.linalg.norm(q.centre), np.linalg.norm(d.centre)
            most = q.centre @ d.centre + q_size * d.radius + d_size * q.radius + q.radius * d.radius
            return most + 1e-9 * (q_size + q.radius) * (d_size + d.radius)

        def score(q: slice, d: slice) -> None:
            scores = queries[q] @ self.points[d].T
            if np.isin(query_ids[q], self.ids[d]).any():
                scores[query_ids[q, None] == self.ids[None, d]] = -np.inf
            best.add(q.start, q.stop, scores, self.ids[d])

        def parts(node: Node) -> list[slice]:
            return [slice(i, min(i + LEAF, node.end)) for i in range(node.start, node.end, LEAF)]

        def meet(q: Node, d: Node) -> None:
            if bound(q, d) < best.to_beat(q.start, q.end).min():
                return
            if d.children and (d.radius >= q.radius or not q.children):
                for child in sorted(d.children, key=lambda c: -bound(q, c)):
                    meet(q, child)
            elif q.children:
                for child in q.children:
                    meet(child, d)
            else:
                for some in parts(q):
                    for others in parts(d):
                        score(some, others)

        meet(root, self.root)
        row, place = np.nonzero(best.score > -np.inf)
        return query_ids[row], best.id[row, place], best.score[row, place].astype(np.int64)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), width), np.int32)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[np.repeat(np.arange(len(sizes)), sizes), place] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` (vec_id, vector) with the number of the nearest pivot, ``cell``."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = (pivots**2).sum(axis=1) - 2 * _matrix(batch.column("vector"), pivots.shape[1]) @ pivots.T
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1), pa.int32())], ["vec_id", "vector", "cell"])

    return vectors.select("vec_id", "vector").mapInArrow(nearest, "vec_id long, vector array<long>, cell int")


def _blocks(cells: DataFrame, width: int, size: int, number: np.dtype) -> DataFrame:
    """(block, ids, points): vectors of one cell, dealt into as many blocks as keep each near ``size``.

    A block is one row, its ids and its matrix of ``number`` as bytes. Blocks are named by cell and part.
    """
    counts = {r["cell"]: r["count"] for r in cells.groupBy("cell").count().collect()}
    size = min(size, max(1, BLOCK_COMPONENTS // max(1, width)))
    parts = {cell: -(-n // size) for cell, n in counts.items()}
    block = F.concat_ws("-", "cell", F.pmod(F.xxhash64("vec_id"), _by_cell(parts, F.col("cell"))))

    def pack(rows: pa.Table) -> pa.Table:
        ids, vectors = (pa.concat_arrays(rows.column(c).chunks) for c in ("vec_id", "vector"))
        columns = [rows.column("block")[0].as_py(), ids.to_numpy().tobytes(), _matrix(vectors, width).astype(number).tobytes()]
        return pa.table([[value] for value in columns], ["block", "ids", "points"])

    rows = cells.select(block.alias("block"), "vec_id", "vector")
    return rows.groupBy("block").applyInArrow(pack, "block string, ids binary, points binary")


def _by_cell(values: dict[int, int | str], cell: Column) -> Column:
    """The value of a cell. There are at most ``PIVOTS`` of them, so they fit into the query."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair]), cell)


def _scores(data: DataFrame, queries: DataFrame, shape: tuple[int, np.dtype, type], k: int, name: str) -> DataFrame:
    """(query_block, query_id, vec_id, score): what query blocks find in the data blocks named beside them.

    ``queries`` has block, query_block, ids, points and floors, the scores that are to be reached.
    """
    width, number, real = shape

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searched = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                ids = np.frombuffer(row["ids"].as_buffer(), np.int64)
                points = np.frombuffer(row["points"].as_buffer(), number).reshape(len(ids), width).astype(real)
                if not row["query_block"].is_valid:
                    searched = Searched(ids, points)
                    continue
                least = np.full(len(ids), -np.inf)
                if row["floors"].is_valid:
                    asked, worst = (row["floors"].values.field(c).to_numpy() for c in ("query_id", "worst"))
                    order = np.argsort(asked)
                    place = order[np.minimum(np.searchsorted(asked, ids, sorter=order), len(order) - 1)]
                    least = np.where(asked[place] == ids, worst[place], least)
                found = searched.best(ids, points, k, least)
                block = pa.repeat(row["query_block"], len(found[0]))
                yield pa.RecordBatch.from_arrays([block, *map(pa.array, found)], ["query_block", "query_id", "vec_id", "score"])

    columns = ["block", "query_block", "ids", "points", "floors"]
    rows = data.unionByName(queries.select(columns), allowMissingColumns=True)
    # Each block is much work, however few bytes it has, so the number of partitions is fixed here.
    rows = rows.repartition(max(2 * data.count(), 1), "block").sortWithinPartitions("block", F.asc_nulls_first("query_block"))
    return kept(rows.select(columns).mapInArrow(meet, "query_block string, query_id long, vec_id long, score long"), name, batch_rows=1)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of every query with all other vectors.

    ``vectors`` has vec_id and vector, an array of integers below 2^20 or so, for
    which sums of products are exact. Equal scores go to the smaller vec_id. Fewer
    than k other vectors give fewer rows. Vectors of differing length count as
    ending in zeros. Rows without an id or a vector take no part.
    """
    vectors = kept(vectors.filter("vec_id is not null and vector is not null"), "vectors")
    largest = F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector"))))
    width, largest, total = vectors.agg(F.max(F.size("vector")), F.coalesce(largest, F.lit(0)), F.count(F.lit(1))).first()
    schema = "query_id long, rank int, vec_id long, score long"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    # Any pivots are right; those of a fixed number of vectors, spread by hash, follow the data well enough.
    some = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).collect()]
    pivots = _matrix(pa.array(some, pa.list_(pa.int64())), width).astype(float)
    number = np.dtype(np.int16 if largest < 1 << 15 else np.int32)
    shape = width, number, np.float32 if width * largest**2 < SINGLE else np.float64
    data = _blocks(kept(_with_cells(vectors, pivots), "vector-cells"), width, DATA_BLOCK, number)
    data = kept(data, "data-blocks")
    asked = kept(_with_cells(vectors.filter(is_query), pivots), "query-cells")
    if asked.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    queries = kept(_blocks(asked, width, QUERY_BLOCK, number).withColumnRenamed("block", "query_block"), "query-blocks")

    # A query's own cell promises most. It is never empty, since the query is in it.
    names = sorted(r["block"] for r in data.select("block").collect())
    homes = {int(name.split("-")[0]): name for name in reversed(names)}
    home = _by_cell(homes, F.split("query_block", "-")[0].cast("int"))
    floors = F.lit(None).cast("array<struct<query_id: long, worst: long>>").alias("floors")
    begun = _scores(data.filter(F.col("block").isin(*homes.values())), queries.select("*", home.alias("block"), floors), shape, k, "first-scores")
    worst = begun.groupBy("query_block", "query_id").agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k)
    worst = worst.groupBy("query_block").agg(F.collect_list(F.struct("query_id", "worst")).alias("floors"))
    blocks = F.explode(F.array(*map(F.lit, names)))
    others = queries.join(worst, "query_block", "left").select("*", blocks.alias("block")).filter(F.col("block") != home)
    rest = _scores(data, others, shape, k, "other-scores")
    # Blocks return only what beats the first scores, at most k rows of a query each.
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = begun.unionByName(rest).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners in ``embeddings`` of every twentieth vector, components in steps of 1/64.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    vectors = read(spark, data_dir, "embeddings")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = vectors.filter(F.col("embedding").isNotNull() & F.forall("embedding", finite)).select("vec_id", whole.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0)
