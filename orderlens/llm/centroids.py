"""Exact k-means over whole-number vectors, with distance bounds that spare most comparisons.

Every vector keeps the distance to its own centroid and to the nearest other one, and
the round in which each was measured. All earlier centroids are kept, so a bound is
loosened by how far a centroid is from where it was then: the length of its total
displacement, which is never more than the sum of its moves. Only where the bounds
overlap is the vector compared with all centroids again, so results are those of
comparing every vector with every centroid in every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import kept, read

# Squared distances of up to 1,000 such components are whole numbers that doubles hold exactly.
LARGEST_COMPONENT = 1 << 20
# Bounds closer than this count as overlapping, which covers the rounding of square roots.
MARGIN = 1e-6
STATE = {"cluster": "int", "before": "int", "upper": "double", "upper_round": "int", "lower": "double", "lower_round": "int", "distance": "long"}


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """One row per point, one column per centroid."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def own_distances(points: np.ndarray, centroids: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Squared distance of every point to its cluster's centroid."""
    return ((points - centroids[cluster]) ** 2).sum(axis=1)


def displacements(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each earlier round: how far every centroid is from where it was, and the farthest of the others."""
    own = np.linalg.norm(np.stack(history) - history[-1], axis=2)
    others = np.zeros_like(own)
    if own.shape[1] > 1:
        ranked = np.sort(own, axis=1)
        others[:] = ranked[:, -1:]
        others[np.arange(len(own)), own.argmax(axis=1)] = ranked[:, -2]
    return own, others


def reassign(points: np.ndarray, state: dict[str, np.ndarray], history: list[np.ndarray]) -> int:
    """Bring the clusters in ``state`` up to the last centroids; returns how many points were compared with all."""
    now, centroids = len(history) - 1, history[-1]
    own, others = displacements(history)
    cluster = state["cluster"]
    state["before"] = cluster.copy()
    upper = state["upper"] + own[state["upper_round"], cluster]
    lower = state["lower"] - others[state["lower_round"], cluster]
    unsure = np.flatnonzero(~(upper < lower - MARGIN))
    # The distance to the own centroid alone often settles it.
    state["upper"][unsure] = np.sqrt(own_distances(points[unsure], centroids, cluster[unsure]))
    state["upper_round"][unsure] = now
    unsure = unsure[~(state["upper"][unsure] < lower[unsure] - MARGIN)]
    found = squared_distances(points[unsure], centroids)
    nearest = found.argmin(axis=1)
    rows = np.arange(len(unsure))
    cluster[unsure], state["upper"][unsure] = nearest, np.sqrt(found[rows, nearest])
    found[rows, nearest] = np.inf
    state["lower"][unsure] = np.sqrt(found.min(axis=1))
    state["lower_round"][unsure] = now
    return len(unsure)


def _assigner(width: int, history: list[np.ndarray], last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = batch.column("vector").flatten().to_numpy().reshape(-1, width).astype(float)
            state = {name: batch.column(name).to_numpy(zero_copy_only=False).copy() for name in STATE}
            reassign(points, state, history)
            if last:
                state["distance"] = own_distances(points, history[-1], state["cluster"]).astype(np.int64)
            columns = {"vec_id": batch.column("vec_id"), "vector": batch.column("vector")}
            columns |= {name: pa.array(values, batch.column(name).type) for name, values in state.items()}
            yield pa.RecordBatch.from_pydict(columns)

    return assign


def moved_sums(state: DataFrame, width: int) -> dict[int, tuple[int, np.ndarray]]:
    """How the size and the component sums of each cluster changed in the last round; only vectors that moved are read."""
    sides = F.array(F.struct(F.col("cluster").alias("c"), F.lit(1).alias("s")), F.struct(F.col("before").alias("c"), F.lit(-1).alias("s")))
    moves = state.filter("cluster != before").select("vector", F.explode(sides).alias("m")).select("m.c", "m.s", "vector")
    sums = [F.sum(F.col("s") * F.col("vector")[i].cast("long")).alias(f"x{i}") for i in range(width)]
    found = moves.groupBy("c").agg(F.sum("s").alias("n"), *sums).collect()
    return {r["c"]: (r["n"], np.array(r[2:], np.int64)) for r in found if r["c"] >= 0}


def centroid_clusters(vectors: DataFrame, width: int, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    ``vectors`` has vec_id and vector, an array of whole numbers; other columns are
    left out. Vectors that are null, hold a null or have another number of components
    than ``width`` take no part; a component of 2^20 or more is an error. The first
    centroids are the k vectors with the smallest hash of seed and vec_id (all, if there
    are fewer). A vector goes to the nearest centroid, of equally near ones to the
    smallest number; each round ends by moving centroids to the rounded-down mean of
    their vectors, and one without vectors stays. Repeated rows count each. The driver
    holds k centroids for each round, nothing that grows with the vectors.
    """
    spark = vectors.sparkSession
    fits = F.col("vector").isNotNull() & (F.size("vector") == width) & F.forall("vector", lambda x: x.isNotNull())
    small = F.forall("vector", lambda x: F.abs(x) < LARGEST_COMPONENT)
    whole = F.when(small, F.col("vector").cast("array<int>")).otherwise(F.raise_error(F.lit("vector components must be below 2^20")))
    # Everyone begins in cluster 0 with bounds that say nothing, and counts as coming from none.
    start = {"cluster": 0, "before": -1, "upper": float("inf"), "upper_round": 0, "lower": 0.0, "lower_round": 0, "distance": 0}
    state = vectors.filter(fits).select("vec_id", whole.alias("vector"), *[F.lit(start[c]).cast(t).alias(c) for c, t in STATE.items()])
    state = kept(state, "vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["vector"] for r in state.orderBy(order, "vector").limit(k).collect()]
    centroids = np.array(first, np.int64).reshape(-1, width)
    sizes, sums = np.zeros(len(first), np.int64), np.zeros_like(centroids)
    history: list[np.ndarray] = []
    for round_no in range(rounds + 1 if first else 0):
        history.append(centroids.astype(float))
        assign = _assigner(width, list(history), round_no == rounds)
        state = kept(state.mapInArrow(assign, state.schema), f"clusters-{round_no}")
        if round_no == rounds:
            break
        changes = state.withColumn("before", F.lit(-1)) if round_no == 0 else state
        for c, (n, change) in moved_sums(changes, width).items():
            sizes[c] += n
            sums[c] += change
        filled = sizes > 0
        centroids = np.where(filled[:, None], sums // np.maximum(sizes, 1)[:, None], centroids)
    digests = [(c, hashlib.sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(centroids.tolist())]
    totals = state.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    totals = totals.crossJoin(F.broadcast(state.agg(F.sum("distance").alias("inertia"))))
    totals = totals.join(F.broadcast(spark.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster")
    return state.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def whole_components(embedding: str, scale: int) -> Column:
    """An array of floor(scale * x); null if the array is null or a component is null or not finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 clusters of all ``embeddings`` with 64 finite components, taken in steps of 1/256."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", whole_components("embedding", 256).alias("vector"))
    return centroid_clusters(vectors, width=64)
