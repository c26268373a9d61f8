"""Clusters of whole-number vectors against plain k-means."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from orderlens.llm import centroids

SCHEMA = "vec_id long, vector array<long>, cluster string, upper int"


def plain(rows, k, rounds, seed=2):
    """Every vector compared with every centroid in every round, in Python integers."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    middle = [list(v) for _, v in rows[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle))
    for _ in range(rounds):
        found = [near(v)[1] for _, v in rows]
        for i in range(len(middle)):
            own = [v for (_, v), c in zip(rows, found) if c == i]
            if own:
                middle[i] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((vec_id, near(v)[1], near(v)[0], hashlib.sha256(",".join(map(str, middle[near(v)[1]])).encode()).hexdigest()) for vec_id, v in rows)


def made_up_vectors(n, width=4, spread=40):
    draw = np.random.default_rng(n)
    centers = draw.integers(-200, 200, (7, width))
    return [(i, (centers[i % 7] + draw.integers(-spread, spread, width)).tolist()) for i in range(n)]


@pytest.mark.parametrize("k", [1, 6, 50])
def test_clusters_match_plain_k_means(spark, k):
    rows = made_up_vectors(300)
    rows += [(3, [0, 0, 0, 0]), (3, [0, 0, 0, 0]), *[(1000 + i, [5, 5, 5, 5]) for i in range(40)]]  # repeats and ties
    odd = [(1, None), (2, [1, 2, 3]), (3, [1, None, 2, 3]), (4, [])]
    df = spark.createDataFrame([(i, v, "x", 7) for i, v in rows + odd], SCHEMA).repartition(3)
    found = centroids.centroid_clusters(df, 4, k, rounds=5).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == plain(rows, k, 5)
    total = {c: sum(r.distance for r in found if r.cluster == c) for c in {r.cluster for r in found}}
    assert all(r.cluster_inertia == total[r.cluster] and r.inertia == sum(total.values()) for r in found)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(i, v, "x", 7) for i, v in made_up_vectors(3)], SCHEMA)
    assert sorted(r.distance for r in centroids.centroid_clusters(df, 4, 40).collect()) == [0, 0, 0]
    assert centroids.centroid_clusters(df.limit(0), 4).count() == 0


def test_bounds_hold_and_spare_comparisons():
    points = np.array([v for _, v in made_up_vectors(2000, spread=20)], float)
    draw = np.random.default_rng(3)
    history = [points[:7].copy()]
    state = {name: np.zeros(len(points), kind) for name, kind in
             {"cluster": int, "before": int, "upper": float, "upper_round": int, "lower": float, "lower_round": int, "distance": int}.items()}
    state["upper"][:] = np.inf
    compared = [centroids.reassign(points, state, history)]
    for _ in range(6):
        history.append(history[-1] + draw.integers(-3, 4, history[-1].shape))
        compared.append(centroids.reassign(points, state, history))
        assert (state["cluster"] == centroids.squared_distances(points, history[-1]).argmin(axis=1)).all()
    assert compared[0] == 2000 and max(compared[1:]) < 400
