"""Distributed statistics against plain NumPy on the same values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.functions.ordering import global_positions, id_spread
from orderlens.functions.stats import describe, exact_quantiles, quantile_edges, value_bucket

PROBS = [0.0, 0.01, 0.2, 0.25, 0.5, 0.75, 0.8, 0.99, 1.0]


def _values():
    rng = np.random.default_rng(7)
    # Ties, negatives, zeros, a hot value and tiny/huge magnitudes on purpose.
    vals = np.concatenate(
        [rng.normal(100, 50, 400).round(2), np.zeros(50), np.full(300, 1.49), -rng.exponential(5, 30), [1e-300, 1e12]]
    )
    rng.shuffle(vals)
    return vals


def test_exact_quantiles_match_numpy(spark):
    vals = _values()
    df = spark.createDataFrame([(float(v), i % 3) for i, v in enumerate(vals)], "x double, g int").repartition(7)
    got = {r["p"]: r["q"] for r in exact_quantiles(df, "x", PROBS).collect()}
    for p in PROBS:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12, abs=1e-12)
    grouped = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, "x", PROBS, by=["g"]).collect()}
    for g in range(3):
        sub = vals[[i % 3 == g for i in range(len(vals))]]
        for p in PROBS:
            assert grouped[(g, p)] == pytest.approx(float(np.quantile(sub, p)), rel=1e-12, abs=1e-12)


def test_weighted_quantiles_equal_repeated_values(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (5.0, 2), (7.0, 0)], "x double, w long")
    got = {r["p"]: r["q"] for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], weight="w").collect()}
    rep = np.array([1.0, 1.0, 1.0, 2.0, 5.0, 5.0])
    assert got == {p: pytest.approx(float(np.quantile(rep, p))) for p in [0.25, 0.5, 0.75]}


def test_describe_of_empty_and_single_values(spark):
    empty = spark.createDataFrame([], "x double")
    row = describe(empty, "x").first()
    assert row["n"] == 0 and row["mean"] is None and row["p50"] is None
    one = describe(spark.createDataFrame([(3.0,)], "x double"), "x").first()
    assert (one["n"], one["std"], one["p25"], one["p75"]) == (1, None, 3.0, 3.0)


def test_quantile_edges_with_ties_give_lowest_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 1, 1, 2]], "x double")
    assert quantile_edges(df, "x", 5) == [1.0, 1.0, 1.0, 1.0]


def test_value_bucket_never_decreases(spark):
    vals = sorted(set(float(v) for v in _values()) | {-1e300, -0.5, 0.0, 0.5, 1e300, float("inf"), float("-inf")})
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    keys = [r["k"] for r in df.select("x", value_bucket(F.col("x")).alias("k")).orderBy("x").collect()]
    assert keys == sorted(keys)


def test_global_positions_equal_a_full_sort(spark):
    rng = np.random.default_rng(3)
    rows = [(int(u), int(f)) for u, f in zip(rng.permutation(5000) * 7 + 40000000000, rng.integers(1, 6, 5000))]
    df = spark.createDataFrame(rows, "user_id long, frequency long").repartition(5)
    lo, hi = min(r[0] for r in rows), max(r[0] for r in rows)
    got = global_positions(
        df,
        order=[F.col("frequency"), F.col("user_id")],
        buckets=[F.col("frequency"), id_spread(F.col("user_id"), lo, hi)],
        position="pos",
        weight=F.col("frequency"),
        running="run",
    ).collect()
    want = sorted(rows, key=lambda r: (r[1], r[0]))
    pos = {r["user_id"]: (r["pos"], r["run"]) for r in got}
    running = 0
    for i, (u, f) in enumerate(want):
        running += f
        assert pos[u] == (i, running)
