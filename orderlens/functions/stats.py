"""Distributed statistics: exact quantiles, summaries, quantile bins, correlations.

Exact quantiles are usually computed with ``percentile``, whose buffer holds
every distinct value of a group in one task. That does not survive a customer
or line table at cluster scale. Here the values are first collapsed to
``(value, count)``, split into many small value ranges ("buckets") whose order
is known without sorting, and only the few buckets that hold a wanted rank are
sorted. Every step is a plain DataFrame aggregate, window or join, so the
result is exact, deterministic and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import safe_corr

# Buckets are 1/256 of a power of two wide, so one bucket spans values that
# differ by at most 0.27 percent. Positive values map to keys above
# _POSITIVE_BASE, negative values to keys below -_POSITIVE_BASE, zero to 0.
_STEPS_PER_OCTAVE = 256
_POSITIVE_BASE = 600_000
_INFINITE_MAGNITUDE = 300_000


def value_bucket(v: Column) -> Column:
    """A ``long`` key that never decreases as ``v`` grows.

    About 256 keys per power of two: fine enough that one key holds a tiny
    slice of the values, coarse enough that all keys of a column fit in one
    small table (at most about 1.2 million keys for any double column).
    """
    finite = F.abs(v) < F.lit(float("inf"))
    mag = F.when(finite, F.floor(F.log2(F.abs(v)) * _STEPS_PER_OCTAVE)).otherwise(
        F.lit(_INFINITE_MAGNITUDE)
    )
    return (
        F.when(v > 0, _POSITIVE_BASE + mag)
        .when(v < 0, -(_POSITIVE_BASE + mag))
        .otherwise(F.lit(0))
        .cast("long")
    )


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: Sequence[float],
    by: Sequence[str] = (),
    weight: str | Column | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per group of ``by``.

    Returns ``by..., p, q``: for ``n`` non-null values sorted ascending and
    ``h = (n - 1) * p``, ``q = x[floor(h)] + (h - floor(h)) * (x[floor(h)+1] - x[floor(h)])``
    (the 'linear' method of pandas and NumPy). With ``weight`` (a non-negative
    integer column) each row stands for that many copies of its value. Groups
    without values are absent; rows whose ``by`` keys are NULL should be
    removed by the caller.
    """
    by = list(by)
    v = F.col(value) if isinstance(value, str) else value
    wt = F.lit(1).cast("long") if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    vals = df.select(*by, v.cast("double").alias("_v"), wt.cast("long").alias("_w")).where(
        F.col("_v").isNotNull() & (F.col("_w") > 0)
    )
    # The join below would drop rows without a key. It reads the counts twice, and Spark makes
    # them once only if it finds nothing to filter on one of its sides.
    vals = vals.dropna(subset=by) if by else vals
    # Distinct values with multiplicity: repeated values can never overload a task.
    counts = (
        vals.groupBy(*by, "_v").agg(F.sum("_w").alias("_c")).withColumn("_b", F.coalesce(value_bucket(F.col("_v")), F.lit(0)))
    )
    buckets = counts.groupBy(*by, "_b").agg(F.sum("_c").alias("_bc"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    buckets = buckets.withColumn(
        "_before",
        F.coalesce(F.sum("_bc").over(grp.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_n", F.sum("_bc").over(grp))
    # Each bucket keeps the wanted ranks it holds (a handful of rows in total).
    h = (F.col("_n") - 1).cast("double") * F.col("p")
    located = (
        buckets.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
        .withColumn("_i0", F.floor(h))
        .withColumn("_frac", h - F.floor(h))
        .select(
            "*",
            F.explode(
                F.array(
                    F.struct(F.lit(0).alias("k"), F.col("_i0").alias("idx")),
                    F.struct(F.lit(1).alias("k"), F.least(F.col("_i0") + 1, F.col("_n") - 1).alias("idx")),
                )
            ).alias("_t"),
        )
        .where((F.col("_t.idx") >= F.col("_before")) & (F.col("_t.idx") < F.col("_before") + F.col("_bc")))
        .select(*by, "_b", "_before", "p", "_frac", F.col("_t.k").alias("k"), F.col("_t.idx").alias("idx"))
    )
    # Sort only the located buckets and read the wanted ranks off them.
    cw = Window.partitionBy(*by, "_b", "p", "k").orderBy("_v")
    picked = (
        counts.join(located, by + ["_b"])
        .withColumn("_end", F.col("_before") + F.sum("_c").over(cw.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("idx") >= F.col("_end") - F.col("_c")) & (F.col("idx") < F.col("_end")))
    )
    pairs = picked.groupBy(*by, "p").agg(
        F.max(F.when(F.col("k") == 0, F.col("_v"))).alias("_x0"),
        F.max(F.when(F.col("k") == 1, F.col("_v"))).alias("_x1"),
        F.max("_frac").alias("_frac"),
    )
    q = F.when(F.col("_frac") == 0, F.col("_x0")).otherwise(F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0")))
    return pairs.select(*by, "p", q.alias("q"))


def quantile_values(df: DataFrame, value: str | Column, probs: Sequence[float], by: Sequence[str] = ()) -> dict:
    """Run ``exact_quantiles`` and return ``{(group..., p): q}`` on the driver.

    Only ``len(probs)`` numbers per group reach the driver; use it for a few
    groups, such as the edges of quantile bins.
    """
    by = list(by)
    return {tuple(r[c] for c in by) + (r["p"],): r["q"] for r in exact_quantiles(df, value, probs, by).collect()}


def quantile_row(
    df: DataFrame, value: str | Column, probs: Sequence[float], names: Sequence[str], by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """``exact_quantiles`` turned into one row per group with one column per name."""
    q = exact_quantiles(df, value, probs, by, weight)
    return q.groupBy(*by).agg(
        *[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(n) for p, n in zip(probs, names)]
    )


SUMMARY_COLUMNS = ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]


def describe(df: DataFrame, value: str | Column, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of non-null values.

    One row per group of ``by`` (one row in total when ``by`` is empty, with
    ``n = 0`` and NULLs for an empty input). Quartiles interpolate linearly.
    """
    by = list(by)
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    base_in = df.select(*by, v.alias("_x"))
    base = base_in.groupBy(*by).agg(
        F.count("_x").alias("n"),
        F.avg("_x").alias("mean"),
        F.stddev_samp("_x").alias("std"),
        F.min("_x").alias("min"),
        F.max("_x").alias("max"),
    )
    quart = quantile_row(base_in, "_x", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], by)
    joined = base.join(quart, by, "left") if by else base.crossJoin(quart)
    return joined.select(*by, *SUMMARY_COLUMNS)


def describe_weighted(df: DataFrame, value: str, weight: str) -> DataFrame:
    """``describe`` of a column in which each row stands for ``weight`` copies of its value."""
    o = df.select(F.col(value).cast("double").alias("x"), F.col(weight).alias("w")).where(F.col("x").isNotNull())
    base = o.agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("n"),
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    square = F.sum(F.col("w") * (F.col("x") - F.col("mean")) ** 2)
    dev = o.crossJoin(F.broadcast(base.select("n", "mean"))).agg(F.when(F.first("n") >= 2, F.sqrt(square / (F.first("n") - 1))).alias("std"))
    quart = quantile_row(o, "x", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], weight="w")
    return base.crossJoin(dev).crossJoin(quart).select(*SUMMARY_COLUMNS)


def bin_from_edges(value: Column, edges: Sequence[float | None]) -> Column:
    """1 + the number of non-NULL ``edges`` strictly below ``value``; NULL for NULL."""
    below = sum((F.when(F.lit(e) < value, 1).otherwise(0) for e in edges if e is not None), F.lit(0))
    return F.when(value.isNotNull(), (below + 1).cast("int"))


def quantile_edges(df: DataFrame, value: str, q: int) -> list[float | None]:
    """The k/q quantiles (k = 1..q-1) of the non-null values of ``value``.

    Computed by the distributed ``exact_quantiles``; only the ``q - 1`` edges
    reach the driver (like the splits of MLlib's QuantileDiscretizer), so the
    binning plan that follows stays small.
    """
    probs = [k / q for k in range(1, q)]
    found = quantile_values(df, value, probs)
    return [found.get((p,)) for p in probs]


def quantile_edges_by_column(df: DataFrame, cols: Sequence[str], q: int) -> dict[str, list[float | None]]:
    """``quantile_edges`` for several columns in one distributed job."""
    cols = list(cols)
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_val")) for c in cols]))
    )
    probs = [k / q for k in range(1, q)]
    found = quantile_values(stacked, "_val", probs, by=["_col"])
    return {c: [found.get((c, p)) for p in probs] for c in cols}


def quantile_bins(df: DataFrame, value: str, q: int, out: str) -> DataFrame:
    """Add ``out``: the quantile bin 1..q of ``value``.

    Inner edges are the k/q quantiles of the non-null values; a value's bin is
    1 + the number of edges strictly below it, so ties share the lowest bin
    they fit and repeated edges are harmless. NULL values get a NULL bin.
    """
    return df.withColumn(out, bin_from_edges(F.col(value), quantile_edges(df, value, q)))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal included).

    Each pair uses the rows where both values are present; a constant column
    gives NULL. One aggregate computes all pairs in a single pass.
    """
    cols = list(cols)
    aggs, names = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"_c_{i}_{cols.index(b)}"
            aggs.append(safe_corr(F.col(a), F.col(b)).alias(name))
            names.append((a, b, name))
    one = df.agg(*aggs)
    rows = []
    for a, b, name in names:
        rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("corr")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(name).alias("corr")))
    return one.select(F.inline(F.array(*rows)))
