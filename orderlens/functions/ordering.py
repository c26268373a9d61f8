"""Global ranks and running sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task. Instead, rows get a coarse *bucket* key whose order agrees with the
wanted order; per-bucket counts and sums (a small table) give each bucket's
offset, and the exact rank or running sum is finished inside each bucket with
a partitioned window. The buckets are a pure function of the row values, so
recomputing any part of the plan gives the same answer.
"""

from __future__ import annotations

from collections.abc import Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of sub-buckets an integer tie-breaker (such as a customer id) is
# spread over inside one value of the leading sort key.
ID_BUCKETS = 4096


def id_spread(key: Column, lo: int | None, hi: int | None, n_buckets: int = ID_BUCKETS) -> Column:
    """``key`` mapped onto 0..n_buckets-1, never decreasing with ``key``.

    ``lo`` and ``hi`` are the exact minimum and maximum of the key, so dense
    and sparse id ranges are spread alike.
    """
    if lo is None or hi is None:
        return F.lit(0).cast("long")
    width = max(1, -(-(hi - lo + 1) // n_buckets))
    return F.floor((key.cast("decimal(38,0)") - F.lit(lo)) / F.lit(width)).cast("long")


def text_spread(key: Column, lo: str | None, hi: str | None, n_chars: int = 3) -> Column:
    """The beginning of ``key``: what all keys from ``lo`` to ``hi`` share and ``n_chars`` more characters.

    It never decreases with ``key``; null keys come first.
    """
    shared = len(commonprefix([lo or "", hi or ""]))
    return F.coalesce(F.substring(key, 1, shared + n_chars), F.lit(""))


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Column],
    position: str = "position",
    weight: Column | None = None,
    running: str | None = None,
) -> DataFrame:
    """Add the 0-based ``position`` of each row in the total order ``order``.

    ``buckets`` must be coarsenings of ``order``: if row a sorts before row b
    then a's bucket tuple is less than or equal to b's (ascending). Optionally
    adds ``running``, the sum of ``weight`` over this row and all before it.
    Offsets are found in two levels: of the first buckets by one task, so their
    number must stay small (up to a few million), and of the others within each
    first bucket. Each bucket's rows are ordered by a partitioned window.
    """
    names = [f"_bk{i}" for i in range(len(buckets))]
    b = df.withColumns({n: c for n, c in zip(names, buckets)})
    w = F.lit(0) if weight is None else weight
    b = b.withColumn("_wt", w)
    stats = b.groupBy(*names).agg(F.count(F.lit(1)).alias("_bn"), F.sum("_wt").alias("_bw"))
    first, before = names[0], (Window.unboundedPreceding, -1)

    def offsets(table: DataFrame, window) -> DataFrame:
        return table.withColumns(
            {f"{c}_off": F.coalesce(F.sum(c).over(window.rowsBetween(*before)), F.lit(0)) for c in ("_bn", "_bw")}
        )

    top = stats.groupBy(first).agg(F.sum("_bn").alias("_bn"), F.sum("_bw").alias("_bw"))
    top = offsets(top, Window.partitionBy().orderBy(first))
    if len(names) == 1:
        stats = top.select(first, F.col("_bn_off").alias("_boff"), F.col("_bw_off").alias("_bwoff"))
    else:
        top = top.select(first, F.col("_bn_off").alias("_tn"), F.col("_bw_off").alias("_tw"))
        inner = offsets(stats, Window.partitionBy(first).orderBy(*names[1:])).join(top, first)
        stats = inner.select(
            *names, (F.col("_tn") + F.col("_bn_off")).alias("_boff"), (F.col("_tw") + F.col("_bw_off")).alias("_bwoff")
        )
    j = b.join(stats.select(*names, "_boff", "_bwoff"), names)
    iw = Window.partitionBy(*names).orderBy(*order)
    j = j.withColumn(position, F.col("_boff") + F.row_number().over(iw) - 1)
    if running is not None:
        j = j.withColumn(
            running,
            F.col("_bwoff") + F.sum("_wt").over(iw.rowsBetween(Window.unboundedPreceding, 0)),
        )
    return j.drop(*names, "_wt", "_boff", "_bwoff")
