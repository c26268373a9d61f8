"""Joins of very many rows to a table by key, in which the rows of a hot key are split, and even parts by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 1_000_000
# Rows without a key match nothing and may go anywhere.
NULL_PARTS = 1024
# Rows of one part when a table is dealt by a key with few rows each.
ROWS_PER_DEAL = 250_000


def deal_by_key(rows: DataFrame, key: str, n: int) -> DataFrame:
    """``rows``, about ``n`` of them, with those of each ``key`` in one partition.

    The number of partitions grows with the table, so what a task holds doesn't. For
    keys that have few rows each, such as orders.
    """
    return rows.repartition(max(1, -(-n // ROWS_PER_DEAL)), key)


def join_by_key(
    rows: DataFrame, table: DataFrame, key: str, sizes: DataFrame, how: str = "inner", rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """``rows`` joined to ``table`` on ``key``; ``how`` is 'inner' or 'left'.

    ``sizes`` holds each key once with ``n``, about how many rows it has. A key with
    more than ``rows_per_part`` rows is dealt over several parts, and its table
    rows are repeated for each of them. At most one key in ``rows_per_part`` rows
    can be that large, so these keys are few enough to broadcast.
    """
    hot = sizes.where((F.col("n") > rows_per_part) & F.col(key).isNotNull())
    hot = F.broadcast(hot.select(key, F.ceil(F.col("n") / rows_per_part).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.when(F.col(key).isNull(), F.lit(NULL_PARTS)).otherwise(1))
    part = F.pmod(F.xxhash64(*rows.columns), parts).cast("int")
    dealt = rows.join(hot, key, "left").withColumn("_part", part).drop("_parts")
    every = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
    repeated = table.join(hot, key, "left").withColumn("_part", F.explode(every)).drop("_parts")
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
