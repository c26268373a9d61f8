"""Reading and keeping tables: intermediate results go to the shared run folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.workspace import run_dir

# A table of this many short rows (some ids or numbers each) takes under
# 100 MB in every executor; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
# Rows that Spark hands to Python at a time. Whole texts are long: Spark's usual
# 10,000 rows of them are tens of megabytes, held several times over in each task.
BATCH_ROWS = 1_000


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def new_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Python functions of queries that run inside get at most ``rows`` rows at a time."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= rows:
        spark.conf.set(setting, rows)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def kept(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    The rows survive lost executors and are not computed again by later steps.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    with small_batches(spark, batch_rows):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, array: str | None = None) -> DataFrame:
    """``df`` marked for broadcast if its counted rows are few, else as it is.

    Rows with an ``array`` column have no fixed width: each of its elements counts as a row too.
    """
    if array:
        size = df.agg(F.sum(1 + F.greatest(F.size(array), F.lit(0)).cast("long"))).first()[0] or 0
    else:
        size = df.limit(max_rows + 1).count()
    return F.broadcast(df) if size <= max_rows else df
