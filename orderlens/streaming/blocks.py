"""Tables that grow batch by batch and stay quick to read.

Each batch writes one block. When ``FAN_IN`` blocks of a level are full they are merged
into one of the next level, so a row is written again only a few times however many
batches follow, and a table of n batches is read from about ``FAN_IN * log(n)`` blocks.
Which blocks hold the first n batches follows from n alone: nothing lists all batches.

A block is written to a folder of its own attempt and counts once that attempt is
entered beside it. A batch that is replayed after a stop finds its block entered, or
writes it anew next to what was broken off, so no row is lost or counted twice. Blocks
that were merged stay where they are, for readers that began before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FAN_IN = 10
BLOCK_COLUMNS = ("level", "block", "attempt")

Merge = Callable[[DataFrame], DataFrame]


class BlockTable:
    """The table ``name`` in the folder ``store``; ``merge`` combines the rows of several batches.

    A table with ``partition_by`` needs its ``schema``, since a batch without rows writes no file then.
    """

    def __init__(
        self, spark: SparkSession, store: str, name: str, merge: Merge, partition_by: str | None = None, schema: StructType | None = None
    ):
        self.spark, self.root, self.merge = spark, f"{store}/{name}", merge
        self.partition_by, self.schema = partition_by, schema

    def _entered(self, level: int, block: int) -> str | None:
        """The folder of a finished block."""
        try:
            entry = self.spark.read.schema("attempt string").parquet(f"{self.root}-entries/{level}-{block}").agg(F.min("attempt")).first()
        except AnalysisException:
            return None
        return f"{self.root}/level={level}/block={block}/attempt={entry[0]}" if entry[0] else None

    def _write(self, level: int, block: int, build: Callable[[], DataFrame]) -> str:
        found = self._entered(level, block)
        if found:
            return found
        attempt = f"a{uuid.uuid4().hex}"
        target = f"{self.root}/level={level}/block={block}/attempt={attempt}"
        rows = build()
        (rows.write.partitionBy(self.partition_by) if self.partition_by else rows.write).parquet(target)
        entry = self.spark.range(1).select(F.lit(attempt).alias("attempt"))
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}-entries/{level}-{block}")
        return target

    def _blocks(self, level: int, block: int) -> list[str]:
        """Folders that hold what the block does: its own, or those it is yet to be merged from."""
        found = self._entered(level, block)
        if found:
            return [found]
        return [p for i in range(block * FAN_IN, (block + 1) * FAN_IN) for p in self._blocks(level - 1, i)] if level else []

    def _read(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.root)
        return (reader.schema(self.schema) if self.schema else reader).parquet(*folders).drop(*BLOCK_COLUMNS)

    def add(self, batch: int, build: Callable[[], DataFrame]) -> DataFrame:
        """Write the rows of a batch, unless an earlier run has, and merge the blocks it completes; returns these rows.

        Batches are numbered from 0 and come one after the other.
        """
        own = self._write(0, batch, build)
        level, done = 1, batch + 1
        while done % FAN_IN == 0:
            done //= FAN_IN
            parts = [p for i in range((done - 1) * FAN_IN, done * FAN_IN) for p in self._blocks(level - 1, i)]
            self._write(level, done - 1, lambda parts=parts: self.merge(self._read(parts)))
            level += 1
        return self._read([own])

    def batches(self) -> int:
        """Number of finished batches, found in about ``2 log2(n)`` looks."""
        high = 1
        while self._entered(0, high - 1):
            high *= 2
        low = high // 2
        while low < high - 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self._entered(0, middle - 1) else (low, middle)
        return low

    def before(self, batch: int) -> DataFrame | None:
        """What the batches before this one have brought, merged within blocks only; None if there are none."""
        folders, first, level = [], 0, 0
        while FAN_IN ** (level + 1) <= batch:
            level += 1
        while first < batch:
            while first + FAN_IN**level > batch:
                level -= 1
            folders += self._blocks(level, first // FAN_IN**level)
            first += FAN_IN**level
        return self._read(folders) if folders else None

    def current(self) -> DataFrame | None:
        """The table as of the last finished batch; None before the first."""
        found = self.before(self.batches())
        return None if found is None else self.merge(found)


def summed_by(keys: list[str], latest: tuple[str, ...] = ()) -> Merge:
    """Merge contributions by ``keys``: the greatest of the ``latest`` columns, the sum of all others."""

    def merge(rows: DataFrame) -> DataFrame:
        measures = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(*[(F.max(c) if c in latest else F.sum(c)).alias(c) for c in measures])

    return merge
