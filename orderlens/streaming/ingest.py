"""Structured Streaming ingestion of exported order lines with exact,
restart-safe de-duplication, and incremental aggregates built on it.

Each micro-batch (``foreachBatch``) goes through ``apply_batch``:

1. The batch's rows, de-duplicated within the batch, are anti-joined with the
   rows already kept. Exact repeats carry the same ``exported_at``, so only
   kept rows of the export days present in the batch are read: the kept rows
   are stored in export-month folders, sorted by export day inside each file,
   so month pruning and Parquet row-group statistics skip everything else.
   The check costs the size of those days, not of the history, and it holds
   whatever order the rows arrive in.
2. The new rows, and what they add to each derived table, are written as a block
   of that table (``orderlens.streaming.blocks``), which merges its blocks as
   batches pile up. A restart at any point repeats nothing and loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.columns import cents
from orderlens.sources.order_lines import RAW_COLUMNS, RAW_SCHEMA, table_path, type_lines
from orderlens.streaming.blocks import BlockTable, summed_by

ROWS = "rows"
ROWS_SCHEMA = T.StructType(
    RAW_SCHEMA.fields + [T.StructField("export_day", T.DateType()), T.StructField("export_month", T.StringType())]
)
# How the contributions of several batches to a derived table add up.
MERGES = {
    "daily_sales": summed_by(["order_date", "warehouse_name"]),
    "sku_daily": summed_by(["order_date", "sku_id"]),
    "customers": summed_by(["user_id"], latest=("last_order_date",)),
}


def _by_export_day(rows: DataFrame) -> DataFrame:
    """Months are kept together as far as task sizes allow; a large month goes to several
    writers. Rows sorted by day give tight row-group statistics."""
    return rows.hint("rebalance", "export_month").sortWithinPartitions("export_month", "export_day")


def rows_table(spark: SparkSession, store: str) -> BlockTable:
    """All distinct raw rows, in a folder for each month of export."""
    return BlockTable(spark, store, ROWS, _by_export_day, partition_by="export_month", schema=ROWS_SCHEMA)


def derived_table(spark: SparkSession, store: str, name: str) -> BlockTable:
    """A table of ``MERGES``."""
    return BlockTable(spark, store, name, MERGES[name])


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return F.expr(" AND ".join(f"a.`{c}` <=> b.`{c}`" for c in RAW_COLUMNS))


def new_rows(spark: SparkSession, store: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Rows of ``batch`` not yet kept in ``store`` (exact full-row repeats dropped),
    with their ``export_day``; written once."""
    table = rows_table(spark, store)

    def build() -> DataFrame:
        rows = (
            batch.select(*RAW_COLUMNS)
            .dropDuplicates(RAW_COLUMNS)
            .withColumn("export_day", F.to_date("exported_at"))
            .withColumn("export_month", F.date_format("exported_at", "yyyy-MM"))
        )
        kept = table.before(batch_id)
        if kept is not None:
            # Only the export days of this batch can hold its repeats.
            days = [r[0] for r in rows.select("export_day").distinct().collect()]
            months = sorted({d.strftime("%Y-%m") for d in days})
            earlier = kept.where(F.col("export_month").isin(months) & F.col("export_day").isin(days))
            rows = rows.alias("a").join(earlier.alias("b"), _same_row(rows, earlier), "left_anti")
        return _by_export_day(rows)

    return table.add(batch_id, build)


def apply_batch(
    spark: SparkSession, store: str, batch: DataFrame, batch_id: int, derived: dict[str, Callable[[DataFrame], DataFrame]]
) -> None:
    """Keep the new rows of one micro-batch and merge what they add into each derived table."""
    fresh = new_rows(spark, store, batch, batch_id)
    for name, contribution in derived.items():
        derived_table(spark, store, name).add(batch_id, lambda contribution=contribution: contribution(fresh))


def run_stream(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    available_now: bool = True,
):
    """Start the ingestion query over ``stream`` (raw order lines); with
    ``available_now`` it processes what is there and stops."""
    spark = stream.sparkSession
    derived = derived or {}

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(spark, store, batch, batch_id, derived)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def order_line_stream(spark: SparkSession, source: str, files_per_batch: int = 1000) -> DataFrame:
    """Raw order lines as a stream from Parquet files under ``source`` (a file,
    folder or glob), oldest files first, many files per micro-batch."""
    return (
        spark.readStream.schema(RAW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(source)
    )


def kept_lines(spark: SparkSession, store: str) -> DataFrame:
    """All kept rows, typed: one row per distinct raw row seen."""
    table = rows_table(spark, store)
    rows = table.before(table.batches()).select(*RAW_COLUMNS)
    return type_lines(rows).drop("raw_order_date")


# ---- Derived incremental tables ---------------------------------------------


def daily_sales_delta(rows: DataFrame) -> DataFrame:
    """Contribution of new rows to GMV, lines and units per order day and warehouse."""
    typed = type_lines(rows.select(*RAW_COLUMNS))
    return (
        typed.where(F.col("order_date").isNotNull() & F.col("warehouse_name").isNotNull())
        .groupBy("order_date", "warehouse_name")
        .agg(
            F.coalesce(F.sum(cents(F.col("placed_gmv"))), F.lit(0)).alias("gmv_cents"),
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        )
    )


def merged_daily_sales(spark: SparkSession, store: str) -> DataFrame:
    """GMV, lines and units per order day and warehouse over all batches so far."""
    d = derived_table(spark, store, "daily_sales").current()
    return d.select("order_date", "warehouse_name", (F.col("gmv_cents").cast("double") / 100.0).alias("gmv"), "n_lines", "units")


def sku_daily_delta(rows: DataFrame) -> DataFrame:
    """Contribution of new rows to units and GMV per order day and SKU."""
    typed = type_lines(rows.select(*RAW_COLUMNS)).where(F.col("order_date").isNotNull())
    return typed.groupBy("order_date", "sku_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(cents(F.col("placed_gmv"))), F.lit(0)).alias("gmv_cents"),
    )


def merged_sku_daily(spark: SparkSession, store: str) -> DataFrame:
    """Units and GMV per order day and SKU over all batches so far."""
    d = derived_table(spark, store, "sku_daily").current()
    return d.select("order_date", "sku_id", "units", (F.col("gmv_cents").cast("double") / 100.0).alias("gmv"))


def customer_delta(rows: DataFrame) -> DataFrame:
    """Contribution of new rows to each customer's last order day, lines and spend."""
    typed = type_lines(rows.select(*RAW_COLUMNS))
    return (
        typed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum(cents(F.col("placed_gmv"))), F.lit(0)).alias("monetary_cents"),
        )
    )


def merged_customers(spark: SparkSession, store: str) -> DataFrame:
    """The customer table as of the last batch."""
    d = derived_table(spark, store, "customers").current()
    return d.select("user_id", "last_order_date", "n_lines", (F.col("monetary_cents").cast("double") / 100.0).alias("monetary"))


def order_lines_source(data_dir: str) -> str:
    """A glob naming exactly the order-line table inside ``data_dir``, whether it is
    a single Parquet file or a folder of them (a stream source needs a pattern)."""
    path = table_path(data_dir, "order_lines")
    return f"{path[:-1]}[{path[-1]}]"
