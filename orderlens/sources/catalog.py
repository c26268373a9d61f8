"""Reading the SKU catalog and the warehouse list, and keeping a SKU table
up to date from catalog deliveries.

The SKU table is a folder of *versions* (one row per distinct SKU and
``updated_at``), appended to by each delivery, plus snapshots of the current
row per SKU. A delivery only appends versions the table does not hold yet, so
replaying a delivery, or delivering rows again in other batches, changes
nothing. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.sources.order_lines import check_schema, table_path

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("list_price", T.DoubleType()),
        T.StructField("pack_size", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]

SITES_SCHEMA = T.StructType(
    [
        T.StructField("warehouse_name", T.StringType()),
        T.StructField("site_code", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("capacity_units", T.LongType()),
        T.StructField("closed_on", T.DateType()),
    ]
)


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sku_catalog`` table, schema-checked."""
    return check_schema(spark.read.parquet(table_path(data_dir, "sku_catalog")), CATALOG_SCHEMA, "sku_catalog")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``warehouse_sites`` table, schema-checked."""
    return check_schema(spark.read.parquet(table_path(data_dir, "warehouse_sites")), SITES_SCHEMA, "warehouse_sites")


def catalog_versions(catalog: DataFrame) -> DataFrame:
    """One row per distinct ``(sku_id, updated_at)``; rows equal in both keys are
    copies, so any one of them stands for the version."""
    return catalog.select(*CATALOG_COLUMNS).dropDuplicates(["sku_id", "updated_at"])


def current_from_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each SKU with its version count and first timestamp."""
    latest = F.max_by(F.struct(*CATALOG_COLUMNS), "updated_at")
    g = versions.groupBy("sku_id").agg(
        latest.alias("_v"),
        F.count_distinct("updated_at").alias("n_versions"),
        F.min("updated_at").alias("first_seen"),
    )
    return g.select(*[F.col(f"_v.{c}").alias(c) for c in CATALOG_COLUMNS], "n_versions", "first_seen")


def _read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def upsert_sku_table(spark: SparkSession, table_dir: str, delivery: DataFrame) -> DataFrame:
    """Merge a catalog delivery into the SKU table at ``table_dir``; return the current table.

    New versions are those whose ``(sku_id, updated_at)`` the table lacks (a
    left anti join); they are appended as a new folder. The current rows are
    then rebuilt from all versions and written as a new snapshot.
    """
    versions_dir = f"{table_dir}/versions"
    held = _read_if_present(spark, f"{versions_dir}/*", CATALOG_SCHEMA)
    fresh = catalog_versions(check_schema(delivery, CATALOG_SCHEMA, "catalog delivery")).join(
        held.select("sku_id", "updated_at"), ["sku_id", "updated_at"], "left_anti"
    )
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    fresh.write.mode("errorifexists").parquet(f"{versions_dir}/{stamp}")
    versions = spark.read.schema(CATALOG_SCHEMA).parquet(f"{versions_dir}/*").dropDuplicates(["sku_id", "updated_at"])
    current_from_versions(versions).write.mode("errorifexists").parquet(f"{table_dir}/current/{stamp}")
    return spark.read.parquet(f"{table_dir}/current/{stamp}")


def sku_history(catalog: DataFrame) -> DataFrame:
    """Validity intervals of every catalog version: ``valid_from`` is its
    ``updated_at``, ``valid_to`` the next version's (NULL for the latest)."""
    v = catalog_versions(catalog)
    w = F.lead("updated_at").over(Window.partitionBy("sku_id").orderBy("updated_at"))
    return v.select(
        "sku_id",
        F.col("updated_at").alias("valid_from"),
        w.alias("valid_to"),
        "list_price",
        "brand",
        "category",
        "is_active",
    ).withColumn("is_current", F.col("valid_to").isNull())
