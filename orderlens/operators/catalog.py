"""Order lines matched with the SKU catalog version in force on their order day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.joins import join_by_key
from orderlens.sources.catalog import catalog_versions
from orderlens.sources.order_lines import TYPED_LINES_SQL


def version_in_force(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each line, or group of lines, with ``_version``: brand, category and list price of the
    catalog version in force on its order day. ``_versions`` is null for SKUs without any.

    The version in force is the latest one published on or before the order
    day. Versions become day intervals ``[from_day, to_day)``, where a version
    replaced on its own publication day gets an empty interval, so at most one
    interval holds any day. A SKU has only a few versions: they are kept in one
    row, which lines meet in a single join. A SKU on very many lines is joined
    in several parts.
    """
    w = Window.partitionBy("sku_id").orderBy("updated_at")
    versions = catalog_versions(catalog).select(
        "sku_id",
        F.struct(
            F.to_date("updated_at").alias("from_day"),
            F.to_date(F.lead("updated_at").over(w)).alias("to_day"),
            "brand",
            "category",
            "list_price",
        ).alias("_version"),
    )
    versions = versions.groupBy("sku_id").agg(F.collect_list("_version").alias("_versions"))

    def in_force(v):
        return (F.col("order_date") >= v["from_day"]) & (v["to_day"].isNull() | (F.col("order_date") < v["to_day"]))

    sizes = lines.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    j = join_by_key(lines, versions, "sku_id", sizes, "left")
    return j.withColumn("_version", F.get(F.filter("_versions", in_force), F.lit(0)))


def lines_with_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each line with brand, category and list price of the catalog version in
    force on its order day, and whether the SKU is in the catalog at all."""
    lines = lines.select("order_id", "user_id", "order_date", "sku_id", "quantity", "placed_gmv")
    return version_in_force(lines, catalog).select(
        "order_id",
        "user_id",
        "order_date",
        "sku_id",
        "quantity",
        "placed_gmv",
        "_version.brand",
        "_version.category",
        "_version.list_price",
        F.col("_versions").isNotNull().alias("in_catalog"),
    )


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

LINES_WITH_CATALOG_SQL = f"""WITH lines AS ({TYPED_LINES_SQL}),
v AS (SELECT DISTINCT ON (sku_id, updated_at) * FROM sku_catalog),
m AS (SELECT l.order_id, l.user_id, l.order_date, l.sku_id, l.quantity, l.placed_gmv, l.exported_at, l.raw_order_date,
             l.warehouse_name,
             (SELECT max_by(struct_pack(brand := v.brand, category := v.category, list_price := v.list_price), v.updated_at)
              FROM v WHERE v.sku_id = l.sku_id AND CAST(v.updated_at AS DATE) <= l.order_date) AS hit,
             EXISTS (SELECT 1 FROM v WHERE v.sku_id = l.sku_id) AS in_catalog
      FROM lines l)
SELECT order_id, user_id, order_date, sku_id, quantity, placed_gmv, hit.brand AS brand, hit.category AS category,
       hit.list_price AS list_price, in_catalog FROM m"""

SKU_CATALOG_HISTORY_SQL = """WITH v AS (SELECT DISTINCT ON (sku_id, updated_at) * FROM sku_catalog)
SELECT sku_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY sku_id ORDER BY updated_at) AS valid_to,
       list_price, brand, category, is_active,
       lead(updated_at) OVER (PARTITION BY sku_id ORDER BY updated_at) IS NULL AS is_current FROM v"""

SKU_CATALOG_CURRENT_SQL = """WITH v AS (SELECT DISTINCT ON (sku_id, updated_at) * FROM sku_catalog),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY updated_at DESC) AS rn,
             count(*) OVER (PARTITION BY sku_id) AS n_versions, min(updated_at) OVER (PARTITION BY sku_id) AS first_seen
      FROM v)
SELECT sku_id, updated_at, sku_name, category, brand, list_price, pack_size, is_active, n_versions, first_seen
FROM r WHERE rn = 1"""
