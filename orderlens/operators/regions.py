"""Geography and promotions: GMV per warehouse and sales region, regions above
or below the mean, GMV by month of year and weekday, and slots below average
as promotion candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import cents, line_count, money_sum, weekday_monday0
from orderlens.sources.order_lines import TYPED_LINES_SQL


def regional_sales(lines: DataFrame) -> DataFrame:
    """GMV per warehouse name (exact text), largest first, with its rank."""
    g = lines.where(F.col("warehouse_name").isNotNull()).groupBy("warehouse_name").agg(
        money_sum(F.col("placed_gmv")).alias("gmv")
    )
    w = Window.partitionBy().orderBy(F.desc("gmv"), "warehouse_name")
    return g.select("warehouse_name", "gmv", F.row_number().over(w).cast("int").alias("rank"))


def regional_performance(lines: DataFrame) -> DataFrame:
    """'high' above and 'low' below the mean regional GMV; equal is neither."""
    g = regional_sales(lines)
    mean = F.avg("gmv").over(Window.partitionBy())
    perf = F.when(F.col("gmv") > mean, "high").when(F.col("gmv") < mean, "low")
    return g.select("warehouse_name", "gmv", perf.alias("performance"))


def calendar_sales(lines: DataFrame) -> DataFrame:
    """GMV by month of year (1-12) and by weekday (0 is Monday) in one pass:
    sums per (month, weekday) are rolled up to each dimension."""
    cell = (
        lines.where(F.col("order_date").isNotNull())
        .groupBy(F.month("order_date").alias("_m"), weekday_monday0(F.col("order_date")).alias("_d"))
        .agg(F.coalesce(F.sum(cents(F.col("placed_gmv"))), F.lit(0)).alias("_c"))
    )
    months = cell.groupBy(F.col("_m").cast("int").alias("slot")).agg(F.sum("_c").alias("_c")).withColumn(
        "dimension", F.lit("month")
    )
    days = cell.groupBy(F.col("_d").cast("int").alias("slot")).agg(F.sum("_c").alias("_c")).withColumn(
        "dimension", F.lit("weekday")
    )
    return months.unionByName(days).select("dimension", "slot", (F.col("_c").cast("double") / 100.0).alias("gmv"))


def promotion_opportunities(lines: DataFrame) -> DataFrame:
    """Months and weekdays whose GMV is strictly below their dimension's mean."""
    c = calendar_sales(lines)
    mean = F.avg("gmv").over(Window.partitionBy("dimension"))
    return c.withColumn("_mean", mean).where(F.col("gmv") < F.col("_mean")).select("dimension", "slot", "gmv")


def site_region_sales(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """GMV, lines and distinct orders per sales region.

    A line matches the site whose name equals its own after trimming spaces and
    ignoring case; unmatched lines have a NULL region. The warehouse list is a
    fixed handful of sites, so it is broadcast.
    """
    s = sites.select(F.lower(F.trim(F.col("warehouse_name"))).alias("_k"), "region")
    j = lines.withColumn("_k", F.lower(F.trim(F.col("warehouse_name")))).join(F.broadcast(s), "_k", "left")
    return j.groupBy("region").agg(
        money_sum(F.col("placed_gmv")).alias("gmv"),
        line_count(lines).alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
    )


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_LINES = f"WITH lines AS ({TYPED_LINES_SQL})"

REGIONAL_SALES_SQL = f"""{_LINES},
g AS (SELECT warehouse_name, coalesce(sum(placed_gmv), 0) AS gmv FROM lines WHERE warehouse_name IS NOT NULL GROUP BY 1)
SELECT warehouse_name, gmv, CAST(row_number() OVER (ORDER BY gmv DESC, warehouse_name) AS INTEGER) AS rank FROM g"""

REGIONAL_PERFORMANCE_SQL = f"""WITH g AS ({REGIONAL_SALES_SQL})
SELECT warehouse_name, gmv, CASE WHEN gmv > avg(gmv) OVER () THEN 'high'
                                 WHEN gmv < avg(gmv) OVER () THEN 'low' END AS performance FROM g"""

CALENDAR_SALES_SQL = f"""{_LINES}
SELECT 'month' AS dimension, CAST(month(order_date) AS INTEGER) AS slot, coalesce(sum(placed_gmv), 0) AS gmv
FROM lines WHERE order_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'weekday', CAST(isodow(order_date) - 1 AS INTEGER), coalesce(sum(placed_gmv), 0)
FROM lines WHERE order_date IS NOT NULL GROUP BY 2"""

PROMOTION_OPPORTUNITIES_SQL = f"""WITH c AS ({CALENDAR_SALES_SQL})
SELECT dimension, slot, gmv FROM (SELECT *, avg(gmv) OVER (PARTITION BY dimension) AS m FROM c) WHERE gmv < m"""

SITE_REGION_SALES_SQL = f"""{_LINES}
SELECT s.region, coalesce(sum(l.placed_gmv), 0) AS gmv, count(*) AS n_lines, count(DISTINCT l.order_id) AS n_orders
FROM lines l LEFT JOIN warehouse_sites s ON lower(trim(l.warehouse_name)) = lower(trim(s.warehouse_name))
GROUP BY s.region"""
