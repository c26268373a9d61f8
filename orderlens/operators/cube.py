"""Sales by month, sales region and category with every subtotal, for reporting tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum, month_label, month_start
from orderlens.functions.joins import deal_by_key
from orderlens.operators.catalog import version_in_force
from orderlens.operators.grains import ITEM_KEYS, line_groups
from orderlens.sources.order_lines import TYPED_LINES_SQL
from orderlens.sources.workspace import run_dir

DIMENSIONS = ["month", "region", "category"]


def _distinct_at_every_level(cells: DataFrame, key: str, n: int) -> DataFrame:
    """``_left_out``, the dimensions and ``n``: how many different ``key`` values each row of the cube has.

    All rows of a key meet in one task, which counts it once for each row of the cube. Only these counts travel on.
    """
    levels = [
        F.struct(F.lit(out).cast("long").alias("_left_out"), *[F.when(F.lit(not out & bit), F.col(d)).alias(d) for bit, d in zip((4, 2, 1), DIMENSIONS)])
        for out in range(8)
    ]
    dealt = deal_by_key(cells.where(F.col(key).isNotNull()).select(key, *DIMENSIONS), key, n)
    once = dealt.select(key, F.explode(F.array(*levels)).alias("_level")).select(key, "_level.*").distinct()
    return once.groupBy("_left_out", *DIMENSIONS).agg(F.count(F.lit(1)).alias("n"))


def sales_cube(lines: DataFrame, catalog: DataFrame, sites: DataFrame) -> DataFrame:
    """``level, month, region, category, gmv, units, n_orders, n_customers`` for all eight levels.

    ``level`` names the dimensions that a row is for, joined by '+', or 'total'. A line
    without a month, region or category counts under null, which is a value like others;
    so null means "all" only in dimensions that ``level`` doesn't name. Distinct orders and
    customers are exact at every level. All levels are made from rows that hold one order's
    sales of one month, region and category, written once when called.
    """
    # The warehouse list is a fixed handful of sites.
    regions = F.broadcast(sites.select(F.lower(F.trim("warehouse_name")).alias("_site"), "region"))
    items = version_in_force(line_groups(lines, ITEM_KEYS), catalog)
    items = items.withColumn("_site", F.lower(F.trim("warehouse_name"))).join(regions, "_site", "left")
    month = month_start(F.col("order_date")).alias("month")
    cells = line_groups(items.select("*", F.col("_version.category").alias("category")).withColumn("month", month), [*DIMENSIONS, "order_id", "user_id"])
    path = run_dir(lines.sparkSession, "sales_cells")
    cells.write.parquet(path)
    cells = lines.sparkSession.read.parquet(path)
    n = cells.count()
    sums = line_groups(cells, DIMENSIONS).cube(*DIMENSIONS).agg(
        F.grouping_id().alias("_left_out"), money_sum(F.col("placed_gmv")).alias("gmv"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    orders = _distinct_at_every_level(cells, "order_id", n).withColumnRenamed("n", "n_orders")
    # A customer may have very many orders, but few different cells.
    customers = _distinct_at_every_level(cells.select("user_id", *DIMENSIONS).distinct(), "user_id", n).withColumnRenamed("n", "n_customers")
    parts = sums.unionByName(orders, allowMissingColumns=True).unionByName(customers, allowMissingColumns=True)
    # Each figure of a row comes from one of the three, and sums has every row.
    cube = parts.groupBy("_left_out", *DIMENSIONS).agg(
        F.max("gmv").alias("gmv"), F.max("units").alias("units"), *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("n_orders", "n_customers")]
    )
    named = [F.when(F.col("_left_out").bitwiseAND(1 << i) == 0, name) for i, name in zip((2, 1, 0), DIMENSIONS)]
    level = F.when(F.col("_left_out") == 7, "total").otherwise(F.concat_ws("+", *named))
    return cube.select(
        level.alias("level"), month_label(F.col("month")).alias("month"), "region", "category", "gmv", "units", "n_orders", "n_customers"
    )


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

SALES_CUBE_SQL = f"""WITH lines AS ({TYPED_LINES_SQL}),
versions AS (SELECT DISTINCT sku_id, updated_at, category FROM sku_catalog),
priced AS (
  SELECT l.*, strftime(l.order_date, '%Y-%m') AS month, s.region,
         (SELECT arg_max([v.category], v.updated_at)[1] FROM versions v
          WHERE v.sku_id = l.sku_id AND CAST(v.updated_at AS DATE) <= l.order_date) AS category
  FROM lines l LEFT JOIN warehouse_sites s ON lower(trim(l.warehouse_name)) = lower(trim(s.warehouse_name)))
""" + "\nUNION ALL\n".join(
    f"""SELECT '{'+'.join(level) or 'total'}' AS level, {', '.join(d if d in level else f'NULL AS {d}' for d in DIMENSIONS)},
       coalesce(sum(placed_gmv), 0) AS gmv, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_customers
FROM priced {'GROUP BY ' + ', '.join(level) if level else ''}"""
    for level in ([d for i, d in enumerate(DIMENSIONS) if bits >> i & 1] for bits in range(8))
)
