"""Order shape: units, distinct SKUs, lines and GMV per order, and what they
say about order size, multi-item orders and unit prices.

The order grain is one aggregate keyed by ``order_id`` (orders hold at most a
few dozen lines, so the key never skews). Per-line facts about an order use a
window partitioned by ``order_id``: one shuffle, no join back.

"Multi-item" means more than one *unit* in ``single_vs_multi_unit`` and more
than one *distinct SKU* everywhere else; both meanings are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import cents, line_count, money_sum, safe_corr, unit_price
from orderlens.functions.joins import deal_by_key
from orderlens.functions.stats import describe, describe_weighted, exact_quantiles
from orderlens.sources.order_lines import TYPED_LINES_SQL


def _dealt_by_order(lines: DataFrame) -> DataFrame:
    used = [c for c in ("order_id", "sku_id", "quantity", "placed_gmv", "n_lines") if c in lines.columns]
    return deal_by_key(lines.where(F.col("order_id").isNotNull()).select(*used), "order_id", lines.count())


def order_summary(lines: DataFrame) -> DataFrame:
    """One row per order: units, distinct SKUs, line count and exact GMV.

    The lines are dealt by order, a bounded number to a task, and moved once. A summary
    that was made before comes back as it is, so reports can share one.
    """
    if "unique_skus" in lines.columns:
        return lines
    return (
        _dealt_by_order(lines)
        .groupBy("order_id")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.count_distinct("sku_id").alias("unique_skus"),
            line_count(lines).alias("n_lines"),
            money_sum(F.col("placed_gmv")).alias("gmv"),
        )
    )


def orders_with_skus(lines: DataFrame) -> DataFrame:
    """``order_summary`` with ``skus``, the ``sku_id`` and units ``u`` (NULL as 0) of each SKU in ascending order.

    Analyses of orders, baskets and SKU pairs take this table in place of the lines and
    needn't bring the lines of an order together again.
    """
    per_sku = _dealt_by_order(lines).groupBy("order_id", "sku_id")
    per_sku = per_sku.agg(F.sum("quantity").alias("_u"), line_count(lines).alias("_n"), F.sum(cents(F.col("placed_gmv"))).alias("_c"))
    sku = F.when(F.col("sku_id").isNotNull(), F.struct("sku_id", F.coalesce("_u", F.lit(0)).alias("u")))
    return per_sku.groupBy("order_id").agg(
        F.coalesce(F.sum("_u"), F.lit(0)).alias("units"),
        F.count("sku_id").alias("unique_skus"),
        F.sum("_n").alias("n_lines"),
        (F.coalesce(F.sum("_c"), F.lit(0)).cast("double") / 100.0).alias("gmv"),
        F.sort_array(F.collect_list(sku)).alias("skus"),
    )


def order_size_summary(lines: DataFrame) -> DataFrame:
    """Summary statistics of units per order, taken from the few different sizes."""
    sizes = order_summary(lines).groupBy("units").agg(F.count(F.lit(1)).alias("n_orders"))
    return describe_weighted(sizes, "units", "n_orders")


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """Orders and percent of orders at each size in units."""
    sizes = order_summary(lines).groupBy("units").agg(F.count(F.lit(1)).alias("n_orders"))
    total = F.sum("n_orders").over(Window.partitionBy())
    return sizes.select("units", "n_orders", (100.0 * F.col("n_orders") / total).alias("pct"))


def gmv_by_order_size(lines: DataFrame) -> DataFrame:
    """Mean order GMV at each order size in units."""
    return order_summary(lines).groupBy("units").agg(F.avg("gmv").alias("avg_gmv"))


def size_gmv_correlation(lines: DataFrame) -> DataFrame:
    """Pearson correlation of units and GMV over orders."""
    return order_summary(lines).agg(safe_corr(F.col("units"), F.col("gmv")).alias("corr"))


def single_vs_multi_unit(lines: DataFrame) -> DataFrame:
    """Mean GMV and count of orders with one unit versus several units."""
    return (
        order_summary(lines)
        .groupBy((F.col("units") > 1).alias("is_multi_item"))
        .agg(F.avg("gmv").alias("avg_gmv"), F.count(F.lit(1)).alias("order_count"))
    )


def seasonal_order_patterns(lines: DataFrame) -> DataFrame:
    """Units and GMV summed per order and month number, then averaged per month number."""
    per = (
        lines.where(F.col("order_date").isNotNull() & F.col("order_id").isNotNull())
        .groupBy("order_id", F.month("order_date").cast("int").alias("month_of_year"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_u"), money_sum(F.col("placed_gmv")).alias("_g"))
    )
    return per.groupBy("month_of_year").agg(F.avg("_u").alias("avg_units"), F.avg("_g").alias("avg_gmv"))


def multi_item_share(lines: DataFrame) -> DataFrame:
    """Percent of orders with more than one distinct SKU."""
    o = order_summary(lines)
    return o.agg(
        F.try_divide(100.0 * F.count_if(F.col("unique_skus") > 1), F.count(F.lit(1)).cast("double")).alias(
            "multi_item_pct"
        )
    )


def multi_item_gmv_share(lines: DataFrame) -> DataFrame:
    """Percent of all order GMV from single-SKU and from multi-SKU orders."""
    o = order_summary(lines).select("unique_skus", cents(F.col("gmv")).alias("_c"))
    by = o.groupBy((F.col("unique_skus") > 1).alias("is_multi_item")).agg(F.sum("_c").alias("_c"))
    total = F.sum("_c").over(Window.partitionBy())
    return by.select("is_multi_item", F.try_divide(100.0 * F.col("_c"), total.cast("double")).alias("gmv_pct"))


def lines_with_order_type(lines: DataFrame) -> DataFrame:
    """Lines with an order id, with ``is_multi_item`` (their order has more
    than one distinct SKU) and ``unit_price``."""
    w = Window.partitionBy("order_id")
    several = F.min("sku_id").over(w) < F.max("sku_id").over(w)
    return (
        lines.where(F.col("order_id").isNotNull())
        .withColumn("is_multi_item", F.coalesce(several, F.lit(False)))
        .withColumn("unit_price", unit_price(F.col("placed_gmv"), F.col("quantity")))
    )


def item_value_summary(lines: DataFrame) -> DataFrame:
    """Summary statistics of line unit prices."""
    return describe(lines.select(unit_price(F.col("placed_gmv"), F.col("quantity")).alias("unit_price")), "unit_price")


def top_value_skus(lines: DataFrame, n: int = 10) -> DataFrame:
    """SKUs with the highest plain mean unit price (not weighted by units)."""
    per = (
        lines.select("sku_id", unit_price(F.col("placed_gmv"), F.col("quantity")).alias("_p"))
        .groupBy("sku_id")
        .agg(F.avg("_p").alias("avg_item_value"))
        .where(F.col("avg_item_value").isNotNull())
    )
    return per.orderBy(F.desc("avg_item_value"), "sku_id").limit(n)


def item_value_by_order_type(lines: DataFrame) -> DataFrame:
    """Mean line unit price in single-SKU and in multi-SKU orders."""
    return (
        lines_with_order_type(lines)
        .where(F.col("unit_price").isNotNull())
        .groupBy("is_multi_item")
        .agg(F.avg("unit_price").alias("avg_item_value"))
    )


def box_stats(lines: DataFrame) -> DataFrame:
    """Box-plot figures of line unit prices per order type: quartiles,
    whiskers at the furthest prices within 1.5 IQR, and the outlier count.

    All are taken from the different prices and their numbers of lines."""
    priced = lines_with_order_type(lines).where(F.col("unit_price").isNotNull())
    priced = priced.groupBy("is_multi_item", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    q = exact_quantiles(priced, "unit_price", [0.25, 0.5, 0.75], by=["is_multi_item"], weight="n")
    quart = q.groupBy("is_multi_item").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    # Two groups at most, so the quartile table is broadcast to the lines.
    j = priced.join(F.broadcast(quart), "is_multi_item")
    return j.groupBy("is_multi_item", "q1", "median", "q3").agg(
        F.min(F.when(F.col("unit_price") >= lo, F.col("unit_price"))).alias("whisker_lo"),
        F.max(F.when(F.col("unit_price") <= hi, F.col("unit_price"))).alias("whisker_hi"),
        F.sum(F.when((F.col("unit_price") < lo) | (F.col("unit_price") > hi), F.col("n")).otherwise(0)).alias("n_outliers"),
    )


def sku_diversity(lines: DataFrame) -> DataFrame:
    """Lines per distinct-SKU count of their order (each line carries its order's count)."""
    o = order_summary(lines)
    return o.groupBy("unique_skus").agg(F.sum("n_lines").alias("n"))


def sku_diversity_summary(lines: DataFrame) -> DataFrame:
    """Summary of distinct SKUs per order, weighted by lines.

    Each order stands for as many copies of its count as it has lines, so the
    statistics are computed on the few different counts with line weights.
    """
    return describe_weighted(sku_diversity(lines), "unique_skus", "n")


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_LINES = f"WITH lines AS ({TYPED_LINES_SQL})"
_ORDERS = f"""{_LINES},
o AS (SELECT order_id, coalesce(sum(quantity), 0) AS units, count(DISTINCT sku_id) AS unique_skus,
             count(*) AS n_lines, coalesce(sum(placed_gmv), 0) AS gmv
      FROM lines WHERE order_id IS NOT NULL GROUP BY order_id)"""


def _summary_sql(source: str, col: str) -> str:
    return (
        f"SELECT count({col}) AS n, avg({col}) AS mean, stddev_samp({col}) AS std, min({col}) AS min, "
        f"quantile_cont({col}, 0.25) AS p25, quantile_cont({col}, 0.5) AS p50, "
        f"quantile_cont({col}, 0.75) AS p75, max({col}) AS max FROM {source}"
    )


ORDER_SUMMARY_SQL = f"{_ORDERS} SELECT * FROM o"
ORDER_SIZE_SUMMARY_SQL = f"{_ORDERS} {_summary_sql('o', 'units')}"
ORDER_SIZE_DISTRIBUTION_SQL = f"""{_ORDERS}
SELECT units, count(*) AS n_orders, 100.0 * count(*) / sum(count(*)) OVER () AS pct FROM o GROUP BY units"""
GMV_BY_ORDER_SIZE_SQL = f"{_ORDERS} SELECT units, avg(gmv) AS avg_gmv FROM o GROUP BY units"
SIZE_GMV_CORRELATION_SQL = f"""{_ORDERS}
SELECT CASE WHEN stddev_samp(units) > 0 AND stddev_samp(gmv) > 0 THEN corr(units, gmv) END AS corr FROM o"""
SINGLE_VS_MULTI_UNIT_SQL = f"""{_ORDERS}
SELECT units > 1 AS is_multi_item, avg(gmv) AS avg_gmv, count(*) AS order_count FROM o GROUP BY 1"""
SEASONAL_ORDER_PATTERNS_SQL = f"""{_LINES},
p AS (SELECT order_id, CAST(month(order_date) AS INTEGER) AS month_of_year, coalesce(sum(quantity), 0) AS u,
             coalesce(sum(placed_gmv), 0) AS g
      FROM lines WHERE order_date IS NOT NULL AND order_id IS NOT NULL GROUP BY 1, 2)
SELECT month_of_year, avg(u) AS avg_units, avg(g) AS avg_gmv FROM p GROUP BY 1"""
MULTI_ITEM_SHARE_SQL = f"""{_ORDERS}
SELECT 100.0 * count(*) FILTER (WHERE unique_skus > 1) / nullif(count(*), 0) AS multi_item_pct FROM o"""
MULTI_ITEM_GMV_SHARE_SQL = f"""{_ORDERS}
SELECT unique_skus > 1 AS is_multi_item, 100.0 * sum(gmv) / nullif(sum(sum(gmv)) OVER (), 0) AS gmv_pct
FROM o GROUP BY 1"""
_TYPED_SQL = f"""{_LINES},
t AS (SELECT *, count(DISTINCT sku_id) OVER (PARTITION BY order_id) > 1 AS is_multi_item,
             CASE WHEN quantity <> 0 THEN placed_gmv / quantity END AS unit_price
      FROM lines WHERE order_id IS NOT NULL)"""
ITEM_VALUE_SUMMARY_SQL = f"""{_LINES},
u AS (SELECT CASE WHEN quantity <> 0 THEN placed_gmv / quantity END AS unit_price FROM lines)
{_summary_sql('u', 'unit_price')}"""
TOP_VALUE_SKUS_SQL = f"""{_LINES}
SELECT sku_id, avg(CASE WHEN quantity <> 0 THEN placed_gmv / quantity END) AS avg_item_value
FROM lines GROUP BY sku_id HAVING avg_item_value IS NOT NULL ORDER BY avg_item_value DESC, sku_id LIMIT 10"""
ITEM_VALUE_BY_ORDER_TYPE_SQL = f"""{_TYPED_SQL}
SELECT is_multi_item, avg(unit_price) AS avg_item_value FROM t WHERE unit_price IS NOT NULL GROUP BY 1"""
BOX_STATS_SQL = f"""{_TYPED_SQL},
q AS (SELECT is_multi_item, quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.5) AS median,
             quantile_cont(unit_price, 0.75) AS q3 FROM t WHERE unit_price IS NOT NULL GROUP BY 1)
SELECT q.is_multi_item, q1, median, q3,
  min(unit_price) FILTER (WHERE unit_price >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
  max(unit_price) FILTER (WHERE unit_price <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
  count(*) FILTER (WHERE unit_price < q1 - 1.5 * (q3 - q1) OR unit_price > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM t JOIN q USING (is_multi_item) WHERE unit_price IS NOT NULL GROUP BY 1, 2, 3, 4"""
SKU_DIVERSITY_SQL = f"{_ORDERS} SELECT unique_skus, sum(n_lines) AS n FROM o GROUP BY 1"
SKU_DIVERSITY_SUMMARY_SQL = f"""{_LINES},
t AS (SELECT CAST(count(DISTINCT sku_id) OVER (PARTITION BY order_id) AS DOUBLE) AS u FROM lines WHERE order_id IS NOT NULL)
{_summary_sql('t', 'u')}"""
