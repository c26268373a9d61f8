"""Tables that many reports share, made from one pass over the order lines.

Lines with equal order, customer, day, warehouse and SKU become one row of ``items``,
and equal orders, customers, days and warehouses one row of ``visits``. Both keep all
lines, also those with missing keys, under the column names of order lines, with the
number of lines in ``n_lines`` and of those with a value in ``n_values``. So every
analysis that sums or counts lines takes them in place of the lines, and sums over
periods take ``days``, which has one row per order day.

From these come the keyed tables ``customer``, ``order``, ``order_sku``, ``day`` and
``sku_month``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import cents, line_count, money_sum, month_start
from orderlens.functions.joins import ROWS_PER_DEAL, deal_by_key
from orderlens.sources.order_lines import TYPED_LINES_SQL

VISIT_KEYS = ["order_id", "user_id", "order_date", "warehouse_name"]
ITEM_KEYS = [*VISIT_KEYS, "sku_id"]
GRAINS = ["customer", "order", "order_sku", "day", "sku_month"]


def line_groups(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Lines, or groups of them, collapsed to one row per combination of ``keys`` (null is a value)."""
    valued = F.sum("n_values") if "n_values" in lines.columns else F.count("placed_gmv")
    return lines.groupBy(*keys).agg(
        F.sum("quantity").alias("quantity"),
        (F.sum(cents(F.col("placed_gmv"))).cast("double") / 100.0).alias("placed_gmv"),
        line_count(lines).alias("n_lines"),
        valued.alias("n_values"),
    )


def _keyed(groups: DataFrame, keys: dict[str, Column], *more: Column) -> DataFrame:
    present = [k.isNotNull() for k in keys.values()]
    rows = groups.where(present[0] if len(present) == 1 else present[0] & present[1])
    return rows.groupBy(*[k.alias(name) for name, k in keys.items()]).agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
        money_sum(F.col("placed_gmv")).alias("gmv"),
        *more,
    )


def keyed_grains(groups: LineGroups) -> dict[str, DataFrame]:
    """The keyed tables, each without the lines that lack a part of its key."""
    order, sku, day = F.col("order_id"), F.col("sku_id"), F.col("order_date")
    by_order = groups.items.where(order.isNotNull()).select("order_id", "sku_id", "n_lines", "quantity", "placed_gmv")
    by_order = deal_by_key(by_order, "order_id", groups.items.count())
    bought = [F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")]
    return {
        "customer": _keyed(groups.visits, {"user_id": F.col("user_id")}, *bought, F.count_distinct("order_id").alias("n_orders")),
        "order": _keyed(by_order, {"order_id": order}, F.count_distinct("sku_id").alias("n_skus")),
        "order_sku": _keyed(groups.items, {"order_id": order, "sku_id": sku}),
        "day": _keyed(groups.days, {"order_date": day}),
        "sku_month": _keyed(groups.items, {"sku_id": sku, "month": month_start(day)}),
    }


@dataclass
class LineGroups:
    """Order lines collapsed to ever fewer rows, each table made from the one before."""

    items: DataFrame
    visits: DataFrame
    days: DataFrame


def write_line_groups(lines: DataFrame, out: str) -> LineGroups:
    """Write the three groupings below the folder ``out`` and return them as read back.

    The lines of an order are written next to each other, so that later groupings shrink
    before they are shuffled. Lines without an order are spread by their other keys.
    """
    spark, found = lines.sparkSession, {}
    spread = F.when(F.col("order_id").isNull(), F.xxhash64("user_id", "order_date", "warehouse_name", "sku_id"))
    parts = max(1, -(-lines.count() // ROWS_PER_DEAL))
    rows = lines.select(*ITEM_KEYS, "quantity", "placed_gmv", spread.alias("_spread")).repartition(parts, "order_id", "_spread")
    for name, keys in {"items": ITEM_KEYS, "visits": VISIT_KEYS, "days": ["order_date"]}.items():
        # The spread follows from the keys, so it splits no group.
        grouped = line_groups(rows, [*keys, "_spread"]).drop("_spread") if name == "items" else line_groups(rows, keys)
        grouped.write.mode("errorifexists").parquet(f"{out}/{name}")
        rows = found[name] = spark.read.parquet(f"{out}/{name}")
    return LineGroups(**found)


def write_grains(lines: DataFrame, out: str) -> DataFrame:
    """Write all shared tables below ``out``; return the control totals of the keyed ones.

    ``order`` and ``order_sku`` must agree with all lines that have these ids, and ``day``
    with ``sku_month``.
    """
    for name, grain in keyed_grains(write_line_groups(lines, out)).items():
        grain.write.mode("errorifexists").parquet(f"{out}/{name}")
    return control_totals(lines.sparkSession, out)


def control_totals(spark: SparkSession, out: str) -> DataFrame:
    """``grain, n_rows, n_lines, units, gmv`` of the keyed tables below ``out``, one row each."""
    totals = None
    for name in GRAINS:
        one = spark.read.parquet(f"{out}/{name}").agg(
            F.lit(name).alias("grain"),
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum("n_lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
            money_sum(F.col("gmv")).alias("gmv"),
        )
        totals = one if totals is None else totals.unionByName(one)
    return totals


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_KEYS = {
    "customer": ["user_id"],
    "order": ["order_id"],
    "order_sku": ["order_id", "sku_id"],
    "day": ["order_date"],
    "sku_month": ["sku_id", "date_trunc('month', order_date)"],
}

BUILD_SHARED_GRAINS_SQL = f"WITH lines AS ({TYPED_LINES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS grain, count(DISTINCT ({', '.join(keys)},)) AS n_rows, count(*) AS n_lines,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(placed_gmv), 0) AS gmv
FROM lines WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}"""
    for name, keys in _KEYS.items()
)
