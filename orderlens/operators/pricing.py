"""Price sensitivity: mean unit price and units per SKU, price elasticity of
demand over consecutive lines, price points of leading SKUs and pricing
opportunities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import unit_price
from orderlens.sources.order_lines import TYPED_LINES_SQL

INF = float("inf")


def sku_price_demand(lines: DataFrame) -> DataFrame:
    """Plain mean unit price (not weighted by units) and total units per SKU."""
    return lines.groupBy("sku_id").agg(
        F.avg(unit_price(F.col("placed_gmv"), F.col("quantity"))).alias("avg_price"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
    )


def _step(q, p, q_prev, p_prev, zero_change: str = "infinite"):
    """Relative quantity change over relative price change between two lines.

    An unchanged price gives an infinite step signed like the quantity change
    (``zero_change='infinite'``, the default definition) or no step
    (``'skip'``); no change at all, or a previous price of 0, gives no step.
    """
    if zero_change not in ("infinite", "skip"):
        raise ValueError(f"unknown zero_change {zero_change!r}")
    dq = F.try_divide(q, q_prev) - 1
    dp = F.try_divide(p, p_prev) - 1
    return (
        F.when(dp.isNull() | dq.isNull(), F.lit(None).cast("double"))
        .when((dp == 0) & ((dq == 0) | F.lit(zero_change == "skip")), F.lit(None).cast("double"))
        .when((dp == 0) & (dq > 0), F.lit(INF))
        .when(dp == 0, F.lit(-INF))
        .otherwise(dq / dp)
    )


def elasticity_steps(lines: DataFrame, zero_change: str = "infinite") -> DataFrame:
    """``sku_id, step`` for every pair of consecutive priced, dated lines of a SKU.

    Lines are ordered by day, order id, quantity and GMV. Pairs inside one
    day come from a window partitioned by SKU *and day*, so a SKU that sits on
    a large share of all lines is still spread over many tasks. Pairs across
    days join each day's first line to the last line of the SKU's previous day
    with sales; at most these two lines per SKU and day go to the second window.
    """
    priced = lines.where(F.col("order_date").isNotNull()).select(
        "sku_id",
        "order_date",
        "order_id",
        F.col("quantity").cast("double").alias("q"),
        "placed_gmv",
        unit_price(F.col("placed_gmv"), F.col("quantity")).alias("p"),
    ).where(F.col("p").isNotNull())
    within = Window.partitionBy("sku_id", "order_date").orderBy("order_id", "q", "placed_gmv")
    before = [F.lag(c).over(within) for c in ("q", "p")]
    inner = priced.select("sku_id", _step(F.col("q"), F.col("p"), *before, zero_change).alias("step"))
    # Every line here has a price, so only a day's first line has none before it and only the last none after it.
    ends = priced.withColumns({"_first": F.lag("p").over(within).isNull(), "_last": F.lead("p").over(within).isNull()})
    across = Window.partitionBy("sku_id").orderBy("order_date", F.desc("_first"))
    before = [F.lag(c).over(across) for c in ("q", "p")]
    edges = ends.where("_first or _last").select("sku_id", "_first", _step(F.col("q"), F.col("p"), *before, zero_change).alias("step"))
    edges = edges.where("_first").drop("_first")
    return inner.unionByName(edges).where(F.col("step").isNotNull())


def price_elasticity(lines: DataFrame, zero_change: str = "infinite") -> DataFrame:
    """Mean elasticity step per SKU, with its mean unit price and units.

    NULL without steps or when both infinities occur; an infinity when only
    one sign of infinity occurs.
    """
    steps = elasticity_steps(lines, zero_change).groupBy("sku_id").agg(
        F.bool_or(F.col("step") == INF).alias("_pos"),
        F.bool_or(F.col("step") == -INF).alias("_neg"),
        F.avg(F.when(F.abs(F.col("step")) < INF, F.col("step"))).alias("_mean"),
    )
    e = (
        F.when(F.col("_pos") & F.col("_neg"), F.lit(None).cast("double"))
        .when(F.col("_pos"), F.lit(INF))
        .when(F.col("_neg"), F.lit(-INF))
        .otherwise(F.col("_mean"))
    )
    return sku_price_demand(lines).join(steps, "sku_id", "left").select("sku_id", "avg_price", "quantity", e.alias("elasticity"))


def top_sku_price_points(lines: DataFrame, n: int = 5) -> DataFrame:
    """Every priced line of the ``n`` SKUs with the most units (a broadcast
    semi-join against the ``n``-row leader list)."""
    top = (
        lines.groupBy("sku_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("_u"))
        .orderBy(F.desc("_u"), "sku_id")
        .limit(n)
        .select("sku_id")
    )
    return (
        lines.join(F.broadcast(top), "sku_id", "left_semi")
        .select("sku_id", unit_price(F.col("placed_gmv"), F.col("quantity")).alias("price_per_unit"), "quantity")
        .where(F.col("price_per_unit").isNotNull())
    )


OPPORTUNITY_ELASTIC = "Highly elastic - consider lowering price"
OPPORTUNITY_INELASTIC = "Inelastic - potential for price increase"
OPPORTUNITY_INVESTIGATE = "Positive elasticity - investigate further"


def price_opportunities(lines: DataFrame) -> DataFrame:
    """Pricing advice per SKU from its elasticity (undefined means investigate).

    ``lines`` may be the table of ``price_elasticity``."""
    e = lines if "elasticity" in lines.columns else price_elasticity(lines)
    label = (
        F.when(F.col("elasticity") < -1, OPPORTUNITY_ELASTIC)
        .when((F.col("elasticity") >= -1) & (F.col("elasticity") < 0), OPPORTUNITY_INELASTIC)
        .otherwise(OPPORTUNITY_INVESTIGATE)
    )
    return e.select("sku_id", "elasticity", label.alias("opportunity"))


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_LINES = f"WITH lines AS ({TYPED_LINES_SQL})"

SKU_PRICE_DEMAND_SQL = f"""{_LINES}
SELECT sku_id, avg(CASE WHEN quantity <> 0 THEN placed_gmv / quantity END) AS avg_price,
       coalesce(sum(quantity), 0) AS quantity FROM lines GROUP BY sku_id"""

PRICE_ELASTICITY_SQL = f"""{_LINES},
p AS (SELECT sku_id, order_date, order_id, CAST(quantity AS DOUBLE) AS q, placed_gmv, placed_gmv / quantity AS p
      FROM lines WHERE order_date IS NOT NULL AND quantity <> 0 AND placed_gmv IS NOT NULL),
l AS (SELECT sku_id, q / lag(q) OVER w - 1 AS dq,
             CASE WHEN lag(p) OVER w <> 0 THEN p / lag(p) OVER w - 1 END AS dp
      FROM p WINDOW w AS (PARTITION BY sku_id ORDER BY order_date, order_id, q, placed_gmv)),
s AS (SELECT sku_id, CASE WHEN dq IS NULL OR dp IS NULL THEN NULL
                          WHEN dp = 0 AND dq = 0 THEN NULL
                          WHEN dp = 0 AND dq > 0 THEN 'inf'::DOUBLE
                          WHEN dp = 0 THEN '-inf'::DOUBLE ELSE dq / dp END AS step FROM l),
e AS (SELECT sku_id, bool_or(step = 'inf'::DOUBLE) AS pos, bool_or(step = '-inf'::DOUBLE) AS neg,
             avg(step) FILTER (WHERE NOT isinf(step)) AS m FROM s WHERE step IS NOT NULL GROUP BY 1),
d AS ({SKU_PRICE_DEMAND_SQL.replace(_LINES, "")})
SELECT d.sku_id, d.avg_price, d.quantity,
       CASE WHEN pos AND neg THEN NULL WHEN pos THEN 'inf'::DOUBLE WHEN neg THEN '-inf'::DOUBLE ELSE m END AS elasticity
FROM d LEFT JOIN e USING (sku_id)"""

TOP_SKU_PRICE_POINTS_SQL = f"""{_LINES},
top AS (SELECT sku_id FROM lines GROUP BY sku_id ORDER BY coalesce(sum(quantity), 0) DESC, sku_id LIMIT 5)
SELECT sku_id, placed_gmv / quantity AS price_per_unit, quantity FROM lines
WHERE sku_id IN (SELECT sku_id FROM top) AND quantity <> 0 AND placed_gmv IS NOT NULL"""

PRICE_OPPORTUNITIES_SQL = f"""SELECT sku_id, elasticity, CASE
  WHEN elasticity < -1 THEN '{OPPORTUNITY_ELASTIC}'
  WHEN elasticity >= -1 AND elasticity < 0 THEN '{OPPORTUNITY_INELASTIC}'
  ELSE '{OPPORTUNITY_INVESTIGATE}' END AS opportunity FROM ({PRICE_ELASTICITY_SQL})"""
