"""When customers come back: the time to their next order, and spells of buying between long gaps.

Both number a customer's distinct order days, a few thousand at most however many lines
the customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import money_sum
from orderlens.operators.grains import line_groups
from orderlens.sources.order_lines import TYPED_LINES_SQL


def time_to_next_order(lines: DataFrame) -> DataFrame:
    """``order_no, days, n_waiting, n_ended, not_returned``: how long customers take to order again.

    A wait begins on each order day of a customer and ends on its next one. The last wait is
    still open and has lasted until the latest order day of the table. ``n_waiting`` waits of
    the ``order_no``-th order day lasted at least ``days`` days, and ``n_ended`` of them ended
    then. ``not_returned`` estimates the share of customers who haven't come back by then;
    open waits count for as long as they have lasted (the product-limit estimate).
    """
    latest = lines.agg(F.max("order_date").alias("latest"))
    days = lines.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select("user_id", "order_date").distinct()
    by_user = Window.partitionBy("user_id").orderBy("order_date")
    waits = days.withColumns({"order_no": F.row_number().over(by_user), "next": F.lead("order_date").over(by_user)})
    waits = waits.crossJoin(F.broadcast(latest)).select(
        "order_no", F.datediff(F.coalesce("next", "latest"), "order_date").alias("days"), F.col("next").isNotNull().alias("ended")
    )
    # One row per order number and length of a wait.
    lengths = waits.groupBy("order_no", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
    as_long = Window.partitionBy("order_no").orderBy(F.desc("days"))
    ended = lengths.withColumn("n_waiting", F.sum("n").over(as_long)).where("n_ended > 0")
    so_far = Window.partitionBy("order_no").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    left = F.product(1 - F.col("n_ended") / F.col("n_waiting")).over(so_far)
    return ended.select("order_no", "days", "n_waiting", "n_ended", left.alias("not_returned"))


def buying_spells(lines: DataFrame, days: int = 90) -> DataFrame:
    """``user_id, spell_no, first_day, last_day, n_orders, gmv, is_over``: a customer's orders joined while gaps last at most ``days``.

    A spell is over when its last day is more than ``days`` before the latest order day of
    the table. Spells are found on a customer's order days, and its orders are joined to
    them by day, so no customer's lines gather in one task.
    """
    latest = lines.agg(F.max("order_date").alias("latest"))
    dated = lines.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    orders = line_groups(dated, ["user_id", "order_date", "order_id"])
    by_user = Window.partitionBy("user_id").orderBy("order_date")
    gap = F.datediff("order_date", F.lag("order_date").over(by_user))
    begins = dated.select("user_id", "order_date").distinct().withColumn("begins", F.coalesce((gap > days).cast("int"), F.lit(1)))
    spells = begins.select("user_id", "order_date", F.sum("begins").over(by_user).cast("int").alias("spell_no"))
    found = orders.join(spells, ["user_id", "order_date"]).groupBy("user_id", "spell_no").agg(
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.count_distinct("order_id").alias("n_orders"),
        money_sum(F.col("placed_gmv")).alias("gmv"),
    )
    over = F.datediff("latest", "last_day") > days
    return found.crossJoin(F.broadcast(latest)).withColumn("is_over", over).drop("latest")


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

BUYING_SPELLS_SQL = f"""WITH lines AS ({TYPED_LINES_SQL}),
l AS (SELECT * FROM lines WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, date_diff('day', max(order_date) OVER (PARTITION BY user_id ORDER BY order_date
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING), order_date) AS gap FROM l),
s AS (SELECT *, 1 + (SELECT count(DISTINCT h.order_date) FROM g h WHERE h.user_id = g.user_id AND h.order_date <= g.order_date AND h.gap > 90) AS spell_no FROM g)
SELECT user_id, CAST(spell_no AS INTEGER) AS spell_no, min(order_date) AS first_day, max(order_date) AS last_day,
       count(DISTINCT order_id) AS n_orders, coalesce(sum(placed_gmv), 0) AS gmv,
       date_diff('day', max(order_date), (SELECT max(order_date) FROM lines)) > 90 AS is_over
FROM s GROUP BY user_id, spell_no"""
