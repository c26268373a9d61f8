"""How customers move between RFM segments from month to month.

The state of every customer at the end of every month is one table: a customer's
active months are summed up once and repeated until the next active one. All months
are then scored together, with quantile edges and ranks taken within each month, so
the number of Spark jobs does not depend on the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import line_count, money_sum_cents, month_index
from orderlens.functions.ordering import global_positions, id_spread
from orderlens.functions.stats import exact_quantiles
from orderlens.operators.customers import segment_of
from orderlens.sources.workspace import checkpoint_root


def month_end_states(lines: DataFrame) -> DataFrame:
    """``user_id, m, recency, frequency, monetary`` of every customer at the end of every month since its first.

    ``m`` counts months. Values are those of ``customers.rfm_table`` over the lines dated
    up to that month. Months run from the earliest order day's to the latest one's.
    """
    dated = lines.where(F.col("order_date").isNotNull()).withColumn("m", month_index(F.col("order_date")))
    latest = {r["m"]: r["day"] for r in dated.groupBy("m").agg(F.max("order_date").alias("day")).collect()}
    calendar = []
    for m in range(min(latest), max(latest) + 1) if latest else ():
        calendar.append((m, latest.get(m) or calendar[-1][1]))
    # One row per calendar month.
    months = F.broadcast(lines.sparkSession.createDataFrame(calendar, "m int, latest date"))
    by_user = Window.partitionBy("user_id").orderBy("m")
    so_far = by_user.rowsBetween(Window.unboundedPreceding, 0)
    active = dated.where(F.col("user_id").isNotNull()).groupBy("user_id", "m").agg(
        F.max("order_date").alias("last"), line_count(lines).alias("n"), money_sum_cents(F.col("placed_gmv")).alias("c")
    )
    until = F.coalesce(F.lead("m").over(by_user) - 1, F.lit(calendar[-1][0] if calendar else 0))
    sums = active.select(
        "user_id",
        "m",
        until.alias("until"),
        "last",
        F.sum("n").over(so_far).alias("frequency"),
        (F.sum("c").over(so_far).cast("double") / 100.0).alias("monetary"),
    )
    states = sums.withColumn("m", F.explode(F.sequence("m", "until")))
    recency = F.datediff("latest", "last").cast("int").alias("recency")
    return states.join(months, "m").select("user_id", "m", recency, "frequency", "monetary")


def monthly_segments(lines: DataFrame, q: int = 5, rules: str = "literal") -> DataFrame:
    """``user_id, m, segment`` at the end of every month, as ``customers.rfm_segments`` gives it for the lines so far."""
    # Edges, counts and ranks each read the states, so they are written once.
    checkpoint_root(lines.sparkSession)
    states = month_end_states(lines).checkpoint(eager=True)
    ids = states.agg(F.min("user_id").alias("lo"), F.max("user_id").alias("hi")).first()
    sizes = states.groupBy("m").agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("before", F.sum("n").over(Window.orderBy("m")) - F.col("n"))
    # One row per month with its q - 1 edges.
    for value in ("recency", "monetary"):
        edges = exact_quantiles(states, value, [k / q for k in range(1, q)], by=["m"])
        sizes = sizes.join(edges.groupBy("m").agg(F.collect_list("q").alias(f"{value}_edges")), "m")
    ranked = global_positions(
        states,
        order=[F.col("m"), F.col("frequency"), F.col("user_id")],
        buckets=[F.struct("m", "frequency"), id_spread(F.col("user_id"), ids["lo"], ids["hi"])],
        position="position",
    ).join(F.broadcast(sizes), "m")

    def bin_of(value: str):
        return F.size(F.filter(f"{value}_edges", lambda e: e < F.col(value))) + 1

    last = F.col("n") - 1
    rank_score = F.floor(((F.col("position") - F.col("before")) * q + last - 1) / last)
    f = F.when(last > 0, F.greatest(F.lit(1), rank_score)).otherwise(1)
    return ranked.select("user_id", "m", segment_of(q + 1 - bin_of("recency"), f, bin_of("monetary"), rules).alias("segment"))


def segment_migration(lines: DataFrame, rules: str = "literal") -> DataFrame:
    """``month, from_segment, to_segment, n_customers``: customers by segment at a month's end and at the one before.

    ``from_segment`` is null for customers without an earlier order.
    """
    segments = monthly_segments(lines, rules=rules)
    before = F.lag("segment").over(Window.partitionBy("user_id").orderBy("m"))
    moves = segments.withColumn("from_segment", before).groupBy("m", "from_segment", F.col("segment").alias("to_segment"))
    month = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"))
    return moves.agg(F.count(F.lit(1)).alias("n_customers")).select(month.alias("month"), "from_segment", "to_segment", "n_customers")
