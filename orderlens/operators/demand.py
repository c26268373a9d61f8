"""Units that every SKU will sell in the coming months.

A forecast mixes what the SKU sold in the same month a year earlier with its share of
last year's units times what all SKUs together should sell in that month. How much of
each, and how far to scale the mix, is learned for slow and fast sellers apart from the
last months that are known: whatever would have been nearest there is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_index
from orderlens.sources.workspace import checkpoint_root

YEAR = 12
# Sellers of fewer units a month than these limits form one class each, all faster ones another.
CLASSES = (0.5, 2.0, 8.0, 32.0)
SHARES = (0.0, 0.15, 0.3, 0.5, 1.0)
SCALES = (0.0, 0.25, 0.5, 0.7, 0.8, 0.9, 1.0, 1.1)


def monthly_units(lines: DataFrame) -> DataFrame:
    """``sku_id, m, units``; ``m`` counts months."""
    dated = lines.where(F.col("order_date").isNotNull())
    return dated.groupBy("sku_id", month_index(F.col("order_date")).alias("m")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def expected_totals(totals: dict[int, int], first: int, months: int) -> dict[int, float]:
    """Units of all SKUs in each of ``months`` from ``first`` on, from the totals of earlier months.

    Last year's month grows as the latest twelve months did over the twelve before.
    """
    year = lambda end: sum(max(0, totals.get(m, 0)) for m in range(end - YEAR, end))
    latest, before = year(first), year(first - YEAR)
    whole = before and min(totals) <= first - 2 * YEAR
    growth = min(max(latest / before, 0.5), 2.0) if whole else 1.0
    known = [m for m in range(first - YEAR, first) if m in totals]
    usual = latest / max(1, len(known))
    return {m: totals[m - YEAR] * growth if totals.get(m - YEAR, 0) > 0 else usual for m in range(first, first + months)}


def _parts(monthly: DataFrame, totals: dict[int, int], first: int, months: int) -> DataFrame:
    """``sku_id, m, year_ago, by_share, speed``: the parts of a forecast, for every SKU with a row before month ``first``."""
    recent = F.sum(F.when(F.col("m") >= first - YEAR, F.col("units")).otherwise(0))
    all_recent = max(1, sum(u for m, u in totals.items() if first - YEAR <= m < first))
    ahead = expected_totals({m: u for m, u in totals.items() if m < first} or {first: 0}, first, months)
    year_ago = {m: F.coalesce(F.sum(F.when(F.col("m") == m - YEAR, F.col("units"))), F.lit(0)) for m in ahead}
    per = monthly.where(F.col("m") < first).groupBy("sku_id").agg(
        F.greatest(recent, F.lit(0)).alias("recent"), *[F.greatest(c, F.lit(0)).alias(f"y{m}") for m, c in year_ago.items()]
    )
    rows = [
        F.struct(F.lit(m).alias("m"), F.col(f"y{m}").cast("double").alias("year_ago"), (F.col("recent") * (total / all_recent)).alias("by_share"))
        for m, total in ahead.items()
    ]
    return per.select("sku_id", (F.col("recent") / YEAR).alias("speed"), F.inline(F.array(*rows)))


def _class(speed: Column) -> Column:
    return sum((F.when(speed >= limit, 1).otherwise(0) for limit in CLASSES), F.lit(0))


def _mix(share: float, scale: float) -> Column:
    return scale * (share * F.col("year_ago") + (1 - share) * F.col("by_share"))


def demand_forecast(monthly: DataFrame, first: int, months: int = 3) -> DataFrame:
    """``sku_id, m, forecast`` for ``months`` from month ``first`` on, from the rows of ``monthly`` before it alone.

    Every SKU with such a row gets one forecast per month, 0 or more.
    """
    known = monthly.where(F.col("m") < first)
    # One row per calendar month.
    totals = {r["m"]: r["u"] for r in known.groupBy("m").agg(F.sum("units").alias("u")).collect()}
    mixes = [(share, scale) for share in SHARES for scale in SCALES]
    errors = [F.sum(F.abs(_mix(*mix) - F.coalesce("units", F.lit(0)))).alias(str(i)) for i, mix in enumerate(mixes)]
    tried = _parts(known, totals, first - months, months).join(known, ["sku_id", "m"], "left")
    per_class = tried.groupBy(_class(F.col("speed")).alias("class")).agg(*errors).collect()
    best = {r["class"]: mixes[min(range(len(mixes)), key=lambda i: r[str(i)])] for r in per_class}
    forecast = _mix(0.0, 1.0)
    for number, mix in best.items():
        forecast = F.when(_class(F.col("speed")) == number, _mix(*mix)).otherwise(forecast)
    return _parts(known, totals, first, months).select("sku_id", "m", forecast.alias("forecast"))


def sku_demand_forecast(lines: DataFrame, coming_path: str, months: int = 3) -> DataFrame:
    """``sku_id, month, forecast, units`` for the last ``months`` months, foretold from what was before.

    The last month is that of the latest order day. The forecast for the months after it is
    written to ``coming_path`` as ``sku_id, month, forecast``.
    """
    checkpoint_root(lines.sparkSession)
    monthly = monthly_units(lines).checkpoint(eager=True)
    end = (monthly.agg(F.max("m")).first()[0] or 0) + 1
    month = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int")).alias("month")
    demand_forecast(monthly, end, months).select("sku_id", month, "forecast").write.mode("errorifexists").parquet(coming_path)
    tested = demand_forecast(monthly, end - months, months).join(monthly, ["sku_id", "m"], "left")
    return tested.select("sku_id", month, "forecast", F.coalesce("units", F.lit(0)).alias("units"))
