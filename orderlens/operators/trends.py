"""Sales trends: GMV per day, week, month and year, moving averages, growth,
average order value and period summaries.

Only periods with sales appear; nothing is gap-filled. Period tables are tiny
(one row per day at most), so windows over them may be unpartitioned. Order
values work on one row per order and day, weighed by its number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import (
    cents,
    line_count,
    mean_line_value,
    money_sum,
    money_sum_cents,
    month_label,
    month_start,
    safe_corr,
    week_label,
    week_start,
)
from orderlens.functions.stats import SUMMARY_COLUMNS, describe, describe_weighted
from orderlens.sources.order_lines import TYPED_LINES_SQL


def _dated(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("order_date").isNotNull())


def _trailing_mean(value: str, order: str, window: int = 7):
    """Mean of this and the ``window - 1`` preceding rows; NULL until the frame is full."""
    w = Window.partitionBy().orderBy(order).rowsBetween(-(window - 1), 0)
    return F.when(F.count(F.lit(1)).over(w) == window, F.avg(value).over(w))


def daily_sales(lines: DataFrame, window: int = 7) -> DataFrame:
    """GMV per order day and its trailing mean over ``window`` days with sales."""
    daily = _dated(lines).groupBy("order_date").agg(money_sum(F.col("placed_gmv")).alias("gmv"))
    return daily.select("order_date", "gmv", _trailing_mean("gmv", "order_date", window).alias("gmv_ma"))


def weekly_sales(lines: DataFrame) -> DataFrame:
    """GMV per Monday-to-Sunday week, labelled 'yyyy-MM-dd/yyyy-MM-dd'."""
    wk = _dated(lines).groupBy(week_start(F.col("order_date")).alias("week_start")).agg(
        money_sum(F.col("placed_gmv")).alias("gmv")
    )
    return wk.select("week_start", week_label(F.col("week_start")).alias("week"), "gmv")


def monthly_sales(lines: DataFrame) -> DataFrame:
    """GMV per calendar month 'yyyy-MM'."""
    m = _dated(lines).groupBy(month_start(F.col("order_date")).alias("_m")).agg(money_sum(F.col("placed_gmv")).alias("gmv"))
    return m.select(month_label(F.col("_m")).alias("month"), "gmv")


def _period_totals(lines: DataFrame) -> DataFrame:
    """``grain, period, gmv`` for days, weeks and months in one table."""
    d = daily_sales(lines).select(
        F.lit("day").alias("grain"), F.date_format("order_date", "yyyy-MM-dd").alias("period"), "gmv"
    )
    w = weekly_sales(lines).select(F.lit("week").alias("grain"), F.col("week").alias("period"), "gmv")
    m = monthly_sales(lines).select(F.lit("month").alias("grain"), F.col("month").alias("period"), "gmv")
    return d.unionByName(w).unionByName(m)


def sales_summary(lines: DataFrame) -> DataFrame:
    """Summary statistics of the daily, weekly and monthly GMV totals."""
    return describe(_period_totals(lines), "gmv", by=["grain"]).select("grain", *SUMMARY_COLUMNS)


def peak_periods(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best days, weeks and months by GMV, ties to the earlier period."""
    totals = _period_totals(lines)
    w = Window.partitionBy("grain").orderBy(F.desc("gmv"), "period")
    return (
        totals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("grain", "rank", "period", "gmv")
    )


def seasonal_matrix(lines: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Month of year by calendar year GMV, one double column per year.

    Without ``years`` the pivot first finds the years present (a small job).
    """
    by = _dated(lines).select(
        F.month("order_date").alias("month_of_year"), F.year("order_date").alias("year"), cents(F.col("placed_gmv")).alias("_c")
    )
    pv = by.groupBy("month_of_year").pivot("year", years).agg(F.coalesce(F.sum("_c"), F.lit(0)))
    year_cols = [c for c in pv.columns if c != "month_of_year"]
    return pv.select(
        F.col("month_of_year").cast("int").alias("month_of_year"),
        *[(F.col(f"`{c}`").cast("double") / 100.0).alias(c) for c in sorted(year_cols)],
    )


def _monthly_by_year(lines: DataFrame) -> DataFrame:
    return _dated(lines).groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month_of_year")
    ).agg(money_sum(F.col("placed_gmv")).alias("gmv"))


def mom_growth(lines: DataFrame) -> DataFrame:
    """Change from the previous month with sales, restarting every year."""
    m = _monthly_by_year(lines)
    w = Window.partitionBy("year").orderBy("month_of_year")
    prev = F.lag("gmv").over(w)
    return m.select("year", "month_of_year", "gmv", (F.try_divide(F.col("gmv"), prev) - 1).alias("growth"))


def _yearly(lines: DataFrame) -> DataFrame:
    return _dated(lines).groupBy(F.year("order_date").cast("int").alias("year")).agg(
        money_sum(F.col("placed_gmv")).alias("gmv")
    )


def yoy_growth(lines: DataFrame) -> DataFrame:
    """Change from the previous year with sales, as a fraction and a percent."""
    y = _yearly(lines)
    prev = F.lag("gmv").over(Window.partitionBy().orderBy("year"))
    g = y.select("year", "gmv", (F.try_divide(F.col("gmv"), prev) - 1).alias("growth"))
    return g.withColumn("growth_pct", F.col("growth") * 100)


def cumulative_growth(lines: DataFrame) -> DataFrame:
    """Running product of ``1 + growth`` over years with a growth, minus 1."""
    g = yoy_growth(lines)
    w = Window.partitionBy().orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    prod = F.product(F.when(F.col("growth").isNotNull(), 1 + F.col("growth"))).over(w)
    return g.select("year", F.when(F.col("growth").isNotNull(), prod - 1).alias("cumulative_growth"))


def order_days(lines: DataFrame) -> DataFrame:
    """``order_id, order_date, n_lines, order_total``: the lines of each order on each of its days.

    ``order_total`` is the exact value of all lines of the order, dated or not. An order
    has one day, or a few where its lines disagree, so only this small table is shuffled.
    """
    days = lines.where(F.col("order_id").isNotNull()).groupBy("order_id", "order_date").agg(
        line_count(lines).alias("n_lines"), money_sum_cents(F.col("placed_gmv")).alias("_c")
    )
    total = F.sum("_c").over(Window.partitionBy("order_id")).cast("double") / 100.0
    return days.withColumn("order_total", total).drop("_c")


def _mean_order_value(lines: DataFrame, period: str, value: Column, weight: str) -> DataFrame:
    """``period, aov``: orders weigh by their lines in the period (``weight='line'``), or once each ('order')."""
    if weight not in ("line", "order"):
        raise ValueError(f"unknown weight {weight!r}")
    per = _dated(order_days(lines)).groupBy("order_id", "order_total", value.alias(period)).agg(F.sum("n_lines").alias("_n"))
    n = F.col("_n") if weight == "line" else F.lit(1)
    return per.groupBy(period).agg((F.sum(F.col("order_total") * n) / F.sum(n)).alias("aov"))


def daily_aov(lines: DataFrame, window: int = 7, weight: str = "line") -> DataFrame:
    """Mean order total per order day (orders weigh by their line count unless
    ``weight='order'``), with a trailing mean over ``window`` days."""
    d = _mean_order_value(lines, "order_date", F.col("order_date"), weight)
    return d.select("order_date", "aov", _trailing_mean("aov", "order_date", window).alias("aov_ma"))


def aov_by_month_of_year(lines: DataFrame, weight: str = "line") -> DataFrame:
    """Mean order total per month number, all years pooled."""
    return _mean_order_value(lines, "month_of_year", F.month("order_date").cast("int"), weight)


def yearly_aov(lines: DataFrame, weight: str = "line") -> DataFrame:
    """Mean order total per calendar year."""
    return _mean_order_value(lines, "year", F.year("order_date").cast("int"), weight)


def aov_per_order(lines: DataFrame) -> DataFrame:
    """Mean order total per day, month of the year and year, each order counted
    once in every period it has a dated line in: ``grain, period, aov, n_orders``.

    Orders are summed and paired with their few periods before they meet, so no
    line is shuffled with its order's total.
    """
    known = lines.where(F.col("order_id").isNotNull())
    totals = known.groupBy("order_id").agg(F.coalesce(F.sum(cents(F.col("placed_gmv"))), F.lit(0)).alias("_c"))
    formats = {"day": "yyyy-MM-dd", "month_of_year": "MM", "year": "yyyy"}
    periods = [F.struct(F.lit(g).alias("grain"), F.date_format("order_date", f).alias("period")) for g, f in formats.items()]
    days = _dated(known).select("order_id", "order_date").distinct()
    seen = days.select("order_id", F.inline(F.array(*periods))).distinct()
    aov = F.sum("_c").cast("double") / F.count(F.lit(1)) / 100.0
    return seen.join(totals, "order_id").groupBy("grain", "period").agg(aov.alias("aov"), F.count(F.lit(1)).alias("n_orders"))


def aov_summary(lines: DataFrame) -> DataFrame:
    """Summary statistics of the order total over all lines with an order id, each carrying its order's."""
    return describe_weighted(order_days(lines), "order_total", "n_lines")


def aov_sales_correlation(lines: DataFrame) -> DataFrame:
    """Pearson correlation between daily average order value and daily GMV."""
    both = daily_aov(lines).select("order_date", "aov").join(daily_sales(lines).select("order_date", "gmv"), "order_date")
    return both.agg(safe_corr(F.col("aov"), F.col("gmv")).alias("corr"))


def monthly_line_value(lines: DataFrame) -> DataFrame:
    """Mean line GMV per calendar month (the dashboard calls it order value)."""
    m = _dated(lines).groupBy(month_start(F.col("order_date")).alias("_m")).agg(mean_line_value(lines).alias("avg_line_gmv"))
    return m.select(month_label(F.col("_m")).alias("month"), "avg_line_gmv")


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_LINES = f"WITH lines AS ({TYPED_LINES_SQL})"

DAILY_SALES_SQL = f"""{_LINES},
d AS (SELECT order_date, coalesce(sum(placed_gmv), 0) AS gmv FROM lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, gmv,
  CASE WHEN count(*) OVER w = 7 THEN avg(gmv) OVER w END AS gmv_ma
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

WEEKLY_SALES_SQL = f"""{_LINES}
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start,
       strftime(date_trunc('week', order_date), '%Y-%m-%d') || '/' ||
       strftime(date_trunc('week', order_date) + INTERVAL 6 DAY, '%Y-%m-%d') AS week,
       coalesce(sum(placed_gmv), 0) AS gmv
FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2"""

MONTHLY_SALES_SQL = f"""{_LINES}
SELECT strftime(order_date, '%Y-%m') AS month, coalesce(sum(placed_gmv), 0) AS gmv
FROM lines WHERE order_date IS NOT NULL GROUP BY 1"""

_PERIODS_SQL = f"""{_LINES},
p AS (
  SELECT 'day' AS grain, strftime(order_date, '%Y-%m-%d') AS period, coalesce(sum(placed_gmv), 0) AS gmv
  FROM lines WHERE order_date IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'week', strftime(date_trunc('week', order_date), '%Y-%m-%d') || '/' ||
         strftime(date_trunc('week', order_date) + INTERVAL 6 DAY, '%Y-%m-%d'), coalesce(sum(placed_gmv), 0)
  FROM lines WHERE order_date IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'month', strftime(order_date, '%Y-%m'), coalesce(sum(placed_gmv), 0)
  FROM lines WHERE order_date IS NOT NULL GROUP BY 2)"""

SALES_SUMMARY_SQL = f"""{_PERIODS_SQL}
SELECT grain, count(gmv) AS n, avg(gmv) AS mean, stddev_samp(gmv) AS std, min(gmv) AS min,
       quantile_cont(gmv, 0.25) AS p25, quantile_cont(gmv, 0.5) AS p50, quantile_cont(gmv, 0.75) AS p75,
       max(gmv) AS max
FROM p GROUP BY grain"""

PEAK_PERIODS_SQL = f"""{_PERIODS_SQL}
SELECT grain, rank, period, gmv FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY grain ORDER BY gmv DESC, period) AS INTEGER) AS rank FROM p)
WHERE rank <= 10"""

SEASONAL_MATRIX_SQL = f"""{_LINES}
SELECT CAST(month(order_date) AS INTEGER) AS month_of_year,
  sum(placed_gmv) FILTER (WHERE year(order_date) = 2022) AS "2022",
  sum(placed_gmv) FILTER (WHERE year(order_date) = 2023) AS "2023",
  sum(placed_gmv) FILTER (WHERE year(order_date) = 2024) AS "2024"
FROM lines WHERE order_date IS NOT NULL GROUP BY 1"""

MOM_GROWTH_SQL = f"""{_LINES},
m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month_of_year,
             coalesce(sum(placed_gmv), 0) AS gmv FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT year, month_of_year, gmv,
       gmv / nullif(lag(gmv) OVER (PARTITION BY year ORDER BY month_of_year), 0) - 1 AS growth FROM m"""

YOY_GROWTH_SQL = f"""{_LINES},
y AS (SELECT CAST(year(order_date) AS INTEGER) AS year, coalesce(sum(placed_gmv), 0) AS gmv
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1),
g AS (SELECT year, gmv, gmv / nullif(lag(gmv) OVER (ORDER BY year), 0) - 1 AS growth FROM y)
SELECT year, gmv, growth, 100 * growth AS growth_pct FROM g"""

CUMULATIVE_GROWTH_SQL = f"""WITH g AS ({YOY_GROWTH_SQL})
SELECT year, CASE WHEN growth IS NULL THEN NULL ELSE
  exp(sum(ln(1 + growth)) OVER (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 END
  AS cumulative_growth FROM g"""

_CARRIED_SQL = f"""{_LINES},
c AS (SELECT *, coalesce(sum(placed_gmv) OVER (PARTITION BY order_id), 0) AS order_total
      FROM lines WHERE order_id IS NOT NULL)"""

DAILY_AOV_SQL = f"""{_CARRIED_SQL},
d AS (SELECT order_date, avg(order_total) AS aov FROM c WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_date, aov, CASE WHEN count(*) OVER w = 7 THEN avg(aov) OVER w END AS aov_ma
FROM d WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

AOV_BY_MONTH_OF_YEAR_SQL = f"""{_CARRIED_SQL}
SELECT CAST(month(order_date) AS INTEGER) AS month_of_year, avg(order_total) AS aov
FROM c WHERE order_date IS NOT NULL GROUP BY 1"""

YEARLY_AOV_SQL = f"""{_CARRIED_SQL}
SELECT CAST(year(order_date) AS INTEGER) AS year, avg(order_total) AS aov FROM c WHERE order_date IS NOT NULL GROUP BY 1"""

AOV_SUMMARY_SQL = f"""{_CARRIED_SQL}
SELECT count(order_total) AS n, avg(order_total) AS mean, stddev_samp(order_total) AS std, min(order_total) AS min,
       quantile_cont(order_total, 0.25) AS p25, quantile_cont(order_total, 0.5) AS p50,
       quantile_cont(order_total, 0.75) AS p75, max(order_total) AS max FROM c"""

AOV_SALES_CORRELATION_SQL = f"""{_CARRIED_SQL},
a AS (SELECT order_date, avg(order_total) AS aov FROM c WHERE order_date IS NOT NULL GROUP BY 1),
g AS (SELECT order_date, coalesce(sum(placed_gmv), 0) AS gmv FROM lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CASE WHEN stddev_samp(aov) > 0 AND stddev_samp(gmv) > 0 THEN corr(aov, gmv) END AS corr
FROM a JOIN g USING (order_date)"""

MONTHLY_LINE_VALUE_SQL = f"""{_LINES}
SELECT strftime(order_date, '%Y-%m') AS month, avg(placed_gmv) AS avg_line_gmv
FROM lines WHERE order_date IS NOT NULL GROUP BY 1"""
