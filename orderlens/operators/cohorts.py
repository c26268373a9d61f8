"""Monthly customer cohorts: first-purchase month, months since then, active
customers, retention and revenue per cohort cell.

Cells are built from the customer-by-month grain (at most one row per
customer and month), so a customer with very many lines costs no more than
one with a few; only ``assign_cohorts``, which returns lines, joins back, in
several parts for such a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import cents, month_index
from orderlens.functions.joins import join_by_key
from orderlens.functions.stats import SUMMARY_COLUMNS, describe
from orderlens.sources.order_lines import TYPED_LINES_SQL


def _month_text(idx):
    """'yyyy-MM' from a month index (year * 12 + month - 1)."""
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def _customer_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())


def customer_months(lines: DataFrame, revenue: str = "literal") -> DataFrame:
    """``user_id, m, first_m, cohort, period, gmv_cents`` per customer and active month.

    ``revenue='literal'`` (the default) sums ``quantity * placed_gmv``, the line
    total multiplied by quantity again; ``'gmv'`` sums the line total.
    """
    if revenue == "literal":
        rev = F.col("quantity") * cents(F.col("placed_gmv"))
    elif revenue == "gmv":
        rev = cents(F.col("placed_gmv"))
    else:
        raise ValueError(f"unknown revenue {revenue!r}")
    um = (
        _customer_lines(lines)
        .groupBy("user_id", month_index(F.col("order_date")).alias("m"))
        .agg(F.coalesce(F.sum(rev), F.lit(0)).alias("gmv_cents"))
    )
    first = F.min("m").over(Window.partitionBy("user_id"))
    return (
        um.withColumn("first_m", first)
        .withColumn("cohort", _month_text(F.col("first_m")))
        .withColumn("period", (F.col("m") - F.col("first_m")).cast("int"))
    )


def assign_cohorts(lines: DataFrame) -> DataFrame:
    """Dated customer lines with their cohort month and months since it."""
    dated = _customer_lines(lines).select("order_id", "user_id", "order_date", "sku_id", "quantity", "placed_gmv")
    first = dated.groupBy("user_id").agg(
        F.min(month_index(F.col("order_date"))).alias("_f"), F.count(F.lit(1)).alias("n")
    )
    j = join_by_key(dated, first.select("user_id", "_f"), "user_id", first.select("user_id", "n"))
    return j.select(
        "order_id",
        "user_id",
        "order_date",
        "sku_id",
        "quantity",
        "placed_gmv",
        _month_text(F.col("_f")).alias("cohort"),
        (month_index(F.col("order_date")) - F.col("_f")).cast("int").alias("period"),
    )


def cohort_cells(lines: DataFrame, revenue: str = "literal") -> DataFrame:
    """``cohort, period, n_users, gmv_cents``: active customers and their revenue.

    Every analysis of cohorts takes this small table in place of the lines, so reports can share one.
    """
    if "n_users" in lines.columns:
        return lines
    cm = customer_months(lines, revenue)
    return cm.groupBy("cohort", "period").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("gmv_cents").alias("gmv_cents")
    )


def cohort_counts(lines: DataFrame) -> DataFrame:
    """Distinct active customers per cohort and period (empty cells absent)."""
    return cohort_cells(lines).select("cohort", "period", "n_users")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Active customers over the cohort's period-0 customers."""
    c = cohort_cells(lines)
    base = F.first(F.when(F.col("period") == 0, F.col("n_users")), ignorenulls=True).over(
        Window.partitionBy("cohort")
    )
    return c.select("cohort", "period", (F.col("n_users") / base).alias("retention"))


def cohort_gmv(lines: DataFrame, revenue: str = "literal") -> DataFrame:
    """Revenue per cohort cell and per active customer of the cell."""
    c = cohort_cells(lines, revenue)
    gmv = F.col("gmv_cents").cast("double") / 100.0
    return c.select("cohort", "period", gmv.alias("gmv"), (gmv / F.col("n_users")).alias("gmv_per_user"))


def cohort_period_summary(lines: DataFrame) -> DataFrame:
    """Per period: statistics of active customers over cohorts, mean retention
    and mean revenue per user."""
    c = cohort_cells(lines)
    base = F.first(F.when(F.col("period") == 0, F.col("n_users")), ignorenulls=True).over(
        Window.partitionBy("cohort")
    )
    cells = c.select(
        "cohort",
        "period",
        "n_users",
        (F.col("n_users") / base).alias("retention"),
        (F.col("gmv_cents").cast("double") / 100.0 / F.col("n_users")).alias("gmv_per_user"),
    )
    means = cells.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_cohorts"),
        F.avg("retention").alias("avg_retention"),
        F.avg("gmv_per_user").alias("avg_gmv_per_user"),
    )
    stats = describe(cells, "n_users", by=["period"])
    return means.join(stats, "period").select(
        "period", "n_cohorts", *SUMMARY_COLUMNS[1:], "avg_retention", "avg_gmv_per_user"
    )


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

_LINES = f"WITH lines AS ({TYPED_LINES_SQL})"
_ASSIGNED = f"""{_LINES},
cl AS (SELECT * FROM lines WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
a AS (SELECT order_id, user_id, order_date, sku_id, quantity, placed_gmv,
             strftime(min(order_date) OVER (PARTITION BY user_id), '%Y-%m') AS cohort,
             CAST((year(order_date) * 12 + month(order_date))
                  - (year(min(order_date) OVER (PARTITION BY user_id)) * 12
                     + month(min(order_date) OVER (PARTITION BY user_id))) AS INTEGER) AS period
      FROM cl)"""

ASSIGN_COHORTS_SQL = f"{_ASSIGNED} SELECT * FROM a"
_CELLS = f"""{_ASSIGNED},
c AS (SELECT cohort, period, count(DISTINCT user_id) AS n_users,
             coalesce(sum(quantity * placed_gmv), 0) AS gmv FROM a GROUP BY 1, 2)"""
COHORT_COUNTS_SQL = f"{_CELLS} SELECT cohort, period, n_users FROM c"
COHORT_RETENTION_SQL = f"""{_CELLS}
SELECT c.cohort, c.period, c.n_users / b.n_users AS retention FROM c JOIN c b ON b.cohort = c.cohort AND b.period = 0"""
COHORT_GMV_SQL = f"{_CELLS} SELECT cohort, period, gmv, gmv / n_users AS gmv_per_user FROM c"
COHORT_PERIOD_SUMMARY_SQL = f"""{_CELLS},
r AS (SELECT c.*, c.n_users / b.n_users AS retention, c.gmv / c.n_users AS gpu
      FROM c JOIN c b ON b.cohort = c.cohort AND b.period = 0)
SELECT period, count(*) AS n_cohorts, avg(n_users) AS mean, stddev_samp(n_users) AS std, min(n_users) AS min,
       quantile_cont(n_users, 0.25) AS p25, quantile_cont(n_users, 0.5) AS p50, quantile_cont(n_users, 0.75) AS p75,
       max(n_users) AS max, avg(retention) AS avg_retention, avg(gpu) AS avg_gmv_per_user
FROM r GROUP BY period"""
