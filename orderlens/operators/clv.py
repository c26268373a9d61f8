"""Customer lifetime value: revenue, line mean, purchase count, lifespan and
CLV per customer, their correlations, single-factor fits, and high and low
value tiers with their profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_count, mean_line_value, money_sum, safe_corr
from orderlens.functions.stats import SUMMARY_COLUMNS, correlation_matrix, describe, quantile_values
from orderlens.sources.order_lines import TYPED_LINES_SQL

CLV_METRICS = ["total_revenue", "aov", "purchase_frequency", "customer_lifespan", "clv"]
CLV_FACTORS = ["total_revenue", "aov", "purchase_frequency", "customer_lifespan"]


def customer_clv(lines: DataFrame) -> DataFrame:
    """Per customer: total revenue, mean line GMV, line count, days between
    first and last order day, and ``clv = revenue * lifespan / 365``."""
    c = lines.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        money_sum(F.col("placed_gmv")).alias("total_revenue"),
        mean_line_value(lines).alias("aov"),
        line_count(lines).alias("purchase_frequency"),
        F.datediff(F.max("order_date"), F.min("order_date")).cast("int").alias("customer_lifespan"),
    )
    return c.withColumn("clv", F.col("total_revenue") * F.col("customer_lifespan") / 365.0)


def clv_correlation(lines: DataFrame) -> DataFrame:
    """Pearson correlations among the five lifetime-value metrics (25 rows)."""
    return correlation_matrix(customer_clv(lines), CLV_METRICS)


def _factor_fits(lines: DataFrame) -> DataFrame:
    """R-squared of a one-variable least-squares fit of CLV on each factor.

    With an intercept this is the squared Pearson correlation; a constant
    factor or constant CLV gives 0. All four fits are one aggregate.
    """
    c = customer_clv(lines)
    one = c.agg(*[F.coalesce(safe_corr(F.col(f), F.col("clv")) ** 2, F.lit(0.0)).alias(f) for f in CLV_FACTORS])
    rows = [F.struct(F.lit(f).alias("factor"), F.col(f).alias("r2"), F.lit(i).alias("pos")) for i, f in enumerate(CLV_FACTORS)]
    return one.select(F.inline(F.array(*rows)))


def clv_factor_r2(lines: DataFrame) -> DataFrame:
    """R-squared of fitting CLV on each factor alone: ``factor, r2``."""
    return _factor_fits(lines).select("factor", "r2")


def clv_top_factor(lines: DataFrame) -> DataFrame:
    """The factor with the highest R-squared; ties go to the earlier factor."""
    return _factor_fits(lines).orderBy(F.desc("r2"), "pos").limit(1).select("factor", "r2")


def clv_tiers(lines: DataFrame, low: float = 0.25, high: float = 0.75) -> DataFrame:
    """'high' above the upper CLV quantile, 'low' below the lower one.

    The two quantiles are exact (distributed) and reach the driver as two numbers.
    """
    c = customer_clv(lines)
    q = quantile_values(c, "clv", [low, high])
    lo, hi = q.get((low,)), q.get((high,))
    tier = F.when(F.lit(hi).isNotNull() & (F.col("clv") > F.lit(hi)), "high").when(
        F.lit(lo).isNotNull() & (F.col("clv") < F.lit(lo)), "low"
    )
    return c.withColumn("tier", tier)


def clv_tier_profile(lines: DataFrame) -> DataFrame:
    """Summary statistics of each lifetime-value metric within each tier."""
    t = clv_tiers(lines).where(F.col("tier").isNotNull())
    long = t.select(
        "tier",
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in CLV_METRICS])),
    )
    return describe(long, "value", by=["tier", "metric"]).select("tier", "metric", *SUMMARY_COLUMNS)


# ---- Independent SQL (DuckDB), used by the tests to state each result ----

CUSTOMER_CLV_SQL = f"""WITH lines AS ({TYPED_LINES_SQL})
SELECT user_id, coalesce(sum(placed_gmv), 0) AS total_revenue, avg(placed_gmv) AS aov, count(*) AS purchase_frequency,
       CAST(date_diff('day', min(order_date), max(order_date)) AS INTEGER) AS customer_lifespan,
       coalesce(sum(placed_gmv), 0) * date_diff('day', min(order_date), max(order_date)) / 365.0 AS clv
FROM lines WHERE user_id IS NOT NULL GROUP BY user_id"""

CLV_CORRELATION_SQL = f"""WITH c AS ({CUSTOMER_CLV_SQL}),
m AS (SELECT * FROM (VALUES ('total_revenue'), ('aov'), ('purchase_frequency'), ('customer_lifespan'), ('clv')) v(name)),
long AS (SELECT user_id, 'total_revenue' AS name, total_revenue AS v FROM c UNION ALL
         SELECT user_id, 'aov', aov FROM c UNION ALL
         SELECT user_id, 'purchase_frequency', purchase_frequency FROM c UNION ALL
         SELECT user_id, 'customer_lifespan', customer_lifespan FROM c UNION ALL
         SELECT user_id, 'clv', clv FROM c)
SELECT a.name AS col_a, b.name AS col_b,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0 THEN corr(a.v, b.v) END AS corr
FROM long a JOIN long b ON a.user_id = b.user_id AND a.v IS NOT NULL AND b.v IS NOT NULL
GROUP BY 1, 2"""

CLV_FACTOR_R2_SQL = f"""WITH c AS ({CUSTOMER_CLV_SQL})
SELECT 'total_revenue' AS factor, coalesce(regr_r2(clv, total_revenue), 0) AS r2 FROM c UNION ALL
SELECT 'aov', coalesce(regr_r2(clv, aov), 0) FROM c UNION ALL
SELECT 'purchase_frequency', coalesce(regr_r2(clv, purchase_frequency), 0) FROM c UNION ALL
SELECT 'customer_lifespan', coalesce(regr_r2(clv, customer_lifespan), 0) FROM c"""

CLV_TIERS_SQL = f"""WITH c AS ({CUSTOMER_CLV_SQL}),
q AS (SELECT quantile_cont(clv, 0.25) AS lo, quantile_cont(clv, 0.75) AS hi FROM c)
SELECT c.*, CASE WHEN clv > hi THEN 'high' WHEN clv < lo THEN 'low' END AS tier FROM c, q"""

CLV_TIER_PROFILE_SQL = f"""WITH t AS ({CLV_TIERS_SQL}),
long AS (SELECT tier, 'total_revenue' AS metric, CAST(total_revenue AS DOUBLE) AS v FROM t UNION ALL
         SELECT tier, 'aov', aov FROM t UNION ALL
         SELECT tier, 'purchase_frequency', purchase_frequency FROM t UNION ALL
         SELECT tier, 'customer_lifespan', customer_lifespan FROM t UNION ALL
         SELECT tier, 'clv', clv FROM t)
SELECT tier, metric, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long WHERE tier IS NOT NULL GROUP BY 1, 2"""
