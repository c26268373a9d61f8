"""Which customers will stop buying, learned from who stopped before.

Everything known about a customer before a day goes into a few features. A logistic
regression learns, from an earlier day, how they relate to placing no order in the time
that followed. It is first tried on the days in between: if it ranks those customers no
better than the days since their last order alone, only these are used.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.workspace import checkpoint_root

FEATURES = ["recency", "log_recency", "log_orders", "log_recent_orders", "log_gap", "overdue", "log_age"]


def order_days_of(lines: DataFrame) -> DataFrame:
    """``user_id, order_date`` of customers' distinct order days."""
    return lines.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()).select("user_id", "order_date").distinct()


def habits(days: DataFrame, before: date, period: int = 90) -> DataFrame:
    """One row per customer with an order day before ``before``, from these days alone.

    Features are the days since the last order, the number of order days (all, and in the
    last ``period`` days), the mean gap between them, the last gap so far against that mean,
    and the days since the first order.
    """
    cut = F.lit(before)
    c = days.where(F.col("order_date") < cut).groupBy("user_id").agg(
        F.datediff(cut, F.max("order_date")).alias("recency"),
        F.datediff(cut, F.min("order_date")).alias("age"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("order_date") >= F.date_sub(cut, period)).alias("n_recent"),
    )
    # A customer with one order day counts as coming about once in its time so far.
    gap = F.greatest((F.col("age") - F.col("recency")) / F.greatest(F.col("n") - 1, F.lit(1)), F.lit(1.0))
    gap = F.when(F.col("n") > 1, gap).otherwise(F.col("age"))
    return c.select(
        "user_id",
        F.col("recency").cast("double").alias("recency"),
        F.log1p("recency").alias("log_recency"),
        F.log1p("n").alias("log_orders"),
        F.log1p("n_recent").alias("log_recent_orders"),
        F.log1p(gap).alias("log_gap"),
        F.log1p(F.col("recency") / gap).alias("overdue"),
        F.log1p("age").alias("log_age"),
    )


def outcomes(days: DataFrame, since: date, until: date, period: int = 90) -> DataFrame:
    """``habits`` before ``since`` with ``churned``: 1 if no order day lies from then to before ``until``, else 0."""
    back = days.where((F.col("order_date") >= F.lit(since)) & (F.col("order_date") < F.lit(until))).select("user_id").distinct()
    known = habits(days, since, period).join(back.withColumn("_back", F.lit(0.0)), "user_id", "left")
    return known.withColumn("churned", F.coalesce("_back", F.lit(1.0))).drop("_back")


def _fit(rows: DataFrame, features: list[str]) -> PipelineModel:
    model = LogisticRegression(featuresCol="x", labelCol="churned", maxIter=50, regParam=1e-3)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="x"), model]).fit(rows)


def churn_model(days: DataFrame, before: date, period: int = 90) -> PipelineModel | None:
    """Learned from order days before ``before`` only; None without both customers who left and who stayed."""
    step = timedelta(days=period)
    checkpoint_root(days.sparkSession)
    recent = outcomes(days, before - step, before, period).checkpoint(eager=True)
    if recent.select("churned").distinct().count() < 2:
        return None
    earlier = outcomes(days, before - 2 * step, before - step, period).checkpoint(eager=True)
    features = ["recency"]
    if earlier.select("churned").distinct().count() == 2:
        ranks = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="churned", numBins=0)
        tried = [ranks.evaluate(_fit(earlier, f).transform(recent)) for f in (FEATURES, ["recency"])]
        features = FEATURES if tried[0] > tried[1] else features
    return _fit(recent, features)


def churn_probability(days: DataFrame, model: PipelineModel | None, at: date, period: int = 90) -> DataFrame:
    """``user_id, churn_prob``: that a customer with an order before ``at`` places none in the ``period`` days from then on."""
    known = habits(days, at, period)
    if model is None:
        return known.select("user_id", (F.col("recency") / (F.col("recency") + period)).alias("churn_prob"))
    return model.transform(known).select("user_id", vector_to_array("probability")[1].alias("churn_prob"))


def churn_forecast(lines: DataFrame, current_path: str, period: int = 90) -> DataFrame:
    """``user_id, churn_prob, churned`` as of ``period`` days before the latest order day, to see how well it is foretold.

    The prediction uses order days before that cut only; ``churned`` says whether the customer
    has none since. What is expected of all customers after the latest order day is written to
    ``current_path`` as ``user_id, churn_prob``.
    """
    checkpoint_root(lines.sparkSession)
    days = order_days_of(lines).checkpoint(eager=True)
    latest = lines.agg(F.max("order_date")).first()[0] or date(1970, 1, 1) + timedelta(days=3 * period)
    cut, tomorrow = latest - timedelta(days=period), latest + timedelta(days=1)
    foretold = churn_probability(days, churn_model(days, cut, period), cut, period)
    churn_probability(days, churn_model(days, tomorrow, period), tomorrow, period).write.mode("errorifexists").parquet(current_path)
    actual = outcomes(days, cut, tomorrow, period).select("user_id", (F.col("churned") == 1).alias("churned"))
    return foretold.join(actual, "user_id")
