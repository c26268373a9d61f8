"""Forecasts beat the plain rule they extend, and rows from the time they foretell change none of them."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.churn import churn_forecast
from orderlens.operators.demand import expected_totals, monthly_units, sku_demand_forecast
from orderlens.sources import read_lines
from table_files import data_dir


def folder():
    return tempfile.mkdtemp(prefix="forecast-") + "/table"


@pytest.fixture(scope="module")
def lines(spark):
    return read_lines(spark, data_dir("odd"))


def share_in_order(score, late):
    """Share of (late, other) pairs in which the late one has the higher score, ties counting half."""
    better = (score[late][:, None] > score[~late]).mean()
    return better + (score[late][:, None] == score[~late]).mean() / 2


def test_churn_is_foretold_better_than_by_recency(spark, lines):
    path = folder()
    found = churn_forecast(lines, path).toPandas().set_index("user_id")
    latest = lines.agg(F.max("order_date")).first()[0]
    days = lines.where("user_id is not null and order_date is not null").groupBy("user_id")
    days = days.agg(F.max("order_date").alias("last"), F.min("order_date").alias("first")).toPandas().set_index("user_id")
    age = np.array([(latest - d).days for d in days["last"]])
    known = np.array([(latest - d).days > 90 for d in days["first"]])
    assert set(found.index) == set(days.index[known])
    assert found.churned.loc[days.index[known]].tolist() == (age[known] > 90).tolist()
    before = lines.where(F.col("order_date") < F.date_sub(F.lit(latest), 90)).where("user_id is not null").groupBy("user_id")
    last = before.agg(F.datediff(F.lit(latest), F.max("order_date")).alias("d")).toPandas().set_index("user_id").d.loc[found.index]
    churned = found.churned.to_numpy()
    assert found.churn_prob.between(0, 1).all()
    assert share_in_order(found.churn_prob.to_numpy(), churned) > share_in_order(last.to_numpy(), churned) + 0.05
    assert spark.read.parquet(path).where("churn_prob between 0 and 1").count() == len(days)

    # Later rows, but for the latest day, belong to other customers now.
    later = (F.col("order_date") >= F.date_sub(F.lit(latest), 90)) & (F.col("order_date") < F.lit(latest))
    changed = lines.withColumn("user_id", F.when(later, F.col("user_id") + 1).otherwise(F.col("user_id")))
    again = churn_forecast(changed, folder()).toPandas().set_index("user_id").loc[found.index]
    assert np.allclose(again.churn_prob, found.churn_prob, atol=1e-6)


def test_demand_is_foretold_better_than_by_last_year(spark, lines):
    path = folder()
    found = sku_demand_forecast(lines, path).toPandas()
    units = {(r.sku_id, r.m): r.units for r in monthly_units(lines).collect()}
    end = max(m for _, m in units)
    skus = {sku for sku, m in units if m <= end - 3}
    months = [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in range(end - 2, end + 4)]
    assert {(r.sku_id, r.month) for r in found.itertuples()} == {(s, m) for s in skus for m in months[:3]}
    month_number = {name: end - 2 + i for i, name in enumerate(months)}
    assert all(r.units == units.get((r.sku_id, month_number[r.month]), 0) for r in found.itertuples())
    year_ago = np.array([units.get((r.sku_id, month_number[r.month] - 12), 0) for r in found.itertuples()])
    assert (found.forecast >= 0).all()
    assert abs(found.forecast - found.units).sum() < 0.9 * abs(year_ago - found.units).sum()
    coming = spark.read.parquet(path)
    assert {r.month for r in coming.select("month").distinct().collect()} == set(months[3:]) and coming.where("forecast < 0").count() == 0

    changed = lines.withColumn("quantity", F.when(F.date_format("order_date", "yyyy-MM") >= months[0], 1000).otherwise(F.col("quantity")))
    again = sku_demand_forecast(changed, folder()).toPandas()
    key = ["sku_id", "month"]
    assert np.allclose(found.sort_values(key).forecast, again.sort_values(key).forecast)


def test_short_and_empty_histories(spark, lines):
    assert expected_totals({10: 6}, 11, 2) == {11: 6.0, 12: 6.0}
    growing = {m: 100 if m < 12 else 150 for m in range(24)}
    assert expected_totals(growing, 24, 1) == {24: 225.0}
    short = lines.where("order_date < '2022-02-10'")
    assert sku_demand_forecast(short, folder()).count() == 0
    assert churn_forecast(short, folder()).count() == 0
    none = lines.where("order_date is null")
    assert sku_demand_forecast(none, folder()).count() == 0 and churn_forecast(none, folder()).count() == 0
