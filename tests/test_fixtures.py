"""Hand-checked results on a tiny order table built here.

Five customers, seven orders and four SKUs; every expected value below was
worked out by hand from the definitions in the docstrings.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from orderlens.operators import cohorts, customers, orders, regions, trends
from orderlens.sources.order_lines import RAW_SCHEMA, type_lines

ROWS = [
    (1, 1, "2022-09-05", "a", 2, 200.00, "north"),
    (1, 1, "2022-09-05", "b", 1, 50.00, "north"),
    (2, 2, "2022-09-11", "a", 1, 110.00, "south"),
    (3, 1, "2022-10-03", "a", 1, 120.00, "north"),
    (3, 1, "2022-10-03", "b", 2, 80.00, "north"),
    (3, 1, "2022-10-03", "c", 1, 20.00, "north"),
    (4, 3, "2022-11-20", "c", 3, 45.00, "east"),
    (5, 4, "2023-09-04", "a", 4, 320.00, "south"),
    (5, 4, "2023-09-04", "b", 1, 55.00, "south"),
    (6, 1, "2023-10-30", "d", 1, 10.00, "north"),
    (7, 5, "2023-11-05", "b", 1, 45.00, "east"),
    (7, 5, "2023-11-05", "b", 2, 90.00, "east"),
]


@pytest.fixture(scope="module")
def lines(spark):
    raw = spark.createDataFrame(
        [r + (datetime(2024, 1, 1, 0, 0, i),) for i, r in enumerate(ROWS)], RAW_SCHEMA
    )
    return type_lines(raw)


def by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_rfm_values_scores_and_segments(lines):
    t = by(customers.rfm_table(lines), "user_id")
    assert [(t[u]["recency"], t[u]["frequency"], t[u]["monetary"]) for u in range(1, 6)] == [
        (6, 6, 480.0), (420, 1, 110.0), (350, 1, 45.0), (62, 2, 375.0), (0, 2, 135.0)
    ]
    s = by(customers.rfm_segments(lines), "user_id")
    assert [s[u]["rfm_score"] for u in range(1, 6)] == ["455", "112", "221", "334", "543"]
    assert [s[u]["segment"] for u in range(1, 6)] == [
        "Loyal Customer", "New Customer", "New Customer", "At Risk", "At Risk"
    ]


def test_retention_and_churn_are_separate(lines):
    assert customers.retention_rate(lines).first()["retention_pct"] == pytest.approx(20.0)
    c = customers.churn_rate(lines).first()
    assert (c["churn_pct"], c["active_pct"]) == (pytest.approx(40.0), pytest.approx(60.0))


def test_periods_and_growth(lines):
    w = by(trends.weekly_sales(lines), "week")
    assert w["2022-09-05/2022-09-11"]["gmv"] == pytest.approx(360.0)
    m = by(trends.monthly_sales(lines), "month")
    assert [m[k]["gmv"] for k in sorted(m)] == [360.0, 220.0, 45.0, 375.0, 10.0, 135.0]
    y = by(trends.yoy_growth(lines), "year")
    assert y[2022]["gmv"] == 625.0 and y[2022]["growth"] is None
    assert y[2023]["growth"] == pytest.approx(-0.168)
    a = by(trends.yearly_aov(lines), "year")
    assert a[2022]["aov"] == pytest.approx(187.857143, abs=1e-6) and a[2023]["aov"] == pytest.approx(206.0)


def test_cohorts_regions_calendar(lines):
    r = {(x["cohort"], x["period"]): x["retention"] for x in cohorts.cohort_retention(lines).collect()}
    assert r[("2022-09", 0)] == 1.0 and r[("2022-09", 1)] == 0.5 and r[("2022-09", 13)] == 0.5
    p = by(regions.regional_performance(lines), "warehouse_name")
    assert {k: (v["gmv"], v["performance"]) for k, v in p.items()} == {
        "south": (485.0, "high"), "north": (480.0, "high"), "east": (180.0, "low")
    }
    cal = {(x["dimension"], x["slot"]): x["gmv"] for x in regions.calendar_sales(lines).collect()}
    assert cal[("weekday", 0)] == 855.0 and cal[("weekday", 6)] == 290.0
