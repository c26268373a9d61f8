"""Times to the next order, buying spells and brand sequences against hand-made and plain versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from orderlens.operators import returns, sequences
from orderlens.operators.customers import churn_rate
from orderlens.sources import read_lines
from orderlens.sources.catalog import read_catalog
from table_files import data_dir, duck

SCHEMA = "order_id long, user_id long, order_date string, sku_id string, quantity long, placed_gmv double"


def order_lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("order_date", F.to_date("order_date"))


def test_waits_by_hand(spark):
    """Four customers: one returns after 10 days, two after 20, one has waited 15 days; day 31 is the latest."""
    days = {1: [1, 11], 2: [1, 21], 3: [11, 31], 4: [16]}
    rows = [(u * 100 + d, u, f"2024-01-{d:02d}", "a", 1, 1.0) for u, ds in days.items() for d in ds]
    rows += [rows[0], (999, 1, "2024-01-01", "b", 1, 1.0), (998, None, "2024-01-30", "b", 1, 1.0), (997, 1, None, "b", 1, 1.0)]
    found = returns.time_to_next_order(order_lines(spark, rows)).orderBy("order_no", "days").collect()
    assert [tuple(r) for r in found] == [(1, 10, 4, 1, 0.75), (1, 20, 2, 2, 0.0)]


def test_waits_match_plain_counting(spark):
    lines = read_lines(spark, data_dir("odd"))
    days, latest = defaultdict(set), None
    for r in lines.select("user_id", "order_date").distinct().collect():
        if r.order_date:
            latest = max(latest or r.order_date, r.order_date)
            if r.user_id is not None:
                days[r.user_id].add(r.order_date)
    waits = defaultdict(list)
    for ds in map(sorted, days.values()):
        for i, d in enumerate(ds):
            waits[i + 1].append(((ds[i + 1] if i + 1 < len(ds) else latest) - d, i + 1 < len(ds)))
    expected = {}
    for no, found in waits.items():
        left = 1.0
        for length, ended in sorted(Counter(w for w, e in found if e).items()):
            waiting = sum(w >= length for w, _ in found) if no < 60 else None
            if waiting:
                left *= 1 - ended / waiting
                expected[no, length.days] = (waiting, ended, pytest.approx(left))
    rows = returns.time_to_next_order(lines).where("order_no < 60").collect()
    assert {(r.order_no, r.days): (r.n_waiting, r.n_ended, r.not_returned) for r in rows} == expected


def test_spells(spark):
    lines = read_lines(spark, data_dir("odd"))
    found = returns.buying_spells(lines)
    assert_same(found, duck(data_dir("odd")), returns.BUYING_SPELLS_SQL, key=["user_id", "spell_no"])
    gone = found.groupBy("user_id").agg(F.every("is_over").alias("gone")).agg(100 * F.avg(F.col("gone").cast("int"))).first()[0]
    assert gone == pytest.approx(churn_rate(lines).first()["churn_pct"])
    rows = [(1, 7, "2024-01-01", "a", 1, 2.0), (1, 7, "2024-01-01", "a", 1, 2.0), (2, 7, "2024-03-31", "a", 1, None), (3, 7, "2024-06-30", "a", 1, 1.0)]
    spells = returns.buying_spells(order_lines(spark, rows)).orderBy("spell_no").collect()
    assert [(str(r.first_day), str(r.last_day), r.n_orders, r.gmv, r.is_over) for r in spells] == [
        ("2024-01-01", "2024-03-31", 2, 4.0, True), ("2024-06-30", "2024-06-30", 1, 1.0, False)
    ]


def contains(history, sequence):
    days = iter(history)
    return all(any(part <= day for day in days) for part in sequence)


def test_sequences_match_trying_all(spark):
    draw = random.Random(5)
    histories = [[sorted(draw.sample("abcd", draw.randint(1, 3))) for _ in range(draw.randint(0, 5))] for _ in range(40)]
    sets = [frozenset(c) for n in (1, 2, 3) for c in combinations("abcd", n)]
    expected, level = {}, [()]
    while level:
        longer = [s + (part,) for s in level for part in sets]
        level = []
        for s in longer:
            n = sum(contains([set(d) for d in h], s) for h in histories)
            if n >= 10:
                expected[tuple(tuple(sorted(part)) for part in s)] = n
                level.append(s)
    df = spark.createDataFrame([(i, h) for i, h in enumerate(histories)], "user_id long, history array<array<string>>")
    found = sequences.frequent_sequences(df, min_support=0.25).collect()
    assert {tuple(map(tuple, r.sequence)): r.n_customers for r in found} == expected and len(found) == len(expected)
    assert all(r.support == r.n_customers / 40 for r in found)
    assert sequences.frequent_sequences(df.limit(0)).count() == 0


def test_histories_hold_positive_units_of_known_brands(spark):
    catalog = read_catalog(spark, data_dir("sf0.001")).limit(1)
    version = catalog.withColumns({"sku_id": F.lit("a"), "brand": F.lit(" Acme")})
    rows = [(1, 7, "2024-01-02", "a", 1, 1.0), (2, 7, "2024-01-01", "a", 2, 1.0), (2, 7, "2024-01-01", "a", -2, 1.0), (3, 7, "2024-01-05", "x", 1, 1.0), (4, 8, "2024-01-05", "a", None, 1.0)]
    found = sequences.brand_histories(order_lines(spark, rows), version).orderBy("user_id").collect()
    assert [tuple(r) for r in found] == [(7, [["acme"]]), (8, [])]
