"""Segments at each month's end equal the segment analysis run on the rows up to that month."""

from __future__ import annotations

from collections import Counter

from orderlens.operators.customers import RFM_SEGMENTS_SQL
from orderlens.operators.migration import segment_migration
from orderlens.sources import read_lines
from table_files import data_dir, duck


def test_matches_one_run_per_month(spark):
    con = duck(data_dir("sf0.001"))
    con.execute("CREATE TABLE all_lines AS SELECT *, try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') AS day FROM order_lines")
    con.execute("DELETE FROM all_lines WHERE day BETWEEN '2022-04-01' AND '2022-05-31'")  # two months without rows
    months = [f"{y}-{m:02d}" for y in (2022, 2023) for m in range(1, 13)]
    expected, before = Counter(), {}
    for month in months:
        con.execute(f"CREATE OR REPLACE VIEW order_lines AS SELECT * EXCLUDE day FROM all_lines WHERE strftime(day, '%Y-%m') <= '{month}'")
        now = dict(con.execute(f"SELECT user_id, segment FROM ({RFM_SEGMENTS_SQL})").fetchall())
        expected.update((month, before.get(user), segment) for user, segment in now.items())
        before = now
    lines = read_lines(spark, data_dir("sf0.001")).where("order_date < '2024-01-01' and not order_date between '2022-04-01' and '2022-05-31'")
    found = {(r.month, r.from_segment, r.to_segment): r.n_customers for r in segment_migration(lines).collect()}
    assert found == dict(expected)


def test_no_dated_lines(spark):
    lines = read_lines(spark, data_dir("sf0.001")).where("order_date is null")
    assert segment_migration(lines).count() == 0
