"""Queries without a single exact answer, checked against their stated bounds,
and the load jobs' outputs and failures."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_files import data_dir
from orderlens.operators import clv, customers
from orderlens.plans import jobs
from orderlens.sources import read_lines, read_raw_lines
from orderlens.sources.order_lines import load_order_lines


@pytest.fixture(scope="module")
def odd(spark):
    return read_lines(spark, data_dir("odd"))


def test_approx_rfm_scores_differ_by_at_most_one(odd):
    exact = {r["user_id"]: r for r in customers.rfm_scores(odd).collect()}
    approx = {r["user_id"]: r for r in customers.approx_rfm_scores(odd).collect()}
    assert set(exact) == set(approx)
    for u, e in exact.items():
        a = approx[u]
        assert a["f_score"] == e["f_score"] and a["frequency"] == e["frequency"]
        for s in ("r_score", "m_score"):
            assert (a[s] is None) == (e[s] is None)
            if a[s] is not None:
                assert abs(a[s] - e[s]) <= 1


def test_clv_top_factor_is_the_best_fit(odd):
    fits = {r["factor"]: r["r2"] for r in clv.clv_factor_r2(odd).collect()}
    top = clv.clv_top_factor(odd).first()
    assert top["r2"] == max(fits.values())
    first = [f for f in clv.CLV_FACTORS if fits[f] == top["r2"]][0]
    assert top["factor"] == first


def test_load_order_lines_writes_clean_and_quarantine(spark, tmp_path):
    raw = read_raw_lines(spark, data_dir("odd"))
    clean = load_order_lines(raw, str(tmp_path / "clean"), str(tmp_path / "q"))
    assert clean.count() == raw.count()
    bad = clean.where(~F.col("date_ok")).count()
    assert bad > 0 and spark.read.parquet(str(tmp_path / "q")).count() == bad
    assert clean.where(F.col("date_ok") != F.col("order_date").isNotNull()).count() == 0


def test_load_order_lines_rejects_a_changed_schema(spark, tmp_path):
    raw = read_raw_lines(spark, data_dir("odd")).withColumn("quantity", F.col("quantity").cast("double"))
    with pytest.raises(ValueError, match="quantity"):
        load_order_lines(raw, str(tmp_path / "c"), str(tmp_path / "q"))
    with pytest.raises(ValueError, match="missing column sku_id"):
        load_order_lines(raw.drop("sku_id"), str(tmp_path / "c2"), str(tmp_path / "q2"))


def test_stream_jobs_equal_batch_results(spark):
    folder = data_dir("sf0.001")
    raw = read_raw_lines(spark, folder)
    ingested = jobs.stream_order_lines_ingest(spark, folder)
    assert ingested.count() == raw.dropDuplicates().count()
    cust = {r["user_id"]: r for r in jobs.incremental_customer_rfm(spark, folder).collect()}
    typed = read_lines(spark, folder).dropDuplicates(
        ["order_id", "user_id", "raw_order_date", "sku_id", "quantity", "placed_gmv", "warehouse_name", "exported_at"]
    )
    want = typed.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_date").alias("d"), F.sum("placed_gmv").alias("m")
    )
    for r in want.collect():
        got = cust[r["user_id"]]
        assert (got["n_lines"], got["last_order_date"]) == (r["n"], r["d"])
        assert got["monetary"] == pytest.approx(r["m"] or 0.0)
