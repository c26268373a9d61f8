"""Streaming ingestion: exact repeats dropped, late rows kept, restarts safe."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_files import data_dir
from orderlens.plans import jobs
from orderlens.sources import read_lines, read_raw_lines
from orderlens.streaming import blocks, ingest

DERIVED = {"daily_sales": ingest.daily_sales_delta, "customers": ingest.customer_delta, "sku_daily": ingest.sku_daily_delta}


def run(spark, source, base):
    q = ingest.run_stream(ingest.order_line_stream(spark, source), f"{base}/store", f"{base}/ckpt", DERIVED)
    q.awaitTermination()


def test_restart_and_replay_equal_one_batch(spark):
    raw = read_raw_lines(spark, data_dir("odd"))
    base = tempfile.mkdtemp(prefix="stream-")
    inp = f"{base}/in"
    raw.where("exported_at < '2023-01-01'").write.parquet(f"{inp}/p1")
    raw.where("exported_at >= '2023-01-01' and exported_at < '2024-01-01'").write.parquet(f"{inp}/p2")
    run(spark, f"{inp}/*/*.parquet", base)
    # A stop, then more files and a re-delivered file arrive before the restart.
    raw.where("exported_at >= '2024-01-01'").write.parquet(f"{inp}/p3")
    raw.where("exported_at < '2023-01-01'").write.parquet(f"{inp}/p4")
    run(spark, f"{inp}/*/*.parquet", base)

    kept = ingest.kept_lines(spark, f"{base}/store")
    assert kept.count() == raw.dropDuplicates().count()

    typed = read_lines(spark, data_dir("odd")).dropDuplicates(
        ["order_id", "user_id", "raw_order_date", "sku_id", "quantity", "placed_gmv", "warehouse_name", "exported_at"]
    )
    want = (
        typed.where("order_date is not null and warehouse_name is not null")
        .groupBy("order_date", "warehouse_name")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("u"))
    )
    got = ingest.merged_daily_sales(spark, f"{base}/store")
    diff = want.join(got, ["order_date", "warehouse_name"], "full").where(
        "n is null or n_lines is null or n != n_lines or u != units"
    )
    assert diff.count() == 0
    cw = typed.where("user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("order_date").alias("d")
    )
    cg = ingest.merged_customers(spark, f"{base}/store")
    bad = cw.join(cg, "user_id", "full").where(
        "n is null or n_lines is null or n != n_lines or not (d <=> last_order_date)"
    )
    assert bad.count() == 0


def test_broken_off_writes_are_repeated_once(spark):
    """A task fails while rows are written, another while a derived table is; the replay gives the one-batch result."""
    raw = read_raw_lines(spark, data_dir("sf0.001"))
    store = tempfile.mkdtemp(prefix="stream-")
    fail = "if(quantity > 0, cast(raise_error('lost') as bigint), quantity)"
    with pytest.raises(Exception, match="lost"):
        ingest.apply_batch(spark, store, raw.withColumn("quantity", F.expr(fail)), 0, DERIVED)
    broken = {**DERIVED, "customers": lambda rows: ingest.customer_delta(rows).withColumn("n_lines", F.expr("cast(raise_error('lost') as bigint)"))}
    with pytest.raises(Exception, match="lost"):
        ingest.apply_batch(spark, store, raw, 0, broken)
    for _ in range(2):
        ingest.apply_batch(spark, store, raw, 0, DERIVED)
    ingest.apply_batch(spark, store, raw, 1, DERIVED)  # delivered again: nothing is new

    once = tempfile.mkdtemp(prefix="stream-")
    ingest.apply_batch(spark, once, raw, 0, DERIVED)
    assert ingest.kept_lines(spark, store).count() == raw.dropDuplicates().count()
    for merged in (ingest.merged_daily_sales, ingest.merged_customers, ingest.merged_sku_daily):
        rows = [sorted(map(tuple, merged(spark, s).collect()), key=str) for s in (store, once)]
        assert rows[0] == rows[1] and rows[0]


def test_many_batches_merge_into_few_blocks(spark, monkeypatch):
    """Seven batches, one of them broken off while blocks are merged, give the one-batch tables from three blocks."""
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    raw = read_raw_lines(spark, data_dir("sf0.001")).where("order_id % 5 = 0")
    store, once = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    derived = {"sku_daily": ingest.sku_daily_delta}
    for batch in range(7):
        part = raw.where(f"pmod(xxhash64(order_id, sku_id), 7) in ({batch}, 0)")  # part 0 is delivered each time
        if batch == 3:
            with monkeypatch.context() as m, pytest.raises(Exception, match="lost"):
                m.setitem(ingest.MERGES, "sku_daily", lambda rows: rows.withColumn("units", F.expr("cast(raise_error('lost') as bigint)")))
                ingest.apply_batch(spark, store, part, batch, derived)
            assert ingest.derived_table(spark, store, "sku_daily").batches() == 4
        ingest.apply_batch(spark, store, part, batch, derived)
    ingest.apply_batch(spark, once, raw, 0, derived)
    rows = [sorted(map(tuple, ingest.merged_sku_daily(spark, s).collect())) for s in (store, once)]
    assert rows[0] == rows[1] and rows[0]
    for table in (ingest.derived_table(spark, store, "sku_daily"), ingest.rows_table(spark, store)):
        folders = {f.split("/level=")[1].split("/attempt")[0] for f in table.before(7).inputFiles()}
        assert table.batches() == 7 and folders == {"2/block=0", "1/block=2", "0/block=6"}


def test_jobs_go_on_from_a_store(spark):
    store = tempfile.mkdtemp(prefix="stream-")
    first = jobs.stream_daily_sales(spark, data_dir("sf0.001"), store).collect()
    assert sorted(first, key=str) == sorted(jobs.stream_daily_sales(spark, data_dir("sf0.001"), store).collect(), key=str)
