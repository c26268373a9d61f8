from pyspark.sql import functions as F

from orderlens.functions.joins import join_by_key
from orderlens.functions.ordering import global_positions, text_spread


def test_hot_key_is_split_and_every_row_is_joined_once(spark):
    rows = spark.range(1000).select(
        F.when(F.col("id") % 10 == 9, F.lit(None)).when(F.col("id") < 800, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 7)).alias("key"),
        "id",
    )
    table = spark.createDataFrame([("hot", 1), ("k1", 2), ("k1", 3)], "key string, value int")
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for how in ("inner", "left"):
            joined = join_by_key(rows, table, "key", sizes, how, rows_per_part=50)
            tasks = joined.where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
            assert tasks > 1
            assert sorted(map(tuple, joined.collect()), key=str) == sorted(map(tuple, rows.join(table, "key", how).collect()), key=str)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_positions_and_running_sums_with_ties(spark):
    rows = [(i % 3, f"SKU-{i:04d}", i) for i in range(200)] + [(0, None, 5)]
    df = spark.createDataFrame(rows, "v int, sku string, w long")
    found = global_positions(
        df,
        order=[F.desc("v"), F.asc("sku")],
        buckets=[-F.floor(F.col("v") / 2), -F.col("v"), text_spread(F.col("sku"), "SKU-0000", "SKU-0199")],
        weight=F.col("w"),
        running="run",
    )
    expected, total = [], 0
    for place, (v, sku, w) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1] or ""))):
        total += w
        expected.append((place, v, sku, total))
    assert [tuple(r) for r in found.orderBy("position").select("position", "v", "sku", "run").collect()] == expected
