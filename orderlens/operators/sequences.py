"""Brands that many customers buy one after another."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.joins import join_by_key
from orderlens.operators.baskets import current_brands
from orderlens.sources.workspace import checkpoint_root

# Longer than any history; sequences of every length are wanted.
ANY_LENGTH = 2**31 - 1


def brand_histories(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``user_id, history``: each customer's order days in turn, with the ascending brands bought that day.

    A SKU counts if its units of the day add up to more than 0. Days without a known brand
    are left out; a customer without any keeps an empty history.
    """
    dated = lines.where(F.col("user_id").isNotNull() & F.col("order_date").isNotNull())
    items = dated.groupBy("user_id", "order_date", "sku_id").agg((F.coalesce(F.sum("quantity"), F.lit(0)) > 0).alias("bought"))
    # Lines are at least as many as items, and counted without grouping them first.
    sizes = dated.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    branded = join_by_key(items, current_brands(catalog), "sku_id", sizes, "left")
    baskets = branded.groupBy("user_id", "order_date").agg(F.array_sort(F.collect_set(F.when(F.col("bought"), F.col("brand")))).alias("brands"))
    days = F.when(F.size("brands") > 0, F.struct("order_date", "brands"))
    return baskets.groupBy("user_id").agg(F.transform(F.array_sort(F.collect_list(days)), lambda d: d["brands"]).alias("history"))


def frequent_sequences(histories: DataFrame, min_support: float = 0.2) -> DataFrame:
    """``sequence, n_customers, support``: lists of brand sets that at least ``min_support`` of all customers bought in this order.

    Other days may lie between, and other brands in the same basket. Runs when called; the
    prefix-projection search of Spark's library grows sequences brand by brand, on all customers.
    """
    # The search passes over the histories several times.
    checkpoint_root(histories.sparkSession)
    histories = histories.select("history").checkpoint(eager=True)
    n = histories.count()
    if not n:
        return histories.sparkSession.createDataFrame([], "sequence array<array<string>>, n_customers bigint, support double")
    # The limit is on whole customers; half a customer less keeps the library's rounding out of it.
    least = max(1, math.ceil(Decimal(str(min_support)) * n))
    search = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=ANY_LENGTH, sequenceCol="history")
    found = search.findFrequentSequentialPatterns(histories)
    return found.select(
        F.transform("sequence", lambda brands: F.array_sort(brands)).alias("sequence"), F.col("freq").alias("n_customers"), (F.col("freq") / F.lit(float(n))).alias("support")
    )
