"""Mix document sources to target weights by systematic sampling.

Every source gets a share of the word budget by weight, at most ``max_repeats``
times its own size; what a full source can't take goes to the others. Within a
source every document has the same expected number of copies, target words over
source words. The running sum of expected copies, in order of document size,
plus one random offset per source passes an integer once for each copy taken,
so a document is taken floor or ceil of its expectation and long and short
documents are taken in proportion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import kept, read

WEIGHTS = (3.0, 1.0, 2.0)
# Documents of one source and size are numbered in this many separate slots,
# so that no source and no common size is sorted by a single task.
SLOTS = 256


def n_words(text: Column) -> Column:
    """Number of runs without white space; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Target words of every source.

    ``sizes`` has one row (source, source_size) per source. Sources in code
    point order, null last, take ``weights`` in turn. The budget is ``budget``
    times all words. Filling sources in order of size over weight, the level
    (words per unit of weight) that is left for the others rises while sources
    fill up and falls afterwards, so its maximum is the level of all sources
    that stay below their limit. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy("_room", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("_place", F.row_number().over(by_name) - 1)
        .withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("_room", F.col("_limit") / F.col("_weight"))
        .withColumn("_full", F.sum("_limit").over(filling) - F.col("_limit"))
        .withColumn("_open", F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_words", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn("_level", F.max((F.col("_words") - F.col("_full")) / F.col("_open")).over(everything))
        .withColumn("target", F.least("_limit", F.col("_level") * F.col("_weight")))
        .select("source", "source_size", "target")
    )


def draw_copies(docs: DataFrame, size: Column, seed: int = 17, **shares) -> DataFrame:
    """Every row of ``docs`` with its source's target and its number of copies.

    ``docs`` needs doc_id and source; other columns pass through. Adds
    ``_mix_size``, ``_mix_source_size``, ``_mix_target`` and ``_mix_copies``.
    Null sources form one source. Empty documents cost no words and are drawn
    like the others; a source without words has target 0 and is not taken.
    Equal rows are numbered apart. Reruns over the same rows agree.
    """
    key = ["_mix_null", "_mix_source", "_mix_size", "_mix_slot"]
    keyed = docs.withColumns({
        "_mix_null": F.col("source").isNull(),
        "_mix_source": F.coalesce("source", F.lit("")),
        "_mix_size": size,
        "_mix_slot": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)).cast("int"),
    })
    groups = kept(keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")), "mix-groups")
    source = F.when(~F.col("_mix_null"), F.col("_mix_source"))
    targets = source_targets(
        groups.groupBy("_mix_null", "_mix_source")
        .agg(F.sum(F.col("_mix_size") * F.col("_n")).alias("source_size"))
        .select(source.alias("source"), "source_size"),
        **shares,
    ).select(
        F.col("source").isNull().alias("_mix_null"),
        F.coalesce("source", F.lit("")).alias("_mix_source"),
        F.col("source_size").alias("_mix_source_size"),
        F.col("target").alias("_mix_target"),
    )
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    by_size = groups.groupBy(*key[:3]).agg(F.sum("_n").alias("_all"))
    by_size = by_size.withColumn(
        "_smaller", F.coalesce(F.sum("_all").over(before(Window.partitionBy(*key[:2]).orderBy("_mix_size"))), F.lit(0))
    ).drop("_all")
    slots = groups.withColumn(
        "_earlier", F.coalesce(F.sum("_n").over(before(Window.partitionBy(*key[:3]).orderBy("_mix_slot"))), F.lit(0))
    )
    starts = slots.join(by_size, key[:3]).join(targets, key[:2]).select(
        *key, (F.col("_smaller") + F.col("_earlier")).alias("_start"), "_mix_source_size", "_mix_target"
    )
    number = F.col("_start") + F.row_number().over(Window.partitionBy(*key).orderBy("doc_id")) - 1
    share = F.when(F.col("_mix_source_size") > 0, F.col("_mix_target") / F.col("_mix_source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_mix_null", "_mix_source", F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (
        keyed.join(starts, key)
        .withColumns({"_number": number, "_share": share, "_offset": offset})
        .withColumn(
            "_mix_copies",
            F.least(
                F.floor((F.col("_number") + 1) * F.col("_share") + F.col("_offset"))
                - F.floor(F.col("_number") * F.col("_share") + F.col("_offset")),
                F.ceil("_share"),
            ),
        )
        .drop("_mix_null", "_mix_source", "_mix_slot", "_start", "_number", "_share", "_offset")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document once per copy taken, copies numbered from 1 in ``copy_no``.

    A column of that name that ``docs`` has already is replaced.
    """
    names = [c for c in docs.columns if c != "copy_no"]
    drawn = draw_copies(docs.select(*names), n_words(F.col("text")), **options)
    drawn = drawn.filter("_mix_copies > 0")
    return drawn.select(*names, F.explode(F.sequence(F.lit(1), F.col("_mix_copies").cast("int"))).alias("copy_no"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document of ``documents``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("words"))
    return draw_copies(kept(docs, "document-sizes"), F.col("words")).select(
        "doc_id",
        F.col("_mix_size").alias("size"),
        F.col("_mix_source_size").alias("source_size"),
        F.col("_mix_target").alias("target"),
        (F.col("_mix_size") * F.col("_mix_copies")).cast("long").alias("taken"),
        F.col("_mix_copies").cast("long").alias("copies"),
        "source",
    )
