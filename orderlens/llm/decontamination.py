"""Find benchmark passages in documents by a prefix-filtered containment join.

An item is contained where ``WINDOW`` of its words in a row occur in a document.
A window can only occur where its rarest word occurs, so that one word is all
that has to be joined: words of every item are counted over all documents, each
window is filed under its rarest word with that word's place, and document words
meet the windows filed under them. Length and position bounds drop candidates
that would not fit into the document, and the window's words are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import broadcast_if_small, kept, new_name, read

WINDOW = 10
# Windows held by every executor at a time, about 50 MB; more are joined in turns.
WINDOWS_AT_ONCE = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of digits, letters a-z and characters beyond ASCII, after lower-casing A-Z. Null text has none."""
    parts = F.split(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (item_id, words) windows of the items; an item of fewer words is one window."""
    items = benchmark.select("item_id", words(F.col("text")).alias("_words")).filter(F.size("_words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words") - window + 1, F.lit(1)))
    return (
        items.select("item_id", "_words", F.explode(starts).alias("_at"))
        .select("item_id", F.slice("_words", F.col("_at"), window).alias("window"))
        .distinct()
    )


def _filed(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Each distinct window under its rarest word: (word, place, length, window as text)."""
    distinct = windows.select("window").distinct()
    vocabulary = distinct.select(F.explode("window").alias("word")).distinct()
    found = docs.select(F.explode("_words").alias("word")).join(broadcast_if_small(vocabulary), "word")
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    placed = distinct.select("window", F.posexplode("window").alias("place", "word"))
    rarest = placed.join(counts, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("r")
    )
    # A window with a word that no document holds occurs nowhere.
    return rarest.filter("r.n > 0").select(
        "r.word", "r.place", F.size("window").alias("length"), F.array_join("window", " ").alias("window")
    )


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every place where an item's window occurs: (doc_id, start, length, item_id), start from 1."""
    texts = docs.select("doc_id", words(F.col("text")).alias("_words"))
    windows = kept(item_windows(benchmark, window), "benchmark-windows")
    filed = kept(_filed(windows, texts), "filed-windows")
    turns = max(1, -(-filed.count() // WINDOWS_AT_ONCE))

    def hits(turn: int) -> DataFrame:
        some = filed.filter(F.pmod(F.xxhash64("window"), F.lit(turns)) == turn) if turns > 1 else filed
        start = F.col("pos") - F.col("place") + 1
        fits = (start >= 1) & (start + F.col("length") - 1 <= F.size("_words"))
        same = F.array_join(F.slice("_words", F.greatest(start, F.lit(1)), F.col("length")), " ") == F.col("window")
        return (
            texts.select("doc_id", "_words", F.posexplode("_words").alias("pos", "word"))
            .join(F.broadcast(some), "word")
            .filter(fits & same)
            .select("doc_id", start.alias("start"), "length", "window")
        )

    found = kept(reduce(DataFrame.unionByName, map(hits, range(turns))), "benchmark-hits")
    items = windows.select("item_id", F.array_join("window", " ").alias("window"))
    return found.join(broadcast_if_small(items), "window").select("doc_id", "start", "length", "item_id")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, the words inside benchmark windows and the items they come from.

    Null and empty texts have no words and no hits. Items without words are never
    found. Rows with the same doc_id count as parts of one document for n_hit
    and items; each row keeps its own n_words.
    """
    found = kept(find_windows(docs, benchmark, window), "benchmark-items")
    covered = found.select(
        "doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("pos")
    ).distinct()
    hit = covered.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    items = found.select("doc_id", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")).distinct()
    items = items.groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    items = items.withColumnRenamed("doc_id", "_doc")
    report = hit.join(items, F.col("doc_id").eqNullSafe(F.col("_doc"))).drop("doc_id")
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    zero = F.lit(0).cast("long")
    return sizes.join(report, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce(F.size("items").cast("long"), zero).alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no window of an item occurs.

    Leaky documents are known by a hash of their text: ids may be missing or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = kept(find_windows(texts, benchmark, window).select("doc_id").distinct(), "leaky-documents")
    text_id = new_name(docs, "_text_id")
    leaky = broadcast_if_small(found.withColumnRenamed("doc_id", text_id))
    return docs.join(leaky, F.xxhash64("text") == F.col(text_id), "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of ``documents``."""
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
