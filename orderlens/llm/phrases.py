"""Phrases of a few words that occur together more often than their parts explain.

Documents are read in shards of about a million words. A shard's word ids get a
bidirectional index: the words before (and after) every place, in the order of what
follows (precedes) it. Extending a phrase by a word narrows its interval in both orders
at once, so all extensions of all phrases of a shard are counted together. Counts of
the same phrase are summed over the shards, one length after the other: a phrase can
only be frequent if the two phrases one word shorter in it are, so only those are
extended.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import kept, read

SHARD_WORDS = 1 << 20
# Phrases are not extended where this table of bits rules them out. Its size is fixed: a larger
# corpus sets more bits and rules out less, which costs time but never a phrase.
FILTER_BITS = 1 << 26
NO_LANGUAGE = "und"
BREAKS = r"[.,;:!?\x0a-\x0d]"
# Stands between pieces; no word holds this character.
BREAK = "."
# Candidates of a language are ranked in so many parts before the best of all are.
RANKING_PARTS = 256


class PhraseIndex:
    """Word ids and their reverse in suffix order, with the word that stands before each suffix.

    Suffixes are sorted by their first ``depth`` words, enough to extend phrases of up to
    that length. Id 0 parts pieces and is never part of a phrase.
    """

    def __init__(self, ids: np.ndarray, depth: int):
        self.ids, self.depth = np.concatenate([[0], ids, [0]]).astype(np.int64), depth
        self.words = int(self.ids.max()) + 1
        self.counts = np.bincount(self.ids, minlength=self.words)
        self.starts = np.cumsum(self.counts) - self.counts

    @cached_property
    def forward(self) -> tuple[np.ndarray, np.ndarray]:
        return self._order(self.ids)

    @cached_property
    def backward(self) -> tuple[np.ndarray, np.ndarray]:
        return self._order(self.ids[::-1])

    def _order(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word before each suffix, and where the suffix that begins with that word stands."""
        key, most = ids, self.words
        for i in range(1, self.depth):
            if most * self.words >= 1 << 63:
                key = np.unique(key, return_inverse=True)[1]
                most = len(ids)
            key, most = key * self.words + np.roll(ids, -i), most * self.words
        suffixes = np.argsort(key)
        place = np.empty(len(ids), np.int64)
        place[suffixes] = np.arange(len(ids))
        return ids[suffixes - 1], place[suffixes - 1]

    def single_words(self) -> dict[str, np.ndarray]:
        """All one-word phrases: their words, and their interval in both orders."""
        found = np.flatnonzero(self.counts)
        found = found[found > 0]
        return {"words": found[:, None], "forward": self.starts[found], "backward": self.starts[found], "count": self.counts[found]}

    def extended(self, phrases: dict[str, np.ndarray], left: bool) -> dict[str, np.ndarray]:
        """Every phrase with every word that stands before it (``left``) or after it."""
        here, there = ("forward", "backward") if left else ("backward", "forward")
        before, place = getattr(self, here)
        count = phrases["count"]
        owner = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(owner)) + np.repeat(phrases[here] - (np.cumsum(count) - count), count)
        key = owner * self.words + before[rows]
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
        owner, word = key[first] // self.words, key[first] % self.words
        size = np.diff(np.append(first, len(key)))
        # In the other order, extensions of one phrase lie side by side, sorted by the new word.
        aside = phrases[there][owner] + first - (np.cumsum(count) - count)[owner]
        start = np.minimum.reduceat(place[rows[order]], first) if len(first) else first
        sides = (word[:, None], phrases["words"][owner]) if left else (phrases["words"][owner], word[:, None])
        found = {"words": np.hstack(sides), here: start, there: aside, "count": size}
        return {name: values[word > 0] for name, values in found.items()}


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def _filter_places(lang: str, hashes: np.ndarray) -> np.ndarray:
    """The bit of each phrase, given as rows of word hashes."""
    h = np.full(len(hashes), xxhash.xxh3_64_intdigest(lang), np.uint64)
    for column in hashes.T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(32)
    return (h % np.uint64(FILTER_BITS)).astype(np.int64)


def shard_phrases(words: pa.Array, lang: str, length: int, frequent: list[np.ndarray]) -> tuple[pa.Array, np.ndarray]:
    """Phrases of ``length`` words in a shard's words, with their counts.

    ``frequent`` has for each smaller length the bits of phrases worth extending.
    """
    encoded = pa.concat_arrays([pa.array([BREAK], words.type), words]).dictionary_encode()  # so the break has id 0
    names = encoded.dictionary
    hashes = _word_hashes(names.to_pylist())
    index = PhraseIndex(encoded.indices.to_numpy(), length - 1)
    phrases = index.single_words()

    def worth(ids: np.ndarray) -> np.ndarray:
        bits = frequent[ids.shape[1] - 1]
        place = _filter_places(lang, hashes[ids])
        return bits[place >> 3] >> (place & 7) & 1 == 1

    for n in range(2, length + 1):
        phrases = {name: values[keep] for keep in [worth(phrases["words"])] for name, values in phrases.items()}
        phrases = index.extended(phrases, left=n % 2 == 1)
        other_part = phrases["words"][:, :-1] if n % 2 == 1 else phrases["words"][:, 1:]
        phrases = {name: values[keep] for keep in [worth(other_part)] for name, values in phrases.items()}
    parts = [names.take(pa.array(column)) for column in phrases["words"].T]
    return pc.binary_join_element_wise(*parts, pa.scalar(" ", words.type)), phrases["count"]


def split_words(texts: pa.Array) -> pa.Array:
    """All words of the texts, A-Z lower-cased, with ``BREAK`` between pieces and texts."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    pieces = pc.replace_substring_regex(texts, BREAKS, f" {BREAK} ")
    pieces = pc.binary_join_element_wise(pc.ascii_lower(pieces), pa.scalar(BREAK, pa.large_string()), pa.scalar(" ", pa.large_string()))
    words = pc.ascii_split_whitespace(pieces).flatten()
    return words.filter(pc.not_equal(words, ""))


def phrase_counts(docs: DataFrame, length: int, frequent: list[np.ndarray], shard_words: int = SHARD_WORDS) -> DataFrame:
    """(lang, phrase, count) of phrases of ``length`` words; for length 1 also '' with the number of all words."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard: dict[str, list[pa.Array]] = {}
        held = 0

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, parts in shard.items():
                words = pa.concat_arrays(parts)
                phrases, counts = shard_phrases(words, lang, length, shared.value)
                if length == 1:
                    phrases, counts = pa.concat_arrays([phrases, pa.array([""], phrases.type)]), np.append(counts, counts.sum())
                for start in range(0, len(phrases), 100_000):
                    part = phrases.slice(start, 100_000).cast(pa.string())
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(part), pa.string()), "phrase": part,
                        "count": pa.array(counts[start : start + 100_000], pa.int64()),
                    })

        for batch in batches:
            langs = batch.column("lang")
            for lang in langs.unique().to_pylist():
                words = split_words(batch.column("text").filter(pc.equal(langs, lang)))
                shard.setdefault(lang, []).append(words)
                held += len(words)
            if held >= shard_words:
                yield from counted()
                shard, held = {}, 0
        yield from counted()

    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    found = docs.mapInArrow(count, "lang string, phrase string, count long")
    return found.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def filter_of(phrases: DataFrame) -> np.ndarray:
    """The bits of all phrases in a table, set in Spark; the driver gets ``FILTER_BITS`` bits at most."""

    @F.pandas_udf("long")
    def place(lang: pd.Series, phrase: pd.Series) -> pd.Series:
        return pd.Series([_filter_places(a, _word_hashes(b.split(" "))[None, :])[0] for a, b in zip(lang, phrase)], dtype="int64")

    placed = phrases.select((place("lang", "phrase") + 1).alias("p"))  # Spark numbers bits from 1
    parts = placed.groupBy(F.bitmap_bucket_number("p").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("p")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8 + 4096, np.uint8)
    for r in parts.collect():
        start = (r["bucket"] - 1) * 4096
        bits[start : start + 4096] = np.frombuffer(r["bits"], np.uint8)
    return bits


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(lang, phrase, n_words, count): all phrases of up to ``longest`` words that occur ``least`` times.

    ``docs`` has lang and text; other columns are left out. Null text is empty and null
    language 'und'. Occurrences within a piece count, overlapping ones too; pieces end at
    line breaks and .,;:!?. The phrase '' of 0 words counts all words of a language,
    whatever their number. Repeated rows count each.
    """
    levels, filters = [], []
    for n in range(1, longest + 1):
        counts = phrase_counts(docs, n, filters, shard_words).filter((F.col("count") >= least) | (F.col("phrase") == ""))
        size = F.when(F.col("phrase") == "", 0).otherwise(n)
        levels.append(kept(counts.select("lang", "phrase", size.alias("n_words"), "count"), f"phrases-{n}"))
        if n < longest:
            filters.append(filter_of(levels[-1].filter("n_words > 0")))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(frequent: DataFrame, within: float = 0.5, best: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language.

    ``frequent`` is the table of ``frequent_phrases``. A phrase that occurs a times is cut
    in two parts that occur l and r times; its score is a million times a^2 / (l r), rounded
    down, at the cut where that is lowest (then the first such cut). Phrases of which a
    share of ``within`` or more lies in one longer frequent phrase are left out. Ranks go
    by score and a descending, then by phrase.
    """
    words = F.split("phrase", " ")
    longer = frequent.filter("n_words >= 2").withColumn("words", words)
    # A phrase inside a longer one is also inside one that is a single word longer, which is as frequent.
    inner = F.array(_part(F.lit(1), F.col("n_words") - 1), _part(F.lit(2), F.col("n_words") - 1))
    around = longer.select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("c"))
    around = around.groupBy("lang", "phrase").agg(F.max("c").alias("most"))
    free = F.col("most").isNull() | (F.col("most") * 1000 < F.col("count") * round(within * 1000))
    alone = longer.join(around, ["lang", "phrase"], "left").filter(free)
    cuts = alone.select("lang", "phrase", "words", "n_words", F.col("count").alias("a"), F.explode(F.expr("sequence(1, n_words - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("left"), _part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("right"))
    counts = frequent.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l"))
    cuts = cuts.join(counts, ["lang", "left"]).join(counts.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    wide = "cast({} as decimal(38, 0))"
    score = F.expr(f"({wide.format('a')} * a * 1000000) div ({wide.format('l')} * r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    ranked = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
    ranked = ranked.filter(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = frequent.filter("n_words = 0").select("lang", F.col("count").alias("n"))
    return ranked.filter(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of ``documents``."""
    return collocations(frequent_phrases(read(spark, data_dir, "documents")))
