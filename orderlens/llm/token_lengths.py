"""Exact histogram of encoded document lengths, and what every context limit keeps.

Documents are aggregated by their number of tokens. Running sums over that
histogram, which has one row per distinct length, answer totals, quantiles and
the tokens left after truncation for every context limit at once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read

# How byte-level vocabularies of this kind split a text before merging bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_counter(ranks_file: str):
    """A column function: number of tokens of a text under a byte-pair rank file.

    The file (under 1 MB) is read here and sent along with the function, so
    executors need no copy. Null and empty texts have 0 tokens; strings that
    look like special tokens count as ordinary text.
    """
    with open(ranks_file, "rb") as f:
        lines = f.read()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}
        encoding = tiktoken.Encoding("byte_pairs", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        for batch in texts:
            yield batch.map(lambda t: len(encoding.encode_ordinary(t)) if t else 0).astype("int64")

    return count


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per distinct length in the column ``n_tokens`` of ``lengths``.

    - n_docs, tokens: documents of this length and their tokens
    - docs_longer: documents that a context of this length cuts
    - tokens_within: tokens left if every document is cut to this length
    - tokens_lost: tokens cut away then
    - quantile: share of documents of at most this length

    An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    counts = counts.withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    upward = Window.orderBy("n_tokens")
    longer = upward.rowsBetween(1, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        counts.withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("_more", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .withColumn("tokens_lost", F.col("_more") - F.col("docs_longer") * F.col("n_tokens"))
        .withColumn("tokens_within", F.sum("tokens").over(everything) - F.col("tokens_lost"))
        .withColumn("quantile", 1 - F.col("docs_longer") / F.sum("n_docs").over(everything))
        .select("n_tokens", "n_docs", "tokens", "docs_longer", "tokens_within", "tokens_lost", "quantile")
    )


def tokens_at_limits(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Documents cut and tokens kept at any chosen context limits: (context, docs_cut, tokens_kept)."""
    answer = lambda limit: F.struct(
        F.lit(limit).cast("long").alias("context"),
        F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("n_docs"))), F.lit(0)).alias("docs_cut"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("tokens_kept"),
    )
    return histogram.agg(F.array(*map(answer, limits)).alias("a")).select(F.inline("a"))


def document_lengths(spark: SparkSession, data_dir: str, ranks_file: str | None = None) -> DataFrame:
    """Length histogram of all ``documents`` under a public byte-pair vocabulary.

    ``ranks_file`` defaults to the 50k vocabulary in the folder that
    TOKENIZER_DIR names.
    """
    count = token_counter(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read(spark, data_dir, "documents")
    return length_histogram(docs.select(count("text").alias("n_tokens")))
