"""Prepare a training corpus: good documents, each once, without benchmark passages and
personal data, mixed from their sources to target weights.

Every stage takes (spark, docs, data_dir) and returns the documents that the next
one works on. ``run`` keeps each stage's result in the shared run folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import decontamination, mixing, near_duplicates, personal_data, quality
from orderlens.llm.tables import kept, read


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.good_documents(docs, read(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, read(spark, data_dir, "benchmark"))


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return personal_data.without_personal_data(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark", clean_documents),
    ("personal data", private_documents),
    ("mix", mixed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
