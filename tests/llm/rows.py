"""Small tables of invented text, odd rows included, for the training-data tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, size long"


def made_up_text(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents 0, 1, ... with these texts; two columns clash with names that operators might use."""
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t or ""), "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, nearly repeated and very long texts."""
    base = made_up_text(1, 120)
    near = base.split()
    near[60] = "changed"
    part = " ".join(base.split()[:70])
    return [None, "", "  \t ", "One", "one", base, base.upper(), " ".join(near), part + " " + made_up_text(2, 90),
            made_up_text(3, 30_000), "Ünïcode é " * 60, "a" * 3000, made_up_text(4, 200), made_up_text(5, 3)]
