"""Find personal data: exact patterns first, then more identifiers by the contexts these stand in.

Emails, IP addresses, card and phone numbers are found by their form. They are
the seeds of a bootstrap: the words beside an identifier are its lexical
patterns, one and two before it and two after it. Patterns and instances make a graph. A pattern is as good as the share
of its instances that are known, an instance as good as its best patterns together.
After a few rounds, tokens with digits in the places of good patterns count as
identifiers too, such as local phone numbers after "call me" or "Phone:".
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import broadcast_if_small, kept, new_name, read

KINDS = ("email", "ip", "card", "phone")
FOUND = "context"  # identifiers found by their context alone

# A run that is no email or address is taken whole, so that long runs are read once. Group 1 is set on a match.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A whole token: letters that touch its first or last digit belong to it.
TOKEN = re.compile(r"(?<![A-Za-z])[A-Za-z]*+[0-9](?:[0-9A-Za-z().+/-]*[0-9])?[A-Za-z]*")
WORD = re.compile(r"[^\W\d_]+")
# Shorter tokens are counts and years rather than identifiers; the words of a pattern stand within so many characters.
LENGTH, REACH = 6, 60

# A pattern counts if it has this many different instances and this share of them is known.
INSTANCES, TRUSTED, ROUNDS = 5, 0.8, 3


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def _is_byte(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) < 4 and int(number or 0) <= 255


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of emails, IP addresses, cards and phones, by start, then kind.

    Matches of each kind don't overlap; a match that fails its check is dropped.
    """
    found = [(m.start(), m.end(), 0) for m in EMAIL.finditer(text) if m[1]] if "@" in text else []
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text) if m[1] and all(_is_byte(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        found += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda s: (s[0], s[2]))]


def other_tokens(text: str, known: list[tuple[int, int, str]]) -> Iterator[tuple[int, int]]:
    """Tokens with digits that no known span touches."""
    starts, ends = [a for a, _, _ in known], [0, *accumulate((b for _, b, _ in known), max)]
    for m in TOKEN.finditer(text):
        if m.end() - m.start() >= LENGTH and ends[bisect_left(starts, m.end())] <= m.start():
            yield m.start(), m.end()


def contexts(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns of a place, in lower case; ^ and $ are the start and the end of the text, _ is the place."""
    before = WORD.findall(text[max(0, start - REACH) : start])[-2:]
    after = WORD.findall(text[end : end + REACH])[:2]
    found = [f"{before[-1]} _"] if before else []
    if before and (len(before) == 2 or start <= REACH):
        found.append(" ".join([*(before if len(before) == 2 else ["^", *before]), "_"]))
    if after and (len(after) == 2 or end + REACH >= len(text)):
        found.append(" ".join(["_", *(after if len(after) == 2 else [*after, "$"])]))
    return [pattern.lower() for pattern in found]


def find_candidates(docs: DataFrame) -> DataFrame:
    """Per row: ``base`` spans, and ``places`` with patterns: (start, end, patterns, instance, known)."""
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
    place = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("patterns", pa.list_(pa.string())), ("instance", pa.string()), ("known", pa.bool_())])

    def scan(batches):
        for batch in batches:
            base, places = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                spans = base_spans(text)
                base.append([dict(start=a, end=b, kind=k) for a, b, k in spans])
                spots = [(a, b, True) for a, b, _ in spans] + [(a, b, False) for a, b in other_tokens(text, spans)]
                spots = [(a, b, contexts(text, a, b), text[a:b], known) for a, b, known in spots]
                places.append([dict(zip(("start", "end", "patterns", "instance", "known"), s)) for s in spots if s[2]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_text_id"), pa.array(base, pa.list_(span)), pa.array(places, pa.list_(place))],
                ["doc_id", "text_id", "base", "places"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("_text_id")).mapInArrow(
        scan,
        "doc_id long, text_id long, base array<struct<start int, end int, kind string>>, "
        "places array<struct<start int, end int, patterns array<string>, instance string, known boolean>>",
    )


def trusted_patterns(places: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns (pattern, score) that mostly stand before known identifiers.

    ``places`` has pattern, instance, known. In each round patterns are scored by
    the mean score of their different instances, and instances that aren't known
    by the chance that not all of their trusted patterns are wrong.
    """
    edges = places.groupBy("pattern", "instance").agg(F.max("known").alias("known"))
    edges = kept(edges.withColumn("score", F.col("known").cast("double")), "identifier-graph")
    for turn in range(rounds):
        patterns = edges.groupBy("pattern").agg(F.avg("score").alias("quality"), F.count(F.lit(1)).alias("n"))
        patterns = kept(patterns.filter((F.col("n") >= INSTANCES) & (F.col("quality") >= TRUSTED)), "identifier-patterns")
        if turn + 1 < rounds:
            wrong = F.exp(F.sum(F.log(F.greatest(1 - F.coalesce("quality", F.lit(0.0)), F.lit(1e-6)))))
            found = edges.filter("not known").join(patterns, "pattern").groupBy("instance").agg((1 - wrong).alias("found"))
            edges = edges.select("pattern", "instance", "known").join(found, "instance", "left")
            score = F.when(F.col("known"), 1.0).otherwise(F.coalesce("found", F.lit(0.0)))
            edges = kept(edges.select("pattern", "instance", "known", score.alias("score")), "identifier-graph")
    return patterns.select("pattern", F.col("quality").alias("score"))


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, text_id, base, found) for every row; base and found are arrays of (start, end, kind).

    Places count characters (code points), the end is exclusive. Null and empty
    texts have no spans. Found spans never touch base ones.
    """
    scanned = kept(find_candidates(docs), "identifier-places")
    places = scanned.select("text_id", F.inline("places")).withColumn("pattern", F.explode("patterns")).drop("patterns")
    good = trusted_patterns(places)
    new = places.filter("not known").join(broadcast_if_small(good), "pattern")
    span = F.struct("start", "end", F.lit(FOUND).alias("kind"))
    found = kept(new.groupBy("text_id").agg(F.array_sort(F.collect_set(span)).alias("found")), "identifiers-found")
    none = F.array().cast("array<struct<start int, end int, kind string>>")
    return scanned.join(broadcast_if_small(found, array="found"), "text_id", "left").select(
        "doc_id", "text_id", "base", F.coalesce("found", none).alias("found")
    )


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in angle brackets, such as <email>.

    Of identifiers that overlap, the first and longest names the whole stretch.
    A column ``n_chars`` is brought up to date. Null texts stay null.
    """
    found = personal_spans(docs).filter(F.size("found") > 0).select("text_id", "found").groupBy("text_id").agg(F.first("found").alias("found"))
    text_id, spans = new_name(docs, "_text_id"), new_name(docs, "_found")
    found = broadcast_if_small(kept(found, "identifiers"), array="found").withColumnsRenamed({"text_id": text_id, "found": spans})

    @F.pandas_udf("string")
    def mask(texts: pd.Series, found: pd.Series) -> pd.Series:
        def one(text, more):
            if text is None:
                return None
            spans = base_spans(text) + [(s["start"], s["end"], s["kind"]) for s in (more if more is not None else [])]
            out, at = [], 0
            for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
                if start >= at:
                    out += [text[at:start], f"<{kind}>"]
                at = max(at, end)
            return "".join([*out, text[at:]]) if spans else text

        return pd.Series([one(*row) for row in zip(texts, found)], dtype=object)

    clean = docs.join(found, F.xxhash64("text") == F.col(text_id), "left").withColumn("text", mask("text", spans))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(*docs.columns)


def identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: numbers by kind, and all places."""
    spans = personal_spans(read(spark, data_dir, "documents"))
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    joined = lambda column: F.array_join(F.transform(column, text), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    everything = F.array_sort(
        F.concat("base", "found"), lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)
    )
    return spans.select(
        "doc_id",
        *map(number, KINDS),
        F.sha2(joined("base"), 256).alias("base_sha256"),
        joined(everything).alias("spans"),
        F.size("found").cast("long").alias("n_context"),
    )
