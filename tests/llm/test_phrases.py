"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import random
import re
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from rows import odd_texts

from orderlens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, count int"


def plain_counts(docs, longest=3):
    """Counter of phrases, and the number of words, of each language."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def plain_collocations(docs, least=10, best=2000):
    counts, totals = plain_counts(docs)
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if " " in p and a >= least}
        inside = defaultdict(int)
        for p, a in found.items():
            words = p.split(" ")
            for part in {" ".join(words[i:j]) for i in range(len(words)) for j in range(i + 1, len(words) + 1)} - {p}:
                inside[part] = max(inside[part], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] >= 50 * a:
                continue
            words = p.split(" ")
            cuts = [(f[" ".join(words[:k])], f[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.append((-score, -a, p.encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(rows)


def made_up_documents(n):
    """Texts over few words, so that many phrases repeat, with breaks and odd characters between them."""
    draw = random.Random(n)
    words = ["The", "the", "é", "É", "new york", "new york city", "hot", "dog", "a", "b\x85c", "x y", "\x1f", "z" * 300, "\x00"]
    between = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?!", "\x0b"]
    docs = [("".join(w for _ in range(draw.randint(0, 60)) for w in (draw.choice(words), draw.choice(between))), draw.choice(["en", "de", None, "und"])) for _ in range(n)]
    return docs + [(t, "xx") for t in odd_texts()] + docs[:20]


@pytest.fixture(scope="module")
def docs():
    return made_up_documents(300)


@pytest.mark.parametrize("shard", [500, 1 << 20])
def test_matches_plain_counting(spark, docs, shard):
    df = spark.createDataFrame([(i, t, lang, "x", -1) for i, (t, lang) in enumerate(docs)], SCHEMA).repartition(3)
    frequent = phrases.frequent_phrases(df, shard_words=shard)
    counts, totals = plain_counts(docs)
    expected = {(lang, p, p.count(" ") + 1, a) for lang, f in counts.items() for p, a in f.items() if a >= 10}
    assert {tuple(r) for r in frequent.filter("n_words > 0").collect()} == expected
    found = phrases.collocations(frequent).collect()
    assert sorted(map(tuple, found)) == plain_collocations(docs)
    top = phrases.collocations(frequent, best=3).collect()
    assert sorted(map(tuple, top)) == plain_collocations(docs, best=3)


def test_no_documents(spark):
    df = spark.createDataFrame([(1, None, None, "x", 0)], SCHEMA)
    assert phrases.collocations(phrases.frequent_phrases(df)).count() == 0
    assert phrases.collocations(phrases.frequent_phrases(df.limit(0))).count() == 0


def test_large_counts_score_exactly(spark):
    a, l, r = 3_000_000_001, 3_000_000_007, 4_000_000_009
    rows = [("en", "a b", 2, a), ("en", "a", 1, l), ("en", "b", 1, r), ("en", "", 0, 9_000_000_000)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, phrase string, n_words int, count long")).collect()
    assert [tuple(x) for x in found] == [("en", 1, "a b", a, l, r, 9_000_000_000, 1000000 * a * a // (l * r))]


def test_intervals_of_both_orders_agree():
    ids = np.random.default_rng(2).integers(0, 4, 500)
    index = phrases.PhraseIndex(ids, 4)
    found = index.single_words()
    for left in (True, False, True):
        found = index.extended(found, left)
    expected = Counter(tuple(ids[i : i + 4]) for i in range(len(ids) - 3) if ids[i : i + 4].all())
    assert dict(zip(map(tuple, found["words"]), found["count"])) == expected
