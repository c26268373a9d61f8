"""Document operators against brute-force versions on small odd tables."""

from __future__ import annotations

import hashlib
import re
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from rows import documents, made_up_text, odd_texts

from orderlens.llm import decontamination, mixing, personal_data, repeated_passages, tables


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_leaks_without_an_id_are_reported(spark):
    leak = made_up_text(40, 30)
    docs = spark.createDataFrame([(None, leak), (1, made_up_text(41, 30))], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(5, leak)], "item_id long, text string"))
    assert {(r.doc_id, r.n_hit, r.n_items, r.contaminated) for r in found.collect()} == {(None, 30, 1, True), (1, 0, 0, False)}


@pytest.mark.parametrize("stretches", [1, 10_000])
def test_repeated_passages_match_every_window(spark, monkeypatch, stretches):
    monkeypatch.setattr(repeated_passages, "STRETCHES", stretches)
    texts = odd_texts() + ["x" + made_up_text(1, 120)[50:300] + "é tail"]
    data = [(t or "").encode() for t in texts]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    expected = {}
    for doc_id, b in enumerate(data):
        gone = set()
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone.update(range(i, i + 200))
        expected[doc_id] = (len(b), len(gone), sum(i - 1 not in gone for i in gone), bytes(x for i, x in enumerate(b) if i not in gone))
    found = repeated_passages.without_repeats(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def test_a_long_repeated_passage_is_one_run(spark):
    part = made_up_text(60, 900)
    texts = documents(spark, [f"{part} {made_up_text(i, 50)}" for i in range(2)]).select("text", F.xxhash64("text").alias("text_id"))
    runs = [r.edges for r in repeated_passages.repeated_runs(texts).collect()]
    assert len(runs) == 2 and all(len(edges) == 2 and edges[0] == 0 and edges[1] > len(part) for edges in runs)


def test_long_arrays_are_not_broadcast(spark):
    spans = spark.createDataFrame([(1, list(range(20))), (2, None)], "text_id long, spans array<int>")
    assert tables.broadcast_if_small(spans, 21, array="spans") is spans
    assert tables.broadcast_if_small(spans, 22, array="spans") is not spans


def test_benchmark_windows_match_a_scan(spark):
    item, short = made_up_text(20, 25), made_up_text(21, 4)
    texts = [*odd_texts(), "intro " + " ".join(item.split()[3:15]).upper() + " end", f"{short}; {short}", made_up_text(20, 9)]
    items = spark.createDataFrame([(10, item), (9, short), (8, None), (7, "?!"), (6, item)], "item_id long, text string")
    windows = {}
    for item_id, text in ((10, item), (9, short), (6, item)):
        words = text.split()
        for i in range(max(1, len(words) - 9)):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item_id))
    expected = {}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        hit, ids = set(), set()
        for window, its in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    ids |= its
        expected[doc_id] = (len(words), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(hit))
    docs = documents(spark, texts)
    found = decontamination.contamination(docs, items).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    clean = decontamination.without_benchmark(docs, items)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, e in expected.items() if not e[-1]}


# The addresses and numbers below are made up for the tests.
def test_personal_data_by_form():
    text = "mail a.b+c@mail.example.org, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, not 4111 1111 1111 1112, +1 (555) 010-2030"
    kinds = [(text[a:b], kind) for a, b, kind in personal_data.base_spans(text)]
    assert kinds == [("a.b+c@mail.example.org", "email"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-2030", "phone")]
    assert personal_data.base_spans("é" * 50_000 + "a" * 200_000 + "@") == []


def test_contexts_find_more_identifiers(spark):
    texts = [f"{made_up_text(i, 9)} please call me +1 555 010 20{i:02d} soon" for i in range(12)]
    texts += ["é please call me 555-0199 today", "order number 20240117 is late", None, ""]
    docs = documents(spark, texts)
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert masked[12] == "é please call me <context> today" and masked[13] == texts[13]
    assert masked[0].endswith("call me <phone> soon") and masked[14] is None and masked[15] == ""


def test_short_labels_and_whole_tokens_are_found(spark):
    # The numbers and the account below are made up for the test.
    texts = [f"{made_up_text(i, 9)}. Phone: +1 555 010 20{i:02d}, {made_up_text(i + 50, 5)}" for i in range(12)]
    texts += ["Phone: 555-0199", "odd words. Phone: 555-0198 x", "Phone: f3ef4d77ab", "order number 20240117 is late"]
    masked = {r.doc_id: r.text for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert [masked[i] for i in range(12, 16)] == ["Phone: <context>", "odd words. Phone: <context> x", "Phone: <context>", texts[15]]
    assert list(personal_data.other_tokens("a" * 200_000 + " 1" + "(a" * 100_000, [])) == []


def test_mix_reaches_targets(spark):
    docs = documents(spark, [made_up_text(i, 5 + i % 40) if i % 50 else None for i in range(900)])
    drawn = mixing.draw_copies(docs, mixing.n_words(F.col("text"))).collect()
    assert len(drawn) == 900
    sizes, targets, taken = Counter(), {}, Counter()
    for r in drawn:
        assert r._mix_size == len((r.text or "").split()) and 0 <= r._mix_copies <= 2
        sizes[r.source] += r._mix_size
        targets[r.source] = r._mix_target
        taken[r.source] += r._mix_copies * r._mix_size
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * sizes[s] and abs(taken[s] - targets[s]) < 100 for s in sizes)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == [*docs.columns, "copy_no"]
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: r._mix_copies for r in drawn if r._mix_copies})
