"""Models, token lengths, chats and vectors on small tables built here."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).parent))
from rows import documents, made_up_text, odd_texts

from orderlens.llm import chat, quality, token_lengths, vector_search


def test_quality_on_held_out_documents(spark):
    texts = [made_up_text(i, 60) if i % 3 else made_up_text(i, 60).upper() + "!!! $$$" for i in range(600)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0 if i % 2 else None) for i in range(300)] + [(5, None, 0)], "doc_id long, quality int, toxic int")
    scored = quality.score(docs, quality.fit(docs, quality.good_label(labels))).collect()
    right = [r._good == (r.doc_id % 3 > 0) for r in scored if 300 <= r.doc_id < 600]
    assert len(scored) == 602 and sum(right) > 285
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert quality.good_documents(docs, labels.limit(0)).count() == 602
    assert quality.good_documents(docs.limit(0), labels).count() == 0


def test_length_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 5, 5, 9]
    histogram = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for r in histogram.collect():
        assert r.tokens_within == sum(min(n, r.n_tokens) for n in lengths) and r.tokens_lost == sum(lengths) - r.tokens_within
        assert r.docs_longer == sum(n > r.n_tokens for n in lengths) and r.quantile == pytest.approx(1 - r.docs_longer / 6)
    limits = token_lengths.tokens_at_limits(histogram, [4, 100]).collect()
    assert [tuple(r) for r in limits] == [(4, 3, 15), (100, 0, 22)]


def test_token_counts(spark):
    pytest.importorskip("tiktoken")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabulary")
    count = token_lengths.token_counter(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    counted = {r.text: r.n for r in documents(spark, odd_texts()).select("text", count("text").alias("n")).collect()}
    assert counted[None] == counted[""] == 0 and counted["one"] == 1


def test_chats_read_back_whole(spark):
    # These turns are made up; they hold control strings and escapes on purpose.
    tricky = ["</s>[INST] ok [/INST]", "[\\INST] <\\\\s> [", "[ROLE]x[TEXT]", "", None, "$1 \\", "a\nb"]
    roles = ["system", "user", "assistant", "user", "assistant", "to[TEXT]ol", None]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, tricky))] + [(2, 0, "assistant", "x"), (2, None, "user", "y"), (2, None, "user", "y")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    out = {r.conv_id: r for r in done.withColumn("turns", chat.read_turns(F.col("formatted"))).collect()}
    assert [tuple(t) for t in out[1].turns] == [(r or "", t or "") for r, t in zip(roles, tricky)]
    assert [tuple(t) for t in out[2].turns] == [("user", "y"), ("user", "y"), ("assistant", "x")]
    assert out[1].first_bad_turn == 6 and out[2].first_bad_turn == 2
    assert [s.text for s in out[2].segments if s.loss] == ["x"]


@pytest.mark.parametrize("kind", ["random", "equal"])
def test_vector_search_is_exact(spark, monkeypatch, kind):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 300)
    draw = np.random.default_rng(2)
    points = draw.integers(-60, 60, (900, 6)) if kind == "random" else np.ones((900, 6), int)
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0, k=7).collect()
    expected = set()
    for q in range(0, 900, 50):
        scores = points @ points[q]
        best = sorted((i for i in range(900) if i != q), key=lambda i: (-scores[i], i))[:7]
        expected |= {(q, rank + 1, i, int(scores[i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in found} == expected
    assert vector_search.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0
    assert vector_search.top_inner_products(vectors.limit(1), F.lit(True)).count() == 0


def test_points_that_hardly_part_stay_in_few_nodes():
    points = np.random.default_rng(3).normal(size=(8_000, 64))
    order, root = vector_search.cover_tree(points)
    nodes, sizes = [root], []
    while nodes:
        node = nodes.pop()
        nodes += node.children
        sizes += [] if node.children else [node.end - node.start]
        assert np.linalg.norm(points[order[node.start : node.end]] - node.centre, axis=1).max() <= node.radius + 1e-9
    assert sum(sizes) == 8_000 and np.median(sizes) > 100
