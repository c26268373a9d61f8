"""Packed sequences: every token once, no padding, even cost."""

from __future__ import annotations

import os
import sys
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

sys.path.insert(0, str(Path(__file__).parent))
from rows import documents, made_up_text, odd_texts

from orderlens.llm import packing


def letters():
    """An encoder that makes each character a token."""
    return lambda: lambda text: np.array([ord(c) % 5000 for c in text], "<u4")


def check(found, texts, longest):
    """``found`` holds every text's letters once, in full or power-of-two sequences without gaps."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length * 4 == len(r.ids)
    assert set(docs) == set(range(len(texts)))
    for i, text in enumerate(texts):
        pieces = sorted(docs[i], key=lambda r: r.start)
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
        ids = np.frombuffer(b"".join(p.ids for p in pieces), "<u4").tolist()
        assert ids == [*letters()()(text or "").tolist(), 0] and {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in sequences.values():
        total = 0
        for offset, length in sorted(pieces):
            assert offset == total
            total += length
        assert total == longest or (total < longest and total & (total - 1) == 0)


@pytest.mark.parametrize("pool", [300, 1 << 20])
def test_every_token_is_packed_once(spark, pool):
    texts = [*odd_texts(), *[made_up_text(i, i % 40) for i in range(200)]]
    found = packing.packed(documents(spark, texts), letters(), longest=64, pool_tokens=pool).collect()
    check(found, texts, 64)


def test_repeated_and_no_rows(spark):
    docs = documents(spark, ["ab", None])
    assert packing.packed(docs.union(docs), letters()).groupBy("doc_id").sum("length").orderBy("doc_id").collect() == [(0, 6), (1, 2)]
    assert packing.packed(docs.limit(0), letters()).count() == 0


def test_cheapest_sequence_first_evens_out_cost():
    """Against filling one sequence after the other with the longest piece that fits."""
    lengths = np.random.default_rng(1).integers(1, 700, 3000)
    count = lengths.sum() // 1024
    placed, left = packing.deal([packing.Piece(i, 0, np.zeros(n, "<u4"), n) for i, n in enumerate(lengths)], np.full(count, 1024))
    costs, tight = np.zeros(count), np.zeros(count)
    for sequence, _, piece in placed:
        costs[sequence] += packing.cost(len(piece.ids))
    assert sum(len(p.ids) for p in left) == lengths.sum() % 1024
    rest = sorted(lengths)
    for i in range(count):
        room = 1024
        while room and rest:
            n = rest.pop(max(0, int(np.searchsorted(rest, room, "right")) - 1))
            tight[i] += packing.cost(min(n, room))
            if n > room:
                rest.insert(int(np.searchsorted(rest, n - room)), n - room)
            room -= min(n, room)
    assert costs.std() < 0.8 * tight.std() and costs.max() <= tight.max()
    assert len(placed) < 1.4 * len(lengths)  # most pieces stay whole


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_ids_are_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, plain = packing.encoder(path)(), Tokenizer.from_file(path)
    # Texts made up for the test: runs without a break, control strings, several scripts.
    for text in [*odd_texts(), "<|endoftext|>a <|endoftext|>", " " * 3000 + "b\n\n  c", "don't WE'LL 12½ 你好 \x85", "x" * 999]:
        assert encode(text or "").tolist() == plain.encode(text or "", add_special_tokens=False).ids
