"""Pack tokenized documents into training sequences of even cost, without padding.

A document longer than a sequence is cut into whole sequences and a rest. Rests are
pooled, about a million tokens at a time, and dealt in order of length: each goes to
the sequence that is cheapest so far and has room for it. The cost of a piece grows
with its length and, for attention, with the square of its length, so sequences made
of long pieces get fewer neighbours that are long too. A piece that fits nowhere whole
is cut to fill the cheapest open sequence. Every task packs what it reads, so nothing
is shuffled, and no document has to fit anywhere.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.hashing import WHITE
from orderlens.llm.tables import kept, read
from orderlens.llm.token_lengths import PIECES

SEQUENCE_TOKENS = 1024
POOL_TOKENS = 1 << 20
# Attention costs as much as the rest of a layer at about six times the model's width in tokens.
EVEN_COST_TOKENS = 6 * 4096
# Sequences of one task are numbered from its partition's multiple of this.
SEQUENCES_PER_TASK = 1 << 40
SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Byte-pair merging takes the square of a run's length in the fast library, so longer runs go to the other.
LONG_RUN = 1000

Encoder = Callable[[str], np.ndarray]


@dataclass
class Piece:
    """Tokens ``start`` and on of the document in row ``row``."""

    row: int
    start: int
    ids: np.ndarray
    doc_tokens: int


def has_long_run(text: str) -> bool:
    """Whether more than ``LONG_RUN`` bytes follow each other without a change to or from white space."""
    white = WHITE[np.frombuffer(text.encode(), np.uint8)]
    changes = np.flatnonzero(white[1:] != white[:-1])
    return len(white) > LONG_RUN and int(np.diff(changes, prepend=-1, append=len(white) - 1).max()) > LONG_RUN


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """Made once for each Python worker, which runs many tasks."""
    import tiktoken
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    slow = Tokenizer.from_str(definition)
    special = {t.content: i for i, t in slow.get_added_tokens_decoder().items()}
    # Such files write each byte as a printable character: those that print stand for themselves, the others follow from 256 on.
    prints = {ord(c) for c in ByteLevel.alphabet() if ord(c) < 256}
    others = (b for b in range(256) if b not in prints)
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = slow.get_vocab(with_added_tokens=False)
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    fast = tiktoken.Encoding("byte_pairs", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        if has_long_run(text):
            return np.array(slow.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(fast.encode(text, allowed_special="all"), "<u4")

    return encode


def encoder(tokenizer_file: str) -> Callable[[], Encoder]:
    """Makes a function from a text to its token ids, to be called in each task.

    The byte-level vocabulary (under 2 MB) is read here and sent along. Texts without
    very long runs go through the faster of two libraries that give the same ids.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    return lambda: _encoder(definition)


def cost(tokens: np.ndarray | int) -> np.ndarray | float:
    """What a piece costs: linear in its length, plus its attention."""
    return tokens + tokens * tokens / EVEN_COST_TOKENS


def deal(pieces: list[Piece], room: np.ndarray) -> tuple[list[tuple[int, int, Piece]], list[Piece]]:
    """(sequence, offset, piece) for pieces put into sequences with this much ``room``, and what is left over."""
    size, spent = room.copy(), np.zeros(len(room))
    placed, left = [], []
    for piece in sorted(pieces, key=lambda p: -len(p.ids)):
        while piece is not None:
            n = len(piece.ids)
            fits = np.where(room >= n, spent, np.inf)
            at = int(fits.argmin()) if len(fits) else -1
            if at < 0 or fits[at] == np.inf:
                at = int(np.where(room > 0, spent, np.inf).argmin()) if room.any() else -1
            if at < 0:
                left.append(piece)
                break
            n = min(n, int(room[at]))
            placed.append((at, int(size[at] - room[at]), Piece(piece.row, piece.start, piece.ids[:n], piece.doc_tokens)))
            room[at] -= n
            spent[at] += cost(n)
            rest = piece.ids[n:]
            piece = Piece(piece.row, piece.start + n, rest, piece.doc_tokens) if len(rest) else None
    return placed, left


def last_sequences(tokens: int, longest: int) -> np.ndarray:
    """Sizes of sequences that hold exactly so many tokens: the longest, then falling powers of two."""
    rest = tokens % longest
    return np.array([longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1], np.int64)


def packed(
    docs: DataFrame, encode: Callable[[], Encoder], end_id: int = 0, longest: int = SEQUENCE_TOKENS, pool_tokens: int = POOL_TOKENS
) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): every piece of every document.

    ``docs`` has doc_id and text; other columns are left out. Each document is followed
    by ``end_id``, so a null or empty text is one token long. ``ids`` holds the piece's
    tokens as little-endian 32-bit numbers. Sequences are full; only the last tokens of a
    task go to shorter ones, whose lengths are powers of two. Repeated rows are packed
    each. Another split of the input gives other sequences, as good.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = encode()
        number = TaskContext.get().partitionId() * SEQUENCES_PER_TASK
        doc_ids: list = []
        pool: list[Piece] = []
        pooled, kind = 0, None

        def rows(placed: list[tuple[int, int, Piece]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc_ids[p.row] for _, _, p in placed], kind),
                "start": pa.array([p.start for _, _, p in placed], pa.int64()),
                "length": pa.array([len(p.ids) for _, _, p in placed], pa.int64()),
                "ids": pa.array([p.ids.tobytes() for _, _, p in placed], pa.binary()),
                "doc_tokens": pa.array([p.doc_tokens for _, _, p in placed], pa.int64()),
                "sequence_id": pa.array([number + s for s, _, _ in placed], pa.int64()),
                "offset": pa.array([o for _, o, _ in placed], pa.int64()),
            })

        for batch in batches:
            kind = batch.column("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(to_ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                row, whole = len(doc_ids), len(ids) // longest
                doc_ids.append(doc_id)
                # Whole sequences go out at once, so that a very long document is not held twice.
                for first in range(0, whole, 1000):
                    n = min(1000, whole - first)
                    cuts = [(first + i) * longest for i in range(n)]
                    yield rows([(i, 0, Piece(row, c, ids[c : c + longest], len(ids))) for i, c in enumerate(cuts)])
                    number += n
                if len(ids) % longest:
                    pool.append(Piece(row, whole * longest, ids[whole * longest :].copy(), len(ids)))
                    pooled += len(ids) % longest
                if pooled >= pool_tokens:
                    placed, pool = deal(pool, np.full(pooled // longest, longest))
                    yield rows(placed)
                    number += pooled // longest
                    pooled %= longest
                    doc_ids = [doc_ids[p.row] for p in pool]
                    pool = [Piece(i, p.start, p.ids, p.doc_tokens) for i, p in enumerate(pool)]
        if pool:
            yield rows(deal(pool, last_sequences(pooled, longest))[0])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(pack, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of 1,024 tokens, with a checksum of each piece's tokens.

    ``tokenizer_file`` defaults to the 50k vocabulary in the folder that TOKENIZER_DIR names.
    """
    encode = encoder(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packed(read(spark, data_dir, "documents"), encode)
    checked = F.crc32("ids").alias("ids_crc32")
    return kept(pieces.select("doc_id", "start", "length", checked, "doc_tokens", "sequence_id", "offset"), "packed-pieces")
