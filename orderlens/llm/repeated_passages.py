"""Remove every byte that lies in a passage of 200 bytes found more than once.

A suffix sort of all texts would show every repeated passage, but it has one
suffix for each byte. Here only suffixes that can share 200 bytes with another
are sorted. The smallest 50-byte gram of a passage, by hash, is its anchor; equal
passages have equal anchors at equal places. Anchors stand about every 76 bytes:

1. Anchors of all texts are grouped by gram. A passage around a gram that occurs
   once is not repeated. If the whole stretch of passages that share an anchor
   occurs twice, all of them are repeated.
2. Where stretches around one gram differ, they are read from the texts and
   their suffixes are sorted by the hash of 200 bytes, a difference of prefix
   hashes. Neighbours with equal hashes are compared byte by byte, and count as
   repeated if they agree. Where very many stretches differ around one gram, as at
   the edge of a passage that many texts share, their passages are counted by a
   128-bit digest over all tasks instead.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.joins import join_by_key
from orderlens.llm.hashing import BASE, BYTE_VALUES, INVERSE, SLICE_BYTES, mixed, powers, slices
from orderlens.llm.tables import broadcast_if_small, kept, read

PASSAGE = 200
GRAM = 50
# Different stretches around one gram that a single task compares, about 3 MB.
STRETCHES = 10_000
# Low bits of a gram's sort key hold its place, so that the first of equal grams is the anchor.
PLACE = np.uint64((1 << 28) - 1)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums whose differences, shifted by ``span_hashes``, are the hashes of all spans."""
    return np.cumsum(np.concatenate([np.zeros(1, np.uint64), BYTE_VALUES[data] * powers(BASE, len(data))[:-1]]))


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * powers(INVERSE, len(sums) - 1)[start])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int = PASSAGE, gram: int = GRAM):
    """Stretches of passages with one anchor: hash of the anchor, hash of the stretch, first and last passage start."""
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros((2, 0), np.uint64), np.zeros((2, 0), np.int64)
    sums = prefix_hashes(data)
    places = np.arange(len(data) - gram + 1)
    grams = span_hashes(sums, places, places + gram)
    width = length - gram + 1
    keys = np.full(-(-len(grams) // width) * width, ~np.uint64(0))
    keys[: len(grams)] = (grams & ~PLACE) | places.astype(np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & PLACE).astype(np.int64)

    fits = np.diff(offsets) >= length
    inside = np.zeros(len(data) + 1, np.int8)
    inside[offsets[:-1][fits]] += 1
    inside[offsets[1:][fits] - length + 1] -= 1
    start = np.flatnonzero(np.cumsum(inside[:n], dtype=np.int8))
    anchor = anchor[start]
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
    first = start[new]
    last = start[np.append(np.flatnonzero(new)[1:], len(start)) - 1] if len(start) else first
    return np.stack([grams[anchor[new]], span_hashes(sums, first, last + length)]), np.stack([first, last])


def find_stretches(texts: DataFrame) -> DataFrame:
    """(gram, stretch, text_id, first, last, n): stretches of each text, n times for n copies of the text."""

    def find(batches):
        for batch in batches:
            for row, n, data, offsets in slices(batch.column("text")):
                ids = batch.column("text_id").slice(row, n).to_numpy()
                _, rows, copies = np.unique(ids, return_index=True, return_counts=True)
                times = np.zeros(n, np.int64)
                times[rows] = copies
                hashes, places = stretches(data, offsets)
                row_of = np.searchsorted(offsets, places[0], "right") - 1
                use = times[row_of] > 0
                hashes, places, row_of = hashes[:, use].view(np.int64), places[:, use], row_of[use]
                places = (places - offsets[row_of]).astype(np.int32)
                columns = [hashes[0], hashes[1], ids[row_of], places[0], places[1], times[row_of]]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["gram", "stretch", "text_id", "first", "last", "n"])

    return texts.mapInArrow(find, "gram long, stretch long, text_id long, first int, last int, n long")


def _read_stretches(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted stretches, read from the texts."""
    wanted = kept(
        wanted.groupBy("text_id").agg(F.collect_list(F.struct("gram", "stretch", "first", "last", "n")).alias("wanted")), "wanted-stretches"
    )

    def cut(batches):
        for batch in batches:
            rows = []
            for text_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("text_id", "text", "wanted"))):
                data = text.encode()
                for s in spans:
                    rows.append((s["gram"], s["stretch"], text_id, s["first"], s["n"], data[s["first"] : s["last"] + PASSAGE]))
                if len(rows) > 20_000:
                    yield _batch(rows)
                    rows = []
            if rows:
                yield _batch(rows)

    def _batch(rows):
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
        names = ["gram", "stretch", "text_id", "first", "n", "data"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    found = texts.join(broadcast_if_small(wanted, array="wanted"), "text_id").select("text_id", "text", "wanted")
    return found.mapInArrow(cut, "gram long, stretch long, text_id long, first int, n long, data binary")


def repeated_starts(parts: list[bytes], length: int = PASSAGE) -> list[np.ndarray]:
    """For each part, which of its passages occur in another part, or again in the same."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    counts = np.array([len(p) - length + 1 for p in parts])
    edges = np.cumsum([0, *map(len, parts)])[:-1]
    ends = np.cumsum(counts)
    start = np.arange(ends[-1]) + np.repeat(edges - (ends - counts), counts)
    hashes = span_hashes(prefix_hashes(data), start, start + length)
    order = np.argsort(hashes, kind="stable")
    pairs = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    repeated = np.zeros(len(start), bool)
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for some in np.array_split(pairs, len(pairs) // 10_000 + 1):
        a, b = order[some], order[some + 1]
        same = (windows[start[a]] == windows[start[b]]).all(axis=1)
        repeated[a[same]] = repeated[b[same]] = True
    return np.split(repeated, ends[:-1])


def _compare_stretches(parts: DataFrame) -> DataFrame:
    """(text_id, first, last): runs of repeated passages in stretches that occur once as a whole."""

    def compare(batches):
        held, size = [], 0

        def runs():
            spans = {}
            for row in held:
                spans.setdefault(row[1], row)  # copies of a text bring the same stretch again
            rows = list(spans.values())
            out = []
            for row, found in zip(rows, repeated_starts([r[5] for r in rows])):
                if row[4] == 1 and found.any():
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
                    out += [(row[2], row[3] + a, row[3] + b - 1) for a, b in turns.reshape(-1, 2).tolist()]
            types = [pa.int64(), pa.int32(), pa.int32()]
            columns = list(zip(*out)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["text_id", "first", "last"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and size > SLICE_BYTES // 2 and row[0] != held[-1][0]:
                    yield runs()
                    held, size = [], 0
                held.append(row)
                size += len(row[5])
        if held:
            yield runs()

    return parts.repartition("gram").sortWithinPartitions("gram").mapInArrow(compare, "text_id long, first int, last int")


def _count_passages(parts: DataFrame) -> DataFrame:
    """What ``_compare_stretches`` finds, for grams with more stretches than one task can hold."""

    def digests(batches):
        for batch in batches:
            for text_id, first, n, data in zip(*(batch.column(c).to_pylist() for c in ("text_id", "first", "n", "data"))):
                found = [blake2b(data[i : i + PASSAGE], digest_size=16).digest() for i in range(len(data) - PASSAGE + 1)]
                size = len(found)
                columns = [pa.array(found, pa.binary()), pa.array(np.full(size, text_id)), pa.array(np.arange(first, first + size, dtype=np.int32)), pa.array(np.full(size, n == 1))]
                yield pa.RecordBatch.from_arrays(columns, ["passage", "text_id", "start", "single"])

    starts = kept(parts.mapInArrow(digests, "passage binary, text_id long, start int, single boolean"), "passage-starts")
    repeated = kept(starts.groupBy("passage").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "passages-repeated")
    found = join_by_key(starts.filter("single"), repeated.select("passage"), "passage", repeated)
    # Starts in a row make one run: their distance from their rank is the same.
    run = F.col("start") - F.row_number().over(Window.partitionBy("text_id").orderBy("start"))
    runs = found.withColumn("run", run).groupBy("text_id", "run").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    return runs.select("text_id", "first", "last")


def covered_runs(spans: pa.ListArray) -> pa.ListArray:
    """The byte runs that passages starting from first to last cover, merged in each row: start, end, start, end, ..."""
    row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
    first, last = (spans.flatten().field(c).to_numpy().astype(np.int64) for c in ("first", "last"))
    # Rows are laid one after the other, too far apart to touch.
    start, end = (row << 32) + first, (row << 32) + last + PASSAGE
    order = np.argsort(start)
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = start[1:] > end[:-1]
    closes = np.append(new[1:], True)[: len(start)]
    edges = np.stack([start[new], end[closes]], axis=1).ravel()
    offsets = np.searchsorted(edges >> 32, np.arange(len(spans) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(edges & 0xFFFFFFFF, pa.int32()))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(text_id, edges): the byte runs of each text that repeated passages cover, as start, end, start, end, ...

    A long passage has a stretch every 76 bytes, but is one run: what is sent to the texts stays small.
    """

    def merge(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), covered_runs(batch.column("spans"))], ["text_id", "edges"])

    return repeated_spans(texts).mapInArrow(merge, "text_id long, edges array<int>")


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_id, spans): starts of repeated passages of each text, as an array of (first, last)."""
    gram, stretch = Window.partitionBy("gram"), Window.partitionBy("gram", "stretch")
    found = (
        find_stretches(texts)
        .withColumn("differ", F.min("stretch").over(gram) != F.max("stretch").over(gram))
        .withColumn("n", F.sum("n").over(stretch))
        .filter("differ or n > 1")
        .withColumn("place", F.row_number().over(stretch.orderBy("text_id", "first")))
    )
    found = kept(found, "repeated-grams")
    wanted = found.filter("differ and place = 1")
    many = kept(wanted.groupBy("gram").count().filter(F.col("count") > STRETCHES).select("gram"), "common-grams")
    few = _read_stretches(texts, wanted.join(F.broadcast(many), "gram", "left_anti"))
    spans = found.filter("n > 1").select("text_id", "first", "last").union(_compare_stretches(few))
    if not many.isEmpty():
        spans = spans.union(_count_passages(_read_stretches(texts, wanted.join(F.broadcast(many), "gram", "left_semi"))))
    return spans.groupBy("text_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; kept holds the bytes that stay.

    Null texts count as empty. Copies of a text of 200 bytes or more lose
    everything, shorter ones nothing. What stays need not be valid UTF-8, since a
    repeated passage can begin or end inside a character.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    runs = kept(repeated_runs(texts.select("text_id", "text")), "repeated-runs")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, edges in zip(batch.column("text").to_pylist(), batch.column("edges").to_pylist()):
                data = text.encode()
                edges = [0, *(edges or []), len(data)]
                left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((len(data), len(data) - len(left), len(edges) // 2 - 1, left))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(broadcast_if_small(runs, array="edges"), "text_id", "left").select("doc_id", "text", "edges")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every text in ``documents`` without its repeated passages, as a digest."""
    cut = without_repeats(read(spark, data_dir, "documents"))
    digests = cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    # Written here, so that Python gets whole texts in small batches.
    return kept(digests, "passage-digests")
