"""Quality classifier trained by co-training on two views of a document.

One classifier sees the words of a text, the other its page metadata: source,
language, length and layout. Both start from the labelled documents. In each
round, either view labels all unlabelled documents it is sure of, and the other
one learns from them as well. Documents held out from training then show how far
each view can be trusted: a small model over both scores gives the probability
that a document is good, and the threshold at which few good ones are lost.

The labelled documents that the classifiers are fitted on are bounded by
``LABELLED``. Unlabelled ones are not: a round is one pass of Spark over all of
them, which sums the slope of the loss over every document that a view is sure
of. The labelled documents give the curvature to go with that slope, so a round
needs no second pass, and only one number for each feature reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.hashing import WHITE, slices, word_hashes
from orderlens.llm.tables import read, small_batches

# Labelled documents that the classifiers are fitted on, chosen by a hash of their ids.
LABELLED = 12_000
ROUNDS = 2
# Words are features by the first bits of their hash, so that words without any label count too.
WORD_BITS = 18
# Features in fewer documents teach nothing; of unlabelled documents, in a smaller share.
LEAST_DOCUMENTS, LEAST_SHARE = 5, 0.0005
# A view is sure from this probability on; what it teaches makes up this part of the other's training.
SURE, TAUGHT = 0.97, 0.1
HELD_OUT = 5  # one in so many labelled documents
# Share of good documents that the threshold may reject.
GOOD_LOST = 0.005

BETWEEN = WHITE.copy()
BETWEEN[[ord("."), ord(",")]] = True
# Kinds of bytes whose share describes a page: capitals, digits, signs, line ends.
BYTE_KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "!\"#$%&'()*+-/:;<=>?@[\\]^_`{|}~", "\n"]
# Sources and languages are features by hash, so that new ones need no new model.
NAMES = 256
SIZES = {"words": 1 << WORD_BITS, "page": NAMES + 2 + len(BYTE_KINDS)}
TEACHERS = {"words": "page", "page": "words"}
# Slopes are summed as whole multiples of this, so that the order of the sum doesn't matter.
SLOPE_UNIT = 2.0**-24


@dataclass
class Features:
    """Features of some documents, row after row: their places and values; without values all are 1."""

    counts: np.ndarray
    places: np.ndarray
    values: np.ndarray | None = None

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum of weight times value over the features of each row."""
        out = np.zeros(len(self.counts))
        some = self.counts > 0
        if some.any():
            terms = weights[self.places]
            if self.values is not None:
                terms *= self.values
            out[some] = np.add.reduceat(terms, (np.cumsum(self.counts) - self.counts)[some])
        return out

    def totals(self, rows: np.ndarray, size: int, power: int = 1) -> np.ndarray:
        """Sum of the row's number times value ** power over the rows that have each feature."""
        terms = np.repeat(rows, self.counts)
        if self.values is not None:
            terms = terms * self.values**power
        return np.bincount(self.places, terms, size)


def word_view(texts: pa.Array) -> Features:
    """The distinct words of each text."""
    counts, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for _, n, data, offsets in slices(texts):
        words, found = word_hashes(data, offsets, BETWEEN)
        rows = np.repeat(np.arange(n) << WORD_BITS, found)
        distinct = np.sort(rows + (words >> np.uint64(64 - WORD_BITS)).astype(np.int64))
        distinct = distinct[np.diff(distinct, prepend=-1) > 0]
        counts.append(np.bincount(distinct >> WORD_BITS, minlength=n))
        places.append(distinct & (SIZES["words"] - 1))
    return Features(np.concatenate(counts), np.concatenate(places))


def page_view(batch: pa.RecordBatch) -> Features:
    """Source and language as 0/1 features, then length, line length and shares of byte kinds."""
    parts = []
    for _, _, data, offsets in slices(batch.column("text")):
        size = np.maximum(np.diff(offsets), 1)
        shares = []
        for kind in BYTE_KINDS:
            is_kind = np.zeros(256, np.uint8)
            is_kind[list(kind.encode())] = 1
            total = np.zeros(len(data) + 1, np.int64)
            np.cumsum(is_kind[data], out=total[1:])
            shares.append((total[offsets[1:]] - total[offsets[:-1]]) / size)
        lines = np.log(size / (shares[-1] * size + 1))
        parts.append(np.stack([np.log(size) / 10, lines / 10, *shares], axis=1))
    real = np.concatenate(parts)
    names = [[crc32(f"{column}={v}".encode()) % NAMES for v in batch.column(column).to_pylist()] for column in ("source", "lang")]
    places = np.column_stack([*names, np.broadcast_to(NAMES + np.arange(real.shape[1]), real.shape)])
    values = np.column_stack([np.ones((len(real), 2)), real])
    return Features(np.full(len(real), places.shape[1]), places.ravel().astype(np.int64), values.ravel())


def views(batch: pa.RecordBatch) -> dict[str, Features]:
    return {"words": word_view(batch.column("text")), "page": page_view(batch)}


@dataclass
class Classifier:
    """Logistic regression over sparse features, each measured in its standard deviations."""

    weights: np.ndarray
    bias: float = 0.0
    scale: np.ndarray = field(default=None, repr=False)

    def odds(self, x: Features) -> np.ndarray:
        return x.sums(self.weights * self.scale) + self.bias

    def slope(self, x: Features, label: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Slope of the weighted loss by each feature, and by the bias at the end."""
        error = weight * (_probability(self.odds(x)) - label)
        return np.append(x.totals(error, len(self.weights)), error.sum())

    def measure(self, mean: np.ndarray, square: np.ndarray, used: np.ndarray) -> None:
        """Set the scale of the ``used`` features that have none yet."""
        spread = np.sqrt(np.maximum(square - mean**2, 0))
        self.scale = np.where(used & (self.scale == 0) & (spread > 1e-9), 1 / np.maximum(spread, 1e-2), self.scale)

    def fit(
        self, x: Features, label: np.ndarray, weight: np.ndarray, strength: float, taught: np.ndarray | None = None, steps: int = 60
    ) -> Classifier:
        """Full-batch Adam from the present weights; rows of weight 0 take no part.

        ``taught`` is the slope at the present weights over other documents. They take part
        as if their loss bent like that of ``x``.
        """
        weight = weight / weight.sum()
        scale = np.append(self.scale, 1)
        push = 0 if taught is None else TAUGHT * (taught - self.slope(x, label, weight)) * scale
        theta = np.append(self.weights, self.bias)
        first, second = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, steps + 1):
            slope = self.slope(x, label, weight) * scale + push + strength * np.append(self.weights, 0)
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            theta = theta - 0.1 * (1 - step / (steps + 1)) * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            self.weights, self.bias = theta[:-1], float(theta[-1])
        return self


@dataclass
class QualityModel:
    """What scores a document: both views, and how they are joined."""

    words: Classifier
    page: Classifier
    joined: Classifier
    threshold: float = 0.0

    def odds(self, x: dict[str, Features]) -> dict[str, np.ndarray]:
        return {view: getattr(self, view).odds(x[view]) for view in x}

    def both(self, odds: dict[str, np.ndarray]) -> Features:
        """The log odds of both views as features; no single text can be surer than 20."""
        values = np.clip(np.stack([odds["words"], odds["page"]], axis=1), -20, 20)
        return Features(np.full(len(values), 2), np.tile([0, 1], len(values)), values.ravel())

    def quality(self, batch: pa.RecordBatch) -> np.ndarray:
        return _probability(self.joined.odds(self.both(self.odds(views(batch)))))


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _inputs(docs: DataFrame) -> list[Column]:
    """Text, source and language; columns that are missing count as null."""
    return [(F.col(c) if c in docs.columns else F.lit(None)).cast("string").alias(c) for c in ("text", "source", "lang")]


def _labelled(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """Labels and both views of the labelled documents to learn from."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) / 1e6
    labels = labels.filter("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").cast("double").alias("_label"))
    # The chosen labels are bounded, some 12,000 ids, so all documents can meet them without a shuffle.
    chosen = F.broadcast(labels.filter(draw < LABELLED / max(1, labels.count())))

    def describe(batches):
        for batch in batches:
            if batch.num_rows:
                x = views(batch)
                rows = lambda counts, data: pa.array([data[e - n : e].tobytes() for n, e in zip(counts, np.cumsum(counts))], pa.binary())
                columns = [batch.column("doc_id"), batch.column("_label"), rows(x["words"].counts, x["words"].places.astype(np.int32))]
                columns += [rows(x["page"].counts, data) for data in (x["page"].places.astype(np.int32), x["page"].values)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "label", "words", "places", "values"])

    found = docs.select("doc_id", *_inputs(docs)).join(chosen, "doc_id").select("doc_id", "_label", "text", "source", "lang")
    found = found.mapInArrow(describe, "doc_id long, label double, words binary, places binary, values binary")
    return found.toPandas().sort_values(["doc_id", "words"], ignore_index=True)


def _teach(docs: DataFrame, model: QualityModel, labelled: np.ndarray) -> dict[str, np.ndarray | None]:
    """What either view learns from all unlabelled documents that the other one is sure of.

    That is the mean slope of its loss over them, if there are any. Features that no
    labelled document has get their scale here. ``labelled`` holds the ids to leave out.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model, pa.array(labelled, pa.int64())))

    def sums(batches):
        model, labelled = sent.value
        # One more place at the end: number of rows, and slope by the bias. Another: number of sure rows.
        seen = {view: np.zeros(size + 2) for view, size in SIZES.items()}
        slope = {view: np.zeros(size + 2) for view, size in SIZES.items()}
        for batch in batches:
            batch = batch.filter(pc.invert(pc.is_in(batch.column("doc_id"), value_set=labelled)))
            if not batch.num_rows:
                continue
            x = views(batch)
            odds = model.odds(x)
            for view, teacher in TEACHERS.items():
                good = _probability(odds[teacher])
                sure = ((good >= SURE) | (good <= 1 - SURE)).astype(float)
                every = np.ones(batch.num_rows)
                seen[view][:-2] += x[view].totals(every, SIZES[view])
                seen[view][-2:] += batch.num_rows, sure.sum()
                slope[view][:-1] += getattr(model, view).slope(x[view], good > 0.5, sure)
        for view in SIZES:
            place = np.flatnonzero(seen[view])
            columns = [pa.array([view] * len(place)), pa.array(place)]
            columns += [pa.array(np.rint(v[place] / SLOPE_UNIT).astype(np.int64)) for v in (seen[view], slope[view])]
            yield pa.RecordBatch.from_arrays(columns, ["view", "place", "seen", "slope"])

    parts = docs.select(F.col("doc_id").cast("long"), *_inputs(docs)).mapInArrow(sums, "view string, place long, seen long, slope long")
    # Sums of many documents may pass 64 bits, those of one task don't.
    total = parts.groupBy("view", "place").agg(*(F.sum(F.col(c).cast("decimal(20,0)")).cast("double").alias(c) for c in ("seen", "slope")))
    total = total.toPandas()
    taught = {}
    for view, size in SIZES.items():
        own = total[total["view"] == view]
        seen, slope = np.zeros(size + 2), np.zeros(size + 2)
        seen[own["place"]], slope[own["place"]] = own["seen"] * SLOPE_UNIT, own["slope"] * SLOPE_UNIT
        n, sure = seen[-2:]
        share = np.minimum(seen[:-2] / max(n, 1), 1)
        getattr(model, view).measure(share, share, (seen[:-2] >= LEAST_DOCUMENTS) & (share >= LEAST_SHARE))
        taught[view] = slope[:-1] / sure if sure else None
    sent.destroy()
    return taught


def fit(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Fit the classifier on ``labels`` (doc_id, good) and on all unlabelled documents of ``docs``.

    Null labels are left out; of several labels of a document the worst counts.
    Without any label, or with labels of one kind only, all documents are accepted.
    """
    with small_batches(docs.sparkSession):
        return _fit(docs, labels, rounds)


def _fit(docs: DataFrame, labels: DataFrame, rounds: int) -> QualityModel:
    sample = _labelled(docs, labels)
    model = QualityModel(*(Classifier(np.zeros(size), scale=np.zeros(size)) for size in (*SIZES.values(), 2)))
    ids, label = sample["doc_id"].to_numpy(np.int64), sample["label"].to_numpy(float)
    if len(np.unique(label)) < 2:
        return model
    read_all = lambda column, kind: np.frombuffer(b"".join(sample[column]), kind)
    sizes = lambda column: sample[column].map(len).to_numpy(np.int64) // 4
    x = {
        "words": Features(sizes("words"), read_all("words", np.int32)),
        "page": Features(sizes("places"), read_all("places", np.int32), read_all("values", float)),
    }
    del sample
    held = np.arange(len(label)) % HELD_OUT == HELD_OUT - 1
    training = (~held).astype(float)
    for view, size in SIZES.items():
        part = training / training.sum()
        used = np.bincount(x[view].places, minlength=size) >= LEAST_DOCUMENTS
        getattr(model, view).measure(x[view].totals(part, size), x[view].totals(part, size, power=2), used)
    taught = dict.fromkeys(SIZES)
    for turn in range(rounds + 1):
        for view, strength in (("words", 0.02), ("page", 0.001)):
            getattr(model, view).fit(x[view], label, training, strength, taught[view])
        if turn < rounds:
            taught = _teach(docs, model, ids)
    both = model.both(model.odds(x))
    # With very few labels none may be held out; the views then vouch for themselves.
    judges = held if len(np.unique(label[held])) == 2 else np.ones(len(label), bool)
    part = judges / judges.sum()
    model.joined.measure(both.totals(part, 2), both.totals(part, 2, power=2), np.ones(2, bool))
    model.joined.fit(both, label, judges.astype(float), 0.001, steps=300)
    good = _probability(model.joined.odds(both))[judges & (label == 1)]
    model.threshold = min(0.5, float(np.quantile(good, GOOD_LOST)))
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the probability of each row to be good, ``_quality``, and ``_good``, whether that is enough.

    A null or empty text is judged by its source and language, and by having no words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(columns: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for frame in columns:
            batch = pa.RecordBatch.from_pandas(frame, pa.schema([(c, pa.string()) for c in frame.columns]), preserve_index=False)
            yield pd.Series(sent.value.quality(batch) if len(frame) else [], dtype=float)

    scored = docs.withColumn("_quality", quality(F.struct(*_inputs(docs))))
    return scored.withColumn("_good", F.col("_quality") >= model.threshold)


def good_label(labels: DataFrame) -> DataFrame:
    """(doc_id, good) from a label table: good is of quality 1 and not toxic."""
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.select("doc_id", good.cast("int").alias("good"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts."""
    return score(docs, fit(docs, good_label(labels))).filter("_good").select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every one of ``documents`` to be good, and whether it is accepted."""
    docs = read(spark, data_dir, "documents")
    scored = score(docs, fit(docs, good_label(read(spark, data_dir, "labels"))))
    return scored.select("doc_id", F.col("_quality").alias("quality"), F.col("_good").alias("good"))
