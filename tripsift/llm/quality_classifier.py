"""Quality classifier by co-training.

Two classifiers see a document from different sides: one its words, the other its page metadata
(language, source, size and layout). Both start from a bounded sample of labelled documents. In
each round all documents are scored where they lie, and each classifier that is sure about one
labels it for the other, which learns from it there; the steps of all tasks are averaged.
Calibrated on held-out labels, the two views are then combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.text import TextBatch, hash_runs, mixed, slices, text_batch

BUCKETS = 1 << 18
METADATA = 512
LABELLED = 10_000
_BLOCKS = 32
FEATURES = "text_features array<int>, page_features array<int>"
# The buckets of some documents, and the border of each document in them.
View = tuple[np.ndarray, np.ndarray]


def _kinds() -> np.ndarray:
    """0: white space, 1: letter (or part of a non-ASCII character), 2: digit, 3: other mark."""
    kinds = np.full(256, 3, np.uint8)
    kinds[[32, 9, 10, 11, 12, 13]] = 0
    kinds[65:91] = kinds[97:123] = kinds[128:] = 1
    kinds[48:58] = 2
    return kinds


def _text_features(b: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of each text's letter runs and mark runs, and the border of each text."""
    size = int(b.offsets[-1])
    kind = _kinds()[b.data[:size]]
    new = np.ones(size, bool)
    new[1:] = kind[1:] != kind[:-1]
    new[b.offsets[b.offsets < size]] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, size))
    real = kind[starts] % 2 == 1
    starts, lengths = starts[real], lengths[real]
    doc = np.searchsorted(b.offsets, starts, side="right") - 1
    bucket = (hash_runs(b.data, starts, lengths) % np.uint64(BUCKETS)).astype(np.int64)
    pairs = np.unique(doc * BUCKETS + bucket)
    return pairs % BUCKETS, np.searchsorted(pairs // BUCKETS, np.arange(b.n + 1))


def _page_features(part: pa.RecordBatch, text: str, b: TextBatch) -> np.ndarray:
    """One bucket per property: language, source, and size and layout in steps."""
    raw = text_batch(part.column(text)).data[:-8]

    def count(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[b.offsets[1:]] - sums[b.offsets[:-1]]

    size = np.maximum(np.diff(b.offsets), 1)
    words = np.maximum(np.diff(b.first_word), 1)
    capitals = count((raw >= 65) & (raw <= 90)) / size
    marks = count(_kinds()[raw] == 3) / words
    digits = count((raw >= 48) & (raw <= 57)) / size
    lines = count(raw == 10) + 1
    steps = [
        np.log2(size),
        np.log2(words / lines),
        np.log2(size / words) * 3,
        capitals * 24,
        np.minimum(marks, 4) * 6,
        np.minimum(digits * 60, 23),
    ]
    found = [np.clip(s, 0, 23).astype(np.int64) + 24 * k for k, s in enumerate(steps)]
    names = []
    for column in ("lang", "source"):
        if column in part.schema.names:
            names.append(text_batch(part.column(column).cast(pa.string())))
    room = METADATA - 24 * len(steps)
    for k, n in enumerate(names):
        whole = hash_runs(n.data, n.offsets[:-1], np.diff(n.offsets))
        found.append((mixed(whole + np.uint64(k)) % np.uint64(room)).astype(np.int64) + 24 * len(steps))
    return np.stack(found, axis=1)


@dataclass
class Linear:
    """A logistic model over sets of buckets, with a calibrated scale."""

    weights: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def raw(self, buckets: np.ndarray, borders: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
        return sums[borders[1:]] - sums[borders[:-1]]

    def logit(self, buckets: np.ndarray, borders: np.ndarray) -> np.ndarray:
        return self.scale * self.raw(buckets, borders) + self.shift


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _rows(buckets: np.ndarray, borders: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    parts = [buckets[borders[i] : borders[i + 1]] for i in chosen]
    return np.concatenate([np.zeros(0, np.int64), *parts]), np.cumsum([0, *map(len, parts)])


@dataclass
class Learner:
    """Adaptive gradient steps; ``slopes`` shortens those of busy buckets."""

    model: Linear
    slopes: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> Learner:
        return cls(Linear(weights.copy()), np.ones(len(weights)), np.zeros(len(weights)))

    def learn(self, buckets: np.ndarray, borders: np.ndarray, good: np.ndarray, chosen: np.ndarray) -> None:
        for at in range(0, len(chosen), 64):
            b, e = _rows(buckets, borders, chosen[at : at + 64])
            error = good[chosen[at : at + 64]] - _sigmoid(self.model.raw(b, e))
            touched, where, uses = np.unique(b, return_inverse=True, return_counts=True)
            total = np.bincount(where, np.repeat(error, np.diff(e)), len(touched)) - 1e-3 * self.model.weights[touched]
            self.slopes[touched] += total * total
            self.uses[touched] += uses
            self.model.weights[touched] += 0.2 * total / np.sqrt(self.slopes[touched])


def _fit(view: View, good: np.ndarray, known: np.ndarray, start: np.ndarray, epochs: int = 8) -> Linear:
    """Several passes over the labelled documents ``known``, in a fixed random order."""
    learner, order = Learner.of(start), np.random.default_rng(0)
    for _ in range(epochs):
        learner.learn(*view, good, order.permutation(known))
    return learner.model


def _logistic(x: np.ndarray, good: np.ndarray, steps: int = 30) -> np.ndarray:
    """Coefficients of a small logistic regression (last one: constant), by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        slope = x.T @ (good - p) - 0.01 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)), slope)
    return w


@dataclass
class CoTrained:
    text: Linear
    page: Linear
    combined: np.ndarray

    def scores(self, text: tuple[np.ndarray, np.ndarray], page: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
        a, b = self.text.logit(*text), self.page.logit(*page)
        return [_sigmoid(a), _sigmoid(b), _sigmoid(np.column_stack([a, b, np.ones(len(a))]) @ self.combined)]


def _calibrated(model: Linear, view: View, good: np.ndarray, held: np.ndarray) -> Linear:
    scale, shift = _logistic(model.raw(*_rows(*view, held))[:, None], good[held]).tolist()
    return Linear(model.weights, scale, shift)


def _exchange(docs: DataFrame, models: list[Linear], sure: float, text: str) -> list[np.ndarray]:
    """The weights of both views after learning from what the other one is sure about.

    Every document takes part, in the task that reads it. The steps of each weight are averaged by
    how often a task used it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learners = [Learner.of(m.weights) for m in shared.value]
        for batch in batches:
            for part in slices(batch, text):
                views = _featured(part, text)
                for k, learner in enumerate(learners):
                    p = _sigmoid(shared.value[1 - k].logit(*views[1 - k]))
                    learner.learn(*views[k], (p >= 0.5).astype(float), np.flatnonzero((p >= sure) | (p <= 1 - sure)))
        for k, learner in enumerate(learners):
            moved = (learner.model.weights - shared.value[k].weights) * learner.uses
            for block, sums in enumerate(np.split(np.stack([moved, learner.uses]), _BLOCKS, axis=1)):
                if sums[1].any():
                    yield pa.RecordBatch.from_pydict(
                        {"block": pa.array([k * _BLOCKS + block], pa.int32()), "sums": pa.array([sums.astype(np.float32).tobytes()], pa.binary())}
                    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, sums in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(sums, np.float32).astype(np.float64)
        for block, sums in total.items():
            moved, uses = sums.reshape(2, -1)
            mean = (moved / np.maximum(uses, 1)).astype(np.float32)
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "moved": pa.array([mean.tobytes()], pa.binary())})

    sums = docs.mapInArrow(run, "block int, sums binary").repartition(_BLOCKS, "block")
    weights = [m.weights.copy() for m in models]
    for r in sums.mapInArrow(add, "block int, moved binary").collect():
        weights[r["block"] // _BLOCKS].reshape(_BLOCKS, -1)[r["block"] % _BLOCKS] += np.frombuffer(bytes(r["moved"]), np.float32)
    return weights


def _featured(part: pa.RecordBatch, text: str) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    b = text_batch(part.column(text), lower=True)
    page = _page_features(part, text, b)
    return _text_features(b), (page.ravel(), np.arange(b.n + 1) * page.shape[1])


def _sampled(ids: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows at most, chosen by a hash of the key."""
    n = ids.count()
    cut = 1_000_000 if n <= bound else int(1_000_000 * bound / n)
    return ids.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < cut)


def train(
    docs: DataFrame, labels: DataFrame, rounds: int = 2, sure: float = 0.98, labelled: int = LABELLED,
    key: str = "doc_id", text: str = "text",
) -> CoTrained:
    """Fit on about ``labelled`` labelled documents, chosen by hash, and in ``rounds`` rounds on all
    documents that one of the views is sure about.

    A document is good if every label of it says quality 1 and none says toxic. Labels with a null
    are ignored, and null texts count as empty. Every fourth labelled document is held out to
    calibrate the views. Raises ValueError if the labels show only one kind of documents. Without
    any labelled document nothing is known, and every score will be one half.
    """
    marks = (
        labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull() & F.col("toxic").isNotNull())
        .groupBy(key)
        .agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("int").alias("is_good"))
        .withColumnRenamed(key, "marked")
    )
    columns = [c for c in ("lang", "source") if c in docs.columns]
    chosen = F.broadcast(_sampled(marks, "marked", labelled))
    sample = docs.select(key, text, *columns).join(chosen, F.col(key) == F.col("marked")).drop("marked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                arrays = [
                    pa.ListArray.from_arrays(pa.array(e, pa.int32()), pa.array(v, pa.int32())) for v, e in _featured(part, text)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column("is_good"), *arrays], [key, "is_good", "text_features", "page_features"]
                )

    schema = T.StructType([docs.schema[key], T.StructField("is_good", T.IntegerType())] + T._parse_datatype_string(FEATURES).fields)
    rows = sample.mapInArrow(run, schema).toArrow().combine_chunks().sort_by(key)
    good = rows["is_good"].to_numpy().astype(float)
    weights = [np.zeros(BUCKETS), np.zeros(METADATA)]
    if not len(good):
        return CoTrained(*map(Linear, weights), np.zeros(3))
    # Each kind is dealt out by itself, so both are held out however rare one is.
    kinds = [np.flatnonzero(good == kind) for kind in (0, 1)]
    if min(map(len, kinds)) < 2:
        raise ValueError("the labels must show at least two good and two other documents")
    held = np.sort(np.concatenate([k[::4] for k in kinds]))
    known = np.setdiff1d(np.arange(len(good)), held)
    views = []
    for name in ("text_features", "page_features"):
        lists = rows[name].combine_chunks()
        views.append((lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])))
    for r in range(rounds + 1):
        fitted = [_fit(v, good, known, w) for v, w in zip(views, weights)]
        models = [_calibrated(m, v, good, held) for m, v in zip(fitted, views)]
        if r < rounds:
            weights = _exchange(docs.select(text, *columns), models, sure, text)
    both = np.column_stack([m.logit(*_rows(*v, held)) for m, v in zip(models, views)])
    return CoTrained(*models, _logistic(both, good[held]))


def score(docs: DataFrame, model: CoTrained, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """Add ``text_score``, ``page_score``, ``score`` (probabilities of a good document) and
    ``kept`` to all documents. Null texts count as empty. Input columns with these names are replaced.
    """
    added = ("text_score", "page_score", "score")
    names = [c for c in docs.columns if c not in (*added, "kept")]
    schema = T.StructType([docs.schema[c] for c in names] + [T.StructField(c, T.DoubleType()) for c in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = model.scores(*_featured(part, text))
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, found)], schema.names)

    return docs.select(names).mapInArrow(run, schema).withColumn("kept", F.col("score") >= threshold)
