"""Hashed maximum-entropy language model.

The probability of a word is that of its class given the words before it, times that of the word
among the members of its class, given the same words:

    P(word | before) = P(class | before) * P(word | class, before)

Both factors are softmaxes over hashed n-gram and skip features that start from the smoothed
unigram shares of the whole training corpus. The commonest words of a class are members of their
own; all others share one, and split it by their unigram shares. Gradient steps are taken within
each partition from shared weights; each feature's steps are then averaged over the partitions
that saw it. The number of feature rows grows with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.text import TextBatch, mixed, signed, slices, text_batch

CLASSES = 32
OWN_CLASS = 12
MEMBERS = 16
LEAST_BUCKETS = 4096
TEMPLATES = 4
COMMON_WORDS = 1 << 19
_STEP = 1 << 15
_BLOCKS = 64
END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class Tokens:
    """The tokens of a batch: its words, and one end after each text."""

    word: np.ndarray
    suffix: np.ndarray
    doc: np.ndarray
    borders: np.ndarray


def _tokens(b: TextBatch) -> Tokens:
    borders = b.first_word + np.arange(b.n + 1)
    is_end = np.zeros(int(borders[-1]), bool)
    is_end[borders[1:] - 1] = True
    word = np.full(len(is_end), END)
    word[~is_end] = b.hashes()
    suffix = np.zeros(len(is_end), np.uint64)
    tail = b.starts + b.lengths
    last = [np.where(b.lengths >= k, b.data[np.maximum(tail - k, 0)], 0).astype(np.uint64) for k in (1, 2, 3)]
    suffix[~is_end] = mixed(last[0] | last[1] << np.uint64(8) | last[2] << np.uint64(16) | np.uint64(1 << 24))
    return Tokens(word, suffix, np.repeat(np.arange(b.n), np.diff(borders)), borders)


def _class_of(word: np.ndarray, suffix: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The commonest words (and the end) have a class each; the others share by their endings."""
    shared = (suffix >> np.uint64(8)) % np.uint64(CLASSES - OWN_CLASS) + np.uint64(OWN_CLASS)
    out = shared.astype(np.int64)
    for k, h in enumerate(own):
        out[word == h] = k
    return out


def _features(t: Tokens) -> np.ndarray:
    """Features of each token: the word before, the ending before, the endings of the two words
    before, and the ending two words back (skipping one)."""
    n = len(t.word)
    place = np.arange(n) - t.borders[t.doc]

    def back(x: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(n, np.uint64)
        out[k:] = x[:-k] if n > k else 0
        return np.where(place >= k, out, np.uint64(k))

    w1, s1, s2 = back(t.word, 1), back(t.suffix, 1), back(t.suffix, 2)
    return np.stack([mixed(w1), mixed(s1), mixed(s1 * np.uint64(3) ^ s2), mixed(s2)])


def _weight_rows(features: np.ndarray, buckets: int) -> np.ndarray:
    return (features % np.uint64(buckets)).astype(np.int64) + np.arange(TEMPLATES)[:, None] * buckets


@dataclass
class Softmax:
    """Log probabilities start from ``shares`` and move by one row of ``weights`` per feature."""

    shares: np.ndarray
    weights: np.ndarray

    def log_p(self, rows: np.ndarray, given: np.ndarray) -> np.ndarray:
        scores = self.shares[given]
        for r in rows:
            scores = scores + self.weights[r]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def gain(self, rows: np.ndarray, given: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Log probability of the targets, less that by their shares alone."""
        out = np.empty(len(target))
        for a in range(0, len(target), _STEP):
            g, k = given[a : a + _STEP], target[a : a + _STEP]
            out[a : a + _STEP] = self.log_p(rows[:, a : a + _STEP], g)[np.arange(len(k)), k] - self.shares[g, k]
        return out


@dataclass
class Learner:
    """Gradient steps on one partition; ``slopes`` shortens the steps of busy rows."""

    model: Softmax
    slopes: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, model: Softmax) -> Learner:
        n = len(model.weights)
        return cls(Softmax(model.shares, model.weights.copy()), np.ones(n, np.float32), np.zeros(n, np.float32))

    def learn(self, rows: np.ndarray, given: np.ndarray, target: np.ndarray, rate: float) -> None:
        for a in range(0, len(target), _STEP):
            self._descend(rows[:, a : a + _STEP], given[a : a + _STEP], target[a : a + _STEP], rate)

    def _descend(self, rows: np.ndarray, given: np.ndarray, target: np.ndarray, rate: float) -> None:
        error = -np.exp(self.model.log_p(rows, given))
        error[np.arange(len(target)), target] += 1
        for r in rows:
            order = np.argsort(r)
            cuts = np.flatnonzero(np.diff(r[order], prepend=-1))
            at = r[order][cuts]
            slope = np.add.reduceat(error[order], cuts, axis=0)
            self.slopes[at] += (slope * slope).mean(axis=1)
            self.uses[at] += np.diff(np.append(cuts, len(r)))
            self.model.weights[at] += rate * slope / np.sqrt(self.slopes[at] + 1e-6)[:, None]


def is_held_out(key: str = "doc_id", folds: int = 5, fold: int = 1) -> Column:
    """A fixed share of documents, chosen by the CRC-32 of the id as text."""
    text = F.encode(F.coalesce(F.col(key).cast("string"), F.lit("")), "UTF-8")
    return F.crc32(text) % folds == fold


def count_words(train: DataFrame, text: str = "text") -> DataFrame:
    """``word`` (hash), ``ending`` (its hash, or null for the end of a text) and ``n`` for each
    distinct token. Tasks count their own words first, so a common word is a few rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch, text):
                t = _tokens(text_batch(part.column(text), lower=True))
                codes, word = pd.factorize(t.word)
                ending = np.zeros(len(word), np.uint64)
                ending[codes] = t.suffix
                parts.append(pd.DataFrame({"word": signed(word), "ending": signed(ending), "n": np.bincount(codes, minlength=len(word))}))
            if parts:
                whole = pd.concat(parts).groupby(["word", "ending"], as_index=False, sort=False)["n"].sum()
                yield pa.RecordBatch.from_pandas(whole, preserve_index=False)

    counted = train.select(text).mapInArrow(run, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Unigrams:
    """Corpus totals, the commonest words, and the classes with their members.

    ``member_word`` (ascending) are the words that are members of their own, with numbers from 1 in
    their class. Number 0 is for all others. ``member_share`` is each member's share of its class.
    """

    tokens: int
    distinct: int
    least: int
    word: np.ndarray
    count: np.ndarray
    own: np.ndarray
    class_share: np.ndarray
    member_word: np.ndarray
    member_number: np.ndarray
    member_share: np.ndarray

    def buckets(self) -> int:
        """Feature rows per template: a power of two that grows with the root of the vocabulary, so
        that tasks can hold the weights of a corpus of any size."""
        return max(LEAST_BUCKETS, 1 << math.ceil(math.log2(16 * math.sqrt(self.distinct + 1))))

    def member_of(self, word: np.ndarray) -> np.ndarray:
        if not len(self.member_word):
            return np.zeros(len(word), np.int64)
        at = np.minimum(np.searchsorted(self.member_word, word), len(self.member_word) - 1)
        return np.where(self.member_word[at] == word, self.member_number[at], 0)


def _members(word: np.ndarray, count: np.ndarray, own_class: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, ...]:
    """The commonest words of each shared class, their numbers, and all shares of the class totals."""
    order = np.lexsort((word, -count, own_class))
    order = order[own_class[order] >= OWN_CLASS]
    place = np.arange(len(order)) - np.searchsorted(own_class[order], own_class[order])
    order, number = order[place < MEMBERS - 1], place[place < MEMBERS - 1] + 1
    # A member that no word has keeps a share too small to matter, as its logarithm is taken.
    share = np.full((CLASSES, MEMBERS), 1e-12)
    share[own_class[order], number] = (count[order] + 0.5) / total[own_class[order]]
    share[:, 0] = 1 - share[:, 1:].sum(axis=1)
    by_word = np.argsort(word[order])
    return word[order][by_word], number[by_word], share


def summarise(counts: DataFrame, common: int = COMMON_WORDS) -> Unigrams:
    """Totals over all words. At most ``common`` words reach the driver: all those that occur at
    least ``least`` times. Rarer ones are looked up by a join."""
    levels = (
        counts.groupBy(F.floor(F.log2("n") * 8).alias("level"))
        .agg(F.count("*").alias("words"), F.sum("n").alias("tokens"), F.min("n").alias("least"))
        .orderBy(F.desc("level"))
        .collect()
    )
    tokens, distinct = sum(r["tokens"] for r in levels), sum(r["words"] for r in levels)
    least, held = (1 << 62), 0
    for r in levels:
        held += r["words"]
        if held > common:
            break
        least = r["least"]
    top = counts.where(F.col("n") >= least).select("word", F.coalesce("ending", F.lit(0)).alias("ending"), "n").toPandas()
    word, count = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    order = np.argsort(word)
    word, count, ending_of = word[order], count[order], top["ending"].to_numpy(np.int64).view(np.uint64)[order]
    leading = np.argsort(-count, kind="stable")
    own = np.concatenate([[END], word[leading[word[leading] != END]][: OWN_CLASS - 1]]).astype(np.uint64)
    ending = F.shiftrightunsigned("ending", 8)
    shared = (F.expr(f"{CLASSES - OWN_CLASS}L"), ending)
    sums = np.zeros((CLASSES, 2))
    rows = (
        counts.withColumn("class", F.pmod(shared[1], shared[0]).cast("int") + OWN_CLASS)
        .withColumn("class", own_class(F.col("word"), own, F.col("class")))
        .groupBy("class")
        .agg(F.sum("n").alias("n"), F.count("*").alias("words"))
        .collect()
    )
    for r in rows:
        sums[r["class"]] = r["n"], r["words"]
    # Each class keeps room for one unseen word, so the shares of its words add up to one.
    total = sums[:, 0] + 0.5 * (sums[:, 1] + 1)
    members = _members(word, count, _class_of(word, ending_of, own), total)
    return Unigrams(tokens, distinct, least, word, count, own, total / total.sum(), *members)


def own_class(word: Column, own: np.ndarray, otherwise: Column) -> Column:
    out = otherwise
    for k, h in enumerate(signed(np.asarray(own, np.uint64)).tolist()):
        out = F.when(word == h, F.lit(k)).otherwise(out)
    return out


@dataclass
class Examples:
    """What the two softmaxes see of a batch. ``inner`` are the tokens whose class has several words."""

    classes: np.ndarray
    rows: np.ndarray
    inner: np.ndarray
    inner_rows: np.ndarray
    member: np.ndarray

    @classmethod
    def of(cls, t: Tokens, unigrams: Unigrams) -> Examples:
        features, classes = _features(t), _class_of(t.word, t.suffix, unigrams.own)
        inner = np.flatnonzero(classes >= OWN_CLASS)
        # A feature has a row of its own for each class.
        within = mixed(features[:, inner] ^ (classes[inner].astype(np.uint64) << np.uint64(40)))
        n = unigrams.buckets()
        return cls(classes, _weight_rows(features, n), inner, _weight_rows(within, n), unigrams.member_of(t.word[inner]))

    def parts(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each softmax: feature rows, the row of starting shares, and the target."""
        return [(self.rows, np.zeros_like(self.classes), self.classes), (self.inner_rows, self.classes[self.inner], self.member)]


def train(
    docs: DataFrame, unigrams: Unigrams, rounds: int = 1, rate: float = 0.3, text: str = "text"
) -> tuple[Softmax, Softmax]:
    """The softmax over classes and that over the members of a class, from gradient steps over
    every text.

    In each round every partition starts from the shared weights and steps through its texts. The
    steps of each weight row are averaged by how often a partition used it, block by block.
    """
    spark = docs.sparkSession
    size = TEMPLATES * unigrams.buckets()
    models = tuple(
        Softmax(np.log(share).astype(np.float32), np.zeros((size, share.shape[1]), np.float32))
        for share in (unigrams.class_share[None], unigrams.member_share)
    )
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((models, unigrams))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            start, words = shared.value
            learners = None
            for batch in batches:
                for part in slices(batch, text):
                    learners = learners or [Learner.of(m) for m in start]
                    found = Examples.of(_tokens(text_batch(part.column(text), lower=True)), words)
                    for learner, example in zip(learners, found.parts()):
                        learner.learn(*example, rate)
            for k, learner in enumerate(learners or []):
                moved = (learner.model.weights - start[k].weights) * learner.uses[:, None]
                for block, (m, u) in enumerate(zip(np.split(moved, _BLOCKS), np.split(learner.uses, _BLOCKS))):
                    yield pa.RecordBatch.from_pydict(
                        {"block": pa.array([k * _BLOCKS + block], pa.int32()), "moved": pa.array([m.tobytes()], pa.binary()), "uses": pa.array([u.tobytes()], pa.binary())}
                    )

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, list[np.ndarray]] = {}
            for batch in batches:
                for block, *sent in zip(*(c.to_pylist() for c in batch.columns)):
                    sums = total.setdefault(block, [np.zeros(len(x) // 4) for x in sent])
                    for s, x in zip(sums, sent):
                        s += np.frombuffer(x, np.float32)
            for block, (moved, uses) in total.items():
                mean = moved.reshape(len(uses), -1) / np.maximum(uses, 1)[:, None]
                yield pa.RecordBatch.from_pydict(
                    {"block": pa.array([block], pa.int32()), "moved": pa.array([mean.astype(np.float32).tobytes()], pa.binary())}
                )

        moves = docs.select(text).mapInArrow(run, "block int, moved binary, uses binary")
        mean = moves.repartition(_BLOCKS, "block").mapInArrow(add, "block int, moved binary").collect()
        models = tuple(Softmax(m.shares, m.weights.copy()) for m in models)
        for r in mean:
            weights = models[r["block"] // _BLOCKS].weights
            weights.reshape(_BLOCKS, -1)[r["block"] % _BLOCKS] += np.frombuffer(bytes(r["moved"]), np.float32)
    return models


def score(docs: DataFrame, counts: DataFrame, unigrams: Unigrams, models: tuple[Softmax, Softmax], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigram log10
    probability) and ``score`` (the model's) to ``docs`` and drop its text.

    Common words are scored where they stand. The others leave as (row, word, times) and meet
    their counts in a join, so the vocabulary is never held in one place. A null text counts as
    empty. Input columns named like an added one are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    norm = unigrams.tokens + 0.5 * (unigrams.distinct + 1)
    shared = docs.sparkSession.sparkContext.broadcast((unigrams, models))
    tail_type = T.ArrayType(T.StructType([T.StructField("word", T.LongType()), T.StructField("times", T.IntegerType())]))
    schema = T.StructType(
        [T.StructField("doc", T.StructType([docs.schema[c] for c in kept]))]
        + [T.StructField(c, T.LongType()) for c in ("n_tokens", "known")]
        + [T.StructField(c, T.DoubleType()) for c in ("common", "gain")]
        + [T.StructField("rare", tail_type)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, softmaxes = shared.value
        word, count = words.word, words.count
        for batch in batches:
            for part in slices(batch, "body"):
                t = _tokens(text_batch(part.column("body"), lower=True))
                n = part.num_rows
                codes, distinct = pd.factorize(t.word)
                at = np.minimum(np.searchsorted(word, distinct), max(len(word) - 1, 0))
                hit = word[at] == distinct if len(word) else np.zeros(len(distinct), bool)
                value = np.where(hit, np.log10(((count[at] if len(word) else 0) + 0.5) / norm), 0.0)
                examples = Examples.of(t, words)
                by_class, by_member = (m.gain(*e) for m, e in zip(softmaxes, examples.parts()))
                by_class[examples.inner] += by_member
                far = ~hit[codes]
                pair, times = np.unique(t.doc[far] * len(distinct) + codes[far], return_counts=True)
                borders = np.searchsorted(pair // max(len(distinct), 1), np.arange(n + 1))
                rare = pa.StructArray.from_arrays(
                    [pa.array(signed(distinct[pair % max(len(distinct), 1)])), pa.array(times, pa.int32())], ["word", "times"]
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc"),
                        pa.array(np.diff(t.borders)),
                        pa.array(np.bincount(t.doc, hit[codes], n).astype(np.int64)),
                        pa.array(np.bincount(t.doc, value[codes], n)),
                        pa.array(np.bincount(t.doc, by_class, n) / np.log(10)),
                        pa.ListArray.from_arrays(pa.array(borders, pa.int32()), rare),
                    ],
                    schema.names,
                )

    first = docs.select(F.struct(*kept).alias("doc"), F.col(text).alias("body")).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = first.select("row", F.inline("rare")).join(counts.where(F.col("n") < unigrams.least).select("word", "n"), "word", "left")
    log_p = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(norm))
    found = rare.groupBy("row").agg(
        F.sum(F.col("times") * log_p).alias("rare_score"), F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("rare_known")
    )
    base = F.col("common") + F.coalesce("rare_score", F.lit(0.0))
    return first.drop("rare").join(found, "row", "left").select(
        "doc.*",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).cast("long").alias("n_known"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )
