"""Toxicity scores from gradient-boosted trees over a few dense features.

Abusive terms are learned from labelled texts: words and word beginnings that are in more toxic texts
than chance allows. Per text, the features measure how densely such words stand, whether they stand
near a second-person pronoun, and how much of the text is capitals, punctuation and disguised words.
An isotonic fit on labelled texts that the trees didn't see turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.text import TextBatch, hash_runs, mixed, signed, slices, text_batch

# About so many labelled texts, chosen by a hash of their key, are learned from.
LABELLED = 20_000
LEAST_TEXTS = 5
TREES, DEPTH = 20, 3
# Bytes of the word beginnings that can be terms; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8, 10)
NEAR, PASSAGE = 5, 50
SECOND_PERSON = (
    "you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
)
# Letters that digits and symbols stand for inside disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
FEATURES = (
    "abusive_share", "abusive_weight", "abusive_in_passage", "abusive_near_you", "second_person_share",
    "capital_share", "exclamation_share", "punctuation_share", "disguised_share", "log_words",
)
_HIDDEN = np.arange(256, dtype=np.uint8)
_HIDDEN[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]


def _is_letter(body: np.ndarray) -> np.ndarray:
    return ((body | 32) >= 97) & ((body | 32) <= 122) | (body >= 128)


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the flags of each run between two offsets."""
    before = np.concatenate([[0], np.cumsum(flags)])
    return before[offsets[1:]] - before[offsets[:-1]]


def letter_words(texts: pa.Array) -> tuple[TextBatch, np.ndarray]:
    """The runs of letters of each text in lower case, with digits and symbols between two letters
    read as the letters that they stand for; and how many bytes of each text were such disguises."""
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    b = text_batch(lowered)
    body = b.data[: int(b.offsets[-1])].copy()
    letter = _is_letter(body)
    inside = np.zeros(len(body), bool)
    inside[1:-1] = letter[:-2] & letter[2:] & (_HIDDEN[body] != body)[1:-1]
    edges = b.offsets[(b.offsets > 0) & (b.offsets < len(body))]
    inside[edges] = inside[edges - 1] = False
    body[inside] = _HIDDEN[body[inside]]
    body[~letter & ~inside] = 32
    clear = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(b.offsets.astype(np.int64)), pa.py_buffer(body))
    return text_batch(clear), _sums(inside, b.offsets)


def _terms(b: TextBatch, bytes_: int) -> np.ndarray:
    """A hash of each word, or of its beginning; 0 for a word that is shorter."""
    if not bytes_:
        return b.hashes()
    h = mixed(hash_runs(b.data, b.starts, np.minimum(b.lengths, bytes_)) + np.uint64(bytes_))
    return np.where(b.lengths >= bytes_, h, np.uint64(0))


@dataclass(frozen=True)
class Lexicon:
    """Hashes of abusive terms, ascending, and their weights (log of how much more common they are in
    toxic texts)."""

    terms: np.ndarray
    weights: np.ndarray

    def weigh(self, b: TextBatch) -> np.ndarray:
        """Each word's weight: that of its heaviest term, or 0."""
        found = np.zeros(len(b.starts))
        if len(self.terms):
            for bytes_ in BEGINNINGS:
                h = _terms(b, bytes_)
                at = np.minimum(np.searchsorted(self.terms, h), len(self.terms) - 1)
                np.maximum(found, np.where(self.terms[at] == h, self.weights[at], 0), out=found)
        return found


def _features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    raw = text_batch(texts)
    body = raw.data[: int(raw.offsets[-1])]
    words, disguised = letter_words(texts)
    n = np.maximum(np.diff(words.first_word), 1)
    weight = lexicon.weigh(words)
    abusive = weight > 0
    you = np.isin(words.hashes(), text_batch(pa.array(SECOND_PERSON)).hashes())
    first, last = (np.repeat(edge, np.diff(words.first_word)) for edge in (words.first_word[:-1], words.first_word[1:]))
    word = np.arange(len(weight))

    def around(flags: np.ndarray, back: int, ahead: int) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(flags)])
        return before[np.minimum(word + ahead, last)] - before[np.maximum(word - back, first)]

    densest = np.zeros(raw.n)
    np.maximum.at(densest, words.word_doc(), around(abusive, 0, PASSAGE))
    capitals = (body >= 65) & (body <= 90)
    marks = (body > 32) & (body < 127) & ~_is_letter(body) & ~((body >= 48) & (body <= 57))
    letters = np.maximum(_sums(_is_letter(body), raw.offsets), 1)
    return np.column_stack([
        _sums(abusive, words.first_word) / n,
        _sums(weight, words.first_word) / n,
        densest,
        _sums(abusive & (around(you, NEAR, NEAR + 1) > 0), words.first_word) / n,
        _sums(you, words.first_word) / n,
        _sums(capitals, raw.offsets) / letters,
        _sums((body == 33) | (body == 63), raw.offsets) / n,
        _sums(marks, raw.offsets) / n,
        disguised / n,
        np.log1p(np.diff(words.first_word)),
    ])


def measure(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Replace the text by ``features``, one number for each of ``FEATURES``."""
    kept = [c for c in docs.columns if c not in (text, "features")]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("features", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = _features(part.column(text), lexicon)
                ends = pa.array(np.arange(0, found.size + 1, len(FEATURES)), pa.int32())
                arrays = [part.column(c) for c in kept] + [pa.ListArray.from_arrays(ends, found.ravel())]
                yield pa.RecordBatch.from_arrays(arrays, [*kept, "features"])

    return docs.select(*kept, text).mapInArrow(run, schema)


def _in_texts(b: TextBatch, wanted: np.ndarray | None = None) -> np.ndarray:
    """The terms of each text, once for each text; only ``wanted`` ones, if given (ascending)."""
    found = []
    doc = b.word_doc().astype(np.uint64)
    for bytes_ in BEGINNINGS:
        h = _terms(b, bytes_)
        chosen = h > 0 if wanted is None else np.isin(h, wanted)
        found.append(np.unique(np.stack([doc[chosen], h[chosen]], axis=1), axis=0)[:, 1])
    return np.concatenate(found)


def learn_terms(sample: DataFrame, text: str = "text") -> Lexicon:
    """Terms that are in more of the toxic texts than chance allows for any of the terms tried.
    ``sample`` (``text``, ``toxic``) is bounded, and so is what reaches the driver."""
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}

    def count(wanted: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    terms, n = np.unique(_in_texts(letter_words(part.column(text))[0], wanted), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(signed(terms)), pa.array(n)], ["term", "n"])

        return run

    def counted(toxic: int, wanted: np.ndarray | None) -> dict[int, int]:
        own = sample.where(F.col("toxic") == toxic).select(text).mapInArrow(count(wanted), "term long, n long")
        sums = own.groupBy("term").agg(F.sum("n").alias("n")).where(F.col("n") >= (LEAST_TEXTS if toxic else 1))
        return {r["term"]: r["n"] for r in sums.collect()}

    in_toxic = counted(1, None)
    terms = np.sort(np.fromiter(in_toxic, np.int64, len(in_toxic)).view(np.uint64))
    in_clean = counted(0, terms) if len(terms) else {}
    toxic = np.array([in_toxic[t] for t in signed(terms).tolist()], float)
    clean = np.array([in_clean.get(t, 0) for t in signed(terms).tolist()], float)
    usual = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    share = toxic / np.maximum(toxic + clean, 1)
    # Chernoff's bound on the chance of such a share among texts drawn at random.
    unlikely = toxic * np.log(share / usual) + np.where(clean > 0, clean * np.log(np.maximum(1 - share, 1e-12) / max(1 - usual, 1e-12)), 0)
    chosen = (share > 0.5) & (share > usual) & (unlikely > np.log(max(len(terms), 1)) + 3)
    weights = np.log((toxic + 0.5) / (clean + 0.5) * (1 - usual) / max(usual, 1e-12))
    return Lexicon(terms[chosen], np.maximum(weights[chosen], 0.1))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    usual: float


def _raw(trees: GBTClassificationModel, measured: DataFrame) -> DataFrame:
    """Add ``raw``, the trees' own probability."""
    scored = trees.transform(measured.withColumn("vector", array_to_vector("features")))
    return scored.withColumn("raw", vector_to_array("probability")[1]).select(*measured.columns, "raw")


def train(
    docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, key: str = "doc_id", text: str = "text", toxic: str = "toxic"
) -> ToxicityModel:
    """Fit on about ``labelled`` of the labelled documents; three quarters grow the trees, the rest
    calibrates them.

    Null labels don't count; of several labels for one key the highest does. If the labels don't
    show both kinds, there is nothing to learn: every text then scores the share of toxic ones.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col(toxic).isNotNull()).groupBy(key).agg(F.max(toxic).alias("toxic"))
    bucket = F.pmod(F.xxhash64(key), F.lit(max(marks.count(), 1)))
    chosen = F.broadcast(marks.where(bucket < labelled))  # Bounded by ``labelled``.
    fold = F.pmod(F.xxhash64(key, F.lit("fold")), F.lit(4))
    sample = docs.select(key, text).join(chosen, key).select(text, "toxic", (fold == 0).alias("calibrates")).checkpoint()
    usual = sample.agg(F.avg("toxic")).first()[0] or 0.0
    lexicon = learn_terms(sample.where("NOT calibrates"), text)
    measured = measure(sample, lexicon, text).withColumn("toxic", F.col("toxic").cast("double")).coalesce(4).checkpoint()
    fitted = measured.where("NOT calibrates").withColumn("vector", array_to_vector("features"))
    if fitted.select("toxic").distinct().count() < 2:
        return ToxicityModel(lexicon, None, None, usual)
    trees = GBTClassifier(featuresCol="vector", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=1).fit(fitted)
    held = _raw(trees, measured.where("calibrates"))
    if held.isEmpty():
        return ToxicityModel(lexicon, trees, None, usual)
    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(held)
    return ToxicityModel(lexicon, trees, calibration, usual)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Replace the text by ``score``, from 0 to 1: how likely the text is to be labelled toxic.

    Only the text is read. Null texts count as empty; columns named ``features``, ``raw`` or ``score``
    are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "features", "raw", "score")]
    if model.trees is None:
        return docs.select(*kept, F.lit(float(model.usual)).alias("score"))
    raw = _raw(model.trees, measure(docs.select(*kept, text), model.lexicon, text)).drop("features")
    if model.calibration is None:
        return raw.withColumnRenamed("raw", "score")
    return model.calibration.transform(raw).drop("raw")
