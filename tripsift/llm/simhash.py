"""SimHash near-duplicates through a Gray-ordered hierarchical index.

Fingerprints that differ in at most ``max_bits`` of 64 bits agree on at least one of
``max_bits + 1`` bit blocks. Fingerprints are dealt out by (block, value of that block), so linked
ones meet in one task, and every task indexes what it gets: sorted by Gray rank, neighbours differ
in few bits; each node of the index holds the bits that all fingerprints below it share and that
no node above holds. A search adds up differences on the way down and leaves a node as soon as
they exceed the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.components import connected_components, joined_numbers
from tripsift.llm.text import TextBatch, signed, slices, text_batch

FAN_OUT = 8
# A shingle takes 64 bytes while its bits are counted, so texts are taken in small parts.
_SLICE = 2 << 20
_FRONTIER = 1 << 20


def _shingle_hashes(b: TextBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 (seed 42) of each shingle, and the number of shingles of each text."""
    counts = np.zeros(b.n, np.int64)
    out: list[int] = []
    digest = xxhash.xxh64_intdigest
    for i in range(b.n):
        words = b.text(i).split()
        if not words:
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = ends - np.array([len(w) + 1 for w in words])
        k = min(size, len(words))
        first = starts[: len(words) - k + 1].tolist()
        last = (ends[k - 1 :] - 1).tolist()
        out += [digest(line[s:e], 42) for s, e in zip(first, last)]
        counts[i] = len(first)
    return np.array(out, np.uint64), counts


def _fingerprints(b: TextBatch, size: int) -> np.ndarray:
    hashes, counts = _shingle_hashes(b, size)
    result = np.zeros(b.n, np.uint64)
    some = np.flatnonzero(counts)
    if not len(some):
        return result
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    first = (np.cumsum(counts) - counts)[some]
    ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    result[some] = np.packbits(2 * ones > counts[some, None], axis=1).view(">u8").ravel()
    return result


def fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """Replace the text column by ``simhash`` (long): a bit is set if more than half of the hashes
    of the text's word shingles have it.

    A-Z are folded to a-z. Repeated shingles count each time; a text with fewer words is one
    shingle; one without words, or a null text, has fingerprint 0.
    """
    kept = [c for c in docs.columns if c not in (text, "simhash")]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField("simhash", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, _SLICE):
                found = _fingerprints(text_batch(part.column(text), lower=True), shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(signed(found))], [*kept, "simhash"]
                )

    return docs.select(*kept, text).mapInArrow(run, schema)


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The position of each bit pattern in Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


class GrayIndex:
    """A tree over distinct fingerprints in Gray order; level 0 holds the fingerprints."""

    def __init__(self, prints: np.ndarray, fan_out: int = FAN_OUT):
        self.prints = prints[np.argsort(gray_rank(prints))]
        self.fan_out = fan_out
        ones, zeros = self.prints, ~self.prints
        shared = [(ones, ones | zeros)]
        while len(ones) > 1:
            cuts = np.arange(0, len(ones), fan_out)
            ones = np.bitwise_and.reduceat(ones, cuts)
            zeros = np.bitwise_and.reduceat(zeros, cuts)
            shared.append((ones, ones | zeros))
        # A node keeps only the shared bits that its parent does not hold already.
        self.levels = []
        for k, (value, mask) in enumerate(shared):
            if k + 1 < len(shared):
                mask = mask & ~shared[k + 1][1][np.arange(len(mask)) // fan_out]
            self.levels.append((value, mask))

    def search(self, queries: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query number, print number) within ``max_bits``, in bounded blocks."""
        top = len(self.levels) - 1
        step = max(1, _FRONTIER // 64)
        stack = []
        for at in range(0, len(queries), step):
            q = np.arange(at, min(at + step, len(queries)))
            stack.append((top, q, np.zeros(len(q), np.int64), np.zeros(len(q), np.int64)))
        while stack:
            level, q, node, apart = stack.pop()
            value, mask = self.levels[level]
            apart = apart + np.bitwise_count((queries[q] ^ value[node]) & mask[node])
            near = apart <= max_bits
            q, node, apart = q[near], node[near], apart[near]
            if not level:
                if len(q):
                    yield q, node
                continue
            below = len(self.levels[level - 1][0])
            for at in range(0, len(q), _FRONTIER // self.fan_out):
                part = slice(at, at + _FRONTIER // self.fan_out)
                child = (node[part, None] * self.fan_out + np.arange(self.fan_out)).ravel()
                real = child < below
                stack.append(
                    (
                        level - 1,
                        np.repeat(q[part], self.fan_out)[real],
                        child[real],
                        np.repeat(apart[part], self.fan_out)[real],
                    )
                )


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (column ``simhash``) such that two
    fingerprints are joined by links if and only if a chain of steps of at most ``max_bits``
    differing bits joins them.

    A task links each fingerprint to the smallest one that it reaches among those dealt to the
    task, so the number of links does not grow with the square of a group.
    """
    blocks = max_bits + 1
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    keys = [
        F.struct(
            F.lit(k).alias("block"),
            F.shiftrightunsigned("simhash", edges[k])
            .bitwiseAND(F.lit((1 << (edges[k + 1] - edges[k])) - 1))
            .alias("value"),
        )
        for k in range(blocks)
    ]
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (
        prints.select("simhash", F.explode(F.array(*keys)).alias("key"))
        .select("simhash", "key.block", "key.value")
        .repartition(parts, "block", "value")
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"simhash": [], "block": [], "value": []}, dtype="int64"), *batches])
        for _, group in rows.groupby("block"):
            own = np.unique(group["simhash"].to_numpy(np.int64).view(np.uint64))
            index = GrayIndex(own)
            label = joined_numbers(len(own), index.search(index.prints, max_bits))
            far = np.flatnonzero(label != np.arange(len(own)))
            if len(far):
                yield pd.DataFrame({"a": signed(index.prints[far]), "b": signed(index.prints[label[far]])})

    return dealt.mapInPandas(run, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each row's ``key``, ``simhash`` and ``component_id``, the smallest key that it reaches over
    links of at most ``max_bits`` differing bits. Texts without words are linked like any other.
    """
    prints = fingerprints(docs.select(key, text), shingle_words, text).checkpoint()
    first = prints.groupBy("simhash").agg(F.min(key).alias("first"))
    joined = connected_components(near_links(first.select("simhash"), max_bits))
    groups = (
        first.join(joined.withColumnRenamed("node", "simhash"), "simhash", "left")
        .withColumn("component", F.coalesce("component", "simhash"))
        .select("simhash", "component", "first")
        .checkpoint()
    )
    lowest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = groups.join(lowest, "component").select("simhash", "component_id")
    return prints.join(classes, "simhash").select(key, "simhash", "component_id")
