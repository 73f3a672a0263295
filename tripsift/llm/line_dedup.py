"""Line deduplication by an exact set-similarity join.

A line is the set of its words. Two sets with Jaccard similarity of at least ``t`` share a word
among the rarest ``n - ceil(t * n) + 1`` of each, so only lines that share such a word meet. Their
lengths, the word's place in both and a parity signature, which grows with the line, rule out nearly
all others. What is left is compared word by word, in one small group per shared word, and the groups
of common words are split into blocks. A line goes if an earlier line matches it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.membership import bit_table, maybe_in
from tripsift.llm.text import mixed, runs, signed, slices, text_batch

SIMILARITY = 0.8
# Suspect lines that are compared in one group.
GROUP = 512
# Words that occur more often than this, and four times as often as most, are dealt out in blocks.
COMMON = 1 << 17
# A signature has 128 bits for lines of up to so many words, and twice as many for each doubling.
NARROW = 150
_RARITY = 1 << 16
_BLOCKS = 16


def _record(width: int) -> np.dtype:
    """A word of a line's prefix: the line, its size, the word's place in it, the line's two rarest
    words, and its signature."""
    return np.dtype([("token", "<u4"), ("heads", "<u4", 2), ("line", "<u8"), ("size", "<i4"), ("place", "<i4"), ("bits", "<u8", width)])


@dataclass
class Sets:
    """Distinct words of some lines, rarest first: line ``i`` owns ``size[i]`` from ``first[i]`` on."""

    words: np.ndarray
    first: np.ndarray
    size: np.ndarray


@dataclass
class Lines:
    """The lines of a batch that have words, and those words in order."""

    doc: np.ndarray
    number: np.ndarray
    identity: np.ndarray
    begin: np.ndarray
    count: np.ndarray
    words: np.ndarray

    def once(self) -> np.ndarray:
        """One of each set of equal lines."""
        return np.unique(self.identity, return_index=True)[1]

    def sets(self, chosen: np.ndarray, rarity: np.ndarray) -> Sets:
        h = self.words[runs(self.begin[chosen], self.count[chosen])]
        line = np.repeat(np.arange(len(chosen)), self.count[chosen])
        # One total order of words for all lines: by rarity level, then by hash.
        rank = rarity[h & np.uint64(_RARITY - 1)].astype(np.uint64) << np.uint64(32) | (h & np.uint64(0xFFFFFFFF))
        if len(chosen) < 1 << 24:
            order = np.argsort(line.astype(np.uint64) << np.uint64(40) | rank)
        else:
            order = np.lexsort((rank, line))
        line, h = line[order], h[order]
        new = np.ones(len(h), bool)
        new[1:] = (h[1:] != h[:-1]) | (line[1:] != line[:-1])
        line, h = line[new], h[new]
        first = np.searchsorted(line, np.arange(len(chosen)))
        return Sets(h, first, np.diff(np.append(first, len(h))))


def _lines(texts: pa.Array) -> Lines:
    b = text_batch(texts, lower=True)
    feeds = np.flatnonzero(b.data[: int(b.offsets[-1])] == 10)
    word_doc, h = b.word_doc(), b.hashes()
    # Numbers lines over the whole batch, so that each line has its own.
    line = np.searchsorted(feeds, b.starts) + word_doc
    begin = np.flatnonzero(np.diff(line, prepend=-1))
    count = np.diff(np.append(begin, len(line)))
    # Equal for lines with the same words, in whatever order.
    identity = mixed(np.add.reduceat(mixed(h), begin) + count.astype(np.uint64)) if len(h) else h
    doc = word_doc[begin]
    return Lines(doc, line[begin] - doc - np.searchsorted(feeds, b.offsets[:-1])[doc], identity, begin, count, h)


def _signatures(s: Sets, width: int) -> np.ndarray:
    """``64 * width`` bits for each set: each bit is the parity of the words that hash to it."""
    flips = np.zeros((len(s.words), width), np.uint64)
    flips[np.arange(len(s.words)), (s.words >> np.uint64(6)) % np.uint64(width)] = np.uint64(1) << (s.words & np.uint64(63))
    return np.bitwise_xor.reduceat(flips, s.first, axis=0)


def _prefixes(x: Lines, rarity: np.ndarray, blocks: np.ndarray, t: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The records of all lines, by width of signature, and a number for where each record belongs.
    A line whose partners may have the next width is in both. Lines with a common word are
    dealt into ``blocks`` of it, and two blocks meet in one place each."""
    once = x.once()
    widest = NARROW
    width, all_sets = 2, x.sets(once, rarity)
    least = 0.0
    while (all_sets.size > least).any():
        own = np.flatnonzero((all_sets.size > least) & (all_sets.size <= widest))
        size = all_sets.size[own]
        if len(own):
            s = Sets(all_sets.words[runs(all_sets.first[own], size)], np.cumsum(size) - size, size)
            length = size - np.ceil(t * size - 1e-9).astype(np.int64) + 1
            r = np.zeros(int(length.sum()), _record(width))
            r["token"] = s.words[runs(s.first, length)] >> np.uint64(32)
            second = np.minimum(s.first + 1, s.first + size - 1)
            r["heads"] = np.repeat(np.stack([s.words[s.first], s.words[second]], axis=1) >> np.uint64(32), length, axis=0)
            r["line"], r["size"] = np.repeat(x.identity[once[own]], length), np.repeat(size, length)
            r["place"] = runs(np.zeros_like(length), length)
            r["bits"] = np.repeat(_signatures(s, width), length, axis=0)
            n = blocks[s.words[runs(s.first, length)] & np.uint64(_RARITY - 1)]
            r, other, n = np.repeat(r, n), runs(np.zeros_like(n), n), np.repeat(n, n)
            own_block = (r["line"] % n.astype(np.uint64)).astype(np.int64)
            cell = np.minimum(own_block, other) * n + np.maximum(own_block, other)
            yield width, r, mixed(r["token"].astype(np.uint64) << np.uint64(32) | cell.astype(np.uint64))
        least, widest, width = t * widest, 2 * widest, 2 * width


def _count_words(docs: DataFrame, text: str) -> np.ndarray:
    """How often words occur, in ``_RARITY`` hashed counters. Any fixed order of words keeps the join
    exact; an order by these counts makes prefixes rare."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_RARITY, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                h = text_batch(part.column(text), lower=True).hashes()
                total += np.bincount((h & np.uint64(_RARITY - 1)).astype(np.int64), minlength=_RARITY)
        yield pa.RecordBatch.from_pydict(
            {"block": pa.array(range(_BLOCKS), pa.int32()), "counts": pa.array([c.tobytes() for c in total.reshape(_BLOCKS, -1)], pa.binary())}
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        if total:
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array(total, pa.int32()), "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())}
            )

    schema = "block int, counts binary"
    counts = np.zeros((_BLOCKS, _RARITY // _BLOCKS), np.int64)
    for row in docs.select(text).mapInArrow(count, schema).repartition(_BLOCKS, "block").mapInArrow(add, schema).collect():
        counts[row["block"]] += np.frombuffer(bytes(row["counts"]), np.int64)
    return counts.ravel()


def _near(a: np.ndarray, b: np.ndarray, t: float) -> np.ndarray:
    """Whether two lines that share a word can still be similar enough. Each differing word flips one
    bit of the signature at most. Pairs that share one of their rarest words before this one
    meet there and are left out here."""
    sizes = a["size"] + b["size"]
    needed = np.ceil(t / (1 + t) * sizes - 1e-9)
    possible = np.minimum(a["place"], b["place"]) + np.minimum(a["size"] - a["place"], b["size"] - b["place"])
    near = possible >= needed
    near &= np.bitwise_count(a["bits"] ^ b["bits"]).sum(axis=1) <= sizes - 2 * needed
    for i in range(2):
        for j in range(2):
            near &= (a["heads"][:, i] != b["heads"][:, j]) | (a["place"] <= i) | (b["place"] <= j)
    return near


def _suspects(r: np.ndarray, t: float) -> np.ndarray:
    """The rows (sorted by token and size) that pass every filter with some other row. Rows are held
    against the next one, then the one after that, and so on while sizes are near enough."""
    found = np.zeros(len(r), bool)
    left, step = np.arange(len(r)), 1
    while len(left):
        left = left[left + step < len(r)]
        open_ = (r["token"][left] == r["token"][left + step]) & (r["size"][left] >= t * r["size"][left + step] - 1e-9)
        left = left[open_]
        near = left[_near(r[left], r[left + step], t)]
        found[near] = found[near + step] = True
        step += 1
    return np.flatnonzero(found)


def _groups(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put suspect rows (sorted by token) into groups of at most two blocks of ``GROUP`` lines, so that
    any two rows of one token meet in some group: the rows' positions, and a number for each group."""
    begin = np.flatnonzero(np.diff(r["token"].astype(np.int64), prepend=-1))
    count = np.diff(np.append(begin, len(r)))
    block = runs(np.zeros_like(begin), count) // GROUP
    blocks = np.repeat(-(-count // GROUP), count)
    row = np.repeat(np.arange(len(r)), blocks)
    other = runs(np.zeros_like(blocks), blocks)
    low, high = np.minimum(block[row], other).astype(np.uint64), np.maximum(block[row], other).astype(np.uint64)
    return row, mixed(r["token"][row].astype(np.uint64) << np.uint64(32) | low << np.uint64(16) | high)


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with lines to remove: ``key`` and ``removed_lines`` (numbers from 0).

    Lines are compared over all documents, in order of (key, line number). A line goes if an
    earlier one has a Jaccard similarity of at least ``similarity``, whatever their length. A-Z count
    as a-z. Lines without a word stay. Documents without a key are left alone; those that share one
    count as one document. Null texts have no lines to remove.
    """
    t = similarity
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(key, text).where(F.col(key).isNotNull())
    counts = _count_words(docs, text)
    rarity = np.minimum(np.log2(counts + 1) * 5, 255).astype(np.uint8)
    blocks = np.ceil(np.maximum(counts, 1) / max(COMMON, 4 * counts.mean())).astype(np.int64)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Lines]]:
        for batch in batches:
            for part in slices(batch, text):
                yield part, _lines(part.column(text))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in each(batches):
            found = [part.column(key).take(pa.array(x.doc)), pa.array(x.number, pa.int32()), pa.array(signed(x.identity))]
            yield pa.RecordBatch.from_arrays(found, [key, "number", "line"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in each(batches):
            for width, r, where in _prefixes(x, rarity, blocks, t):
                part = (where % np.uint64(parts)).astype(np.int64)
                r = r[np.argsort(part, kind="stable")]
                cuts = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=parts))]).tolist()
                some = [k for k in range(parts) if cuts[k + 1] > cuts[k]]
                rows = [r[cuts[k] : cuts[k + 1]].tobytes() for k in some]
                found = [pa.array(some, pa.int32()), pa.array([width] * len(some), pa.int32()), pa.array(rows, pa.binary())]
                yield pa.RecordBatch.from_arrays(found, ["part", "width", "prefixes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealt: dict[tuple[int, int], list[bytes]] = {}
        for batch in batches:
            for part, width, rows in zip(*(c.to_pylist() for c in batch.columns)):
                dealt.setdefault((part, width), []).append(rows)
        while dealt:
            (_, width), rows = dealt.popitem()
            r = np.frombuffer(b"".join(rows), _record(width))
            r = r[np.lexsort((r["line"], r["token"].astype(np.uint64) << np.uint64(32) | r["size"].astype(np.uint64)))]
            new = np.ones(len(r), bool)
            new[1:] = (r["token"][1:] != r["token"][:-1]) | (r["line"][1:] != r["line"][:-1])
            r = r[new]
            r = r[_suspects(r, t)]
            row, group = _groups(r)
            yield pa.RecordBatch.from_arrays([pa.array(signed(group)), pa.array(signed(r["line"][row]))], ["suspects", "line"])

    lines = docs.mapInArrow(describe, T.StructType([docs.schema[key], *T._parse_datatype_string("number int, line long").fields])).checkpoint()
    place = F.struct(key, "number")
    firsts = lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    dealt = docs.select(text).mapInArrow(prefixes, "part int, width int, prefixes binary").repartition(parts, "part")
    groups = dealt.mapInArrow(meet, "suspects long, line long").checkpoint()
    asked = bit_table(groups, "line")

    def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, x in each(batches):
            once = x.once()
            once = once[maybe_in(asked, x.identity[once])]
            s = x.sets(once, rarity)
            words = [s.words[a : a + n].tobytes() for a, n in zip(s.first.tolist(), s.size.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(signed(x.identity[once])), pa.array(words, pa.binary())], ["line", "words"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by group and place, so a line that is in a group twice comes twice in a row.
        group, last, earlier = None, None, []
        for batch in batches:
            gone = []
            for own_group, line, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if own_group != group:
                    group, last, earlier = own_group, None, []
                if line == last:
                    continue
                last = line
                own = frozenset(np.frombuffer(packed, np.uint64).tolist())
                if any(_similar(own, e, t) for e in earlier):
                    gone.append(line)
                earlier.append(own)
            yield pa.RecordBatch.from_pydict({"line": pa.array(gone, pa.int64())})

    sets = docs.select(text).mapInArrow(word_sets, "line long, words binary").dropDuplicates(["line"])
    compared = groups.join(firsts.join(sets, "line"), "line").select("suspects", "line", "words", "first")
    ordered = compared.repartition("suspects").sortWithinPartitions("suspects", "first", "line").select("suspects", "line", "words")
    similar = ordered.mapInArrow(verify, "line long").distinct().withColumn("similar", F.lit(True))
    decided = firsts.join(similar, "line", "left").where("copies > 1 OR similar")
    removed = lines.join(decided, "line").where(F.col("similar").isNotNull() | (place > F.col("first")))
    return removed.groupBy(key).agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))


def _similar(a: frozenset[int], b: frozenset[int], t: float) -> bool:
    """Whether two sets are similar enough; their sizes may settle it."""
    if min(len(a), len(b)) < t * max(len(a), len(b)) - 1e-9:
        return False
    both = len(a & b)
    return both >= t * (len(a) + len(b) - both) - 1e-9


def without_lines(docs: DataFrame, removed: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their removed lines; one that loses its last words goes as a whole."""
    gone = removed.select(F.col(key).alias("_removed_from"), F.col("removed_lines").alias("_removed"))
    joined = docs.join(gone, F.col(key) == F.col("_removed_from"), "left")
    kept = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("_removed", i))
    return (
        joined.withColumn(text, F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(kept, "\n")))
        .where(F.col("_removed").isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
        .select(docs.columns)
    )
