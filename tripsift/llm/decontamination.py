"""Benchmark decontamination by shared q-grams.

If a benchmark item occurs in a document with at most ``k`` edits, the two share at least
``n - q + 1 - k * q`` of the item's ``n - q + 1`` q-grams, and those lie on neighbouring diagonals.
Shared q-grams are therefore counted in overlapping bands of diagonals; bands that reach the bound
are verified by a banded alignment.

Items too short for that bound allow no edits. They are searched all at once, as exact copies that
begin and end at word borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.text import _PAD, runs, slices, text_batch

Q = 12
EDITS_PER = 16
LEAST_BYTES = 60
BLOCK_BYTES = 4 << 20
_TABLE_BITS = 22


def _folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with white-space runs as one space and Latin capitals (À to Þ) folded like A to Z,
    and where each byte stood."""
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    data = data + (capital * np.uint8(32))
    space = (data == 32) | ((data >= 9) & (data <= 13))
    keep = ~space
    keep[:1] = True
    keep[1:] |= ~space[:-1]
    at = np.flatnonzero(keep)
    return np.where(space[at], np.uint8(32), data[at]), at


def _grams(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes at each position; ``data`` ends in eight spare bytes."""
    n = max(len(data) - _PAD - Q + 1, 0)
    at8 = np.ndarray((len(data) - _PAD + 1,), dtype="<u8", buffer=data, strides=(1,))
    first, second = at8[:n], at8[Q - 8 : Q - 8 + n]
    h = (first * np.uint64(0x9E3779B97F4A7C15)) ^ (second * np.uint64(0xC2B2AE3D27D4EB4F))
    return h ^ (h >> np.uint64(32))


@dataclass
class Items:
    """Benchmark items with an index of their q-grams. ``ids`` holds those of ``texts``, then those of
    ``short``, the items that are searched as exact copies."""

    ids: np.ndarray
    texts: list[bytes]
    gram: np.ndarray
    first: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray
    short: list[bytes]


def _indexed(rows: list[tuple[int, str]]) -> Items:
    ids, texts, grams, item, place = [], [], [], [], []
    short: list[tuple[int, bytes]] = []
    for item_id, text in rows:
        b = text_batch(pa.array([text]), lower=True)
        body = _folded(b.data[:-_PAD])[0].tobytes().strip()
        if len(body) < LEAST_BYTES:
            short += [(item_id, body)] * bool(body)
            continue
        g = _grams(np.frombuffer(body + bytes(_PAD), np.uint8))
        grams.append(g)
        item.append(np.full(len(g), len(ids)))
        place.append(np.arange(len(g)))
        ids.append(item_id)
        texts.append(body)
    none = [np.zeros(0, np.int64)]
    all_grams = np.concatenate(grams or [np.zeros(0, np.uint64)])
    order = np.argsort(all_grams, kind="stable")
    gram, first = np.unique(all_grams[order], return_index=True)
    seen = np.zeros(1 << _TABLE_BITS, bool)
    seen[gram & np.uint64(len(seen) - 1)] = True
    return Items(
        np.array([*ids, *(i for i, _ in short)], np.int64), texts, gram, np.append(first, len(order)),
        np.concatenate(item or none)[order], np.concatenate(place or none)[order], seen, [body for _, body in short],
    )


def _automaton(short: list[bytes]) -> ahocorasick.Automaton:
    """Finds all short items in one pass. Bytes are read as Latin-1 characters, one for one."""
    numbers: dict[str, list[int]] = {}
    for k, body in enumerate(short):
        numbers.setdefault(body.decode("latin-1"), []).append(k)
    found = ahocorasick.Automaton()
    for body, same in numbers.items():
        found.add_word(body, (len(body), same))
    found.make_automaton()
    return found


def _exact(body: np.ndarray, text_ends: np.ndarray, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, int, int, int]]:
    """(text, short item, start, end) of each exact copy between word borders."""
    letter = np.zeros(256, bool)
    letter[48:58] = letter[97:123] = letter[128:] = True
    # Where a word goes on: a letter or digit after another one, in the same text.
    inside = np.zeros(len(body) + 1, bool)
    inside[1:-1] = letter[body[1:]] & letter[body[:-1]]
    inside[text_ends] = False
    for last, (size, same) in automaton.iter(body.tobytes().decode("latin-1")):
        start, end = last + 1 - size, last + 1
        if not inside[start] and not inside[end]:
            doc = int(np.searchsorted(text_ends, start, "right")) - 1
            if end <= text_ends[doc + 1]:
                yield from ((doc, k, start, end) for k in same)


def aligned(item: bytes, region: bytes, budget: int) -> tuple[int, int, int] | None:
    """The stretch of ``region`` nearest to ``item`` as (edits, start, end), if within budget.

    Rows of the alignment are computed for the diagonals that the region's length leaves.
    """
    found = region.find(item)
    if found >= 0:
        return 0, found, found + len(item)
    text = np.frombuffer(region, np.uint8)
    width = max(len(text) - len(item), 0) + budget
    big = len(item) + len(text)
    cols = np.arange(len(text) + 1)
    cost, origin = np.zeros(len(cols), np.int64), cols.copy()
    for i, byte in enumerate(item, 1):
        step = np.full(len(cols), big)
        step[1:] = cost[:-1] + (text != byte)
        down = cost + 1
        start = np.where(down < np.append(big, step[1:]), origin, np.append(0, origin[:-1]))
        best = np.minimum(down, step)
        outside = (cols < i - budget) | (cols > i + width)
        best[outside] = big
        # Insertions run along the row: a running minimum over cost minus column.
        level = best - cols
        low = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == low, cols, 0))
        cost, origin = low + cols, start[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    return int(cost[end]), int(origin[end]), end


def _matches(texts: pa.Array, items: Items, automaton: ahocorasick.Automaton | None) -> list[tuple[int, int, int, int, int]]:
    """(text, item, start, end, edits) of each occurrence, with byte positions in the text."""
    b = text_batch(texts, lower=True)
    body, origin = _folded(b.data[:-_PAD])
    text_ends = np.searchsorted(origin, b.offsets)
    out = set()
    if automaton and len(body):
        for doc, k, s, e in _exact(body, text_ends, automaton):
            shift = int(b.offsets[doc])
            out.add((doc, len(items.texts) + k, int(origin[s]) - shift, int(origin[e - 1]) + 1 - shift, 0))
    if not items.texts:
        return sorted(out)
    g = _grams(np.concatenate([body, np.zeros(_PAD, np.uint8)]))
    at = np.flatnonzero(items.seen[g & np.uint64(len(items.seen) - 1)])
    row = np.minimum(np.searchsorted(items.gram, g[at]), len(items.gram) - 1)
    real = items.gram[row] == g[at]
    at, row = at[real], row[real]
    counts = items.first[row + 1] - items.first[row]
    posting = runs(items.first[row], counts)
    at = np.repeat(at, counts)
    item = items.item[posting]
    sizes = np.array([len(t) for t in items.texts])
    budget = sizes // EDITS_PER
    diagonal = at - items.place[posting] + sizes.max()
    # An occurrence spans at most `budget` diagonals to either side, so it lies wholly in one of
    # the two overlapping bands of twice that width.
    half = 2 * budget[item] + 1
    band = np.concatenate([diagonal // (2 * half) * 2, (diagonal + half) // (2 * half) * 2 + 1])
    item = np.concatenate([item, item])
    span = int(band.max()) + 1 if len(band) else 1
    key, shared = np.unique(item * span + band, return_counts=True)
    item, band = key // span, key % span
    least = np.maximum(sizes - Q + 1 - budget * Q, 1)
    keep = shared >= least[item]
    for i, k in zip(item[keep].tolist(), band[keep].tolist()):
        half = 2 * int(budget[i]) + 1
        low = (k // 2) * 2 * half - (half if k % 2 else 0) - int(sizes.max())
        start, end = max(low - int(budget[i]), 0), min(low + 2 * half + int(sizes[i] + budget[i]), len(body))
        # A band may reach over the border of a text: each text in it is searched by itself.
        for doc in range(int(np.searchsorted(text_ends, start, "right")) - 1, int(np.searchsorted(text_ends, end, "left"))):
            a, z = max(start, int(text_ends[doc])), min(end, int(text_ends[doc + 1]))
            if z - a < sizes[i] - budget[i]:
                continue
            hit = aligned(items.texts[i], body[a:z].tobytes(), int(budget[i]))
            if hit:
                edits, s, e = hit
                shift = int(b.offsets[doc])
                out.add((doc, i, int(origin[a + s]) - shift, int(origin[a + e - 1]) + 1 - shift, edits))
    return sorted(out)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Every occurrence of a benchmark item in a document: ``key``, ``item_id``, ``start`` and
    ``end`` (bytes of the text) and ``edits``.

    Latin capitals are folded to small letters and white-space runs to one space. An item may differ by one byte in
    ``EDITS_PER``; one under ``LEAST_BYTES`` bytes must be there as it is, between word borders. Null
    and blank texts are left out. Benchmarks of any size are searched in blocks of ``block_bytes``.
    """
    schema = T.StructType(
        [docs.schema[key]] + [T.StructField(c, T.LongType()) for c in ("item_id", "start", "end", "edits")]
    )

    def search(items: Items) -> DataFrame:
        if not len(items.ids):
            return docs.sparkSession.createDataFrame([], schema)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(items.short) if items.short else None
            for batch in batches:
                for part in slices(batch, text):
                    found = _matches(part.column(text), items, automaton)
                    if found:
                        doc, item, start, end, edits = map(np.array, zip(*found))
                        yield pa.RecordBatch.from_arrays(
                            [part.column(key).take(pa.array(doc)), pa.array(items.ids[item]), *map(pa.array, (start, end, edits))],
                            schema.names,
                        )

        return docs.select(key, text).mapInArrow(run, schema)

    result = docs.sparkSession.createDataFrame([], schema)
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select("item_id", "text").where(F.col("text").isNotNull()).distinct().toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"].encode())
        if size >= block_bytes:
            result, block, size = result.union(search(_indexed(block))), [], 0
    return result.union(search(_indexed(block)))


def without_leaks(docs: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark item was found."""
    return docs.join(leaks.select(key).distinct(), key, "left_anti").select(docs.columns)
