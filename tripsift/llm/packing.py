"""Sequence packing as a cutting-stock problem.

Pieces of documents are counted by length class. A linear program over patterns (how many pieces
of each class share one sequence) decides how often to use each pattern; new patterns are priced
by a knapsack over the program's dual values until none helps. Whole uses of a pattern are kept,
the few pieces left over are packed largest first, and pieces ranked within their class then take
their places. Only the length histogram reaches the driver, whatever the number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.text import slices, text_batch
from tripsift.llm.tokens import WordTokenizer

CAPACITY = 2048
CLASS_WIDTH = 8
RANK_GROUPS = 64
Pattern = tuple[tuple[int, int], ...]


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = CAPACITY, with_ids: bool = True,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Token pieces of at most ``capacity`` ids: ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers), ``doc_tokens`` and, if asked for, ``ids``.

    Each text's ids are followed by ``end_id``; a null text counts as empty. Only documents longer
    than a sequence are cut.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        config = docs.sparkSession.sparkContext.broadcast(f.read())
    schema = T.StructType(
        [docs.schema[key]]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")]
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(config.value)
        for batch in batches:
            for part in slices(batch, text):
                ids, borders = tokenizer.encode(text_batch(part.column(text), lower=True), end_id)
                sizes = np.diff(borders)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(sizes[doc] - start, capacity)
                begin = borders[doc] + start
                raw = ids.astype("<u4")
                sums = [zlib.crc32(raw[a : a + n]) for a, n in zip(begin.tolist(), length.tolist())]
                columns = [part.column(key).take(pa.array(doc)), *map(pa.array, (start, length)), pa.array(sums, pa.int64()), pa.array(sizes[doc])]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(key, text).mapInArrow(run, schema)


def _best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable set of classes that fits: an unbounded knapsack."""
    best = np.zeros(room + 1)
    taken = np.full(room + 1, -1)
    for r in range(1, room + 1):
        fit = sizes <= r
        worth = np.where(fit, values + best[np.maximum(r - sizes, 0)], 0.0)
        i = int(worth.argmax())
        if worth[i] > best[r - 1] + 1e-12:
            best[r], taken[r] = worth[i], i
        else:
            best[r], taken[r] = best[r - 1], -2
    counts = np.zeros(len(sizes))
    r = room
    while r > 0 and taken[r] != -1:
        if taken[r] == -2:
            r -= 1
        else:
            counts[taken[r]] += 1
            r -= int(sizes[taken[r]])
    return float(best[room]), counts


def _first_patterns(sizes: np.ndarray, need: np.ndarray, room: int) -> np.ndarray:
    """A column per class: sequences filled largest first, each used until a class runs out."""
    left, alive = need.copy(), np.ones(len(sizes), bool)
    columns = []
    while alive.any():
        counts, free = np.zeros(len(sizes)), room
        for i in np.flatnonzero(alive)[::-1]:
            counts[i], free = free // sizes[i], free % sizes[i]
        uses = np.where(counts > 0, left / np.maximum(counts, 1), np.inf)
        left = np.maximum(left - uses.min() * counts, 0)
        alive[int(uses.argmin())] = False
        columns.append(counts)
    return np.stack(columns, axis=1)


def plan_patterns(demand: dict[int, int], room: int, tolerance: float = 1e-3) -> list[tuple[Pattern, int]]:
    """Patterns, as (class, count) pairs, and how many sequences use each.

    ``demand`` maps a class, whose number is its size in units of the class width, to its pieces.
    Every piece gets exactly one place. The program stops within ``tolerance`` of its optimum.
    """
    sizes = np.array(sorted(c for c, n in demand.items() if n > 0), dtype=np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[c] for c in sizes.tolist()], dtype=np.int64)
    # A slight, fixed unevenness keeps the program from cycling between equal solutions.
    target = need + np.linspace(1e-7, 2e-7, len(sizes))
    basis = _first_patterns(sizes, target, room)
    least = float((sizes * need).sum() / room)
    for _ in range(50 * len(sizes)):
        duals = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = _best_pattern(np.maximum(duals, 0), sizes, room)
        uses, step = np.linalg.solve(basis, np.stack([target, column], axis=1)).T
        # No plan can do with fewer than sum(uses) / value sequences, nor with less room than the
        # pieces fill; stop once either is near enough.
        if uses.sum() - max(uses.sum() / value, least) <= max(0.5, tolerance * least):
            break
        ratio = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    uses = np.floor(np.linalg.solve(basis, target) + 1e-6).astype(np.int64)
    plan: list[tuple[Pattern, int]] = []
    left = need.copy()
    for k in np.argsort(-uses, kind="stable"):
        counts = basis[:, k].astype(np.int64)
        n = min([int(uses[k]), *(left[counts > 0] // counts[counts > 0]).tolist()])
        if n > 0:
            plan.append((tuple((int(sizes[i]), int(counts[i])) for i in np.flatnonzero(counts)), n))
            left -= n * counts
    # What rounding leaves is less than one sequence per pattern.
    bins: list[dict[int, int]] = []
    free: list[int] = []
    for size, n in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(n):
            fits = [(f, i) for i, f in enumerate(free) if f >= size]
            i = min(fits)[1] if fits else len(bins)
            if not fits:
                bins.append({})
                free.append(room)
            bins[i][size] = bins[i].get(size, 0) + 1
            free[i] -= size
    return plan + [(tuple(b.items()), 1) for b in bins]


def pack(pieces: DataFrame, capacity: int = CAPACITY, width: int = CLASS_WIDTH, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``start``, ``length``) of 1 to ``capacity`` ids.

    A class holds lengths up to ``width`` apart and is packed at its greatest length. Ranks within
    a class are counted in ``RANK_GROUPS`` hashed groups, so a common length is no single task.
    """
    spark = pieces.sparkSession
    ranked = pieces.withColumn("size_class", F.ceil(F.col("length") / width).cast("int")).withColumn(
        "rank_group", F.pmod(F.xxhash64(key, "start", "ids_crc32"), F.lit(RANK_GROUPS)).cast("int")
    )
    demand: dict[int, int] = {}
    before = []
    for r in ranked.groupBy("size_class", "rank_group").count().orderBy("size_class", "rank_group").collect():
        before.append((r["size_class"], r["rank_group"], demand.get(r["size_class"], 0)))
        demand[r["size_class"]] = demand.get(r["size_class"], 0) + r["count"]
    places, used, sequences = [], dict.fromkeys(demand, 0), 0
    for pattern, n in plan_patterns(demand, capacity // width):
        for size, count in pattern:
            places.append((size, used[size], used[size] + n * count, count, sequences))
            used[size] += n * count
        sequences += n
    firsts = spark.createDataFrame(before, "size_class int, rank_group int, ranks_before long")
    table = spark.createDataFrame(places, "size_class int, from_rank long, to_rank long, per_sequence long, first_sequence long")
    in_group = Window.partitionBy("size_class", "rank_group").orderBy(F.desc("length"), key, "start", "ids_crc32")
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("length"), key, "start", "rank")
    return (
        ranked.withColumn("in_group", F.row_number().over(in_group) - 1)
        .join(F.broadcast(firsts), ["size_class", "rank_group"])
        .withColumn("rank", F.col("ranks_before") + F.col("in_group"))
        .join(F.broadcast(table), "size_class")
        .where("rank >= from_rank AND rank < to_rank")
        .withColumn("sequence_id", F.expr("first_sequence + (rank - from_rank) div per_sequence"))
        .withColumn("offset", F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
