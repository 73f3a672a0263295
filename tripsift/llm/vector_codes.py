"""Compression of embeddings into short codes by Lloyd's algorithm over cover trees.

Vectors are cut into equal parts. Each part position has a codebook, and a vector's code names the
nearest entry for each of its parts. To learn the codebooks, the parts of a few thousand rows at a
time are put into a cover tree, once. A node knows how far its subtree reaches, and cumulative sums
give the total of all parts below it. So where the triangle inequality shows that one entry is
nearest to a whole subtree, the subtree is assigned at once; only the others are opened.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.text import runs
from tripsift.llm.vectors import integer_rows, same_length, squared_distances, usable
from tripsift.session import new_work_dir

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
TREE_ROWS = 1024


@dataclass
class CoverTree:
    """Points in depth-first order: the subtree of node ``i`` is ``i`` to ``end[i] - 1``. ``row`` is
    each point's place in the input, ``radius`` the largest distance within a node's subtree."""

    points: np.ndarray
    row: np.ndarray
    parent: np.ndarray
    end: np.ndarray
    radius: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> "CoverTree":
        distance = np.sqrt(np.maximum(squared_distances(points, points), 0))
        n = len(points)
        row, parent, end, radius = [], [], np.zeros(n, np.int32), np.zeros(n)

        def place(point: int, below: np.ndarray, above: int) -> None:
            at = len(row)
            row.append(point)
            parent.append(above)
            reach = radius[at] = distance[point, below].max(initial=0)
            while len(below):
                if reach == 0:  # Copies of the point.
                    copies = range(len(row), len(row) + len(below))
                    end[copies] = np.arange(1, len(below) + 1) + len(row)
                    row.extend(below.tolist())
                    parent.extend([at] * len(below))
                    break
                reach /= 2
                far = distance[point, below] > reach
                rest, below = below[far], below[~far]
                while len(rest):
                    near = distance[rest[0], rest] <= reach
                    place(int(rest[0]), rest[near][1:], at)
                    rest = rest[~near]
                reach = distance[point, below].max(initial=0)
            end[at] = len(row)

        if n:
            place(0, np.arange(1, n), -1)
        order = np.array(row, np.int32)
        return cls(points[order], order, np.array(parent, np.int32), end, radius)

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of points (first, end) that have the same nearest entry, and that entry. Among
        equally near entries the first counts."""
        starts, ends, nearest = [], [], []
        opened = np.zeros(len(self.row), bool)
        level = np.zeros(min(len(self.row), 1), np.int64)
        while len(level):
            apart = squared_distances(self.points[level], entries)
            best = apart.argmin(axis=1)
            every = np.arange(len(level))
            own = np.sqrt(np.maximum(apart[every, best], 0))
            apart[every, best] = np.inf
            other = np.sqrt(np.maximum(apart.min(axis=1), 0))
            reach = self.radius[level]
            whole = (reach == 0) | (own + 2 * reach + 1e-6 * (1 + own + reach) < other)
            starts.append(level)
            ends.append(np.where(whole, self.end[level], level + 1))
            nearest.append(best)
            opened[:] = False
            opened[level[~whole]] = True
            level = np.flatnonzero(opened[self.parent] & (self.parent >= 0))
        return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, ends, nearest))


@dataclass(frozen=True)
class Codebooks:
    """``entries[p, e]`` is entry ``e`` for part position ``p``, in integers of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Digest of all components, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _first_entries(vectors: DataFrame, key: str, vector: str, parts: int, entries: int, scale: int) -> np.ndarray:
    """The parts of the vectors with the smallest keys. As many rows as entries reach the driver."""
    rows = vectors.where(F.col(key).isNotNull()).orderBy(key, vector).select(vector).limit(entries).collect()
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    length = len(rows[0][0])
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    alike = pa.array([r[0] for r in rows if len(r[0]) == length], pa.list_(pa.float64()))
    whole = integer_rows(alike, scale, length).astype(np.int64)
    return whole.reshape(len(whole), parts, -1).swapaxes(0, 1)


def _tree_table(vectors: DataFrame, columns: list[str], vector: str, shape: tuple[int, int], scale: int) -> DataFrame:
    """Cover trees of up to ``TREE_ROWS`` rows each, beside the rows' other columns, written once to
    the shared checkpoint folder."""
    parts, width = shape
    carried = [T.StructField(f"c{i}", T.ArrayType(vectors.schema[c].dataType)) for i, c in enumerate(columns)]
    arrays = ("points", "row", "parent", "end", "radius")
    trees = [T.StructField(f"{a}{p}", T.BinaryType()) for p in range(parts) for a in arrays]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                some = batch.slice(at, TREE_ROWS)
                whole = integer_rows(some.column(vector), scale, parts * width).reshape(-1, parts, width)
                found = {f"c{i}": pa.ListArray.from_arrays([0, some.num_rows], some.column(c)) for i, c in enumerate(columns)}
                for p in range(parts):
                    tree = CoverTree.build(whole[:, p])
                    found |= {f"{a}{p}": pa.array([getattr(tree, a).tobytes()], pa.binary()) for a in arrays}
                yield pa.RecordBatch.from_pydict(found)

    path = f"{new_work_dir(vectors.sparkSession, 'cover-trees')}/trees"
    vectors.select(*columns, vector).mapInArrow(grow, T.StructType(carried + trees)).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _tree(batch: pa.RecordBatch, i: int, part: int, width: int) -> CoverTree:
    kinds = {"points": np.int32, "row": np.int32, "parent": np.int32, "end": np.int32, "radius": np.float64}
    own = {a: np.frombuffer(batch.column(f"{a}{part}")[i].as_py(), kind) for a, kind in kinds.items()}
    return CoverTree(**own | {"points": own["points"].reshape(-1, width)})


def _better(trees: DataFrame, entries: np.ndarray) -> np.ndarray:
    """One round: replace every entry by the mean, rounded down, of the parts nearest to it."""
    parts, n, width = entries.shape
    names = [f"s{k}" for k in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, n, width + 1), np.int64)
        for batch in batches:
            for i in range(batch.num_rows):
                for p in range(parts):
                    tree = _tree(batch, i, p, width)
                    start, end, nearest = tree.assign(entries[p])
                    before = np.zeros((len(tree.row) + 1, width), np.int64)
                    np.cumsum(tree.points, axis=0, out=before[1:])
                    np.add.at(total[p], nearest, np.column_stack([end - start, before[end] - before[start]]))
        part, entry = np.nonzero(total[:, :, 0])
        sums = total[part, entry].T
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (part, entry, *sums)], ["part", "entry", "n", *names])

    schema = ", ".join(f"{c} long" for c in ("part", "entry", "n", *names))
    sums = trees.mapInArrow(add, schema).groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
    new = entries.copy()
    for part, entry, count, *total in sums.collect():  # One row per entry at most.
        new[part, entry] = np.array(total) // count
    return new


def compress(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
    rounds: int = ROUNDS, scale: int = SCALE, carried: tuple[str, ...] = (),
) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks and encode every vector: ``key``, the ``carried`` columns, ``code`` (the entry
    of each part) and ``error`` (squared distances to the entries, in units of 1 / scale²).

    Codebooks start as the parts of the ``entries`` vectors with the smallest keys. Distances and
    means are exact, so the result does not depend on how the rows are dealt out. Vectors that are
    null or empty, hold null or non-finite components, or differ in length from the vector of
    the smallest key are left out, and the result of an empty table is empty. Components count as at
    most ``LARGEST / scale``. Repeated rows count each; rows without a key are encoded too.
    """
    columns = [key, *carried]
    sound = vectors.select(*columns, vector).where(usable(vector))
    book = _first_entries(sound, key, vector, parts, entries, scale)
    width = book.shape[2]
    fields = [vectors.schema[c] for c in columns] + [T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())]
    if not width:
        return vectors.sparkSession.createDataFrame([], T.StructType(fields)), Codebooks(book, scale)
    trees = _tree_table(same_length(sound, vector, parts * width), columns, vector, (parts, width), scale)
    for _ in range(rounds):
        book = _better(trees, book)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = [batch.column(f"c{k}")[i].values for k in range(len(columns))]
                code = np.zeros((len(own[0]), parts), np.int32)
                error = np.zeros(len(own[0]), np.int64)
                for p in range(parts):
                    tree = _tree(batch, i, p, width)
                    start, end, nearest = tree.assign(book[p])
                    at, entry = runs(start, end - start), np.repeat(nearest, end - start)
                    code[tree.row[at], p] = entry
                    error[tree.row[at]] += ((tree.points[at] - book[p][entry]) ** 2).sum(axis=1)
                places = pa.array(np.arange(0, code.size + 1, parts), pa.int32())
                found = [pa.ListArray.from_arrays(places, code.ravel()), pa.array(error)]
                yield pa.RecordBatch.from_arrays([*own, *found], [*columns, "code", "error"])

    return trees.mapInArrow(encode, T.StructType(fields)), Codebooks(book, scale)
