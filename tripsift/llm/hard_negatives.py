"""Hard negatives for contrastive training, found through packed R-trees.

For an anchor and a positive (a near row of the same label), hard negatives are rows of other labels
that score nearly as high as the positive, but not higher. Rows are packed into R-trees by sorting
and tiling: cut into slabs by one coordinate, then by the next. The bounding box of a node gives an
interval for the inner product of an anchor with any row in it. Boxes are taken best first; one is
skipped if its interval misses the wanted scores or lies strictly below the worst row found so far.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.vectors import integer_rows, same_length, usable
from tripsift.session import new_work_dir

SCALE = 256
POSITIVES = NEGATIVES = 5
# A negative's score lies between these hundredths of the positive's.
WINDOW = (80, 100)
TREE_ROWS, LEAF_ROWS, FAN_OUT = 1 << 14, 64, 8
QUERY_ROWS = 1 << 10


def packed_order(rows: np.ndarray, size: int = LEAF_ROWS) -> np.ndarray:
    """An order in which consecutive ``size`` rows form compact boxes: rows are sorted by the
    coordinate that varies most, cut into slabs, and each slab is sorted by its own such coordinate."""

    def tile(some: np.ndarray) -> np.ndarray:
        leaves = math.ceil(len(some) / size)
        if leaves <= 1:
            return some
        widest = rows[some].std(axis=0).argmax()
        some = some[np.argsort(rows[some, widest], kind="stable")]
        slab = math.ceil(leaves / min(leaves, FAN_OUT)) * size
        return np.concatenate([tile(some[i : i + slab]) for i in range(0, len(some), slab)])

    return tile(np.arange(len(rows)))


@dataclass
class Queries:
    """Wanted: rows with the same label (``same``) or another one, and a score from ``low`` to
    ``high`` hundredths. The row ``own`` itself never counts."""

    rows: np.ndarray
    own: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


class RTree:
    """Boxes over rows in packed order: level 0 holds the leaves, the last level the top boxes."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.rows, self.ids, self.labels = rows.astype(np.float64), ids, labels
        starts = np.arange(0, len(rows), LEAF_ROWS)
        low, high = np.minimum.reduceat(self.rows, starts), np.maximum.reduceat(self.rows, starts)
        self.levels = [(low, high)]
        while len(low) > FAN_OUT:
            starts = np.arange(0, len(low), FAN_OUT)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))

    def search(self, q: Queries, best: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``best`` wanted rows of each query by score, then by smaller id: their scores (minus
        infinity where there are fewer) and ids."""
        n = len(q.rows)
        rows = q.rows.astype(np.float64)
        up, down = np.maximum(rows, 0), np.minimum(rows, 0)
        scores, ids = np.full((n, best), -np.inf), np.zeros((n, best), np.int64)

        def open_boxes(level: int, boxes: range, some: np.ndarray) -> None:
            low, high = (side[boxes.start : boxes.stop] for side in self.levels[level])
            most = up[some] @ high.T + down[some] @ low.T
            least = up[some] @ low.T + down[some] @ high.T
            wanted = (100 * most >= q.low[some, None]) & (100 * least <= q.high[some, None])
            for i, box in enumerate(boxes):
                if wanted[:, i].any():
                    asked = some[wanted[:, i]]
                    bound = most[wanted[:, i], i]
                    heapq.heappush(queue, (-float(bound.max()), level, box, asked, bound))

        queue: list[tuple[float, int, int, np.ndarray, np.ndarray]] = []
        open_boxes(len(self.levels) - 1, range(len(self.levels[-1][0])), np.arange(n))
        while queue:
            _, level, box, asked, bound = heapq.heappop(queue)
            # Boxes that can only tie with the worst row stay: a smaller id would win.
            asked = asked[bound >= scores[asked, -1]]
            if not len(asked):
                continue
            if level:
                inside = range(box * FAN_OUT, min((box + 1) * FAN_OUT, len(self.levels[level - 1][0])))
                open_boxes(level - 1, inside, asked)
                continue
            leaf = slice(box * LEAF_ROWS, (box + 1) * LEAF_ROWS)
            found = rows[asked] @ self.rows[leaf].T
            fits = (100 * found >= q.low[asked, None]) & (100 * found <= q.high[asked, None])
            fits &= (self.labels[leaf] == q.label[asked, None]) == q.same
            fits &= (self.ids[leaf] != q.own[asked, None]) & (found >= scores[asked, -1:])
            better = fits.any(axis=1)
            asked, found = asked[better], np.where(fits[better], found[better], -np.inf)
            all_scores = np.concatenate([scores[asked], found], axis=1)
            all_ids = np.concatenate([ids[asked], np.broadcast_to(self.ids[leaf], found.shape)], axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, :best]
            scores[asked] = np.take_along_axis(all_scores, order, axis=1)
            ids[asked] = np.take_along_axis(all_ids, order, axis=1)
        return scores, ids


def _blob(x: np.ndarray) -> pa.Array:
    return pa.array([np.ascontiguousarray(x).tobytes()], pa.binary())


def _trees(rows: DataFrame, trees: int, length: int) -> DataFrame:
    """One packed R-tree for each of ``trees`` tiles of about equal size. Tiles are cut by the first
    two coordinates and then by id, so equal vectors spread over as many tiles as they need."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(integer_rows(b.column("vector"), SCALE, length), b.column("id").to_numpy(), b.column("label").to_numpy()) for b in batches if b.num_rows]
        if parts:
            vectors, ids, labels = (np.concatenate(x) for x in zip(*parts))
            for at in range(0, len(vectors), 2 * TREE_ROWS):
                some = slice(at, at + 2 * TREE_ROWS)
                order = packed_order(vectors[some])
                found = {"ids": ids[some][order], "labels": labels[some][order], "rows": vectors[some][order]}
                yield pa.RecordBatch.from_pydict({k: _blob(v) for k, v in found.items()})

    slabs = max(1, math.isqrt(trees))
    edges = rows.select(F.col("vector")[0].cast("double").alias("x")).approxQuantile("x", [i / slabs for i in range(1, slabs)], 0.01 / slabs) if slabs > 1 else []
    slab = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col("vector")[0])) if edges else F.lit(0)
    second = F.col("vector")[min(1, length - 1)]
    tiles = rows.withColumns({"slab": slab, "second": second}).repartitionByRange(trees, "slab", "second", "id")
    path = f"{new_work_dir(rows.sparkSession, 'r-trees')}/trees"
    packed = tiles.select("id", "label", "vector").mapInArrow(pack, "ids binary, labels binary, rows binary")
    packed.withColumn("tree", F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _search(trees: DataFrame, queries: DataFrame, length: int, best: int, same: bool) -> DataFrame:
    """For queries (``own``, ``slot``, ``label``, ``vector``, ``low``, ``high``), each sent to every
    tree in blocks: the ``best`` rows of the whole table, with ``rank`` from 1."""

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                q = batch.slice(at, QUERY_ROWS)
                found = [_blob(q.column(c).to_numpy()) for c in ("own", "label", "slot", "low", "high")]
                rows = _blob(integer_rows(q.column("vector"), SCALE, length))
                yield pa.RecordBatch.from_arrays([*found, rows], ["ids", "labels", "slots", "low", "high", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for row in range(batch.num_rows):
                own = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ids, labels = (np.frombuffer(own[c], np.int64) for c in ("ids", "labels"))
                rows = np.frombuffer(own["rows"], np.int32).reshape(-1, length)
                if own["slots"] is None:  # A tree comes before all blocks of queries that it gets.
                    tree = RTree(rows, ids, labels)
                    continue
                low, high = (np.frombuffer(own[c], np.float64) for c in ("low", "high"))
                scores, found = tree.search(Queries(rows, ids, labels, low, high, same), best)
                query, rank = np.nonzero(scores > -np.inf)
                columns = [ids[query], np.frombuffer(own["slots"], np.int64)[query], found[query, rank], scores[query, rank].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["own", "slot", "id", "score"])

    ids = [r["tree"] for r in trees.select("tree").collect()]  # One number per tree.
    blocks = queries.mapInArrow(block, "ids binary, labels binary, slots binary, low binary, high binary, rows binary")
    sent = blocks.withColumn("tree", F.explode(F.lit(ids))) if ids else blocks.withColumn("tree", F.lit(0))
    both = trees.withColumn("part", F.lit(0)).unionByName(sent.withColumn("part", F.lit(1)), allowMissingColumns=True)
    dealt = both.repartition(max(1, len(ids)), "tree").sortWithinPartitions("tree", "part")
    found = dealt.mapInArrow(run, "own long, slot long, id long, score long")
    ranked = F.row_number().over(Window.partitionBy("own", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= best)


def mine(
    vectors: DataFrame, anchor: F.Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """Per anchor and positive, the best ``negatives`` rows of another label whose score is within
    ``window`` (hundredths of the positive's score): ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score``, ``negative_score``.

    ``anchor`` is a condition over the input's columns. Scores are inner products of components
    times ``SCALE``, rounded down; equal scores go by smaller id. Ids and labels are integers. Rows
    without an id or label take no part, nor do vectors that are null or empty, hold null or
    non-finite components, or differ in length from the vector of the smallest id. Rows that share an id
    each count; as an anchor, the least of them stands for all. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(vector)).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    count, length = rows.agg(F.count("*"), F.min_by(F.size("vector"), F.struct("id", "vector"))).first()
    rows = same_length(rows, "vector", length or 0)
    tasks = min(spark.sparkContext.defaultParallelism, math.ceil(count / QUERY_ROWS))
    trees = _trees(rows, max(1, tasks, math.ceil(count / TREE_ROWS)), length or 1)
    anchors = rows.where("anchor").groupBy("id").agg(F.min(F.struct("vector", "label")).alias("least"))
    anchors = anchors.select(F.col("id").alias("own"), "least.vector", "least.label").checkpoint()
    any_score = {"slot": F.lit(0).cast("long"), "low": F.lit(-math.inf), "high": F.lit(math.inf)}
    near = _search(trees, anchors.withColumns(any_score), length or 1, positives, same=True)
    near = near.select("own", F.col("rank").cast("long").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    bounds = {side: (F.col("positive_score") * share).cast("double") for side, share in zip(("low", "high"), window)}
    hard = _search(trees, near.join(anchors, "own").withColumns(bounds), length or 1, negatives, same=False)
    return hard.join(near, ["own", "slot"]).select(
        F.col("own").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
