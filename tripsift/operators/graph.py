"""PageRank over a weighted directed graph held as an edge DataFrame."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 5


@dataclass(frozen=True)
class PageRankResult:
    scores: DataFrame
    iterations: int
    last_change: float


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 400,
) -> PageRankResult:
    """Scores ``r`` solving ``r(v) = (1 - d) / N + d * (sum over u with W(u) > 0 of
    r(u) w(u, v) / W(u) + sum over dangling u of r(u) / N)``, summing to 1.

    ``edges`` has ``src``, ``dst`` and a positive weight ``w``. What dangling nodes give is the same
    for every node, so it only scales the solution of ``x(v) = 1 + d * sum of x(u) w(u, v) / W(u)``.
    That one is iterated, at one join and one sum per step, and divided by its total at the end.

    Every ``STEPS`` steps the scores are written as a reliable checkpoint, which bounds the plan and
    what a lost executor has to redo. Iteration stops when the relative L1 change between two
    checkpoints is at most ``tol``; an error is raised if ``max_iter`` steps do not get there.
    """
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_weight"))
    passed = (
        edges.join(out_weight, "src")
        .select("src", "dst", (damping * F.col("w") / F.col("out_weight")).alias("p"))
        .repartition("src")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    ends = F.explode(F.array("src", "dst")).alias("node")
    start = edges.select(ends).distinct().withColumn("x", F.lit(1.0)).persist(StorageLevel.MEMORY_AND_DISK)
    scores, total, change, steps = start, float(start.count()), float("inf"), 0
    while change > tol * total and steps < max_iter:
        new = scores
        for _ in range(STEPS):
            given = passed.join(new.withColumnRenamed("node", "src"), "src")
            given = given.select(F.col("dst").alias("node"), (F.col("x") * F.col("p")).alias("x"))
            new = start.unionByName(given).groupBy("node").agg(F.sum("x").alias("x"))
        new = new.checkpoint()
        steps += STEPS
        both = new.join(scores.withColumnRenamed("x", "before"), "node")
        total, change = both.agg(F.sum("x"), F.sum(F.abs(F.col("x") - F.col("before")))).first()
        total, change = total or 0.0, change or 0.0
        scores = new
    passed.unpersist()
    start.unpersist()
    if change > tol * total:
        raise RuntimeError(f"scores still change by {change / total} after {steps} steps")
    return PageRankResult(scores.select("node", (F.col("x") / F.lit(total)).alias("score")), steps, change)


def ranked(scores: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the highest score, ties to the smaller node id. Scores are one
    row per node of a bounded graph (here, taxi zones)."""
    w = Window.orderBy(F.col("score").desc(), F.col("node").asc())
    return scores.withColumn("rank", F.row_number().over(w))
