"""Connected components, within a task and across a link table."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def joined_numbers(n: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest linked number for each of ``n`` numbers, through any chain of links."""
    label = np.arange(n)
    for a, b in pairs:
        while True:
            low = np.minimum(label[a], label[b])
            if (label[a] == low).all() and (label[b] == low).all():
                break
            np.minimum.at(label, label[a], low)
            np.minimum.at(label, label[b], low)
            while (label[label] != label).any():
                label = label[label]
    return label


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) of longs: every ``node`` with ``component``, the smallest node
    that it reaches.

    Each round turns every node's links towards its smallest neighbour, so chains shorten by a
    constant factor or better, and repeated links collapse before the shuffle. Rounds are written
    to the checkpoint folder, which cuts the lineage. The loop ends when all links form stars.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct().checkpoint()
    if links.isEmpty():
        return links.selectExpr("a AS node", "b AS component")
    while True:
        # Large star: a node's larger neighbours link to its smallest neighbour (or itself).
        both = links.union(links.selectExpr("b AS a", "a AS b"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a", "least(a, low) AS low")
        large = both.join(low, "a").where("b > a").selectExpr("b AS a", "low AS b").where("a <> b").distinct()
        # Small star: a node and its smaller neighbours link to the smallest of them.
        small_low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(small_low, "a")
            .selectExpr("b AS a", "low AS b")
            .union(small_low.selectExpr("a", "low AS b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
        changed = small.exceptAll(links).limit(1).count() + links.exceptAll(small).limit(1).count()
        links = small
        if not changed:
            return links.selectExpr("a AS node", "b AS component")
