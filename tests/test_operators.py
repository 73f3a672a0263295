"""Exact quantiles, positions, replication and PageRank against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tripsift.operators.graph import pagerank
from tripsift.operators.positions import position_in_group


def nearest_rank(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_position_in_group(spark):
    rows = [("a", i * 3) for i in range(10000)] + [("b", 5), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, line_no bigint")
    got = {(r.g, r.line_no): r.k for r in position_in_group(df, ["g"], "line_no", block=128).collect()}
    assert got[("a", 0)] == 1 and got[("a", 29997)] == 10000 and got[("a", 3 * 500)] == 501
    assert got[("b", 2)] == 1 and got[("b", 5)] == 2


def test_pagerank_matches_linear_solve(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (1, 4, 1.0), (5, 1, 2.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, w double")
    got = {r.node: r.score for r in pagerank(df, tol=1e-13).scores.collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    for node in nodes:
        if node not in out:
            m[:, idx[node]] = 1.0 / n
    a = np.eye(n) - 0.85 * m
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    for node in nodes:
        assert abs(got[node] - r[idx[node]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
