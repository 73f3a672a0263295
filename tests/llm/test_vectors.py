"""Codes and hard negatives against brute force. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from tripsift.llm import hard_negatives, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, score double"


def invented_vectors(seed: int, n: int = 400, length: int = 8):
    """Clustered vectors with copies and odd rows, and columns named like results."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(length)] for _ in range(5)]
    rows = []
    for i in range(n):
        c = r.randrange(5)
        rows.append([i, [x + r.gauss(0, 0.2) for x in centres[c]], r.choice([c, r.randrange(5)])])
    for i in range(60):
        rows.append([n + i, rows[7][1], r.randrange(5)])
    rows += [[n + 60, None, 1], [n + 61, [1.0] * (length - 1) + [None], 1], [n + 62, [math.nan] * length, 1], [n + 63, [0.0] * length, None]]
    rows += [[n + 64, [math.inf] + [0.0] * (length - 1), 1], [n + 65, [], 1], [n + 66, [1.0], 2], [n + 67, [0.0] * length, 3]]
    r.shuffle(rows)
    return [(*row, "x", 0.5) for row in rows]


def usable_rows(rows, scale, length=8):
    kept = sorted((r for r in rows if r[1] and len(r[1]) == length and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    vectors = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * scale).astype(np.int64)
    return [r[0] for r in kept], vectors, [r[2] for r in kept]


def test_codes_equal_plain_lloyd(spark):
    rows = invented_vectors(1)
    codes, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=2, entries=16, carried=("label",))
    ids, x, labels = usable_rows(rows, vector_codes.SCALE)
    expected, entries = [], []
    for part in (x[:, :4], x[:, 4:]):
        book = part[:16].copy()
        apart = lambda: ((part[:, None] - book) ** 2).sum(axis=2)
        for _ in range(vector_codes.ROUNDS):
            nearest = apart().argmin(axis=1)
            for k in set(nearest.tolist()):
                book[k] = part[nearest == k].sum(axis=0) // (nearest == k).sum()
        expected.append((apart().argmin(axis=1), apart().min(axis=1)))
        entries.append(book)
    got = {r.vec_id: (r.label, r.code, r.error) for r in codes.collect()}
    (a, da), (b, db) = expected
    assert got == {i: (lab, [int(a[k]), int(b[k])], int(da[k] + db[k])) for k, (i, lab) in enumerate(zip(ids, labels))}
    assert books.sha256() == hashlib.sha256(",".join(str(v) for v in np.array(entries).ravel()).encode()).hexdigest()


def test_a_tree_assigns_whole_subtrees():
    r = np.random.default_rng(2)
    centres = r.integers(-5000, 5000, (6, 4))
    points = (centres[r.integers(0, 6, 900)] + r.integers(-20, 20, (900, 4))).astype(np.int32)
    tree = vector_codes.CoverTree.build(points)
    start, end, nearest = tree.assign(centres)
    assert len(start) < 60 and sorted(tree.row) == list(range(900))
    label = np.empty(900, int)
    for s, e, k in zip(start, end, nearest):
        label[tree.row[s:e]] = k
    assert (label == ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)).all()


def test_codes_of_no_vectors_and_of_unequal_parts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(empty)[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, "", 0.0)], SCHEMA), parts=2)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "QUERY_ROWS", 16)
    rows = invented_vectors(3)
    df = spark.createDataFrame(rows, SCHEMA)
    got = hard_negatives.mine(df, anchor=df.vec_id % 9 == 0).drop("code")
    ids, x, labels = usable_rows([r for r in rows if r[2] is not None], hard_negatives.SCALE)
    ids, labels = np.array(ids), np.array(labels)
    expected = set()
    for a in np.flatnonzero(ids % 9 == 0):
        s = x @ x[a]
        order = [k for k in np.lexsort((ids, -s)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:5]:
            hard = [k for k in order if labels[k] != labels[a] and 80 * s[p] <= 100 * s[k] <= 100 * s[p]][:5]
            expected |= {(ids[a], ids[p], n + 1, ids[k], s[p], s[k]) for n, k in enumerate(hard)}
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(expected) > 300 and set(found) == expected
    assert hard_negatives.mine(df.limit(0), anchor=df.vec_id % 9 == 0).collect() == []


def test_boxes_outside_the_wanted_scores_are_skipped():
    r = np.random.default_rng(4)
    rows = np.repeat(np.eye(8, dtype=np.int32) * 1000, 500, axis=0) + r.integers(0, 9, (4000, 8)).astype(np.int32)
    order = hard_negatives.packed_order(rows)
    tree = hard_negatives.RTree(rows[order], order.astype(np.int64), np.zeros(4000, np.int64))
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            seen.append(at)
            return np.asarray(self)[at]

    tree.rows = tree.rows.view(Counted)
    ask = hard_negatives.Queries(rows[:1], np.array([0]), np.array([0]), np.array([-np.inf]), np.array([np.inf]), True)
    scores, ids = tree.search(ask, 5)
    s = rows.astype(np.int64) @ rows[0]
    expected = [k for k in np.lexsort((np.arange(4000), -s)) if k][:5]
    assert ids[0].tolist() == expected and scores[0].tolist() == s[expected].tolist()
    assert 4 * len(seen) < len(tree.levels[0][0])
