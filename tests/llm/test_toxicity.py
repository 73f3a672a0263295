"""Toxicity scores on small invented texts. The abusive words are made up for the tests."""

import random

import pyarrow as pa
import pytest

from tripsift.llm import toxicity


def invented(seed: int, n: int = 600):
    """Made-up texts; every fourth holds made-up abusive words, some of them disguised."""
    r = random.Random(seed)
    words = ["".join(r.choices("abdeilmnorstu", k=r.randint(2, 8))) for _ in range(500)]
    bad = ["blorgus", "Sn1vvel", "grubnaks", "grubnakt", "d!mwott"]
    docs, labels = [], []
    for i in range(n):
        text = r.choices(words, k=r.randint(20, 80))
        if i % 4 == 0:
            for _ in range(4):
                text.insert(r.randrange(len(text)), r.choice(bad))
        docs.append((i, " ".join(text), 0.0, "x"))
        labels.append((i, int(i % 4 == 0)))
    return docs, labels


DOCS, LABELS = "doc_id long, text string, score double, features string", "doc_id long, toxic int"


def test_held_out_texts_are_told_apart(spark):
    docs, labels = invented(1)
    odd = [(1000, None, 0.0, ""), (1001, "", 0.0, ""), (1001, "you " * 200_000, 0.0, ""), (None, "snivvel", 0.0, ""), (1002, "x" * 300_000, 0.0, "")]
    table = spark.createDataFrame(docs + odd, DOCS)
    marks = spark.createDataFrame([x for x in labels if x[0] % 3] + [(7, None), (None, 1), (8, 1), (8, 1)], LABELS)
    scored = toxicity.score(table, toxicity.train(table, marks))
    assert scored.columns == ["doc_id", "score"]
    got = [(r.doc_id, r.score) for r in scored.collect()]
    assert len(got) == len(docs) + len(odd) and all(0 <= s <= 1 for _, s in got)
    held = {i: s for i, s in got if i is not None and i < 600 and i % 3 == 0}
    right = sum((s >= 0.7) == (i % 4 == 0) for i, s in held.items())
    assert right >= 0.97 * len(held)


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_labels_of_one_kind_teach_nothing(spark, labels, score):
    docs = spark.createDataFrame([(1, "one text", 0.0, ""), (2, None, 0.0, "")], DOCS)
    model = toxicity.train(docs, spark.createDataFrame(labels, LABELS))
    assert [r.score for r in toxicity.score(docs, model).collect()] == [score, score]
    assert toxicity.score(docs.limit(0), model).collect() == []


def test_disguises_are_read_and_texts_kept_apart():
    words, disguised = toxicity.letter_words(pa.array(["An 1d!ot, 100%", "0", None, "b4d"]))
    found = [words.data[s : s + n].tobytes().decode() for s, n in zip(words.starts, words.lengths)]
    assert found == ["an", "diot", "bad"]
    assert disguised.tolist() == [1, 0, 0, 1]
