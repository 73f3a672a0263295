"""Deduplication operators against brute force on small invented texts."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tripsift.llm import components, line_dedup, simhash, substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def invented_texts(seed: int, n: int = 60) -> list[tuple[int | None, str | None]]:
    """Made-up texts with copies, edited copies, shared passages, and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeéß", k=r.randint(1, 7))) for _ in range(150)]

    def line(k):
        return " ".join(r.choices(words, k=k))

    shared = line(60)
    texts = ["\n".join(line(r.randint(1, 30)) for _ in range(r.randint(1, 6))) for _ in range(n)]
    texts += [texts[0]] * 5 + [texts[1] + " more", texts[2].replace(" ", "  ", 1), shared, line(3) + shared + line(9)]
    texts += ["x" * 900, "x" * 450, "", " \n\t", None, texts[3].upper(), ("ab " * 200 + "\n") * 3]
    return list(enumerate(texts))


def test_simhash_groups(spark):
    rows = invented_texts(1)
    got = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {}
    for doc, text in rows:
        w = [x.encode() for x in WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        shingles = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        ones = np.zeros(64, int)
        for s in shingles:
            h = xxhash.xxh64_intdigest(s, 42)
            ones += [(h >> b) & 1 for b in range(64)]
        prints[doc] = sum(1 << b for b in range(64) if 2 * ones[b] > len(shingles))
    assert {r.doc_id: r.simhash & (2**64 - 1) for r in got} == prints
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
    assert {r.doc_id: r.component_id for r in got} == group


def test_gray_index_finds_all_neighbours():
    r = np.random.default_rng(0)
    base = r.integers(0, 2**63, 40, dtype=np.uint64)
    near = base[r.integers(0, 40, 400)] ^ (np.uint64(1) << r.integers(0, 64, 400).astype(np.uint64))
    index = simhash.GrayIndex(np.unique(np.concatenate([base, near])))
    pairs = {(int(a), int(b)) for q, p in index.search(index.prints, 2) for a, b in zip(q, p)}
    apart = np.bitwise_count(index.prints[:, None] ^ index.prints[None])
    assert pairs == set(zip(*map(lambda x: x.tolist(), np.nonzero(apart <= 2))))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 90), (7, 7), (90, 100)], "a long, b long")
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    assert got == {k: 0 for k in range(1, 41)} | {100: 90}
    assert components.connected_components(links.limit(0)).count() == 0


def words_of(line: str) -> set[str]:
    return set(WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), line)))


def lines_to_remove(rows) -> dict[int, list[int]]:
    """Every line with words, held against all lines before it."""
    seen, expected = [], collections.defaultdict(list)
    for doc, text in rows:
        for k, line in enumerate((text or "").split("\n")):
            if own := words_of(line):
                if any(len(own & e) >= 0.8 * len(own | e) for e in seen):
                    expected[doc].append(k)
                seen.append(own)
    return dict(expected)


@pytest.mark.parametrize("group, common", [(512, 1 << 17), (4, 8)])
def test_repeated_lines(spark, monkeypatch, group, common):
    monkeypatch.setattr(line_dedup, "GROUP", group)
    monkeypatch.setattr(line_dedup, "COMMON", common)
    rows = invented_texts(2)
    r = random.Random(5)
    words = [f"w{k}" for k in range(900)]
    long = r.sample(words, 700)
    # Long lines that are near enough, just too far, and as long as the next width of signature.
    rows += [(100 + k, " ".join(long[:n])) for k, n in enumerate((700, 560, 559, 150, 120, 300, 240, 151))]
    rows += [(110, "alpha beta gamma delta epsilon"), (111, "alpha beta gamma delta"), (112, "}"), (113, "} \n}")]
    docs = spark.createDataFrame(rows + [(None, "a line without an id stays as it is")] * 2, SCHEMA)
    got = {x.doc_id: x.removed_lines for x in line_dedup.repeated_lines(docs).collect()}
    assert got == lines_to_remove(rows)
    assert line_dedup.repeated_lines(docs.limit(0)).collect() == []


def test_unrelated_long_lines_form_no_group():
    r = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in r.choice(40_000, 1000, replace=False)) for _ in range(400)]
    texts += [texts[5] + " more"]
    x = line_dedup._lines(pa.array(texts))
    rarity, once = np.zeros(1 << 16, np.uint8), np.ones(1 << 16, np.int64)
    suspects = 0
    for width, records, _ in line_dedup._prefixes(x, rarity, once, 0.8):
        records = records[np.lexsort((records["size"], records["token"]))]
        suspects += len(set(records["line"][line_dedup._suspects(records, 0.8)].tolist()))
    assert 2 <= suspects < 10


def test_lines_are_taken_out(spark):
    docs = spark.createDataFrame([(1, "a\nb\nc", "x"), (2, "d\ne", "y"), (3, None, "z")], SCHEMA + ", removed_lines string")
    removed = spark.createDataFrame([(1, [1]), (2, [0, 1])], "doc_id long, removed_lines array<int>")
    assert sorted(map(tuple, line_dedup.without_lines(docs, removed).collect())) == [(1, "a\nc", "x"), (3, None, "z")]


def test_previous_factors():
    r = random.Random(8)
    for length, letters in ((20, "ab"), (40, "abcd"), (17, "a"), (12, "a\0")):
        pieces = ["".join(r.choices(letters, k=r.randint(length, 3 * length))) for _ in range(8)]
        pieces += [pieces[0], pieces[1][3:] + pieces[2]]
        text = "".join(pieces).encode()
        begins = np.cumsum([0, *map(len, pieces)])
        starts = np.array([s for b, p in zip(begins, pieces) for s in range(b, b + len(p) - length + 1)])
        factor, source = substrings.previous_factors(np.frombuffer(text + bytes(8), np.uint8), starts, length)

        def shared(a, b):
            return next((k for k in range(length) if text[a + k] != text[b + k]), length)

        for k, s in enumerate(starts):
            assert factor[k] == max((shared(s, e) for e in starts[:k]), default=0)
            assert factor[k] == 0 or source[k] < k and shared(s, starts[source[k]]) == factor[k]
        whole = substrings.previous_factors(np.frombuffer(text + bytes(8), np.uint8), starts, length, whole_only=True)[0]
        assert (whole == np.where(factor == length, length, 0)).all()


def _expected_spans(rows, length, keep_first):
    first, count = {}, collections.Counter()
    for doc, text in sorted(rows, key=lambda r: str(r[0])):
        raw = (text or "").encode()
        for k in range(len(raw) - length + 1):
            first.setdefault(raw[k : k + length], (doc, k))
            count[raw[k : k + length]] += 1
    for doc, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - length + 1):
            s = raw[k : k + length]
            if count[s] > 1 and not (keep_first and first[s] == (doc, k)):
                gone[k : k + length] = True
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        yield doc, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()


def test_repeated_substrings(spark):
    rows = invented_texts(3)
    docs = spark.createDataFrame(rows, SCHEMA)
    for keep_first in (False, True):
        spans = substrings.repeated_spans(docs, 200, keep_first)
        got = substrings.cut_spans(docs, spans).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(_expected_spans(rows, 200, keep_first))
        assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == 0
    assert line_dedup.repeated_lines(none).count() == 0
    assert substrings.cut_spans(none, substrings.repeated_spans(none)).count() == 0
