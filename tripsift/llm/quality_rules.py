"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit per failed rule beside the
measurements, so that a policy (a named, versioned set of rules) is applied, changed or ablated
later with bitwise arithmetic, without reading a text again.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.membership import bit_table, maybe_in
from tripsift.llm.text import hash_runs, mixed, slices, text_batch

WINDOW = 8
# Abusive terms by language, in lower case. One that ends in * stands for all words that begin so.
Terms = Mapping[str, tuple[str, ...]]
NO_TERMS: Terms = {}
LETTER = r"[^\W\d_]"
LEAST_BEGINNING, LONGEST_BEGINNING = 4, 24
# Text whose word beginnings are counted at once.
PART_BYTES = 1 << 20

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_insults",
)


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measurements; ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "many_symbols", "10 * n_symbols > n_words"),
    Rule(3, "mostly_capitals", "n_letters > 0 AND 10 * n_capitals > 3 * n_letters"),
    Rule(4, "repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(5, "odd_word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)"),
    Rule(6, "insults", "100 * n_insults > n_words"),
)
BASE_RULES = ("too_short", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    def mask(self, rules: tuple[Rule, ...] = RULES) -> int:
        bits = {r.name: 1 << r.bit for r in rules}
        return sum(bits[name] for name in self.rules)


STANDARD = Policy("standard-2", tuple(r.name for r in RULES))


def _per_text(batch_ids: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(batch_ids, minlength=n).astype(np.int64)


def _word_parts(text: str) -> set[str]:
    """The words of a text and, each with a * behind it, their beginnings up to ``LONGEST_BEGINNING``."""
    words = set(re.findall(LETTER + "+", text))
    return words | {w[:k] + "*" for w in words for k in range(LEAST_BEGINNING, min(len(w), LONGEST_BEGINNING) + 1)}


def _fewest(common: dict[str, int]) -> list[str]:
    """The terms that are needed to cover all. A beginning gives way to a longer one, or to a word,
    that is in nearly as many texts, as that one hits fewer other words."""
    best_below: dict[str, int] = {}
    for term, n in common.items():
        stem = term.rstrip("*")
        for k in range(LEAST_BEGINNING, len(stem) + (term == stem)):
            best_below[stem[:k] + "*"] = max(n, best_below.get(stem[:k] + "*", 0))
    chosen: set[str] = set()
    for term in sorted(common, key=lambda t: (len(t.rstrip("*")), not t.endswith("*"), t)):
        stem = term.rstrip("*")
        covered = any(stem[:k] + "*" in chosen for k in range(LEAST_BEGINNING, len(stem) + 1))
        if not covered and not (term != stem and best_below.get(term, 0) >= 0.9 * common[term]):
            chosen.add(term)
    return sorted(chosen)


def abusive_terms(
    docs: DataFrame, labels: DataFrame, known: Terms = NO_TERMS, share: float = 0.1, times: float = 20, least: int = 5,
    key: str = "doc_id", text: str = "text", lang: str = "lang",
) -> dict[str, tuple[str, ...]]:
    """``known`` and, per language, the words and word beginnings that mark texts labelled toxic.

    A term is in at least ``share`` of a language's toxic texts (and in ``least`` of them), and
    ``times`` as common there as in its clean ones. All labelled documents count. Only terms that
    are common enough reach the driver, a number that does not grow with the documents.
    """
    marks = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").alias("toxic"))
    hashed = docs.where(F.col(lang).isNotNull()).select(F.xxhash64(key).alias("hash"), key, lang, text)

    def labelled(toxic: int) -> tuple[DataFrame, np.ndarray]:
        chosen = marks.where(F.col("toxic") == toxic).select(key)
        return chosen, bit_table(chosen.select(F.xxhash64(key).alias("hash")), "hash")

    def parts(batches: Iterator[pa.RecordBatch], asked: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.filter(pa.array(maybe_in(asked, batch.column("hash").to_numpy().view(np.uint64))))
            yield from slices(own, text, PART_BYTES)

    def bodies(part: pa.RecordBatch) -> Iterator[tuple[str, str]]:
        return zip(part.column(lang).to_pylist(), pc.utf8_lower(pc.fill_null(part.column(text), "")).to_pylist())

    toxic_keys, toxic_bits = labelled(1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, PART_BYTES):
                found: dict[str, Counter[str]] = {}
                for own, body in bodies(part):
                    # The empty term counts the texts.
                    found.setdefault(own, Counter()).update((*_word_parts(body), ""))
                for own, terms in found.items():
                    columns = [pa.repeat(own, len(terms)), pa.array(terms, pa.string()), pa.array(terms.values(), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    texts = hashed.mapInArrow(lambda batches: parts(batches, toxic_bits), hashed.schema).join(toxic_keys, key).select(lang, text)
    counts = texts.mapInArrow(count, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    toxic = counts.where(F.col("n") >= least).checkpoint()
    totals = toxic.where("term = ''").select("lang", F.col("n").alias("texts"))
    common: dict[str, dict[str, int]] = {}
    for r in toxic.join(totals, "lang").where(F.col("n") >= share * F.col("texts")).collect():
        common.setdefault(r["lang"], {})[r["term"]] = r["n"]
    terms = dict(known)
    if not common:
        return terms
    clean_keys, clean_bits = labelled(0)
    number = {own: {t: i for i, t in enumerate(found)} for own, found in common.items()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A bit per common term: far less to send than the text.
        for part in parts(batches, clean_bits):
            hits = []
            for own, body in bodies(part):
                wanted = number.get(own, {})
                bits = np.zeros(len(wanted), bool)
                bits[[wanted[t] for t in (*_word_parts(body), "") if t in wanted]] = True
                hits.append(np.packbits(bits).tobytes())
            yield pa.RecordBatch.from_arrays([part.column(key), part.column(lang), pa.array(hits, pa.binary())], [key, "lang", "hits"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {own: np.zeros(len(terms), np.int64) for own, terms in number.items()}
        for batch in batches:
            for own, hits in zip(*(c.to_pylist() for c in batch.columns)):
                if own in total:
                    total[own] += np.unpackbits(np.frombuffer(hits, np.uint8), count=len(total[own]))
        for own, n in total.items():
            columns = [pa.repeat(own, len(n)), pa.array(number[own], pa.string()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "term", "n"])

    schema = T.StructType([docs.schema[key], *T._parse_datatype_string("lang string, hits binary").fields])
    held = hashed.mapInArrow(look_up, schema).join(clean_keys, key).select("lang", "hits")
    sums = held.mapInArrow(add, "lang string, term string, n long").groupBy("lang", "term").agg(F.sum("n").alias("n"))
    clean = {(r["lang"], r["term"]): r["n"] for r in sums.collect()}
    for own, found in common.items():
        n_toxic, n_clean = found.pop(""), clean.get((own, ""), 0)
        marking = {t: n for t, n in found.items() if n_clean and times * clean.get((own, t), 0) * n_toxic <= n * n_clean}
        if marking:
            terms[own] = tuple(dict.fromkeys([*terms.get(own, ()), *_fewest(marking)]))
    return terms


def _pattern(terms: tuple[str, ...]) -> re.Pattern[str]:
    words = "|".join(re.escape(t.rstrip("*")) + (LETTER + "*" if t.endswith("*") else "") for t in terms)
    return re.compile(f"(?<!{LETTER})(?:{words})(?!{LETTER})")


def _count_terms(texts: pa.Array, langs: list[str | None], terms: Terms) -> np.ndarray:
    """Abusive words per text. One in a language without terms, or in none, is held against all."""
    found = np.zeros(len(texts), np.int64)
    every = tuple(dict.fromkeys(t for own in terms.values() for t in own))
    if not every:
        return found
    patterns = {own: _pattern(t) for own, t in terms.items() if t}
    any_language = _pattern(every)
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    suspect = pc.match_substring_regex(lowered, "|".join(re.escape(t.rstrip("*")) for t in every))
    for i in np.flatnonzero(suspect.to_numpy(zero_copy_only=False)).tolist():
        found[i] = len(patterns.get(langs[i], any_language).findall(lowered[i].as_py()))
    return found


def _measure(texts: pa.Array, langs: list[str | None], terms: Terms) -> dict[str, np.ndarray]:
    b = text_batch(texts)
    size = int(b.offsets[-1])
    body = b.data[:size]

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[b.offsets[1:]] - sums[b.offsets[:-1]]

    spaces = (body == 32) | ((body >= 9) & (body <= 13))
    chars = (body & 0xC0) != 0x80
    is_symbol = np.zeros(256, bool)
    is_symbol[list(b"#*$%&|<>")] = True
    capitals = (body >= 65) & (body <= 90)
    small = (body >= 97) & (body <= 122)

    at, h = b.windows(b.hashes(), WINDOW)
    doc = b.word_doc()
    window_doc = doc[at]
    h = mixed(h ^ window_doc.astype(np.uint64))
    order = np.argsort(h)
    same = h[order][1:] == h[order][:-1]
    repeated = np.zeros(len(at), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(doc) + WINDOW + 1, np.int64)
    edges[at[repeated]] += 1
    edges[at[repeated] + WINDOW] -= 1
    covered = np.cumsum(edges)[: len(doc)] > 0

    # Lines: cut at every line feed and at every text border.
    cuts = np.flatnonzero(body == 10)
    starts = np.concatenate([b.offsets[:-1], cuts + 1])
    ends = np.concatenate([b.offsets[1:], cuts])
    starts, ends = np.sort(starts, kind="stable"), np.sort(ends, kind="stable")
    words_before = np.searchsorted(b.starts, np.stack([starts, ends]))
    worded = words_before[1] > words_before[0]
    starts, ends = starts[worded], ends[worded]
    line_doc = np.searchsorted(b.offsets, starts, side="right") - 1
    line_hash = hash_runs(b.data, starts, ends - starts)
    order = np.lexsort((line_hash, line_doc))
    again = (line_hash[order][1:] == line_hash[order][:-1]) & (line_doc[order][1:] == line_doc[order][:-1])

    return {
        "n_words": np.diff(b.first_word),
        "word_chars": total(chars & ~spaces),
        "n_symbols": total(is_symbol[body]),
        "n_dup_lines": _per_text(line_doc[order][1:][again], b.n),
        "n_repeat_words": _per_text(doc[covered], b.n),
        "n_lines": _per_text(line_doc, b.n),
        "n_letters": total(capitals | small),
        "n_capitals": total(capitals),
        "n_insults": _count_terms(texts, langs, terms),
    }


def measure(docs: DataFrame, text: str = "text", terms: Terms = NO_TERMS, lang: str = "lang") -> DataFrame:
    """Add one long column per measurement to ``docs`` and drop its text.

    A null text counts as empty. Input columns named like a measurement are replaced. Lines and
    word windows are compared by 64-bit hashes within one text. ``n_insults`` counts the ``terms``
    of the text's language, if ``docs`` has a column ``lang``, or else those of all languages.
    """
    kept = [c for c in docs.columns if c != text and c not in MEASURES]
    fields = [docs.schema[c] for c in kept] + [T.StructField(m, T.LongType()) for m in MEASURES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                langs = part.column(lang).to_pylist() if lang in kept else [None] * part.num_rows
                found = _measure(part.column(text), langs, terms)
                arrays = [part.column(c) for c in kept] + [pa.array(found[m], pa.int64()) for m in MEASURES]
                yield pa.RecordBatch.from_arrays(arrays, [*kept, *MEASURES])

    return docs.select(*kept, text).mapInArrow(run, T.StructType(fields))


def ledger(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed_rules``: a long with the bit of every rule that the document fails."""
    bits = F.lit(0).cast("long")
    for r in rules:
        bits = bits.bitwiseOR(F.when(F.expr(r.fails), F.lit(1 << r.bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed_rules", bits)


def passes(policy: Policy, rules: tuple[Rule, ...] = RULES) -> Column:
    """True where the ledger shows no failure of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy.mask(rules)).cast("long")) == 0


def ablation(ledgered: DataFrame, policy: Policy, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that would be kept without it.

    One aggregation over the ledger answers for all rules.
    """
    failed = F.col("failed_rules").bitwiseAND(F.lit(policy.mask(rules)).cast("long"))
    chosen = [r for r in rules if r.name in policy.rules]
    sums = []
    for r in chosen:
        bit = F.lit(1 << r.bit).cast("long")
        sums += [
            F.count_if(failed.bitwiseAND(bit) != 0).alias(f"{r.name}_failed"),
            F.count_if(failed == bit).alias(f"{r.name}_only"),
        ]
    rows = ", ".join(f"'{r.name}', {r.name}_failed, {r.name}_only" for r in chosen)
    return (
        ledgered.agg(*sums)
        .selectExpr(f"stack({len(chosen)}, {rows}) AS (rule, failed, kept_without)")
        .withColumn("policy", F.lit(policy.version))
    )
