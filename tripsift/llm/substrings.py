"""Removal of long repeated substrings with longest-previous-factor arrays.

Every string of ``length`` bytes is represented by the least hash among its short grams, so equal
strings get equal representatives, wherever they stand. Neighbouring strings with one
representative travel together as a piece. Pieces are dealt out by representative, and each task
sorts the suffixes of its pieces. The previous and next smaller positions in suffix order give the
longest earlier match of every string, up to ``length`` bytes. A string whose match has the full
length is a later copy, and the place of the match shows the earlier one. Representatives that occur
once cannot repeat and are left out from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripsift.llm.membership import bit_table, maybe_in
from tripsift.llm.text import _PAD, TextBatch, hash_runs, mixed, runs, signed, slices, text_batch

LENGTH = 200
_GRAM = 32
_SLICE = 4 << 20
_SORTED = 2 << 20


def _least_in_windows(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by doubling."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def _pieces(b: TextBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, first byte, size and representative of each piece of a batch.

    A piece of ``size`` bytes holds ``size - length + 1`` strings.
    """
    size = int(b.offsets[-1])
    if size < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at8 = np.ndarray((size + 1,), dtype="<u8", buffer=b.data, strides=(1,))
    n = size - _GRAM + 1
    gram = np.zeros(n, np.uint64)
    for k in range(0, _GRAM, 8):
        gram = (gram ^ at8[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        gram ^= gram >> np.uint64(32)
    # The position in the low half tells where the least gram stands; the leftmost wins a tie.
    ranked = (mixed(gram) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    least = (_least_in_windows(ranked, length - _GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    del ranked
    # Strings that would reach over the end of their text do not count.
    valid = np.zeros(len(least), bool)
    whole = np.maximum(np.diff(b.offsets) - length + 1, 0)
    valid[runs(b.offsets[:-1], whole)] = True
    new = valid.copy()
    new[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
    new[b.offsets[:-1][whole > 0]] = True
    ends = valid.copy()
    ends[:-1] &= new[1:] | ~valid[1:]
    start, last = np.flatnonzero(new), np.flatnonzero(ends)
    doc = np.searchsorted(b.offsets, start, side="right") - 1
    return doc, start, last - start + length, gram[least[start]]


def _last_smaller(x: np.ndarray) -> np.ndarray:
    """For each entry, the nearest one before it with a smaller value, or -1.

    Everything between an entry and the one it points to is larger, so an entry that finds a larger
    one there goes on from where that one points.
    """
    at = np.arange(-1, len(x) - 1)
    open_ = np.arange(1, len(x))
    while len(open_ := open_[(at[open_] >= 0) & (x[at[open_]] > x[open_])]):
        at[open_] = at[at[open_]]
    return at


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int, whole_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """For each start (ascending): how many bytes there, up to ``length``, also stand at an earlier
    start, and the number of that start (-1 if there is none).

    Suffixes are ordered by prefix doubling, from ranks of eight bytes up to ``length`` bytes; equal
    ones stay in text order. The longest match before a start is then with the nearest suffix, on
    either side of its own in that order, that begins earlier. Every start has ``length`` bytes, and
    ``data`` ends in eight spare bytes. With ``whole_only`` shorter matches count as none, which saves
    measuring them.
    """
    n = len(data) - _PAD
    eight = np.ndarray((n,), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)
    rank = np.unique(eight, return_inverse=True)[1]
    levels = []
    depth = 8
    while depth < length:
        if not whole_only:
            levels.append((depth, rank.astype(np.int32)))
        step = min(depth, length - depth)
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:]
        pair = rank.astype(np.int64) << 32 | following
        depth += step
        if depth < length:
            rank = np.unique(pair, return_inverse=True)[1]
    whole = pair[starts]
    order = np.argsort(whole, kind="stable")
    before = _last_smaller(order)
    after = len(order) - 1 - _last_smaller(order[::-1])[::-1]
    factor, source = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    for near in (before, after):
        real = np.flatnonzero((near >= 0) & (near < len(order)))
        own, other = order[real], order[near[real]]
        # What has its full length already can't get longer.
        open_ = factor[own] < length
        own, other = own[open_], other[open_]
        shared = np.where(whole[own] == whole[other], length, 0)
        if not whole_only:
            part = np.flatnonzero(shared == 0)
            a, z = starts[own[part]], starts[other[part]]
            for size, ranks in reversed(levels):
                more = np.where(ranks[a] == ranks[z], size, 0)
                shared[part] += more
                a, z = a + more, z + more
            differ = eight[a] ^ eight[z]
            for k in range(1, 8):
                shared[part] += differ >> np.uint64(64 - 8 * k) == 0
        longer = shared > factor[own]
        factor[own[longer]], source[own[longer]] = shared[longer], other[longer]
    return factor, source


def _stretches(piece: np.ndarray, at: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged neighbouring strings as (piece, first, last)."""
    hit = np.flatnonzero(flags)
    if not len(hit):
        return (np.zeros(0, np.int64),) * 3
    cut = np.flatnonzero((np.diff(hit) != 1) | (np.diff(piece[hit]) != 0))
    first, last = np.append(0, cut + 1), np.append(cut, len(hit) - 1)
    return piece[hit[first]], at[hit[first]], at[hit[last]]


def _sort_group(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated strings of the pieces of some representatives: ``piece``, ``first``, ``last`` (string
    numbers in the piece) and ``earlier`` (an earlier piece has them; else only a later one)."""
    rows = rows.sort_values(["doc", "start"], kind="stable").drop_duplicates("piece")
    # A representative with a single distinct piece holds no string twice.
    rows = rows[rows["least"].duplicated(keep=False)]
    if rows.empty:
        return pd.DataFrame({"piece": [], "first": [], "last": [], "earlier": []})
    sizes = rows["bytes"].map(len).to_numpy(np.int64)
    data = np.frombuffer(b"".join(rows["bytes"]) + bytes(_PAD), np.uint8)
    windows = sizes - length + 1
    begins = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(rows)), windows)
    starts = runs(begins, windows)
    factor, source = previous_factors(data, starts, length, whole_only=True)
    earlier, later = factor == length, np.zeros(len(starts), bool)
    later[source[earlier]] = True
    found = []
    for flags, name in ((earlier, True), (later & ~earlier, False)):
        p, first, last = _stretches(piece, starts - begins[piece], flags)
        found.append(pd.DataFrame({"piece": rows["piece"].to_numpy()[p], "first": first, "last": last, "earlier": name}))
    return pd.concat(found)


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Byte spans covered by strings of ``length`` bytes that occur elsewhere: ``text_key`` (a hash
    of key and text) and ``spans`` (array of ``start``, ``end``; unmerged).

    With ``keep_first`` the first occurrence, by (key, position), is spared. Matches lie within one
    text each, overlaps count, and null texts have no spans.
    """
    named = docs.select(F.xxhash64(key, text).alias("text_key"), F.col(key).cast("string").alias("doc"), text).where(F.col(text).isNotNull())

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, _SLICE):
                least, n = np.unique(_pieces(text_batch(part.column(text)), length)[3], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(signed(least)), pa.array(n)], ["least", "n"])

    counted = named.select(text).mapInArrow(representatives, "least long, n long").groupBy("least").agg(F.sum("n").alias("n"))
    repeated = bit_table(counted.where("n > 1"), "least")
    schema = "text_key long, doc string, start long, least long, piece long, size int, bytes binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, _SLICE):
                b = text_batch(part.column(text))
                doc, start, size, least = _pieces(b, length)
                keep = maybe_in(repeated, least)
                doc, start, size, least = doc[keep], start[keep], size[keep], least[keep]
                piece = hash_runs(b.data, start, size)
                once = np.zeros(len(piece), bool)
                once[np.unique(piece, return_index=True)[1]] = True
                raw = b.data.tobytes()
                body = [raw[s : s + n] if o else None for s, n, o in zip(start.tolist(), size.tolist(), once.tolist())]
                at = pa.array(doc)
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key").take(at), part.column("doc").take(at), pa.array(start - b.offsets[doc]), pa.array(signed(least)), pa.array(signed(piece)), pa.array(size, pa.int32()), pa.array(body, pa.binary())],
                    ["text_key", "doc", "start", "least", "piece", "size", "bytes"],
                )

    pieces = named.mapInArrow(cut, schema).checkpoint()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = pieces.where("bytes IS NOT NULL").select("least", "piece", "doc", "start", "bytes")

    def sort_suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows come sorted by representative; whole representatives are sorted together.
        held: list[pd.DataFrame] = []
        size = 0
        for rows in batches:
            size += int(rows["bytes"].map(len).sum())
            held.append(rows)
            if size >= _SORTED:
                whole = pd.concat(held)
                open_ = whole["least"] == whole["least"].iloc[-1]
                yield _sort_group(whole[~open_], length)
                held, size = [whole[open_]], 0
        if held:
            yield _sort_group(pd.concat(held), length)

    shared = (
        distinct.repartition(parts, "least")
        .sortWithinPartitions("least")
        .mapInPandas(sort_suffixes, "piece long, first long, last long, earlier boolean")
    )
    place = F.struct("doc", "start")
    copies = pieces.groupBy("piece").agg(F.count("*").alias("copies"), F.min(place).alias("at"), F.first("size").alias("size")).where("copies > 1")
    whole = copies.select("piece", F.lit(0).cast("long").alias("first"), (F.col("size") - length).cast("long").alias("last"), F.lit(True).alias("copied"), "at")
    partly = shared.select("piece", "first", "last", F.lit(False).alias("copied"), F.lit(None).cast(T.StructType([T.StructField("doc", T.StringType()), T.StructField("start", T.LongType())])).alias("at"), "earlier")
    found = pieces.select("text_key", "doc", "start", "piece").join(whole.withColumn("earlier", F.lit(False)).unionByName(partly), "piece")
    if keep_first:
        found = found.where(F.col("earlier") | (F.col("copied") & (place != F.col("at"))))
    span = F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + length).alias("end"))
    return found.groupBy("text_key").agg(F.collect_set(span).alias("spans"))


def merged(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def cut_spans(docs: DataFrame, spans: DataFrame, with_text: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and, if asked for, ``kept``:
    what is left of each text as bytes, since a cut may fall inside a character."""
    joined = docs.select(key, text, F.xxhash64(key, text).alias("text_key")).join(spans, "text_key", "left").select(key, text, "spans")
    fields = [docs.schema[key]] + [T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")]
    fields += [T.StructField("kept_sha256", T.StringType())] + [T.StructField("kept", T.BinaryType())] * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for body, found in zip(batch.column(text), batch.column("spans")):
                raw = (body.as_py() or "").encode()
                gone = merged(found.as_py() or [])
                edges = [0, *(e for span in gone for e in span), len(raw)]
                kept = b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2]))
                rows.append((len(raw), len(raw) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept)[: len(fields) - 1])
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, zip(*rows))], [f.name for f in fields])

    return joined.mapInArrow(run, T.StructType(fields))
