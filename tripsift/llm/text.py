"""Array views of text batches: words, windows and 64-bit hashes without a loop per word.

A word is a run of bytes other than the six ASCII white-space characters. Those bytes never
occur inside a multi-byte UTF-8 character, so byte positions and characters agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_PAD = 8
_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of each run, one run after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total, dtype=np.int64)


@dataclass
class TextBatch:
    """Texts laid end to end as bytes, with the positions of their words.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and owns the words
    ``first_word[i]`` to ``first_word[i + 1] - 1``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first_word: np.ndarray

    @property
    def n(self) -> int:
        return len(self.offsets) - 1

    def word_doc(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.first_word))

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_runs(self.data, self.starts, self.lengths)

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word of every window of ``size`` words in one text, and its hash."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        doc = self.word_doc()
        at = np.flatnonzero(doc[:n] == doc[size - 1 :])
        h = np.zeros(len(at), np.uint64)
        for k in range(size):
            h = (h ^ hashes[at + k]) * np.uint64(0x9E3779B97F4A7C15)
            h ^= h >> np.uint64(29)
        return at, mixed(h)


def hash_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each byte run, eight bytes at a time; ``data`` ends in eight spare bytes."""
    at8 = np.ndarray((max(len(data) - _PAD + 1, 1),), dtype="<u8", buffer=data, strides=(1,))
    h = mixed(lengths.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    left, live, pos = lengths, None, starts
    while len(left):
        part = mixed(at8[pos] & _LOW_BYTES[np.minimum(left, 8)])
        if live is None:
            h = mixed(h ^ part)
            live = np.flatnonzero(left > 8)
            pos, left = pos[live] + 8, left[live] - 8
        else:
            h[live] = mixed(h[live] ^ part)
            more = left > 8
            live, pos, left = live[more], pos[more] + 8, left[more] - 8
    return h


def text_batch(texts: pa.Array, lower: bool = False) -> TextBatch:
    """Lay out a string column; a null text counts as empty. ``lower`` folds A-Z only."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offset_buffer, bytes_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + _PAD, np.uint8)
    if size:
        data[:size] = np.frombuffer(bytes_buffer, np.uint8, size, int(offsets[0]))
    if lower:
        data = _LOWER[data]
    offsets = offsets - offsets[0]
    word = ~_IS_SPACE[data[:size]]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < size)]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    return TextBatch(data, offsets, starts, lengths, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into parts of about ``limit`` text bytes, so that arrays derived
    from one part stay small; a single longer text forms a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, start = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            total, start = 0, i
        total += size
    if batch.num_rows > start:
        yield batch.slice(start)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit integers as Spark longs with the same bits."""
    return x.view(np.int64)
