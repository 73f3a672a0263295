"""A bit table that says which hashes may occur in a DataFrame.

Its size is fixed, so it can be sent to every task whatever the number of rows. It never denies a
hash that occurs; a fuller table only lets more of the others through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_BLOCKS = 64


def bit_table(hashes: DataFrame, column: str) -> np.ndarray:
    """The packed bits of a long column, put together block by block on the executors."""
    size = BITS // _BLOCKS
    bit = F.pmod(F.col(column), F.lit(BITS))
    dealt = hashes.select(F.floor(bit / size).cast("int").alias("block"), (bit % size).cast("int").alias("bit"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            block, bits = (c.to_numpy() for c in batch.columns)
            for k in np.unique(block).tolist():
                found.setdefault(k, np.zeros(size, bool))[bits[block == k]] = True
        if found:
            yield pa.RecordBatch.from_pydict(
                {"block": pa.array(found, pa.int32()), "bits": pa.array([np.packbits(b).tobytes() for b in found.values()], pa.binary())}
            )

    table = np.zeros(BITS // 8, np.uint8).reshape(_BLOCKS, -1)
    for row in dealt.repartition(_BLOCKS, "block").mapInArrow(run, "block int, bits binary").collect():
        table[row["block"]] |= np.frombuffer(bytes(row["bits"]), np.uint8)
    return table.ravel()


def maybe_in(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(BITS - 1)
    return (table[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
