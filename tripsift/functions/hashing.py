"""Row hashes for order-independent table fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_64 = "18446744073709551616"


def row_hash(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row over ``columns`` taken in the given order.

    ``xxhash64`` skips null inputs, so ``(null, 1)`` and ``(1, null)`` would collide; an
    is-null flag is hashed before each value to keep the position of nulls significant.
    """
    parts: list[Column] = []
    for c in columns:
        parts.append(F.col(c).isNull())
        parts.append(F.col(c))
    return F.xxhash64(*parts)


def unsigned64(h: Column) -> Column:
    """A signed 64-bit hash read as unsigned, as decimal(20,0)."""
    d = h.cast("decimal(20,0)")
    return F.when(h < 0, d + F.lit(TWO_POW_64).cast("decimal(20,0)")).otherwise(d)
