"""Row positions within a group, computed in bounded pieces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def position_in_group(
    df: DataFrame, group_cols: Sequence[str], order_col: str, name: str = "k", block: int = BLOCK
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group, ordered by the
    integer column ``order_col`` (unique within a group).

    A plain ``row_number`` over the group would send a whole group (say, the busiest node
    of a long log) to one task. Instead ``order_col`` is cut into blocks of ``block``
    values: per-block counts (a small table) give each block's offset, and ``row_number``
    runs within a block only.
    """
    g = list(group_cols)
    blocked = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block)))
    counts = blocked.groupBy(*g, "_blk").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*g, "_blk", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*g, "_blk").orderBy(order_col)
    return (
        blocked.join(offsets, [*g, "_blk"])
        .withColumn(name, (F.col("_off") + F.row_number().over(within)).cast("bigint"))
        .drop("_blk", "_off")
    )
