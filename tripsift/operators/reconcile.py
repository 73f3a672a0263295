"""Comparing tables without moving them: fingerprints, exact multiset equality, diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.functions.hashing import TWO_POW_64, row_hash, unsigned64


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``hash``, the sum modulo 2**64 of one 64-bit hash per row
    over the columns in name order, as text ('0' for an empty table).

    The sum ignores row order, partitioning and file split, counts repeated rows, and is
    computed as a global aggregate with a partial sum per task (no shuffle of rows).
    """
    h = unsigned64(row_hash(sorted(df.columns))).cast("decimal(38,0)")
    total = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h).alias("s"))
    modulus = F.lit(TWO_POW_64).cast("decimal(38,0)")
    return total.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.pmod(F.coalesce(F.col("s"), F.lit(0).cast("decimal(38,0)")), modulus)
        .cast("decimal(38,0)")
        .cast("string")
        .alias("hash"),
    )


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Same column names with the same types, column order ignored."""
    return sorted(left.dtypes) == sorted(right.dtypes)


def row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per distinct row (columns matched by name): copies ``a`` in left and ``b`` in right.

    Grouping treats null as equal to null and NaN as equal to NaN; its partial aggregation
    collapses repeated rows before the shuffle.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_a"), F.lit(0).alias("_b")).unionByName(
        right.select(*cols, F.lit(0).alias("_a"), F.lit(1).alias("_b"))
    )
    return tagged.groupBy(*cols).agg(
        F.sum("_a").cast("bigint").alias("a"), F.sum("_b").cast("bigint").alias("b")
    )


def tables_equal(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: ``same_schema``, ``rows_left``, ``rows_right`` and ``equal`` (same schema
    and every distinct row equally often on both sides; no numeric tolerance)."""
    if same_schema(left, right):
        counts = row_counts(left, right)
        return counts.agg(
            F.lit(True).alias("same_schema"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_left"),
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_right"),
            (F.count_if(F.col("a") != F.col("b")) == 0).alias("equal"),
        )
    sides = left.select(F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.lit(0).alias("l"), F.lit(1).alias("r"))
    )
    return sides.agg(
        F.lit(False).alias("same_schema"),
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("rows_left"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_right"),
        F.lit(False).alias("equal"),
    )


def row_diff(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows held a different number of times by the two tables: the row, ``side``
    ('left_only' when left holds more copies) and ``excess`` (the difference)."""
    counts = row_counts(left, right).where(F.col("a") != F.col("b"))
    return counts.select(
        *left.columns,
        F.when(F.col("a") > F.col("b"), F.lit("left_only")).otherwise(F.lit("right_only")).alias("side"),
        F.abs(F.col("a") - F.col("b")).cast("bigint").alias("excess"),
    )
