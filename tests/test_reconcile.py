"""Fingerprints, exact equality and row diffs: invariance and negative cases."""

from pyspark.sql import functions as F

from tripsift.operators.reconcile import fingerprint, row_diff, tables_equal


def small(spark):
    return spark.createDataFrame(
        [(1, "a", 1.5), (1, "a", 1.5), (2, None, 0.0), (3, "c", float("nan")), (None, "d", 2.0)],
        "k bigint, s string, x double",
    )


def fp(df):
    r = fingerprint(df).first()
    return r.rows, r.hash


def test_fingerprint_ignores_order_and_partitioning(spark):
    df = small(spark)
    assert fp(df) == fp(df.repartition(3).orderBy(F.col("k").desc()))
    assert fp(df) == fp(df.select("x", "k", "s"))  # columns are taken in name order
    empty = df.where(F.lit(False))
    assert fp(empty) == (0, "0")


def test_fingerprint_detects_changes(spark):
    df = small(spark)
    base = fp(df)
    changed = df.withColumn("x", F.when(F.col("k") == 2, 0.5).otherwise(F.col("x")))
    repeated = df.unionByName(df.where(F.col("k") == 3))
    dropped_copy = df.dropDuplicates()
    moved_null = spark.createDataFrame(
        [(1, "a", 1.5), (1, "a", 1.5), (2, "0.0", None), (3, "c", float("nan")), (None, "d", 2.0)],
        "k bigint, s string, x double",
    )
    swapped = spark.createDataFrame([(1, 2)], "a bigint, b bigint")
    unswapped = spark.createDataFrame([(2, 1)], "a bigint, b bigint")
    for other in (changed, repeated, dropped_copy, moved_null):
        assert fp(other) != base
    assert fp(swapped) != fp(unswapped)


def test_tables_equal(spark):
    df = small(spark)
    r = tables_equal(df, df.repartition(4).orderBy("s")).first()
    assert (r.same_schema, r.rows_left, r.rows_right, r.equal) == (True, 5, 5, True)
    r = tables_equal(df, df.unionByName(df.limit(1))).first()
    assert (r.rows_right, r.equal) == (6, False)
    r = tables_equal(df, df.withColumn("x", F.when(F.col("k") == 1, 1.5000001).otherwise(F.col("x")))).first()
    assert r.equal is False
    r = tables_equal(df, df.withColumn("k", F.col("k").cast("decimal(20,0)"))).first()
    assert (r.same_schema, r.equal, r.rows_left) == (False, False, 5)


def test_row_diff(spark):
    df = small(spark)
    assert row_diff(df, df.orderBy("x")).count() == 0
    right = df.where(~F.col("k").eqNullSafe(1)).unionByName(df.where(F.col("k") == 3)).unionByName(df.where(F.col("k") == 3))
    rows = {(r.k, r.side, r.excess) for r in row_diff(df, right).collect()}
    assert rows == {(1, "left_only", 2), (3, "right_only", 2)}
