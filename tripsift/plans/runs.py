"""Reports over the run log: one line per pipeline run with its timings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.operators.quantiles import nearest_rank_quantiles

FRAMEWORKS = ("spark", "ray")


def run_log_report(runs: DataFrame) -> DataFrame:
    """Per framework: runs, failures (no total time), rows written, mean throughput,
    mean user-code overhead (Python / built-in timing) and the latest log time."""
    total, native, python = F.col("total_s"), F.col("udf_native_s"), F.col("udf_python_s")
    return runs.groupBy("framework").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(total.isNull()).alias("failed_runs"),
        F.sum("rows").cast("bigint").alias("rows_written"),
        F.avg(F.when(total > 0, F.col("rows") / total)).alias("mean_rows_per_s"),
        F.avg(
            F.when(native.isNotNull() & python.isNotNull() & (native > 0), python / native)
        ).alias("mean_udf_ratio"),
        F.max("logged_at").alias("last_logged_at"),
    )


def run_speedup(runs: DataFrame, frameworks: tuple[str, str] = FRAMEWORKS) -> DataFrame:
    """Per input-file count: successful runs and lower-median time of each framework,
    and the ratio of the second framework's median to the first's."""
    ok = runs.where(F.col("total_s").isNotNull())
    med = nearest_rank_quantiles(ok, ["files", "framework"], "total_s", {"median": "0.5"})
    first, second = frameworks
    out = med.groupBy("files").agg(
        F.sum(F.when(F.col("framework") == first, F.col("n")).otherwise(0)).alias(f"{first}_runs"),
        F.sum(F.when(F.col("framework") == second, F.col("n")).otherwise(0)).alias(f"{second}_runs"),
        F.max(F.when(F.col("framework") == first, F.col("median"))).alias(f"{first}_median_s"),
        F.max(F.when(F.col("framework") == second, F.col("median"))).alias(f"{second}_median_s"),
    )
    a, b = F.col(f"{first}_median_s"), F.col(f"{second}_median_s")
    return out.select(
        "files",
        F.col(f"{first}_runs").cast("bigint").alias(f"{first}_runs"),
        F.col(f"{second}_runs").cast("bigint").alias(f"{second}_runs"),
        a, b,
        F.when(a.isNotNull() & b.isNotNull() & (a != 0), b / a).alias("ratio"),
    )
