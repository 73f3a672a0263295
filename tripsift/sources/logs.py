"""Resource-sample logs and the run log.

A resource log file holds one headerless CSV line per node per second,
``node,cpu%,used / limit``, with no timestamp, so a line's position in its file is its time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RESOURCE_LOG_COLUMNS = ["source", "line_no", "line"]


def read_resource_log_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read every log file of ``folder`` as ``(source, line_no, line)``.

    ``source`` is the file name and ``line_no`` the 1-based line number within the file.
    Line numbers are computed without sending a file to one task: each file split is read
    in order, so a split's lines carry consecutive ids; the per-split line counts (one small
    row per split) give each split's offset in its file.
    """
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .text(folder)
        .select(
            F.col("_metadata.file_name").alias("source"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("seq"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("source", "block_start").agg(
        F.count("*").alias("n"), F.min("seq").alias("first_seq")
    )
    earlier = Window.partitionBy("source").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.select(
        "source", "block_start", "first_seq",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    return lines.join(blocks, ["source", "block_start"]).select(
        "source",
        (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no"),
        "line",
    )


def read_run_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a run log written as CSV with a header row, typed like the run log table."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(
        F.col("run_id").try_cast("bigint").alias("run_id"),
        F.col("framework"),
        F.col("logged_at"),
        F.col("files").try_cast("bigint").alias("files"),
        F.col("rows").try_cast("bigint").alias("rows"),
        F.col("total_s").try_cast("double").alias("total_s"),
        F.col("udf_native_s").try_cast("double").alias("udf_native_s"),
        F.col("udf_python_s").try_cast("double").alias("udf_python_s"),
    )
