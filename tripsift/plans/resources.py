"""Reports over worker resource samples.

Each log line is ``node,cpu%,used / limit``, one per node per second, with no timestamp:
a line's position in its file is its time. Lines are parsed with column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsift.functions.resources import (
    MEMORY_PATTERN,
    cpu_pct,
    field,
    is_blank,
    memory_mib,
    memory_text,
    split_fields,
)
from tripsift.operators.positions import position_in_group
from tripsift.operators.quantiles import nearest_rank_quantiles

STRICT_CPU = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)%$"


def parse_resource_samples(log: DataFrame) -> DataFrame:
    """One row per line: node (null for a blank line), CPU percent and used and limit
    memory in MiB (null where a value does not parse, such as ``--``)."""
    line = F.col("line")
    blank = is_blank(line)
    mem = field(line, 2)
    return log.select(
        "source",
        "line_no",
        F.when(~blank, field(line, 0)).alias("node"),
        F.when(~blank, cpu_pct(field(line, 1))).alias("cpu_pct"),
        F.when(~blank, memory_mib(memory_text(mem, 0))).alias("mem_mib"),
        F.when(~blank, memory_mib(memory_text(mem, 1))).alias("limit_mib"),
    )


def parse_problem() -> Column:
    """The first problem of a raw line, or null when it parses fully."""
    line = F.col("line")
    n_fields = F.size(split_fields(line))
    cpu, mem = field(line, 1), field(line, 2)
    used, limit = memory_text(mem, 0), memory_text(mem, 1)
    mem_ok = (
        used.isNotNull()
        & F.regexp_like(used, F.lit(MEMORY_PATTERN))
        & F.regexp_like(limit, F.lit(MEMORY_PATTERN))
    )
    return (
        F.when(is_blank(line), F.lit("blank"))
        .when(n_fields > 3, F.lit("extra_fields"))
        .when(cpu.isNull() | ~F.regexp_like(cpu, F.lit(STRICT_CPU)), F.lit("bad_cpu"))
        .when(mem.isNull() | ~F.coalesce(mem_ok, F.lit(False)), F.lit("bad_mem"))
    )


def resource_parse_errors(log: DataFrame) -> DataFrame:
    """Lines that do not parse fully, with the first problem found."""
    return log.select("source", "line_no", "line", parse_problem().alias("reason")).where(
        F.col("reason").isNotNull()
    )


def peak_resource_usage(samples: DataFrame) -> DataFrame:
    """Per log file and node: lines, peak CPU percent and peak used memory in GiB."""
    return (
        samples.where(F.col("node").isNotNull() & (F.col("node") != ""))
        .groupBy("source", "node")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.max("cpu_pct").alias("peak_cpu_pct"),
            (F.max("mem_mib") / F.lit(1024.0)).alias("peak_mem_gib"),
        )
    )


def resource_usage_summary(samples: DataFrame) -> DataFrame:
    """Per log file and node: lines, mean and 95th percentile CPU (nearest rank), mean and
    peak used memory and the largest limit, in GiB."""
    nodes = samples.where(F.col("node").isNotNull())
    stats = nodes.groupBy("source", "node").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_pct").alias("mean_cpu_pct"),
        (F.avg("mem_mib") / F.lit(1024.0)).alias("mean_mem_gib"),
        (F.max("mem_mib") / F.lit(1024.0)).alias("peak_mem_gib"),
        (F.max("limit_mib") / F.lit(1024.0)).alias("limit_gib"),
    )
    p95 = nearest_rank_quantiles(
        nodes, ["source", "node"], "cpu_pct", {"p95_cpu_pct": "0.95"}, count_col=None
    )
    return stats.join(p95, ["source", "node"], "left").select(
        "source", "node", "samples", "mean_cpu_pct", "p95_cpu_pct", "mean_mem_gib",
        "peak_mem_gib", "limit_gib",
    )


def resource_minute_profile(samples: DataFrame, per_minute: int = 60) -> DataFrame:
    """Per log file, node and minute of the node's samples: lines, mean CPU and peak
    memory. The k-th line of a node (in line order) falls in minute ``(k - 1) // 60``."""
    nodes = samples.where(F.col("node").isNotNull())
    numbered = position_in_group(nodes, ["source", "node"], "line_no")
    minute = F.floor((F.col("k") - 1) / F.lit(per_minute)).cast("bigint")
    return numbered.groupBy("source", "node", minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_pct").alias("mean_cpu_pct"),
        (F.max("mem_mib") / F.lit(1024.0)).alias("max_mem_gib"),
    )
