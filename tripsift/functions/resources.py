"""Parsing of resource-sample lines ``node,cpu%,used / limit``.

Memory amounts are a decimal number followed by B, KiB, MiB or GiB; they are converted to
MiB with a factor of 1024 per unit step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A memory amount: decimal number (no exponent) and a binary unit.
MEMORY_PATTERN = r"^\s*([0-9]+(?:\.[0-9]+)?)\s*(B|KiB|MiB|GiB)\s*$"
# Factor from each unit to MiB.
UNIT_TO_MIB = {"B": 1.0 / 1048576.0, "KiB": 1.0 / 1024.0, "MiB": 1.0, "GiB": 1024.0}
CPU_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*%\s*$"


def is_blank(line: Column) -> Column:
    """Null, empty or only white space."""
    return line.isNull() | (F.trim(line, F.lit(" \t\r\n")) == "")


def split_fields(line: Column) -> Column:
    """The comma-separated fields of a line, as an array of strings."""
    return F.split(line, ",", -1)


def field(line: Column, i: int) -> Column:
    """The ``i``-th (0-based) comma-separated field, or null if absent."""
    return F.get(split_fields(line), i)


def cpu_pct(cpu_field: Column) -> Column:
    """CPU percent: the field without a trailing ``%`` as a double; null if not a number."""
    text = F.regexp_replace(cpu_field, r"%\s*$", "")
    return F.when(
        F.regexp_like(text, F.lit(r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*$")),
        text.try_cast("double"),
    )


def memory_text(mem_field: Column, part: int) -> Column:
    """Part 0 (used) or 1 (limit) of ``used / limit``; null if the separator is missing."""
    parts = F.split(mem_field, " / ", -1)
    return F.when(F.size(parts) == 2, F.get(parts, part))


def memory_mib(amount: Column) -> Column:
    """A memory amount such as ``1.131GiB`` or ``512.5MiB`` in MiB; null if it does not
    parse."""
    number = F.regexp_extract(amount, MEMORY_PATTERN, 1)
    unit = F.regexp_extract(amount, MEMORY_PATTERN, 2)
    factor = F.when(unit == "B", F.lit(UNIT_TO_MIB["B"]))
    for name in ("KiB", "MiB", "GiB"):
        factor = factor.when(unit == name, F.lit(UNIT_TO_MIB[name]))
    return F.when(unit != "", number.try_cast("double") * factor)
