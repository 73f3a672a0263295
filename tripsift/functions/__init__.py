"""Column expressions, all evaluated inside the JVM (no Python per row)."""

from tripsift.functions.time import duration_seconds, pickup_date, pickup_dow, pickup_hour
from tripsift.functions.speed import (
    SPEED_CAP_MPH,
    guarded_speed,
    guarded_speed_e4,
    native_speed,
    python_round_e4,
    raw_speed,
    speed_e4,
)
from tripsift.functions.resources import (
    cpu_pct,
    memory_mib,
    memory_text,
    split_fields,
)
from tripsift.functions.hashing import row_hash, unsigned64

__all__ = [
    "duration_seconds", "pickup_date", "pickup_dow", "pickup_hour", "SPEED_CAP_MPH",
    "guarded_speed", "guarded_speed_e4", "native_speed", "python_round_e4", "raw_speed",
    "speed_e4", "cpu_pct", "memory_mib", "memory_text", "split_fields", "row_hash",
    "unsigned64",
]
