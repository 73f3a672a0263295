"""Sharing trips: which columns tell trips apart, and tables in which no single trip can be found."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripsift.schema import CONFORMED, DOUBLE_COLUMNS, DROPOFF, PICKUP
from tripsift.session import ship_by_value
from tripsift.sources.sinks import overwrite_parquet, read_back

LEAST_TRIPS = 10
# Rows that one task compares at a time.
GROUP_ROWS = 250_000
# One in so many groups of equal rows is looked at before all are.
SHARE = 64
LEVELS = (
    ("PULocationID", "DOLocationID", "pickup_date", "pickup_hour"),
    ("PULocationID", "DOLocationID", "pickup_date"),
    ("PULocationID", "pickup_date"),
    ("pickup_date",),
)


def public_groups(trips: DataFrame, least: int = LEAST_TRIPS) -> tuple[DataFrame, DataFrame]:
    """Groups of at least ``least`` trips, each as detailed as its size allows, and the number of trips
    ``withheld`` because even their date has too few.

    Trips are summed up once, by the finest level. What is too small there is summed up further.
    """
    sums = {"trips": F.count("*"), "distance": F.sum("trip_distance"), "duration": F.sum("duration_sec")}
    left = trips.groupBy(*LEVELS[0]).agg(*[s.alias(c) for c, s in sums.items()]).checkpoint()
    published = None
    for level, keys in enumerate(LEVELS, 1):
        if level > 1:
            left = left.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        large = left.where(F.col("trips") >= least).select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in keys else F.lit(None).cast(trips.schema[c].dataType).alias(c) for c in LEVELS[0]],
            F.col("trips").alias("trip_count"),
            (F.col("distance") / F.col("trips")).alias("mean_distance"),
            (F.col("duration") / F.col("trips")).alias("mean_duration_sec"),
        )
        published = large if published is None else published.union(large)
        left = left.where(F.col("trips") < least)
    return published, left.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("withheld"))


def _smallest(columns: int, differences: set[int], within: int = 0) -> list[int]:
    """The smallest column sets that have a column of every difference, and all of ``within``. Sets are bits."""
    fitting: list[int] = []
    for s in sorted(range(1, 1 << columns), key=lambda s: (s.bit_count(), s)):
        if s & within == within and all(s & d for d in differences) and not any(k & s == k for k in fitting):
            fitting.append(s)
    return fitting


def _differences(rows: DataFrame, sets: list[int], share: int = 1) -> set[int]:
    """The columns in which rows differ that are equal in all columns of one of the sets. One job answers for
    all sets. Rows are compared by 128 bits. With ``share``, only one in so many groups of equal rows is looked at."""
    value = {c: F.col(c) + F.lit(0.0) if c in DOUBLE_COLUMNS else F.col(c) for c in rows.columns}
    hashes = [
        F.struct(F.lit(i), F.xxhash64(*own), F.xxhash64(F.lit(1), *own))
        for i, own in enumerate([value[c] for k, c in enumerate(rows.columns) if s >> k & 1] for s in sets)
    ]
    open_columns = [(k, c) for k, c in enumerate(rows.columns) if not all(s >> k & 1 for s in sets)]
    differing = sum((F.when(F.min(c) != F.max(c), F.lit(1 << k)).otherwise(F.lit(0)) for k, c in open_columns), F.lit(0))
    tried = rows.select("*", F.inline(F.array(*hashes)).alias("tried_set", "hash_1", "hash_2")).where(F.pmod("hash_1", F.lit(share)) == 0)
    groups = tried.groupBy("tried_set", "hash_1", "hash_2").agg(F.count("*").alias("n"), differing.alias("differing"))
    return {r.differing for r in groups.where("n > 1").select("differing").distinct().collect()}


def _group_differences(values: list[np.ndarray], within: int, known: set[int]) -> set[int]:
    """Differences between some rows that, with the known ones, rule out every set of columns in which two of
    these rows are equal. Only sets with all columns of ``within`` are looked at."""
    factors = np.random.default_rng(0).integers(1 << 62, size=len(values), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    mixed = []
    for v, factor in zip(values, factors):
        h = v.view(np.uint64) * factor
        mixed.append((h ^ (h >> np.uint64(32))) * factor)
    found: set[int] = set()
    passed: set[int] = set()
    while untried := [s for s in _smallest(len(values), known | found, within) if s not in passed]:
        for s in untried:
            hashes = sum(m for k, m in enumerate(mixed) if s >> k & 1)
            ordered = np.sort(hashes)
            repeated = ordered[1:][ordered[1:] == ordered[:-1]]
            at = np.flatnonzero(np.isin(hashes, repeated)) if len(repeated) else repeated.astype(int)
            at = at[np.argsort(hashes[at], kind="stable")]
            a, b = at[:-1], at[1:]
            bits = sum(((v[a] != v[b]).astype(np.int64) << k for k, v in enumerate(values)), np.zeros(len(a), np.int64))
            # Neighbours of different groups, or with equal hashes by chance, differ within the set.
            new = {int(d) for d in np.unique(bits) if not d & s}
            found |= new
            if not new:
                passed.add(s)
    return found


def _differences_by(rows: DataFrame, column: str, known: set[int]) -> set[int]:
    """Differences that rule out every set with ``column`` that is no key. Rows that are equal in the column meet
    in one group, so the rows are shuffled once for all sets."""
    ship_by_value(_group_differences)
    within = 1 << rows.columns.index(column)
    groups = rows.count() // GROUP_ROWS + 1
    types = dict(rows.dtypes)
    as_long = [F.unix_micros(c) if types[c] == "timestamp" else F.col(c) if types[c] == "double" else F.col(c).cast("long") for c in rows.columns]
    grouped = rows.select(F.pmod(F.xxhash64(column), F.lit(groups)).alias("part"), *[v.alias(c) for v, c in zip(as_long, rows.columns)])

    def found_in(part: DataFrame) -> set[int]:
        names, seen = rows.columns, set(known)

        def search(group: pd.DataFrame) -> pd.DataFrame:
            # Adding 0.0 makes -0.0 and 0.0 one value.
            values = [(v + 0.0 if v.dtype == np.float64 else v).view(np.int64) for v in (group[c].to_numpy() for c in names)]
            return pd.DataFrame({"differing": sorted(_group_differences(values, within, seen))}, dtype="int64")

        return {r.differing for r in part.groupBy("part").applyInPandas(search, "differing long").distinct().collect()}

    # What one group shows spares the others most of the search.
    known = known | found_in(grouped.where("part = 0"))
    return known | found_in(grouped)


def minimal_keys(rows: DataFrame, spread: Sequence[str] = ()) -> set[frozenset[str]]:
    """All smallest column sets in which no two of the distinct ``rows`` are equal. No value is null.

    A key has a column in which any two rows differ. Sets with a column of ``spread`` are searched first: these
    columns hold numbers or times, each shared by few rows. Of the others, the smallest sets that fit all
    differences seen so far are tried; rows that are equal in one of them show a difference that it lacks. When
    none fails any more, these sets are the keys.
    """
    columns = rows.columns
    differences: set[int] = set()
    for c in spread:
        differences = _differences_by(rows, c, differences)
    searched = sum(1 << columns.index(c) for c in spread)
    rest = (1 << len(columns)) - 1 - searched
    if searched and rest and all(rest & d for d in differences):
        # If even all other columns are no key together, no set of them is. A few groups mostly show it.
        differences |= _differences(rows, [rest], SHARE) or _differences(rows, [rest])
    keys: set[int] = set()
    while untried := [s for s in _smallest(len(columns), differences) if s not in keys and not s & searched]:
        found = _differences(rows, untried, SHARE) or _differences(rows, untried)
        if not found:
            keys |= set(untried)
        differences |= found
    return {frozenset(c for k, c in enumerate(columns) if s >> k & 1) for s in _smallest(len(columns), differences)}


def trip_key_columns(distinct: DataFrame, store: str) -> DataFrame:
    """The minimal keys of the trip table, with their columns in order. The trips are kept at ``store`` meanwhile."""
    overwrite_parquet(distinct.select(*CONFORMED), store)
    keys = minimal_keys(read_back(distinct.sparkSession, store), [PICKUP, DROPOFF])
    rows = [(",".join(c for c in CONFORMED if c in k), len(k)) for k in keys]
    return distinct.sparkSession.createDataFrame(rows, "key_columns string, column_count int")
