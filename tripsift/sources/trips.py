"""Reading raw trip files whose physical column types drift between files.

Trip files from different years store the same column as int, long or double, and their
timestamps with or without a zone. Neither ``mergeSchema`` nor one explicit read schema can
read such a set: a long column cannot be read as double from one file and as long from
another. Each file is therefore read with its own physical types and conformed to the
ten-column trip schema. To keep the plan small when there are many files, files are grouped
by the physical types of the ten columns and each group is scanned once, so the plan grows
with the number of distinct layouts rather than with the number of files.
"""

from __future__ import annotations

import posixpath
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tripsift.schema import TRIP_COLUMNS
from tripsift.session import use_utc

SOURCE_TABLE = "source_table"


class MissingTripFiles(FileNotFoundError):
    """Raised when a trip folder holds no Parquet files."""


class MissingTripColumn(ValueError):
    """Raised when a trip file lacks one of the ten declared columns."""


def list_parquet_files(spark: SparkSession, folder: str) -> list[str]:
    """Every ``*.parquet`` file directly under ``folder`` (not recursive), sorted by path; if
    ``folder`` is itself a file, that file.

    Listing goes through Spark's file source, so it works for any file system Spark can
    read; only file paths reach the driver, never file contents.
    """
    try:
        listed = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .load(folder)
            .select("path")
            .collect()
        )
    except AnalysisException as exc:
        raise MissingTripFiles(f"no trip files in folder {folder}: {exc}") from exc
    wanted = _bare_path(folder)
    return sorted(r.path for r in listed if wanted in (_bare_path(posixpath.dirname(r.path)), _bare_path(r.path)))


def _bare_path(path: str) -> str:
    """The path part of a file URI, normalised, so listed paths compare with the folder."""
    return posixpath.normpath(urlparse(path).path or path)


def _footer_types(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The stored types of the ten trip columns, as the file's footer states them. Only the footer is
    read, through Parquet's own reader, without a Spark job."""
    java = spark.sparkContext._jvm
    where = java.org.apache.hadoop.fs.Path(path)
    source = java.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(where, spark.sparkContext._jsc.hadoopConfiguration())
    reader = java.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        schema = reader.getFooter().getFileMetaData().getSchema()
    finally:
        reader.close()
    missing = [c for c in TRIP_COLUMNS if not schema.containsField(c)]
    if missing:
        raise MissingTripColumn(f"trip file {path} lacks declared column(s) {', '.join(missing)}")
    return tuple(schema.getType(schema.getFieldIndex(c)).toString() for c in TRIP_COLUMNS)


def trip_file_groups(
    spark: SparkSession, paths: Sequence[str]
) -> dict[tuple[tuple[str, str], ...], list[str]]:
    """Group files by the physical types of the ten trip columns. Spark reads one schema per layout,
    however many files there are."""
    with ThreadPoolExecutor(max_workers=min(16, max(1, len(paths)))) as pool:
        footers = list(pool.map(lambda p: _footer_types(spark, p), paths))
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, types in zip(paths, footers):
        layouts.setdefault(types, []).append(path)
    groups: dict[tuple[tuple[str, str], ...], list[str]] = {}
    for files in layouts.values():
        schema = spark.read.parquet(files[0]).schema
        groups.setdefault(tuple((c, schema[c].dataType.simpleString()) for c in TRIP_COLUMNS), []).extend(files)
    return groups


def conform_column(name: str, physical: str, target: str) -> Column:
    """Cast one column from its physical type to the declared type.

    Doubles read into bigint truncate toward zero (1.9 becomes 1); NaN, infinity and values
    outside the bigint range become null rather than failing the job. Zone-less timestamps
    become session timestamps on the UTC clock, keeping their wall-clock reading.
    """
    col = F.col(name)
    if physical == target:
        return col.alias(name)
    if target == "bigint":
        return col.try_cast("bigint").alias(name)
    return col.cast(target).alias(name)


def conform_trips(df: DataFrame, types: Mapping[str, str] | None = None) -> DataFrame:
    """Keep the ten trip columns of ``df`` and cast each to the declared type."""
    if types is None:
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return df.select(
        *[conform_column(c, types[c], t) for c, t in TRIP_COLUMNS.items()]
    )


def read_trip_files(
    spark: SparkSession, paths: Sequence[str], source: str | None = None
) -> DataFrame:
    """Read trip files, each with its own physical schema, conformed and unioned.

    With ``source`` set, a ``source_table`` column carries that name on every row.
    """
    use_utc(spark)
    if not paths:
        raise MissingTripFiles("no trip files given")
    parts = []
    for key, files in trip_file_groups(spark, list(paths)).items():
        physical = dict(key)
        read_schema = ", ".join(f"`{c}` {physical[c]}" for c in TRIP_COLUMNS)
        scanned = spark.read.schema(read_schema).parquet(*files)
        parts.append(conform_trips(scanned, physical))
    union = reduce(lambda a, b: a.unionByName(b), parts)
    if source is not None:
        union = union.select(F.lit(source).alias(SOURCE_TABLE), *TRIP_COLUMNS)
    return union


def read_trip_folder(spark: SparkSession, folder: str, source: str | None = None) -> DataFrame:
    """Read every trip file directly under ``folder``; fail naming the folder if none."""
    paths = list_parquet_files(spark, folder)
    if not paths:
        raise MissingTripFiles(f"no trip files (*.parquet) in folder {folder}")
    return read_trip_files(spark, paths, source)


def read_trip_tables(spark: SparkSession, tables: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Read several named trip tables (a folder, a file, or a list of files each) into one
    conformed frame whose ``source_table`` column holds each row's table name."""
    parts = []
    for name, where in tables.items():
        if isinstance(where, str):
            parts.append(read_trip_folder(spark, where, name))
        else:
            parts.append(read_trip_files(spark, list(where), name))
    return reduce(lambda a, b: a.unionByName(b), parts)
