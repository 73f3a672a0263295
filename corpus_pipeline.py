"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: drop documents that the quality classifier
rejects, remove repeated lines, keep one document of each near-duplicate group, drop documents that
hold benchmark items, and pack the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.llm import decontamination, jobs, line_dedup, packing, quality_classifier, simhash
from tripsift.session import new_work_dir
from tripsift.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score(docs, model).where("kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    left = line_dedup.without_lines(docs, line_dedup.repeated_lines(docs))
    return left.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows are told apart by id and text, so a missing or repeated id loses no document."""
    keyed = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_bits=2, key="text_key")
    chosen = groups.select(F.col("component_id").alias("text_key")).distinct()
    return keyed.join(chosen, "text_key", "left_semi").dropDuplicates(["text_key"]).select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    keyed = docs.withColumn("text_key", F.xxhash64("doc_id", "text"))
    leaks = decontamination.find_leaks(keyed, read_table(spark, data_dir, "benchmark"), key="text_key")
    return decontamination.without_leaks(keyed, leaks, key="text_key").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece, with its sequence and its offset there. Places are worked out without
    the ids, which are moved once, to their places."""
    path = f"{new_work_dir(spark, 'pieces')}/pieces"
    cut = packing.cut_documents(docs, jobs.tokenizer_file())
    cut.withColumn("piece", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    places = packing.pack(pieces.drop("ids")).select("piece", "sequence_id", "offset")
    return pieces.join(places, "piece").drop("piece")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_dedup", keep_one_near_duplicate),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents. Each result is written to the shared checkpoint
    folder and read again by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
