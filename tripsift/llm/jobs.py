"""The operators applied to the tables of a data folder.

Every function takes the session and the folder that holds ``documents``, ``labels``,
``benchmark`` and ``conversations``, and returns one row per record of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripsift.llm import (
    chat_format,
    decontamination,
    hard_negatives,
    line_dedup,
    maxent,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from tripsift.llm import vector_codes as vector_codes_of
from tripsift.session import new_work_dir
from tripsift.tables import read_table

SHARDS = 40


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    terms = quality_rules.abusive_terms(docs, read_table(spark, data_dir, "labels"))
    marked = quality_rules.ledger(quality_rules.measure(docs, terms=terms)).drop("lang")
    base = quality_rules.Policy("base-1", quality_rules.BASE_RULES)
    return marked.withColumns(
        {"base_failed": ~quality_rules.passes(base), "kept": quality_rules.passes(quality_rules.STANDARD)}
    )


def virtual_slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of nearly equal bytes, and a position in it, for every document.

    Each run stores a slot map of its own. To keep records where they are from one delivery to the
    next, call ``sharding.next_map`` with a lasting folder.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", (F.length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
        .withColumn("virtual_slot", sharding.slot_of("doc_id", "text_crc32"))
        .checkpoint()
    )
    slot_map = sharding.next_map(docs, new_work_dir(spark, "slot-map"), SHARDS)
    placed = sharding.place(docs, slot_map, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the output."""
    out = chat_format.format_conversations(turns)
    read = out.select(
        "conv_id",
        "formatted",
        chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and offset of every piece of every document."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack(packing.cut_documents(docs, tokenizer_file(), with_ids=False).checkpoint())


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a unigram and a maximum-entropy model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", maxent.is_held_out().alias("held_out"))
    train = docs.where(~F.col("held_out"))
    counts = maxent.count_words(train).checkpoint()
    unigrams = maxent.summarise(counts)
    scored = maxent.score(docs, counts, unigrams, maxent.train(train, unigrams))
    return scored.withColumn("train_tokens", F.lit(unigrams.tokens).cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-trained quality score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return quality_classifier.score(docs, model).drop("text", "lang", "source")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its place and edits."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count and the lines to remove of every document."""
    docs = read_table(spark, data_dir, "documents")
    removed = line_dedup.repeated_lines(docs)
    lines = F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long")
    none = F.array().cast("array<int>")
    return (
        docs.select("doc_id", lines.alias("n_lines"))
        .join(removed, "doc_id", "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", none))
        .withColumn("n_removed", F.size("removed_lines").cast("long"))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    docs = read_table(spark, data_dir, "documents")
    return substrings.cut_spans(docs, substrings.repeated_spans(docs, keep_first=False), with_text=False)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code, its error, and the summed error of its label."""
    codes, books = vector_codes_of.compress(read_table(spark, data_dir, "embeddings"), carried=("label",))
    codes = codes.checkpoint()
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(books.sha256()).alias("codebooks_sha256"),
    )


def hard_negative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding. Every seventh gets another label first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, data_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine(vectors, anchor=F.col("vec_id") % 100 == 0)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A third of the labelled documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
