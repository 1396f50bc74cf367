"""Prepares a training corpus: from raw documents to token ids.

Each stage takes (spark, docs, folder of the stored tables) and works on everything the
stage before it kept.  ``run`` writes every stage as Parquet to the session's shared
checkpoint folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slipyard.llm import byte_bpe, line_dedup, mixing, near_dedup, quality_rules
from slipyard.llm.queries import tokenizer, trusted_documents, weigh_in_turn
from slipyard.session import work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.judge(docs, trusted_documents(spark, sf_dir)).where("kept").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents that have nothing else."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    empty = (F.size("dropped") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return (cleaned.where(~F.coalesce(empty, F.lit(False)))
            .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of every group of near copies."""
    copies = (near_dedup.near_duplicates(docs).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("_copy")).distinct())
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti").select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins out documents until sources hold their shares of the corpus."""
    mixed = mixing.repeat(mixing.mix(docs, weigh_in_turn, share=1.5, max_epochs=2))
    return mixed.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turns texts into token ids, packed as little-endian unsigned 32-bit integers."""
    return byte_bpe.encode(docs, tokenizer()).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("source mixing", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns what the last one wrote."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
