"""The operators applied to stored tables: each query takes the folder that holds them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slipyard.llm import (
    byte_bpe,
    license_scan,
    line_dedup,
    lm_scoring,
    mixing,
    near_dedup,
    quality_classifier,
    toxicity,
    url_filter,
    vector_search,
)
from slipyard.llm.columns import bounded_sample, fold_remainder

TARGET_DOCUMENTS = 20_000
LABELLED_DOCUMENTS = 8_000
RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = [
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
]
LICENSE_PHRASES = [
    license_scan.Passage("GNU General Public License", "gpl"),
    license_scan.Passage("Apache License", "apache"),
    license_scan.Passage("CC BY", "cc-by"),
    license_scan.Passage("MIT License", "mit"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of at most TARGET_DOCUMENTS documents labelled as good: the target corpus."""
    good = _table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct()
    return bounded_sample(good, "doc_id", TARGET_DOCUMENTS)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL, before its content is fetched or read."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")


def weigh_in_turn(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))),
                                                     (F.pmod(place - 1, F.lit(3)) + 1).cast("int")))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that holds half as much again as all documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, weigh_in_turn, share=1.5, max_epochs=2).select(
        "doc_id", "size", "source_size", "target", "taken")


def labelled_texts(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """(text, label) of at most LABELLED_DOCUMENTS documents outside the held-out fifth."""
    labels = (_table(spark, folder, "labels").where(F.col(label).isNotNull() & (fold_remainder(F.col("doc_id")) != 0))
              .groupBy("doc_id").agg(F.max(label).alias("label")))
    chosen = bounded_sample(labels, "doc_id", LABELLED_DOCUMENTS)
    return (_table(spark, folder, "documents").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").select("text", "label"))


def _with_fold(scores: DataFrame, least: float) -> DataFrame:
    return scores.select("doc_id", (fold_remainder(F.col("doc_id")) == 0).alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good text, learned from labelled documents."""
    vectors, network = quality_classifier.train(labelled_texts(spark, folder, "quality"))
    docs = _table(spark, folder, "documents")
    return _with_fold(quality_classifier.score(docs, vectors, network), 0.3)


def classify_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from labelled documents."""
    weights = toxicity.fit(toxicity.examples(labelled_texts(spark, folder, "toxic")))
    return _with_fold(toxicity.score(_table(spark, folder, "documents"), weights), 0.5)


def tokenizer(folder: str | None = None) -> byte_bpe.Tokenizer:
    """The tokenizer of RANK_FILE in ``folder``, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.Tokenizer(byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    bpe = tokenizer()
    coded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), bpe), bpe)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a document that an earlier line repeats, exactly or nearly, and where that one stands."""
    return line_dedup.repeated_lines(_table(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, and the one document of it to keep."""
    groups = near_dedup.near_duplicates(_table(spark, folder, "documents"), shingle=2, percent=80)
    return groups.select("doc_id", "n_shingles", "component_id",
                         F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def score_with_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model learned from the other four fifths."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold_remainder(F.col("doc_id")) == 1
    model = lm_scoring.train(docs.where(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes, and how much of a notice it holds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    places, notices = F.col("places"), F.col("notices")
    return license_scan.scan(docs, LICENSE_PHRASES).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.get(places, F.lit(0))["start"].cast("long").alias("first_word"),
        F.get(places, F.size(places) - 1)["start"].cast("long").alias("last_word"),
        joined(places["label"]).alias("base_labels"),
        joined(F.concat(places["label"], notices["label"])).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max(notices["share"]), F.lit(0.0))).alias("score"))
