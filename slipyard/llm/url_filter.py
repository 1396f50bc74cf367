"""URL filters: allow and block rules, and boosted trees for what no rule covers.

Rules name a host and a path prefix.  The URLs that rules decide are the labelled
examples from which gradient-boosted trees learn what blocked URLs look like:
length, depth, digit ratio, character entropy, number of parameters, and the
block rate of the host's suffix among labelled URLs.  All of it runs in the JVM.

A URL without ``://`` (or null) has an empty host and path; the trees judge it
like any other.  If the rules label no URL, or all alike, there is nothing to
learn and uncovered URLs are allowed or get that one verdict.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipyard.llm.columns import bounded_sample, let, written

TRAIN_ROWS = 20_000
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "suffix_rate"]


class Rule(NamedTuple):
    """``name`` is a host and a path prefix, like ``example.org/en/``."""
    name: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def decide(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(size, verdict, rule) of the longest rule that fits; null if none does.

    Of equally long rules that fit, a blocking one wins.
    """
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith("/" + p),
                   F.struct(F.lit(len(r.name)).alias("size"), F.lit(r.verdict).alias("verdict"),
                            F.lit(r.name).alias("rule")))
            for r in rules for h, _, p in [r.name.partition("/")]]
    return F.array_max(F.array(*fits))


def lexical_features(pages: DataFrame) -> DataFrame:
    """Adds the features that need nothing but the URL, and the host's ``suffix``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    n = F.length(url)
    entropy = F.aggregate(
        F.array_distinct(F.split(url, "")), F.lit(0.0),
        lambda total, c: let((n - F.length(F.replace(url, c, F.lit("")))) / n,
                             lambda p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0)))
    return (pages.withColumn("length", n.cast("double"))
            .withColumn("depth", F.size(F.array_remove(F.split("path", "/"), "")).cast("double"))
            .withColumn("digit_ratio", F.when(n > 0, F.regexp_count(url, F.lit("[0-9]")) / n).otherwise(0.0))
            .withColumn("entropy", F.when(n > 0, entropy).otherwise(0.0))
            .withColumn("parameters", F.regexp_count(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("[^&]+"))
                        .cast("double"))
            .withColumn("suffix", F.substring_index("host", ".", -1)))


def judge(pages: DataFrame, rules: list[Rule], train_rows: int = TRAIN_ROWS, rounds: int = 10,
          depth: int = 4) -> DataFrame:
    """The pages with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``, other columns unchanged.

    The trees learn from at most ``train_rows`` URLs that a rule decides.
    """
    host, path = split_url(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_score")]
    # Packed away, the pages' own columns can't clash with the features.
    parts = pages.select(F.struct(*kept).alias("_page"), "url", host.alias("host"), path.alias("path"))
    own = [F.col("_page")[c].alias(c) for c in kept]
    ruled = parts.withColumn("_rule", decide(F.col("host"), F.col("path"), rules))
    rule, by_rule = F.col("_rule")["rule"].alias("rule"), F.col("_rule")["verdict"]

    labelled = written(lexical_features(bounded_sample(
        ruled.where("_rule is not null").select(
            "url", "host", "path", (by_rule == "block").cast("double").alias("label")), "url", train_rows)
    ).drop("url", "path"))
    blocked, n = labelled.agg(F.sum("label"), F.count("*")).first()
    if not n or blocked in (0, n):
        only = F.lit("block" if n and blocked else "allow")
        return ruled.select(*own, "host", "path", rule, F.coalesce(by_rule, only).alias("verdict"),
                            F.lit(float(bool(n and blocked))).alias("block_score"))

    # One rate per suffix seen in the bounded sample, drawn towards the overall rate.
    prior = blocked / n
    rates = labelled.groupBy("suffix").agg(((F.sum("label") + 10 * prior) / (F.count("*") + 10)).alias("suffix_rate"))
    gather = VectorAssembler(inputCols=FEATURES, outputCol="_features")

    def vectors(rows: DataFrame) -> DataFrame:
        return gather.transform(rows.join(F.broadcast(rates), "suffix", "left").fillna(prior, ["suffix_rate"]))

    trees = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_predicted",
                          maxIter=rounds, maxDepth=depth, seed=7)
    model = trees.setRawPredictionCol("_raw").setProbabilityCol("_p").fit(vectors(labelled))
    scored = model.transform(vectors(lexical_features(ruled)))
    score = vector_to_array("_p")[1]
    return scored.select(*own, "host", "path", rule, F.coalesce(
        by_rule, F.when(score >= 0.5, "block").otherwise("allow")).alias("verdict"), score.alias("block_score"))
