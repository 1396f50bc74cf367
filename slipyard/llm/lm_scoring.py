"""Scoring texts with a Katz backoff language model of word pairs.

Tokens are words, with A-Z lower-cased, and one end per text.  A pair seen in
training has the share of its count after its first word, discounted by Good-Turing up
to MAX_DISCOUNTED.  Longer runs of words are not part of the model.  Any other pair backs off: the weight of the first
word times the probability of the second.  Backoff weights are exact: the probability
that discounting leaves over, divided by the probability of all words that
no stored pair follows the first word with.  Words are smoothed in the same way, and the
words seen once tell how likely a new word is; all unknown words are one token.

The recursion is summed level by level.  Every token adds its word's probability and
the weight of the word before it, and a stored pair adds what it differs from that.  So
a text needs the counts of its own words and pairs only, which are joined by hash.
The model is two tables in the shared folder, partitioned by Spark.  Words and
pairs are counted within each batch of texts before they are shuffled.

Null texts count as empty: they hold one end.  Without training texts every token is
unknown, with probability 1.  Rows that share a ``doc_id`` are scored as one text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipyard.llm.columns import written
from slipyard.llm.tokens import mix, portions, tokenize

MAX_DISCOUNTED = 5
END = np.uint64(0x5851F42D4C957F2D)


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts of a batch in order, each followed by an end, and their rows."""
    n = batch.num_rows
    found = [(t.hashes(), t.owner) for t in tokenize(batch.column("text").to_pylist(), words=True)]
    words, owner = (np.concatenate(c) for c in zip(*found))
    words, owner = np.append(words, np.full(n, END)), np.append(owner, np.arange(n))
    order = np.argsort(owner, kind="stable")
    return words[order], owner[order]


def _pairs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, second word and row of all neighbouring tokens of a text."""
    inside = owner[1:] == owner[:-1]
    return words[:-1][inside], words[1:][inside], owner[1:][inside]


def _counted(texts: DataFrame, size: int, by_text: bool) -> DataFrame:
    """(doc_id, first, n) or (doc_id, first, second, n): how often each word or pair occurs.

    ``by_text`` counts within each text; otherwise over a batch, without ``doc_id``.
    """
    names = ["first", "second"][:size]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words, owner = _sequences(batch)
            *keys, owner = (words, owner) if size == 1 else _pairs(words, owner)
            order = np.lexsort([*keys, owner] if by_text else keys)
            columns = [k[order] for k in ([*keys, owner] if by_text else keys)]
            new = np.ones(len(order), bool)
            new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
            at = np.flatnonzero(new)
            out = [pa.array(c[at].view(np.int64)) for c in columns[:size]]
            if by_text:
                out.insert(0, batch.column("doc_id").take(pa.array(columns[-1][at])))
            yield pa.RecordBatch.from_arrays([*out, pa.array(np.diff(at, append=len(order)))],
                                             [*(["doc_id"] * by_text), *names, "n"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, " * by_text + ", ".join(f"{c} long" for c in names) + ", n long")


def discounts(counts: DataFrame, most: int = MAX_DISCOUNTED) -> list[float]:
    """Katz's factors for counts 0 to ``most``; 1 where the counts of counts don't allow one."""
    seen = dict(counts.where(F.col("n") <= most + 1).groupBy("n").count().collect())
    factors = [1.0] * (most + 1)
    n1 = seen.get(1, 0)
    large = (most + 1) * seen.get(most + 1, 0) / n1 if n1 else 1.0
    for r in range(1, most + 1):
        if seen.get(r) and seen.get(r + 1) and large < 1:
            factor = ((r + 1) * seen[r + 1] / (r * seen[r]) - large) / (1 - large)
            factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


def discounted(n: Column, factors: list[float]) -> Column:
    table = F.array(*map(F.lit, factors))
    return n * F.when(n < len(factors), F.get(table, n.cast("int"))).otherwise(1.0)


class Model(NamedTuple):
    """Tables of words (first, n, p, backoff) and pairs (first, second, gain), and totals."""
    words: DataFrame
    pairs: DataFrame
    tokens: int
    distinct: int
    unknown: float


def train(texts: DataFrame) -> Model:
    """Counts and smooths the words and pairs of ``doc_id`` and ``text``."""
    counts = written(_counted(texts, 1, False).groupBy("first").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    factors = discounts(counts)
    known = counts.agg(F.sum(discounted(F.col("n"), factors))).first()[0] or 0.0
    # Where discounting leaves nothing, one more token is set aside for unknown words.
    whole = max(tokens, 1) if known < tokens else tokens + 1
    words = counts.withColumn("p", discounted(F.col("n"), factors) / whole)

    seen = written(_counted(texts, 2, False).groupBy("first", "second").agg(F.sum("n").alias("n")))
    factors = discounts(seen)
    second = words.select(F.col("first").alias("second"), "p")
    # One more event per first word is set aside, so there is always something to back off to.
    stored = written(seen.join(second, "second")
                     .join(counts.select("first", F.col("n").alias("of")), "first")
                     .select("first", "second", "p", (discounted(F.col("n"), factors) / (F.col("of") + 1)).alias("q")))
    backoff = stored.groupBy("first").agg(((1 - F.sum("q")) / (1 - F.sum("p"))).alias("backoff"))
    words = written(words.join(backoff, "first", "left").fillna(1.0, ["backoff"]))
    pairs = written(stored.join(backoff, "first").select(
        "first", "second", F.log10(F.col("q") / (F.col("backoff") * F.col("p"))).alias("gain")))
    return Model(words, pairs, tokens, distinct, 1 - known / whole)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) of every whole text.

    ``base_score`` adds half a count to every word and to one unknown word.
    """
    n, c = F.col("t.n"), F.coalesce(F.col("w.n"), F.lit(0))
    base = F.log10((c + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))
    # An end is followed by nothing, and is never the first word of a pair.
    single = (_counted(docs, 1, True).alias("t").join(model.words.alias("w"), "first", "left")
              .select("doc_id", n.alias("n"), F.when(c > 0, n).otherwise(0).alias("known"), (n * base).alias("base"),
                      (n * (F.log10(F.coalesce("p", F.lit(model.unknown)))
                            + F.log10(F.coalesce("backoff", F.lit(1.0))))).alias("score")))
    nothing = F.lit(0)
    # One hash for both words keeps the rows to shuffle narrow.
    pair = F.xxhash64("first", "second").alias("pair")
    double = (_counted(docs, 2, True).select("doc_id", pair, "n").join(model.pairs.select(pair, "gain"), "pair")
              .select("doc_id", nothing.alias("n"), nothing.alias("known"), F.lit(0.0).alias("base"),
                      (F.col("n") * F.col("gain")).alias("score")))
    return single.union(double).groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.sum("known").alias("n_known"), F.sum("base").alias("base_score"),
        F.sum("score").alias("score"))
