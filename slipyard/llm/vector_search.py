"""Approximate nearest neighbours by inner product with multi-index hashing.

Vectors become binary codes: the signs after a rotation that is learned to keep
directions apart.  A code is cut into substrings, each with its own index.  Two codes
within a Hamming radius agree, by the pigeonhole principle, in one substring up to the
radius divided by the number of substrings.  So looking up every value that close to
the query's substrings retrieves every code within the radius, and the original vectors
rank what was found.

Rotation and radius are fitted on at most SAMPLE vectors; the radius is the smallest
that holds nearly all true neighbours there.  Every row is indexed, in blocks that
each see the queries, and every block returns at least its ``k`` nearest codes, so a
query far from everything still gets its ``k`` rows.

Vectors that are null, zero, of another size than most or that hold null or non-finite
components take no part.  Equal scores rank by the smaller id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipyard.llm.columns import bounded_sample, written

SAMPLE = 8_000
BITS, PARTS = 64, 4
WIDTH = BITS // PARTS
RECALL = 0.97
QUERY_BLOCK, INDEX_BLOCK = 2_048, 8_192


class Coder(NamedTuple):
    """Centre and projection that give a vector its code, and the search radius."""
    centre: np.ndarray
    projection: np.ndarray
    radius: int

    def codes(self, x: np.ndarray) -> np.ndarray:
        signs = np.zeros((len(x), BITS), np.uint8)
        signs[:, :self.projection.shape[1]] = (x - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view(np.uint64).ravel()


def fit(x: np.ndarray, k: int, rounds: int = 40, recall: float = RECALL) -> Coder:
    """Learns the rotation by turning principal axes towards their own signs."""
    rng = np.random.default_rng(9)
    centre = x.mean(0)
    _, axes = np.linalg.eigh((x - centre).T @ (x - centre))
    axes = axes[:, ::-1][:, :BITS]
    z = (x - centre) @ axes
    turn = np.linalg.qr(rng.normal(size=(z.shape[1],) * 2))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(z @ turn > 0, 1.0, -1.0).T @ z)
        turn = (u @ v).T
    coder = Coder(centre, axes @ turn, BITS)
    codes = coder.codes(x)
    asked = rng.permutation(len(x))[:500]
    near = x[asked] @ x.T
    near[np.arange(len(asked)), asked] = -np.inf
    k = min(k, len(x) - 1)
    if k < 1:
        return coder
    best = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return coder._replace(radius=int(np.quantile(np.bitwise_count(codes[asked][:, None] ^ codes[best]), recall)))


def _substrings(codes: np.ndarray) -> np.ndarray:
    return codes[:, None] >> (np.arange(PARTS, dtype=np.uint64) * np.uint64(WIDTH)) & np.uint64((1 << WIDTH) - 1)


class SubstringIndex:
    """For every substring, the rows of a block ordered by its value."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        parts = _substrings(codes).astype(np.int64)
        self.rows = np.argsort(parts, axis=0, kind="stable")
        self.starts = [np.searchsorted(np.sort(p), np.arange((1 << WIDTH) + 1)) for p in parts.T]
        every = np.arange(1 << WIDTH)
        self.errors = every[np.bitwise_count(every) <= radius // PARTS]

    def within(self, code: np.uint64, k: int) -> np.ndarray:
        """Rows whose codes lie within the radius; if fewer than ``k``, the ``k`` nearest."""
        hit = np.zeros(len(self.codes), bool)
        for j, part in enumerate(_substrings(np.array([code]))[0].astype(np.int64)):
            probes = part ^ self.errors
            first, last = self.starts[j][probes], self.starts[j][probes + 1]
            full = last > first
            first, size = first[full], (last - first)[full]
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
            hit[self.rows[place, j]] = True
        found = np.flatnonzero(hit)
        found = found[np.bitwise_count(self.codes[found] ^ code) <= self.radius]
        if len(found) < k:
            found = np.argsort(np.bitwise_count(self.codes ^ code), kind="stable")[:k]
        return found


def usable(vector: Column) -> Column:
    """Whether a vector can take part: finite components that aren't all zero."""
    inf = F.lit(float("inf"))
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < inf)) & F.exists(vector, lambda x: x != 0),
        F.lit(False))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    whole = vectors.combine_chunks()
    return whole.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(whole), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` best rows found, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among them.
    """
    spark = vectors.sparkSession
    result = "query_id long, vec_id long, score double"
    rows = written(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding",
                                  F.coalesce(is_query, F.lit(False)).alias("asks"))
                   .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))))
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == common["n"])
    sample = bounded_sample(rows.select("vec_id", "embedding"), "vec_id", SAMPLE).toArrow()
    coder = fit(_matrix(sample.column("embedding")), k)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and block.num_rows:
            # In the order of ids, equal codes are cut off at the larger id.
            block = block.sort_by("vec_id")
            x, ids = _matrix(block.column("embedding")), block.column("vec_id").to_numpy()
            q, asking = _matrix(queries.column("embedding")), queries.column("vec_id").to_numpy()
            index = SubstringIndex(coder.codes(x), coder.radius)
            for vector, who, code in zip(q, asking, coder.codes(q)):
                found = index.within(code, k + 1)
                found = found[ids[found] != who]
                score = x[found] @ vector
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), who), ids[found][best], score[best]))
        return pa.table([np.concatenate(c) for c in zip(*out)], ["query_id", "vec_id", "score"])

    def blocks(name: str, size: int, part: DataFrame) -> tuple[Column, Column]:
        n = -(-part.count() // size) or 1
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    asks = rows.where("asks")
    own_query, all_queries = blocks("q", QUERY_BLOCK, asks)
    own_block, all_blocks = blocks("b", INDEX_BLOCK, rows)
    left = asks.select("vec_id", "embedding", own_query.cast("int").alias("q"), all_blocks)
    right = rows.select("vec_id", "embedding", own_block.cast("int").alias("b"), all_queries)
    found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(search, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
