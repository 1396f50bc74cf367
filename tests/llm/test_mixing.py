import collections

import pytest
from pyspark.sql import functions as F

from slipyard.llm import mixing


def filled(sizes, weights, total, epochs):
    """Targets found step by step: cap sources above their limit and share the rest again."""
    target = [0.0] * len(sizes)
    free = {i for i, (s, w) in enumerate(zip(sizes, weights)) if s > 0 and w > 0}
    left = total
    while free:
        share = left / sum(weights[i] for i in free)
        over = {i for i in free if share * weights[i] >= epochs * sizes[i]}
        for i in over or free:
            target[i] = epochs * sizes[i] if over else share * weights[i]
        if not over:
            break
        left -= sum(target[i] for i in over)
        free -= over
    return target


@pytest.mark.parametrize("rows, share", [
    ([(100, 3), (10, 1), (500, 2), (40, 3), (7, 1)], 1.5),
    ([(100, 3), (10, 1), (0, 2), (40, 0)], 0.4),
    ([(5, 1), (5, 1)], 2.5),
    ([(0, 1), (0, 0)], 1.0),
])
def test_water_fill_matches_stepwise_sharing(spark, rows, share):
    sizes, weights = [r[0] for r in rows], [float(r[1]) for r in rows]
    table = spark.createDataFrame([(f"s{i}", s, w) for i, (s, w) in enumerate(zip(sizes, weights))],
                                  "source string, source_size long, weight double")
    total = share * sum(sizes)
    got = {r["source"]: r["target"] for r in mixing.water_fill(table, F.lit(total), 2).collect()}
    want = filled(sizes, weights, total, 2)
    assert all(abs(got[f"s{i}"] - w) < 1e-6 * max(1, w) for i, w in enumerate(want))


def docs(spark):
    rows = [(i, None if i % 7 == 0 else " ".join(["w"] * (i % 11)), ["a", "b", None][i % 3], "x") for i in range(90)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, source string, size string")


def test_mix_meets_targets_and_repeats_texts(spark):
    weigh = lambda s: s.withColumn("weight", F.when(F.col("source") == "a", 5.0).otherwise(1.0))
    mixed = mixing.mix(docs(spark), weigh, 1.2, 2)
    rows = mixed.collect()
    assert len(rows) == 91 and sorted(rows) == sorted(mixing.mix(docs(spark), weigh, 1.2, 2).collect())
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)


def test_repeated_documents_stay_whole(spark):
    weigh = lambda s: s.withColumn("weight", F.when(F.col("source") == "a", 5.0).otherwise(1.0))
    mixed = mixing.mix(docs(spark).dropDuplicates(["doc_id"]).withColumn("target", F.lit("z")), weigh, 1.2, 2)
    texts = {r["doc_id"]: r["text"] for r in docs(spark).collect()}
    copies = collections.Counter()
    for r in mixing.repeat(mixed).collect():
        assert r["text"] == texts[r["doc_id"]]
        copies[r["doc_id"]] += 1
    for source in ("a", "b", None):
        own = [r for r in mixed.collect() if r["source"] == source]
        assert all(abs(copies[r["doc_id"]] * r["size"] - r["taken"]) <= r["size"] / 2 for r in own)
        # At most one document of a source is taken in part.
        assert abs(sum(copies[r["doc_id"]] * r["size"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1


def test_mix_of_nothing(spark):
    assert mixing.mix(docs(spark).limit(0), lambda s: s.withColumn("weight", F.lit(1.0)), 1.5, 2).count() == 0
