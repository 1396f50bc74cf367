"""Mixing sources to target weights with capped water-filling.

Every source gets a share of a total number of words in proportion to its
weight, but never more than ``max_epochs`` times its own words; what a capped
source cannot take is shared among the others by weight until no target is above
its cap.  That fixed point has a closed form: order sources by cap over weight,
and cap them as long as the level that the rest would reach lies above.

A target is met with whole repetitions of every document of the source and one
fractional repetition: documents in the order of a seeded hash until the target
is reached, the last one in part.  So a source takes its target to within one
word, no document is taken more often than the cap rounded up, and reruns agree.

Null texts have no words; a null source is a source of its own.  Sources without
words have target 0.  Weights may be null or missing: such a source takes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipyard.llm.columns import WORD

SLICES = 4096


def source_sizes(sized: DataFrame) -> DataFrame:
    """(source, source_size) from rows with ``source`` and ``size``."""
    return sized.groupBy("source").agg(F.sum("size").alias("source_size"))


def water_fill(sources: DataFrame, total: Column, max_epochs: float) -> DataFrame:
    """Adds ``target`` to sources with ``source_size`` and ``weight``; one row per source.

    ``total`` is a column of the sources, the same in every row.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    usable = (F.col("weight") > 0) & (F.col("source_size") > 0)
    by_level = Window.partitionBy("_usable").orderBy("_level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = (sources.withColumn("_usable", F.coalesce(usable, F.lit(False)))
              .withColumn("_cap", F.when(F.col("_usable"), cap).otherwise(0.0))
              .withColumn("_level", F.when(F.col("_usable"), F.col("_cap") / F.col("weight")))
              .withColumn("_rest", F.try_divide(total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)),
                                                F.sum("weight").over(after))))
    # The level at which the uncapped sources stand: that of the first source it does not fill.
    # Later ones would have had to leave more to those before them, so theirs is lower.
    level = F.max(F.when(F.col("_usable") & (F.col("_rest") < F.col("_level")), F.col("_rest"))) \
        .over(Window.partitionBy("_usable"))
    return (ranked.withColumn("_water", level)
            .withColumn("target", F.when(~F.col("_usable"), 0.0)
                        .when(F.col("_water").isNull() | (F.col("_level") <= F.col("_water")), F.col("_cap"))
                        .otherwise(F.col("_water") * F.col("weight")))
            .drop("_usable", "_cap", "_level", "_rest", "_water"))


def mix(docs: DataFrame, weigh, share: float, max_epochs: float, seed: int = 0) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``taken`` words.

    ``weigh`` adds ``weight`` to the table of sources.  Running sums are taken
    within slices of the hash order, so a source with a large part of all rows is
    spread over many tasks.
    """
    sized = (docs.drop("source_size", "target", "taken").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("_order", F.xxhash64(F.col("doc_id"), F.lit(seed)))
             .withColumn("_slice", F.pmod(F.col("_order"), F.lit(SLICES))))
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("_n"))
    sizes = slices.groupBy("source").agg(F.sum("_n").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    targets = water_fill(weigh(sizes).withColumn("_total", F.sum("source_size").over(everything) * share),
                         F.col("_total"), max_epochs).select("source", "source_size", "target")
    earlier = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
               .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
               .select(F.col("source").alias("_s"), F.col("_slice").alias("_k"), "_before", "source_size", "target"))
    within = (Window.partitionBy("source", "_slice").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("_start", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_slice") == F.col("_k"))))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    partial = F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("_before") - F.col("_start")))
    return (placed.withColumn("taken", (whole * F.col("size") + partial).cast("long"))
            .drop("_order", "_slice", "_start", "_s", "_k", "_before"))


def repeat(mixed: DataFrame) -> DataFrame:
    """One row for each time that a mixed document comes in, always with its whole text.

    A document of which the mix takes a part comes in once more if that is half of it or more.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (mixed.withColumn("_copy", F.explode(F.when(copies > 0, F.sequence(F.lit(1), copies))))
            .drop("_copy", "size", "source_size", "target", "taken"))
