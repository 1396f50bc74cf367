"""Ordered scans within groups that stay balanced when one group is huge.

Replaying a capture session or chaining repeated saves needs, for every row,
facts about the rows before or after it in its group: how many flagged rows
came before, the latest earlier value, the earliest later value.  A window
partitioned by the group key computes that, but it puts the whole group in one
task, and one capture session can hold a large share of all events.

``ordered_scan`` splits the work in two levels:

1. The rows are range-partitioned on (group key, order).  A large group spans
   several consecutive range partitions, and the partition number becomes a
   *block* number that grows with the order inside each group.  The blocked
   rows are written once to the shared work folder, so that both levels below
   see the same blocks.
2. Each (group, block) is scanned with ordinary windows (bounded by the block
   size), and each block is summarised in one row.  A window over the block
   summaries of a group (one row per block, so small) carries the totals and the
   last/first values across block boundaries, and a join on (group, block)
   combines the two.

With one block per group (``blocks=1``) this is exactly a window per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slipyard.session import work_dir

BLOCK = "_block"

# Target size of one block when the block count is chosen from the input size.
BLOCK_BYTES = 64 * 1024 * 1024


def default_blocks(df: DataFrame) -> int:
    """Blocks for ``df``: one per ``BLOCK_BYTES`` of its estimated size, at least one and
    at most the session's shuffle partition count.

    The estimate comes from the optimizer's statistics, so no job runs.  Small
    inputs get a single block (a plain window per key); large ones get enough
    blocks that no key's share of the rows lands in one task.
    """
    spark = df.sparkSession
    limit = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(1, min(limit, -(-size // BLOCK_BYTES)))


def range_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 blocks: int | None = None) -> DataFrame:
    """Adds a ``_block`` column, consecutive in ``order`` within each key, and materialises it.

    ``blocks`` is the number of range partitions; by default it follows the
    input's estimated size (:func:`default_blocks`).  The blocked rows are
    written once as a Parquet table under the session's shared checkpoint
    folder and read back, which cuts the lineage and fixes the blocks for every
    later use.
    """
    spark = df.sparkSession
    if blocks is None:
        blocks = default_blocks(df)
    if blocks <= 1:
        return df.withColumn(BLOCK, F.lit(0))
    blocked = (df.repartitionByRange(blocks, *keys, *order)
               .withColumn(BLOCK, F.spark_partition_id()))
    path = work_dir(spark, "blocks")
    blocked.write.parquet(path)
    return spark.read.schema(blocked.schema).parquet(path)


def ordered_scan(blocked: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 counts: Mapping[str, Column] | None = None,
                 lasts: Mapping[str, Column] | None = None,
                 firsts: Mapping[str, Column] | None = None,
                 single: bool = False) -> DataFrame:
    """Adds, per row and within its key ordered by ``order`` (ascending, unique):

    * ``counts[name]``: the number of strictly earlier rows where the flag is true;
    * ``lasts[name]``: the value of the latest strictly earlier row where it is not NULL;
    * ``firsts[name]``: the value of the earliest strictly later row where it is not NULL.

    ``blocked`` must carry the ``_block`` column of :func:`range_blocks`;
    ``single`` says that it holds one block, so nothing is carried across blocks.
    """
    counts = dict(counts or {})
    lasts = dict(lasts or {})
    firsts = dict(firsts or {})
    part = [*keys, BLOCK]
    ocols = [F.col(c) for c in order]

    tmp = blocked
    for i, c in enumerate(counts.values()):
        tmp = tmp.withColumn(f"_c{i}", F.when(c, 1).otherwise(0))
    for i, c in enumerate(lasts.values()):
        tmp = tmp.withColumn(f"_l{i}", c)
    for i, c in enumerate(firsts.values()):
        tmp = tmp.withColumn(f"_f{i}", c)

    w = Window.partitionBy(*part).orderBy(*ocols)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    # Later rows are the earlier ones of the reverse order.  A frame that reaches to the end
    # of the group would be read again for every row.
    after = (Window.partitionBy(*part).orderBy(*[c.desc() for c in ocols])
             .rowsBetween(Window.unboundedPreceding, -1))
    local = tmp.select(
        "*",
        *[F.coalesce(F.sum(f"_c{i}").over(before), F.lit(0)).cast("bigint").alias(f"_lc{i}")
          for i in range(len(counts))],
        *[F.last(f"_l{i}", ignorenulls=True).over(before).alias(f"_ll{i}")
          for i in range(len(lasts))],
        *[F.last(f"_f{i}", ignorenulls=True).over(after).alias(f"_lf{i}")
          for i in range(len(firsts))],
    )

    if single:
        return local.select(
            *blocked.columns,
            *[F.col(f"_lc{i}").alias(name) for i, name in enumerate(counts)],
            *[F.col(f"_ll{i}").alias(name) for i, name in enumerate(lasts)],
            *[F.col(f"_lf{i}").alias(name) for i, name in enumerate(firsts)])

    # One summary row per (key, block): totals, last and first non-null values.
    summary = tmp.groupBy(*part).agg(
        F.lit(0).alias("_dummy"),
        *[F.sum(f"_c{i}").cast("bigint").alias(f"_tc{i}") for i in range(len(counts))],
        *[F.max(F.when(F.col(f"_l{i}").isNotNull(),
                       F.struct(*ocols, F.col(f"_l{i}").alias("v")))).alias(f"_bl{i}")
          for i in range(len(lasts))],
        *[F.min(F.when(F.col(f"_f{i}").isNotNull(),
                       F.struct(*ocols, F.col(f"_f{i}").alias("v")))).alias(f"_bf{i}")
          for i in range(len(firsts))],
    )
    wb = Window.partitionBy(*keys).orderBy(BLOCK)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    wb_after = (Window.partitionBy(*keys).orderBy(F.col(BLOCK).desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(
        *[F.col(c).alias(f"_p{i}") for i, c in enumerate(part)],
        *[F.coalesce(F.sum(f"_tc{i}").over(wb_before), F.lit(0)).cast("bigint").alias(f"_cc{i}")
          for i in range(len(counts))],
        *[F.last(f"_bl{i}", ignorenulls=True).over(wb_before)["v"].alias(f"_cl{i}")
          for i in range(len(lasts))],
        *[F.last(f"_bf{i}", ignorenulls=True).over(wb_after)["v"].alias(f"_cf{i}")
          for i in range(len(firsts))],
    )
    # Null keys form a group of their own, as they do in a window.
    out = local.join(carry, [F.col(c).eqNullSafe(F.col(f"_p{i}")) for i, c in enumerate(part)], "inner")

    results = []
    for i, name in enumerate(counts):
        results.append((F.col(f"_lc{i}") + F.col(f"_cc{i}")).alias(name))
    for i, name in enumerate(lasts):
        results.append(F.coalesce(F.col(f"_ll{i}"), F.col(f"_cl{i}")).alias(name))
    for i, name in enumerate(firsts):
        results.append(F.coalesce(F.col(f"_lf{i}"), F.col(f"_cf{i}")).alias(name))
    keep = [c for c in blocked.columns]
    return out.select(*keep, *results)


def row_numbers(df: DataFrame, keys: list[str], order: list[str], name: str,
                blocks: int | None = None, start: int = 1) -> DataFrame:
    """Adds ``name``: the position of each row within its key, in ``order``, from ``start``.

    ``order`` must be unique within a key.  Runs as a balanced ordered scan, so
    one key holding a large share of the rows is spread over several tasks.
    """
    n = default_blocks(df) if blocks is None else blocks
    blocked = range_blocks(df, keys, order, n)
    scanned = ordered_scan(blocked, keys, order, counts={name: F.lit(True)}, single=n <= 1)
    return scanned.withColumn(name, (F.col(name) + F.lit(start)).cast("int")).drop("_block")
