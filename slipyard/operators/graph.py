"""Connected components of an undirected graph given as an edge DataFrame.

Large-star and small-star steps alternate.  Each keeps the components as they are and
links nodes to ever smaller ones: large-star hangs a node's larger neighbours on the
smallest node around it, small-star its smaller ones, until every component is a star
around its smallest node.  The number of rounds grows with the logarithm of the graph's
size, for chains in any order too.

Every round is written as Parquet to the session's shared checkpoint folder and read
back, so plans stay short, size estimates start afresh from the files, and a lost
executor costs at most one round.  Steps are joins and grouped minima: a node with a
large share of all edges is combined within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slipyard.session import work_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One step over edges (u, v) with v < u; returns such edges, without repeats."""
    if large:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        joined = edges.join(lowest, "u")
        moved = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(lowest.select("u", "m"))
    return moved.where("v < u").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every linked node has one smaller neighbour, which has none itself."""
    ends = links.selectExpr("u AS node", "1 AS up", "0 AS down").union(links.selectExpr("v", "0", "1"))
    others = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
    return others.agg(F.count("*")).first()[0] == 0


def connected_components(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    """(node, component) for every node of the edges; component is its smallest node.

    Nodes are compared with Spark's ordering of their type (code-point order for
    strings).  Edges with a null end are ignored.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    u, v = F.col(src), F.col(dst)
    ends = write(edges.where(u.isNotNull() & v.isNotNull())
                 .select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct(), "round-0")
    links = ends.where("u <> v")
    turn = 0
    while not _all_stars(links):
        turn += 1
        links = write(_star(_star(links, large=True), large=False), f"round-{turn}")
    nodes = ends.select(F.col("u").alias("node")).union(ends.select("v")).distinct()
    return (nodes.join(links, nodes["node"] == links["u"], "left")
            .select("node", F.coalesce("v", "node").alias("component")))
