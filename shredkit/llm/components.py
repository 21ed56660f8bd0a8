"""Connected components of links between rows, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredkit.session import work_dir, write_once


def _star(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")).select(F.col("a").alias("node"), "least")
    moved = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("least").alias("a"), "b")
    return moved


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of these."""
    least = edges.groupBy("b").agg(F.min("a").alias("least")).select(F.col("b").alias("node"), "least")
    joined = edges.join(least, F.col("b") == F.col("node"))
    kept = joined.select(F.col("least").alias("a"), F.col("a").alias("b"))
    return kept.union(least.select(F.col("least").alias("a"), F.col("node").alias("b"))).where("a < b")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node it can reach.

    Rounds grow with the logarithm of a component's size.  Each round's edges are written to
    the shared folder, so that lost executors cost no more than a round.
    """
    spark, before = edges.sparkSession, None
    edges = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    while True:
        path = work_dir(spark, "components")
        write_once(edges, path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        edges = _small_star(_star(edges)).distinct()
    roots = edges.select("a").distinct().select(F.col("a").alias("node"), F.col("a").alias("component"))
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
