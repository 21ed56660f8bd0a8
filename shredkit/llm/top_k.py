"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards of bounded size.  Each task builds a ball tree over one shard and
visits its nodes in the order of the largest inner product that a node can hold, until that
bound falls below the query's current k-th score.  Every query is first searched in one shard;
the k-th score found there goes with it to all others, where most nodes then need no visit.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredkit.session import work_dir

LEAF_ROWS = 512


class BallTree:
    """Nodes as ``(center, radius, rows)`` and, for inner nodes, two children."""

    def __init__(self, points: np.ndarray):
        self.points, self.order = points, np.arange(len(points))
        self.centers, self.radii, self.spans, self.children = [], [], [], []
        self._grow(0, len(points))
        self.centers, self.radii = np.array(self.centers), np.array(self.radii)

    def _grow(self, start: int, end: int) -> int:
        node, rows = len(self.radii), self.order[start:end]
        points = self.points[rows]
        center = points.mean(axis=0)
        away = np.sqrt(((points - center) ** 2).sum(axis=1))
        self.centers.append(center)
        self.radii.append(away.max())
        self.spans.append((start, end))
        self.children.append(())
        if end - start > LEAF_ROWS and away.max() > 0:
            one = points[away.argmax()]
            other = points[((points - one) ** 2).sum(axis=1).argmax()]
            middle = (end - start) // 2
            self.order[start:end] = rows[np.argpartition(points @ (other - one), middle)]
            self.children[node] = (self._grow(start, start + middle), self._grow(start + middle, end))
        return node


def search(tree: BallTree, exact: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int, floor: float):
    """The ids and scores of the ``k`` best rows but ``own``, ties to the smaller id, none below ``floor``."""
    length = np.sqrt((query.astype(float) ** 2).sum())
    reach = tree.centers @ query.astype(float) + length * tree.radii
    reach += 1 + 1e-9 * length * (np.abs(tree.centers).sum(axis=1) + tree.radii)  # rounding
    best, scores = np.zeros(0, ids.dtype), np.zeros(0, exact.dtype)
    queue = [(-reach[0], 0)]
    while queue:
        bound, node = heapq.heappop(queue)
        if -bound < floor:
            break
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-reach[child], child))
            continue
        rows = tree.order[slice(*tree.spans[node])]
        found = exact[rows] @ query
        keep = (found >= floor) & (ids[rows] != own)
        best, scores = np.concatenate([best, ids[rows][keep]]), np.concatenate([scores, found[keep]])
        if len(best) > k:
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
        if len(best) == k:
            floor = max(floor, float(scores.min()))
    return best, scores


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 10, shard_rows: int = 20_000, block_queries: int = 5_000
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` largest inner products.

    Both frames have ``id`` (bigint) and ``vector`` (array of bigint); rows of NULL id, NULL or
    empty vectors take no part, and vectors meet only those of their own length.  A query never
    finds rows of its own id.  Ties go to the smaller id; a query with fewer candidates gets all.
    A vector stored twice is found twice; a query given twice counts once.  Scores must fit into 63 bits.
    """
    spark = vectors.sparkSession
    fit = F.col("id").isNotNull() & (F.size("vector") > 0)
    vectors = vectors.where(fit).select("id", "vector", F.size("vector").alias("n"))
    queries = queries.where(fit).dropDuplicates(["id"]).select(F.col("id").alias("asker"), F.col("vector").alias("wanted"), F.size("vector").alias("n"))
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_queries) or 1

    def home(of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(shards)).cast("int")

    stored = vectors.withColumn("shard", home("id"))

    def run(key, rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if rows.num_rows and asked.num_rows:
            ids, exact = rows["id"].to_numpy(), matrix(rows["vector"])
            wanted = matrix(asked["wanted"])
            tree = BallTree(exact.astype(float))
            largest = float(np.abs(exact).max()) * float(np.abs(wanted).max()) * exact.shape[1]
            if largest < 2**53:  # doubles hold every sum exactly and multiply faster
                exact, wanted = exact.astype(float), wanted.astype(float)
            for own, query, floor in zip(asked["asker"].to_pylist(), wanted, asked["floor"].to_pylist()):
                best, scores = search(tree, exact, ids, query, own, k, -np.inf if floor is None else floor)
                out["query_id"].append(np.full(len(best), own))
                out["vec_id"].append(best)
                out["score"].append(scores.astype(np.int64))
        return pa.table({c: pa.array(np.concatenate([np.zeros(0, np.int64), *parts])) for c, parts in out.items()})

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)

    def searched(stored: DataFrame, asked: DataFrame) -> DataFrame:
        keys = ["n", "shard", "block"]
        pairs = stored.groupBy(*keys).cogroup(asked.groupBy(*keys))
        return pairs.applyInArrow(run, "query_id bigint, vec_id bigint, score bigint")

    one_block = F.lit(0).alias("block")
    no_floor = F.lit(None).cast("double").alias("floor")
    found = searched(stored.select("*", one_block), queries.select("*", home("asker").alias("shard"), one_block, no_floor))
    if shards > 1:
        path = work_dir(spark, "top-k")
        found.write.parquet(path)
        found = spark.read.parquet(path)
        floors = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("floor"))
        others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(shards - 1)), home("asker"))).alias("shard")
        block = F.pmod(F.xxhash64("asker", F.lit(1)), F.lit(blocks)).cast("int").alias("block")
        spread = queries.join(floors, F.col("asker") == F.col("query_id"), "left").select(
            "asker", "wanted", "n", others, block, "floor"
        )
        every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
        found = found.union(searched(stored.select("*", every_block), spread))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
