"""Mix sources of documents to target weights and deal the mix out to shards.

Each source's documents lie in permuted blocks of about ``BLOCK_DOCS`` documents.  A target is
met by whole passes over the source and a last part of its blocks; in the one block where the
target falls, documents are chosen that fill the gap.  The drawn blocks of all sources are dealt
out by a splitting tree: the quotas of each node are split between its two halves by a
multivariate hypergeometric draw, as if all blocks had been shuffled, until one shard is left.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredkit.session import work_dir

BLOCK_DOCS = 256
SHARD_BLOCKS = 64
PIECES = 16
BROADCAST_SOURCES = 10_000


def targets(sizes: list[int], weights: list[float], share: float, most: float) -> list[float]:
    """Words for each source: ``share`` of all by weight, none above ``most`` times its size."""
    goals, open_, left = [0.0] * len(sizes), set(range(len(sizes))), share * sum(sizes)
    while open_:
        total = sum(weights[i] for i in open_)
        above = {i for i in open_ if left * weights[i] / total >= most * sizes[i]}
        if not above:
            for i in open_:
                goals[i] = left * weights[i] / total
            break
        for i in above:
            goals[i] = most * sizes[i]
        left -= sum(goals[i] for i in above)
        open_ -= above
    return goals


def split_quotas(quotas: list[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source (columns) every shard (rows) gets; columns add up to ``quotas``."""
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(first: int, last: int, held: np.ndarray) -> None:
        if last - first == 1:
            out[first] = held
            return
        middle = (first + last) // 2
        total = int(held.sum())
        draw = np.random.default_rng([seed, first, last])
        left = draw.multivariate_hypergeometric(held, total * (middle - first) // (last - first), method="marginals")
        split(first, middle, left)
        split(middle, last, held - left)

    split(0, shards, np.array(quotas, np.int64))
    return out


def word_count(text: Column) -> Column:
    words = F.size(F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    return words.cast("long")


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with ``mix``, a struct of ``size, source_size, target`` and ``shards``.

    ``size`` is the document's number of words.  ``shards`` names the shard of each time the
    document is taken: none if it is left out, more than one if it is repeated.  ``weights`` go
    to the sources in code-point order, NULL last, over and over.  A run with the same documents
    and ``seed`` draws the same mix.  Documents are taken whole, so a source stays below its target
    by less than the smallest document that no longer fits.  Rows that repeat an id are drawn alike.  A NULL text has no
    words.  The driver holds one row per source, and one number per source and shard.
    """
    spark = docs.sparkSession
    key = F.coalesce(F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("-")).alias("source")
    place = F.xxhash64(F.col(id_col), F.lit(seed)).alias("place")
    path = work_dir(spark, "mixing")
    docs.select(key, place, word_count(F.col(text_col)).alias("size")).write.parquet(path)
    sized = spark.read.parquet(path)

    sources = sized.groupBy("source").agg(F.count("*").alias("docs"), F.sum("size").alias("size")).collect()
    sources.sort(key=lambda s: (s["source"] == "-", s["source"]))
    goals = targets([s["size"] for s in sources], [weights[i % len(weights)] for i in range(len(sources))], share, most)
    rows = []
    for s, goal in zip(sources, goals):
        passes = min(int(most), int(goal // s["size"])) if s["size"] else 0
        rows.append((s["source"], math.ceil(s["docs"] / BLOCK_DOCS), s["size"], goal, passes, goal - passes * s["size"]))
    plan = spark.createDataFrame(rows, "source string, blocks bigint, source_size bigint, target double, passes int, rest double")
    if len(rows) <= BROADCAST_SOURCES:  # else a shuffle, where adaptive execution splits large sources
        plan = F.broadcast(plan)

    block = F.pmod("place", "blocks").alias("block")
    placed = sized.join(plan, "source").select("source", block, "place", "size")
    before = Window.partitionBy("source").orderBy("block")
    blocks = (
        placed.groupBy("source", "block")
        .agg(F.sum("size").alias("words"))
        .withColumn("until", F.sum("words").over(before))
        .join(plan, "source")
        .select(
            "source",
            "block",
            "passes",
            (F.col("rest") - (F.col("until") - F.col("words"))).alias("gap"),
            "words",
        )
    )
    # the last block of a target: the largest documents that still fit, one after the other
    last = blocks.where((F.col("gap") > 0) & (F.col("gap") < F.col("words"))).select("source", "block", "gap")
    start = F.struct(F.col("gap").alias("gap"), F.array().cast("array<bigint>").alias("chosen"))

    def fill(so_far: Column, doc: Column) -> Column:
        fits = doc["size"] <= so_far["gap"]
        return F.struct(
            F.when(fits, so_far["gap"] - doc["size"]).otherwise(so_far["gap"]).alias("gap"),
            F.when(fits, F.concat(so_far["chosen"], F.array(doc["place"]))).otherwise(so_far["chosen"]).alias("chosen"),
        )

    chosen = (
        placed.join(last, ["source", "block"])
        .groupBy("source", "block", "gap")
        .agg(F.sort_array(F.collect_list(F.struct("size", "place")), asc=False).alias("docs"))
        .select("source", "block", F.aggregate("docs", start, fill)["chosen"].alias("chosen"))
    )
    drawn = blocks.join(chosen, ["source", "block"], "left").withColumn(
        "times", F.col("passes") + F.when(F.col("gap") > 0, 1).otherwise(0)
    )
    path = work_dir(spark, "mixing")
    drawn.select("source", "block", "times", "chosen").write.parquet(path)
    drawn = spark.read.parquet(path)

    # the n-th taking of a source's block has its own number below the source's quota
    quotas = dict(drawn.groupBy("source").agg(F.sum("times")).collect())
    names = [s["source"] for s in sources]
    counts = [quotas[n] for n in names]
    shards = max(1, math.ceil(sum(counts) / SHARD_BLOCKS))
    ends = np.cumsum(split_quotas(counts, shards, seed), axis=0) if names else np.zeros((0, 0), np.int64)
    ranges = []
    for i, name in enumerate(names):
        cut = [0, *ends[:, i].tolist()]
        ranges += [(name, shard, a, b - 1) for shard, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
    slots = spark.createDataFrame(ranges, "source string, shard int, first bigint, last bigint").select(
        "source", "shard", F.explode(F.sequence("first", "last")).alias("slot")
    )
    takings = drawn.where("times > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "times")).alias("time"))
    # blocks hold random documents, and taking them in the order of a hash permutes them once more
    order = Window.partitionBy("source").orderBy(F.xxhash64("block", "time", F.lit(seed)), "block", "time")
    dealt = (
        takings.withColumn("slot", (F.row_number().over(order) - 1).cast("long"))
        .join(slots, ["source", "slot"])
        .groupBy("source", "block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("time", "shard"))), lambda t: t["shard"]).alias("shards"))
    )
    dealt = drawn.select("source", "block", "chosen").join(dealt, ["source", "block"], "left")

    rest = [F.col(f"doc.`{c}`") for c in docs.columns if c != "mix"]
    rows = docs.select(F.struct("*").alias("doc"), key, place, word_count(F.col(text_col)).alias("size"))
    found = rows.join(plan, "source").withColumn("block", F.pmod("place", "blocks")).join(dealt, ["source", "block"])
    shards_of = F.coalesce("shards", F.array().cast("array<int>"))
    passed_over = F.col("chosen").isNotNull() & ~F.array_contains("chosen", F.col("place"))
    taken = F.when(passed_over, F.slice(shards_of, 1, F.greatest(F.size(shards_of) - 1, F.lit(0)))).otherwise(shards_of)
    return found.select(*rest, F.struct("size", "source_size", "target", taken.alias("shards")).alias("mix"))


def draw(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """``doc, shard`` for each time that ``mix`` takes a document, shuffled within each shard.

    A shard is dealt out at random to ``PIECES`` tasks, and each of them shuffles its own part.
    """
    doc = F.struct(*(F.col(f"`{c}`") for c in mixed.columns if c != "mix")).alias("doc")
    drawn = mixed.select(doc, F.posexplode("mix.shards").alias("taking", "shard"))
    drawn = drawn.withColumn("place", F.xxhash64(F.to_json("doc"), "taking", F.lit(seed)))
    piece = F.pmod("place", F.lit(PIECES))
    return drawn.repartition("shard", piece).sortWithinPartitions("shard", piece, "place").select("doc", "shard")


def write_shards(mixed: DataFrame, path: str, seed: int = 0) -> None:
    """Write the documents that ``mix`` drew, one folder per shard."""
    draw(mixed, seed).select("doc.*", "shard").write.partitionBy("shard").parquet(path)
