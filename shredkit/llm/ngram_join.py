"""Link documents whose sets of word n-grams have a high Jaccard similarity.

The document by n-gram incidence matrix is cut into column blocks, and only those entries of its
product with itself are worked out that can reach the limit:

* Two linked sets differ in at most ``3/37`` of their summed sizes (for a limit of 0.85).  Over
  more blocks than that, they agree wholly on at least one, so only documents with an equal
  block of the same number meet.  Sizes fall into classes, and sets near the top of a class
  are cut for the next one too.
* Each document also has a sketch of its n-grams.  Two sketches never differ in more bits than
  the sets do in n-grams, so pairs beyond the bound are discarded where they meet.
* For the pairs left, the overlap is counted exactly.

Large groups of similar texts never give all their pairs: each document first meets only the
smallest one in each block, and then only documents of other components.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shredkit.llm.batches import small_batches
from shredkit.llm.components import components
from shredkit.session import work_dir, write_once

BINS = 512
GROUP_ROWS = 1000
BIT_WORDS = 1 << 20
KEY_SLICES = 6

U = np.uint64


def scramble(x: np.ndarray) -> np.ndarray:
    """A well mixed one-to-one map of 64-bit numbers."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the n-grams; a text with fewer words is one n-gram."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return np.zeros(0, U)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), U, len(words))
    width = min(n, len(words))
    grams = hashes[: len(words) - width + 1].copy()
    for i in range(1, width):
        grams = grams * U(0x9E3779B97F4A7C15) + hashes[i : i + len(grams)]
    return np.unique(scramble(grams))


@lru_cache(maxsize=4)
def classes(percent: int) -> list[int]:
    """The largest set size of each class; linked sets lie in the same or in neighbouring classes."""
    tops = [1]
    while tops[-1] < 1 << 40:
        tops.append(max(-(-tops[-1] * 3 // 2), -(-tops[-1] * 100 // percent)))
    return tops


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """A hash of the n-grams in as many column blocks as a linked set can differ in, and in one more.

    Of two linked sets, take the one whose keys end at the lower block.  It has n-grams in more of
    the blocks up to there than the sets can differ in, so one of these is equal in both, and both have
    its key.  Sets with n-grams in too few blocks also have a key for each empty one.
    """
    if not len(grams):
        return np.zeros(0, U)
    tops, keys = classes(percent), []
    own, largest = bisect_left(tops, len(grams)), len(grams) * 100 // percent
    # only sets near the top of their class can link with sets of the next one
    for k in range(own, own + 1 + (largest > tops[own])):
        most = 2 * tops[k] * (100 - percent) // (100 + percent)
        blocks = most + most // 16 + 3
        differ = (len(grams) + min(largest, tops[k])) * (100 - percent) // (100 + percent)
        number = ((grams >> U(32)) * U(blocks)) >> U(32)
        starts = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        label = scramble(number[starts] * U(4096) + U(k))
        keys.append(scramble(np.add.reduceat(scramble(grams), starts) + label)[: differ + 1])
        if len(starts) <= differ:
            empty = np.setdiff1d(np.arange(blocks, dtype=U), number[starts])
            keys.append(scramble(scramble(empty * U(4096) + U(k))))
    return np.concatenate(keys)


def sketch(grams: np.ndarray) -> bytes:
    """Counts of the n-grams by bin, modulo 4, in a code in which neighbouring counts differ by one bit.

    The bits in which two sketches differ are never more than the n-grams in which the sets differ.
    """
    counts = np.bincount((grams & U(BINS - 1)).astype(np.int64), minlength=BINS) & 3
    code = counts ^ (counts >> 1)
    return np.packbits(np.concatenate([code & 1, code >> 1]).astype(np.uint8)).tobytes()


def describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Size, fingerprint, sketch and block keys of each set; copies within a task have no keys."""

    def run(batches):
        seen = set()
        for batch in small_batches(batches):
            sizes, prints, sketches, keys = [], [], [], []
            for text in batch.column(1).to_pylist():
                grams = ngram_set(text, n)
                print_ = xxhash.xxh3_128_digest(grams.tobytes())
                new = print_ not in seen
                seen.add(print_)
                sizes.append(len(grams))
                prints.append(print_)
                sketches.append(sketch(grams) if new else None)
                keys.append(block_keys(grams, percent).view(np.int64) if new else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    *(pa.array(x, pa.binary()) for x in (prints, sketches)),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "size", "print", "sketch", "keys"],
            )

    return docs.mapInArrow(run, "id bigint, size bigint, print binary, sketch binary, keys array<bigint>")


def near(size_a, sketch_a, size_b, sketch_b, percent: int) -> np.ndarray:
    """Which pairs of rows can still reach the limit, by their sizes and sketches."""
    apart = np.bitwise_count(sketch_a ^ sketch_b).sum(axis=-1, dtype=np.int64)
    ratio = 100 * np.minimum(size_a, size_b) >= percent * np.maximum(size_a, size_b)
    return ratio & ((100 + percent) * apart <= (100 - percent) * (size_a + size_b))


def matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), U).reshape(len(column), -1)


def reachable(pairs: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` that sizes and sketches don't rule out."""
    a = facts.select(F.col("id").alias("a"), F.col("size").alias("size_a"), F.col("sketch").alias("sketch_a"))
    b = facts.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))

    def run(batches):
        for batch in small_batches(batches):
            sizes = (batch.column(c).to_numpy() for c in ("size_a", "size_b"))
            sketches = (matrix(batch.column(c)) for c in ("sketch_a", "sketch_b"))
            keep = near(*(x for pair in zip(sizes, sketches) for x in pair), percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.join(b, "b").join(a, "a").mapInArrow(run, "a bigint, b bigint")


def overlapping(docs: DataFrame, pairs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose exact overlap reaches the limit."""
    # a bitmap of fixed size keeps documents without a pair out of the shuffles
    slot = F.pmod(F.xxhash64("id"), F.lit(64 * BIT_WORDS))
    word, bit = F.floor(slot / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id")))
    bits = ids.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    wanted = docs.withColumn("word", word).join(F.broadcast(bits), "word").where(F.col("bits").bitwiseAND(bit) != 0)
    left = wanted.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = wanted.select(F.col("id").alias("b"), F.col("text").alias("text_b"))

    def run(batches):
        last, grams = None, None
        for batch in small_batches(batches):
            keep = []
            for a, text_a, text_b in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if a != last:
                    last, grams = a, ngram_set(text_a, n)
                other = ngram_set(text_b, n)
                common = len(np.intersect1d(grams, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(grams) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a bigint, b bigint")


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of the rows with one ``group``, from batches sorted by it."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        column = held["group"].to_numpy()
        cuts = np.flatnonzero(column[1:] != column[:-1]) + 1
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield held.slice(start, end - start)
        held = held.slice(cuts[-1]) if len(cuts) else held
    if held is not None and held.num_rows:
        yield held


def mixed_blocks(rows: DataFrame) -> DataFrame:
    """The rows of blocks that documents of different components share."""
    by_key = Window.partitionBy("key")
    ends = rows.withColumn("first", F.min("component").over(by_key)).withColumn("last", F.max("component").over(by_key))
    return ends.where("first != last").select("key", "id", "n", "component")


def across_components(mixed: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of one block but of different components that can reach the limit."""
    # a large group is compared part by part
    parts = F.ceil(F.col("n") / GROUP_ROWS).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    spread = mixed.join(facts, "id").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    group = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other")).alias("group")

    def run(batches):
        for table in groups(batches):
            ids, parts_of = table["id"].to_numpy(), table["component"].to_numpy()
            sizes, sketches = table["size"].to_numpy(), matrix(table["sketch"])
            a, b = [], []
            for i in range(len(ids) - 1):
                rest = np.flatnonzero(parts_of[i + 1 :] != parts_of[i]) + i + 1
                rest = rest[near(sizes[i], sketches[i], sizes[rest], sketches[rest], percent)]
                a.append(np.minimum(ids[i], ids[rest]))
                b.append(np.maximum(ids[i], ids[rest]))
            if a and sum(map(len, a)):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    sorted_ = spread.select(group, "id", "component", "size", "sketch").repartition("group").sortWithinPartitions("group")
    return sorted_.mapInArrow(run, "a bigint, b bigint").distinct()


def link_documents(docs: DataFrame, n: int = 4, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row.

    Documents link when their sets of ``n``-word shingles overlap in at least ``percent`` of their
    union; ``component_id`` is the smallest id that links lead to, the document's own included.
    Words are separated by ASCII white space and compared without regard to the case of A-Z.
    Shorter texts are one shingle.  NULL texts and texts without words have none and no links.
    Ids are integers; rows that repeat an id share their component, and a NULL id has none.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = work_dir(spark, "ngram-join")
        write_once(df, path)
        return spark.read.parquet(path)

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sets = stored(describe(docs, n, percent))
    smallest = sets.where("size > 0").groupBy("print").agg(F.min("id").alias("a"))
    copies = smallest.join(sets.select("print", F.col("id").alias("b")), "print").where("a < b")

    # most keys occur once; they are shuffled one slice after the other, so that only one slice's files lie on disk
    key = Window.partitionBy("key")
    blocks = sets.select("id", F.explode("keys").alias("key"))
    path = work_dir(spark, "ngram-join")
    for i in range(KEY_SLICES):
        part = blocks.where(F.pmod("key", F.lit(KEY_SLICES)) == i)
        shared = part.select("key", "id", F.count("*").over(key).alias("n"), F.min("id").over(key).alias("least")).where("n > 1")
        write_once(shared, f"{path}/slice={i}")
    shared = spark.read.parquet(path).drop("slice")
    facts = sets.where("keys is not null and size > 0").dropDuplicates(["id"]).select("id", "size", "sketch")

    firsts = shared.where("id != least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    firsts = stored(reachable(firsts, facts, percent))
    links = stored(overlapping(docs, firsts, n, percent).union(copies.select("a", "b")))
    found = stored(components(links))

    named = shared.join(facts.select("id"), "id").join(found.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    # sketches are many times larger than keys and ids, so they follow only where blocks are mixed
    rest = stored(across_components(stored(mixed_blocks(named)), facts, percent))
    more = overlapping(docs, rest, n, percent)
    found = components(links.union(more))
    return (
        sets.select("id", "size")
        .join(found, F.col("id") == F.col("node"), "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    )
