"""Audit how filters interact: what each removes in every order, and what others would have caught.

A document becomes a survival word, one bit per subset of the filters: the bit is set if the
document passes all filters of that subset.  Counting the set bits by position gives the survivors of
every subset at once, for each part of the corpus and each label.  All figures about orders, overlaps
and fair shares are differences of these counts, so the documents are read once whatever is asked.
"""

from __future__ import annotations

import json
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.llm.batches import small_batches
from shredkit.llm.popcount import positional_popcount
from shredkit.session import work_dir

MOST_FILTERS = 5
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
TEXT_FILTERS = "ABCDE"  # short, repetitive, capitals, symbols, repeated text


def fails_text_filters(text: bytes) -> int:
    """Bits 0 to 3: under 100 words; under 80% distinct words; over 10% capitals; a symbol."""
    words = text.split()  # of bytes: at ASCII white space only
    chars = len(text.translate(None, CONTINUATION_BYTES))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * chars) << 2
        | (len(text.translate(None, SYMBOLS)) < len(text)) << 3
    )


def text_filter_failures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """``id, part, fails``: which of ``TEXT_FILTERS`` each document fails, as bits.

    The last filter fails a document whose text equals that of a smaller id anywhere in the table.
    Rows that share an id share the verdict on repeats; a row without an id has no smaller one and
    passes.  NULL texts are empty ones, and a NULL part is ''.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary").alias("text"),
    )

    def run(batches):
        for batch in small_batches(batches):
            texts = batch.column(2).to_pylist()
            prints = pa.array(list(map(xxhash.xxh3_128_digest, texts)), pa.binary())
            fails = pa.array(list(map(fails_text_filters, texts)), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], prints, fails], ["id", "part", "print", "fails"])

    kind = rows.schema["id"].dataType.simpleString()
    path = work_dir(spark, "filter-audit")
    rows.mapInArrow(run, f"id {kind}, part string, print binary, fails int").write.parquet(path)
    found = spark.read.parquet(path)
    # joined on text and id together, so a text with many copies is spread over all tasks
    firsts = found.groupBy("print").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeated = F.when(F.col("id").isNotNull() & F.col("first").isNull(), 1 << 4).otherwise(0)
    return found.join(firsts, ["print", "id"], "left").select("id", "part", F.col("fails").bitwiseOR(repeated).alias("fails"))


def survival_words(filters: int) -> list[int]:
    """For each set of failed filters, the word of the subsets that a document survives."""
    subsets = range(1 << filters)
    return [sum(1 << s for s in subsets if not s & fails) for fails in subsets]


def subset_survivors(rows: DataFrame, filters: int, labels: list[str], part_col: str = "part", fails_col: str = "fails") -> DataFrame:
    """``part, survivors`` and one column for each of ``labels``: arrays with a count per subset of filters.

    ``rows`` holds one document per row, ``fails`` the filters that it fails as bits.  A label's
    array counts only the documents where that boolean column is true.
    """
    if not 0 < filters <= MOST_FILTERS:
        raise ValueError(f"a survival word has room for 1 to {MOST_FILTERS} filters, not {filters}")
    words = np.array(survival_words(filters), np.uint32)
    names, size = ["survivors", *labels], 1 << filters

    def run(batches):
        for batch in batches:
            parts = batch.column(0).dictionary_encode()
            at, word = parts.indices.to_numpy(), words[batch.column(1).to_numpy()]
            flags = [np.ones(len(at), bool), *(c.to_numpy(zero_copy_only=False) for c in batch.columns[2:])]
            for i, part in enumerate(parts.dictionary.to_pylist()):
                counts = [positional_popcount(word[flag & (at == i)])[:size].tolist() for flag in flags]
                yield pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([c]) for c in counts)], ["part", *names])

    flags = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in labels]
    chosen = rows.select(F.coalesce(F.col(part_col), F.lit("")).alias("part"), F.col(fails_col).cast("int").alias("fails"), *flags)
    counted = chosen.mapInArrow(run, "part string, " + ", ".join(f"`{c}` array<bigint>" for c in names))
    sums = [F.array(*(F.sum(F.col(c)[s]) for s in range(size))).alias(c) for c in names]
    return counted.groupBy("part").agg(*sums)


def order_report(survivors: DataFrame, filters: str, lost: dict[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, from the counts of :func:`subset_survivors`.

    ``filters`` has one letter for each filter, in the order of their bits.  ``kept`` documents are left
    after the step and ``removed`` ones go in it; ``redundant`` ones fail the step's filter but went
    earlier, and ``unique_fails`` fail no other.  ``lost`` names a column of removed documents for
    each label.  ``shapley`` sums what the filter removes over all orders.
    """
    every = (1 << len(filters)) - 1
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            name = "".join(filters[j] for j in order)
            steps.append({"filter_order": name, "step": step, "filter": i, "before": before, "after": before | 1 << i})
            before |= 1 << i
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, filter: int, before: int, after: int>>")

    def removed(counts: str, before: Column | int, after: Column | int) -> Column:
        return F.get(counts, before) - F.get(counts, after)

    def shapley(i: int) -> Column:
        """In ``k! (n - 1 - k)!`` orders exactly the ``k`` filters of a subset come before the filter."""
        total = F.lit(0).cast("long")
        for s in range(every + 1):
            if not s >> i & 1:
                before = s.bit_count()
                total += factorial(before) * factorial(len(filters) - 1 - before) * removed("survivors", s, s | 1 << i)
        return total

    def each(value) -> Column:
        return F.array(*(value(i) for i in range(len(filters))))

    facts = survivors.select(
        "*",
        each(lambda i: removed("survivors", 0, 1 << i)).alias("failing"),
        each(lambda i: removed("survivors", every ^ 1 << i, every)).alias("unique"),
        each(shapley).alias("shares"),
    )
    gone = removed("survivors", F.col("s.before"), F.col("s.after"))
    return facts.withColumn("s", F.explode(table)).select(
        "part",
        "s.filter_order",
        "s.step",
        F.get("survivors", F.col("s.after")).alias("kept"),
        gone.alias("removed"),
        (F.get("failing", F.col("s.filter")) - gone).alias("redundant"),
        F.get("unique", F.col("s.filter")).alias("unique_fails"),
        *(removed(label, F.col("s.before"), F.col("s.after")).alias(name) for label, name in lost.items()),
        F.get("shares", F.col("s.filter")).alias("shapley"),
    )


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The report of :func:`order_report` on ``TEXT_FILTERS``, by language, for the table ``documents``.

    ``labels`` has ``doc_id, quality, toxic``; a document with several rows there has a label if one
    row has it.  ``good_lost`` and ``toxic_lost`` count removed documents of quality 1 and toxic 1.
    An empty table has no parts and gives no rows.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = text_filter_failures(docs).join(marks, "id", "left")
    survivors = subset_survivors(rows, len(TEXT_FILTERS), ["good", "toxic"])
    return order_report(survivors, TEXT_FILTERS, {"good": "good_lost", "toxic": "toxic_lost"})
