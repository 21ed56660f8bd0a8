"""Tell the language of a text by which languages contain its n-grams.

Each language has a Bloom filter of its character n-grams.  The filters are bit-sliced: one table of
slots holds, in each slot, one bit per language, so that looking up an n-gram once answers for all
languages.  A text's bits are counted per language, corrected for false positives, and the language
with the largest count is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredkit.llm.batches import small_batches
from shredkit.llm.popcount import positional_popcount

SIZES = (2, 3, 4)
PROBES = 3
SLOT_BITS = 20
#: An n-gram belongs to a language if it makes up this share of its n-grams, ...
LEAST_SHARE = 1e-5
#: ... and this part of the share in the language where it is most common.
LEAST_RATIO = 0.2
SPAN = 1 << 20
MOST_LANGUAGES = 1024
UNKNOWN = "und"

U = np.uint64


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> Iterator[np.ndarray]:
    """64-bit codes of the n-grams within words, each word with a blank on both sides."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[points]
    codes = np.where(is_letter, points, 0).astype(U)
    for at in range(0, len(codes), SPAN):
        part, word = codes[at : at + SPAN + max(SIZES)], is_letter[at : at + SPAN + max(SIZES)]
        for n in SIZES:
            count = min(SPAN, len(part) - n + 1)
            if count < 1:
                continue
            grams, valid = part[:count] + U(n << 32), word[:count] | word[n - 1 : n - 1 + count]
            for i in range(1, n):
                grams = grams * U(0x9E3779B97F4A7C15) + part[i : i + count]
                if i < n - 1:
                    valid = valid & word[i : i + count]
            yield grams[valid]


def slots_of(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of each n-gram, one array per probe."""
    x = (grams ^ (grams >> U(32))) * U(0xBF58476D1CE4E5B9)
    x ^= x >> U(29)
    for i in range(PROBES):
        yield (x >> U(i * SLOT_BITS)) & U((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilters:
    """``slots[w, s]`` holds the bits of languages ``64 * w`` on that have set slot ``s``."""

    names: list[str]
    slots: np.ndarray

    def __post_init__(self):
        filled = np.concatenate([positional_popcount(row) for row in self.slots]) if self.names else np.zeros(0)
        self.false_rate = (filled[: len(self.names)] / (1 << SLOT_BITS)) ** PROBES

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and the share of the text's n-grams that it contains."""
        counts, total = np.zeros(64 * len(self.slots), np.int64), 0
        for grams in ngrams(text or ""):
            probes = [p.astype(np.intp) for p in slots_of(grams)]
            total += len(grams)
            for w, row in enumerate(self.slots):
                hits = row[probes[0]]
                for probe in probes[1:]:
                    hits &= row[probe]
                counts[64 * w : 64 * (w + 1)] += positional_popcount(hits)
        if not total or not self.names:
            return UNKNOWN, 0.0
        real = (counts[: len(self.names)] / total - self.false_rate) / np.maximum(1 - self.false_rate, 1e-9)
        best = int(np.argmax(real))
        return self.names[best], float(np.clip(real[best], 0, 1))


def learn(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_docs: int = 5000, seed: int = 0) -> LanguageFilters:
    """Filters for every value of ``lang_col``, from about ``sample_docs`` whole texts of each language.

    Rows without a language or text are left out.  The sample is drawn row by row with ``seed``, so
    copies cannot swell it; it is the same as long as the table is split alike.  Since an n-gram needs a
    share of ``LEAST_SHARE``, a language has at most ``1 / LEAST_SHARE`` of them, and the filters take
    8 MB for 64 languages.  More than ``MOST_LANGUAGES`` values are refused as not being languages.
    """
    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"{lang_col} has over {MOST_LANGUAGES} values")
    names = [r["lang"] for r in sizes]
    slots = np.zeros((max(1, -(-len(names) // 64)), 1 << SLOT_BITS), U)
    if not names:
        return LanguageFilters(names, slots)
    rates = F.create_map(*(F.lit(v) for r in sizes for v in (r["lang"], min(1.0, sample_docs / r["count"]))))

    def count(batches):
        for batch in small_batches(batches, 500):
            texts = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(lang, []).extend(ngrams(text))
            for lang, found in texts.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])

    drawn = rows.where(F.rand(seed) < rates[F.col("lang")])
    counted = drawn.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).persist()
    totals = F.broadcast(counted.groupBy("lang").agg(F.sum("n").alias("total")))
    shares = counted.join(totals, "lang").select("gram", "lang", (F.col("n") / F.col("total")).alias("share"))
    common = shares.where(F.col("share") >= LEAST_SHARE).groupBy("gram").agg(F.collect_list(F.struct("share", "lang")).alias("all"))
    least = LEAST_RATIO * F.array_max("all")["share"]
    members = common.select("gram", F.explode(F.filter("all", lambda x: x["share"] >= least)).alias("x")).select("gram", "x.lang").toArrow()
    counted.unpersist()

    grams = members["gram"].to_numpy().view(U)
    langs = members["lang"].to_numpy()
    for i, name in enumerate(names):
        for probe in slots_of(grams[langs == name]):
            slots[i // 64, np.unique(probe).astype(np.intp)] |= U(1 << i % 64)
    return LanguageFilters(names, slots)


def identify(docs: DataFrame, filters: LanguageFilters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score`` for every row, from its whole text alone.

    ``score`` is the share, from 0 to 1, of the text's n-grams that the predicted language contains.
    Texts without a letter, NULL ones, and all texts if no language was learned are ``und`` with score
    0.  Of equally good languages the more frequent one wins, then the smaller name.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = docs.schema[0].dataType.simpleString()

    def run(batches):
        for batch in small_batches(batches):
            found = [filters.predict(t) for t in batch.column(1).to_pylist()]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, "lang_pred", "score"])

    return docs.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")
