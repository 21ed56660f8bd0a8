"""Tell clean documents from junk with a model that needs no labelled texts.

Simple heuristics each vote that a document is clean, is junk, or abstain.  Expectation-
maximisation over the votes of all documents estimates how reliable each heuristic is on
either class, and from that the chance that a document with given votes is clean.  These
chances are the labels on which a logistic scorer over hashed character patterns is trained.
The scorer judges every document.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.llm.batches import small_batches

# limits of each measure, beyond which the heuristic votes junk and clean; None: no such vote
HEURISTICS = {
    "symbols": (0.3, 0.05),  # signs other than sentence marks, per word
    "capitals": (0.5, 0.2),  # share of letters
    "stutter": (0.1, 0.02),  # share of words equal to the word before
    "repeats": (0.35, 0.1),  # share of three-word sequences seen before
    "odd_words": (0.3, 0.1),  # share of words with other signs than letters, but for punctuation around them
    "endless": (60.0, 25.0),  # words per sentence mark
}
BUCKETS = 1024
LEAST = 0.2  # below even odds, as a clean text lost costs more than junk kept
PUNCTUATION = ".,;:!?\"'()-"

# character classes: lower case and other letters, capitals, digits, white space; signs stay themselves
_KINDS = np.arange(256, dtype=np.uint32)
_KINDS[[*range(97, 123), *range(128, 256)]] = 1
_KINDS[65:91], _KINDS[48:58], _KINDS[[32, *range(9, 14)]] = 2, 3, 4


def measures(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The heuristics' measures, and the shares of hashed patterns of three character classes."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    words = text.split()
    n = max(1, len(words))
    kinds = _KINDS[raw]
    counts = np.bincount(kinds, minlength=256)
    marks = sum(int(counts[ord(c)]) for c in ".!?")
    signs = int(counts[5:].sum()) - marks - sum(int(counts[ord(c)]) for c in ",;:'\"-()")
    triples = len(set(zip(words, words[1:], words[2:])))
    plain = sum(w.strip(PUNCTUATION).isalpha() for w in words)
    found = np.array([
        signs / n,
        counts[2] / max(1, counts[1] + counts[2]),
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - triples / (n - 2) if n > 2 else 0.0,
        1 - plain / n,
        n / (marks + 1),
    ])
    patterns = (kinds[:-2] * 65_599 + kinds[1:-1]) * 65_599 + kinds[2:] if len(kinds) > 2 else kinds[:0]
    shares = np.bincount(((patterns * np.uint32(2_654_435_761)) >> np.uint32(22)).astype(np.int64), minlength=BUCKETS)
    return found, np.sqrt(shares / max(1, len(patterns)))


def votes(found: np.ndarray) -> np.ndarray:
    """1 clean, 0 junk, -1 no vote, for each heuristic."""
    junk, clean = np.array(list(HEURISTICS.values())).T
    return np.where(found >= junk, 0, np.where(found <= clean, 1, -1))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each vote pattern is clean, and each heuristic's accuracy on junk and on clean texts."""
    cast, said = patterns >= 0, patterns == 1
    clean = np.where((cast & ~said).any(axis=1), 0.1, 0.9)  # at first, clean is what nobody calls junk
    for _ in range(rounds):
        right = []
        for share, agrees in ((1 - clean, cast & ~said), (clean, said)):
            weight = (share * counts)[:, None]
            right.append(((weight * agrees).sum(axis=0) + 4) / ((weight * cast).sum(axis=0) + 5))
        prior = (clean @ counts + 1) / (counts.sum() + 2)
        odds = np.log(prior / (1 - prior)) + (
            cast * np.where(said, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        ).sum(axis=1)
        clean = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return clean, np.array(right)


def fit(features: np.ndarray, labels: np.ndarray, steps: int = 300, rate: float = 2.0, decay: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer, the constant last; both classes weigh the same."""
    weights, pace = np.zeros((2, features.shape[1]), np.float32)
    labels = labels.astype(np.float32)
    balance = labels / max(labels.sum(), 1) + (1 - labels) / max((1 - labels).sum(), 1)
    for _ in range(steps):
        slope = features.T @ (balance * (1 / (1 + np.exp(-features @ weights)) - labels)) + decay * weights
        pace = 0.9 * pace + slope
        weights -= rate * pace
    return weights


def features(text: str) -> np.ndarray:
    found, shares = measures(text)
    limits = np.array([junk for junk, _ in HEURISTICS.values()])
    return np.concatenate([shares, np.minimum(found / limits, 2), [1.0]])


def train_scorer(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", train_rows: int = 3000
) -> Callable[[Column], Column]:
    """A function from a text column to the chance that each text is clean, learned from ``docs``.

    Votes are counted over all documents.  The scorer is trained on at most about ``train_rows``
    different texts, chosen by a hash of id and text.  NULL texts and those without words score 0.
    """
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))

    def vote(batches):
        for batch in small_batches(batches):
            cast = [votes(measures(t)[0]).tolist() for t in batch.column(1).to_pylist() if t.strip()]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.list_(pa.int32()))], ["votes"])

    # at most three votes to the power of the number of heuristics reach the driver
    seen = texts.mapInArrow(vote, "votes array<int>").groupBy("votes").count().orderBy("votes").collect()
    if not seen:
        return lambda text: F.lit(0.0)
    counts = np.array([r["count"] for r in seen], float)
    clean, _ = estimate(np.array([r["votes"] for r in seen]), counts)
    chance = {tuple(r["votes"]): c for r, c in zip(seen, clean)}

    def describe(batches):
        for batch in small_batches(batches):
            rows, labels = [], []
            for text in batch.column(1).to_pylist():
                if text.strip():
                    rows.append(features(text).astype(np.float32).tobytes())
                    labels.append(float(chance[tuple(votes(measures(text)[0]).tolist())]))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.float64())], ["x", "y"])

    span = 1 << 30
    chosen = texts.where(F.pmod(F.xxhash64(id_col, "_text"), F.lit(span)) < int(span * min(1.0, train_rows / counts.sum())))
    chosen = chosen.dropDuplicates(["_text"])
    sample = chosen.mapInArrow(describe, "x binary, y double").collect()
    if not sample:  # few different rows
        sample = texts.limit(train_rows).mapInArrow(describe, "x binary, y double").collect()
    sample.sort()
    weights = fit(np.stack([np.frombuffer(r["x"], np.float32) for r in sample]), np.array([r["y"] for r in sample]))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([1 / (1 + np.exp(-features(t) @ weights)) if t and t.strip() else 0.0 for t in texts], dtype=float)

    return score


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """``id_col, score, kept`` for every row: the chance that the text is clean, and whether it reaches ``least``.

    Rows with equal texts score the same.  Other columns of ``docs`` are left out.
    """
    score = train_scorer(docs, id_col, text_col)
    return docs.select(id_col, score(F.col(text_col)).alias("score")).withColumn("kept", F.col("score") >= least)


def keep_clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = LEAST) -> DataFrame:
    """The rows of ``docs`` whose texts reach ``least``, with all columns."""
    return docs.where(train_scorer(docs, id_col, text_col)(F.col(text_col)) >= least)
