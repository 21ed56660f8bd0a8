"""Find credentials in texts through a trigram index.

Every rule is a regular expression.  From it follows a Boolean query over trigrams: texts that
match must hold, for each clause, all trigrams of at least one alternative.  Each block of
documents gets an inverted index of the trigrams that the rules ask for; the postings are
intersected, and only the documents left are searched with the expression itself.  A rule
without mandatory trigrams searches every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shredkit.llm.batches import small_batches

Clause = frozenset[frozenset[bytes]]


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates; those shorter than ``least`` characters in ``group`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),  # greedy runs: the same as runs of any length, short ones dropped
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)


def trigram_query(pattern: str, most: int = 64) -> tuple[Clause, ...]:
    """Clauses that every text matching ``pattern`` fulfils; none if no trigram is mandatory.

    Trigrams are in lower case, as the index is.  ``most`` bounds the literal strings that are
    followed at once; beyond it the string so far becomes a clause and a new one begins.
    """
    clauses: list[Clause] = []

    def close(strings: set[str]) -> set[str]:
        parts = {s.lower().encode() for s in strings}
        alternatives = {frozenset(p[i : i + 3] for i in range(len(p) - 2)) for p in parts}
        if all(alternatives) and alternatives:
            clauses.append(frozenset(a for a in alternatives if not any(b < a for b in alternatives)))
        return {""}

    def add(strings: set[str], more: set[str]) -> set[str]:
        grown = {s + m for s in strings for m in more}
        return grown if len(grown) <= most else add(close(strings), more)

    def literal(items) -> set[str] | None:
        """All strings that ``items`` can match, if they are few."""
        out = {""}
        for kind, value in items:
            if kind is op.LITERAL:
                more = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                more = {chr(v).lower() for _, v in value}
            elif kind is op.SUBPATTERN:
                more = literal(value[3])
            elif kind is op.BRANCH:
                each = [literal(branch) for branch in value[1]]
                more = None if None in each else set().union(*each)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                more = literal(value[2])
                more = more if more is None or value[0] else more | {""}
            else:
                more = None
            if more is None or len(out) * len(more) > most:
                return None
            out = {a + b for a in out for b in more}
        return out

    def walk(items, strings: set[str]) -> set[str]:
        for item in items:
            kind, value = item
            known = literal([item])
            if known is not None:
                strings = add(strings, known)
            elif kind is op.SUBPATTERN:
                strings = walk(value[3], strings)
            elif kind is op.MAX_REPEAT and value[0]:
                strings = close(walk(value[2], strings))
            else:
                strings = close(strings)
        return strings

    close(walk(_parser.parse(pattern), {""}))
    return tuple(clauses)


class Index:
    """Postings of the trigrams in ``wanted`` over one block of texts."""

    LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def __init__(self, texts: pa.StringArray, marked: np.ndarray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        low = self.LOWER[raw].astype(np.uint32)
        codes = (low[:-2] << 16) | (low[1:-1] << 8) | low[2:] if len(low) > 2 else np.zeros(0, np.uint32)
        at = np.flatnonzero(marked[codes])
        # a trigram over the seam of two texts only adds a candidate
        pairs = np.unique(np.stack([codes[at], np.searchsorted(offsets[1:] - offsets[0], at, "right")]), axis=1)
        codes, starts = np.unique(pairs[0], return_index=True)
        self.postings = dict(zip(codes.tolist(), np.split(pairs[1], starts[1:])))
        self.rows = len(texts)

    def candidates(self, clauses: tuple[Clause, ...]) -> np.ndarray:
        found = np.arange(self.rows)
        for clause in clauses:
            either = []
            for alternative in clause:
                rows = found
                for trigram in alternative:
                    rows = np.intersect1d(rows, self.postings.get(int.from_bytes(trigram), []), assume_unique=True)
                either.append(rows)
            found = np.unique(np.concatenate(either)).astype(np.int64)
        return found


class Scanner:
    """The rules with their trigram queries, ready to search blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern) for rule in rules]
        self.queries = [trigram_query(rule.pattern) for rule in rules]
        self.marked = np.zeros(1 << 24, bool)
        for clause in chain.from_iterable(self.queries):
            self.marked[[int.from_bytes(t) for alternative in clause for t in alternative]] = True

    def __call__(self, block: pa.StringArray) -> list[list[tuple[int, int, int]]]:
        """For each text the matches as ``start``, number of the rule and ``end``, in this order."""
        index, texts = Index(block, self.marked), block.to_pylist()
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(zip(self.rules, self.patterns, self.queries)):
            for row in index.candidates(query):
                for m in pattern.finditer(texts[row] or ""):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[row].append((m.start(), order, m.end()))
        return [sorted(f) for f in found]


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, found``: all credentials of every whole text, one output row per input row.

    ``found`` lists ``kind``, ``start`` and ``end`` (code points, end exclusive) by start, then in
    the order of ``rules``; matches of one rule don't overlap.  It is empty for a NULL, empty or
    clean text.  Other columns of ``docs`` are left out.
    """
    docs = docs.select(F.col(id_col), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches):
        scan = Scanner(rules)
        for batch in small_batches(batches):
            spans = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in f] for f in scan(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))], [id_col, "found"])

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(run, f"`{id_col}` {kind}, found array<struct<kind:string,start:int,end:int>>")


def redact_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """``docs`` with every credential in ``text_col`` replaced by ``mark``; overlapping ones by a single mark."""

    def redact(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
        parts, at = [], 0
        for start, _, end in spans:
            if start >= at:
                parts += [text[at:start], mark]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    def run(batches):
        scan = Scanner(rules)
        for batch in small_batches(batches):
            place = batch.schema.get_field_index(text_col)
            block = batch.column(place)
            clean = [redact(t, s) for t, s in zip(block.to_pylist(), scan(block))]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, block.type))

    return docs.mapInArrow(run, docs.schema)
