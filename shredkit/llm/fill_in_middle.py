"""Rearrange documents so that a model learns to fill in a missing middle.

Each document is a piece table: a list of descriptors (buffer, start, end) over the unchanged
text and the sentinels.  Cutting a text splits a descriptor, an arrangement permutes descriptors,
and the inverse permutation restores the text.  Digests are fed descriptor by descriptor, and bytes
are copied only once, when an output is written.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shredkit.llm.batches import small_batches

#: Parts of a text are numbered prefix 0, middle 1, suffix 2; each form names them in its order.
FORMS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
SENTINELS = ("<P>", "<M>", "<S>")
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

FACTS = StructType(
    [
        StructField("n", LongType()),
        StructField("form", StringType()),
        StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()),
        StructField("output", StringType()),
        StructField("sha256", StringType()),
    ]
)
RESTORED = StructType([StructField("text", StringType()), StructField("sha256", StringType())])


class Piece(NamedTuple):
    """A descriptor: the bytes ``start`` to ``end`` of a buffer that never changes."""

    buffer: bytes
    start: int
    end: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(end=at), self._replace(start=at)

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]

    def chars(self) -> int:
        """Code points: all bytes but those that continue one."""
        return len(bytes(self.view()).translate(None, CONTINUATION_BYTES))


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def digest(pieces: list[Piece]) -> str:
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.view())
    return state.hexdigest()


def line_count(text: bytes) -> int:
    return text.count(b"\n") + (not text.endswith(b"\n") and text != b"")


def end_of_line(text: bytes, number: int, start: int = 0) -> int:
    """Where the ``number``-th line from ``start`` on ends, its line feed included."""
    at = start
    for _ in range(number):
        at = text.find(b"\n", at) + 1
        if not at:
            return len(text)
    return at


def arrange(parts: tuple[Piece, ...], form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """The parts in the order of ``form``, each after its sentinel."""
    return [piece for i in FORMS[form] for piece in (whole(sentinels[i]), parts[i])]


def parts_of(output: bytes, form: str, sentinels: tuple[bytes, ...]) -> list[Piece]:
    """The text of an arranged output as descriptors in their first order, without sentinels."""
    if form not in FORMS:
        return [whole(output)]
    found, rest = {}, whole(output)
    order = FORMS[form]
    for i, following in zip(order, [*order[1:], None]):
        start = rest.start + len(sentinels[i])
        end = len(output) if following is None else output.index(sentinels[following], start)
        found[i], rest = rest._replace(start=start).split(end)
    return [found[i] for i in sorted(found)]


def _checked(sentinels: tuple[str, str, str]) -> tuple[bytes, ...]:
    """The sentinels as bytes; one that can overlap itself or hold another could not be found again."""
    if any(not s or any(s.startswith(s[-k:]) for k in range(1, len(s))) for s in sentinels):
        raise ValueError("a sentinel must not be empty nor begin with its own end")
    if any(a is not b and a in b for a in sentinels for b in sentinels):
        raise ValueError("sentinels must not hold one another")
    return tuple(s.encode() for s in sentinels)


def rearrange(
    docs: DataFrame,
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    sentinels: tuple[str, str, str] = SENTINELS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with ``fim``, a struct of ``n, form, prefix_chars, middle_chars, output`` and ``sha256``.

    A text is cut between two of its ``n`` lines, drawn from ``seed`` and the document's id, so that
    rows with equal ids draw alike and reruns agree.  ``percent`` of the documents are rearranged, and
    ``suffix_first`` percent of these get the form ``spm``, the others ``psm``.  All other documents,
    empty and NULL texts, and texts that hold a sentinel are ``plain``: the output is the text, and
    the numbers of characters are NULL.  A NULL id draws like an empty one.  A column ``fim`` of
    ``docs`` is replaced.  ``sha256`` is the digest of the output.
    """
    marks = _checked(sentinels)

    def facts(doc_id, text: bytes) -> dict:
        n = line_count(text)
        drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        h1, h2, h3, h4 = (int.from_bytes(drawn[i : i + 4], "big") for i in range(0, 16, 4))
        if not text or any(m in text for m in marks) or h3 % 100 >= percent:
            return {"n": n, "form": "plain", "output": text, "sha256": digest([whole(text)])}
        form = "spm" if h4 % 100 < suffix_first else "psm"
        first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
        start = end_of_line(text, first)
        prefix, rest = whole(text).split(start)
        middle, suffix = rest.split(end_of_line(text, last - first, start))
        pieces = arrange((prefix, middle, suffix), form, marks)
        return {
            "n": n,
            "form": form,
            "prefix_chars": prefix.chars(),
            "middle_chars": middle.chars(),
            "output": b"".join(p.view() for p in pieces),
            "sha256": digest(pieces),
        }

    return _with_struct(docs, "fim", FACTS, [F.col(id_col), _binary(text_col)], facts)


def restore(docs: DataFrame, output: str = "fim.output", form: str = "fim.form", sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """``docs`` with ``restored``, a struct of the exact ``text`` before rearrangement and its ``sha256``.

    Only the output and its form are read.  NULL outputs count as empty, and a NULL form as plain.
    A column ``restored`` of ``docs`` is replaced.
    """
    marks = _checked(sentinels)

    def facts(text: bytes, form: str | None) -> dict:
        pieces = parts_of(text, form, marks)
        return {"text": b"".join(p.view() for p in pieces), "sha256": digest(pieces)}

    return _with_struct(docs, "restored", RESTORED, [_binary(output), F.col(form)], facts)


def _binary(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def _with_struct(docs: DataFrame, name: str, fields: StructType, inputs: list, facts) -> DataFrame:
    """``docs`` with a struct column ``name`` that ``facts`` works out from the ``inputs`` of a row."""
    kept = docs.drop(name)
    named = [c.alias(f"_{name}_{i}") for i, c in enumerate(inputs)]
    types = pa.struct([(f.name, pa.int64() if f.dataType == LongType() else pa.string()) for f in fields])

    width = len(inputs)

    def run(batches):
        for batch in small_batches(batches, 200):
            values = zip(*(c.to_pylist() for c in batch.columns[-width:]))
            rows = [facts(*v) for v in values]
            columns = [pa.array([r.get(t.name) for r in rows], pa.binary() if t.type == pa.string() else t.type) for t in types]
            struct = pa.StructArray.from_arrays([c.view(t.type) for c, t in zip(columns, types)], fields=list(types))
            columns = [*batch.columns[:-width], struct]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-width], name])

    schema = StructType([*kept.schema.fields, StructField(name, fields)])
    return docs.select(*(F.col(f"`{c}`") for c in kept.columns), *named).mapInArrow(run, schema)
