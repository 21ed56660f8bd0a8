"""Byte-pair encoding by a deterministic automaton over tokens, and decoding by its labels.

The automaton accepts exactly the token sequences that byte-pair merging produces.  It starts
as one state with a loop for every single-byte token.  Each merge ``left right -> whole``, in
rank order, adds a gadget: the arc ``left`` is redirected to a copy of its target without the
arc ``right``, and every state with an arc ``left`` gains the arc ``whole``, which leads where
``right`` leads.  All arcs of one label so end in one state, and a copy differs from its
original by one missing arc, so each state is stored as that difference.  A transition is
looked up through the differences once and then kept in a table.

A pre-split word is encoded by the path that spells it, which the table of transitions leaves only
one of.  Decoding emits the arc labels.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shredkit.llm.batches import small_batches
from shredkit.llm.pieces import ALPHABET, TextEncoder

TABLE_ENTRIES = 300_000  # transitions kept in memory; others are looked up again


class Automaton:
    """The token automaton of a list of merges.  Tokens are numbered by ``vocab``."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        self.vocab = vocab
        size = max(vocab.values(), default=-1) + 1
        # a state's number is the rank of the merge that made it; state 0 is the start
        self.parent, self.missing = [0], [-1]
        self.target = [0] * size  # by label, the state where its arcs end
        self.left = [-1] * size  # by label, the label whose arc it follows; -1: a single byte
        self.born = [0] * size  # by label, the rank from which it exists
        for rank, (a, b) in enumerate(merges, 1):
            left, right, whole = vocab[a], vocab[b], vocab[a + b]
            self.left[whole], self.born[whole] = left, rank
            after = self.target[right]  # before the redirection: a doubled label leads to the full state
            self.parent.append(self.target[left])
            self.missing.append(right)
            self.target[left] = rank
            self.target[whole] = after
        self.table: dict[int, bool] = {}
        self.size = size
        made = {token: i for token, i in vocab.items() if len(token) == 1 or self.left[i] >= 0}
        self.lengths = {i: len(token) for token, i in made.items()}
        # by beginning of a token, the longest token that it begins with
        self.longest: dict[str, int] = {}
        for start in sorted({token[:i] for token in made for i in range(1, len(token) + 1)}, key=len):
            self.longest[start] = made.get(start, self.longest.get(start[:-1], -1))
        self.shorter = {i: self.longest.get(token[:-1], -1) for token, i in made.items()}

    def follows(self, state: int, label: int) -> bool:
        """Whether ``state`` has an arc ``label``."""
        key = state * self.size + label
        known = self.table.get(key)
        if known is None:
            if len(self.table) >= TABLE_ENTRIES:
                self.table.clear()
            known = self.table[key] = self._has(state, label)
        return known

    def _has(self, state: int, label: int) -> bool:
        while True:
            born = self.born[label]
            while state > born:
                if self.missing[state] == label:
                    return False
                state = self.parent[state]
            if self.left[label] < 0:
                return True
            label = self.left[label]

    def encode(self, word: str) -> list[int]:
        """The only path from the start whose labels spell ``word``.

        Follows the longest label at every place, and steps back where the table allows none.  Only
        one path leads to each place, so a place left once is never tried again.
        """
        longest, shorter, lengths, target, follows = self.longest, self.shorter, self.lengths, self.target, self.follows
        out: list[int] = []
        at, end, state, given_up = 0, len(word), 0, set()
        while at < end:
            label, to = -1, at + 1
            while to <= end:
                found = longest.get(word[at:to])
                if found is None:
                    break
                label = found
                to += 1
            while True:
                while label >= 0 and (at + lengths[label] in given_up or not follows(state, label)):
                    label = shorter[label]
                if label >= 0:
                    break
                given_up.add(at)
                if not out:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                last = out.pop()
                at -= lengths[last]
                state = target[out[-1]] if out else 0
                label = shorter[last]
            out.append(label)
            at += lengths[label]
            state = target[label]
        return out


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _specification(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if spec["model"]["type"] != "BPE" or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    return spec


class Encoder:
    """The automaton and the word splitter of one byte-level tokenizer file."""

    def __init__(self, path: str):
        spec = _specification(path)
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.automaton = Automaton(spec["model"]["vocab"], merges)
        splitter = spec["pre_tokenizer"]
        self.split = ByteLevel(splitter.get("add_prefix_space", True), splitter.get("use_regex", True)).pre_tokenize_str
        special = {t["content"]: _packed([t["id"]]) for t in spec.get("added_tokens", [])}
        self.texts = TextEncoder(self._unit, lambda word: _packed(self.automaton.encode(word)), b"".join, special)

    def _unit(self, unit: str) -> bytes:
        return _packed([i for word, _ in self.split(unit) for i in self.automaton.encode(word)])

    def pack(self, text: str | None) -> bytes:
        """The token ids of ``text`` as 32-bit integers."""
        return b"".join(self.texts(text or ""))

    def encode(self, text: str | None) -> list[int]:
        return memoryview(self.pack(text)).cast("i").tolist()


class Decoder:
    """The arc labels of one byte-level tokenizer file; decoding needs no automaton."""

    def __init__(self, path: str):
        spec = _specification(path)
        byte_of = {ALPHABET.get(b, chr(b)): b for b in range(256)}
        self.labels = {i: bytes(byte_of[c] for c in token) for token, i in spec["model"]["vocab"].items()}
        self.labels |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """One decoder per worker process and file."""
    return Decoder(path)


def _packed_texts(batch: pa.RecordBatch, tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of the batch's second column in a row, and where each text's begin and end."""
    packed = [encoder(tokenizer).pack(t.as_py()) for t in batch.column(1)]
    return np.frombuffer(b"".join(packed), np.int32), np.cumsum([0, *map(len, packed)]) // 4


def _texts(ids: np.ndarray, ends: np.ndarray, tokenizer: str) -> pa.Array:
    decode = decoder(tokenizer).decode
    return pa.array([decode(ids[a:b].tolist()) for a, b in pairwise(ends.tolist())], pa.string())


def encode_texts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``id_col, ids``: the token ids of every whole text, one output row per input row.

    ``tokenizer`` is a byte-level BPE file that every executor can read.  A NULL or empty text
    has no ids.  Other columns of ``docs`` are left out.  With ``decoded``, a column of that name
    holds the text that the ids spell, as :func:`decode_ids` adds it, from the same worker process.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    kind = docs.schema[0].dataType.simpleString()
    names = [id_col, "ids", "decoded"][: 3 if decoded else 2]

    def run(batches):
        for batch in small_batches(batches, 250):
            flat, ends = _packed_texts(batch, tokenizer)
            columns = [batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))]
            if decoded:
                columns.append(_texts(flat, ends, tokenizer))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>" + (", decoded string" if decoded else ""))


def decode_ids(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """``id_col, ids, decoded``: the text that each row's ``ids`` spell; NULL ids spell an empty one."""
    encoded = encoded.select(id_col, "ids")
    kind = encoded.schema[0].dataType.simpleString()

    def run(batches):
        for batch in small_batches(batches):
            ids = batch.column(1)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
            texts = _texts(ids.flatten().to_numpy(zero_copy_only=False), ends, tokenizer)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [id_col, "ids", "decoded"])

    return encoded.mapInArrow(run, f"`{id_col}` {kind}, ids array<int>, decoded string")
