"""Cut texts at spaces where a byte-level tokenizer cuts too, and remember each unit's result.

A byte-level tokenizer starts a new piece at every space that precedes a character other
than white space, so a text may be cut there and its units encoded one by one.  Most units
recur, which makes a table of known units far cheaper than encoding every text afresh.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import Any

# what a byte-level tokenizer splits off in Latin text without apostrophes; other units are left to the library
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
PIECE = re.compile(rf" ?[{_LETTERS}]+| ?[0-9]+| ?[!-&(-/:-@\[-`{{-~]+|\n(?!\s)")
SPACE_RUN = re.compile(r" \s")
UNIT_START = re.compile(r" (?=\S)")

# the alphabet writes each byte as one character: printable ones as themselves, others from U+0100 on
_HIDDEN = [*range(33), *range(127, 161), 173]
ALPHABET = {byte: chr(256 + i) for i, byte in enumerate(_HIDDEN)}


def in_alphabet(piece: str) -> str:
    """A match of ``PIECE`` with one character for every byte."""
    if piece.isascii() and piece != "\n":  # only a space is hidden then
        return piece.replace(" ", ALPHABET[32])
    return piece.encode().decode("latin-1").translate(ALPHABET)


class Units(dict):
    """Results by unit, computed when first asked for.

    At ``limit`` units a new generation begins; what it asks of the one before is moved over, the rest forgotten.
    """

    def __init__(self, prefix: str, encode: Callable[[str], Any], limit: int):
        super().__init__()
        self.prefix, self.encode, self.limit = prefix, encode, limit
        self.before: dict[str, Any] = {}

    def __missing__(self, unit: str) -> Any:
        found = self.before.get(unit)
        if found is None:
            found = self.encode(self.prefix + unit)
        if len(self) >= self.limit:
            self.before = dict(self)
            self.clear()
        self[unit] = found
        return found


class TextEncoder:
    """Results of ``encode`` for a text's units, in order.

    ``join`` makes a unit's result from those of its pieces, which are remembered too;
    ``encode_piece`` gets each in the tokenizer's alphabet, one character for every byte.
    ``special`` maps strings that the tokenizer treats as one token, whatever surrounds
    them, to their results.
    """

    def __init__(
        self,
        encode: Callable[[str], Any],
        encode_piece: Callable[[str], Any],
        join: Callable[[list], Any],
        special: dict[str, Any],
        limit: int = 200_000,
    ):
        known = Units("", lambda piece: encode_piece(in_alphabet(piece)), limit)

        def unit(text: str) -> Any:
            pieces = PIECE.findall(text)
            if sum(map(len, pieces)) != len(text):
                return encode(text)
            if len(pieces) == 1:
                return encode_piece(in_alphabet(text))
            # a piece that begins with a space is a unit too, and is remembered as such only
            return join([self.later[p[1:]] if p[0] == " " else known[p] for p in pieces])

        self.first = Units("", unit, limit // 10)
        self.later = Units(" ", unit, limit)
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def _plain(self, text: str) -> list:
        units = UNIT_START.split(text) if SPACE_RUN.search(text) else text.split(" ")
        out = list(map(self.later.__getitem__, units))
        out[0] = self.first[units[0]]
        return out

    def __call__(self, text: str) -> list:
        if self.cut is None or not any(s in text for s in self.special):
            return self._plain(text) if text else []
        out = []
        for part in self.cut.split(text):
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out.extend(self._plain(part))
        return out
