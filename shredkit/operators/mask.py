"""Mask personal values in type-tagged documents.

Equal texts get equal masks in all documents, so masked copies still join and group as the
originals do, and a secret keeps others from finding a text by hashing guesses.
"""

from __future__ import annotations

import hashlib
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

PERSONAL_FIELDS = ("name", "email", "phone", "addr")
NOTHING = '{"null":true}'


class _Number(str):
    """A number as the document spells it."""


class Masker:
    """Rewrites one document; ``fields`` name the values that are personal, with all that lies in them."""

    def __init__(self, secret: str, fields: tuple[str, ...]):
        self.secret, self.fields = secret, frozenset(fields)

    def document(self, text: str) -> str:
        root = json.loads(text, parse_float=_Number, parse_int=_Number, strict=False)
        return self._object(root, False)

    def _object(self, found: dict, personal: bool) -> str:
        parts = (f"{json.dumps(k)}:{self._value(v, personal or k in self.fields)}" for k, v in found.items())
        return "{" + ",".join(parts) + "}"

    def _value(self, value, personal: bool) -> str:
        if isinstance(value, list):
            return "[" + ",".join(self._value(v, personal) for v in value) + "]"
        if not isinstance(value, dict):
            return self._scalar(value, personal)
        if len(value) == 1:
            ((tag, payload),) = value.items()
            kind = tag.lower()
            if kind == "m" and isinstance(payload, dict):
                return f"{{{json.dumps(tag)}:{self._object(payload, personal)}}}"
            if personal and kind in ("s", "n", "bool", "null") and not isinstance(payload, (dict, list)):
                return self._scalar(payload if kind in ("s", "n") else None, True)
        return self._object(value, personal)

    def _scalar(self, value, personal: bool) -> str:
        if isinstance(value, _Number):
            return NOTHING if personal else str(value)
        if not personal:
            return json.dumps(value)
        if not isinstance(value, str):
            return NOTHING
        return f'{{"s":"{hashlib.sha256((self.secret + value).encode("utf-8", "replace")).hexdigest()}"}}'


def masked(doc: Column, secret: str, fields: tuple[str, ...] = PERSONAL_FIELDS) -> Column:
    """The typed document ``doc`` (JSON text) with every scalar in one of ``fields`` masked.

    A string becomes the SHA-256 of the secret and the string, any other scalar a null; tags, names,
    objects, lists and their order stay.  Documents nest without a known depth, which column
    expressions cannot follow, so each batch of texts is rewritten in Python.
    """

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series) -> pd.Series:
        masker = Masker(secret, fields)
        return texts.map(masker.document, na_action="ignore")

    return rewrite(doc)
