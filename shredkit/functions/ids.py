"""Deterministic surrogate ids for shredded rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shredkit.functions.values import sql_string


def row_id(key: Column, table_name: str | Column, ordinals: list[Column]) -> Column:
    """Lower-case hex MD5 of the JSON array ``[key, table_name, ordinals...]``.

    The array is written without spaces and with non-ASCII letters unescaped, and NULL
    ordinals (objects at a path that also holds lists) are left out, so equal inputs give
    equal ids on every run and partitioning.
    """
    table = F.lit(table_name) if isinstance(table_name, str) else table_name
    parts = [key.cast("string"), table] + [o.cast("string") for o in ordinals]
    return F.md5(F.to_json(F.array_compact(F.array(*parts))))


def row_id_sql(table_name: str, keys: list[str]) -> str:
    """:func:`row_id` as SQL text; ``keys`` are the expressions of the root key and the ordinals."""
    key, *ordinals = (f"CAST({k} AS string)" for k in keys)
    return f"md5(to_json(array_compact(array({', '.join([key, sql_string(table_name), *ordinals])}))))"
