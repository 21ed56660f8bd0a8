"""Encode plain JSON documents as type-tagged ones, the inverse of decoding."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column
from pyspark.sql import functions as F

from shredkit.functions.values import ident


def typed_text(doc: str, depth: int) -> Column:
    """The VARIANT object ``doc`` as JSON text in which every value below the root has its type tag.

    ``depth`` is the number of levels below the root, as shape discovery finds it.  Numbers are
    spelled as VARIANT holds them: exactly up to 38 digits.
    """
    names = (f"x{i}" for i in count())

    def children(value: str, levels: int) -> str:
        """The fields or elements of a value, tagged and joined; objects and lists share one expression."""
        c, key, element = next(names), next(names), next(names)
        fields = (
            f"transform(map_entries(try_cast({value} AS map<string,variant>)), {key} -> "
            f"named_struct('name', concat(substring(to_json(array({key}.key)), 2, length(to_json(array({key}.key))) - 2), ':'), 'v', {key}.value))"
        )
        elements = f"transform(try_cast({value} AS array<variant>), {element} -> named_struct('name', '', 'v', {element}))"
        each = f"transform(coalesce({fields}, {elements}), {c} -> concat({c}.name, {tagged(f'{c}.v', levels - 1)}))"
        return f"array_join({each}, ',')"

    def tagged(value: str, levels: int) -> str:
        nested = ""
        if levels:  # the deepest values may still be empty objects or lists
            inner = next(names)
            is_object = f"try_cast({value} AS struct<>) IS NOT NULL"
            whole = (
                f"element_at(transform(array({children(value, levels)}), {inner} -> CASE WHEN {is_object} "
                f"THEN concat('{{\"m\":{{', {inner}, '}}}}') ELSE concat('{{\"l\":[', {inner}, ']}}') END), 1)"
            )
            nested = f"WHEN {is_object} OR try_cast({value} AS array<boolean>) IS NOT NULL THEN {whole} "
        return (
            f"CASE WHEN {value} IS NULL OR is_variant_null({value}) THEN '{{\"null\":true}}' {nested}"
            f"WHEN schema_of_variant({value}) = 'STRING' THEN concat('{{\"s\":', to_json({value}), '}}') "
            f"WHEN schema_of_variant({value}) = 'BOOLEAN' THEN concat('{{\"bool\":', to_json({value}), '}}') "
            f"ELSE concat('{{\"n\":\"', to_json({value}), '\"}}') END"
        )

    return F.concat(F.lit("{"), F.expr(children(ident(doc), depth + 1)), F.lit("}"))
