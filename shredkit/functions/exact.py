"""Read type-tagged values as dates, times and amounts, or not at all."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shredkit.functions.values import as_array, as_map, bare_kind, field, is_object

NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
UTC_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _unwrapped(w: Column) -> tuple[Column, Column]:
    """The tag of a one-field wrapper, or NULL, and the value in it, or the bare value."""
    m = as_map(w)
    one = F.size(m) == 1
    return F.when(one, F.lower(F.map_keys(m)[0])), F.when(one, F.map_values(m)[0]).otherwise(w)


def scalar_text(w: Column) -> Column:
    """A string or number as written, tagged or bare; NULL for anything else."""
    tag, value = _unwrapped(w)
    usable = (tag.isNull() | tag.isin("s", "n")) & bare_kind(value).isin("string", "number")
    return F.when(usable, F.try_variant_get(value, "$", "string"))


def objects_in(w: Column, single: bool = False) -> Column:
    """The objects of a list, in order and without their tags; with ``single``, also of an object that stands alone."""
    tag, value = _unwrapped(w)

    def untagged(e: Column) -> Column:
        inner, payload = _unwrapped(e)
        return F.when(inner == "m", payload).when(is_object(e) & (inner.isNull() | ~inner.isin("s", "n", "l", "bool", "null")), e)

    elements = F.when(tag.isNull() | (tag == "l"), as_array(value))
    if single:
        elements = F.coalesce(elements, F.array(w))
    return F.filter(F.transform(elements, untagged), is_object)


def texts_of(objects: Column, name: str) -> Column:
    """Field ``name`` of each object as text, leaving out objects without one; never NULL."""
    found = F.array_compact(F.transform(objects, lambda o: scalar_text(field(o, name))))
    return F.coalesce(found, F.array().cast("array<string>"))


def utc_time(text: Column) -> Column:
    """A time such as ``2024-01-31T23:59:59Z``, or NULL."""
    return F.when(text.rlike(UTC_TIME), text.try_cast("timestamp"))


def date(text: Column) -> Column:
    """A date such as ``2024-01-31``, or NULL."""
    return F.when(text.rlike(DATE), text.try_cast("date"))


def exact_decimal(text: Column, precision: int = 38, scale: int = 10) -> Column:
    """A JSON number that ``decimal(precision, scale)`` holds without rounding, or NULL."""
    whole, fraction = F.regexp_extract(text, NUMBER, 1), F.substring(F.regexp_extract(text, NUMBER, 2), 2, 1 << 30)
    exponent = F.coalesce(F.regexp_replace(F.regexp_extract(text, NUMBER, 3), "^[eE]", "").try_cast("bigint"), F.lit(0))
    digits = F.regexp_replace(F.concat(whole, fraction), "^0+", "")
    significant = F.regexp_replace(digits, "0+$", "")
    decimals = F.length(fraction) - exponent - (F.length(digits) - F.length(significant))
    fits = (decimals <= scale) & (F.length(significant) - decimals <= precision - scale)
    zero = F.lit(0).cast(f"decimal({precision},{scale})")
    value = F.when(significant == "", zero).when(fits, text.try_cast(f"decimal({precision},{scale})"))
    return F.when(text.rlike(NUMBER), value)
