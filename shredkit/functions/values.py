"""Column expressions that read JSON values held in VARIANT columns.

Two document models share one interface:

* ``TYPED``: every field value is a one-key wrapper ``{tag: payload}`` with the tags
  ``s`` (string), ``n`` (number written as text), ``m`` (object), ``l`` (list),
  ``bool`` and ``null``, matched in any letter case.  Bare JSON values are accepted too.
* ``PLAIN``: ordinary JSON, where the value itself says what it is.

A value's *kind* is one of ``string``, ``number``, ``boolean``, ``null``, ``object`` or
``list``.  Its *storage type* says how a scalar lands in a flat column: ``text``, ``int``,
``num`` (any other number) or ``bool``.  Shape discovery tells exact decimals from other
numbers by their type, such as ``decimal(5,2)``.

Values are read in stages: :func:`part_exprs` gives helper columns per value column (for
typed values the wrapper's tag and payload, computed once), and the expression methods
then refer to those columns by name.  Callers put both in one ``select``; Spark resolves
the names as lateral column aliases into stacked projections, so each helper is computed
once per row and each generated method stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("string", "number", "boolean", "null", "object", "list")
SCALAR_KINDS = ("string", "number", "boolean")

# Tag spellings, after lower-casing, of the typed model.
TAG_STRING = "s"
TAG_NUMBER = "n"
TAG_OBJECT = "m"
TAG_LIST = "l"
TAG_BOOLEAN = "bool"
TAG_NULL = "null"

# A JSON number as the JSON grammar spells it, and a JSON integer.
JSON_NUMBER_PATTERN = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^-?(0|[1-9][0-9]*)$"


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A string literal for SQL text."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def as_map(v: Column) -> Column:
    """The value as ``map<string,variant>``, or NULL when it is not an object."""
    return v.try_cast("map<string,variant>")


def as_array(v: Column) -> Column:
    """The value as ``array<variant>``, or NULL when it is not a list."""
    return v.try_cast("array<variant>")


def is_object(v: Column) -> Column:
    """True for a VARIANT object; reads no field."""
    return v.try_cast("struct<>").isNotNull()


def is_array(v: Column) -> Column:
    """True for a VARIANT array; copies no element."""
    return v.try_cast("array<boolean>").isNotNull()


def field_path(name: str) -> str | None:
    """The VARIANT path of field ``name``, or None when the path syntax cannot quote it."""
    if name and '"' not in name and "?" not in name:
        return f'$["{name}"]'
    if name and "'" not in name and "?" not in name:
        return f"$['{name}']"
    return None


def field_sql(obj: str, name: str) -> str:
    path = field_path(name)
    if path is not None:
        return f"try_variant_get({obj}, {sql_string(path)}, 'variant')"
    return f"element_at(try_cast({obj} AS map<string,variant>), {sql_string(name)})"


def field(obj: Column, name: str) -> Column:
    """The value of field ``name`` of a VARIANT object, or NULL when absent.

    Field names are data, so the VARIANT path is quoted; names the path syntax cannot
    quote fall back to a map lookup, which is slower but exact.
    """
    path = field_path(name)
    if path is not None:
        return F.try_variant_get(obj, path, "variant")
    return F.element_at(as_map(obj), F.lit(name))


def bare_kind_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN is_variant_null({x}) THEN 'null' "
        f"WHEN try_cast({x} AS struct<>) IS NOT NULL THEN 'object' "
        f"WHEN try_cast({x} AS array<boolean>) IS NOT NULL THEN 'list' "
        f"WHEN schema_of_variant({x}) = 'STRING' THEN 'string' "
        f"WHEN schema_of_variant({x}) = 'BOOLEAN' THEN 'boolean' ELSE 'number' END"
    )


def bare_stype_sql(x: str) -> str:
    return (
        f"CASE WHEN schema_of_variant({x}) = 'STRING' THEN 'text' "
        f"WHEN schema_of_variant({x}) = 'BOOLEAN' THEN 'bool' "
        f"WHEN schema_of_variant({x}) IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') THEN 'int' ELSE 'num' END"
    )


def number_text_stype_sql(text: str) -> str:
    return (
        f"CASE WHEN {text} RLIKE {sql_string(INTEGER_PATTERN)} AND try_cast({text} AS bigint) IS NOT NULL "
        f"THEN 'int' WHEN {text} RLIKE {sql_string(JSON_NUMBER_PATTERN)} THEN 'num' ELSE 'text' END"
    )


def number_type_sql(x: str) -> str:
    """``decimal(p,s)`` for a number, or text that spells one, of up to 38 digits without exponent; else ``num``."""
    parsed = f"schema_of_variant(try_parse_json(try_variant_get({x}, '$', 'string')))"
    own = f"schema_of_variant({x})"
    return (
        f"CASE WHEN {own} LIKE 'DECIMAL%' THEN lower({own}) "
        f"WHEN {own} = 'STRING' AND {parsed} LIKE 'DECIMAL%' THEN lower({parsed}) ELSE 'num' END"
    )


def bare_kind(v: Column) -> Column:
    """Kind of an ordinary JSON value."""
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(_bare_kind_col(v))


def _bare_kind_col(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(is_object(v), F.lit("object"))
        .when(is_array(v), F.lit("list"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .otherwise(F.lit("number"))
    )


class PlainValues:
    """Ordinary JSON values."""

    typed = False

    def stages(self, c: str) -> list[list[Column]]:
        return []

    def helper_columns(self, c: str) -> list[str]:
        return []

    def kind(self, c: str) -> Column:
        return F.expr(bare_kind_sql(ident(c)))

    def _object_sql(self, c: str) -> str:
        return ident(c)

    def _scalar_sql(self, c: str) -> str:
        return ident(c)

    def _list_sql(self, c: str) -> str:
        return f"try_cast({ident(c)} AS array<variant>)"

    def object_payload(self, c: str) -> Column:
        return F.col(c)

    def list_payload(self, c: str) -> Column:
        return F.expr(self._list_sql(c))

    def scalar(self, c: str) -> Column:
        return F.col(c)

    def _stype_sql(self, c: str, numbers: str = "number") -> str:
        return bare_stype_sql(ident(c))

    def stype(self, c: str, numbers: str = "number") -> Column:
        return F.expr(self._stype_sql(c, numbers))

    def text(self, c: str) -> Column:
        """A scalar as text: a string as is, a number by its JSON spelling."""
        return F.expr(f"try_variant_get({ident(c)}, '$', 'string')")


class TypedValues:
    """Type-tagged JSON values, as written by a key-value store export."""

    typed = True

    def stages(self, c: str) -> list[list[Column]]:
        v, m = ident(c), ident(f"{c}__m")
        return [
            [F.expr(f"try_cast({v} AS map<string,variant>)").alias(f"{c}__m")],
            [
                F.expr(f"CASE WHEN size({m}) = 1 THEN lower(map_keys({m})[0]) END").alias(f"{c}__t"),
                F.expr(f"CASE WHEN size({m}) = 1 THEN map_values({m})[0] END").alias(f"{c}__p"),
            ],
        ]

    def helper_columns(self, c: str) -> list[str]:
        return [f"{c}__t", f"{c}__p"]

    def kind(self, c: str) -> Column:
        v, t, p = ident(c), ident(f"{c}__t"), ident(f"{c}__p")
        return F.expr(
            f"CASE WHEN {v} IS NULL THEN NULL WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN {t} = 's' THEN 'string' WHEN {t} = 'n' THEN 'number' WHEN {t} = 'bool' THEN 'boolean' "
            f"WHEN {t} = 'null' THEN 'null' WHEN {t} = 'm' THEN 'object' WHEN {t} = 'l' THEN 'list' "
            f"WHEN {t} IS NOT NULL THEN {bare_kind_sql(p)} ELSE {bare_kind_sql(v)} END"
        )

    def _object_sql(self, c: str) -> str:
        v, t, p = ident(c), ident(f"{c}__t"), ident(f"{c}__p")
        return f"CASE WHEN {t} IS NOT NULL THEN {p} ELSE {v} END"

    def _list_sql(self, c: str) -> str:
        return f"try_cast({self._scalar_sql(c)} AS array<variant>)"

    def object_payload(self, c: str) -> Column:
        return F.expr(self._object_sql(c))

    def list_payload(self, c: str) -> Column:
        return F.expr(self._list_sql(c))

    def _scalar_sql(self, c: str) -> str:
        return f"coalesce({ident(c + '__p')}, {ident(c)})"

    def scalar(self, c: str) -> Column:
        """The payload of a one-key wrapper, else the value itself."""
        return F.expr(self._scalar_sql(c))

    def _stype_sql(self, c: str, numbers: str = "string") -> str:
        v, t, p = ident(c), ident(f"{c}__t"), ident(f"{c}__p")
        if numbers == "number":
            number = number_text_stype_sql(f"try_variant_get({p}, '$', 'string')")
        else:
            number = "'text'"
        return (
            f"CASE WHEN {t} = 's' THEN 'text' WHEN {t} = 'n' THEN {number} WHEN {t} = 'bool' THEN 'bool' "
            f"WHEN {t} IS NOT NULL THEN {bare_stype_sql(p)} ELSE {bare_stype_sql(v)} END"
        )

    def stype(self, c: str, numbers: str = "string") -> Column:
        """Storage type of a scalar; only meaningful (and cheap) for scalar kinds."""
        return F.expr(self._stype_sql(c, numbers))

    def text(self, c: str) -> Column:
        """s and n payloads exactly as written; other scalars by their JSON spelling."""
        return F.expr(f"try_variant_get({self._scalar_sql(c)}, '$', 'string')")


PLAIN = PlainValues()
TYPED = TypedValues()


def values_for(typed: bool):
    return TYPED if typed else PLAIN


def part_exprs(values, cols: list[str]) -> list[Column]:
    """Helper columns ``values`` needs to read each of ``cols`` (lateral aliases)."""
    return [e for c in cols for stage in values.stages(c) for e in stage]


def with_parts(df: DataFrame, values, cols: list[str]) -> DataFrame:
    """``df`` with the helper columns of ``cols`` added."""
    if not values.typed or not cols:
        return df
    return df.select("*", *part_exprs(values, cols))
