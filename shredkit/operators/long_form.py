"""The long form of a whole family from one generator per document.

Where :func:`shredkit.operators.records.to_records` unions one projection per table (each
reading the documents again), this builds, for every document, the array of all its
``(table_name, record)`` rows with nested ``transform``/``flatten`` expressions and explodes
it once: a multi-table output then reads the documents a single time.  Records are the
same JSON objects (same columns, types and order) as the per-table long form.

Typed fields whose values are all of one kind are first read into ordinary Spark types, as in
:mod:`shredkit.operators.documents`; all others are taken apart as VARIANT values.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.ids import row_id_sql
from shredkit.functions.values import (
    INTEGER_PATTERN,
    JSON_NUMBER_PATTERN,
    bare_kind_sql,
    bare_stype_sql,
    field_path,
    field_sql,
    ident,
    sql_string,
)
from shredkit.operators.documents import Decoder
from shredkit.plans.family import ColumnPlan, FamilyPlan, TablePlan

ROW_TYPE = "array<struct<table_name:string,record:string>>"
LINKED_ROW_TYPE = "array<struct<table_name:string,row_id:string,pid:string,record:string>>"
SCALAR = "map<string,string>"
ELEMENT_STYPES = {"string_field": ("text",), "number_field": ("int", "num"), "boolean_field": ("bool",)}


def rows_type(t: TablePlan) -> str:
    """The type of a list of rows of ``t``."""
    columns = [(t.keys[0], "string"), *((o, "int") for o in t.ordinals), *((c.name, c.dtype) for c in sorted(t.columns, key=lambda c: c.name))]
    return f"array<struct<{', '.join(f'{ident(n)}: {dtype}' for n, dtype in columns)}>>"


class _Gen:
    """Expressions for the rows of a document; with ``only``, for those of one table, as structs."""

    def __init__(
        self, plan: FamilyPlan, own_types: bool = False, linked: bool = False, reserved: tuple[str, ...] = (), only: str | None = None
    ):
        self.plan = plan
        self.only = only
        self.route = set()
        while only is not None:
            self.route.add(only)
            only = plan.tables[only].parent
        self.linked = linked
        self.reserved = reserved
        self.own_types = own_types
        self.typed = plan.typed
        self.names = itertools.count()
        known = plan.shape is not None and plan.typed and plan.numbers == "string" and not own_types
        self.types = Decoder(plan.shape, nested=False) if known else None

    def var(self) -> str:
        return f"v{next(self.names)}"

    # Value reading over a bound struct ``s`` with fields ``v`` (the value) and, for typed documents,
    # ``t`` and ``p`` (its tag and payload).  Functions over arrays work every mention of a value out
    # again, so each is bound before it is used twice.
    def bind(self, expr: str, body) -> str:
        s = self.var()
        if not self.typed:
            return f"element_at(transform(array(named_struct('v', {expr})), {s} -> {body(s)}), 1)"
        v, m = self.var(), self.var()
        as_map = f"transform(array({expr}), {v} -> named_struct('v', {v}, 'm', try_cast({v} AS map<string,variant>)))"
        tag = f"CASE WHEN size({m}.m) = 1 THEN lower(map_keys({m}.m)[0]) END"
        payload = f"CASE WHEN size({m}.m) = 1 THEN map_values({m}.m)[0] END"
        parts = f"transform({as_map}, {m} -> named_struct('v', {m}.v, 't', {tag}, 'p', {payload}))"
        return f"element_at(transform({parts}, {s} -> {body(s)}), 1)"

    def tag(self, s: str) -> str:
        return f"{s}.t"

    def payload(self, s: str) -> str:
        return f"{s}.p"

    def kind(self, s: str) -> str:
        v = f"{s}.v"
        if not self.typed:
            return bare_kind_sql(v)
        t, p = self.tag(s), self.payload(s)
        return (
            f"CASE WHEN {v} IS NULL THEN NULL WHEN is_variant_null({v}) THEN 'null' "
            f"WHEN {t} = 's' THEN 'string' WHEN {t} = 'n' THEN 'number' WHEN {t} = 'bool' THEN 'boolean' "
            f"WHEN {t} = 'null' THEN 'null' WHEN {t} = 'm' THEN 'object' WHEN {t} = 'l' THEN 'list' "
            f"WHEN {t} IS NOT NULL THEN {bare_kind_sql(p)} ELSE {bare_kind_sql(v)} END"
        )

    def obj(self, s: str) -> str:
        if not self.typed:
            return f"{s}.v"
        return f"CASE WHEN {self.tag(s)} IS NOT NULL THEN {self.payload(s)} ELSE {s}.v END"

    def scalar(self, s: str) -> str:
        return f"coalesce({self.payload(s)}, {s}.v)" if self.typed else f"{s}.v"

    def lst(self, s: str) -> str:
        return f"try_cast({self.scalar(s)} AS array<variant>)"

    def stype(self, s: str) -> str:
        v = f"{s}.v"
        if not self.typed:
            return bare_stype_sql(v)
        t, p = self.tag(s), self.payload(s)
        if self.plan.numbers == "number":
            text = f"try_variant_get({p}, '$', 'string')"
            number = (
                f"CASE WHEN {text} RLIKE {sql_string(INTEGER_PATTERN)} AND try_cast({text} AS bigint) IS NOT NULL "
                f"THEN 'int' WHEN {text} RLIKE {sql_string(JSON_NUMBER_PATTERN)} THEN 'num' ELSE 'text' END"
            )
        else:
            number = "'text'"
        return (
            f"CASE WHEN {t} = 's' THEN 'text' WHEN {t} = 'n' THEN {number} WHEN {t} = 'bool' THEN 'bool' "
            f"WHEN {t} IS NOT NULL THEN {bare_stype_sql(p)} ELSE {bare_stype_sql(v)} END"
        )

    def convert(self, s: str, dtype: str) -> str:
        if self.own_types:
            return self.scalar(s)
        return f"try_variant_get({self.scalar(s)}, '$', {sql_string(dtype)})"

    # Rows.
    def record(self, t: TablePlan, s: str | None, obj: str, kind: str, keys: list[tuple[str, str]]) -> str:
        def value(c: ColumnPlan) -> str:
            if c.role == "field":
                return f"CASE WHEN {kind} = 'object' THEN {self.field_value(field_sql(obj, c.source), c.dtype)} END"
            wanted = ", ".join(sql_string(x) for x in ELEMENT_STYPES[c.role])
            return (
                f"CASE WHEN {kind} IN ('string', 'number', 'boolean') AND ({self.stype(s)}) IN ({wanted}) "
                f"THEN {self.convert(s, c.dtype)} END"
            )

        return self.record_of(t, keys, value)

    def field_value(self, expr: str, dtype: str) -> str:
        return self.bind(expr, lambda f: f"CASE WHEN ({self.kind(f)}) IN ('string', 'number', 'boolean') THEN {self.convert(f, dtype)} END")

    def record_of(self, t: TablePlan, keys: list[tuple[str, str]], value) -> str:
        if self.only is not None:
            columns = [(c.name, f"CAST({value(c)} AS {c.dtype})") for c in sorted(t.columns, key=lambda c: c.name)]
            return f"named_struct({', '.join(f'{sql_string(n)}, {e}' for n, e in [*keys, *columns])})"
        parts = [f"{sql_string(k)}, {e}" for k, e in (keys[:1] if self.linked else keys)]
        for c in sorted(t.columns, key=lambda c: c.name):
            name = f"{c.name}_src" if c.name in self.reserved else c.name
            parts.append(f"{sql_string(name)}, CAST({value(c)} AS {'variant' if self.own_types else c.dtype})")
        return f"named_struct('table_name', {sql_string(t.name)}, {self.links(t, keys)}'record', to_json(named_struct({', '.join(parts)})))"

    def links(self, t: TablePlan, keys: list[tuple[str, str]]) -> str:
        """The row's own id and its parent's; the root has neither."""
        if not self.linked:
            return ""
        if t.parent is None:
            return "'row_id', CAST(NULL AS string), 'pid', CAST(NULL AS string), "
        above = self.plan.tables[t.parent]
        pid = keys[0][1] if above.parent is None else row_id_sql(above.name, [e for _, e in keys[: len(above.keys)]])
        return f"'row_id', {row_id_sql(t.name, [e for _, e in keys])}, 'pid', {pid}, "

    def rows(self, t: TablePlan, s: str | None, obj: str, kind: str, keys: list[tuple[str, str]]) -> str:
        children = self.plan.children(t.name)
        return self.joined(t, lambda: self.record(t, s, obj, kind, keys), children, lambda c: self.child_rows(c, s, obj, kind, keys))

    def joined(self, t: TablePlan, record, children: list[TablePlan], rows_of) -> str:
        """The row of a value and, where there are any, those of its children; for one table, only what leads to it."""
        if self.only is None:
            none = f"CAST(array() AS {LINKED_ROW_TYPE if self.linked else ROW_TYPE})"
            own = f"array({record()})"
            return f"concat({', '.join([own, *(f'coalesce({rows_of(c)}, {none})' for c in children)])})" if children else own
        if t.name == self.only:
            return f"array({record()})"
        none = f"CAST(array() AS {rows_type(self.plan.tables[self.only])})"
        return next((f"coalesce({rows_of(c)}, {none})" for c in children if c.name in self.route), none)

    def element_rows(self, c: TablePlan, e: str, keys: list[tuple[str, str]]) -> str:
        return self.bind(
            e,
            lambda s: self.bind_kind(s, lambda k: self.rows(c, s, self.obj(s), k, keys)),
        )

    def bind_kind(self, s: str, body) -> str:
        k = self.var()
        return f"element_at(transform(array({self.kind(s)}), {k} -> {body(k)}), 1)"

    def child_rows(self, c: TablePlan, s: str | None, obj: str, kind: str, keys: list[tuple[str, str]]) -> str:
        e, i = self.var(), self.var()
        if c.step == "*":
            elems = f"CASE WHEN {kind} = 'list' THEN {self.lst(s)} END"
            inner = keys + [(c.ordinal, f"CAST({i} AS int)")]
            return f"flatten(transform({elems}, ({e}, {i}) -> {self.element_rows(c, e, inner)}))"
        return f"CASE WHEN {kind} = 'object' THEN {self.field_rows(c, field_sql(obj, c.step), keys)} END"

    def field_rows(self, c: TablePlan, expr: str, keys: list[tuple[str, str]]) -> str:
        e, i = self.var(), self.var()

        def body(f: str) -> str:
            fk = self.var()
            arr = f"CASE WHEN {fk} = 'object' THEN array({f}.v) WHEN {fk} = 'list' THEN {self.lst(f)} END"
            ordinal = [(c.ordinal, f"CAST(CASE WHEN {fk} = 'list' THEN {i} END AS int)")] if c.ordinal else []
            inner = keys + ordinal
            rows = f"flatten(transform({arr}, ({e}, {i}) -> {self.element_rows(c, e, inner)}))"
            return f"element_at(transform(array({self.kind(f)}), {fk} -> {rows}), 1)"

        return self.bind(expr, body)

    # Rows of values that were read into the Spark type of their path.
    def read_object(self, t: TablePlan, path: tuple, fields: dict[str, tuple[str, str]], keys: list[tuple[str, str]]) -> str:
        """``fields`` has the expression and the type of each field of the object."""

        def value(c: ColumnPlan) -> str:
            expr, target = fields.get(c.source, ("NULL", None)) if c.role == "field" else ("NULL", None)
            if target == "variant":
                return self.field_value(expr, c.dtype)
            return self.read_scalar(expr, path + (c.source,)) if target == SCALAR else "NULL"

        children = [c for c in self.plan.children(t.name) if c.step in fields]
        return self.joined(
            t, lambda: self.record_of(t, keys, value), children, lambda c: self.read_field(c, path + (c.step,), *fields[c.step], keys)
        )

    def read_scalar(self, w: str, path: tuple) -> str:
        if "null" not in self.types.kinds[path]:
            return f"map_values({w})[0]"
        return self.once(w, lambda v: f"CASE WHEN lower(map_keys({v})[0]) <> 'null' THEN map_values({v})[0] END")

    def once(self, expr: str, body) -> str:
        v = self.var()
        return f"element_at(transform(array({expr}), {v} -> {body(v)}), 1)"

    def read_field(self, c: TablePlan, path: tuple, w: str, target: str, keys: list[tuple[str, str]]) -> str:
        if target == "variant":
            return self.field_rows(c, w, keys)
        if self.types.kinds[path] == {"list"}:
            return self.read_elements(c, path, w, keys)
        inner = keys + ([(c.ordinal, "CAST(NULL AS int)")] if c.ordinal else [])
        return self.once(w, lambda v: f"CASE WHEN {v} IS NOT NULL THEN {self.read_row(c, path, v, inner)} END")

    def read_elements(self, c: TablePlan, path: tuple, w: str, keys: list[tuple[str, str]]) -> str:
        e, i = self.var(), self.var()
        rows = self.read_row(c, path + ("*",), e, keys + [(c.ordinal, f"CAST({i} AS int)")])
        return f"flatten(transform(map_values({w})[0], ({e}, {i}) -> {rows}))"

    def read_part(self, obj: str, path: tuple) -> tuple[str, str]:
        """The last field of ``path`` out of its object, and the type that it is read into."""
        place, target = field_path(path[-1]), self.types.target(path)
        if place is None:
            return field_sql(obj, path[-1]), "variant"
        return f"try_variant_get({obj}, {sql_string(place)}, {sql_string(target)})", target

    def read_row(self, t: TablePlan, path: tuple, w: str, keys: list[tuple[str, str]]) -> str:
        if self.types.target(path) == "variant":
            return self.element_rows(t, w, keys)
        if self.types.kinds[path] == {"object"}:
            fields = {n: self.read_part(f"map_values({w})[0]", path + (n,)) for n in self.types.fields.get(path, [])}
            return self.read_object(t, path, fields, keys)
        if self.types.kinds[path] == {"list"}:
            inner = [c for c in self.plan.children(t.name) if c.step == "*"]
            return self.joined(t, lambda: self.record_of(t, keys, lambda _: "NULL"), inner, lambda c: self.read_elements(c, path, w, keys))
        return self.joined(t, lambda: self.record_of(t, keys, lambda c: self.read_scalar(w, path) if c.role == "string_field" else "NULL"), [], None)


def long_form(
    docs: DataFrame, plan: FamilyPlan, key_col: str = "root_key", doc_col: str = "doc", own_types: bool = False
) -> DataFrame:
    """``table_name, record`` for every row of every table, one generator per document.

    With ``own_types`` each value keeps the type that its document gives it, so that a record
    does not depend on which other documents are at hand.
    """
    return _generated(docs, _Gen(plan, own_types), key_col, doc_col, [])


def linked_long_form(docs: DataFrame, plan: FamilyPlan, id_col: str = "line_id", key_col: str = "root_key", doc_col: str = "doc") -> DataFrame:
    """``id_col, table_name, row_id, pid, record`` for every row of every table, one generator per document.

    Rows are linked by ids instead of positions: ``pid`` is the parent's ``row_id``, or the root key
    below the root.  Versions and repeats of one key share ids, so rows join on ``id_col`` and ``pid``.
    A field named like one of these columns becomes ``<name>_src``.
    """
    return _generated(docs, _Gen(plan, linked=True, reserved=(id_col, "row_id", "pid")), key_col, doc_col, [id_col])


def rows_by_table(
    docs: DataFrame, plan: FamilyPlan, names: list[str], key_col: str = "root_key", doc_col: str = "doc", keep: list[str] | None = None
) -> tuple[DataFrame, dict[str, Column]]:
    """A frame with ``keep`` and the root key as ``__key``, and over it one column per table with all of a document's rows.

    The rows are structs.  Fields are read as in :func:`long_form`.
    """
    key = F.col(ident(key_col)).cast("string").alias("__key")
    kept = [F.col(ident(k)) for k in keep or []]
    gens = {name: _Gen(plan, only=name) for name in names}
    root, keys = plan.tables[plan.root], [(plan.key, "__key")]
    types = next(iter(gens.values())).types
    if types is None:
        staged = docs.select(*kept, key, F.col(ident(doc_col)).alias("__doc"))
        return staged, {n: F.expr(g.rows(root, None, "__doc", "'object'", keys)) for n, g in gens.items()}
    read = {name: gens[names[0]].read_part(ident(doc_col), (name,)) for name in types.fields.get((), [])}
    staged = docs.select(*kept, key, *(F.expr(expr).alias(f"__w{i}") for i, (expr, _) in enumerate(read.values())))
    fields = {name: (f"__w{i}", target) for i, (name, (_, target)) in enumerate(read.items())}
    return staged, {n: F.expr(g.read_object(root, (), fields, keys)) for n, g in gens.items()}


def _generated(docs: DataFrame, gen: _Gen, key_col: str, doc_col: str, keep: list[str]) -> DataFrame:
    root = gen.plan.tables[gen.plan.root]
    if gen.types is None:
        keys = [(gen.plan.key, f"CAST({ident(key_col)} AS string)")]
        return docs.select(*keep, F.inline(F.expr(gen.rows(root, None, ident(doc_col), "'object'", keys))))
    columns, fields = [], {}
    for i, name in enumerate(gen.types.fields.get((), [])):
        expr, target = gen.read_part(ident(doc_col), (name,))
        columns.append(F.expr(expr).alias(f"__w{i}"))
        fields[name] = (f"__w{i}", target)
    rows = gen.read_object(root, (), fields, [(gen.plan.key, "__key")])
    return docs.select(*keep, F.col(key_col).cast("string").alias("__key"), *columns).select(*keep, F.inline(F.expr(rows)))
