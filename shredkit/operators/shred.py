"""Shredding: nested documents to a family of flat tables.

:func:`shred` discovers the shape of the right documents (unless a plan is given),
derives the family (:mod:`shredkit.plans.family`) and returns one lazy DataFrame per
table.  Each table is a narrow plan over the parsed documents: no shuffle, no Python, and
every document is read whole or not at all.  Typed documents of a known shape give all rows
of a table by one generator, which reads plain Spark types; all others go through a chain of
``posexplode`` and ``try_variant_get`` projections.  Callers that use many tables should
persist the documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.ids import row_id
from shredkit.functions.values import field_sql, ident, part_exprs, sql_string, values_for
from shredkit.operators.long_form import rows_by_table
from shredkit.plans.family import FamilyPlan, TablePlan, plan_family
from shredkit.plans.shape import Shape, discover_shape

KIND, OBJ, ARR, RAW = "__k", "__o", "__l", "__w"


@dataclass
class Family:
    """A shredded table family: the plan and one DataFrame per table."""

    plan: FamilyPlan
    tables: Mapping[str, DataFrame]
    shape: Shape | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def names(self) -> list[str]:
        return list(self.tables)


def _describe(values, c: str) -> list[Column]:
    """Row columns ``__k, __o, __l, __w`` (and helpers) of value column ``c``."""
    kind = ident(KIND)
    obj = values._object_sql(c)
    arr = values._list_sql(c)
    return [
        *part_exprs(values, [c]),
        values.kind(c).alias(KIND),
        F.expr(f"CASE WHEN {kind} = 'object' THEN {obj} END").alias(OBJ),
        F.expr(f"CASE WHEN {kind} = 'list' THEN {arr} END").alias(ARR),
        F.col(c).alias(RAW),
        *[F.col(h).alias(RAW + h[len(c):]) for h in values.helper_columns(c)],
    ]


def _cols(names: list[str]) -> list[Column]:
    """Columns by name, quoted: field names are data and may hold dots."""
    return [F.col(ident(n)) for n in names]


def _convert_sql(values, c: str, dtype: str) -> str:
    return f"try_variant_get({values._scalar_sql(c)}, '$', {sql_string(dtype)})"


ELEMENT_STYPES = {"string_field": ["text"], "number_field": ["int", "num"], "boolean_field": ["bool"]}


class _Frames:
    """Row frames per table: key chain, pass-through columns and the row's value."""

    def __init__(self, docs: DataFrame, plan: FamilyPlan, key_col: str, doc_col: str, extra: list[str]):
        self.plan = plan
        self.source = (docs, key_col, doc_col)
        self.values = values_for(plan.typed)
        self.extra = extra
        self.cache: dict[str, DataFrame] = {}
        root = plan.tables.get(plan.root)
        if root is not None:
            self.cache[root.name] = docs.select(
                *_cols(extra),
                F.col(key_col).cast("string").alias(plan.key),
                F.lit("object").alias(KIND),
                F.col(doc_col).alias(OBJ),
                F.lit(None).cast("array<variant>").alias(ARR),
                F.col(doc_col).alias(RAW),
                *[F.lit(None).cast(t).alias(RAW + h) for h, t in self._raw_helpers()],
            )

    def _raw_helpers(self) -> list[tuple[str, str]]:
        return [("__t", "string"), ("__p", "variant")] if self.values.typed else []

    def _row_columns(self) -> list[str]:
        return [KIND, OBJ, ARR, RAW] + [RAW + h for h, _ in self._raw_helpers()]

    def frame(self, t: TablePlan) -> DataFrame:
        if t.name in self.cache:
            return self.cache[t.name]
        parent = self.plan.tables[t.parent]
        pf = self.frame(parent)
        carried = self.extra + parent.keys
        values = self.values
        # Generators take an expression, not a bare column: for a bare column Spark infers
        # a size filter and pushes it through the VARIANT projections below, which would
        # inline (and evaluate twice) every value read on the way.
        if t.step == "*":
            arr = F.expr(f"CASE WHEN {ident(KIND)} = 'list' THEN {ident(ARR)} END")
            src = pf.select(*_cols(carried), F.posexplode(arr).alias("__pos", "__e"))
            ordinal = [F.col("__pos").cast("int").alias(t.ordinal)]
        else:
            arr = F.expr(
                f"CASE WHEN `__fk` = 'object' THEN array(`__f`) WHEN `__fk` = 'list' THEN {values._list_sql('__f')} END"
            )
            staged = pf.select(
                *_cols(carried),
                F.expr(field_sql(ident(OBJ), t.step)).alias("__f"),
                *part_exprs(values, ["__f"]),
                values.kind("__f").alias("__fk"),
            )
            src = staged.select(*_cols(carried), "__fk", F.posexplode(arr).alias("__pos", "__e"))
            ordinal = (
                [F.when(F.col("__fk") == "list", F.col("__pos")).cast("int").alias(t.ordinal)] if t.ordinal else []
            )
        keys = carried + ([t.ordinal] if t.ordinal else [])
        out = src.select(*_cols(carried), *ordinal, "__e", *_describe(values, "__e")).select(
            *_cols(keys), *self._row_columns()
        )
        self.cache[t.name] = out
        return out

    def table(self, t: TablePlan) -> DataFrame:
        if self.plan.shape is not None and self.plan.typed and self.plan.numbers == "string":
            docs, key_col, doc_col = self.source
            staged, rows = rows_by_table(docs, self.plan, [t.name], key_col, doc_col, self.extra)
            return staged.select(*_cols(self.extra), F.inline(rows[t.name]))
        f = self.frame(t)
        values = self.values
        columns = sorted(t.columns, key=lambda c: c.name)
        base = self.extra + t.keys
        exprs: list[Column] = []
        out: list[str] = []
        kind_col = ident(KIND)
        for i, c in enumerate(columns):
            name = f"__c{i}"
            if c.role == "field":
                exprs += [F.expr(field_sql(ident(OBJ), c.source)).alias(name), *part_exprs(values, [name])]
                exprs.append(values.kind(name).alias(name + "__k"))
                ok = f"{kind_col} = 'object' AND {ident(name + '__k')} IN ('string', 'number', 'boolean')"
                value = _convert_sql(values, name, c.dtype)
            else:
                wanted = ", ".join(sql_string(s) for s in ELEMENT_STYPES[c.role])
                scalar = f"{kind_col} IN ('string', 'number', 'boolean')"
                stype = values._stype_sql(RAW, self.plan.numbers)
                exprs.append(F.expr(f"CASE WHEN {scalar} THEN {stype} END").alias(f"{name}__s"))
                ok = f"{scalar} AND {ident(name + '__s')} IN ({wanted})"
                value = _convert_sql(values, RAW, c.dtype)
            exprs.append(F.expr(f"CASE WHEN {ok} THEN {value} END").alias(c.name))
            out.append(c.name)
        # The table's columns come out of a one-row generator, so a caller's filter on them
        # stays above it instead of being pushed down and inlining every projection below.
        row = F.struct(*[F.col(ident(n)).alias(n) for n in base + out])
        return f.select(*_cols(base), *self._row_columns(), *exprs).select(F.inline(F.array(row)))


class LazyTables(Mapping):
    """Table name to DataFrame, built on first access (most callers need few tables)."""

    def __init__(self, frames: _Frames, plan: FamilyPlan):
        self._frames = frames
        self._plan = plan
        self._built: dict[str, DataFrame] = {}
        self._order = [t.name for t in plan.by_depth()]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            if name not in self._plan.tables:
                raise KeyError(name)
            self._built[name] = self._frames.table(self._plan.tables[name])
        return self._built[name]

    def __iter__(self):
        return iter(self._order)

    def __len__(self) -> int:
        return len(self._order)


def shred_plan(
    docs: DataFrame,
    plan: FamilyPlan,
    key_col: str = "root_key",
    doc_col: str = "doc",
    extra: list[str] | None = None,
) -> Mapping[str, DataFrame]:
    """One DataFrame per table of ``plan`` over ``docs`` (right documents), built lazily."""
    frames = _Frames(docs, plan, key_col, doc_col, list(extra or []))
    return LazyTables(frames, plan)


def shred(
    docs: DataFrame,
    table: str,
    key: str,
    typed: bool = True,
    numbers: str | None = None,
    plan: FamilyPlan | None = None,
    key_col: str = "root_key",
    doc_col: str = "doc",
    extra: list[str] | None = None,
) -> Family:
    """Shred right documents into the family rooted at ``table``, keyed by ``key``.

    ``numbers`` applies to typed documents: ``"string"`` (default) keeps ``n`` payloads
    as text, ``"number"`` reads them as numbers.  Pass ``plan`` to reuse a known shape and
    skip discovery.
    """
    if numbers is None:
        numbers = "string" if typed else "number"
    shape = None
    if plan is None:
        shape = discover_shape(docs, typed=typed, numbers=numbers, doc_col=doc_col)
        plan = plan_family(shape, table, key)
    return Family(plan, shred_plan(docs, plan, key_col, doc_col, extra), shape)


def with_surrogate_links(df: DataFrame, plan: FamilyPlan, t: TablePlan) -> DataFrame:
    """Replace a child table's ordinals by its own ``row_id`` and its parent's ``pid``.

    ``row_id`` is the MD5 of ``[key, table, ordinals...]`` (NULL ordinals left out);
    ``pid`` is the parent's ``row_id``, or the root key when the parent is the root.
    Duplicate root keys give duplicate ids, so links assume unique keys.
    """
    key = F.col(ident(plan.key))
    own = _cols(t.ordinals)
    parent = plan.tables[t.parent]
    if parent.parent is None:
        pid = key
    else:
        pid = row_id(key, parent.name, _cols(parent.ordinals))
    rest = [c for c in df.columns if c not in t.keys]
    return df.select(row_id(key, t.name, own).alias("row_id"), pid.alias("pid"), *_cols(rest))


def linked_tables(docs: DataFrame, plan: FamilyPlan, id_col: str = "line_id", key_col: str = "root_key") -> dict[str, DataFrame]:
    """Every table with ``id_col, row_id`` and ``pid`` instead of positions, ready to join on ``id_col`` and ``pid``.

    The root table has NULL ids.  A field named like one of these columns becomes ``<name>_src``.
    """
    tables = shred_plan(docs.withColumn("__id", F.col(id_col)), plan, key_col, extra=["__id"])
    reserved, out = (id_col, "row_id", "pid"), {}
    for name, df in tables.items():
        t = plan.tables[name]
        fields = [F.col(ident(c.name)).alias(f"{c.name}_src" if c.name in reserved else c.name) for c in t.columns]
        key, own, pid = F.col(ident(plan.key)), F.lit(None).cast("string"), F.lit(None).cast("string")
        if t.parent is not None:
            above = plan.tables[t.parent]
            own = row_id(key, name, _cols(t.ordinals))
            pid = key if above.parent is None else row_id(key, above.name, _cols(above.ordinals))
        out[name] = df.select(F.col("__id").alias(id_col), own.alias("row_id"), pid.alias("pid"), key, *fields)
    return out


def catalog(family: Family, from_tables: bool = False) -> DataFrame:
    """``table_name, row_count, column_names`` for every non-empty table.

    The discovery pass already counted every table's rows exactly (objects plus list
    elements per table path), so by default no table is read again.  ``from_tables``
    counts the shredded tables themselves, in one job.
    """
    if not from_tables:
        rows = [(t.name, t.rows, t.column_names) for t in family.plan.by_depth() if t.rows > 0]
        spark = family.tables[family.plan.root].sparkSession
        return spark.createDataFrame(rows, "table_name string, row_count bigint, column_names array<string>")
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.array(*[F.lit(c) for c in family.plan.tables[name].column_names]).alias("column_names"),
        )
        for name, df in family.tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("row_count") > 0)
