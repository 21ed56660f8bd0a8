"""The table family a shape gives: table names, key chains and typed columns.

Rules (any depth, typed and plain alike):

* the root table holds the root key and the top-level scalars;
* an object or list field ``f`` of table ``P`` gives table ``P_f``; an object gives one
  row, a list one row per element; object and list at one path share the table, with a
  NULL ordinal for the object;
* a list directly inside a list gives ``P_list_field`` with ``list_field_row``;
* child rows carry the root key plus one INT ``<field>_row`` per enclosing list, from 0;
  an ordinal whose name is already in the chain gets ``_2``, ``_3``, ...;
* scalar list elements fill ``string_field``, ``number_field`` or ``boolean_field``;
* a field named like a key column becomes ``<name>_src``;
* columns are told apart ignoring case: of names that are then equal, those after the first in
  sorted order, fields before element columns, get ``_2``, ``_3``, ...;
* two paths whose table names are equal, also ignoring case, are an error naming both.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from shredkit.plans.shape import Shape

ELEMENT_COLUMNS = {"text": "string_field", "int": "number_field", "num": "number_field", "bool": "boolean_field"}
MAX_DIGITS = 38
LONG_DIGITS = 19
LIST_FIELD = "list_field"


def table_path(value_path: tuple[str, ...]) -> tuple[str, ...]:
    """The table whose rows are the values at ``value_path`` (objects and list elements).

    A list element belongs to the table of its list's field; an element of a list that is
    itself a list element belongs to that element's ``list_field`` table.
    """
    out: list[str] = []
    prev = None
    for step in value_path:
        if step != "*":
            out.append(step)
        elif prev == "*":
            out.append("*")
        prev = step
    return tuple(out)


def table_name(root: str, tpath: tuple[str, ...]) -> str:
    return "_".join([root] + [LIST_FIELD if s == "*" else s for s in tpath])


def merge_stypes(stypes: set[str]) -> str:
    """The Spark type of a column holding values of these storage types.

    Numbers stay exact while 38 digits hold them all: BIGINT, then DECIMAL, then DOUBLE.
    """
    s = {t for t in stypes if t}
    if not s or s == {"text"}:
        return "string"
    if s == {"bool"}:
        return "boolean"
    if s == {"int"}:
        return "bigint"
    if s & {"text", "bool"}:
        return "string"
    if "num" in s:
        return "double"
    sizes = [tuple(map(int, re.findall(r"-?\d+", t))) for t in s - {"int"}]
    scale = max(0, *(scale for _, scale in sizes))
    whole = max(LONG_DIGITS if "int" in s else 1, *(digits - scale for digits, scale in sizes))
    return f"decimal({whole + scale},{scale})" if whole + scale <= MAX_DIGITS else "double"


@dataclass
class ColumnPlan:
    name: str
    source: str | None  # data field name; None for element columns
    role: str  # "field", "string_field", "number_field", "boolean_field"
    dtype: str


@dataclass
class TablePlan:
    name: str
    tpath: tuple[str, ...]
    parent: str | None
    step: str | None  # the field this table comes from; "*" for list_field tables
    ordinal: str | None  # own ordinal column, if this table's values include lists
    keys: list[str] = field(default_factory=list)  # root key and ordinals, outer first
    columns: list[ColumnPlan] = field(default_factory=list)
    rows: int = 0
    value_paths: set = field(default_factory=set)

    @property
    def ordinals(self) -> list[str]:
        return self.keys[1:]

    @property
    def column_names(self) -> list[str]:
        return sorted(self.keys + [c.name for c in self.columns])


@dataclass
class FamilyPlan:
    root: str
    key: str
    typed: bool
    numbers: str
    tables: dict[str, TablePlan]
    shape: Shape | None = None  # of the documents that the plan was made from

    def children(self, name: str) -> list[TablePlan]:
        return [t for t in self.tables.values() if t.parent == name]

    def by_depth(self) -> list[TablePlan]:
        return sorted(self.tables.values(), key=lambda t: (len(t.tpath), t.name))


def _unique(name: str, taken: list[str], avoid: list[str] = ()) -> str:
    """``name``, numbered if it equals a taken one ignoring case; a numbered name is none of ``avoid`` either."""
    used = {t.lower() for t in taken}
    if name.lower() not in used:
        return name
    used |= {a.lower() for a in avoid}
    i = 2
    while f"{name}_{i}".lower() in used:
        i += 1
    return f"{name}_{i}"


def plan_family(shape: Shape, root: str, key: str) -> FamilyPlan:
    """Derive the table family from a discovered shape."""
    tpaths: dict[tuple[str, ...], TablePlan] = {}
    has_list: set[tuple[str, ...]] = set()
    rows: dict[tuple[str, ...], int] = {}
    field_stypes: dict[tuple[tuple[str, ...], str], set] = {}
    element_stypes: dict[tuple[tuple[str, ...], str], set] = {}
    container_paths: dict[tuple[str, ...], set] = {}

    for r in shape.rows:
        path = r.path
        if r.kind in ("object", "list"):
            tp = table_path(path)
            container_paths.setdefault(tp, set()).add(path)
            if r.kind == "list" and (not path or path[-1] != "*"):
                has_list.add(tp)
            if r.kind == "list" and path and path[-1] == "*":
                # the list element is a row of tp; its elements form tp + ("*",)
                container_paths.setdefault(tp + ("*",), set()).add(path + ("*",))
        if r.kind == "object" or (path and path[-1] == "*"):
            tp = table_path(path)
            rows[tp] = rows.get(tp, 0) + r.n
        if r.kind in ("string", "number", "boolean", "null") and path:
            if path[-1] == "*":
                if r.kind != "null":
                    col = ELEMENT_COLUMNS.get(r.stype, "number_field")  # decimals too
                    element_stypes.setdefault((table_path(path), col), set()).add(r.stype)
            else:
                owner = table_path(path[:-1])
                field_stypes.setdefault((owner, path[-1]), set()).add(r.stype)

    # Tables with at least one row, built parent first.
    names: dict[str, tuple[str, ...]] = {}
    lowered: dict[str, tuple[str, ...]] = {}
    for tp in sorted(rows, key=lambda p: (len(p), p)):
        if rows[tp] <= 0:
            continue
        name = table_name(root, tp)
        for seen, other in ((names, name), (lowered, name.lower())):
            if other in seen and seen[other] != tp:
                raise ValueError(
                    f"paths {_show(seen[other])} and {_show(tp)} both give table name {name!r}"
                )
        names[name] = tp
        lowered[name.lower()] = tp
        parent = tpaths.get(tp[:-1]) if tp else None
        if tp and parent is None:
            raise ValueError(f"table {name!r} has no parent table")
        if not tp:
            plan = TablePlan(name, tp, None, None, None, keys=[key])
        else:
            step = tp[-1]
            if step == "*":
                ordinal_base = f"{LIST_FIELD}_row"
            else:
                ordinal_base = f"{step}_row" if tp in has_list else None
            keys = list(parent.keys)
            ordinal = _unique(ordinal_base, keys) if ordinal_base else None
            if ordinal:
                keys.append(ordinal)
            plan = TablePlan(name, tp, parent.name, step, ordinal, keys=keys)
        plan.rows = rows[tp]
        plan.value_paths = container_paths.get(tp, set())
        tpaths[tp] = plan

    for (tp, fname), stypes in sorted(field_stypes.items()):
        plan = tpaths.get(tp)
        if plan is None:
            continue
        if not tp and fname == key:
            continue  # the root key column is the key text itself
        name = f"{fname}_src" if fname.lower() in {k.lower() for k in plan.keys} else fname
        plan.columns.append(ColumnPlan(name, fname, "field", merge_stypes(stypes)))
    for (tp, col), stypes in sorted(element_stypes.items()):
        plan = tpaths.get(tp)
        if plan is None:
            continue
        name = f"{col}_src" if col in {k.lower() for k in plan.keys} else col
        plan.columns.append(ColumnPlan(name, None, col, merge_stypes(stypes)))

    for plan in tpaths.values():
        wanted, taken = [c.name for c in plan.columns], list(plan.keys)
        for c in plan.columns:
            c.name = _unique(c.name, taken, wanted)
            taken.append(c.name)

    tables = {p.name: p for p in sorted(tpaths.values(), key=lambda p: (len(p.tpath), p.name))}
    return FamilyPlan(root, key, shape.typed, shape.numbers, tables, shape)


def _show(tpath: tuple[str, ...]) -> str:
    return "[" + ", ".join("*" if s == "*" else repr(s) for s in tpath) + "]"


def known_plan(
    root: str,
    key: str,
    tables: dict[tuple[str, ...], dict[str, str]],
    lists: set[tuple[str, ...]] | None = None,
    typed: bool = True,
    numbers: str = "string",
) -> FamilyPlan:
    """A plan for known table paths and columns, with no discovery pass.

    ``tables`` maps table paths (``()`` for the root, ``("ncl",)``, ``("ncl", "terms")``)
    to ``{column: type}``; a column named ``string_field``, ``number_field`` or
    ``boolean_field`` reads scalar list elements, any other name a field.  ``lists``
    names the paths whose values are lists (they get an ordinal).  Row counts are not
    known, so such a plan serves queries over the tables, not catalogs.
    """
    lists = lists or set()
    plans: dict[tuple[str, ...], TablePlan] = {}
    for tp in sorted(set(tables) | {()}, key=lambda p: (len(p), p)):
        for depth in range(len(tp) + 1):
            sub = tp[:depth]
            if sub in plans:
                continue
            name = table_name(root, sub)
            if not sub:
                plans[sub] = TablePlan(name, sub, None, None, None, keys=[key])
                continue
            parent = plans[sub[:-1]]
            step = sub[-1]
            base = f"{LIST_FIELD}_row" if step == "*" else (f"{step}_row" if sub in lists else None)
            keys = list(parent.keys)
            ordinal = _unique(base, keys) if base else None
            if ordinal:
                keys.append(ordinal)
            plans[sub] = TablePlan(name, sub, parent.name, step, ordinal, keys=keys)
    for tp, cols in tables.items():
        plan = plans[tp]
        for col, dtype in sorted(cols.items()):
            role = col if col in ELEMENT_COLUMNS.values() else "field"
            plan.columns.append(ColumnPlan(col, None if role != "field" else col, role, dtype))
    by_name = {p.name: p for p in sorted(plans.values(), key=lambda p: (len(p.tpath), p.name))}
    return FamilyPlan(root, key, typed, numbers, by_name)
