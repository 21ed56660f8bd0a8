"""Rebuild nested documents from a shredded family: the inverse of shredding.

Tables are nested bottom-up.  Each child table's rows become VARIANT values, are grouped
by their parent's key chain (and the document's line id, so repeated keys never mix
documents), ordered by position and joined back onto the parent rows with null-safe key
equality.  Every group is one document's list, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.values import ident
from shredkit.operators.documents import variant_null, variant_object
from shredkit.operators.shred import Family
from shredkit.plans.family import ELEMENT_COLUMNS, TablePlan

ELEMENT_NAMES = set(ELEMENT_COLUMNS.values())


def _child_values(family: Family, t: TablePlan, doc_id: str, values: dict[str, DataFrame]) -> DataFrame:
    """Per parent row: the value of child table ``t`` (an object, or a list in order)."""
    parent = family.plan.tables[t.parent]
    keys = [doc_id] + parent.keys
    rows = values[t.name]
    if t.ordinal is None:
        return rows.select(*[F.col(ident(k)) for k in keys], F.col("__v").alias(f"__c_{t.name}"))
    pos = F.col(ident(t.ordinal))
    grouped = rows.groupBy(*[F.col(ident(k)) for k in keys]).agg(
        F.max(pos.isNull().cast("int")).alias("__obj"),
        F.first(F.when(pos.isNull(), F.col("__v")), ignorenulls=True).alias("__o"),
        F.array_sort(
            F.collect_list(F.when(pos.isNotNull(), F.struct(pos.alias("p"), F.col("__v").alias("v")))),
            lambda a, b: F.when(a["p"] < b["p"], -1).when(a["p"] > b["p"], 1).otherwise(0),
        ).alias("__l"),
    )
    value = F.when(F.col("__obj") == 1, F.col("__o")).otherwise(
        F.to_variant_object(F.transform("__l", lambda e: F.coalesce(e["v"], variant_null())))
    )
    return grouped.select(*[F.col(ident(k)) for k in keys], value.alias(f"__c_{t.name}"))


def reconstruct(family: Family, doc_id: str = "line_id") -> DataFrame:
    """``doc_id``, the root key and ``doc`` (plain JSON text) for every root row.

    ``family`` must carry ``doc_id`` as a pass-through column in every table.
    """
    plan = family.plan
    values: dict[str, DataFrame] = {}
    for t in sorted(plan.tables.values(), key=lambda x: -len(x.tpath)):
        df = family.tables[t.name]
        children = plan.children(t.name)
        for c in children:
            cv = _child_values(family, c, doc_id, values)
            keys = [doc_id] + t.keys
            cond = [df[ident(k)].eqNullSafe(cv[ident(k)]) for k in keys]
            df = df.join(cv, cond, "left").select(df["*"], cv[f"__c_{c.name}"])
        root_key = plan.key if t.parent is None else None
        values[t.name] = df.select(
            *[F.col(ident(k)) for k in [doc_id] + t.keys], _row_value(t, children, root_key).alias("__v")
        )
    root = plan.tables[plan.root]
    return values[root.name].select(doc_id, ident(plan.key), F.to_json("__v").alias("doc"))


def _row_value(t: TablePlan, children: list[TablePlan], root_key: str | None = None) -> Column:
    fields = [c for c in t.columns if c.role == "field"]
    elements = [c for c in t.columns if c.role != "field"]
    entries = [(c.source, F.col(ident(c.name)).cast("variant")) for c in fields]
    if root_key is not None:
        entries.append((root_key, F.col(ident(root_key)).cast("variant")))
    entries += [(c.step, F.col(f"__c_{c.name}")) for c in children if c.step != "*"]
    obj = variant_object(entries)
    inner = [c for c in children if c.step == "*"]
    if t.ordinal is None or t.parent is None:
        return obj
    value = F.when(F.lit(False), F.lit(None).cast("variant"))
    for c in elements:
        value = value.when(F.col(ident(c.name)).isNotNull(), F.col(ident(c.name)).cast("variant"))
    for c in inner:
        value = value.when(F.col(f"__c_{c.name}").isNotNull(), F.col(f"__c_{c.name}"))
    has_data = [F.col(ident(c.name)).isNotNull() for c in fields] + [
        F.col(f"__c_{c.name}").isNotNull() for c in children if c.step != "*"
    ]
    if has_data:
        any_data = has_data[0]
        for h in has_data[1:]:
            any_data = any_data | h
        value = value.when(any_data, obj)
    if inner and not elements and not fields:
        return value.otherwise(F.to_variant_object(F.array().cast("array<variant>")))
    if fields or any(c.step != "*" for c in children):
        return value.otherwise(obj)
    return value.otherwise(variant_null())
