"""Shape discovery: every path of a set of documents, with the kinds of value it holds.

A path is a tuple of field names from the root, with ``"*"`` for a list element; the
root is ``()``.  Discovery walks several levels of the documents in one pass and aggregates
``(path, kind, storage type)`` with a partial (map-side) aggregation, so only one row per distinct
path reaches Spark's driver.  A caller may set limits to the depth and to the number of distinct
paths, beyond which it raises (objects used as dictionaries make very large schemas).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shredkit.functions.values import number_type_sql, part_exprs, values_for

LEVELS = 6
TAGS = ("s", "n", "m", "l", "bool", "null")

SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.ArrayType(T.StringType(), False), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("stype", T.StringType(), True),
        T.StructField("n", T.LongType(), False),
        T.StructField("empty_lists", T.LongType(), True),
        T.StructField("elements", T.LongType(), True),
        T.StructField("max_len", T.IntegerType(), True),
    ]
)


@dataclass(frozen=True)
class ShapeRow:
    path: tuple[str, ...]
    kind: str
    stype: str | None
    n: int
    empty_lists: int | None = None
    elements: int | None = None
    max_len: int | None = None
    tagged: bool = False  # whether every such value is known to be a wrapper with one of the usual tags


@dataclass
class Shape:
    """The discovered shape of one set of documents."""

    rows: list[ShapeRow]
    typed: bool
    numbers: str

    def to_df(self, spark: SparkSession) -> DataFrame:
        data = [
            (list(r.path), r.kind, r.stype, r.n, r.empty_lists, r.elements, r.max_len) for r in self.rows
        ]
        return spark.createDataFrame(data, SHAPE_SCHEMA)

    def kinds_at(self, path: tuple[str, ...]) -> set[str]:
        return {r.kind for r in self.rows if r.path == path}


def _described(values, numbers: str) -> list[Column]:
    """Kind, storage type and children of the new values ``v``; for values passed on, what was found before."""
    return [
        *part_exprs(values, ["v"]),
        values.kind("v").alias("__k"),
        F.expr(f"CASE WHEN __k IN ('string', 'number', 'boolean') THEN {values._stype_sql('v', numbers)} END").alias("__s"),
        F.expr(f"CASE WHEN __s = 'num' THEN {number_type_sql(values._scalar_sql('v'))} ELSE __s END").alias("__st"),
        F.expr(f"CASE WHEN __k = 'object' THEN {values._object_sql('v')} END").alias("obj"),
        F.expr(f"CASE WHEN __k = 'list' THEN {values._list_sql('v')} END").alias("arr"),
        (F.coalesce(F.col("v__t").isin(*TAGS), F.lit(False)) if values.typed else F.lit(False)).alias("__tagged"),
    ]


def document_values(
    docs: DataFrame, typed: bool, numbers: str, levels: int, doc_col: str = "doc", extra: list[str] | None = None
) -> DataFrame:
    """``extra, path, kind, stype, length, tagged, open`` for every value down to ``levels`` below the root.

    One generator per level follows the other in a single pass: it hands on the values described so
    far and adds the children of those that are new, so no level is stored.  ``length`` is that of
    lists.  ``open`` marks objects and lists of the last level, whose own values were not reached.
    """
    values, extra = values_for(typed), extra or []
    found = {"path": "array<string>", "kind": "string", "stype": "string", "length": "int", "tagged": "boolean"}
    rows = docs.select(
        *(F.col(c) for c in extra),
        F.array().cast("array<string>").alias("path"),
        F.lit("object").alias("kind"),
        F.lit(None).cast("string").alias("stype"),
        F.lit(None).cast("int").alias("length"),
        F.lit(False).alias("tagged"),
        F.col(doc_col).alias("obj"),
        F.lit(None).cast("array<variant>").alias("arr"),
    )
    # entry 0 stands for the value itself, the others for its children.  No lambda and a bare column in the generator, so
    # that Spark compiles it; the outer form is no different here and keeps Spark from working the array out twice
    entries = "array<struct<key:string,value:variant>>"
    own = f"CAST(array(named_struct('key', NULL, 'value', NULL)) AS {entries})"
    fields = f"CAST(map_entries(try_cast(obj AS map<string,variant>)) AS {entries})"
    elements = f"CAST(arrays_zip(CAST(array() AS array<string>), arr) AS {entries})"
    family = f"CASE WHEN obj IS NOT NULL THEN concat({own}, {fields}) WHEN arr IS NOT NULL THEN concat({own}, {elements}) ELSE {own} END"
    for _ in range(levels):
        rows = rows.select(*extra, *found, F.expr(family).alias("__family"))
        rows = rows.select(*extra, *found, F.posexplode_outer("__family").alias("__at", "__e"))
        own_value = F.col("__at") == 0
        rows = rows.select(
            *extra,
            F.when(own_value, F.col("path")).otherwise(F.concat("path", F.array(F.coalesce("__e.key", F.lit("*"))))).alias("path"),
            *(F.when(own_value, F.col(c)).alias(c) for c in found if c != "path"),
            F.col("__e.value").alias("v"),
        )
        rows = rows.select(*extra, *found, *_described(values, numbers), "v").select(
            *extra,
            "path",
            F.coalesce("kind", "__k").alias("kind"),
            F.coalesce("stype", "__st").alias("stype"),
            F.coalesce("length", F.expr("CASE WHEN arr IS NOT NULL THEN size(arr) END")).alias("length"),
            F.coalesce("tagged", "__tagged").alias("tagged"),
            "obj",
            "arr",
        )
    return rows.select(*extra, *found, (F.col("obj").isNotNull() | F.col("arr").isNotNull()).alias("open"))


def discover_shape(
    docs: DataFrame,
    typed: bool = True,
    numbers: str = "string",
    doc_col: str = "doc",
    max_depth: int | None = None,
    max_paths: int | None = None,
) -> Shape:
    """Discover the shape of the documents in ``docs[doc_col]`` (root objects).

    One pass reaches ``LEVELS`` levels; documents that nest deeper are walked again, each time twice
    as deep.
    """
    levels = LEVELS if max_depth is None else min(LEVELS, max_depth)
    while True:
        values = document_values(docs, typed, numbers, levels, doc_col)
        found = values.groupBy("path", "kind", "stype").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("length") == 0).alias("empty_lists"),
            F.sum("length").alias("elements"),
            F.max("length").alias("max_len"),
            F.bool_and("tagged").alias("tagged"),
            F.bool_or("open").alias("open"),
        ).collect()
        if max_paths is not None and len({(tuple(r["path"]), r["kind"]) for r in found}) > max_paths:
            raise ValueError(f"documents hold more than {max_paths} distinct (path, kind) pairs")
        if not any(r["open"] for r in found):
            break
        if levels == max_depth:
            raise ValueError(f"documents nest deeper than {max_depth} levels")
        levels = 2 * levels if max_depth is None else min(2 * levels, max_depth)
    rows = []
    for r in found:
        lists = (r["empty_lists"], r["elements"], r["max_len"]) if r["kind"] == "list" else (None, None, None)
        rows.append(ShapeRow(tuple(r["path"]), r["kind"], r["stype"], r["n"], *lists, r["tagged"]))
    rows.sort(key=lambda r: (len(r.path), r.path, r.kind, r.stype or ""))
    return Shape(rows, typed, numbers)


def schema_rows(shape_df: DataFrame) -> DataFrame:
    """``path, kind, n``: the shape with storage types summed away."""
    return shape_df.groupBy("path", "kind").agg(F.sum("n").cast("bigint").alias("n"))
