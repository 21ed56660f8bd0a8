"""The long form of a table family: one ``(table_name, record)`` row per table row.

A record is a JSON object of the row's non-NULL columns, so one DataFrame can carry every
table of a family through a single shuffle-free pass to a partitioned writer, a SQL view
or a filter that picks one table back out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.functions.values import ident
from shredkit.operators.shred import Family
from shredkit.plans.family import merge_stypes
from shredkit.plans.shape import discover_shape


def to_records(family: Family, keep: list[str] | None = None) -> DataFrame:
    """``table_name, record`` for every row of every table (a bag union, no shuffle).

    ``keep`` names columns (such as the root key) also carried as their own columns.
    """
    keep = list(keep or [])
    parts = [
        df.select(
            F.lit(name).alias("table_name"),
            F.to_json(F.struct(*[F.col(ident(c)) for c in df.columns])).alias("record"),
            *[F.col(ident(k)) for k in keep],
        )
        for name, df in family.tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_table(records: DataFrame, name: str) -> DataFrame:
    """The records of one table, matched exactly (case matters)."""
    return records.where(F.col("table_name") == F.lit(name))


def table_catalog(records: DataFrame) -> DataFrame:
    """The distinct table names present in a long form."""
    return records.select("table_name").distinct()


def register(records: DataFrame, view: str = "records") -> DataFrame:
    """Expose the long form as a temporary SQL view; returns it unchanged."""
    records.createOrReplaceTempView(view)
    return records


def preview(records: DataFrame, n: int = 20) -> DataFrame:
    """A handful of records for a quick look (which ones is left open)."""
    return records.limit(n)


def cluster_by_table(records: DataFrame) -> DataFrame:
    """Group records by table ahead of a partitioned write.

    A rebalance hint lets adaptive execution split a large table over many tasks and
    merge small ones, instead of one task per table.
    """
    return records.hint("rebalance", "table_name")


def records_to_table(records: DataFrame, name: str | None = None, ordinal_suffix: str = "_row") -> DataFrame:
    """One table's JSON records back as typed columns.

    The columns and their types come from the records themselves (their top-level shape),
    so a field missing from a record gives NULL.  Ordinal columns are INT.
    """
    if name is not None:
        records = select_table(records, name)
    docs = records.select(F.try_parse_json("record").alias("doc")).persist()
    shape = discover_shape(docs, typed=False, numbers="number", max_depth=1)
    stypes: dict[str, set] = {}
    for r in shape.rows:
        if len(r.path) == 1 and r.kind in ("string", "number", "boolean", "null"):
            stypes.setdefault(r.path[0], set()).add(r.stype)
    cols = []
    for field_name in sorted(stypes):
        dtype = merge_stypes(stypes[field_name])
        if field_name.endswith(ordinal_suffix) and dtype == "bigint":
            dtype = "int"
        path = f'$["{field_name}"]' if '"' not in field_name and "?" not in field_name else None
        value = (
            F.try_variant_get("doc", path, dtype)
            if path
            else F.element_at(F.col("doc").try_cast("map<string,variant>"), F.lit(field_name)).try_cast(dtype)
        )
        cols.append(value.alias(field_name))
    return docs.select(*cols)


def sql(spark: SparkSession, records: DataFrame, query: str, view: str = "records") -> DataFrame:
    """Run ``query`` against the long form registered as ``view``."""
    register(records, view)
    return spark.sql(query)
