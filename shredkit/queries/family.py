"""Queries over the shredded trademark and class-term families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.functions.ids import row_id
from shredkit.operators import profile
from shredkit.operators.documents import decode_documents
from shredkit.operators.long_form import linked_long_form, long_form
from shredkit.operators.reconstruct import reconstruct
from shredkit.operators.records import preview, records_to_table as long_to_table, select_table as pick, sql, to_records
from shredkit.operators.shred import Family, catalog, shred, with_surrogate_links
from shredkit.queries.common import (
    KEY,
    ROOT,
    export_docs,
    export_family,
    ncl_family,
    union_all,
)

RECORDS_VIEW = "records"
RECORDS_PER_TABLE_SQL = f"SELECT table_name, COUNT(*) AS records FROM {RECORDS_VIEW} GROUP BY table_name"


def _table(family: Family, name: str, columns: dict[str, str]) -> DataFrame:
    """Project ``columns`` (name to type) of one table; absent columns are NULL."""
    df = family.tables.get(name)
    if df is None:
        spark = next(iter(family.tables.values())).sparkSession
        return spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns.items()))
    have = set(df.columns)
    return df.select(
        *[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in columns.items()]
    )


def _as_text(family: Family, name: str, columns: list[str]) -> Family:
    """Read ``columns`` of a table as the documents spell them, also where all values are numbers."""
    for c in family.plan.tables[name].columns if name in family.plan.tables else ():
        if c.name in columns:
            c.dtype = "string"
    return family


def shred_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trademark family's catalog: rows and sorted column names per non-empty table."""
    return catalog(export_family(spark, data_dir))


def root_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trademark root table: top-level scalars, text exactly as written."""
    cols = ["trademark_id", "country", "version", "last_modified", "status", "mark_text", "filing_date",
            "reg_date", "app_no", "fee", "priority"]
    return _table(export_family(spark, data_dir), ROOT, {**{c: "string" for c in cols}, "is_series": "boolean"})


def child_from_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-to-one source-object table (a field literally named ``m`` kept apart from the tag)."""
    cols = {c: "string" for c in ["trademark_id", "source", "batch", "source_key", "m"]}
    return _table(export_family(spark, data_dir), "trademark_trademark_source_id", cols)


def child_from_object_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-object list: one row per element with its position."""
    cols = {"trademark_id": "string", "ncl_row": "int", "code": "string", "edition": "string"}
    return _table(export_family(spark, data_dir), "trademark_ncl", cols)


def child_from_scalar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """A list of strings and quoted numbers: positioned ``string_field`` values."""
    cols = {"trademark_id": "string", "flags_row": "int", "string_field": "string"}
    return _table(export_family(spark, data_dir), "trademark_flags", cols)


def child_nested_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms two lists deep, with the root key and both enclosing positions."""
    cols = {"trademark_id": "string", "ncl_row": "int", "terms_row": "int", "string_field": "string"}
    return _table(export_family(spark, data_dir), "trademark_ncl_terms", cols)


def child_object_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address object inside every assignee element, keyed by the assignee's position."""
    cols = {"trademark_id": "string", "assignee_row": "int", "city": "string", "country": "string",
            "postcode": "string"}
    return _table(export_family(spark, data_dir), "trademark_assignee_addr", cols)


def child_from_nested_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner table of a list of lists, with outer and inner positions."""
    cols = {"trademark_id": "string", "design_codes_row": "int", "list_field_row": "int", "string_field": "string"}
    return _table(export_family(spark, data_dir), "trademark_design_codes_list_field", cols)


def mixed_kind_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A field that is a string, an object or a list of objects: objects and lists share a table."""
    cols = {"trademark_id": "string", "priority_row": "int", "country": "string", "date": "string"}
    return _table(export_family(spark, data_dir), "trademark_priority", cols)


def key_clash_child_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Representative elements whose own ``trademark_id`` is kept as ``trademark_id_src``."""
    cols = {"trademark_id": "string", "representative_row": "int", "name": "string", "agent_code": "string",
            "trademark_id_src": "string"}
    return _table(export_family(spark, data_dir), "trademark_representative", cols)


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the non-empty tables shredding produces (clashing names raise)."""
    return shred_typed(spark, data_dir).select("table_name")


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: rows and non-NULL rows."""
    return profile.fill_rates(export_family(spark, data_dir))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per child table: rows whose parent key chain matches no parent row."""
    return profile.orphan_rows(export_family(spark, data_dir))


def shred_surrogate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every child row's deterministic ``row_id`` and its parent's ``pid``."""
    family = export_family(spark, data_dir)
    parts = []
    for name, df in family.tables.items():
        t = family.plan.tables[name]
        if t.parent is None:
            continue
        linked = with_surrogate_links(df, family.plan, t)
        parts.append(linked.select(F.lit(name).alias("table_name"), "row_id", "pid"))
    return union_all(parts)


def shred_surrogate_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every table, linked to its parent by ``row_id`` and ``pid`` within its export line.

    :func:`shredkit.operators.shred.linked_tables` gives the same rows table by table.
    """
    docs = export_docs(spark, data_dir)
    return linked_long_form(docs, shred(docs, ROOT, KEY, typed=True).plan)


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the class elements from key, table name and position."""
    ncl = child_from_object_list(spark, data_dir)
    return ncl.select(
        "trademark_id", "ncl_row", row_id(F.col("trademark_id"), "trademark_ncl", [F.col("ncl_row")]).alias("row_id")
    )


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long form: ``table_name, record`` for every row of every table, in one pass."""
    docs = export_docs(spark, data_dir)
    family = shred(docs, ROOT, KEY, typed=True)
    return long_form(docs, family.plan)


def select_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records of ``trademark_ncl`` picked out of the long form.

    The per-table long form is a union of one projection per table, so the filter on the
    table name prunes every other table before anything is computed.
    """
    return pick(to_records(export_family(spark, data_dir)), "trademark_ncl")


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``trademark_assignee`` records back as typed columns."""
    table = long_to_table(to_records(export_family(spark, data_dir)), "trademark_assignee")
    cols = {"trademark_id": "string", "assignee_row": "int", "name": "string", "seq": "string"}
    have = set(table.columns)
    return table.select(*[(F.col(c) if c in have else F.lit(None)).cast(t).alias(c) for c, t in cols.items()])


def sql_over_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long form as SQL view ``records``, counted per table with SQL."""
    return sql(spark, union_records(spark, data_dir), RECORDS_PER_TABLE_SQL, RECORDS_VIEW)


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty records of the long form for a quick look."""
    return preview(union_records(spark, data_dir), 20)


def shred_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ans`` family's catalog."""
    return catalog(ncl_family(spark, data_dir))


def plain_root_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ans`` root table; ``class_no`` is widened to text where numbers and strings mix."""
    cols = {"ans_id": "string", "class_no": "string", "edition": "string", "lang": "string", "label": "string",
            "active": "boolean"}
    return _table(_as_text(ncl_family(spark, data_dir), "ans", ["class_no"]), "ans", cols)


def plain_terms_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positioned term objects of every class-term document."""
    family = ncl_family(spark, data_dir)
    t = family.tables["ans_terms"]
    dtype = dict(t.dtypes).get("term_id")
    term = F.col("term_id")
    if dtype == "double" or (dtype or "").startswith("decimal"):
        term_id = F.when(term == F.floor(term), term.try_cast("bigint"))
    elif dtype == "bigint":
        term_id = term
    else:
        term_id = F.lit(None).cast("bigint")
    cols = {"ans_id": "string", "terms_row": "int", "text": "string", "basic_no": "string", "status": "string"}
    base = _table(Family(family.plan, {"ans_terms": t.withColumn("__tid", term_id)}), "ans_terms",
                  {**cols, "__tid": "bigint"})
    return base.select("ans_id", "terms_row", F.col("__tid").alias("term_id"), "text", "basic_no", "status")


def plain_mixed_list_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A list mixing strings, numbers, booleans, objects and nulls: a column per kind."""
    cols = {"ans_id": "string", "aliases_row": "int", "string_field": "string", "number_field": "double",
            "boolean_field": "boolean", "k": "string"}
    return _table(ncl_family(spark, data_dir), "ans_aliases", cols)


def plain_nested_list_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner table of a plain list of lists."""
    cols = {"ans_id": "string", "grid_row": "int", "list_field_row": "int", "string_field": "string"}
    return _table(ncl_family(spark, data_dir), "ans_grid_list_field", cols)


def typed_plain_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed shredding against plain shredding of the tag-free decoding, table by table.

    Both families are produced as one-pass long forms; records are JSON objects of a
    row's non-NULL columns in the same column order, so equal rows give equal records.
    Rows are compared as bags: each side's records are counted per (table, record) in one
    grouped aggregation, and the leftovers are the mismatches.
    """
    docs = export_docs(spark, data_dir)
    typed = shred(docs, ROOT, KEY, typed=True)
    decoded = decode_documents(docs, typed.shape, numbers="string", keep=["root_key"])
    plain_docs = decoded.select("root_key", F.parse_json("doc").alias("doc")).persist()
    plain = shred(plain_docs, ROOT, KEY, typed=False)
    rows = long_form(docs, typed.plan).withColumn("side", F.lit("a")).unionByName(
        long_form(plain_docs, plain.plan).withColumn("side", F.lit("b"))
    )
    per_record = rows.groupBy("table_name", F.sha2("record", 256).alias("sig")).agg(
        F.count_if(F.col("side") == "a").alias("a"), F.count_if(F.col("side") == "b").alias("b")
    )
    return per_record.groupBy("table_name").agg(
        F.sum("a").cast("bigint").alias("typed_rows"),
        F.sum("b").cast("bigint").alias("plain_rows"),
        F.sum(F.abs(F.col("a") - F.col("b"))).cast("bigint").alias("mismatches"),
    )


def reconstruct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested documents rebuilt from the shredded family, one per right export line."""
    family = export_family(spark, data_dir, extra=["line_id"])
    return reconstruct(family, "line_id")
