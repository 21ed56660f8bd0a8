"""Queries that decode, annotate and split the typed export documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators import documents as docops
from shredkit.operators import profile
from shredkit.queries.common import ROOT, export_docs, export_shape, union_all

ROWID_FIELD = "country"
NAMED_LISTS = ["assignee", "correspondence", "localNcl", "ncl", "representative", "uscl", "vcl"]
NAMED_OBJECTS = ["trademark_source_id"]


def _docs_and_shape(spark: SparkSession, data_dir: str):
    docs = export_docs(spark, data_dir)
    return docs, export_shape(docs)


def decode_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each right document as plain nested JSON, quoted numbers as numbers."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.decode_documents(docs, shape, numbers="number", keep=["line_id"])


def decode_typed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each right document with tags removed and quoted numbers kept as text."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.decode_documents(docs, shape, numbers="string", keep=["line_id"])


def normalize_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top level of each document flattened to plain strings and numbers."""
    docs = export_docs(spark, data_dir, persist=False)
    return docops.normalize_flat(docs, keep=["line_id"])


def annotate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded documents with ``uuid`` and ``rowid`` on every object below the root."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.decode_documents(
        docs, shape, numbers="number", keep=["line_id"], annotate=True, root=ROOT, rowid_field=ROWID_FIELD
    )


def get_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded ``assignee`` list of each document (NULL when absent or not a list)."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.get_field(docs, shape, "assignee", "list", keep=["line_id"])


def get_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded ``trademark_source_id`` object of each document."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.get_field(docs, shape, "trademark_source_id", "object", keep=["line_id"])


def explode_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per object element of each document's ``assignee`` list."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.explode_objects(docs, shape, "assignee", keep=["line_id"])


def lists_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated documents whose root lists of objects are replaced by the objects' ids."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.annotated_root(
        docs, shape, ROOT, rowid_field=ROWID_FIELD, keep=["line_id"], replace_lists=True
    )


def objects_to_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated documents whose root objects are replaced by their ids."""
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.annotated_root(
        docs, shape, ROOT, rowid_field=ROWID_FIELD, keep=["line_id"], replace_objects=True
    )


def object_to_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of each document's ``trademark_source_id`` object."""
    docs = export_docs(spark, data_dir, persist=False)
    return docops.object_id(docs, ROOT, "trademark_source_id", keep=["line_id"])


def split_named_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    docs, shape = _docs_and_shape(spark, data_dir)
    return docops.split_named(docs, shape, ROOT, NAMED_LISTS, NAMED_OBJECTS, rowid_field=ROWID_FIELD)


def split_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named lists and the source object as their own tables, plus ``main`` with ids."""
    outputs = split_named_outputs(spark, data_dir)
    return union_all([df.select(F.lit(name).alias("table_name"), "record") for name, df in outputs.items()])


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trademark versions exported with different content.

    Documents are compared after removing tags (numbers kept as text) and printing the
    VARIANT, whose object keys are sorted, so envelope, field order and white space do
    not matter; they are counted by digest in one grouped aggregation.
    """
    docs, shape = _docs_and_shape(spark, data_dir)
    versioned = docs.withColumn("version", profile.root_text(F.col("doc"), "version")).where(
        F.col("version").isNotNull()
    )
    decoded = docops.decode_documents(versioned, shape, numbers="string", keep=["root_key", "version"])
    canonical = F.sha2(F.to_json(F.parse_json("doc")), 256)
    return (
        decoded.groupBy(F.col("root_key").alias("trademark_id"), "version")
        .agg(F.count_distinct(canonical).alias("documents"))
        .where(F.col("documents") > 1)
    )


def record_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported version of each trademark in version order, with the root fields that changed.

    Lines of one trademark whose documents are equal once tags are removed are one version,
    which its earliest line stands for; ``exports`` counts its lines.  Versions without an integer number come first.
    """
    docs, shape = _docs_and_shape(spark, data_dir)
    docs = docs.withColumn("version", profile.integer_value(profile.root_text(F.col("doc"), "version")))
    kept = ["root_key", "version", "line_id", "exported_at"]
    decoded = docops.decode_documents(docs, shape, numbers="string", keep=kept)
    return profile.version_history(decoded.withColumnRenamed("root_key", "trademark_id"), "trademark_id")
