"""Table loaders and the shared first stages of the trademark queries."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators.shred import Family, shred
from shredkit.plans.shape import Shape, discover_shape
from shredkit.sources.lines import parse_lines, right_documents

EXPORT = "tm_export"
CHANGES = "tm_changes"
NCL_DOCS = "ncl_docs"
CLASSES = "nice_classes"

ROOT = "trademark"
KEY = "trademark_id"
PLAIN_ROOT = "ans"
PLAIN_KEY = "ans_id"

DOC_COLUMNS = ["line_id", "export_file", "exported_at", "root_key", "payload", "doc"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def parsed_export(spark: SparkSession, data_dir: str, lowercase: bool = False) -> DataFrame:
    """Every export line with ``payload, doc, status, reason, root_key``."""
    return parse_lines(table(spark, data_dir, EXPORT), KEY, typed=True, lowercase=lowercase)


def export_docs(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    """Right export lines, parsed once and persisted for the stages that reuse them."""
    docs = right_documents(parsed_export(spark, data_dir)).select(*DOC_COLUMNS)
    return docs.persist(StorageLevel.MEMORY_AND_DISK) if persist else docs


def parsed_ncl(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(table(spark, data_dir, NCL_DOCS), PLAIN_KEY, typed=False)


def ncl_docs(spark: SparkSession, data_dir: str, persist: bool = True) -> DataFrame:
    docs = right_documents(parsed_ncl(spark, data_dir)).select(
        "line_id", "export_file", "exported_at", "root_key", "payload", "doc"
    )
    return docs.persist(StorageLevel.MEMORY_AND_DISK) if persist else docs


def export_shape(docs: DataFrame, numbers: str = "string") -> Shape:
    return discover_shape(docs, typed=True, numbers=numbers)


def export_family(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> Family:
    """``shred_typed``: the trademark family over right export lines (repeats kept)."""
    return shred(export_docs(spark, data_dir), ROOT, KEY, typed=True, extra=extra)


def ncl_family(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> Family:
    """``shred_plain``: the ``ans`` family over right class-term lines."""
    return shred(ncl_docs(spark, data_dir), PLAIN_ROOT, PLAIN_KEY, typed=False, extra=extra)


def union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def lit_null(dtype: str):
    return F.lit(None).cast(dtype)
