"""Queries about the shape of the export documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shredkit.operators import profile
from shredkit.plans.shape import schema_rows
from shredkit.queries.common import ROOT, export_docs, export_shape


def discover_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document path with every kind of value it holds and how often."""
    shape = export_shape(export_docs(spark, data_dir))
    return schema_rows(shape.to_df(spark))


def mixed_kind_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths holding values of two or more kinds, with the kinds sorted."""
    return profile.mixed_kind_paths(discover_schema(spark, data_dir))


def list_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list table: how many lists, how many empty, total and largest length."""
    shape = export_shape(export_docs(spark, data_dir))
    return profile.list_length_stats(shape, ROOT, spark)


def schema_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first export file (by time, then name) holding each (path, kind)."""
    docs = export_docs(spark, data_dir)
    depth = profile.shape_depth(export_shape(docs))
    return profile.first_seen(docs, True, depth, ["exported_at", "export_file"], "export_file")

