"""End-to-end jobs over the export tables: each writes its outputs and reports them.

Outputs go to a new folder under the session's checkpoint folder unless ``out`` is given.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shredkit.jobs.shred_job import JobReport, run_lines
from shredkit.operators import documents as docops
from shredkit.operators.encode import typed_text
from shredkit.operators.long_form import long_form
from shredkit.operators.profile import shape_depth
from shredkit.operators.records import cluster_by_table, preview, register
from shredkit.operators.shred import shred
from shredkit.plans.shape import discover_shape
from shredkit.queries.common import (
    EXPORT,
    KEY,
    NCL_DOCS,
    PLAIN_KEY,
    PLAIN_ROOT,
    ROOT,
    export_docs,
    export_shape,
    ncl_docs,
    parsed_export,
    table,
)
from shredkit.queries.documents import NAMED_LISTS, NAMED_OBJECTS, ROWID_FIELD, split_named_outputs
from shredkit.session import work_dir
from shredkit.sinks.files import write_records, write_text, write_text_outputs
from shredkit.sources.lines import TYPED_PREFIX, TYPED_SUFFIX, line_counts, right_documents

LONG_FORM_VIEW = "records"
LONG_FORM_COUNTS_SQL = f"SELECT table_name, COUNT(*) AS row_count FROM {LONG_FORM_VIEW} GROUP BY table_name"


def _report(spark: SparkSession, report: JobReport) -> DataFrame:
    return report.tables_df(spark)


def shred_export_job(spark: SparkSession, data_dir: str, fmt: str, out: str | None = None) -> JobReport:
    """Shred the typed export into ``<out>/<table_name>`` folders in ``fmt``."""
    src = table(spark, data_dir, EXPORT).select("value")
    return run_lines(src, ROOT, KEY, out or work_dir(spark, f"shred-{fmt}"), typed=True, fmt=fmt)


def shred_typed_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export job with JSON-lines output: rows written per table."""
    return _report(spark, shred_export_job(spark, data_dir, "json"))


def shred_typed_export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed export job with header-less CSV output, columns in name order."""
    return _report(spark, shred_export_job(spark, data_dir, "csv"))


def shred_plain_json_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The plain class-term job: the ``ans`` family written as JSON lines."""
    src = table(spark, data_dir, NCL_DOCS).select("value")
    report = run_lines(src, PLAIN_ROOT, PLAIN_KEY, out or work_dir(spark, "shred-plain"), typed=False)
    return _report(spark, report)


def multiplexed_text_job(
    spark: SparkSession, data_dir: str, out: str | None = None, fold_case: bool = False
) -> tuple[DataFrame, dict]:
    """One pass writing every table's records as ``table<TAB>record`` lines per table folder.

    Returns the lines written per table (read back from the folders) and the success and
    failure line counters.
    """
    parsed = parsed_export(spark, data_dir, lowercase=fold_case).select("status", "root_key", "doc")
    parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    counts = line_counts(parsed).collect()[0]
    docs = right_documents(parsed)
    family = shred(docs, ROOT, KEY, typed=True)
    path = write_records(cluster_by_table(long_form(docs, family.plan)), out or work_dir(spark, "multiplexed"), "text")
    written = spark.read.text(path).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    counters = {"success": counts["right_lines"], "failure": counts["total"] - counts["right_lines"]}
    return written.select(F.col("table_name").cast("string"), "row_count"), counters


def shred_multiplexed_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines written per table by the one-pass multiplexed text job."""
    return multiplexed_text_job(spark, data_dir)[0]


def shred_long_form_parquet_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The long form stored as Parquet partitioned by table, read back and counted with SQL."""
    docs = export_docs(spark, data_dir)
    family = shred(docs, ROOT, KEY, typed=True)
    path = write_records(cluster_by_table(long_form(docs, family.plan)), out or work_dir(spark, "long-form"), "parquet")
    stored = spark.read.parquet(path).select(F.col("table_name").cast("string"), "record")
    register(stored, LONG_FORM_VIEW)
    preview(stored, 20).collect()
    return spark.sql(LONG_FORM_COUNTS_SQL)


def decode_export_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Decoded, annotated documents written as JSON lines; returns them by line id."""
    docs = export_docs(spark, data_dir)
    decoded = docops.decode_documents(
        docs, export_shape(docs), numbers="number", keep=["line_id"], annotate=True, root=ROOT,
        rowid_field=ROWID_FIELD,
    ).persist(StorageLevel.MEMORY_AND_DISK)
    write_text(decoded, "doc", out or work_dir(spark, "decoded"), "documents")
    return decoded


def split_named_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The named lists, the source object and ``main`` written as JSON lines; rows per output."""
    outputs = split_named_outputs(spark, data_dir)
    counts = write_text_outputs(outputs, "record", out or work_dir(spark, "split-named"))
    names = NAMED_LISTS + NAMED_OBJECTS + ["main"]
    return spark.createDataFrame([(n, counts.get(n, 0)) for n in names], "table_name string, row_count bigint")


def normalize_flat_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flat documents written as JSON lines, with the number of lines read counted on the way."""
    parsed = parsed_export(spark, data_dir)
    seen = Observation("lines_read")
    observed = parsed.observe(seen, F.count(F.lit(1)).alias("lines"))
    flat = docops.normalize_flat(right_documents(observed), keep=["line_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    write_text(flat, "doc", out or work_dir(spark, "normalized"), "documents")
    if seen.get["lines"] is None:
        raise RuntimeError("the line counter was not reported")
    return flat


def encode_typed_export_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Class-term documents as type-tagged export lines, written as text that the typed jobs read."""
    docs = ncl_docs(spark, data_dir)
    shape = discover_shape(docs, typed=False, numbers="number")
    encoded = docs.select("line_id", typed_text("doc", shape_depth(shape)).alias("doc")).persist(StorageLevel.MEMORY_AND_DISK)
    lines = encoded.select(F.concat(F.lit("." * TYPED_PREFIX), "doc", F.lit("." * TYPED_SUFFIX)).alias("line"))
    write_text(lines, "line", out or work_dir(spark, "encoded"), "lines")
    return encoded
