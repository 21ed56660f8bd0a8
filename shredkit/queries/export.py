"""Queries over export lines: validation, keys, counts, duplicates and cheap estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators import profile
from shredkit.operators.shred import shred
from shredkit.plans.family import known_plan
from shredkit.queries.common import KEY, NCL_DOCS, ROOT, export_docs, parsed_export, parsed_ncl, table
from shredkit.sources.lines import is_blank, line_counts, strip_envelope, with_json_object
from shredkit.sinks.files import write_rejected
from shredkit.session import work_dir

# DuckDB reference SQL over the flat table: non-blank lines repeated byte for byte.
EXACT_DUPLICATE_LINES_SQL = """
SELECT min(line_id) AS first_line_id, count(*) AS copies
FROM tm_export
WHERE NOT regexp_matches(value, '^[\\x00-\\x20]*$')
GROUP BY value
HAVING count(*) > 1
"""

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line labelled ``blank``, ``wrong`` or ``right``."""
    return parsed_export(spark, data_dir).select("line_id", "status")


def classify_plain_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every class-term line labelled ``blank``, ``wrong`` or ``right``."""
    return parsed_ncl(spark, data_dir).select("line_id", "status")


def scan_typed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of at least 35 code points: the payload inside the envelope and whether it is one object."""
    src = table(spark, data_dir, "tm_export")
    payload = strip_envelope(F.col("value"))
    staged = src.where(F.char_length("value") >= 35).select("line_id", payload.alias("payload"))
    checked = with_json_object(staged, "payload", "doc", "reason")
    return checked.select("line_id", "payload", F.col("reason").isNull().alias("is_object"))


def scan_plain_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank class-term lines and whether each holds exactly one JSON object."""
    src = table(spark, data_dir, NCL_DOCS).where(~is_blank(F.col("value")))
    checked = with_json_object(src.select("line_id", "value"), "value", "doc", "reason")
    return checked.select("line_id", F.col("reason").isNull().alias("is_object"))


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and key of every line after lower-casing it whole (case-insensitive mode)."""
    return parsed_export(spark, data_dir, lowercase=True).select(
        "line_id", "status", F.col("root_key").alias("trademark_id")
    )


def extract_root_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The root key of every line as text (NULL unless the line is right)."""
    return parsed_export(spark, data_dir).select("line_id", F.col("root_key").alias("trademark_id"))


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right lines only, with their file and key."""
    return export_docs(spark, data_dir, persist=False).select(
        "line_id", "export_file", F.col("root_key").alias("trademark_id")
    )


def line_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report: all, right, wrong and blank lines."""
    return line_counts(parsed_export(spark, data_dir))


def line_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per export file, to find damaged files."""
    return line_counts(parsed_export(spark, data_dir), by=["export_file"])


def quarantine_bad_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every line that is not right, with the first reason it failed, also written aside."""
    rejected = parsed_export(spark, data_dir).where(F.col("status") != "right").select(
        "line_id", "export_file", "line_no", "status", "reason", "value"
    )
    path = out or work_dir(spark, "quarantine")
    written = write_rejected(rejected, path)
    return written.select("line_id", "export_file", "line_no", "status", "reason")


def duplicate_root_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys found on more than one right line, and how many distinct payloads they carry."""
    return profile.duplicate_root_keys(export_docs(spark, data_dir, persist=False))


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank lines repeated byte for byte."""
    return profile.exact_duplicate_lines(table(spark, data_dir, "tm_export"))


def top_keys_by_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 keys with most right lines: the skew that hurts key-based merges."""
    return profile.top_keys(export_docs(spark, data_dir, persist=False), 10)


def approx_distinct_root_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct keys of right lines."""
    return profile.approx_distinct(export_docs(spark, data_dir, persist=False), rsd=0.01)


def approx_document_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload length."""
    return profile.approx_size_quantiles(export_docs(spark, data_dir, persist=False))


def approx_top_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offices holding at least 4% of right lines, with their line counts, in one pass."""
    docs = export_docs(spark, data_dir, persist=False)
    countries = docs.select(profile.root_text(F.col("doc"), "country").alias("country"))
    return profile.heavy_values(countries, "country", share=0.04)


def sample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 1% sample of right lines, independent of partitioning."""
    docs = export_docs(spark, data_dir, persist=False)
    kept = profile.sample_lines(docs, SAMPLE_FRACTION, SAMPLE_SEED)
    return kept.select("line_id", F.col("root_key").alias("trademark_id"))


def latest_export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current line of every key: highest version, then later file, then line id."""
    return profile.latest_per_key(export_docs(spark, data_dir, persist=False))


def stale_export_lines(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Right lines exported more than ``days`` days after their record last changed, and how long after.

    Lines whose ``last_modified`` is not a real UTC time written as ``2024-05-01T10:00:00Z`` are left out.
    """
    plan = known_plan(ROOT, KEY, {(): {"last_modified": "string"}})
    docs = export_docs(spark, data_dir, persist=False)
    rows = shred(docs, ROOT, KEY, typed=True, extra=["line_id", "export_file", "exported_at"], plan=plan)[ROOT]
    written = F.when(F.col("last_modified").rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"), F.col("last_modified"))
    timed = rows.withColumn("last_modified", written.try_cast("timestamp"))
    delay = F.unix_micros("exported_at") - F.unix_micros("last_modified")
    return timed.where(delay > days * 86_400_000_000).select(
        "line_id",
        "export_file",
        F.col(KEY).alias("trademark_id"),
        "last_modified",
        F.floor(delay / 1_000_000).cast("bigint").alias("delay_seconds"),
    )
