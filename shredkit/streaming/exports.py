"""Streaming over export lines: shredding, running line counts and shape tracking.

Each function starts a Structured Streaming query over a folder of Parquet files of
export lines (``line_id, export_file, exported_at, value`` ...) and returns the running
query.  Progress lives in ``checkpoint``; every output is committed once per micro-batch
(see :mod:`shredkit.streaming.batches`), so a stopped query restarted on the same
checkpoint resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shredkit.plans.shape import discover_shape, schema_rows
from shredkit.sinks.family_store import FamilyStore
from shredkit.sources.lines import line_counts, parse_lines, right_documents
from shredkit.streaming.batches import commit_batch, latest_version

COUNT_COLUMNS = ["total", "right_lines", "wrong_lines", "blank_lines"]


def read_lines_stream(spark: SparkSession, source: str, schema, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def shred_stream(
    spark: SparkSession,
    source: str,
    schema,
    out: str,
    checkpoint: str,
    root: str = "trademark",
    key: str = "trademark_id",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Shred arriving export lines, appending to the tables of the family under ``<out>/family``.

    Per batch, counts and rejected lines (with reasons) are committed, and right documents add their
    rows to every table in one new version of the family.  Tables and columns first seen late are
    real ones from then on, NULL in earlier rows, and do not depend on how lines fall into batches.
    """
    family = FamilyStore(spark, f"{out}/family", root, key)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, key, typed=True).persist()
        docs = right_documents(parsed).select(F.col("root_key").alias(key), "doc")
        if docs.limit(1).count():
            family.append(docs, label=f"batch {batch_id}")
        outputs = {
            "counts": line_counts(parsed).withColumn("batch_id", F.lit(batch_id)),
            "rejected": parsed.where(F.col("status") != "right").select(
                "line_id", "export_file", "status", "reason", "value"
            ),
        }
        commit_batch(outputs, out, batch_id)
        parsed.unpersist()

    return (
        read_lines_stream(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def shredded_table_counts(spark: SparkSession, out: str, root: str = "trademark", key: str = "trademark_id") -> DataFrame:
    """``table_name, row_count`` of everything that :func:`shred_stream` has stored."""
    return FamilyStore(spark, f"{out}/family", root, key).row_counts()


def stream_line_totals(spark: SparkSession, out: str) -> DataFrame:
    """Running right, wrong and blank counts summed over committed batches."""
    counts = spark.read.parquet(f"{out}/counts/batch=*")
    return counts.agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


def line_counts_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, key: str = "trademark_id",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Running per-file line counts, kept in Spark's state store.

    A streaming aggregation by ``export_file`` in update mode: each batch emits the
    files whose counts changed, and the batch merges them into a new committed version
    of the per-file table.
    """
    lines = read_lines_stream(spark, source, schema, files_per_batch)
    parsed = parse_lines(lines, key, typed=True)
    counts = line_counts(parsed, by=["export_file"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # used twice, and the state step must not run again
        previous = latest_version(spark, out, "by_file")
        merged = batch
        if previous is not None:
            old = spark.read.parquet(previous)
            merged = old.join(batch.select("export_file"), "export_file", "left_anti").unionByName(batch)
        commit_batch({"by_file": merged}, out, batch_id)
        batch.unpersist()

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_line_counts(spark: SparkSession, out: str) -> DataFrame:
    path = latest_version(spark, out, "by_file")
    return spark.read.parquet(path).select("export_file", *COUNT_COLUMNS)


def shape_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, key: str = "trademark_id",
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep ``(path, kind, n)`` of the right documents current as lines arrive.

    Each batch discovers its own shape and adds it to the last committed version, so a
    path or kind is visible from the batch that first brings it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = right_documents(parse_lines(batch, key, typed=True)).select("doc").persist()
        if not docs.limit(1).count():
            docs.unpersist()
            return
        found = schema_rows(discover_shape(docs, typed=True).to_df(spark))
        previous = latest_version(spark, out, "shape")
        if previous is not None:
            found = spark.read.parquet(previous).unionByName(found)
        merged = found.groupBy("path", "kind").agg(F.sum("n").cast("bigint").alias("n"))
        commit_batch({"shape": merged}, out, batch_id)
        docs.unpersist()

    return (
        read_lines_stream(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_shape(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(latest_version(spark, out, "shape"))
