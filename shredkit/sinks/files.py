"""File sinks for table families, long forms and documents.

Writes are staged: each run writes into ``<out>/_runs/<run_id>/staged`` and only then
publishes every table folder to ``<out>/<table_name>`` by renames.  A run that stops
before publishing leaves nothing at the final paths, so a rerun never adds to a partial
folder; a rerun that finds an earlier table folder moves it into its own
``_runs/<run_id>/replaced`` folder rather than deleting it.  Nothing outside the output
folder is touched.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

FORMATS = ("json", "csv")
RUNS = "_runs"

# Options that let CSV text survive a read-back unchanged: doubled quotes, no trimming,
# NULL as an empty field and the empty string as a quoted empty field.
CSV_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
# Reading back: an unquoted empty field is NULL and a quoted one the empty string.  The
# reader turns fields equal to ``nullValue`` into NULL as well, so reading uses a marker
# no text field holds; unquoted empty fields are NULL regardless.
CSV_NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = {
    **CSV_OPTIONS, "nullValue": CSV_NULL_MARKER, "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"
}

_UNSAFE = re.compile(r"[^A-Za-z0-9._-]")


def folder_name(table_name: str) -> str:
    """A table name made safe as a folder name (``%XX`` for other characters)."""
    return _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m.group().encode("utf-8")), table_name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")


class StagedOutput:
    """One run's staging folder under ``out`` and the publish step."""

    def __init__(self, spark: SparkSession, out: str, run_id: str | None = None):
        self.spark = spark
        self.out = out.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex
        self.base = f"{self.out}/{RUNS}/{self.run_id}"

    def staged(self, name: str) -> str:
        return f"{self.base}/staged/{folder_name(name)}"

    def final(self, name: str) -> str:
        return f"{self.out}/{folder_name(name)}"

    def publish(self, names: list[str]) -> dict[str, str]:
        paths = {}
        for name in names:
            final = self.final(name)
            if exists(self.spark, final):
                _rename(self.spark, final, f"{self.base}/replaced/{folder_name(name)}")
            _rename(self.spark, self.staged(name), final)
            paths[name] = final
        return paths


def _writer(df: DataFrame, fmt: str):
    if fmt == "json":
        return lambda path: df.write.mode("errorifexists").json(path)
    if fmt == "csv":
        ordered = df.select(*sorted(df.columns))
        return lambda path: ordered.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    raise ValueError(f"unknown output format {fmt!r}; use one of {FORMATS}")


def check_format(fmt: str) -> None:
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; use one of {FORMATS}")


def write_tables(
    tables: dict[str, DataFrame], out: str, fmt: str = "json", run_id: str | None = None
) -> dict[str, int]:
    """Write each non-empty table to ``<out>/<table_name>``; returns rows per written table.

    JSON records hold a row's non-NULL columns.  CSV has no header and columns in name
    order.  Row counts are observed during the write, so no table is read twice; a table
    that turns out empty is not published.
    """
    check_format(fmt)
    if not tables:
        return {}
    spark = next(iter(tables.values())).sparkSession
    staged = StagedOutput(spark, out, run_id)
    counts: dict[str, int] = {}
    for name, df in tables.items():
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        _writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), fmt)(staged.staged(name))
        counts[name] = int(obs.get["rows"])
    written = {n: c for n, c in counts.items() if c > 0}
    staged.publish(list(written))
    return written


def write_json_tables_one_pass(records: DataFrame, out: str, tables: list[str], run_id: str | None = None) -> dict[str, int]:
    """Write a long form as one JSON-lines folder per table, ``<out>/<table_name>``.

    The records are written in a single partitioned job (no table is computed alone), which also
    counts the rows of each of ``tables``; then each table's partition folder is published by rename.
    """
    spark = records.sparkSession
    staged = StagedOutput(spark, out, run_id)
    path = f"{staged.base}/partitioned"
    seen = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    counts = [F.count_if(F.col("table_name") == name).alias(f"t{i}") for i, name in enumerate(tables)]
    counted = records.select("table_name", "record").observe(seen, *counts)
    counted.write.mode("errorifexists").partitionBy("table_name").text(path)
    rows = {name: seen.get[f"t{i}"] for i, name in enumerate(tables)}
    fs, p = _fs(spark, path)
    for status in fs.listStatus(p):
        part = status.getPath().getName()
        if part.startswith("table_name="):
            _rename(spark, f"{path}/{part}", staged.staged(unquote(part[len("table_name=") :])))
    written = {name: n for name, n in rows.items() if n}
    staged.publish(list(written))
    return written


def read_csv_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a header-less CSV table folder with the columns of ``schema`` in order."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_records(records: DataFrame, out: str, fmt: str = "text", run_id: str | None = None) -> str:
    """Write a long form in one pass, one ``table_name=<t>`` folder per table.

    ``text`` lines are ``table<TAB>record``; ``parquet`` keeps both columns (the table
    name as the partition column).
    """
    spark = records.sparkSession
    staged = StagedOutput(spark, out, run_id)
    path = staged.staged("records")
    if fmt == "text":
        lines = records.select("table_name", F.concat_ws("\t", "table_name", "record").alias("value"))
        lines.write.mode("errorifexists").partitionBy("table_name").text(path)
    elif fmt == "parquet":
        records.write.mode("errorifexists").partitionBy("table_name").parquet(path)
    else:
        raise ValueError(f"unknown long-form format {fmt!r}")
    return staged.publish(["records"])["records"]


def write_text(df: DataFrame, column: str, out: str, name: str, run_id: str | None = None) -> str:
    """Write one string column as text lines to ``<out>/<name>``."""
    spark = df.sparkSession
    staged = StagedOutput(spark, out, run_id)
    df.select(column).write.mode("errorifexists").text(staged.staged(name))
    return staged.publish([name])[name]


def write_text_outputs(outputs: dict[str, DataFrame], column: str, out: str, run_id: str | None = None) -> dict[str, int]:
    """Write several one-column outputs as text folders, empty ones included."""
    if not outputs:
        return {}
    spark = next(iter(outputs.values())).sparkSession
    staged = StagedOutput(spark, out, run_id)
    counts = {}
    for name, df in outputs.items():
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.select(column).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").text(
            staged.staged(name)
        )
        counts[name] = int(obs.get["rows"])
    staged.publish(list(outputs))
    return counts


def write_rejected(rejected: DataFrame, out: str) -> DataFrame:
    """Write rejected lines with their reasons as Parquet and read them back."""
    spark = rejected.sparkSession
    staged = StagedOutput(spark, out)
    rejected.write.mode("errorifexists").parquet(staged.staged("rejected"))
    path = staged.publish(["rejected"])["rejected"]
    return spark.read.parquet(path)
