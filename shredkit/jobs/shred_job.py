"""The end-to-end shredding job: read, validate, count, shred, write, report.

Use :func:`run` from Python, or the command line::

    python -m shredkit.jobs.shred_job SOURCE TABLE KEY OUT [--plain] [--format csv]
        [--partitions N] [--parquet-column value]

Lines are parsed once and persisted; the counts, the shape discovery and the writes reuse
them.  JSON output is written in one partitioned pass over the documents (every table's
records come from one generator per document); CSV output, which needs each table's
typed columns, is written table by table.  No write shuffles.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators.shred import Family, shred
from shredkit.operators.long_form import long_form
from shredkit.sinks.files import check_format, write_json_tables_one_pass, write_tables
from shredkit.sources.lines import line_counts, parse_lines, read_lines, right_documents


@dataclass
class JobReport:
    total: int
    right_lines: int
    wrong_lines: int
    blank_lines: int
    tables: dict[str, int] = field(default_factory=dict)
    family: Family | None = None

    def tables_df(self, spark: SparkSession) -> DataFrame:
        rows = sorted(self.tables.items())
        return spark.createDataFrame(rows, "table_name string, row_count bigint")


def run_lines(
    lines: DataFrame,
    table: str,
    key: str,
    out: str,
    typed: bool = True,
    fmt: str = "json",
    partitions: int | None = None,
    value_col: str = "value",
    lowercase: bool = False,
) -> JobReport:
    """Shred a DataFrame of raw lines into ``<out>/<table_name>`` folders."""
    check_format(fmt)
    if partitions:
        lines = lines.repartition(partitions)
    parsed = parse_lines(lines, key, typed=typed, value_col=value_col, lowercase=lowercase)
    parsed = parsed.select("status", "root_key", "doc").persist(StorageLevel.MEMORY_AND_DISK)
    counts = line_counts(parsed).collect()[0]
    docs = right_documents(parsed)
    family = shred(docs, table, key, typed=typed)
    if fmt == "json":
        written = write_json_tables_one_pass(long_form(docs, family.plan), out, family.names())
    else:
        written = write_tables(family.tables, out, fmt)
    return JobReport(
        counts["total"], counts["right_lines"], counts["wrong_lines"], counts["blank_lines"], written, family
    )


def run(
    spark: SparkSession,
    source: str,
    table: str,
    key: str,
    out: str,
    typed: bool = True,
    fmt: str = "json",
    partitions: int | None = None,
    parquet_column: str | None = None,
) -> JobReport:
    """Read ``source`` (text files, or a Parquet column of lines) and run the job."""
    check_format(fmt)
    if parquet_column:
        lines = spark.read.parquet(source).select(F.col(parquet_column).alias("value"))
    else:
        lines = read_lines(spark, source)
    return run_lines(lines, table, key, out, typed=typed, fmt=fmt, partitions=partitions)


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description="Shred JSON lines into one folder per table.")
    ap.add_argument("source")
    ap.add_argument("table")
    ap.add_argument("key")
    ap.add_argument("out")
    ap.add_argument("--plain", action="store_true", help="plain JSON instead of typed export lines")
    ap.add_argument("--format", default="json", choices=["json", "csv"])
    ap.add_argument("--partitions", type=int, default=None)
    ap.add_argument("--parquet-column", default=None, help="read lines from this column of Parquet files")
    args = ap.parse_args(argv)
    from shredkit.session import local_session

    spark = SparkSession.getActiveSession() or local_session()
    report = run(
        spark, args.source, args.table, args.key, args.out, typed=not args.plain, fmt=args.format,
        partitions=args.partitions, parquet_column=args.parquet_column,
    )
    print(f"total={report.total} right={report.right_lines} wrong={report.wrong_lines} blank={report.blank_lines}")
    for name, rows in sorted(report.tables.items()):
        print(f"{name}\t{rows}")


if __name__ == "__main__":
    main()
