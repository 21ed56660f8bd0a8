"""Exactly-once micro-batch commits for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch after a failure with the same batch id.  Each
batch writes its outputs into a staging folder and publishes them under
``<out>/<name>/batch=<id>`` by a rename; a replayed batch finds its folder published
and writes nothing, so a restart neither loses nor repeats rows.  Versioned state (a
snapshot or running counts) is published the same way, one version per batch, and read
back as the highest committed version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shredkit.sinks.files import StagedOutput, _fs, _rename, exists


def batch_path(out: str, name: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{name}/batch={batch_id:012d}"


def committed(spark: SparkSession, out: str, name: str, batch_id: int) -> bool:
    return exists(spark, batch_path(out, name, batch_id))


def commit_batch(outputs: dict[str, DataFrame], out: str, batch_id: int) -> None:
    """Write every output of one batch, then publish them together (skip if done)."""
    if not outputs:
        return
    spark = next(iter(outputs.values())).sparkSession
    names = [n for n in outputs if not committed(spark, out, n, batch_id)]
    if not names:
        return
    staged = StagedOutput(spark, f"{out.rstrip('/')}/_batches", run_id=f"batch-{batch_id:012d}-{_token()}")
    for name in names:
        outputs[name].write.mode("errorifexists").parquet(staged.staged(name))
    for name in names:
        _rename(spark, staged.staged(name), batch_path(out, name, batch_id))


def latest_version(spark: SparkSession, out: str, name: str) -> str | None:
    """The folder of the highest committed batch of ``name``, or None."""
    fs, p = _fs(spark, f"{out.rstrip('/')}/{name}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("batch="))
    return f"{out.rstrip('/')}/{name}/{names[-1]}" if names else None


def _token() -> str:
    return uuid.uuid4().hex[:8]
