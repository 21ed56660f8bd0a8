import datetime as dt
import json

from pyspark.sql import functions as F

from shredkit.operators.shred import shred
from shredkit.streaming import exports

EVENTS = "event_id bigint, trademark_id string, op string, event_time timestamp, arrival_time timestamp, new_image string"


def _event(number, key, op, minute, image=None):
    time = dt.datetime(2024, 1, 1, 0, minute)
    return number, key, op, time, time, image


# a feed made up for the test: a late event, a redelivered one, a removal and an image that is not JSON
FEED = [
    [_event(1, "a", "INSERT", 1, '{"x":1}'), _event(2, "b", "INSERT", 2, '{"x":2}'), _event(5, "a", "MODIFY", 5, '{"x":5}')],
    [_event(3, "a", "MODIFY", 3, '{"x":3}'), _event(2, "b", "INSERT", 2, '{"x":2}'), _event(6, "c", "INSERT", 6, '{"x":6}')],
    [_event(7, "b", "REMOVE", 7), _event(8, "c", "MODIFY", 8, "{broken")],
]


def _run(spark, start, source, batches, schema):
    """Write each list of batches and let a newly started query read it."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{source}/part-{i}")
        query = start(f"{source}/part-*")
        query.processAllAvailable()
        query.stop()


def test_line_counts_stream_adds_up_over_restarts(spark, out_dir):
    kind = "line_id bigint, export_file string, line_no int, exported_at timestamp, value string"
    right = "#" * 32 + '{"trademark_id":{"s":"a"}}' + "###"
    time = dt.datetime(2024, 1, 1)
    batches = [
        [(1, "f", 1, time, right), (2, "f", 2, time, "no document"), (3, "g", 1, time, right)],
        [(4, "f", 3, time, right), (5, "f", 4, time, "")],
    ]
    schema = spark.createDataFrame([], kind).schema
    _run(spark, lambda src: exports.line_counts_stream(spark, src, schema, f"{out_dir}/out", f"{out_dir}/state"), f"{out_dir}/in", batches, kind)
    rows = {r.export_file: r for r in exports.read_line_counts(spark, f"{out_dir}/out").collect()}
    counts = {name: (r.total, r.right_lines, r.wrong_lines, r.blank_lines) for name, r in rows.items()}
    assert counts == {"f": (4, 2, 1, 1), "g": (1, 1, 0, 0)}


LINE = "line_id bigint, export_file string, line_no int, exported_at timestamp, value string"


def _bags(tables):
    """Rows of every table without their NULL columns."""
    bags = {n: sorted(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in df.collect()) for n, df in tables.items()}
    return {n: rows for n, rows in bags.items() if rows}


def _shredded(spark, texts):
    docs = spark.createDataFrame([(json.loads(t)["trademark_id"]["s"], t) for t in texts], "k string, t string")
    return _bags(shred(docs.select("k", F.parse_json("t").alias("doc")), "trademark", "trademark_id", key_col="k").tables)
