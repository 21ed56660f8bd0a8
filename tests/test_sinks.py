import json
import os

import pytest

from shredkit.sinks.files import read_csv_table, write_records, write_tables


def test_csv_round_trip_keeps_text_exactly(spark, out_dir):
    # made-up values chosen to stress CSV quoting
    rows = [
        ("1", 0, ' leading and trailing ', 'say "hi"\nnext line'),
        ("2", 1, "", "back\\slash, comma"),
        ("3", 2, None, "丰龙 é"),
        ("4", 3, '""', "\r\n"),
    ]
    df = spark.createDataFrame(rows, "k string, pos int, a string, b string")
    written = write_tables({"t": df}, out_dir, "csv")
    assert written == {"t": 4}
    back = read_csv_table(spark, os.path.join(out_dir, "t"), "a string, b string, k string, pos int")
    got = sorted((r["k"], r["pos"], r["a"], r["b"]) for r in back.collect())
    assert got == sorted(rows)


def test_json_tables_omit_nulls_and_skip_empty_tables(spark, out_dir):
    df = spark.createDataFrame([("1", None), ("2", "x")], "k string, v string")
    empty = spark.createDataFrame([], "k string")
    written = write_tables({"t": df, "e": empty}, out_dir, "json")
    assert written == {"t": 2}
    assert not os.path.exists(os.path.join(out_dir, "e"))
    recs = [json.loads(r["value"]) for r in spark.read.text(os.path.join(out_dir, "t")).collect()]
    assert sorted(recs, key=lambda r: r["k"]) == [{"k": "1"}, {"k": "2", "v": "x"}]


def test_rerun_replaces_table_folders(spark, out_dir):
    first = spark.createDataFrame([("1",), ("2",)], "k string")
    second = spark.createDataFrame([("3",)], "k string")
    write_tables({"t": first}, out_dir, "json")
    write_tables({"t": second}, out_dir, "json")
    assert [r["k"] for r in spark.read.json(os.path.join(out_dir, "t")).collect()] == ["3"]


def test_unknown_format_fails_before_writing(spark, out_dir):
    df = spark.createDataFrame([("1",)], "k string")
    with pytest.raises(ValueError):
        write_tables({"t": df}, out_dir, "xml")
    assert os.listdir(out_dir) == []


def test_long_form_partitioned_text(spark, out_dir):
    recs = spark.createDataFrame([("a", '{"x":1}'), ("a", '{"x":2}'), ("b", "{}")], "table_name string, record string")
    path = write_records(recs, out_dir, "text")
    back = spark.read.text(path)
    got = sorted((r["table_name"], r["value"]) for r in back.collect())
    assert got == [("a", 'a\t{"x":1}'), ("a", 'a\t{"x":2}'), ("b", "b\t{}")]
