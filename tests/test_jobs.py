"""End-to-end jobs on small documents invented here."""

import json
from collections import Counter

from conftest import enveloped
from pyspark.sql import functions as F

from shredkit.jobs import shred_job
from shredkit.operators.encode import typed_text
from shredkit.operators.long_form import linked_long_form
from shredkit.operators.shred import linked_tables, shred
from shredkit.queries import jobs
from shredkit.sources.lines import parse_lines, right_documents

DOCS = [
    '{"id":{"s":"a"},"size":{"n":"5"},"tags":{"l":[{"s":"x"},{"s":"y"}]},"who":{"m":{"row_id":{"s":"own"},"at":{"l":[{"m":{"c":{"s":"1"}}}]}}}}',
    '{"id":{"s":"a"},"size":{"n":"5"},"tags":{"l":[{"s":"x"},{"s":"y"}]}}',
    '{"id":{"s":"b"},"who":{"l":[{"m":{"at":{"l":[{"m":{"c":{"s":"2"}}},{"m":{}}]}}},{"m":{"pid":{"s":"p"}}}]},"grid":{"l":[{"l":[{"s":"z"}]}]}}',
]


def test_text_files_become_one_folder_per_table(spark, out_dir):
    lines = [enveloped(d) for d in DOCS] + ["", "   ", "too short", enveloped("{broken")]
    for i, part in enumerate((lines[:3], lines[3:])):
        spark.createDataFrame([(x,) for x in part], "value string").coalesce(1).write.text(f"{out_dir}/in/{i}")
    for partitions in (None, 8):
        out = f"{out_dir}/out-{partitions}"
        report = shred_job.run(spark, f"{out_dir}/in/*", "t", "id", out, partitions=partitions)
        assert (report.total, report.right_lines, report.wrong_lines, report.blank_lines) == (7, 3, 2, 2)
        assert report.tables == {"t": 3, "t_tags": 4, "t_who": 3, "t_who_at": 3, "t_grid": 1, "t_grid_list_field": 1}
        for name, rows in report.tables.items():
            assert len(spark.read.text(f"{out}/{name}").collect()) == rows
        tags = Counter(r.value for r in spark.read.text(f"{out}/t_tags").collect())
        assert tags == {'{"id":"a","tags_row":0,"string_field":"x"}': 2, '{"id":"a","tags_row":1,"string_field":"y"}': 2}


def test_surrogate_tables_link_every_row_to_its_parent(spark):
    rows = spark.createDataFrame([(i, enveloped(d)) for i, d in enumerate(DOCS)], "line_id bigint, value string")
    docs = right_documents(parse_lines(rows, "id"))
    family = shred(docs, "t", "id")
    found = linked_long_form(docs, family.plan).collect()
    assert Counter(r.table_name for r in found) == {n: df.count() for n, df in family.tables.items()}
    for line in range(len(DOCS)):
        own = [r for r in found if r.line_id == line]
        root = [r for r in own if r.table_name == "t"]
        ids = Counter(r.row_id for r in own if r.row_id)
        assert len(root) == 1 and root[0].row_id is None and root[0].pid is None and set(ids.values()) <= {1}
        assert all(r.pid in ids or r.pid == json.loads(root[0].record)["id"] for r in own if r.row_id)
    records = [json.loads(r.record) for r in found]
    assert not any(k.endswith("_row") for r in records for k in r)
    assert [r["row_id_src"] for r in records if "row_id_src" in r] == ["own"] and [r["pid_src"] for r in records if "pid_src" in r] == ["p"]
    single = []
    for name, df in linked_tables(docs, family.plan).items():
        for r in df.collect():
            row = r.asDict()
            links = row.pop("line_id"), name, row.pop("row_id"), row.pop("pid")
            single.append((*links, json.dumps({k: v for k, v in row.items() if v is not None}, sort_keys=True)))
    assert Counter(single) == Counter((r.line_id, r.table_name, r.row_id, r.pid, json.dumps(json.loads(r.record), sort_keys=True)) for r in found)


def tagged(value):
    if isinstance(value, dict):
        return {"m": {k: tagged(v) for k, v in value.items()}}
    if isinstance(value, list):
        return {"l": [tagged(v) for v in value]}
    if value is None:
        return {"null": True}
    if isinstance(value, bool):
        return {"bool": value}
    return {"s": value} if isinstance(value, str) else {"n": str(value)}


def test_plain_documents_are_tagged_at_every_depth(spark):
    docs = [
        {"a": [1, None, [], {}, [["deep", {"x": {"y": [False]}}]]], "s": {}, 'quo"te\\ é': 'li\n"ne"', "n": -12345678901234567890.125},
        {},
        {"only": "text"},
    ]
    rows = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "i int, t string")
    rows = rows.select("i", F.parse_json("t").alias("doc"))
    found = {r.i: json.loads(r.out) for r in rows.select("i", typed_text("doc", 7).alias("out")).collect()}
    number = found[0].pop("n")["n"]
    assert float(number) == docs[0].pop("n")
    assert found == {i: tagged(d)["m"] for i, d in enumerate(docs)}


def test_encoded_export_is_read_by_the_typed_jobs(spark, small_dir, out_dir):
    encoded = jobs.encode_typed_export_job(spark, small_dir, out_dir)
    source = {r.line_id: json.loads(r.value) for r in spark.read.parquet(f"{small_dir}/ncl_docs.parquet").join(encoded, "line_id").collect()}
    assert source and {r.line_id: json.loads(r.doc) for r in encoded.collect()} == {i: tagged(d)["m"] for i, d in source.items()}
    lines = parse_lines(spark.read.text(f"{out_dir}/lines"), "ans_id")
    assert right_documents(lines).count() == len(source)
