"""Whole jobs and reports over the small export, compared with plain Python over the same lines."""

import json
import re
from collections import Counter, defaultdict

import pytest
from brute_force_shredder import classify_typed, parse_object, scalar_text, shred_doc, typed_value
from test_documents import as_plain, norm, ref_object, table_of

from shredkit.queries import changes, jobs, shapes


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/tm_export.parquet").collect()


@pytest.fixture(scope="module")
def right(lines):
    """``line_id: (document, key)`` of every right line."""
    found = {r.line_id: classify_typed(r.value) for r in lines}
    return {i: got for i, (status, got) in found.items() if status == "right"}


@pytest.fixture(scope="module")
def newest(lines, right):
    """``key: document`` of the newest version of each trademark."""
    best = {}
    for r in lines:
        if r.line_id in right:
            doc, key = right[r.line_id]
            text = scalar_text(typed_value(doc.get("version"))[1]) if "version" in doc else ""
            rank = int(text) if re.fullmatch("[0-9]+", str(text)) else -1
            best[key] = max(best.get(key, (-2,)), (rank, r.exported_at, r.line_id))
    return {key: right[b[2]][0] for key, b in best.items()}


def items(w, kind="object"):
    """The elements of a typed list that are of one kind."""
    own, elements = typed_value(w)
    return [p for k, p in map(typed_value, elements if own == "list" else []) if k == kind]


def class_of(ncl):
    text = str(typed_value(ncl.get("code"))[1]).strip()
    return int(text) if re.fullmatch("[0-9]+", text) and 1 <= int(text) <= 45 else None


def counted(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_every_output_format_holds_all_rows(spark, small_dir, out_dir, lines, right):
    expected = Counter()
    for doc, key in right.values():
        expected.update({name: len(rows) for name, rows in shred_doc(doc, key, "trademark", "trademark_id").items()})
    expected = {name: n for name, n in expected.items() if n}
    for fmt in ("json", "csv"):
        assert jobs.shred_export_job(spark, small_dir, fmt, f"{out_dir}/{fmt}").tables == expected
    assert {n: spark.read.json(f"{out_dir}/json/{n}").count() for n in expected} == expected
    assert counted(jobs.shred_long_form_parquet_job(spark, small_dir, f"{out_dir}/parquet")) == expected
    written, counters = jobs.multiplexed_text_job(spark, small_dir, f"{out_dir}/text")
    assert counted(written) == expected
    assert counters == {"success": len(right), "failure": len(lines) - len(right)}


def test_decoded_documents_and_named_parts(spark, small_dir, out_dir, right):
    decoded = {r.line_id: norm(as_plain(r.doc)) for r in jobs.decode_export_job(spark, small_dir, out_dir).collect()}
    expected, parts = {}, Counter(main=len(right), trademark_source_id=0)
    for i, (doc, key) in right.items():
        kind, country = typed_value(doc.get("country"))
        rowid = scalar_text(country) if kind in ("string", "number", "boolean") else None
        expected[i] = norm(ref_object(doc, True, (key, "trademark", rowid), (), ()))
        parts["trademark_source_id"] += typed_value(doc.get("trademark_source_id"))[0] == "object"
        for name in ("assignee", "correspondence", "localNcl", "ncl", "representative", "uscl", "vcl"):
            parts[name] += len(items(doc.get(name)))
    assert decoded == expected
    assert spark.read.text(f"{out_dir}/documents").count() == len(right)
    assert counted(jobs.split_named_job(spark, small_dir, f"{out_dir}/parts")) == dict(parts)
    assert {n: spark.read.text(f"{out_dir}/parts/{n}").count() for n in parts} == dict(parts)


def test_list_lengths(spark, small_dir, right):
    lengths = defaultdict(list)

    def visit(w, path):
        kind, payload = typed_value(w)
        if kind == "object":
            for k, v in payload.items():
                visit(v, (*path, k))
        elif kind == "list":
            lengths[table_of("trademark", (*path, "*"))].append(len(payload))
            for e in payload:
                visit(e, (*path, "*"))

    for doc, _ in right.values():
        for k, v in doc.items():
            visit(v, (k,))
    expected = {(name, len(n), n.count(0), sum(n), max(n)) for name, n in lengths.items()}
    assert {tuple(r) for r in shapes.list_length_stats(spark, small_dir).collect()} == expected


def test_classes_and_unlisted_terms_of_current_trademarks(spark, small_dir, newest):
    classes = {r.class_no: (r.kind, r.heading) for r in spark.read.parquet(f"{small_dir}/nice_classes.parquet").collect()}
    by_office, users, listed = defaultdict(set), defaultdict(set), set()
    for r in spark.read.parquet(f"{small_dir}/ncl_docs.parquet").collect():
        doc = json.loads(r.value) if parse_object(r.value) else {}
        for term in doc.get("terms") or []:
            if doc.get("ans_id") is not None and isinstance(term, dict) and isinstance(term.get("text"), str):
                listed.add((str(doc.get("class_no")), " ".join(term["text"].split()).lower()))
    for key, doc in newest.items():
        for ncl in items(doc.get("ncl")):
            number = class_of(ncl)
            if number:
                by_office[typed_value(doc.get("country"))[1], number].add(key)
                for term in items(ncl.get("terms"), "string"):
                    users[number, " ".join(term.split()).lower()].add(key)
    found = {tuple(r) for r in changes.class_counts_by_office(spark, small_dir).collect()}
    assert found == {(office, n, *classes[n], len(keys)) for (office, n), keys in by_office.items()}
    found = {tuple(r) for r in changes.unlisted_goods_terms(spark, small_dir).collect()}
    assert found == {(n, term, len(keys)) for (n, term), keys in users.items() if (str(n), term) not in listed}
