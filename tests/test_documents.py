import hashlib
import json
import os
from decimal import Decimal

import pytest

from conftest import enveloped, lines_df
from brute_force_shredder import classify_typed
from shredkit.operators import documents as docops
from shredkit.plans.shape import discover_shape
from shredkit.sources.lines import parse_lines, right_documents

NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def ref_decode(w, numbers=True, ann=None, path=(), ords=()):
    """Brute-force decoding of a typed value; ``ann`` = (key, root, rowid) annotates objects."""
    import re

    if isinstance(w, dict) and len(w) == 1:
        tag, p = next(iter(w.items()))
        t = tag.lower()
        if t == "s":
            return p if isinstance(p, str) else str(p[1]) if isinstance(p, tuple) else json.dumps(p)
        if t == "n":
            text = p if isinstance(p, str) else str(p[1]) if isinstance(p, tuple) else str(p)
            return Decimal(text) if numbers and re.match(NUMBER, text) else text
        if t == "bool":
            return p
        if t == "null":
            return None
        if t == "m":
            return ref_object(p, numbers, ann, path, ords)
        if t == "l":
            return [ref_decode(e, numbers, ann, path + ("*",), ords + (i,)) for i, e in enumerate(p)]
    if isinstance(w, tuple):
        return Decimal(w[1])
    return w


def table_of(root, path):
    out, prev = [root], None
    for s in path:
        if s != "*":
            out.append(s)
        elif prev == "*":
            out.append("list_field")
        prev = s
    return "_".join(out)


def ref_object(obj, numbers, ann, path, ords):
    out = {}
    for k, v in obj.items():
        if ann and path and k in ("uuid", "rowid"):
            continue
        out[k] = ref_decode(v, numbers, ann, path + (k,), ords)
    if ann and path:
        key, root, rowid = ann
        ids = [key, table_of(root, path)] + [str(i) for i in ords]
        out["uuid"] = hashlib.md5(json.dumps(ids, ensure_ascii=False, separators=(",", ":")).encode()).hexdigest()
        out["rowid"] = rowid
    return out


def as_plain(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


def norm(v):
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, list):
        return [norm(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return Decimal(str(v))
    return v


def _docs(spark, small_dir):
    lines = spark.read.parquet(os.path.join(small_dir, "tm_export.parquet")).select("line_id", "value")
    expected = {}
    for r in lines.collect():
        status, got = classify_typed(r["value"])
        if status == "right":
            expected[r["line_id"]] = got
    docs = right_documents(parse_lines(lines, "trademark_id")).select("line_id", "root_key", "doc").persist()
    return docs, expected


def test_decode_matches_brute_force(spark, small_dir):
    docs, expected = _docs(spark, small_dir)
    shape = discover_shape(docs)
    for numbers in ("number", "string"):
        out = docops.decode_documents(docs, shape, numbers=numbers, keep=["line_id"])
        got = {r["line_id"]: norm(as_plain(r["doc"])) for r in out.collect()}
        want = {k: norm(ref_object(d, numbers == "number", None, (), ())) for k, (d, _) in expected.items()}
        assert got == want


def test_annotation_and_id_replacement(spark, small_dir):
    docs, expected = _docs(spark, small_dir)
    shape = discover_shape(docs)
    ann = docops.decode_documents(docs, shape, keep=["line_id"], annotate=True, root="trademark", rowid_field="country")
    got = {r["line_id"]: norm(as_plain(r["doc"])) for r in ann.collect()}

    def rowid(d):
        c = d.get("country")
        return ref_decode(c, False) if c is not None else None

    want = {
        k: norm(ref_object(d, True, (key, "trademark", rowid(d)), (), ())) for k, (d, key) in expected.items()
    }
    assert got == want
    lists = docops.annotated_root(docs, shape, "trademark", rowid_field="country", keep=["line_id"], replace_lists=True)
    for r in lists.collect():
        full = want[r["line_id"]]
        doc = as_plain(r["doc"])
        for k, v in full.items():
            if isinstance(v, list) and v and all(isinstance(e, dict) for e in v):
                assert doc[k] == [e["uuid"] for e in v]
            else:
                assert norm(doc[k]) == v


def test_normalize_flat_example(spark):
    doc = '{"trademark_id":{"s":"K"},"a":{"s":"x"},"b":{"n":"3.0"},"c":{"n":"2.5"},"d":{"l":[]},"e":"raw","f":{"bool":true}}'
    parsed = parse_lines(lines_df(spark, [enveloped(doc)]), "trademark_id")
    out = docops.normalize_flat(right_documents(parsed)).collect()[0]["doc"]
    assert json.loads(out) == {"trademark_id": "K", "a": "x", "b": 3, "c": 2.5, "d": "", "e": "raw", "f": ""}


def test_get_list_ignores_brackets_in_strings(spark):
    doc = '{"trademark_id":{"s":"K"},"assignee":{"l":[{"m":{"name":{"s":"a]}\\"b"}}}]}}'
    parsed = right_documents(parse_lines(lines_df(spark, [enveloped(doc)]), "trademark_id")).persist()
    shape = discover_shape(parsed)
    got = docops.get_field(parsed, shape, "assignee", "list").collect()[0]["value"]
    assert json.loads(got) == [{"name": 'a]}"b'}]
    el = docops.explode_objects(parsed, shape, "assignee").collect()
    assert [(r["pos"], json.loads(r["element"])) for r in el] == [(0, {"name": 'a]}"b'})]


def _strip(v):
    """Drop nulls and empty lists, which shredding does not keep."""
    if isinstance(v, dict):
        out = {k: _strip(x) for k, x in v.items()}
        return {k: x for k, x in out.items() if x is not None and x != []}
    if isinstance(v, list):
        return [_strip(x) for x in v]
    return v


def test_reconstruction_inverts_shredding(spark, small_dir):
    from shredkit.operators.reconstruct import reconstruct
    from shredkit.operators.shred import shred

    docs, expected = _docs(spark, small_dir)
    family = shred(docs, "trademark", "trademark_id", extra=["line_id"])
    got = {r["line_id"]: _strip(norm(as_plain(r["doc"]))) for r in reconstruct(family).collect()}
    want = {}
    for k, (d, key) in expected.items():
        doc = ref_object(d, False, None, (), ())
        doc["trademark_id"] = key
        want[k] = _strip(norm(doc))
    assert got == want


def test_shape_of_documents_deeper_than_one_pass(spark):
    nested = '{"a":' * 15 + "[[], 1]" + "}" * 15
    shape = discover_shape(spark.sql(f"SELECT parse_json('{nested}') AS doc"), typed=False, numbers="number")
    deep = {(len(r.path), r.kind): (r.n, r.empty_lists, r.elements, r.max_len) for r in shape.rows if len(r.path) > 14}
    assert deep == {(15, "list"): (1, 0, 2, 2), (16, "list"): (1, 1, 0, 0), (16, "number"): (1, None, None, None)}
    with pytest.raises(ValueError, match="deeper than 9"):
        discover_shape(spark.sql(f"SELECT parse_json('{nested}') AS doc"), typed=False, max_depth=9)


def test_named_parts_and_their_ids(spark):
    texts = {
        "K": '{"id":{"s":"K"},"at":{"s":"XX"},"who":{"l":[{"m":{"n":{"n":"1"},"in":{"m":{"c":{"s":"y"}}}}},{"s":"no"},{"m":{}}]},'
        '"src":{"m":{"a":{"s":"b"}}}}',
        "L": '{"id":{"s":"L"},"who":{"l":[{"m":{"n":{"n":"2"}}}]},"src":{"s":"text"}}',
        "M": '{"id":{"s":"M"},"at":{"n":"7"},"who":{"l":[]}}',
    }
    docs = right_documents(parse_lines(lines_df(spark, [enveloped(t) for t in texts.values()]), "id")).persist()
    shape = discover_shape(docs)
    rowids = {"K": "XX", "L": None, "M": "7"}
    plain = {k: norm(ref_object(json.loads(t), True, None, (), ())) for k, t in texts.items()}
    full = {k: norm(ref_object(json.loads(t), True, (k, "t", rowids[k]), (), ())) for k, t in texts.items()}

    def parsed(rows):
        return [None if r is None else norm(as_plain(r)) for r in rows]

    def column(df, name):
        return [r[name] for r in df.orderBy("line_id").collect()]

    objects = column(docops.get_field(docs, shape, "src", "object", keep=["line_id"]), "value")
    assert parsed(objects) == [plain["K"]["src"], None, None]
    ids = [full["K"]["src"]["uuid"], None, None]
    assert column(docops.object_id(docs, "t", "src", keep=["line_id"]), "src") == ids

    replaced = {k: dict(d) for k, d in full.items()}
    replaced["K"]["src"] = ids[0]
    with_ids = docops.annotated_root(docs, shape, "t", rowid_field="at", keep=["line_id"], replace_objects=True)
    assert parsed(column(with_ids, "doc")) == list(replaced.values())

    replaced["L"]["who"] = [full["L"]["who"][0]["uuid"]]  # K's list holds a string too and stays
    parts = docops.split_named(docs, shape, "t", ["who"], ["src"], rowid_field="at")
    found = {name: parsed(r["record"] for r in df.collect()) for name, df in parts.items()}
    assert sorted(found) == ["main", "src", "who"]
    assert sorted(found["main"], key=lambda d: d["id"]) == list(replaced.values())
    assert found["src"] == [full["K"]["src"]]
    elements = [e for d in full.values() for e in d["who"] if isinstance(e, dict)]
    assert sorted(found["who"], key=lambda e: e["uuid"]) == sorted(elements, key=lambda e: e["uuid"])


def test_fields_of_one_kind_are_read_without_copies_and_others_as_they_are(spark):
    docs = [
        {"id": {"s": "a"}, "tags": {"L": [{"s": "x"}, {"n": "1.50"}]}, "parts": {"l": [{"m": {"no": {"N": "7"}}}, {"m": {}}]}, "odd": {"s": "t"}},
        {"id": {"s": "b"}, "tags": {"l": []}, "odd": [1, {"n": "2"}, None], "gone": {"null": True}},
        {"id": {"n": "3"}, "parts": {"l": []}, "odd": {"m": {"k": {"s": "v"}}}, "gone": {"s": ""}},
    ]
    df = spark.createDataFrame([(i, json.dumps(d)) for i, d in enumerate(docs)], "i int, text string")
    df = df.selectExpr("i", "parse_json(text) AS doc", "text AS root_key")
    shape = discover_shape(df, typed=True)
    decoder = docops.Decoder(shape)
    assert decoder.target(("tags",)) == "map<string,array<map<string,string>>>"
    assert decoder.target(("parts",)) == "map<string,array<map<string,struct<`no`: map<string,string>>>>>"
    assert decoder.target(("odd",)) == "variant"
    found = [json.loads(r["doc"]) for r in docops.decode_documents(df, shape, keep=["i"]).orderBy("i").collect()]
    assert found == [
        {"id": "a", "tags": ["x", 1.5], "parts": [{"no": 7}, {}], "odd": "t"},
        {"id": "b", "tags": [], "odd": [1, {"n": "2"}, None], "gone": None},
        {"id": 3, "parts": [], "odd": {"k": "v"}, "gone": ""},
    ]


def test_named_lists_of_one_kind_are_read_without_copies(spark):
    df = spark.createDataFrame(
        [("K", '{"id":{"s":"K"},"who":{"l":[{"m":{"n":{"n":"1"}}},{"m":{"n":{"n":"2"}}}]}}'), ("L", '{"id":{"s":"L"}}')], "root_key string, text string"
    ).selectExpr("root_key", "parse_json(text) AS doc")
    parts = docops.split_named(df, discover_shape(df), "t", ["who"], [])
    assert "variant>>" not in parts["who"]._jdf.queryExecution().analyzed().toString().lower()
    who = [json.loads(r["record"]) for r in parts["who"].collect()]
    main = {d["id"]: d for d in (json.loads(r["record"]) for r in parts["main"].collect())}
    assert [(w["n"], w["rowid"]) for w in who] == [(1, "K"), (2, "K")]
    assert main == {"K": {"id": "K", "who": [w["uuid"] for w in who]}, "L": {"id": "L"}}
