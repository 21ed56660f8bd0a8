import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import enveloped, lines_df
from brute_force_shredder import classify_typed, parse_object, row_key, shred_doc
from shredkit.operators.long_form import long_form
from shredkit.operators.shred import catalog, shred, with_surrogate_links
from shredkit.plans.shape import document_values
from shredkit.sources.lines import parse_lines, right_documents

F1 = (
    '{"trademark_id":{"s":"T1"},"country":{"s":"US"},"year":{"n":"2017"},'
    '"trademark_source_id":{"m":{"source":{"s":"gazette"}}},'
    '"ncl":{"l":[{"m":{"code":{"s":"09"}}},{"m":{"code":{"s":"42"}}}]},'
    '"tags":{"l":[{"s":"a"},{"s":"b"}]},"vcl":{"l":[]}}'
)
F2 = (
    '{"trademark_id":{"s":"T2"},"assignee":{"l":['
    '{"m":{"name":{"s":"A"},"phone":{"l":[{"s":"1"},{"s":"2"}]},"addr":{"m":{"city":{"s":"X"}}}}},'
    '{"m":{"name":{"s":"B"},"phone":{"l":[{"s":"3"}]},"addr":{"m":{"city":{"s":"Y"}}}}}]}}'
)
F3 = '{"ans_id":7,"name":"Acme","ok":true,"addr":{"city":"X"},"extra":{},"alias":["a",2,{"k":"v"}],"grid":[["p","q"]]}'


def typed_family(spark, docs, numbers="string", extra=None):
    parsed = parse_lines(lines_df(spark, [enveloped(d) for d in docs]), "trademark_id", typed=True)
    return shred(right_documents(parsed), "trademark", "trademark_id", typed=True, numbers=numbers, extra=extra)


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_every_basic_shape(spark):
    fam = typed_family(spark, [F1])
    assert set(fam.tables) == {"trademark", "trademark_trademark_source_id", "trademark_ncl", "trademark_tags"}
    assert rows(fam["trademark"], ["trademark_id", "country", "year"]) == [("T1", "US", "2017")]
    assert rows(fam["trademark_trademark_source_id"]) == [("T1", "gazette")]
    assert rows(fam["trademark_ncl"], ["trademark_id", "ncl_row", "code"]) == [("T1", 0, "09"), ("T1", 1, "42")]
    assert rows(fam["trademark_tags"], ["trademark_id", "tags_row", "string_field"]) == [("T1", 0, "a"), ("T1", 1, "b")]
    numeric = typed_family(spark, [F1], numbers="number")
    assert rows(numeric["trademark"], ["year"]) == [(2017,)]


def test_containers_inside_list_elements_keep_every_row(spark):
    fam = typed_family(spark, [F2])
    assert rows(fam["trademark_assignee"], ["assignee_row", "name"]) == [(0, "A"), (1, "B")]
    assert rows(fam["trademark_assignee_phone"], ["assignee_row", "phone_row", "string_field"]) == [
        (0, 0, "1"), (0, 1, "2"), (1, 0, "3")
    ]
    assert rows(fam["trademark_assignee_addr"], ["assignee_row", "city"]) == [(0, "X"), (1, "Y")]


def test_plain_mixed_and_nested_lists(spark):
    parsed = parse_lines(lines_df(spark, [F3]), "ans_id", typed=False)
    fam = shred(right_documents(parsed), "ans", "ans_id", typed=False)
    assert rows(fam["ans"], ["ans_id", "name", "ok"]) == [("7", "Acme", True)]
    assert rows(fam["ans_addr"]) == [("7", "X")]
    assert rows(fam["ans_extra"]) == [("7",)]
    alias = fam["ans_alias"].select("ans_id", "alias_row", "string_field", F.col("number_field").cast("double"), "k")
    assert rows(alias) == [("7", 0, "a", None, None), ("7", 1, None, 2.0, None), ("7", 2, None, None, "v")]
    assert rows(fam["ans_grid"]) == [("7", 0)]
    assert rows(fam["ans_grid_list_field"], ["ans_id", "grid_row", "list_field_row", "string_field"]) == [
        ("7", 0, 0, "p"), ("7", 0, 1, "q")
    ]


def test_surrogate_links(spark):
    fam = typed_family(spark, [F2])
    plan = fam.plan
    a = with_surrogate_links(fam["trademark_assignee"], plan, plan.tables["trademark_assignee"])
    addr = with_surrogate_links(fam["trademark_assignee_addr"], plan, plan.tables["trademark_assignee_addr"])
    a_rows = {r["name"]: (r["row_id"], r["pid"]) for r in a.collect()}
    assert a_rows["A"][1] == "T2" and a_rows["B"][1] == "T2"
    import hashlib
    assert a_rows["A"][0] == hashlib.md5('["T2","trademark_assignee","0"]'.encode()).hexdigest()
    pids = {r["city"]: r["pid"] for r in addr.collect()}
    assert pids == {"X": a_rows["A"][0], "Y": a_rows["B"][0]}


def test_mixed_kinds_share_a_table(spark):
    docs = [
        '{"trademark_id":{"s":"A"},"priority":{"s":"early"}}',
        '{"trademark_id":{"s":"B"},"priority":{"m":{"country":{"s":"FR"}}}}',
        '{"trademark_id":{"s":"C"},"priority":{"l":[{"m":{"country":{"s":"DE"}}},{"m":{"date":{"s":"d"}}}]}}',
    ]
    fam = typed_family(spark, docs)
    assert rows(fam["trademark"], ["trademark_id", "priority"]) == [("A", "early"), ("B", None), ("C", None)]
    pr = fam["trademark_priority"].select("trademark_id", "priority_row", "country", "date")
    assert sorted(pr.collect(), key=lambda r: (r[0], r[1] if r[1] is not None else -1)) == [
        ("B", None, "FR", None), ("C", 0, "DE", None), ("C", 1, None, "d")
    ]


def test_key_named_child_field_is_kept_apart(spark):
    docs = ['{"trademark_id":{"s":"A"},"rep":{"l":[{"m":{"trademark_id":{"s":"other"},"name":{"s":"n"}}}]}}']
    fam = typed_family(spark, docs)
    assert rows(fam["trademark_rep"], ["trademark_id", "rep_row", "name", "trademark_id_src"]) == [("A", 0, "n", "other")]


def test_same_named_nested_lists_get_distinct_ordinals(spark):
    docs = ['{"trademark_id":{"s":"A"},"a":{"l":[{"m":{"a":{"l":[{"s":"x"}]}}}]}}']
    fam = typed_family(spark, docs)
    assert fam.plan.tables["trademark_a_a"].keys == ["trademark_id", "a_row", "a_row_2"]


def test_clashing_table_names_raise(spark):
    docs = ['{"trademark_id":{"s":"1"},"a_b":{"m":{"x":{"s":"1"}}},"a":{"m":{"b":{"m":{"x":{"s":"2"}}}}}}']
    with pytest.raises(ValueError, match="trademark_a_b"):
        typed_family(spark, docs)


def test_bool_null_and_bare_values(spark):
    docs = ['{"trademark_id":{"s":"A"},"ok":{"bool":true},"gone":{"null":true},"score":0.25,'
            '"flags":{"l":[{"s":"x"},{"n":"8"},{"bool":false},{"null":true}]}}']
    fam = typed_family(spark, docs)
    assert rows(fam["trademark"], ["ok", "gone", "score"]) == [(True, None, 0.25)]
    flags = fam["trademark_flags"].select("flags_row", "string_field", "boolean_field")
    assert rows(flags) == [(0, "x", None), (1, "8", None), (2, None, False), (3, None, None)]


def test_odd_field_names(spark):
    docs = ['{"trademark_id":{"s":"A"},"m":{"s":"M"},"a.b":{"s":"dot"},"q\\"t":{"s":"quote"},'
            '"src":{"m":{"m":{"s":"inner"}}}}']
    fam = typed_family(spark, docs)
    row = fam["trademark"].collect()[0]
    assert (row["m"], row["a.b"], row['q"t']) == ("M", "dot", "quote")
    assert rows(fam["trademark_src"], ["m"]) == [("inner",)]


def plain_family(spark, docs):
    parsed = parse_lines(lines_df(spark, docs), "ans_id", typed=False)
    return shred(right_documents(parsed), "ans", "ans_id", typed=False)


def test_numbers_stay_exact(spark):
    big = 12345678901234567890123
    typed = typed_family(spark, [f'{{"trademark_id":{{"s":"{i}"}},"score":{n}}}' for i, n in enumerate([big, 0.5, 7, 100.0])])
    plain = plain_family(spark, [f'{{"ans_id":{i},"score":{n}}}' for i, n in enumerate([big, 0.5, 7, 100.0])])
    for df in (typed["trademark"], plain["ans"]):
        assert rows(df, ["score"]) == [(Decimal("0.5"),), (Decimal(7),), (Decimal(100),), (Decimal(big),)]
    quoted = typed_family(
        spark, [f'{{"trademark_id":{{"s":"{i}"}},"fee":{{"n":"{n}"}}}}' for i, n in enumerate([big, 0.5])], numbers="number"
    )
    assert rows(quoted["trademark"], ["fee"]) == [(Decimal("0.5"),), (Decimal(big),)]
    # beyond 38 digits only a double holds both
    assert rows(plain_family(spark, ['{"ans_id":1,"x":1e300}', '{"ans_id":2,"x":2}'])["ans"], ["x"]) == [(2.0,), (1e300,)]


def test_names_equal_but_for_case_become_two_columns(spark):
    docs = ['{"ans_id":1,"Name":"a"}', '{"ans_id":2,"name":"b","ANS_ID":"c"}']
    got = plain_family(spark, docs)["ans"]
    assert sorted(got.columns) == ["ANS_ID_src", "Name", "ans_id", "name_2"]
    assert {(r["Name"], r["name_2"], r["ANS_ID_src"]) for r in got.collect()} == {("a", None, None), (None, "b", "c")}


def test_field_named_like_an_element_column(spark):
    got = plain_family(spark, ['{"ans_id":1,"l":["x",{"string_field":"y"}]}'])["ans_l"]
    assert [(r["string_field"], r["string_field_2"]) for r in got.orderBy("l_row").collect()] == [(None, "x"), ("y", None)]


def test_records_with_own_types_do_not_depend_on_other_documents(spark):
    from shredkit.operators.long_form import long_form

    def records(docs):
        parsed = right_documents(parse_lines(lines_df(spark, [enveloped(d) for d in docs]), "trademark_id"))
        plan = shred(parsed, "trademark", "trademark_id").plan
        return [tuple(r) for r in long_form(parsed, plan, own_types=True).collect()]

    docs = [f'{{"trademark_id":{{"s":"{i}"}},"score":{n},"l":{{"l":[{n}]}}}}' for i, n in enumerate(["5", '"x"', "0.25"])]
    assert sorted(records(docs)) == sorted(r for d in docs for r in records([d]))


def _compare_with_reference(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "tm_export.parquet")).select("line_id", "value")
    expected = {}
    right = 0
    for r in lines.collect():
        status, got = classify_typed(r["value"])
        if status == "right":
            right += 1
            for name, trows in shred_doc(got[0], got[1], "trademark", "trademark_id").items():
                expected.setdefault(name, []).extend(row_key(x) for x in trows)
    parsed = parse_lines(lines, "trademark_id", typed=True)
    assert parsed.where("status = 'right'").count() == right
    fam = shred(right_documents(parsed).persist(), "trademark", "trademark_id", typed=True)
    assert set(fam.tables) == set(expected)
    for name, df in fam.tables.items():
        got_rows = sorted(row_key(r.asDict()) for r in df.collect())
        assert got_rows == sorted(expected[name]), name
    want = {k: len(v) for k, v in expected.items()}
    assert {r["table_name"]: r["row_count"] for r in catalog(fam).collect()} == want
    assert {r["table_name"]: r["row_count"] for r in catalog(fam, from_tables=True).collect()} == want


def test_shredding_matches_brute_force_reference(spark, small_dir):
    _compare_with_reference(spark, small_dir)


def test_shredding_matches_reference_on_odd_rows(spark, data_root):
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    _compare_with_reference(spark, odd)


def test_reference_parser_rejects_repeats():
    assert parse_object('{"a":1,"a":2}') is None


def test_one_pass_long_form_equals_per_table_long_form(spark, small_dir, data_root):
    from collections import Counter

    from shredkit.operators.long_form import long_form
    from shredkit.operators.records import to_records

    dirs = [small_dir, os.path.join(data_root, "odd")]
    for d in [x for x in dirs if os.path.isdir(x)]:
        lines = spark.read.parquet(os.path.join(d, "tm_export.parquet"))
        docs = right_documents(parse_lines(lines, "trademark_id")).persist()
        fam = shred(docs, "trademark", "trademark_id")
        per_table = Counter(tuple(r) for r in to_records(fam).collect())
        one_pass = Counter(tuple(r) for r in long_form(docs, fam.plan).collect())
        assert one_pass == per_table


def test_discovery_is_compiled_as_a_whole(spark):
    docs = lines_df(spark, ['{"a": [{"b": 1}]}']).select(F.parse_json("value").alias("doc"))
    values = document_values(docs, typed=False, numbers="number", levels=4)
    steps = [s for s in values._jdf.queryExecution().executedPlan().toString().split("\n") if "Generate " in s]
    assert len(steps) == 4 and all("*(" in s for s in steps)
    assert sorted((r["path"], r["kind"]) for r in values.collect()) == [
        ([], "object"), (["a"], "list"), (["a", "*"], "object"), (["a", "*", "b"], "number")
    ]


def test_long_form_reads_each_field_once(spark):
    docs = right_documents(parse_lines(lines_df(spark, [enveloped(F1)]), "trademark_id", typed=True))
    records = long_form(docs, shred(docs, "trademark", "trademark_id", typed=True).plan)
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f'$["{name}"]') for name in ("country", "code", "source")] == [1, 1, 1]


def test_fields_of_one_kind_become_records_without_copies(spark):
    text = '{"id":{"s":"k"},"a":{"L":[{"m":{"b":{"n":"1"},"c":{"l":[{"s":"x"},{"null":true}]}}},{"m":{}}]},"o":{"m":{"d":{"null":true}}}}'
    docs = spark.createDataFrame([("k", text)], "root_key string, text string").selectExpr("root_key", "parse_json(text) AS doc")
    records = long_form(docs, shred(docs, "t", "id", typed=True).plan)
    plan = records._jdf.queryExecution().analyzed().toString()
    assert "try_cast" not in plan.lower() and plan.count('$["c"]') == 1
    assert sorted((r["table_name"], r["record"]) for r in records.collect()) == [
        ("t", '{"id":"k"}'),
        ("t_a", '{"id":"k","a_row":0,"b":"1"}'),
        ("t_a", '{"id":"k","a_row":1}'),
        ("t_a_c", '{"id":"k","a_row":0,"c_row":0,"string_field":"x"}'),
        ("t_a_c", '{"id":"k","a_row":0,"c_row":1}'),
        ("t_o", '{"id":"k"}'),
    ]


def test_a_table_takes_its_rows_out_of_a_document_in_one_go(spark):
    text = '{"id": {"s": "1"}, "a": {"l": [{"m": {"b": {"l": [{"s": "x"}, {"n": "2"}]}}}]}}'
    docs = spark.createDataFrame([("1", text)], "root_key string, text string").select("root_key", F.parse_json("text").alias("doc"))
    inner = shred(docs, "t", "id")["t_a_b"]
    assert [tuple(r) for r in inner.collect()] == [("1", 0, 0, "x"), ("1", 0, 1, "2")]
    assert inner._jdf.queryExecution().optimizedPlan().toString().count("Generate ") == 1
