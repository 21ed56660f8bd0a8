from pyspark.sql import functions as F

from conftest import enveloped, lines_df
from shredkit.sources import lines as lines_module
from shredkit.sources.lines import line_counts, parse_lines, right_documents


def statuses(spark, lines, key, typed):
    parsed = parse_lines(lines_df(spark, lines), key, typed=typed)
    return [(r["status"], r["reason"], r["root_key"]) for r in parsed.orderBy("line_id").collect()]


def test_plain_line_status(spark):
    lines = [
        '{"ans_id":"1"}',
        '{"ans_id":"2","x":null}',
        '{"ans_id":"3","x":"list_target"}',
        "",
        " \t",
        '{"ans_id":',
        '{"x":1}',
        "[1]",
    ]
    got = statuses(spark, lines, "ans_id", typed=False)
    assert [s for s, _, _ in got] == ["right", "right", "right", "blank", "blank", "wrong", "wrong", "wrong"]
    assert [k for _, _, k in got[:3]] == ["1", "2", "3"]
    counts = line_counts(parse_lines(lines_df(spark, lines), "ans_id", typed=False)).collect()[0]
    assert (counts["total"], counts["right_lines"], counts["wrong_lines"], counts["blank_lines"]) == (8, 3, 3, 2)


def test_plain_key_kinds(spark):
    lines = ['{"ans_id":7}', '{"ans_id":true}', '{"ans_id":null}', '{"ans_id":{"a":1}}', '{"ans_id":[1]}', '{"ans_id":" x "}']
    got = statuses(spark, lines, "ans_id", typed=False)
    assert got[0] == ("right", None, "7")
    assert [r for _, r, _ in got[1:5]] == ["bad_key"] * 4
    assert got[5] == ("right", None, " x ")


def test_typed_line_reasons(spark):
    lines = [
        enveloped('{"trademark_id":{"s":"T1"}}'),
        enveloped('{"trademark_id":{"S":" t2 "}}'),
        enveloped('{"trademark_id":{"n":"15"}}'),
        enveloped('{"trademark_id":{"null":true}}'),
        enveloped('{"trademark_id":{"m":{}}}'),
        enveloped('{"x":{"s":"a"}}'),
        enveloped('{"trademark_id":{"s":"T1"},"a":{"s":"1"},"a":{"s":"2"}}'),
        enveloped('{"trademark_id":{"s":"T1"}} trailing'),
        enveloped('{"trademark_id":{"s":"T1"}}}'),
        enveloped("[1,2,3]"),
        "short line",
        "\t  ",
        enveloped('{"trademark_id":{"s":"T1"},"x":{"m":{"y":{"s":"1"},"y":{"s":"2"}}}}'),
    ]
    got = statuses(spark, lines, "trademark_id", typed=True)
    reasons = [r for _, r, _ in got]
    assert reasons == [
        None, None, None, "bad_key", "bad_key", "no_key", "repeated_field", "not_json", "not_json",
        "not_object", "short", "blank", "repeated_field",
    ]
    assert [k for _, _, k in got[:3]] == ["T1", " t2 ", "15"]


def test_lax_json_is_not_json(spark):
    # made-up lines: a raw tab inside a string, and single quotes
    lines = ['{"ans_id":"1","x":{"y":"a\tb"}}', "{'ans_id':'1'}", '{"ans_id":"1","x":{"y":1,"y":2}}']
    assert [r for _, r, _ in statuses(spark, lines, "ans_id", typed=False)] == ["not_json", "not_json", "repeated_field"]


def test_large_document_that_cannot_be_held_is_set_aside(spark, monkeypatch):
    monkeypatch.setattr(lines_module, "LARGE_DOCUMENT", 20)
    assert statuses(spark, ['{"ans_id":"1","x":"' + "y" * 50 + '"}'], "ans_id", typed=False)[0][0] == "right"
    found = statuses(spark, ['{"ans_id":"1","x":1,"x":2,"y":3}', '{"ans_id":"1","x":1,"y":3.25}'], "ans_id", typed=False)
    assert [(status, reason) for status, reason, _ in found] == [("wrong", "repeated_field_or_too_large"), ("right", None)]


def test_envelope_never_matters(spark):
    doc = '{"trademark_id":{"s":"K"}}'
    lines = ["x" * 32 + doc + "abc", "{" * 32 + doc + "}}}", enveloped(doc)]
    got = statuses(spark, lines, "trademark_id", typed=True)
    assert {s for s, _, _ in got} == {"right"}


def test_fold_case_lowers_tags_and_values(spark):
    lines = [enveloped('{"TRADEMARK_ID":{"S":"AbC"}}'), enveloped('{"trademark_id":{"S":"AbC"}}')]
    parsed = parse_lines(lines_df(spark, lines), "trademark_id", typed=True, lowercase=True)
    got = [(r["status"], r["root_key"]) for r in parsed.orderBy("line_id").collect()]
    assert got == [("right", "abc"), ("right", "abc")]


def test_non_ascii_lengths_count_code_points(spark):
    doc = '{"trademark_id":{"s":"丰龙"}}'
    parsed = parse_lines(lines_df(spark, ["é" * 32 + doc + "泰泰泰"]), "trademark_id")
    row = parsed.select("status", "root_key", F.col("payload")).collect()[0]
    assert (row["status"], row["root_key"], row["payload"]) == ("right", "丰龙", doc)


def test_each_line_is_parsed_once(spark):
    docs = right_documents(parse_lines(lines_df(spark, [enveloped('{"trademark_id":{"s":"T1"}}')]), "trademark_id", typed=True))
    plan = docs.select("root_key", "doc")._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("parseJson("), plan.count("get_json_object("), plan.count('$["trademark_id"]')) == (1, 1, 1)


def test_content_after_the_document(spark):
    # made-up broken lines: what follows the object would close an array or object around it
    rests = ["]", "],[1", ",1", ",1]", "}", '},{"x":1', " 5", "", " \t"]
    got = statuses(spark, ['{"ans_id":"1"}' + rest for rest in rests], "ans_id", typed=False)
    assert [reason for _, reason, _ in got] == ["not_json"] * 7 + [None] * 2
