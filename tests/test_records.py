"""The long form of records and its way back to tables, on records invented here."""

from shredkit.operators import records as recs


def test_one_table_of_the_long_form(spark):
    rows = [
        ("t_a", '{"id":"x","a_row":0,"n":1,"f":true,"s":"1"}'),
        ("t_a", '{"id":"y","a_row":1,"n":2.5,"q\\"?\'":"odd"}'),
        ("T_A", '{"id":"other case"}'),
        ("t", '{"id":"x"}'),
    ]
    records = spark.createDataFrame(rows, "table_name string, record string")
    assert sorted(tuple(r) for r in recs.select_table(records, "t_a").collect()) == sorted(rows[:2])
    found = recs.records_to_table(records, "t_a")
    types = dict(found.dtypes)
    assert (types["a_row"], types["f"], types["s"], types["id"]) == ("int", "boolean", "string", "string")
    assert [r.asDict() | {"n": float(r.n)} for r in found.orderBy("id").collect()] == [
        {"id": "x", "a_row": 0, "n": 1.0, "f": True, "s": "1", "q\"?'": None},
        {"id": "y", "a_row": 1, "n": 2.5, "f": None, "s": None, "q\"?'": "odd"},
    ]
    shown = [tuple(r) for r in recs.preview(records, 3).collect()]
    assert len(shown) == 3 and set(shown) <= set(rows)
