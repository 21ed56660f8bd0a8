"""Data sets for readers outside, on small exports with names and addresses made up for the tests."""

import hashlib
import json
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from conftest import enveloped
from pyspark.sql import functions as F

from brute_force_shredder import classify_typed, row_key, shred_doc
from shredkit.functions.exact import exact_decimal
from shredkit.operators.mask import masked


@pytest.fixture()
def export(spark, out_dir):
    """Write documents, given as JSON text with the day of their export, and return the folder."""

    def write(*docs):
        rows = [(i, i, "f", datetime(2025, *day, tzinfo=timezone.utc), enveloped(text)) for i, (day, text) in enumerate(docs)]
        schema = "line_id bigint, line_no bigint, export_file string, exported_at timestamp, value string"
        spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/tm_export.parquet")
        return out_dir

    return write


def test_numbers_are_exact_or_missing(spark):
    fits = ["0", "-0.0", "12.50", "1e3", "25E-1", "1e-10", "0.00000000010000", "9" * 28 + ".0123456789", "0e999999999999", "100e-12"]
    fails = ["1e-11", "9" * 29, "1e28", "01", "1.", "+1", " 1", "1\n", "NaN", "", "0.12345678901", "1e99999999999"]
    rows = spark.createDataFrame([(t,) for t in [*fits, *fails]], "t string").select("t", exact_decimal(F.col("t")).alias("d"))
    found = {r.t: r.d for r in rows.collect()}
    assert found == {t: Decimal(t) for t in fits} | dict.fromkeys(fails)


def test_masks_cover_all_that_lies_in_personal_fields(spark):
    def mask(text):
        return {"s": hashlib.sha256(f"key{text}".encode()).hexdigest()}

    doc = (
        '{"id":{"s":"1"},"name":{"S":"Zoë"},"Name":{"s":"kept"},"size":{"n":1.500},"big":12345678901234567890123456789012345678901234567890,'
        '"who":{"L":[{"M":{"name":"Zoë","phone":{"l":[{"n":"12"},{"n":12},7,{"bool":true},null]},"s":{"s":"kept"}}},{"name":"bare"}]},'
        '"addr":{"m":{"s":{"s":"street"},"in":{"m":{"x":{"l":[]},"y":{"l":[["a"]]}}}}},"email":{"s":""}}'
    )
    none = {"null": True}
    expected = json.loads(doc) | {
        "name": mask("Zoë"),
        "who": {"L": [{"M": {"name": mask("Zoë"), "phone": {"l": [mask("12"), none, none, none, none]}, "s": {"s": "kept"}}}, {"name": mask("bare")}]},
        "addr": {"m": {"s": mask("street"), "in": {"m": {"x": {"l": []}, "y": {"l": [[mask("a")]]}}}}},
        "email": mask(""),
    }
    rows = spark.createDataFrame([(doc,), (None,)], "t string").select(masked(F.col("t"), "key").alias("t")).collect()
    assert json.loads(rows[0].t) == expected and rows[1].t is None and '"n":1.500' in rows[0].t


def family(rows, until=None):
    """Every table row of the newest document of each key, by brute force."""
    best = {}
    for r in rows:
        status, got = classify_typed(r.value)
        if status == "right" and (until is None or r.exported_at < until):
            version = got[0].get("version")
            text = version and next(iter(version.values()))
            rank = int(text) if isinstance(text, str) and text.isdecimal() else -1
            best[got[1]] = max(best.get(got[1], (-2,)), (rank, r.exported_at, r.line_id, json.dumps(got[0])))
    newest = {b[2] for b in best.values()}
    found = Counter()
    for r in rows:
        if r.line_id in newest:
            doc, key = classify_typed(r.value)[1]
            for name, records in shred_doc(doc, key, "trademark", "trademark_id").items():
                found.update((name, row_key(x)) for x in records)
    return found
