import json
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from brute_force_shredder import classify_typed, parse_object
from shredkit.operators import classes
from shredkit.queries import changes as chq
from shredkit.queries import export as exq
from shredkit.queries import family as famq
from shredkit.queries import shapes as shq


def _duck(data_dir, sql):
    con = duckdb.connect()
    for t in ("tm_export", "tm_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return sorted(con.execute(sql).fetchall())


def _right_lines(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "tm_export.parquet")).collect()
    out = []
    for r in rows:
        status, got = classify_typed(r["value"])
        if status == "right":
            out.append((r, got[0], got[1]))
    return rows, out


def test_reference_sql_queries(spark, small_dir):
    got = sorted(tuple(r) for r in exq.exact_duplicate_lines(spark, small_dir).collect())
    assert got == _duck(small_dir, exq.EXACT_DUPLICATE_LINES_SQL)
    got = sorted(tuple(r) for r in chq.late_change_events(spark, small_dir).collect())
    assert got == _duck(small_dir, chq.LATE_CHANGE_EVENTS_SQL)


def test_line_counts_and_keys_match_brute_force(spark, small_dir):
    rows, right = _right_lines(spark, small_dir)
    counts = exq.line_counts_query(spark, small_dir).collect()[0]
    statuses = Counter(classify_typed(r["value"])[0] for r in rows)
    assert (counts["total"], counts["right_lines"], counts["wrong_lines"], counts["blank_lines"]) == (
        len(rows), statuses["right"], statuses["wrong"], statuses["blank"]
    )
    by_file = exq.line_counts_by_file(spark, small_dir).collect()
    assert sum(r["total"] for r in by_file) == len(rows)
    keys = {r["line_id"]: r["trademark_id"] for r in exq.extract_root_key(spark, small_dir).collect()}
    assert {k: v for k, v in keys.items() if v is not None} == {r["line_id"]: key for r, _, key in right}
    per_key = Counter(key for _, _, key in right)
    dups = {r["trademark_id"]: r["lines"] for r in exq.duplicate_root_keys(spark, small_dir).collect()}
    assert dups == {k: n for k, n in per_key.items() if n > 1}
    top = [(r["trademark_id"], r["lines"]) for r in exq.top_keys_by_lines(spark, small_dir).orderBy("rank").collect()]
    assert top == sorted(per_key.items(), key=lambda kv: (-kv[1], kv[0]))[:10]


def _int_version(doc):
    v = doc.get("version")
    if not (isinstance(v, dict) and len(v) == 1):
        return None
    tag, p = next(iter(v.items()))
    if tag.lower() not in ("s", "n"):
        return None
    text = p[1] if isinstance(p, tuple) else p
    try:
        f = float(text)
    except (TypeError, ValueError):
        return None
    return int(f) if f == math.floor(f) else None


def test_latest_snapshot_matches_brute_force(spark, small_dir):
    _, right = _right_lines(spark, small_dir)
    best = {}
    for r, doc, key in right:
        v = _int_version(doc)
        rank = (v is not None, v if v is not None else 0, r["exported_at"], r["line_id"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r["line_id"], v)
    got = {r["trademark_id"]: (r["line_id"], r["version"]) for r in exq.latest_export_snapshot(spark, small_dir).collect()}
    assert got == {k: (b[1], b[2]) for k, b in best.items()}


def test_change_feed_matches_brute_force(spark, small_dir):
    events = spark.read.parquet(os.path.join(small_dir, "tm_changes.parquet")).collect()
    latest = {}
    for e in events:
        ok = e["op"] == "REMOVE" or (e["op"] in ("INSERT", "MODIFY") and e["new_image"] is not None
                                     and parse_object(e["new_image"]) is not None
                                     and re.match(r"^\s*\{", e["new_image"]) is not None)
        if not ok:
            continue
        rank = (e["event_time"], e["event_id"])
        if e["trademark_id"] not in latest or rank > latest[e["trademark_id"]][0]:
            latest[e["trademark_id"]] = (rank, e)
    want = {k: v[1]["event_id"] for k, v in latest.items() if v[1]["op"] != "REMOVE"}
    got = chq.apply_change_feed(spark, small_dir).collect()
    assert {r["trademark_id"]: r["event_id"] for r in got} == want
    for r in got:
        image = json.loads(latest[r["trademark_id"]][1]["new_image"])
        assert json.loads(r["doc"])["trademark_id"] == next(iter(image["trademark_id"].values()))


def test_change_history_ends_in_the_current_state(spark, small_dir):
    history = chq.change_feed_history(spark, small_dir)
    current = {(r.trademark_id, r.event_id, r.event_time, r.doc) for r in chq.apply_change_feed(spark, small_dir).collect()}
    rows = history.collect()
    assert {(r.trademark_id, r.event_id, r.valid_from, r.doc) for r in rows if r.valid_to is None} == current
    assert len({r.event_id for r in rows}) == len(rows) > len(current)


def test_sample_is_reproducible_and_bounded(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    a = sorted(r["line_id"] for r in exq.sample_documents(spark, d).collect())
    b = sorted(r["line_id"] for r in exq.sample_documents(spark, d).repartition(3).collect())
    assert a == b and len(set(a)) == len(a)
    n = exq.filter_valid(spark, d).count()
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_estimates_within_bounds(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    keys = [r["trademark_id"] for r in exq.filter_valid(spark, d).collect()]
    approx = exq.approx_distinct_root_keys(spark, d).collect()[0]["approx_keys"]
    assert abs(approx - len(set(keys))) <= 0.05 * len(set(keys))
    sizes = sorted(r["n"] for r in exq.export_docs(spark, d).select(F.char_length("payload").alias("n")).collect())
    for r in exq.approx_document_size_quantiles(spark, d).collect():
        below = sum(1 for s in sizes if s < r["chars"])
        upto = sum(1 for s in sizes if s <= r["chars"])
        assert below <= (r["q"] + 0.01) * len(sizes) and upto >= (r["q"] - 0.01) * len(sizes)
    countries = Counter(
        r["c"] for r in exq.export_docs(spark, d).select(
            F.try_variant_get("doc", '$["country"]', "variant").alias("w")
        ).select(F.coalesce(F.try_variant_get("w", "$.s", "string"), F.try_variant_get("w", "$.S", "string")).alias("c"))
        .collect() if r["c"] is not None
    )
    total = sum(countries.values())
    got = {r["country"]: r["approx_lines"] for r in exq.approx_top_offices(spark, d).collect()}
    for c, n in countries.items():
        if n >= 0.05 * total:
            assert c in got and abs(got[c] - n) <= 0.1 * n
        if n < 0.03 * total:
            assert c not in got


def test_family_integrity(spark, small_dir):
    assert {r["orphans"] for r in famq.orphan_child_rows(spark, small_dir).collect()} == {0}
    cat = {r["table_name"]: r["row_count"] for r in famq.shred_typed(spark, small_dir).collect()}
    fills = famq.field_fill_rates(spark, small_dir).collect()
    assert all(r["rows"] == cat[r["table_name"]] and r["filled"] <= r["rows"] for r in fills)
    keys = {r["table_name"]: r["filled"] for r in fills if r["column_name"] == "trademark_id"}
    assert keys == cat
    recs = Counter(r["table_name"] for r in famq.union_records(spark, small_dir).collect())
    assert dict(recs) == cat
    sql = {r["table_name"]: r["records"] for r in famq.sql_over_records(spark, small_dir).collect()}
    assert sql == cat
    agree = famq.typed_plain_agreement(spark, small_dir).collect()
    assert all(r["mismatches"] == 0 and r["typed_rows"] == r["plain_rows"] for r in agree)


def test_schema_queries_agree(spark, small_dir):
    schema = {(tuple(r["path"]), r["kind"]): r["n"] for r in shq.discover_schema(spark, small_dir).collect()}
    _, right = _right_lines(spark, small_dir)
    assert schema[((), "object")] == len(right)
    drift = {(tuple(r["path"]), r["kind"]) for r in shq.schema_drift_by_file(spark, small_dir).collect()}
    assert drift == set(schema)
    mixed = {tuple(r["path"]): r["kinds"] for r in shq.mixed_kind_paths(spark, small_dir).collect()}
    kinds = defaultdict(set)
    for (p, k) in schema:
        kinds[p].add(k)
    assert mixed == {p: sorted(k) for p, k in kinds.items() if len(k) > 1}


@pytest.mark.parametrize("scale", ["sf0.1"])
def test_class_model_held_out_accuracy(spark, data_root, scale):
    docs = chq._class_docs(spark, os.path.join(data_root, scale)).where("class_no is not null").persist()
    fold = F.pmod(F.xxhash64("line_id"), F.lit(5))
    model = classes.fit_classes(docs.where(fold != 0))
    test = docs.where(fold == 0)
    pred = classes.predict_classes(model, test, ["line_id"]).join(
        test.select("line_id", F.col("class_no").alias("truth")), "line_id"
    )
    total = pred.count()
    assert total > 0 and pred.where("class_no = truth").count() / total > 0.9


def _tag_free(w):
    """A typed value with tags removed, numbers kept as text (brute force)."""
    if isinstance(w, dict) and len(w) == 1:
        t, p = next(iter(w.items()))
        t = t.lower()
        if t in ("s", "n"):
            return p[1] if isinstance(p, tuple) else p
        if t == "m":
            return {k: _tag_free(v) for k, v in p.items()}
        if t == "l":
            return [_tag_free(e) for e in p]
        if t == "null":
            return None
        if t == "bool":
            return p
    return w[1] if isinstance(w, tuple) else w


def test_version_conflicts_match_brute_force(spark, data_root):
    from shredkit.queries import documents as docq

    d = os.path.join(data_root, "sf0.01")
    _, right = _right_lines(spark, d)
    groups = defaultdict(set)
    for _, doc, key in right:
        ver = doc.get("version")
        if not (isinstance(ver, dict) and len(ver) == 1):
            continue
        tag, p = next(iter(ver.items()))
        if tag.lower() not in ("s", "n", "bool"):
            continue
        text = p[1] if isinstance(p, tuple) else (json.dumps(p) if isinstance(p, bool) else p)
        groups[(key, text)].add(json.dumps({k: _tag_free(v) for k, v in doc.items()}, sort_keys=True))
    want = {k: len(v) for k, v in groups.items() if len(v) > 1}
    got = {(r["trademark_id"], r["version"]): r["documents"] for r in docq.version_conflicts(spark, d).collect()}
    assert got == want


def test_stale_export_lines(spark, data_root):
    """Judge every right line by its own text and time."""
    import datetime as dt
    import json

    from shredkit.queries import export

    small_dir = f"{data_root}/sf0.01"
    rows = {r.line_id: r for r in export.stale_export_lines(spark, small_dir).collect()}
    right = {r.line_id for r in export.classify_lines(spark, small_dir).where("status = 'right'").collect()}
    want = {}
    for r in spark.read.parquet(f"{small_dir}/tm_export.parquet").selectExpr("line_id", "value", "unix_seconds(exported_at) s").collect():
        if r.line_id in right:
            changed = json.loads(r.value[32:-3]).get("last_modified") or {}
            text = next(iter(changed.values()), None)
            if text:
                delay = r.s - int(dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.timezone.utc).timestamp())
                if delay > 7 * 86400:
                    want[r.line_id] = delay
    assert want and {i: r.delay_seconds for i, r in rows.items()} == want


def test_record_version_history(spark, small_dir):
    """Group, order and compare the decoded documents one by one."""
    from shredkit.queries import documents as docq

    texts = {r.line_id: json.loads(r.doc) for r in docq.decode_typed_text(spark, small_dir).collect()}
    _, right = _right_lines(spark, small_dir)
    versions = defaultdict(list)
    for row, _, key in right:
        versions[key, json.dumps(texts[row["line_id"]], sort_keys=True)].append((row["exported_at"], row["line_id"]))
    history = defaultdict(list)
    for (key, doc), lines in versions.items():
        doc = json.loads(doc)
        number = doc.get("version")
        number = int(number) if isinstance(number, str) and re.fullmatch(r"-?\d+", number) else None
        history[key].append((number is not None, number or 0, min(lines), len(lines), doc))
    want = {}
    for key, found in history.items():
        before = None
        for position, (_, _, first, exports, doc) in enumerate(sorted(found, key=lambda v: v[:3]), 1):
            changed = None
            if before is not None:
                changed = sorted(f for f in doc.keys() | before.keys() if f not in doc or f not in before or doc[f] != before[f])
            want[key, position] = (first[1], exports, changed)
            before = doc
    rows = docq.record_version_history(spark, small_dir).collect()
    assert {(r.trademark_id, r.position): (r.line_id, r.exports, r.changed_fields) for r in rows} == want
    assert sum(r.exports for r in rows) == len(right)
