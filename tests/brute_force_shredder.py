"""A brute-force, pure-Python shredder used only as an independent check in tests.

It walks each document recursively, exactly as the shredding rules read, with none of
the Spark machinery: no shape discovery, no generated expressions.
"""

import json
import re

TAGS = {"s": "string", "n": "number", "bool": "boolean", "null": "null", "m": "object", "l": "list"}
BLANK = re.compile(r"^[\x00-\x20]*$")


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated field")
    return dict(pairs)


def parse_object(text):
    try:
        doc = json.loads(text, object_pairs_hook=_no_dups, parse_float=lambda s: ("num", s),
                         parse_int=lambda s: ("int", s))
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def typed_value(w):
    """(kind, payload) of a typed value."""
    if w is None:
        return "null", None
    if isinstance(w, dict) and len(w) == 1:
        tag, payload = next(iter(w.items()))
        kind = TAGS.get(tag.lower())
        if kind:
            return kind, payload
        return plain_value(payload)
    if isinstance(w, dict):
        return "object", w
    return plain_value(w)


def plain_value(v):
    if v is None:
        return "null", None
    if isinstance(v, bool):
        return "boolean", v
    if isinstance(v, tuple):
        return "number", v
    if isinstance(v, str):
        return "string", v
    if isinstance(v, dict):
        return "object", v
    if isinstance(v, list):
        return "list", v
    raise TypeError(v)


def scalar_text(v):
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


def classify_typed(value, key="trademark_id"):
    if value is None or BLANK.match(value):
        return "blank", None
    if len(value) < 35:
        return "wrong", None
    doc = parse_object(value[32:len(value) - 3])
    if doc is None or key not in doc:
        return "wrong", None
    kv = doc[key]
    if not (isinstance(kv, dict) and len(kv) == 1):
        return "wrong", None
    tag, payload = next(iter(kv.items()))
    if tag.lower() not in ("s", "n") or isinstance(payload, (dict, list, bool)) or payload is None:
        return "wrong", None
    return "right", (doc, scalar_text(payload))


def shred_doc(doc, key_text, root, key, typed=True):
    """{table: [row dict]} for one document (values as text, ordinals as ints)."""
    read = typed_value if typed else plain_value
    tables = {}

    def emit(name, row):
        tables.setdefault(name, []).append(row)

    def obj_row(name, fields, keys, is_root):
        row = dict(keys)
        for f, w in fields.items():
            if is_root and f == key:
                continue
            kind, payload = read(w)
            col = f if (is_root or f not in keys) else f + "_src"
            if kind in ("string", "number", "boolean"):
                row[col] = scalar_text(payload) if kind != "boolean" else payload
            elif kind == "null":
                row[col] = None
            elif kind == "object":
                sub = dict(keys)
                obj_row(f"{name}_{f}", payload, sub, False)
            elif kind == "list":
                list_rows(f"{name}_{f}", payload, keys, f"{f}_row")
        emit(name, row)

    def list_rows(name, items, keys, ordinal):
        for i, e in enumerate(items):
            ord_name, n = ordinal, 2
            while ord_name in keys:
                ord_name, n = f"{ordinal}_{n}", n + 1
            sub = dict(keys)
            sub[ord_name] = i
            kind, payload = read(e)
            if kind == "object":
                obj_row(name, payload, sub, False)
            elif kind == "list":
                emit(name, dict(sub))
                list_rows(f"{name}_list_field", payload, sub, "list_field_row")
            elif kind == "null":
                emit(name, dict(sub))
            else:
                row = dict(sub)
                if kind == "string" or (typed and kind == "number" and not isinstance(payload, tuple)):
                    row["string_field"] = scalar_text(payload)
                elif kind == "number":
                    row["number_field"] = scalar_text(payload)
                else:
                    row["boolean_field"] = payload
                emit(name, row)

    obj_row(root, doc, {key: key_text}, True)
    return tables


def normalize(v):
    """A comparable form of a cell: booleans, numbers by value, text as is."""
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, tuple):
        v = v[1]
    s = str(v)
    try:
        return ("n", float(s))
    except ValueError:
        return ("s", s)


def row_key(row):
    return tuple(sorted((k, normalize(v)) for k, v in row.items() if v is not None))
