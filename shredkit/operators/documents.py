"""Document transforms: decode typed documents, annotate, extract and replace by ids.

All of them are generated from a discovered :class:`~shredkit.plans.shape.Shape`: for
each path the shape names the kinds it holds, so the decoder emits one ``CASE`` per path
with only the branches that occur, ``transform`` for lists and ``to_variant_object`` for
objects.  No row enters Python and no shuffle is needed.

Taking a value out of a VARIANT copies all that it holds, level after level.  Where the shape says
that all values of a path are wrappers of one kind, they are therefore read into ordinary Spark types
in one go; only paths that mix kinds, or hold bare values, are decoded as VARIANT.

Typed wrappers decode as: ``s`` a JSON string, ``n`` a JSON number of the same decimal
value (a string if the text is not a number; kept as text with ``numbers="string"``),
``m`` an object, ``l`` an array, ``bool`` a boolean and ``null`` null, tags in any case.
Bare values stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shredkit.functions.ids import row_id
from shredkit.functions.values import JSON_NUMBER_PATTERN, as_array, as_map, field, field_path, ident
from shredkit.plans.family import table_name, table_path
from shredkit.plans.shape import Shape

ANNOTATION_FIELDS = ("uuid", "rowid")


def variant_null() -> Column:
    return F.parse_json(F.lit("null"))


def _bound(value: Column, body) -> Column:
    """``body`` of a lambda variable that holds ``value``, which is then worked out once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _tag_payload(w: Column) -> tuple[Column, Column]:
    return _tag_payload_of(as_map(w))


def _tag_payload_of(m: Column) -> tuple[Column, Column]:
    one = F.size(m) == 1
    return F.when(one, F.lower(F.map_keys(m)[0])), F.when(one, F.map_values(m)[0])


def variant_object(entries: list[tuple[str, Column]]) -> Column:
    """A VARIANT object of the entries whose value is not NULL."""
    if not entries:
        return F.to_variant_object(F.create_map().cast("map<string,variant>"))
    structs = F.array(*[F.struct(F.lit(k).alias("k"), v.alias("v")) for k, v in entries])
    kept = F.filter(structs, lambda e: e["v"].isNotNull())
    return F.to_variant_object(F.map_from_entries(kept))


def json_object(entries: list[tuple[str, Column]]) -> Column:
    """The entries that are not NULL as JSON text, in the key order of a VARIANT object."""
    if not entries:
        return F.lit("{}")
    return F.to_json(_sorted_struct(entries), {"ignoreNullFields": "true"})


def _sorted_struct(entries: list[tuple[str, Column]]) -> Column:
    return F.struct(*(v.alias(n) for n, v in sorted(entries, key=lambda e: e[0].encode("utf-16-be", "surrogatepass"))))


class Decoder:
    """Shape-driven decoder of typed documents.

    ``annotate`` adds ``uuid`` (the row id that surrogate shredding gives the object's
    row) and ``rowid`` (a document-level value) to every object below the root; it needs
    ``root`` (the root table name), ``key`` (the root key column) and ``rowid`` (a column).
    The shape must be that of the documents decoded, or of more.  Without ``nested``, ``target`` keeps
    the content of objects as VARIANT, for callers that take single fields out of it.
    """

    def __init__(
        self,
        shape: Shape,
        numbers: str = "number",
        annotate: bool = False,
        root: str | None = None,
        key: Column | None = None,
        rowid: Column | None = None,
        nested: bool = True,
    ):
        self.shape = shape
        self.nested = nested
        self.numbers = numbers
        self.annotate = annotate
        self.root = root
        self.key = key
        self.rowid = rowid
        self.kinds: dict[tuple, set] = {}
        self.fields: dict[tuple, list] = {}
        self.untagged = {r.path for r in shape.rows if not r.tagged}
        for r in shape.rows:
            self.kinds.setdefault(r.path, set()).add(r.kind)
            if r.path and r.path[-1] != "*":
                parent = r.path[:-1]
                names = self.fields.setdefault(parent, [])
                if r.path[-1] not in names:
                    names.append(r.path[-1])

    def uuid(self, path: tuple, ords: list[Column]) -> Column:
        return row_id(self.key, table_name(self.root, table_path(path)), ords)

    def element_ids(self, elements: Column, path: tuple) -> Column:
        return F.transform(elements, lambda _, i: self.uuid(path, [i]))

    def target(self, path: tuple) -> str:
        """The Spark type that holds every value at ``path`` with its tag; ``variant`` if only that does."""
        kinds, elem = self.kinds.get(path, set()), path + ("*",)
        if not kinds or path in self.untagged:
            return "variant"
        if kinds <= {"string", "number", "null"}:
            return "map<string,string>"
        if kinds == {"object"} and not self.nested:
            return "map<string,variant>"
        if kinds == {"object"}:
            names = self.fields.get(path, [])
            if names and all(names) and len({n.upper().lower() for n in names}) == len(names):
                return f"map<string,struct<{', '.join(f'{ident(n)}: {self.target(path + (n,))}' for n in names)}>>"
        if kinds == {"list"} and elem in self.kinds:
            return f"map<string,array<{self.target(elem)}>>"
        return "variant"

    def read(self, w: Column, path: tuple, ords: list[Column]) -> Column:
        """The decoded value of ``w``, which has the type ``target(path)``, in a type that prints as its JSON."""
        if self.target(path) == "variant":
            return self.value(w, path, ords)
        kinds, payload = self.kinds[path], F.map_values(w)[0]
        if kinds == {"object"}:
            return F.when(w.isNotNull(), _sorted_struct(self.object_entries(payload, path, ords, cast=True)))
        if kinds == {"list"}:
            return F.transform(payload, lambda e, i: self.read(e, path + ("*",), ords + [i]))
        tag, out = F.lower(F.map_keys(w)[0]), payload
        if "number" in kinds and self.numbers == "number":
            number = F.when(payload.rlike(JSON_NUMBER_PATTERN), F.try_parse_json(payload)).otherwise(payload.cast("variant"))
            out = number if "string" not in kinds else F.when(tag == "n", number).otherwise(payload.cast("variant"))
        if "null" in kinds:
            out = F.when(tag == "null", variant_null()).otherwise(out.cast("variant"))
        return out

    def value(self, w: Column, path: tuple, ords: list[Column]) -> Column:
        """The decoded VARIANT of typed value ``w`` found at ``path``."""
        both = F.struct(w.alias("value"), as_map(w).alias("fields"))
        return _bound(both, lambda b: self._value(b["value"], b["fields"], path, ords))

    def _value(self, w: Column, fields: Column, path: tuple, ords: list[Column]) -> Column:
        kinds = self.kinds.get(path, set())
        tag, payload = _tag_payload_of(fields)
        text = F.try_variant_get(F.coalesce(payload, w), "$", "string")
        out = F.when(w.isNull(), F.lit(None).cast("variant")).when(F.is_variant_null(w), variant_null())
        if "string" in kinds:
            out = out.when(tag == "s", text.cast("variant"))
        if "number" in kinds:
            if self.numbers == "number":
                number = F.when(text.rlike(JSON_NUMBER_PATTERN), F.try_parse_json(text)).otherwise(
                    text.cast("variant")
                )
            else:
                number = text.cast("variant")
            out = out.when(tag == "n", number)
        if "boolean" in kinds:
            out = out.when(tag == "bool", payload)
        if "null" in kinds:
            out = out.when(tag == "null", variant_null())
        if "object" in kinds:
            out = out.when(tag == "m", self.object(payload, path, ords))
        if "list" in kinds:
            out = out.when(tag == "l", self.list(payload, path, ords))
        return out.otherwise(w)

    def object(self, obj: Column, path: tuple, ords: list[Column]) -> Column:
        return variant_object(self.object_entries(obj, path, ords))

    def object_entries(self, obj: Column, path: tuple, ords: list[Column], cast: bool = False) -> list[tuple[str, Column]]:
        names = self.fields.get(path, [])
        annotated = self.annotate and bool(path)
        entries = [
            (n, self.read(obj[n], path + (n,), ords) if cast else self.value(field(obj, n), path + (n,), ords))
            for n in names
            if not (annotated and n in ANNOTATION_FIELDS)
        ]
        if annotated:
            rowid = F.coalesce(self.rowid.cast("variant"), variant_null())
            entries += [("uuid", self.uuid(path, ords).cast("variant")), ("rowid", rowid)]
        return entries

    def list(self, payload: Column, path: tuple, ords: list[Column]) -> Column:
        elem = path + ("*",)
        arr = as_array(payload)
        if elem not in self.kinds:
            return F.to_variant_object(F.coalesce(arr, F.array().cast("array<variant>")))
        return F.to_variant_object(F.transform(arr, lambda e, i: self.value(e, elem, ords + [i])))

    def root_field(self, doc: Column, name: str, target: str | None = None) -> Column:
        """Root field ``name`` in the type ``target((name,))``, or in another one."""
        path, target = field_path(name), target or self.target((name,))
        return field(doc, name) if path is None else F.try_variant_get(doc, path, target)

    def readable(self, name: str) -> bool:
        """Whether root field ``name`` can be read into a type other than VARIANT."""
        return field_path(name) is not None and self.target((name,)) != "variant"


def _decoded(df: DataFrame, decoder: Decoder, doc_col: str, key_col: str, keep: list[str]) -> tuple[DataFrame, list[tuple[str, Column]]]:
    """Decode root fields one column each, then assemble: small generated methods."""
    names = decoder.fields.get((), [])
    doc = F.col(doc_col)
    carried = dict.fromkeys([*keep, *(["__rowid", key_col] if decoder.annotate else [])])
    fields = df.select(*carried, *(decoder.root_field(doc, n).alias(f"__w{i}") for i, n in enumerate(names)))
    values = (
        decoder.read(F.col(f"__w{i}"), (n,), []) if decoder.readable(n) else decoder.value(F.col(f"__w{i}"), (n,), [])
        for i, n in enumerate(names)
    )
    staged = fields.select(*keep, *(v.alias(f"__d{i}") for i, v in enumerate(values)))
    return staged, [(n, F.col(f"__d{i}")) for i, n in enumerate(names)]


def decode_documents(
    docs: DataFrame,
    shape: Shape,
    numbers: str = "number",
    doc_col: str = "doc",
    keep: list[str] | None = None,
    annotate: bool = False,
    root: str = "trademark",
    key_col: str = "root_key",
    rowid_field: str | None = None,
) -> DataFrame:
    """``keep`` columns plus ``doc``: each typed document decoded to plain JSON text."""
    keep = list(keep or [])
    decoder = Decoder(shape, numbers, annotate, root, F.col(key_col), F.col("__rowid"))
    src = _with_rowid(docs, decoder, rowid_field, doc_col, key_col)
    staged, entries = _decoded(src, decoder, doc_col, key_col, keep)
    return staged.select(*keep, json_object(entries).alias("doc"))


def _with_rowid(docs: DataFrame, decoder: Decoder, rowid_field: str | None, doc_col: str, key_col: str) -> DataFrame:
    if not decoder.annotate:
        return docs
    if rowid_field is None:
        rowid = F.col(key_col).cast("string")
    else:
        w = field(F.col(doc_col), rowid_field)
        tag, payload = _tag_payload(w)
        scalar = tag.isin("s", "n", "bool") | (tag.isNull() & ~as_map(w).isNotNull() & ~as_array(w).isNotNull())
        rowid = F.when(scalar & ~F.is_variant_null(w), F.try_variant_get(F.coalesce(payload, w), "$", "string"))
    return docs.withColumn("__rowid", rowid)


def normalize_flat(docs: DataFrame, doc_col: str = "doc", keep: list[str] | None = None) -> DataFrame:
    """Flatten the top level of typed documents to plain values, as JSON text in ``doc``.

    ``s`` gives its string; ``n`` a 64-bit integer when whole and in range, else a double;
    a bare string stays; any other value (objects, lists, bool and null tags, bare
    numbers) gives the empty string.
    """
    keep = list(keep or [])

    def flat(k: Column, w: Column) -> Column:
        tag, payload = _tag_payload(w)
        text = F.try_variant_get(payload, "$", "string")
        dec = text.try_cast("decimal(38,18)")
        whole = dec.isNotNull() & (dec == F.floor(dec)) & (F.abs(dec) <= F.lit(9223372036854775807))
        number = F.when(whole, dec.try_cast("bigint").cast("variant")).otherwise(
            text.try_cast("double").cast("variant")
        )
        bare_string = F.schema_of_variant(w) == "STRING"
        return (
            F.when(tag == "s", text.cast("variant"))
            .when((tag == "n") & text.try_cast("double").isNotNull(), number)
            .when(tag.isNull() & bare_string, w)
            .otherwise(F.lit("").cast("variant"))
        )

    flat_map = F.transform_values(as_map(F.col(doc_col)), flat)
    return docs.select(*keep, F.to_json(F.to_variant_object(flat_map)).alias("doc"))


def get_field(
    docs: DataFrame, shape: Shape, name: str, kind: str, doc_col: str = "doc", keep: list[str] | None = None
) -> DataFrame:
    """``value``: root field ``name`` decoded as JSON text when it is a ``kind``, else NULL."""
    keep = list(keep or [])
    decoder = Decoder(shape, "number")
    w = field(F.col(doc_col), name)
    tag, payload = _tag_payload(w)
    wanted = {"list": "l", "object": "m"}[kind]
    body = decoder.list(payload, (name,), []) if kind == "list" else decoder.object(payload, (name,), [])
    return docs.select(*keep, F.when(tag == wanted, F.to_json(body)).alias("value"))


def explode_objects(
    docs: DataFrame, shape: Shape, name: str, doc_col: str = "doc", keep: list[str] | None = None
) -> DataFrame:
    """One row per object element of root list ``name``: ``pos`` and decoded ``element``."""
    keep = list(keep or [])
    decoder = Decoder(shape, "number")
    w = field(F.col(doc_col), name)
    tag, payload = _tag_payload(w)
    arr = F.when(tag == "l", as_array(payload))
    exploded = docs.select(*keep, F.posexplode(arr).alias("pos", "__e"))
    etag, epayload = _tag_payload(F.col("__e"))
    elem = (name, "*")
    body = decoder.object(epayload, elem, []) if elem in decoder.kinds else F.lit(None).cast("variant")
    return exploded.where(etag == "m").select(*keep, F.col("pos").cast("int").alias("pos"), F.to_json(body).alias("element"))


def annotated_root(
    docs: DataFrame,
    shape: Shape,
    root: str,
    key_col: str = "root_key",
    rowid_field: str | None = None,
    doc_col: str = "doc",
    keep: list[str] | None = None,
    replace_lists: bool = False,
    replace_objects: bool = False,
) -> DataFrame:
    """Decoded, annotated documents with root containers optionally replaced by ids.

    ``replace_lists`` turns every root list of objects only (not empty) into the array of
    the objects' ``uuid``; ``replace_objects`` turns every root object into its ``uuid``.
    """
    keep = list(keep or [])
    decoder = Decoder(shape, "number", True, root, F.col(key_col), F.col("__rowid"))
    src = _with_rowid(docs, decoder, rowid_field, doc_col, key_col)
    doc, names = F.col(doc_col), decoder.fields.get((), [])
    fields, entries = [], []
    for i, name in enumerate(names):
        path, w = (name,), F.col(f"__w{i}")
        elem = path + ("*",)
        kinds, readable = decoder.kinds.get(path, set()), decoder.readable(name)
        ids_only = replace_lists and kinds == {"list"} and decoder.kinds.get(elem) == {"object"} and elem not in decoder.untagged
        if readable and ids_only:
            # the elements themselves are not needed, so none is copied
            fields.append(decoder.root_field(doc, name, "map<string,array<boolean>>"))
            entries.append((name, decoder.element_ids(F.map_values(w)[0], elem)))
        elif readable and replace_objects and kinds == {"object"}:
            fields.append(decoder.root_field(doc, name, "map<string,boolean>"))
            entries.append((name, F.when(w.isNotNull(), decoder.uuid(path, []))))
        elif readable and not (replace_lists and kinds == {"list"}):
            fields.append(decoder.root_field(doc, name))
            entries.append((name, decoder.read(w, path, [])))
        else:
            fields.append(field(doc, name))
            entries.append((name, _mixed_root_value(decoder, w, path, replace_lists, replace_objects)))
    carried = dict.fromkeys([*keep, key_col, "__rowid"])
    staged = src.select(*carried, *(v.alias(f"__w{i}") for i, v in enumerate(fields)))
    staged = staged.select(*keep, *(v.alias(f"__d{i}") for i, (_, v) in enumerate(entries)))
    return staged.select(*keep, json_object([(n, F.col(f"__d{i}")) for i, n in enumerate(names)]).alias("doc"))


def _mixed_root_value(decoder: Decoder, w: Column, path: tuple, replace_lists: bool, replace_objects: bool) -> Column:
    """A root value of a field that holds several kinds of value, or bare ones, with containers replaced by ids."""
    decoded = decoder.value(w, path, [])
    tag, payload = _tag_payload(w)
    kinds = decoder.kinds.get(path, set())
    if replace_objects and "object" in kinds:
        decoded = F.when(tag == "m", decoder.uuid(path, []).cast("variant")).otherwise(decoded)
    if replace_lists and "list" in kinds:
        arr = as_array(payload)
        all_objects = F.forall(arr, lambda e: _tag_payload(e)[0] == "m")
        ids = F.to_variant_object(F.transform(arr, lambda e, i: decoder.uuid(path + ("*",), [i]).cast("variant")))
        decoded = F.when((tag == "l") & (F.size(arr) > 0) & all_objects, ids).otherwise(decoded)
    return decoded


def object_id(
    docs: DataFrame, root: str, name: str, key_col: str = "root_key", doc_col: str = "doc", keep: list[str] | None = None
) -> DataFrame:
    """The ``uuid`` annotation gives root object ``name`` (NULL when not an object)."""
    keep = list(keep or [])
    tag, _ = _tag_payload(field(F.col(doc_col), name))
    uid = row_id(F.col(key_col), table_name(root, (name,)), [])
    return docs.select(*keep, F.when(tag == "m", uid).alias(name))


def split_named(
    docs: DataFrame,
    shape: Shape,
    root: str,
    lists: list[str],
    objects: list[str],
    key_col: str = "root_key",
    rowid_field: str | None = None,
    doc_col: str = "doc",
) -> dict[str, DataFrame]:
    """Named lists and objects as their own outputs, plus ``main`` with ids in their place.

    Each object element of a named root list gives one record (the annotated element) in
    the output named after the list; a named root object gives one record in its own
    output; ``main`` holds every document with root lists of objects replaced by their
    ids and root objects by their id.  Every output has ``record`` (JSON text); ids in
    ``main`` match those in the named outputs, since both come from the key and positions.
    """
    decoder = Decoder(shape, "number", True, root, F.col(key_col), F.col("__rowid"))
    src = _with_rowid(docs, decoder, rowid_field, doc_col, key_col)
    doc = F.col(doc_col)
    out: dict[str, DataFrame] = {}
    for name in lists:
        elem = (name, "*")
        if decoder.readable(name) and decoder.kinds[name,] == {"list"} and decoder.kinds[elem] == {"object"} and decoder.target(elem) != "variant":
            elements = F.map_values(decoder.root_field(doc, name))[0]
            exploded = src.select(key_col, "__rowid", F.posexplode(elements).alias("__pos", "__e"))
            out[name] = exploded.select(F.to_json(decoder.read(F.col("__e"), elem, [F.col("__pos")])).alias("record"))
            continue
        tag, payload = _tag_payload(field(doc, name))
        exploded = src.select(
            key_col, "__rowid", F.posexplode(F.when(tag == "l", as_array(payload))).alias("__pos", "__e")
        )
        etag, epayload = _tag_payload(F.col("__e"))
        body = decoder.object(epayload, elem, [F.col("__pos")]) if elem in decoder.kinds else None
        if body is None:
            out[name] = exploded.where(F.lit(False)).select(F.lit(None).cast("string").alias("record"))
        else:
            out[name] = exploded.where(etag == "m").select(F.to_json(body).alias("record"))
    for name in objects:
        tag, payload = _tag_payload(field(doc, name))
        path = (name,)
        body = decoder.object(payload, path, []) if "object" in decoder.kinds.get(path, set()) else None
        if body is None:
            out[name] = src.where(F.lit(False)).select(F.lit(None).cast("string").alias("record"))
        else:
            out[name] = src.where(tag == "m").select(F.to_json(body).alias("record"))
    main = annotated_root(
        docs, shape, root, key_col, rowid_field, doc_col, keep=[], replace_lists=True, replace_objects=True
    )
    out["main"] = main.select(F.col("doc").alias("record"))
    return out
