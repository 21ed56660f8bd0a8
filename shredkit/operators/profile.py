"""Profiles of export lines and shredded families.

Every profile is a grouped aggregation with a partial (map-side) phase, so a key that
holds a large share of all lines is counted in every task before one row per key and task
crosses the shuffle.  Large values (payloads, whole lines) are grouped by their SHA-256
digest instead of their text, which keeps the shuffle small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shredkit.functions.values import field, ident
from shredkit.operators.shred import Family
from shredkit.plans.family import table_name, table_path
from shredkit.plans.shape import Shape, document_values
from shredkit.sources.lines import is_blank


def digest(c: Column) -> Column:
    return F.sha2(c, 256)


def duplicate_root_keys(docs: DataFrame, key_col: str = "root_key", payload_col: str = "payload") -> DataFrame:
    """Keys with more than one right line: ``lines`` and ``distinct_payloads``."""
    return (
        docs.groupBy(F.col(key_col).alias("trademark_id"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct(digest(F.col(payload_col))).alias("distinct_payloads"))
        .where(F.col("lines") > 1)
    )


def exact_duplicate_lines(lines: DataFrame, value_col: str = "value", id_col: str = "line_id") -> DataFrame:
    """Non-blank lines repeated byte for byte: the first ``line_id`` and ``copies``."""
    value = F.col(value_col)
    return (
        lines.where(~is_blank(value))
        .groupBy(digest(value).alias("__h"), F.length(value).alias("__n"))
        .agg(F.min(id_col).alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("first_line_id", "copies")
    )


def top_keys(docs: DataFrame, n: int = 10, key_col: str = "root_key") -> DataFrame:
    """The ``n`` keys with most lines, ties by key in code-point order, ranked from 1.

    The limit is applied first (a per-task top-n merged on one task), so the ranking
    window only ever sees ``n`` rows.
    """
    counts = docs.groupBy(F.col(key_col).alias("trademark_id")).agg(F.count(F.lit(1)).alias("lines"))
    top = counts.orderBy(F.desc("lines"), F.asc("trademark_id")).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("trademark_id")))
    return top.select(rank.cast("int").alias("rank"), "trademark_id", "lines")


def approx_distinct(docs: DataFrame, key_col: str = "root_key", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct keys (relative standard deviation ``rsd``)."""
    return docs.agg(F.approx_count_distinct(key_col, rsd).cast("double").alias("approx_keys"))


def approx_size_quantiles(
    docs: DataFrame, quantiles=(0.5, 0.9, 0.99), payload_col: str = "payload", accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of payload length in code points (rank error about 1/accuracy)."""
    qs = list(quantiles)
    est = docs.agg(F.percentile_approx(F.char_length(payload_col), qs, accuracy).alias("__v"))
    return est.select(
        F.posexplode("__v").alias("__i", "chars")
    ).select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("__i") + 1).alias("q"), F.col("chars").cast("bigint"))


def heavy_values(values: DataFrame, col: str, share: float = 0.04, out: str = "approx_lines") -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts.

    The grouped count has a map-side phase, and each group is compared with the one-row total.
    """
    present = values.where(F.col(col).isNotNull())
    counts = present.groupBy(col).agg(F.count(F.lit(1)).alias("__c"))
    total = F.broadcast(present.agg(F.count(F.lit(1)).alias("__t")))
    return counts.join(total, F.col("__c") >= F.col("__t") * share).select(col, F.col("__c").cast("double").alias(out))


def sample_lines(docs: DataFrame, fraction: float, seed: int, id_col: str = "line_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, by a hash of its id.

    The decision depends only on the seed and the row's id, so the same data and seed
    give the same rows whatever the partitioning.
    """
    scale = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(scale))
    return docs.where(bucket < F.lit(int(round(fraction * scale))))


def integer_value(text: Column) -> Column:
    """The integer a number text denotes (``12``, ``12.0``), or NULL."""
    dec = text.try_cast("decimal(38,10)")
    return F.when(dec.isNotNull() & (dec == F.floor(dec)), dec.try_cast("bigint"))


def root_text(doc: Column, name: str, typed: bool = True) -> Column:
    """Text of a root scalar field (``s``/``n``/``bool`` payload, or a bare scalar)."""
    w = field(doc, name)
    if not typed:
        return F.when(~w.try_cast("struct<>").isNotNull() & ~w.try_cast("array<boolean>").isNotNull(),
                      F.try_variant_get(w, "$", "string"))
    m = w.try_cast("map<string,variant>")
    one = F.size(m) == 1
    tag = F.when(one, F.lower(F.map_keys(m)[0]))
    payload = F.when(one, F.map_values(m)[0])
    bare = m.isNull() & ~w.try_cast("array<boolean>").isNotNull() & ~F.is_variant_null(w)
    return F.when(tag.isin("s", "n", "bool") | bare, F.try_variant_get(F.coalesce(payload, w), "$", "string"))


def latest_per_key(docs: DataFrame, key_col: str = "root_key", version: Column | None = None) -> DataFrame:
    """One line per key: greatest integer version, then later ``exported_at``, then line_id.

    A ``max`` over a struct is a partial aggregation: skewed keys are reduced in every
    task before the shuffle.  Non-integer versions rank below every integer.
    """
    if version is None:
        version = integer_value(root_text(F.col("doc"), "version"))
    best = F.max(F.struct(version.alias("version"), F.col("exported_at"), F.col("line_id"))).alias("__b")
    chosen = docs.groupBy(F.col(key_col).alias("trademark_id")).agg(best)
    return chosen.select("trademark_id", F.col("__b.line_id").alias("line_id"), F.col("__b.version").alias("version"))


def version_history(docs: DataFrame, key: str) -> DataFrame:
    """One row per distinct document of each key, in order, with the root fields that differ from the one before.

    ``docs`` holds ``key, version, line_id, exported_at`` and ``doc`` as JSON text.  Repeated
    documents are reduced by digest before any are put in order.
    """
    canonical = F.to_json(F.parse_json("doc"))  # prints object keys in order
    versions = (
        docs.withColumn("doc", canonical)
        .groupBy(key, F.sha2("doc", 256).alias("digest"))
        .agg(
            F.min(F.struct("exported_at", "line_id")).alias("first"),
            F.max("version").alias("version"),
            F.count(F.lit(1)).alias("exports"),
            F.first("doc").alias("doc"),
        )
    )
    order = Window.partitionBy(key).orderBy(F.col("version").asc_nulls_first(), "first")
    fields = F.transform_values(F.parse_json("doc").cast("map<string,variant>"), lambda _, value: F.to_json(value))
    placed = versions.withColumn("fields", fields).select(
        "*", F.row_number().over(order).alias("position"), F.lag("fields").over(order).alias("before")
    )
    names = F.array_union(F.map_keys("fields"), F.map_keys("before"))
    changed = F.filter(names, lambda n: ~F.try_element_at("fields", n).eqNullSafe(F.try_element_at("before", n)))
    return placed.select(
        key, "position", "version", "first.line_id", "first.exported_at", "exports", "doc",
        F.sort_array(changed).alias("changed_fields"),
    )


def fill_rates(family: Family) -> DataFrame:
    """``table_name, column_name, rows, filled`` for every column of every table, one job."""
    parts = []
    for name, df in family.tables.items():
        cols = family.plan.tables[name].column_names
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count(F.col(ident(c))).alias(f"__f{i}") for i, c in enumerate(cols)]
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__f{i}").alias("filled")) for i, c in enumerate(cols)])
        )
        parts.append(agg.select(F.lit(name).alias("table_name"), "rows", stacked.alias("__s")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "__s.column_name", "rows", "__s.filled")


def orphan_rows(family: Family) -> DataFrame:
    """``table_name, orphans``: child rows whose parent key chain has no parent row.

    The parent chains are made distinct first (partial aggregation), then matched with a
    null-safe anti join; adaptive execution splits a skewed key's partitions.
    """
    plan = family.plan
    parts = []
    for t in plan.by_depth():
        if t.parent is None:
            continue
        parent = plan.tables[t.parent]
        pkeys = parent.keys
        child = family.tables[t.name].select(*[F.col(ident(k)).alias(f"__c{i}") for i, k in enumerate(pkeys)])
        par = family.tables[parent.name].select(
            *[F.col(ident(k)).alias(f"__p{i}") for i, k in enumerate(pkeys)]
        ).distinct()
        cond = [F.col(f"__c{i}").eqNullSafe(F.col(f"__p{i}")) for i in range(len(pkeys))]
        orphans = child.join(par, cond, "left_anti").agg(F.count(F.lit(1)).alias("orphans"))
        parts.append(orphans.select(F.lit(t.name).alias("table_name"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_length_stats(shape: Shape, root: str, spark) -> DataFrame:
    """Per list table: ``lists, empty_lists, elements, max_len`` from a discovered shape."""
    stats: dict[str, list] = {}
    for r in shape.rows:
        if r.kind != "list":
            continue
        name = table_name(root, table_path(r.path + ("*",)))
        s = stats.setdefault(name, [0, 0, 0, 0])
        s[0] += r.n
        s[1] += r.empty_lists or 0
        s[2] += r.elements or 0
        s[3] = max(s[3], r.max_len or 0)
    rows = [(k, v[0], v[1], v[2], v[3]) for k, v in sorted(stats.items())]
    return spark.createDataFrame(
        rows, "table_name string, lists bigint, empty_lists bigint, elements bigint, max_len int"
    )


def mixed_kind_paths(schema: DataFrame) -> DataFrame:
    """Paths of ``path, kind, n`` rows seen with two or more kinds, kinds sorted."""
    return (
        schema.groupBy("path")
        .agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
        .where(F.size("kinds") >= 2)
    )


def first_seen(docs: DataFrame, typed: bool, depth: int, order: list[str], label: str, doc_col: str = "doc") -> DataFrame:
    """Per ``(path, kind)``: the ``label`` of the first row, by ``order``, holding it.

    One pass reduces them by a partial ``min`` over a struct of the order columns, so a path's
    rows never gather on one task.
    """
    extra = list(dict.fromkeys(order + [label]))
    allv = document_values(docs, typed, "string", depth, doc_col, extra)
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(label).alias("__label"))).alias("__f")
    return allv.groupBy("path", "kind").agg(first).select("path", "kind", F.col("__f.__label").alias(label))


def shape_depth(shape: Shape) -> int:
    return max((len(r.path) for r in shape.rows), default=0)


__all__ = [
    "approx_distinct",
    "approx_size_quantiles",
    "duplicate_root_keys",
    "exact_duplicate_lines",
    "fill_rates",
    "first_seen",
    "heavy_values",
    "latest_per_key",
    "list_length_stats",
    "mixed_kind_paths",
    "orphan_rows",
    "root_text",
    "sample_lines",
    "top_keys",
]
