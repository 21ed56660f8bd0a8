"""Queries over the change feed, the current snapshot and the class lookups."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.operators import changes as chg
from shredkit.operators import classes
from shredkit.operators import documents as docops
from shredkit.operators import profile
from shredkit.operators.shred import shred
from shredkit.plans.family import known_plan
from shredkit.plans.shape import discover_shape
from shredkit.queries.common import CHANGES, CLASSES, KEY, ROOT, export_docs, ncl_docs, table
from shredkit.session import work_dir
from shredkit.sinks.family_store import FamilyStore
from shredkit.sinks.files import StagedOutput

# DuckDB reference SQL over the flat tables: distinct events arriving over a day late.
LATE_CHANGE_EVENTS_SQL = """
SELECT DISTINCT event_id, trademark_id,
       CAST(floor((epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM tm_changes
WHERE epoch_us(arrival_time) - epoch_us(event_time) > 86400000000
"""

# Whitespace runs, as Unicode defines white space.
WHITESPACE = r"(?U)\s+"


def normalize_term(c) -> F.Column:
    """Trim, collapse each run of white space to one space, lower-case."""
    return F.lower(F.trim(F.regexp_replace(c, WHITESPACE, " ")))


def class_number(text) -> F.Column:
    """An integer class number 1-45 from text (spaces trimmed), else NULL."""
    t = F.regexp_replace(text, r"^(?U)\s+|(?U)\s+$", "")
    n = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    return F.when((n >= 1) & (n <= 45), n)


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current record of every key from the feed: latest event wins, removals delete."""
    latest = chg.latest_events(table(spark, data_dir, CHANGES)).persist(StorageLevel.MEMORY_AND_DISK)
    live = latest.where(F.col("op") != chg.REMOVE_OP)
    docs = live.select(KEY, "event_id", "event_time", F.parse_json("image").alias("doc"))
    shape = discover_shape(docs, typed=True, numbers="string")
    decoded = docops.decode_documents(docs, shape, numbers="string", keep=[KEY, "event_id", "event_time"])
    return decoded.select(KEY, "event_id", "event_time", "doc")


def change_feed_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every state of each trademark with its validity period, written as a table.

    The trademarks as they stood at a time ``t`` are the rows with ``valid_from <= t`` whose ``valid_to``
    is later than ``t`` or NULL.
    """
    kept = [KEY, "event_id", "valid_from", "valid_to"]
    states = chg.change_history(table(spark, data_dir, CHANGES)).select(*kept, F.parse_json("image").alias("doc"))
    states = states.persist(StorageLevel.MEMORY_AND_DISK)
    shape = discover_shape(states, typed=True, numbers="string")
    staged = StagedOutput(spark, out or work_dir(spark, "history"))
    docops.decode_documents(states, shape, numbers="string", keep=kept).write.parquet(staged.staged("history"))
    states.unpersist()
    return spark.read.parquet(staged.publish(["history"])["history"])


def late_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events that arrived more than a day after they happened."""
    return chg.late_events(table(spark, data_dir, CHANGES))


def snapshot_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right export lines chosen by the latest snapshot (one per key), persisted."""
    docs = export_docs(spark, data_dir)
    chosen = profile.latest_per_key(docs).select("line_id")
    return docs.join(chosen, "line_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable event per key, with the image parsed."""
    latest = chg.latest_events(table(spark, data_dir, CHANGES))
    return latest.select(KEY, "op", F.parse_json("image").alias("doc")).persist(StorageLevel.MEMORY_AND_DISK)


def merged_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``trademark_id, origin, doc`` (typed VARIANT) after upserting the feed into the export."""
    base = snapshot_docs(spark, data_dir).select(F.col("root_key").alias(KEY), F.col("doc"))
    feed = _feed(spark, data_dir)
    return chg.merge_snapshot(
        base.select(KEY, F.to_json("doc").alias("doc")), feed.select(KEY, "op", F.to_json("doc").alias("doc"))
    )


def merge_changes_into_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The export snapshot with the feed upserted, written as a table keyed by trademark_id."""
    merged = merged_snapshot(spark, data_dir).select(KEY, "origin", F.parse_json("doc").alias("doc"))
    merged = merged.persist(StorageLevel.MEMORY_AND_DISK)
    shape = discover_shape(merged, typed=True, numbers="string")
    decoded = docops.decode_documents(merged, shape, numbers="string", keep=[KEY, "origin"])
    staged = StagedOutput(spark, out or work_dir(spark, "snapshot"))
    decoded.repartition(F.col(KEY)).write.mode("errorifexists").parquet(staged.staged("snapshot"))
    path = staged.publish(["snapshot"])["snapshot"]
    return spark.read.parquet(path).select(KEY, "origin", "doc")


def merge_shredded_family(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows per table after replacing changed keys' rows in every table of the family.

    The family starts from the export snapshot.  The feed then rewrites only the buckets of the keys
    it names, and all tables move on to the new version at once.  A rerun on the same ``out`` goes on
    from the step that was published last.
    """
    family = FamilyStore(spark, out or work_dir(spark, "family"), ROOT, KEY)
    if family.manifest() is None:
        family.replace(snapshot_docs(spark, data_dir).select(F.col("root_key").alias(KEY), "doc"), label="export")
    feed = _feed(spark, data_dir)
    family.replace(feed.where(F.col("op") != chg.REMOVE_OP), feed, label="changes")
    return family.row_counts()


def class_counts_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trademarks per office and class, with the class kind and heading.

    The root country is carried into the class rows while shredding, so no join between
    shredded tables is needed; the 45-row class lookup is broadcast.
    """
    docs = snapshot_docs(spark, data_dir)
    docs = docs.withColumn("__country", profile.root_text(F.col("doc"), "country"))
    plan = known_plan(ROOT, KEY, {("ncl",): {"code": "string"}}, lists={("ncl",)})
    family = shred(docs, ROOT, KEY, typed=True, plan=plan, extra=["__country"])
    ncl = family.tables["trademark_ncl"].select(
        F.col("__country").alias("country"), KEY, class_number(F.col("code")).alias("class_no")
    ).where(F.col("class_no").isNotNull())
    counts = ncl.groupBy("country", "class_no").agg(F.count_distinct(KEY).alias("trademarks"))
    classes = table(spark, data_dir, CLASSES).select("class_no", "kind", "heading")
    return counts.join(classes, "class_no", "left").select(
        "country", F.col("class_no").cast("int"), "kind", "heading", "trademarks"
    )


def unlisted_goods_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms used in current trademarks that the class-term lists do not hold for that class.

    Each document's class is carried into its term rows while shredding, and each class
    element's number into its own terms by line and position, so terms never pair with
    another document's class.
    """
    listed_docs = ncl_docs(spark, data_dir).withColumn(
        "__class", class_number(profile.root_text(F.col("doc"), "class_no", typed=False))
    )
    plain_plan = known_plan("ans", "ans_id", {("terms",): {"text": "string"}}, lists={("terms",)}, typed=False,
                            numbers="number")
    plain = shred(listed_docs, "ans", "ans_id", typed=False, plan=plain_plan, extra=["__class"])
    listed = plain.tables["ans_terms"].select(
        F.col("__class").alias("class_no"), normalize_term(F.col("text")).alias("term")
    ).where(F.col("class_no").isNotNull() & F.col("term").isNotNull()).distinct()

    docs = snapshot_docs(spark, data_dir)
    plan = known_plan(
        ROOT, KEY, {("ncl",): {"code": "string"}, ("ncl", "terms"): {"string_field": "string"}},
        lists={("ncl",), ("ncl", "terms")},
    )
    family = shred(docs, ROOT, KEY, typed=True, plan=plan, extra=["line_id"])
    ncl = family.tables["trademark_ncl"].select("line_id", "ncl_row", class_number(F.col("code")).alias("class_no"))
    used_terms = family.tables["trademark_ncl_terms"].select(
        "line_id", KEY, "ncl_row", normalize_term(F.col("string_field")).alias("term")
    )
    used = used_terms.join(ncl.where(F.col("class_no").isNotNull()), ["line_id", "ncl_row"])
    used = used.where(F.col("term").isNotNull())
    unlisted = used.join(listed, ["class_no", "term"], "left_anti")
    return unlisted.groupBy("class_no", "term").agg(F.count_distinct(KEY).alias("trademarks")).select(
        F.col("class_no").cast("int"), "term", "trademarks"
    )


def _class_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = ncl_docs(spark, data_dir)
    return docs.select(
        "line_id",
        F.col("root_key").alias("ans_id"),
        classes.term_text(F.col("doc")).alias("text"),
        class_number(profile.root_text(F.col("doc"), "class_no", typed=False)).alias("class_no"),
    )


def class_from_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted class of every class-term document whose class is missing.

    A model is fitted on the documents with a class (1-45) and scores the others.
    """
    docs = _class_docs(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = classes.fit_classes(docs.where(F.col("class_no").isNotNull()))
    return classes.predict_classes(model, docs.where(F.col("class_no").isNull()), ["line_id", "ans_id"])
