"""Line sources: read text lines, strip the export envelope, parse, validate and count.

A *line frame* is any DataFrame with a string column of raw lines (``value`` by default).
:func:`parse_lines` adds, without leaving the JVM:

* ``payload``: the line without its envelope (typed exports) or the line itself;
* ``doc``: the payload parsed to VARIANT, NULL unless it is exactly one JSON object with
  no repeated field name anywhere;
* ``status``: ``blank``, ``wrong`` or ``right``;
* ``reason``: the first reason a line is not right (NULL for right lines);
* ``root_key``: the root key as text for right lines, else NULL.

Every later stage works on right lines only, so a document is shredded whole or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.functions.values import bare_kind, field, part_exprs, values_for

TYPED_PREFIX = 32
TYPED_SUFFIX = 3

BLANK_PATTERN = r"^[\x00-\x20]*$"
OBJECT_START_PATTERN = r"^[ \t\n\r]*\{"

# A VARIANT can take four times the bytes of its text; above this size one may fail for its size alone.
LARGE_DOCUMENT = 32 * 1024 * 1024

REASONS = ("blank", "short", "not_json", "not_object", "repeated_field", "repeated_field_or_too_large", "no_key", "bad_key")


def read_lines(spark: SparkSession, path: str | list[str], partitions: int | None = None) -> DataFrame:
    """Read text files as one row per line in column ``value``, with its ``export_file``.

    Files are split by Spark's file source, so no shuffle happens unless ``partitions``
    asks to spread the lines over that many tasks.
    """
    df = spark.read.text(path).withColumn("export_file", F.input_file_name())
    if partitions:
        df = df.repartition(partitions)
    return df


def is_blank(value: Column) -> Column:
    """Empty, NULL, or made only of characters up to U+0020."""
    return value.isNull() | value.rlike(BLANK_PATTERN)


def strip_envelope(value: Column, prefix: int = TYPED_PREFIX, suffix: int = TYPED_SUFFIX) -> Column:
    """The line without its first ``prefix`` and last ``suffix`` code points."""
    if not prefix and not suffix:
        return value
    return F.when(
        F.char_length(value) >= prefix + suffix,
        value.substr(F.lit(prefix + 1), F.char_length(value) - prefix - suffix),
    )


def single_json_value(text: Column) -> Column:
    """True when ``text`` holds exactly one JSON value, white space around it aside.

    The variant parser stops after the first value and ignores whatever follows.  The text is
    therefore also read as the first element of an array whose second is a hash of the text: content
    that ends the array early, or adds elements to it, would have to hold its own hash.
    """
    mark = F.xxhash64(text).cast("string")
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), text, F.lit(","), mark, F.lit("]")), "$[1]") == mark, F.lit(False))


def json_object_reason(text: Column, doc: Column) -> Column:
    """Why ``text``, of which ``doc`` is the parsed value, is not one JSON object; NULL if it is.

    A large object that VARIANT cannot hold is set aside under a reason of its own: it repeats a
    field name, or it is a good document that is too large.
    """
    starts_object = F.coalesce(text.rlike(OBJECT_START_PATTERN), F.lit(False))
    return (
        F.when(~single_json_value(text), F.lit("not_json"))
        .when(~starts_object, F.lit("not_object"))
        .when(doc.isNotNull(), F.lit(None).cast("string"))
        .when(F.from_json(text, "map<string,string>", {"allowSingleQuotes": "false"}).isNull(), F.lit("not_json"))
        .when(F.octet_length(text) > LARGE_DOCUMENT, F.lit("repeated_field_or_too_large"))
        .otherwise(F.lit("repeated_field"))
    )


def with_json_object(df: DataFrame, text_col: str, doc: str, reason: str) -> DataFrame:
    """Add ``doc``, the parsed value of ``text_col``, and ``reason``, NULL where that is one JSON object.

    Each comes out of a one-row generator: later stages then refer to it, and their predicates (such as
    the right-lines filter) stay above it, so that no text is parsed again.
    """
    parsed = df.select("*", F.inline(F.array(F.struct(F.try_parse_json(F.col(text_col)).alias(doc)))))
    return parsed.select("*", F.inline(F.array(F.struct(json_object_reason(F.col(text_col), F.col(doc)).alias(reason)))))


def _with_key(df: DataFrame, doc: str, key: str, typed: bool) -> DataFrame:
    """Add ``__key`` (the key as text, or NULL) and ``__key_reason``."""
    values = values_for(typed)
    if typed:
        usable = F.col("__kv__t").isin("s", "n") & bare_kind(F.col("__kv__p")).isin("string", "number")
    else:
        usable = values.kind("__kv").isin("string", "number")
    usable = F.coalesce(usable, F.lit(False))
    reason = F.when(F.col("__kv").isNull(), F.lit("no_key")).when(~F.col("__kv_ok"), F.lit("bad_key"))
    return df.select(
        "*",
        field(F.col(doc), key).alias("__kv"),
        *part_exprs(values, ["__kv"]),
        usable.alias("__kv_ok"),
        F.when(F.col("__kv_ok"), values.text("__kv")).alias("__key"),
        reason.alias("__key_reason"),
    ).drop("__kv", "__kv_ok", *values.helper_columns("__kv"), "__kv__m")


def parse_lines(
    df: DataFrame,
    key: str,
    typed: bool = True,
    value_col: str = "value",
    prefix: int | None = None,
    suffix: int | None = None,
    lowercase: bool = False,
) -> DataFrame:
    """Classify and parse every line; see the module docstring for the added columns.

    ``prefix``/``suffix`` default to the typed export envelope (32 and 3 code points)
    and to none for plain lines.  ``lowercase`` first maps each whole line (names, tags
    and values) to lower case, an optional case-insensitive mode.
    """
    if prefix is None:
        prefix = TYPED_PREFIX if typed else 0
    if suffix is None:
        suffix = TYPED_SUFFIX if typed else 0
    value = F.col(value_col)
    if lowercase:
        value = F.lower(value)
    staged = df.withColumn("__line", value)
    line = F.col("__line")
    staged = staged.withColumn("payload", strip_envelope(line, prefix, suffix))
    staged = with_json_object(staged, "payload", "__doc", "__json_reason")
    staged = _with_key(staged, "__doc", key, typed)
    short = F.char_length(line) < prefix + suffix if (prefix or suffix) else F.lit(False)
    reason = (
        F.when(is_blank(line), F.lit("blank"))
        .when(short, F.lit("short"))
        .when(F.col("__json_reason").isNotNull(), F.col("__json_reason"))
        .otherwise(F.col("__key_reason"))
    )
    # from a generator too, so that filters on it do not read the key again
    staged = staged.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))
    status = (
        F.when(F.col("reason") == "blank", F.lit("blank"))
        .when(F.col("reason").isNotNull(), F.lit("wrong"))
        .otherwise(F.lit("right"))
    )
    right = F.col("reason").isNull()
    out = (
        staged.withColumn("status", status)
        .withColumn("doc", F.when(right, F.col("__doc")))
        .withColumn("root_key", F.when(right, F.col("__key")))
    )
    if lowercase:
        out = out.withColumn("folded_value", F.col("__line"))
    return out.drop("__line", "__doc", "__json_reason", "__key", "__key_reason")


def right_documents(parsed: DataFrame) -> DataFrame:
    """Right lines only: the input of every shredding and decoding stage."""
    return parsed.where(F.col("status") == "right")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Blank and wrong lines, with the first reason each one failed."""
    return parsed.where(F.col("status") != "right")


def line_counts(parsed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``total, right_lines, wrong_lines, blank_lines``, optionally per group.

    A single partial aggregation: each task counts its own lines and only the counts
    cross the shuffle.
    """
    aggs = [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "right").alias("right_lines"),
        F.count_if(F.col("status") == "wrong").alias("wrong_lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
    ]
    if by:
        return parsed.groupBy(*by).agg(*aggs)
    return parsed.agg(*aggs)
