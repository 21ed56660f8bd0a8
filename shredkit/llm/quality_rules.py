"""Judge documents by rules on their own text and by lines that many documents of a host share.

Lines are normalised and hashed, and the distinct documents that hold each line are counted per
host.  Lines that a large share of them holds are site furniture; a document left with little
text once they are removed is rejected.  Copies of one document share all of their lines without
any of these being furniture: documents with the same set of lines therefore count once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def repeated_window_words(hashes: Column, width: int = 5) -> Column:
    """How many words lie in windows of ``width`` words that occur more than once.

    ``hashes`` has a hash for each window, in order.
    """
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(all_: Column) -> Column:
        twice = F.filter(
            F.transform(
                all_,
                lambda w, k: F.when(
                    (F.get(all_, k + 1)["h"] == w["h"]) | ((k > 0) & (F.get(all_, F.greatest(k - 1, F.lit(0)))["h"] == w["h"])),
                    w["i"],
                ),
            ),
            lambda i: i.isNotNull(),
        )
        return F.sort_array(twice)

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda i, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - i, F.lit(width))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    # a one-element transform binds an array once, however often it is used
    bound = F.transform(F.array(ordered), repeats)
    found = F.get(F.transform(bound, covered), F.lit(0))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(found)


def base_rules(docs: DataFrame) -> DataFrame:
    """Counts over each whole ``text``, beside all other columns."""
    split = docs.withColumn("words", words_of(F.col("text"))).withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)))
    hashed = split.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    at = F.col("word_hashes")
    windows = F.when(
        F.size("words") >= 5,
        F.transform(F.sequence(F.lit(0), F.size("words") - 5), lambda i: F.xxhash64(*(F.get(at, i + k) for k in range(5)))),
    ).otherwise(F.array().cast("array<bigint>"))
    counted = hashed.select(
        *docs.columns,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    return counted.withColumn("n_repeat_words", repeated_window_words(F.col("windows"))).drop("windows")


def line_key(line: Column) -> Column:
    """A hash of the line without regard to case, numbers and white space."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), SPACE, " "), "[0-9]+", "0")))


def judge(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    line_limit: int = 5,
    line_share: float = 0.25,
    least_words: int = 10,
    least_share: float = 0.2,
    body_words: int = 100,
) -> DataFrame:
    """The rule values and the verdict ``kept`` for every row.

    A line is furniture when more than ``line_share`` of the distinct documents of its host hold
    it, and more than ``line_limit`` do.  A document is kept unless a base rule fails or fewer than
    ``least_words`` words, or ``least_share`` of all, are outside furniture.

    Near copies of one text also share their lines.  Where every document that holds a line would go,
    and ``body_words`` or more of their words with it, the one with the smallest id stays, so that no
    long text vanishes from its host.

    NULL text is empty and fails; a NULL host is a host of its own.  Rows that repeat one id,
    text and host get the same verdict.  Other columns of ``docs`` are left out.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )

    def enough_left(words: Column, removed: Column) -> Column:
        return (words - removed >= least_words) & (words - removed >= least_share * words)

    lines = texts.select(
        "id",
        "host",
        F.xxhash64("text").alias("text_hash"),
        F.transform(
            F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)),
            lambda x: F.struct(line_key(x).alias("line"), F.size(words_of(x)).alias("words")),
        ).alias("lines"),
    ).withColumn("n_line_words", F.aggregate("lines.words", F.lit(0).cast("long"), lambda total, n: total + n))
    distinct_docs = lines.select("host", F.array_sort(F.array_distinct("lines.line")).alias("held")).distinct()
    hosts = distinct_docs.groupBy(F.col("host").alias("of_host")).agg(F.count("*").alias("host_docs"))
    shared = (
        distinct_docs.select("host", F.explode("held").alias("line"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("docs"))
        .where(F.col("docs") > line_limit)
        .join(hosts, F.col("host").eqNullSafe(F.col("of_host")))
        .where(F.col("docs") > line_share * F.col("host_docs"))
        .select(F.col("host").alias("shared_host"), F.col("line").alias("shared_line"))
    )
    removed = (
        lines.select("id", "host", "text_hash", "n_line_words", F.posexplode("lines").alias("at", "line"))
        .select("id", "host", "text_hash", "n_line_words", "at", "line.line", "line.words")
        .join(shared, F.col("host").eqNullSafe(F.col("shared_host")) & (F.col("line") == F.col("shared_line")))
        .select("id", "host", "text_hash", "n_line_words", "at", "line", "words")
        .distinct()
        .groupBy("id", "text_hash", "host")
        .agg(F.sum("words").alias("removed"), F.first("n_line_words").alias("n_line_words"), F.collect_set("line").alias("held"))
        .withColumn("depleted", ~enough_left(F.col("n_line_words"), F.col("removed")))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    vanishing = (
        removed.select("id", "host", "text_hash", "removed", "depleted", F.explode("held").alias("line"))
        .groupBy("host", "line")
        .agg(
            F.bool_and("depleted").alias("all_depleted"),
            F.min(F.when(F.col("removed") >= body_words, F.struct("id", "text_hash"))).alias("first"),
        )
        .where(F.col("all_depleted") & F.col("first").isNotNull())
        .select("host", "first.*")
        .distinct()
        .withColumn("last_of_text", F.lit(True))
    )
    keys = ("id", "host", "text_hash")

    def with_columns_of(docs: DataFrame, other: DataFrame, column: str) -> DataFrame:
        found = other.select(*(F.col(k).alias(f"{column}_{k}") for k in keys), column)
        same = [F.col(k).eqNullSafe(F.col(f"{column}_{k}")) for k in keys]
        return docs.join(found, same, "left")

    marked = with_columns_of(removed.select(*keys, "removed"), vanishing, "last_of_text").select(
        *keys, F.struct("removed", "last_of_text").alias("furniture")
    )
    own = base_rules(texts.withColumn("text_hash", F.xxhash64("text"))).drop("text")
    judged = with_columns_of(own, marked, "furniture")
    removed_words = F.coalesce("furniture.removed", F.lit(0)).cast("long")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        removed_words.alias("n_shared_line_words"),
        failed.alias("base_failed"),
        (~failed & (enough_left(F.col("n_words"), removed_words) | F.coalesce("furniture.last_of_text", F.lit(False)))).alias("kept"),
    )
