"""Apply the text operators to a folder of Parquet tables; each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shredkit.llm import (
    bpe_automaton, chat_format, fill_in_middle, filter_audit, html_text, language_id, mixing, ngram_join, quality_model,
    quality_rules, secret_scan, token_planes, top_k,
)
from shredkit.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of the three basic kinds, and all spans as text."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents"))
    basic = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in basic),
        F.sha2(joined(of(*basic)), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document by the token automaton and decode it again, with digests of ids and text."""
    return bpe_automaton.encode_texts(_table(spark, data_dir, "documents"), _tokenizer(), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids, each closed by id 2, as byte planes, and describe what the files hold."""
    path = work_dir(spark, "token-planes")
    token_planes.write_planes(_table(spark, data_dir, "documents"), _tokenizer(), path, end_id=2)
    return token_planes.read_planes(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule values and verdict for every document, with lines counted per source."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation rendered from the perspective of each of its speakers."""
    return chat_format.rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of 150% of all words, weighted 5, 2, 1 by source, takes from every document."""
    mixed = mixing.mix(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "mix.shards"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others, in steps of 1/1024."""
    value = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    vectors = (
        _table(spark, data_dir, "embeddings")
        .where(finite)
        .select(F.col("vec_id").alias("id"), F.transform(value, lambda x: F.floor(x * 1024)).alias("vector"))
    )
    return top_k.top_k(vectors, vectors.where(F.col("id") % 100 == 0))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of every document under links between texts with similar sets of 4-word shingles."""
    return ngram_join.link_documents(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is kept."""
    return quality_model.score_quality(_table(spark, data_dir, "documents"))


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the output and of the text rebuilt from it."""
    arranged = fill_in_middle.rearrange(_table(spark, data_dir, "documents").select("doc_id", "text"))
    arranged = arranged.select("doc_id", "fim")
    return fill_in_middle.restore(arranged).select(
        "doc_id",
        "fim.n",
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.col("fim.sha256").alias("output_sha256"),
        F.col("restored.sha256").alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in every order, by language, and how many labelled documents that costs."""
    return filter_audit.audit_text_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents takes no part in learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    filters = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
