"""The corpus pipeline on small tables invented here, odd rows included."""

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def prose():
    r = random.Random(8)
    words = ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 9))) for _ in range(3000)]

    def text():
        return " ".join(f"{' '.join(r.choices(words, k=r.randint(6, 14))).capitalize()}." for _ in range(12))

    return [text() for _ in range(60)]


def test_one_row_of_repeated_and_similar_documents_stays(spark, prose):
    near = prose[0].replace(prose[0].split()[40], "other", 1)
    rows = [(1, prose[0]), (1, prose[0]), (2, prose[0]), (3, near), (4, prose[1]), (5, None), (6, ""), (None, prose[2]), (None, prose[2])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, 4: 1, 5: 1, 6: 1, None: 2}
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_mixing_keeps_the_columns_and_spreads_repeats(spark, prose):
    rows = [(i, t, "s", f"own {i}", 7) for i, t in enumerate(prose)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard string, taking int")
    drawn = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(tuple(r) == rows[r.doc_id] for r in drawn)
    assert 60 < len(drawn) <= 120
    ids = [r.doc_id for r in drawn]
    assert sum(a == b for a, b in zip(ids, ids[1:])) < 10


def test_redaction_works_without_a_length(spark):
    # the credential is made up for the test
    docs = spark.createDataFrame([(1, "password = abcdef123456"), (2, None)], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in corpus_pipeline.redact_secrets(spark, docs, "").collect()}
    assert "abcdef123456" not in found[1]


def test_the_whole_pipeline_returns_ids_that_decode_to_kept_texts(spark, prose, out_dir):
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate([*prose, prose[0], None, ""])]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{out_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, out_dir).collect()
    assert len({r.doc_id for r in result}) > 30
    assert all(r.decoded == rows[r.doc_id][1] and r.doc_id < 60 for r in result)
