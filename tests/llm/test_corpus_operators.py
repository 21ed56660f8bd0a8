"""Fill-in-middle, filter audit and language identification on small rows invented here."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shredkit.llm import fill_in_middle, filter_audit, language_id, queries
from shredkit.llm.ngram_join import link_documents
from shredkit.llm.popcount import positional_popcount

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def table_folder(spark, folder, **tables):
    """The rows of each table as Parquet files in ``folder``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    r = random.Random(3)
    out = [None, "", "\n", "one line", "a\nb\r\nc\n", "\n\nx", "holds <S> itself", "é\n中文\n\U0001f600 <\n", "<P\n<S\n<M\n"]
    out += ["".join(r.choice("ab é\n") for _ in range(r.randint(1, 200))) for _ in range(60)]
    return [*out, "long line " * 50_000, "x\n" * 100_000]


def test_middles_match_plain_slicing(spark, texts, out_dir):
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in queries.middles_to_fill(spark, table_folder(spark, f"{out_dir}/in", documents=(rows, DOCS))).collect()}
    forms = set()
    for i, text in enumerate(texts):
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha(f"7:{i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        first, last = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:last], lines[last:]))
        form, output, sizes = "plain", text, (None, None)
        if text and "<S>" not in text:
            form = "spm" if h[3] % 100 < 50 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            sizes = len(prefix), len(middle)
        forms.add(form)
        assert tuple(found[i]) == (i, len(lines), form, *sizes, sha(output), sha(text))
    assert forms == {"plain", "psm", "spm"}


def test_rearranged_rows_keep_their_columns_and_output(spark):
    rows = [(None, "a\nb\n", "old"), (4, "a\nb\n", "old"), (4, "a\nb\n", "old")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fim string").withColumn("form", F.lit("own"))
    done = fill_in_middle.restore(fill_in_middle.rearrange(docs, percent=100)).collect()
    assert [r.restored.text for r in done] == ["a\nb\n"] * 3
    assert all(r.form == "own" and sha(r.fim.output) == r.fim.sha256 for r in done)
    assert done[1] == done[2]
    assert {r.fim.form for r in fill_in_middle.rearrange(docs, percent=0).collect()} == {"plain"}
    assert fill_in_middle.rearrange(docs.where("doc_id < 0")).count() == 0
    with pytest.raises(ValueError):
        fill_in_middle.rearrange(docs, sentinels=("<<", "<M>", "<S>"))


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
def test_positional_popcount_counts_every_bit(kind):
    r = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 4, 100, 1001):
        words = r.integers(0, np.iinfo(kind).max, size, kind, endpoint=True)
        bits = np.iinfo(kind).bits
        assert positional_popcount(words).tolist() == [sum(int(w) >> b & 1 for w in words) for b in range(bits)]


def audit_by_hand(docs, labels):
    """The report by applying the filters in each order to the documents one by one."""
    least = {}
    for i, text, *_ in docs:
        least[text or ""] = min(i, least.get(text or "", i))
    fails = []
    for i, text, lang, *_ in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": re.search(r"[#$%&*|]", text) is not None,
            "E": least[text] < i,
        }
        fails.append((lang or "", {k for k, v in failed.items() if v}, *labels.get(i, (0, 0))))
    out = {}
    for part in {f[0] for f in fails}:
        rows = [f for f in fails if f[0] == part]
        shares = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = sum(name in f[1] for f in rows)
                shares[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), failing - len(gone), sum(f[1] == {name} for f in rows),
                    sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone),
                ]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return out


def test_filter_audit_matches_filtering_in_every_order(spark, out_dir):
    r = random.Random(4)
    vocabulary = ["".join(r.choice("abcdé") for _ in range(5)) for _ in range(2000)]
    docs = []
    for i in range(150):
        text = " ".join(r.choices(vocabulary[: r.choice([60, 2000])], k=r.choice([0, 50, 100, 130])))
        text = text.upper() if r.random() < 0.2 else text
        text = text + " $" if r.random() < 0.2 else text
        docs.append((i, r.choice([None, "", text, text]), r.choice([None, "en", "fr"]), None, 0))
    docs += [(i, docs[i % 20][1], r.choice(["en", "de"]), None, 0) for i in range(150, 260)]
    docs += [docs[3], docs[3]]  # repeated rows, of which none is a repeat of a smaller id
    r.shuffle(docs)
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 400, 2)}
    folder = table_folder(
        spark, f"{out_dir}/in", documents=(docs, DOCS), labels=([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    )
    rows = queries.filter_interactions(spark, folder).collect()
    found = {(x.part, x.filter_order, x.step): list(x)[3:] for x in rows}
    assert len(rows) == len(found) == 4 * 120 * 5
    assert found == audit_by_hand(docs, labels)


def test_filter_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", None, 1), (None, "a", None, 1), (2, "a", None, 1)], "doc_id bigint, text string, lang string, part int")
    labels = spark.createDataFrame([(2, 1, 0), (2, 0, 0), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    step = filter_audit.audit_text_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.part, r.kept, r.removed) for r in step] == [("", 3, 0)]
    assert filter_audit.audit_text_filters(docs.limit(0), labels).count() == 0
    with pytest.raises(ValueError):
        filter_audit.subset_survivors(docs, 6, [])


@pytest.fixture(scope="module")
def spoken():
    """Made-up languages: each has syllables of its own and shares some with the others."""
    r = random.Random(6)
    shared = ["ta", "re", "no", "li"]
    own = {"aa": ["ko", "mu", "shi", "ka"], "bb": ["öst", "rup", "gel", "vün"], "cc": ["中", "文", "字", "语"]}
    rows = []
    for i in range(600):
        lang = r.choice(list(own))
        words = ["".join(r.choices(own[lang] * 2 + shared, k=r.randint(1, 4))) for _ in range(r.randint(20, 80))]
        rows.append((i, " ".join(words), lang, None, 0))
    return rows


def test_languages_of_held_out_texts(spark, spoken, out_dir):
    odd = [(1000, None, "aa", None, 0), (1001, "", None, None, 0), (1002, "12 + 3!\n", "bb", None, 0), (1003, spoken[0][1] * 3000, None, None, 0)]
    folder = table_folder(spark, f"{out_dir}/in", documents=([*spoken, *odd, spoken[5]], DOCS))
    rows = queries.document_languages(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r[0] for r in [*spoken, *odd, spoken[5]])
    found = {r.doc_id: r for r in rows}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [(found[i].lang_pred, lang) for i, _, lang, *_ in spoken if found[i].held_out]
    assert len(held) > 80 and sum(a == b for a, b in held) / len(held) > 0.97
    assert [found[i].lang_pred for i in (1000, 1001, 1002, 1003)] == ["und", "und", "und", spoken[0][2]]


def test_languages_do_not_depend_on_labels_at_prediction(spark, spoken):
    rows = spark.createDataFrame(spoken, DOCS)
    filters = language_id.learn(rows)
    assert set(filters.names) == {"aa", "bb", "cc"}
    swapped = rows.selectExpr("doc_id", "text", "'aa' as lang", "1 as score")
    a, b = ({r.doc_id: r.lang_pred for r in language_id.identify(d, filters).collect()} for d in (rows, swapped))
    assert a == b
    nothing = language_id.learn(rows.where("doc_id < 0"))
    assert {(r.lang_pred, r.score) for r in language_id.identify(rows.limit(3), nothing).collect()} == {("und", 0.0)}
    assert language_id.identify(rows.where("doc_id < 0"), filters).count() == 0


def test_filters_return_every_language_of_an_ngram_beyond_64(spark):
    rows = [(f"l{i:03}", "common " + chr(0x4E00 + i) * 3 + " common") for i in range(70)]
    filters = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert filters.slots.shape[0] == 2
    assert [filters.predict(t)[0] for _, t in rows] == [lang for lang, _ in rows]


def test_linking_documents_leaves_few_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        paths = [files.apply(i) for i in range(files.size())]
        return {p.getName() for p in paths if p.getName().endswith(".data") and p.length() > 5_000}

    # made-up texts: 400 different ones and a near copy of each
    words = [[f"w{i}x{k}" for k in range(60)] for i in range(400)]
    rows = [(i, " ".join(w)) for i, w in enumerate(words)] + [(1000 + i, " ".join([*w, "end"])) for i, w in enumerate(words)]
    before = shuffled()
    linked = link_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert not shuffled() - before
    assert {(r["doc_id"], r["component_id"]) for r in linked.collect()} == {(i, i % 1000) for i, _ in rows}
