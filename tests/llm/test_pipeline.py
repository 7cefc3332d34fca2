"""The stages of the corpus pipeline, and texts that are hard on patterns. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfline.llm import language, licences, pseudonyms, queries, url_lists


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good and bad documents, near copies without ids, a benchmark passage, and columns named like those of the operators."""
    rng = random.Random(8)
    good = [f"word{i}" for i in range(3000)]
    text = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(good, 120)) for i in range(300)] + [(1000 + i, " ".join(["$$$ buy", "now !!!"] * 40)) for i in range(60)]
    copy = docs[0][1].split()
    passage = text(good, 12)
    docs += [(None, " ".join([*copy[:100], f"other{k}", *copy[101:]])) for k in range(3)] + [docs[1], docs[1]]
    docs += [(2000, f"{text(good, 60)} {passage} {text(good, 60)}"), (2001, None), (2002, ""), (1, text(good, 100))]
    path = str(tmp_path_factory.mktemp("corpus"))
    clash = ["n_words", "score", "target", "shard", "slot", "words", "size", "row", "leaks"]
    rows = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), *[7] * len(clash)) for i, t in docs]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in clash)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, int(i < 1000)) for i, _ in docs if i is not None and i < 2000], "doc_id long, quality int").distinct().write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_their_promises(spark, folder):
    stages, docs = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.columns

    def texts(df):
        assert df.columns == before and df.filter("slot <> 7 or n_words <> 7 or leaks <> 7").isEmpty()
        return df.select("doc_id", "text").collect()

    good = stages["quality"](spark, docs, folder)
    assert {r.doc_id for r in texts(good)} >= {*range(300), 2000} and not {r.doc_id for r in texts(good)} & {*range(1000, 1060)}
    single = texts(stages["near_duplicates"](spark, docs.filter("doc_id is null or doc_id < 1000 or doc_id >= 2000"), folder))
    assert len(single) == 300 + 4  # one of the four near copies, 2000, 2001, 2002 and the other text with id 1
    assert sum(r.doc_id in (None, 0) for r in single) == 1 and sum(r.doc_id == 1 for r in single) == 2
    assert 2000 not in {r.doc_id for r in texts(stages["decontamination"](spark, docs, folder))}
    assert stages["decontamination"](spark, docs, folder).count() == docs.count() - 1
    mixed = stages["mix"](spark, docs, folder)
    words = F.sum(F.size(F.filter(F.split("text", r"\s+"), lambda w: w != "")))
    assert texts(mixed) and mixed.agg(words).first()[0] == docs.agg(words).first()[0]
    sharded = stages["shards"](spark, docs, folder)
    assert sharded.count() == docs.count() and sharded.agg(F.max("shard")).first()[0] < queries.SHARDS
    empty = docs.limit(0)
    assert [stage(spark, empty, folder).count() for name, stage in corpus_pipeline.STAGES] == [0] * 5


def test_whole_pipeline(spark, folder):
    out = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in out.select("doc_id").distinct().collect()} <= {None, 2000, 2001, 2002, *range(300)} and out.count() > 250


HARD = {"C lines": "Permission is hereby granted, free of charge, to any person\n" + "C line of old code\n" * 60_000, "dots": "a@b" + ".c" * 500_000,
        "digits": "+1" + " 2" * 500_000, "blanks": " \n" * 500_000, "one word": "x" * 1_000_000}


def test_long_monotonous_texts_pass(spark):
    docs = spark.createDataFrame(list(HARD.items()), "doc_id string, text string").repartition(5)
    assert licences.find_licences(docs).agg(F.count("licences")).first()[0] == len(HARD)
    assert pseudonyms.pseudonymise(docs, "key").agg(F.count("text")).first()[0] == len(HARD)


def test_path_entries_cover_whole_names(spark):
    urls = ["http://a.com/en", "http://a.com/en/x", "http://a.com/england", "http://a.com/en?q", "http://a.com"]
    pages = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("fetched_at", F.lit("2026-01-02").cast("timestamp"))
    listed = spark.createDataFrame([("a.com", "/en", "block")], "domain string, path string, verdict string").withColumn("listed_at", F.lit("2026-01-01").cast("timestamp"))
    got = {r.url for r in url_lists.judge_captures(pages, listed).filter("verdict = 'block'").collect()}
    assert got == {urls[0], urls[1], urls[3]}


def test_language_with_two_short_documents_is_learned(spark):
    rng = random.Random(2)
    rows = [(i, "en", " ".join(rng.choice(["the", "cat", "sat", "on", "mats"]) for _ in range(20))) for i in range(200)]
    rows += [(500, "xx", "zuqo vexi"), (501, "xx", "plonu griv")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    asked = spark.createDataFrame([(1, "vexi plonu"), (2, "the cat")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(asked, language.train(docs)).collect()} == {1: "xx", 2: "en"}
