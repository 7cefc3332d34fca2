"""Jobs that apply the text operators to whole tables: functions of (spark, folder with the tables)."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import (decontamination, language, lexical_search, licences, mixing, near_duplicates, pseudonyms, quality_classifier,
                           quality_rules, sharding, vector_search)
from shelfline.llm.frames import settle

SHARDS = 40
#: Session setting that holds the secret for pseudonyms; without it each run draws its own.
KEY_SETTING = "spark.shelfline.pseudonymKey"
WEIGHTS = [1.0, 2.0, 3.0]
KEEP_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(id_col: str, n: int) -> Column:
    """Splits documents into ``n`` parts by their id, for held-out tests."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % n, F.lit(-1))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of near-equal bytes, equal texts together.

    A document counts its UTF-8 bytes plus 16.
    """
    rows = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"), F.sha2("text", 256).alias("copy"))
    out = sharding.shard_by_bytes(rows, F.col("copy"), F.col("size"), F.col("doc_id"), SHARDS)
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", _remainder("doc_id", 4) == 2)
    model = language.train(docs.filter("not held_out"))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with valid personal numbers, dates and addresses replaced by pseudonyms."""
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonyms.pseudonymise(_table(spark, folder, "documents").select("doc_id", "text"), key)


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: 5-word shingles, similarity of 75 % or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and keep those that pass the base rules and the certified cutoffs of their language."""
    docs = _table(spark, folder, "documents").select("doc_id", "lang", "text")
    measured = settle(quality_rules.measure(docs))
    cutoffs = quality_rules.fit_cutoffs(measured, _table(spark, folder, "labels"), "lang")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    out = quality_rules.apply_cutoffs(measured, cutoffs, "lang").withColumn("base_failed", failed)
    return out.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                      (~F.col("base_failed") & (F.size("rejected_by") == 0)).alias("kept"), "rejected_by")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with source weights 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", F.col("source").cast("string").alias("source"), "text")
    sized = settle(mixing.with_word_count(docs).drop("text").withColumn("row", F.monotonically_increasing_id()))
    mix = mixing.mix_sources(sized, WEIGHTS)
    taken = mix.groupBy("row").agg(*[F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")],
                                   F.sum("words").alias("taken"))
    return taken.drop("row")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a 10-word window of a benchmark item, and the items found."""
    found = decontamination.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda n, s: n + s.end - s.begin)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"), (F.size("leaks") > 0).alias("contaminated"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states, and the sentences that state them."""
    return licences.find_licences(_table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", _remainder("doc_id", 5) == 0)
    weights = quality_classifier.train(docs.filter("not held_out"), _table(spark, folder, "labels"))
    return quality_classifier.score(docs, weights).select(
        "doc_id", "held_out", "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def find_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.search(vectors, vectors.filter("vec_id % 100 = 0"))
