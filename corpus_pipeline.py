"""Turn raw documents into a sharded training mix, one written table after another.

Documents that the quality classifier rejects go; one document of each
near-duplicate group stays; documents with benchmark passages go; sources are
mixed to their target weights; the mix is dealt into shards of equal size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm import decontamination, mixing, near_duplicates, quality_classifier, sharding
from shelfline.llm.queries import KEEP_FROM, SHARDS, WEIGHTS
from shelfline.plans.joins import checkpoint_dir

#: Words in a block of the mix.
BLOCK_WORDS = 2048


def _beside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with only the ``used`` columns in sight, so that no other can clash with what an operator adds."""
    return docs.select(*used, F.struct([c for c in docs.columns if c not in used] or [F.lit(0)]).alias("_others"))


def _restore(out: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` again."""
    return out.select(*[F.col(c if c in used else f"_others.`{c}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose quality score is below 0.3; learns from all labels. Null texts are scored as empty ones."""
    weights = quality_classifier.train(docs.select("doc_id", "text"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality_classifier.score(_beside(docs, "text"), weights)
    return _restore(scored.filter(F.col("score") >= KEEP_FROM), docs, "text")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group.

    Documents are told apart by a hash of id and text, so those with a null or
    repeated id are judged like any other; rows equal in both count once.
    """
    rows = _beside(docs, "text").withColumn("row", F.xxhash64("_others.doc_id", "text"))
    kept = near_duplicates.near_duplicates(rows.select("row", "text"), id_col="row").filter("kept").select("row")
    return _restore(rows.join(kept, "row", "left_semi").dropDuplicates(["row"]), docs, "text")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark. Null texts hold none."""
    found = decontamination.find_leaks(_beside(docs, "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _restore(found.filter(F.size("leaks") == 0), docs, "text")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of words; a document appears as often, and as far, as the mix takes it.

    A null source counts as one more source. Texts without words go.
    """
    used = ("doc_id", "text", "source")
    sized = mixing.with_word_count(_beside(docs, *used).withColumn("source", F.col("source").cast("string")))
    mixed = mixing.mix_sources(sized, WEIGHTS, text_col="text", block_words=BLOCK_WORDS)
    return _restore(mixed.filter("shard is not null"), docs, *used).withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mix into shards of near-equal bytes; adds shard and slot, in place of columns with these names."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 16
    return sharding.shard_by_bytes(docs.drop("shard", "slot"), F.xxhash64("text"), size, F.col("doc_id"), SHARDS)


STAGES = [("quality", keep_good), ("near_duplicates", keep_one_of_each), ("decontamination", drop_leaks), ("mix", mix), ("shards", shard)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents; each one's result is written to a new folder and read by the next."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
