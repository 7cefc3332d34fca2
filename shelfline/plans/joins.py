"""The shared checkpoint folder, and dense numbering that no single task does."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if not conf:
            if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
                raise RuntimeError("spark.checkpoint.dir is not set; configure a shared checkpoint folder")
            conf = tempfile.mkdtemp(prefix="shelfline-")  # one machine: every task sees it
        spark.sparkContext.setCheckpointDir(conf)
        d = spark.sparkContext.getCheckpointDir()
    return d


def free_shuffles(spark: SparkSession) -> None:
    """Have the session delete a query's shuffle files when it ends, and not when the driver collects its garbage."""
    spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order_cols: list, id_col: str, start: int = 0,
                num_partitions: int | None = None) -> DataFrame:
    """Dense ids ``start + 1, start + 2, ...`` following a total order, without a single-task window.

    Rows are range-partitioned on the full order key (so a hot leading value is
    still split), sorted within partitions and checkpointed, which fixes the
    partitioning for the two passes below and cuts lineage. Each partition's
    row count then gives its offset, and a row's id is its partition offset
    plus its position. Only the per-partition counts (one row per partition)
    are broadcast. ``order_cols`` must be a total order for the ids to be
    deterministic.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*",
        F.shiftright(F.col("_mid"), 33).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_part", "inner").withColumn(
        id_col, F.lit(start) + F.col("_off") + F.col("_pos") + F.lit(1)
    )
    return out.drop("_mid", "_part", "_pos", "_off")
