"""Stored results of jobs that change stock, orders or lists: each run adds a new version of the tables it changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans.joins import checkpoint_dir


class NewState:
    """A new folder for the tables that one run of a job changes.

    No earlier version is touched, so a job that is lost half way leaves the
    previous state whole and can simply run again.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/shelfline-{job}-{uuid.uuid4().hex}"

    def store(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a table and return it as written, so that later steps don't compute it again."""
        frame.write.parquet(f"{self.folder}/{name}")
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")
