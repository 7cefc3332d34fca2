"""Typed readers for the source tables, as batch or as streams.

Tables are read with the declared schemas of :mod:`shelfline.sources.schemas`.
Before a batch read, the file's own footer schema is compared with the declared
one (a metadata read, no data scan); a mismatch raises :class:`SchemaMismatch`
in strict mode, so a drifted export never reaches the load.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.sources.schemas import SCHEMAS, SOURCE_TABLES, same_shape


class SchemaMismatch(ValueError):
    """A source file does not have the declared columns and types."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(root, f"{name}.{fmt}")


def file_schema(spark: SparkSession, root: str, name: str, fmt: str = "parquet"):
    """Schema recorded in the file itself (parquet footers, or inferred for other formats)."""
    return spark.read.format(fmt).load(table_path(root, name, fmt)).schema


def read_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", strict: bool = True
) -> DataFrame:
    """Batch read of one source table with its declared schema."""
    declared = SCHEMAS[name]
    path = table_path(root, name, fmt)
    if strict and fmt == "parquet":
        found = file_schema(spark, root, name, fmt)
        if not same_shape(found, declared):
            raise SchemaMismatch(f"{name}: file has {found.simpleString()}, expected {declared.simpleString()}")
    reader = spark.read.schema(declared).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "FAILFAST")
    elif fmt == "json":
        reader = reader.option("mode", "FAILFAST")
    return reader.load(path)


def stream_table(
    spark: SparkSession, root: str, name: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of one source table with its declared schema.

    The table may be one exported file or a folder that new files land in;
    the path is given as a glob so the file source accepts either.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(os.path.join(root, "{" + f"{name}.{fmt}" + "}"))


class Tables(Mapping[str, DataFrame]):
    """Lazily read bundle of source tables under one folder.

    ``tables.replace(item_allow_list=df)`` gives a bundle that sees an edited
    table, which is how a steward's approvals reach the next load pass.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", strict: bool = True,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.strict = strict
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name, self.fmt, self.strict)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, self.strict, merged)


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet", strict: bool = True) -> Tables:
    """All source tables under ``root`` as one lazily read bundle."""
    return Tables(spark, root, fmt, strict)


def source_feed_summary(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """One row per source table: full row count and whether its file schema matches the declared one.

    Each count is a distributed aggregate over the whole table; the per-table
    results are unioned, so the driver only ever sees the one-row counts.
    """
    parts = []
    for name in SOURCE_TABLES:
        ok = same_shape(file_schema(spark, root, name, fmt), SCHEMAS[name])
        df = spark.read.format(fmt).schema(SCHEMAS[name]).load(table_path(root, name, fmt))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(ok).alias("schema_ok")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
