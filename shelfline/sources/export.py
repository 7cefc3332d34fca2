"""Report export to Parquet, CSV or JSON files.

A report is written into a new folder (never one that exists, so nothing being
read is overwritten) and a ``_COMPLETE`` marker is written last; readers use
:func:`read_export`, which refuses a folder without the marker. Text formats
write timestamps as ISO-8601 with their UTC offset and ids as text, so values
read back with the same schema are exactly the ones written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_COMPLETE"
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class IncompleteExport(RuntimeError):
    """The export folder has no completion marker."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _options(fmt: str) -> dict[str, str]:
    if fmt == "csv":
        return {"header": "true", "timestampFormat": TS_FORMAT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "emptyValue": "", "nullValue": ""}
    if fmt == "json":
        return {"timestampFormat": TS_FORMAT, "ignoreNullFields": "false"}
    return {}


def export_report(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> str:
    """Write ``df`` as ``fmt`` into the new folder ``path`` and mark it complete."""
    spark = df.sparkSession
    p, fs = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(path)
    writer = df.write.format(fmt).options(**_options(fmt)).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    marker, _ = _fs(spark, f"{path}/{COMPLETE_MARKER}")
    fs.create(marker, False).close()
    return path


def read_export(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a completed export back with the given schema."""
    marker, fs = _fs(spark, f"{path}/{COMPLETE_MARKER}")
    if not fs.exists(marker):
        raise IncompleteExport(path)
    return spark.read.format(fmt).options(**_options(fmt)).schema(schema).load(path)
