"""Small helpers that the operators share: checkpoints, spare column names and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfline.plans.joins import checkpoint_dir


#: Session settings that bound what the operators take. They stay for the session.
BOUNDS = {
    # Most bytes of rows that go to Python at once. Spark's own bound is 64 MB, which a task holds several times
    # over: in the JVM, in Python and again on the way back.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Delete the shuffle files of a job when it ends, and not when the driver happens to collect its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def bound_session(df: DataFrame) -> DataFrame:
    """Apply the settings to the session of ``df``, and return ``df``."""
    for name, value in BOUNDS.items():
        df.sparkSession.conf.set(name, value)
    return df


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with bounded batches."""
    return bound_session(df).mapInArrow(run, schema)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's shared checkpoint folder and go on from there.

    Fixes rows whose values depend on how the data was partitioned, saves
    computing them twice, and survives the loss of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spare(taken: Iterable[str], *names: str) -> list[str]:
    """Working column names based on ``names`` that clash with none of ``taken`` (in any case)."""
    used = {t.lower() for t in taken}
    out = []
    for name in names:
        while name.lower() in used:
            name = f"_{name}"
        used.add(name.lower())
        out.append(name)
    return out


def put(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` with ``columns`` appended, or replaced where the name exists."""
    names, arrays = list(batch.schema.names), list(batch.columns)
    for name, values in columns.items():
        if name in names:
            arrays[names.index(name)] = values
        else:
            names.append(name)
            arrays.append(values)
    return pa.RecordBatch.from_arrays(arrays, names=names)


def schema_with(df: DataFrame, **columns: str) -> StructType:
    """The schema of ``df`` with ``columns`` (name and type) appended."""
    out = StructType(list(df.schema.fields))
    for name, kind in columns.items():
        out = out.add(name, kind)
    return out
