"""Order lines as a stream of reservation changes moves them on.

Each line follows one of two paths: held, then collected or cancelled, if it
waits at its pickup store; otherwise by way of in transit and arrived. A change
that follows the line's path is accepted and becomes one stock event; any other
is refused. What was accepted so far is part of a line's stored result, so
closed orders need no state, and a change that comes again, however late,
changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.codes import LIFECYCLE_STAGE, reservation_event_type, reserved_delta, shelf_delta
from shelfline.operators.staging import stage_reservation_changes
from shelfline.sources.readers import stream_table
from shelfline.streaming.streams import run_stream

#: Steps that lines at their pickup store take, and those that others take: from stage, to stage (0 is before the first).
HERE = [(0, "held"), (1, "collected"), (1, "cancelled")]
AWAY = [(0, "held"), (1, "in_transit"), (1, "cancelled"), (2, "arrived"), (3, "collected"), (3, "cancelled")]

#: Neighbouring reservations share a part of the stored lines, so a batch reads only the parts that its lines fall in.
PARTS = 256

TABLES = {
    "lines": "web_order_ref string, reservation_no bigint, here boolean, stage int, accepted array<int>, refused array<int>, attempt string, part int",
    "events": "source_ref string, event_type string, reservation_no bigint, web_order_ref string, item_no string, store_no string, "
              "event_ts timestamp, units int, quantity_change int, reserved_change int, attempt string",
    "refusals": "source_ref string, reservation_no bigint, web_order_ref string, change_type string, changed_at timestamp, attempt string",
    "batches": "batch_id bigint, attempt string",
}


def _code(here: Column, stage: Column, step: Column) -> Column:
    return F.when(here, 100).otherwise(0) + 10 * stage + step


_ALLOWED = [100 * here + 10 * stage + LIFECYCLE_STAGE[step] for here, steps in ((1, HERE), (0, AWAY)) for stage, step in steps]


def advance(lines: DataFrame) -> DataFrame:
    """Take each line through its new ``steps`` (stages in time order) from its ``stage``."""
    start = F.struct(F.col("stage"), F.col("accepted"), F.col("refused"))

    def step(line: Column, to: Column) -> Column:
        fits = F.array_contains(F.array(*map(F.lit, _ALLOWED)), _code(F.col("here"), line.stage, to))
        return F.struct(F.when(fits, to).otherwise(line.stage).alias("stage"),
                        F.when(fits, F.array_append(line.accepted, to)).otherwise(line.accepted).alias("accepted"),
                        F.when(fits, line.refused).otherwise(F.array_append(line.refused, to)).alias("refused"))

    return lines.withColumn("now", F.aggregate("steps", start, step)).withColumns({c: F.col(f"now.{c}") for c in ("stage", "accepted", "refused")}).drop("now", "steps")


class OrderLog:
    """Stored results of order lines, the stock events of accepted changes, and refusals, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        for name, schema in TABLES.items():
            self._write(name, spark.createDataFrame([], schema), "ignore")

    def _write(self, name: str, rows: DataFrame, mode: str = "append") -> None:
        writer = rows.write.mode(mode)
        (writer.partitionBy("part") if name == "lines" else writer).parquet(f"{self.folder}/{name}")

    def _rows(self, name: str) -> DataFrame:
        """Rows of finished batches."""
        rows = self.spark.read.schema(TABLES[name]).parquet(f"{self.folder}/{name}")
        return rows if name == "batches" else rows.join(self._rows("batches"), "attempt")

    def lines(self, parts: list[int] | None = None) -> DataFrame:
        """The latest result of every line, or of those in ``parts``."""
        rows = self._rows("lines")
        if parts is not None:
            rows = rows.filter(F.col("part").isin(parts))
        columns = ["web_order_ref", "here", "stage", "accepted", "refused"]
        return rows.groupBy("reservation_no").agg(F.max_by(F.struct(*columns), "batch_id").alias("r")).select("reservation_no", "r.*")

    def events(self) -> DataFrame:
        """One stock event for each accepted change."""
        return self._rows("events").drop("attempt", "batch_id")

    def refusals(self) -> DataFrame:
        return self._rows("refusals").drop("attempt", "batch_id")

    def result(self) -> DataFrame:
        """Per line: the last status, and how many changes were accepted and refused."""
        names = F.create_map(*(F.lit(x) for name, stage in LIFECYCLE_STAGE.items() for x in (stage, name)))
        return self.lines().select("web_order_ref", "reservation_no", names[F.col("stage")].alias("last_status"),
                                   F.size("accepted").cast("long").alias("events_emitted"), F.size("refused").cast("long").alias("refused_steps"))

    def apply(self, reservations: DataFrame, batch_id: int) -> None:
        """Apply the changes that the rows of one batch show. A batch counts once."""
        if not self._rows("batches").filter(F.col("batch_id") == batch_id).isEmpty():
            return
        attempt = uuid.uuid4().hex
        part = F.pmod(F.floor(F.col("reservation_no") / 1000), F.lit(PARTS)).cast("int").alias("part")
        changes = stage_reservation_changes(reservations).dropDuplicates(["reservation_no", "stage"]).withColumn("part", part).checkpoint(eager=True)
        parts = [r.part for r in changes.select("part").distinct().collect()]
        if not parts:
            return
        # A change without a time comes after those with one.
        order = F.struct(F.col("changed_at").isNull(), "changed_at", "stage")
        arrived = changes.groupBy("reservation_no", "part").agg(
            F.first("web_order_ref").alias("_order"), F.array_sort(F.collect_list(order)).alias("steps"),
            F.max(F.when(F.col("stage") == 1, F.col("store_no").eqNullSafe(F.col("pickup_store_no")))).alias("_here"))
        none = F.array().cast("array<int>")
        before = arrived.join(self.lines(parts), "reservation_no", "left").select(
            "reservation_no", "part", F.coalesce("web_order_ref", "_order").alias("web_order_ref"), F.coalesce("here", "_here").alias("here"),
            F.coalesce("stage", F.lit(0)).alias("stage"), F.coalesce("accepted", none).alias("accepted"), F.coalesce("refused", none).alias("refused"),
            F.col("steps.stage").alias("steps"))
        new = before.withColumn("steps", F.array_except("steps", F.concat("accepted", "refused"))).filter(F.size("steps") > 0)
        done = advance(new.withColumn("new", F.col("steps"))).withColumn("attempt", F.lit(attempt)).checkpoint(eager=True)
        self._write("lines", done.select("web_order_ref", "reservation_no", "here", "stage", "accepted", "refused", "attempt", "part"))

        judged = changes.drop("web_order_ref").join(done.select("reservation_no", "web_order_ref", "new", "accepted", "attempt"), "reservation_no").filter(
            F.array_contains("new", F.col("stage")))
        accepted = F.array_contains("accepted", F.col("stage"))
        kind, units = reservation_event_type(F.col("change_type")), F.col("quantity")
        self._write("events", judged.filter(accepted).select(
            "source_ref", kind.alias("event_type"), "reservation_no", "web_order_ref", "item_no", "store_no", F.col("changed_at").alias("event_ts"),
            units.alias("units"), shelf_delta(kind, units).alias("quantity_change"), reserved_delta(kind, units).alias("reserved_change"), "attempt"))
        self._write("refusals", judged.filter(~accepted).select("source_ref", "reservation_no", "web_order_ref", "change_type", "changed_at", "attempt"))
        self._write("batches", self.spark.createDataFrame([(batch_id, attempt)], TABLES["batches"]).coalesce(1))


def stream_reservations(root: str, log: OrderLog, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    """Move order lines on as reservation rows arrive under ``root``; returns the started query."""
    rows = stream_table(log.spark, root, "reservations")
    return run_stream(rows.writeStream.foreachBatch(log.apply), checkpoint, available_now, processing_time)
