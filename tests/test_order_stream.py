"""Order lines as reservation rows stream in, split and repeated. All orders are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from shelfline.jobs import continuous
from shelfline.operators.staging import stage_reservation_changes
from shelfline.sources.readers import read_sources
from shelfline.sources.schemas import SCHEMAS
from shelfline.streaming.orders import OrderLog, stream_reservations

PATHS = {True: {None: {"held"}, "held": {"collected", "cancelled"}},
         False: {None: {"held"}, "held": {"in_transit", "cancelled"}, "in_transit": {"arrived"}, "arrived": {"collected", "cancelled"}}}
FIRST = dt.datetime.min.replace(tzinfo=None)


def model(changes) -> set[tuple]:
    """Apply the changes of each line one by one."""
    lines = {}
    for c in sorted(changes, key=lambda c: (c.changed_at is None, c.changed_at or FIRST, c.stage)):
        line = lines.setdefault(c.reservation_no, {"order": c.web_order_ref, "here": None, "status": None, "accepted": 0, "refused": 0})
        if c.change_type == "held":
            line["here"] = c.store_no == c.pickup_store_no
        if c.change_type in PATHS[bool(line["here"])].get(line["status"], ()):
            line["status"] = c.change_type
            line["accepted"] += 1
        else:
            line["refused"] += 1
    return {(x["order"], n, x["status"], x["accepted"], x["refused"]) for n, x in lines.items()}


def test_order_stream_equals_one_by_one(spark, data_root):
    for folder in ("sf0.001", "odd"):
        root = f"{data_root}/{folder}"
        changes = stage_reservation_changes(read_sources(spark, root)["reservations"]).dropDuplicates(["reservation_no", "stage"]).collect()
        got = list(map(tuple, continuous.stream_reservation_state(spark, root).collect()))
        assert len(got) == len(set(got)) and set(got) == model(changes)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 8, 1, hour, tzinfo=dt.timezone.utc)


def test_split_and_repeated_rows_change_nothing(spark):
    def row(number, status, dispatched=None, arrived=None, closed=None, pickup="102"):
        return (number, "101", pickup, "P1", 2, "9001", number, status, at(1), dispatched, arrived, closed, None)

    held, sent = row(1, "held"), row(1, "in_transit", at(2))
    collected = row(1, "collected", at(2), at(3), at(4))
    never_arrived = row(2, "collected", at(2), None, at(4))
    cancelled = row(3, "cancelled", None, None, at(2), pickup="101")
    root, out, progress = (tempfile.mkdtemp(prefix="shelfline-test-") for _ in range(3))
    log = OrderLog(spark, out)
    for part in ([held, held], [sent, never_arrived], [collected, cancelled], [held, sent], [collected, never_arrived]):
        spark.createDataFrame(part, SCHEMAS["reservations"]).coalesce(1).write.mode("append").parquet(f"{root}/reservations.parquet")
        stream_reservations(root, log, progress).awaitTermination()
    log.apply(spark.createDataFrame([row(9, "held")], SCHEMAS["reservations"]), 0)  # a batch that is already finished
    assert {tuple(r) for r in log.result().collect()} == {("9001", 1, "collected", 4, 0), ("9001", 2, "in_transit", 2, 1), ("9001", 3, "cancelled", 2, 0)}
    assert sorted((r.reservation_no, r.event_type, r.quantity_change, r.reserved_change) for r in log.events().collect()) == [
        (1, "collection", 0, -2), (1, "reservation", -2, 2), (1, "transfer_in", 0, 2), (1, "transfer_out", 0, -2),
        (2, "reservation", -2, 2), (2, "transfer_out", 0, -2), (3, "cancellation", 2, -2), (3, "reservation", -2, 2)]
    assert [(r.reservation_no, r.change_type) for r in log.refusals().collect()] == [(2, "collected")]
