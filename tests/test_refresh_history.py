"""Website numbers at blocked checkouts, and streams whose input arrives in several parts or twice."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from shelfline.jobs import continuous, loading
from shelfline.plans import reports
from shelfline.plans.ledger import LEDGER_SCHEMA, RUN_SCHEMA, Warehouse
from shelfline.sources.readers import read_sources
from shelfline.sources.schemas import SCHEMAS
from shelfline.streaming import streams
from shelfline.streaming.website import stream_website_refresh


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, tzinfo=dt.timezone.utc)


def event(ref: str, kind: str, product: str, when: dt.datetime, units: int, shelf: int, reserved: int = 0) -> tuple:
    return (ref, kind, product, "S01", "S01", when, when, units, shelf, reserved, "basket 1", "STORE", "feed", 0, None, when.date())


EVENTS = [
    event("d1", "supplier_delivery", "P1", at(1), 5, 5),
    event("r1", "reservation", "P1", at(3), 2, -2, 2),
    event("r2", "reservation", "P1", at(5), 1, -1, 1),
    event("b1", "checkout_blocked", "P1", at(5, 13), 3, 0),
    event("r3", "reservation", "P1", at(5, 14), 1, -1, 1),
    event("b2", "checkout_blocked", "P3", at(5, 15), 1, 0),
]
# The second refresh does not list P1, so the number of the first one still stands.
LINES = [(1, at(2), "scheduled", "done", "P1", 0, 10), (1, at(2), "scheduled", "done", "P2", 0, 4),
         (2, at(4), "scheduled", "done", "P2", 4, 6), (3, at(6), "scheduled", "running", "P1", 10, 99)]


@pytest.fixture()
def history(spark):
    ledger = spark.createDataFrame(EVENTS, LEDGER_SCHEMA)
    products = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_code string")
    return ledger, products, spark.createDataFrame(LINES, SCHEMAS["website_sync_lines"])


def test_blocked_checkout_sees_the_last_number_set_for_its_product(history):
    ledger, products, lines = history
    state = reports.RefreshState(ledger, lines, products)
    got = {r["source_ref"]: (r["website_showed"], r["actual_combined_at_checkout"], r["reason"])
           for r in reports.checkout_blocked_causes(state, lines).collect()}
    assert got == {"b1": (10 - 2 - 1, 5 - 2 - 1, "stale website stock"), "b2": (None, 0, "stale website stock")}


def commit(spark, wh: Warehouse, run_id: int, events: list[tuple], taken_back: tuple[str, ...] = ()) -> None:
    """Write a load pass as the warehouse stores it."""
    spark.createDataFrame(events, LEDGER_SCHEMA).write.partitionBy("business_date").parquet(wh.path("ledger", f"t{run_id}"))
    if taken_back:
        spark.createDataFrame([(x,) for x in taken_back], "source_ref string").write.parquet(wh.path("withdrawn", f"t{run_id}"))
    spark.createDataFrame([(run_id, f"t{run_id}", "test", at(1), at(1), 0, 0, 0, 0, 0)], RUN_SCHEMA).coalesce(1).write.parquet(wh.path("etl_runs", f"t{run_id}"))


def test_number_log_equals_a_model_that_handles_events_one_by_one(spark, sf_small):
    got = {(r.sync_no, r.item_no): (r.before_qty, r.after_qty) for r in continuous.stream_website_numbers(spark, sf_small).collect()}
    tables = read_sources(spark, sf_small)
    events = [(r.arrival_ts, 0, 0, r) for r in loading.ledger_load(spark, sf_small).collect()]
    ticks = tables["website_sync_lines"].filter("status = 'done'").select("sync_no", "run_at").distinct().collect()
    shown = {r.item_no: 0 for r in tables["web_catalogue"].collect()}
    shelf, expected = dict.fromkeys(shown, 0), {}
    for _, is_tick, sync_no, e in sorted([*events, *((x.run_at, 1, x.sync_no, None) for x in ticks)], key=lambda x: x[:3]):
        if is_tick:
            new = {i: max(0, n) for i, n in shelf.items()}
            expected |= {(sync_no, i): (shown[i], new[i]) for i in new if new[i] != shown[i]}
            shown = new
        elif e.product_code in shelf:
            shelf[e.product_code] += e.quantity_change
            if e.event_type == "reservation":
                shown[e.product_code] = max(0, shown[e.product_code] - e.units)
    assert got == expected and expected
