"""Reports and order jobs on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.functions.timefns import instant
from shelfline.operators import etl
from shelfline.plans import insights, reports
from shelfline.sources.schemas import SCHEMAS

UTC = dt.timezone.utc
AS_OF = "2026-08-10T00:00:00Z"
LEDGER = ("source_ref string, event_type string, store_code string, pickup_store_code string, product_code string, order_ref string, "
          "business_date date, event_ts timestamp, arrival_ts timestamp, stage int, units int, quantity_change int, reserved_change int")


def at(day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2026, 8, day, hour, tzinfo=UTC)


def event(ref, kind, day, store, product, units, change=0, reserved=0, order=None, pickup=None, stage=0):
    return ref, kind, store, pickup, product, order, dt.date(2026, 8, day), at(day), at(day), stage, units, change, reserved


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame([
        event("SUPPLY:supplier Z order PO-7 line 1", "supplier_delivery", 1, "S01", "P1", 9, 9),
        event("STORE:receipt 5 line 1", "store_sale", 2, "S01", "P1", 2, -2),
        event("r1", "reservation", 3, "S01", "P1", 3, -3, 3, "O1", "S02"),
        event("r2", "transfer_out", 4, "S01", "P1", 3, 0, -3, "O1", "S02", 1),
        event("r3", "transfer_in", 5, "S02", "P1", 3, 0, 3, "O1", "S02", 2),
        event("r4", "reservation", 6, "S01", "P1", 1, -1, 1, "O2", "S02"),
        event("r5", "reservation", 6, "S01", "P1", 1, -1, 1, "O3", "S01"),
        event("r6", "cancellation", 7, "S01", "P1", 1, 1, -1, "O3", "S01", 4),
        event("c1", "checkout_blocked", 8, "S02", "P2", 4, order="basket 1", pickup="S02"),
    ], LEDGER)


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame([("P1", "Dog food", "Dog", Decimal("2.00")), ("P2", "Cat food", None, Decimal("1.50"))],
                                 "product_code string, product_name string, category string, unit_price decimal(10,2)")


@pytest.fixture(scope="module")
def stores(spark):
    return spark.createDataFrame([("S01", "One", "physical"), ("S02", "Two", "physical"), ("ONLINE", "Online store", "online")],
                                 "store_code string, store_name string, channel string")


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_stock_grid_has_every_store_and_product(ledger, stores, products):
    grid = reports.current_stock_by_store(ledger, stores, products)
    assert rows(grid, "store_code", "product_code", "in_store_quantity", "reserved_quantity", "low_stock") == [
        ("S01", "P1", 3, 1, False), ("S01", "P2", 0, 0, True), ("S02", "P1", 0, 3, True), ("S02", "P2", 0, 0, True)]
    assert rows(insights.low_stock_by_store(grid), "store_code", "low_count", "low_products") == [("S01", 1, "P2"), ("S02", 2, "P1, P2")]


def test_open_orders_show_where_their_lines_are(ledger):
    lines = reports.open_order_lines(ledger, instant(AS_OF))
    assert rows(lines, "order_ref", "line_status", "is_transfer", "order_ready", "overdue", "waiting_for_minutes") == [
        ("O1", "ready for collection", True, True, True, (5 * 24 - 1) * 60), ("O2", "waiting to be sent", True, False, False, None)]


def test_sales_are_credited_to_the_pickup_store_less_cancellations(ledger, stores, products):
    sales = reports.product_sales(ledger, stores, products)
    assert rows(sales, "full_date", "store_code", "channel", "units_sold", "sales_value_at_current_price") == [
        (dt.date(2026, 8, 2), "S01", "in-store", 2, Decimal("4.00")), (dt.date(2026, 8, 3), "S02", "online", 3, Decimal("6.00")),
        (dt.date(2026, 8, 6), "S01", "online", 1, Decimal("2.00")), (dt.date(2026, 8, 6), "S02", "online", 1, Decimal("2.00")),
        (dt.date(2026, 8, 7), "S01", "online", -1, Decimal("-2.00"))]
    # The seven days before 10 August start on the 4th.
    assert rows(insights.channel_sales(sales, instant(AS_OF)), "channel", "units", "value") == [
        ("in-store", 0, Decimal("0.00")), ("online", 1, Decimal("2.00"))]
    lost = insights.lost_sales(ledger, sales, products, instant(AS_OF)).first()
    assert tuple(lost) == (1, 4, Decimal("6.00"), 1, Decimal("0.8000"))


def test_website_numbers_against_the_shelves(spark, ledger, products):
    web = spark.createDataFrame([("P1", "DOG", Decimal("2.00"), 9, at(2)), ("P2", "CAT", Decimal("1.50"), 0, None), ("W1", "X", Decimal("1"), 5, None)],
                                SCHEMAS["web_catalogue"])
    shown = reports.online_vs_actual(ledger, web, products)
    assert rows(shown, "product_code", "actual_in_store", "overstated_by", "status") == [
        ("P1", 3, 6, "overstated - oversell risk"), ("P2", 0, 0, "matches")]
    assert rows(insights.website_comparison(shown, products, web), "product_code", "unlisted_web_items") == [("P1", 1), ("P2", 1)]


def test_history_pages_are_newest_first_with_the_origin_of_transfers(ledger):
    page = insights.event_history(ledger, limit=4, offset=1).collect()
    assert [(r["source_ref"], r["total"]) for r in page] == [("r6", 9), ("r5", 9), ("r4", 9), ("r3", 9)]
    assert page[3]["origin"] == "S01"
    oldest = insights.event_history(ledger, limit=2, offset=7).collect()
    assert [(r["document"], r["supplier_id"]) for r in oldest] == [("Receipt 5", None), ("PO-7", "Z")]


def test_stores_see_their_work_and_what_needs_attention(ledger, stores, products):
    lines, as_of = reports.open_order_lines(ledger, instant(AS_OF)), instant(AS_OF)
    assert rows(insights.store_workload(lines), "store_code", "lines_to_send", "lines_in_transit", "orders_ready", "orders_overdue") == [
        ("S01", 1, 0, 0, 0), ("S02", 0, 0, 1, 1)]
    assert rows(insights.order_worklist(lines), "role", "store_code", "position", "order_ref") == [
        ("pickup", "S02", 1, "O1"), ("pickup", "S02", 2, "O2"), ("source", "S01", 1, "O2")]
    grid = reports.current_stock_by_store(ledger, stores, products)
    attention = insights.store_attention(ledger, grid, lines, stores.filter("channel = 'physical'"), as_of)
    assert rows(attention, "store_code", "blocked", "empty_shelves", "overdue_orders") == [("S01", 0, 1, 0), ("S02", 1, 2, 1)]


def test_refreshes_count_the_events_and_numbers_of_their_window(spark, ledger, products):
    # The third refresh hasn't finished, and the warehouse doesn't know P9.
    lines = [(1, 2, "done", "P1", 0, 7), (1, 2, "done", "P2", 0, 0), (2, 6, "done", "P1", 9, 6), (2, 6, "done", "P9", 5, 1), (3, 7, "running", "P1", 6, 5)]
    state = reports.RefreshState(ledger, spark.createDataFrame(
        [(n, at(day, 5), "scheduled", status, item, before, after) for n, day, status, item, before, after in lines], SCHEMAS["website_sync_lines"]), products)
    bounds = [F.date_format(c, "d H") for c in ("window_start", "window_end")]
    assert rows(state.window_counts, "sync_no", *bounds, "events") == [(1, None, "2 5", 2), (2, "2 5", "6 5", 5)]
    assert rows(state.summary, "sync_no", "store_numbers_changed", "website_numbers_changed", "numbers_changed") == [(1, 1, 1, 2), (2, 3, 1, 4)]
    assert rows(reports.last_sync_changes(state), "store_or_channel", "measure", "before_qty", "after_qty", "difference") == [
        ("ONLINE", "online_available", 9, 6, -3), ("S01", "in_store", 7, 2, -5), ("S01", "reserved", 0, 2, 2), ("S02", "reserved", 0, 3, 3)]


def test_rows_are_rejected_for_their_first_fault(spark):
    good = {"event_type": "store_sale", "skip_reason": None, "_listed": True, "store_code": "S01", "_in_dim": True, "_store_physical": True,
            "_pickup_physical": True, "units": 1, "event_ts": at(1), "business_date": dt.date(2026, 8, 1)}
    # In the order in which faults are looked for.
    faults = [("_listed", False, "Unknown item P1: not on the warehouse product list"), ("store_code", None, "No approved STORE store mapping for code 101"),
              ("_in_dim", False, "Item P1 is not in dim_product yet"), ("_store_physical", False, "Store S01 is not in dim_store (no STORE mapping)"),
              ("_pickup_physical", False, "No approved STORE store mapping for pickup store 102"), ("units", 0, "Quantity must be positive"),
              ("event_ts", None, "Missing event time"), ("business_date", None, "Event date outside dim_date")]
    made = [({**good, name: value}, reason) for name, value, reason in faults]
    made += [({**good, **{n: v for n, v, _ in faults[i:] if n != "store_code" or i < 2}}, faults[i][2]) for i in (0, 1, 4, 6)]
    made += [(good, None), ({**good, "event_type": None, "_listed": False}, None)]
    schema = ("event_type string, skip_reason string, _listed boolean, store_code string, _in_dim boolean, _store_physical boolean, "
              "_pickup_physical boolean, units int, event_ts timestamp, business_date date, expected string")
    table = spark.createDataFrame([(*row.values(), reason) for row, reason in made], schema).selectExpr(
        "*", "'P1' item_no", "'STORE' source_system", "'101' store_source_code", "'102' pickup_source_code", "'x' source_ref", "'t' stg_table", "event_ts arrival_ts")
    checked = etl.validate_events(table)
    assert checked.filter("not (reject_reason <=> expected)").select("reject_reason", "expected").collect() == []
    assert sorted(r.load_status for r in etl.load_status(checked).collect()) == ["loaded"] + ["rejected"] * 12 + ["skipped"]
