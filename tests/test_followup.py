"""Blocked demand, order milestones, stock differences, refresh intervals and forecasts, on small tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shelfline.functions.timefns import instant
from shelfline.operators import etl
from shelfline.plans import followup
from shelfline.plans.ledger import Warehouse
from shelfline.sources.schemas import SCHEMAS
from tests.test_history import LEDGER, at, event, rows


def test_blocked_demand_is_followed_through_the_basket(spark):
    def line(basket, attempt, hour, outcome, item, quantity, result):
        return attempt, basket, "2000", "CP-1", at(1, hour), outcome, None, item, quantity, 5, result, None

    # Made-up attempts; each basket ends in another way.
    lines = [line(1, 10, 1, "paid", "P1", 9, "available"), line(1, 11, 2, "blocked", "P1", 3, "unavailable"),
             line(1, 11, 2, "blocked", "P2", 1, "available"), line(1, 12, 3, "blocked", "P1", 2, "unavailable"), line(1, 13, 4, "paid", "P1", 1, "available"),
             line(2, 20, 1, "blocked", "P1", 2, "unavailable"), line(2, 21, 2, "paid", "P1", 2, "available"),
             line(3, 30, 1, "blocked", "P9", 2, "unavailable"), line(3, 31, 2, "paid", "P2", 2, "available"),
             line(4, 40, 1, "blocked", "P1", 2, "unavailable"), line(4, 41, 2, "checking", "P1", 2, None),
             line(5, 50, 1, "paid", "P2", 2, "available"), line(5, 51, 2, "blocked", "P1", 2, "unavailable")]
    products = spark.createDataFrame([("P1", "", "", None, Decimal("1.50"))], SCHEMAS["shelf_products"])
    out = followup.blocked_demand_outcome(spark.createDataFrame(lines + lines[:3], SCHEMAS["checkout_lines"]), products)
    assert rows(out, "basket_id", "blocked_attempts", "units_wanted", "units_bought", "units_lost", "value_lost", "customer_did") == [
        (1, 2, 3, 1, 2, Decimal("3.00"), "bought fewer"), (2, 1, 2, 2, 0, Decimal("0.00"), "bought it"), (3, 1, 2, 0, 2, None, "bought the rest"),
        (4, 1, 2, 0, 2, Decimal("3.00"), "undecided"), (5, 1, 2, 0, 2, Decimal("3.00"), "left")]


def test_order_milestones_and_their_stored_table(spark):
    def line(n, order, store, status, arrived=None, closed=None):
        return n, store, "102", "P1", 1, order, n, status, at(2), None, arrived, closed, None

    before = [line(1, "7", "101", "arrived", at(3)), line(2, "7", "102", "held"), line(3, "8", "101", "in_transit"), line(4, "9", "102", "cancelled", None, at(4))]
    after = [line(1, "7", "101", "collected", at(3), at(4)), line(2, "7", "102", "cancelled", None, at(3, 2)), *before[2:]]
    checkouts = spark.createDataFrame([(1, 70, "2000", "CP-1", at(2), "paid", 7, i, 1, 5, "available", "CP-1") for i in ("P1", "P2")], SCHEMAS["checkout_lines"])
    commands = spark.createDataFrame([(n, 70, c, at(1, n), "2000", None, None, None) for n, c in ((1, "add"), (2, "create"), (3, "create"))], SCHEMAS["basket_commands"])
    warehouse, columns = Warehouse.fresh(spark), ["web_order_ref", "state", "lines", "transfer_lines", "basket_started_at", "ready_at", "closed_at", "seconds_to_ready", "seconds_to_close"]

    def stored(lines):
        now = followup.order_milestones(spark.createDataFrame(lines, SCHEMAS["reservations"]), checkouts, commands)
        return rows(warehouse.update("orders", now, "web_order_ref").withColumns({c: F.date_format(c, "d H") for c in columns if c.endswith("_at")}), *columns)

    open_order, cancelled = ("8", "open", 1, 1, None, None, None, None, None), ("9", "cancelled", 1, 0, None, "2 1", "4 1", 0, 2 * 86400)
    assert stored(before) == [("7", "open", 2, 1, "1 2", "3 1", None, 86400, None), open_order, cancelled]
    assert stored(after) == stored(after) == [("7", "cancelled", 2, 1, "1 2", "3 1", "4 1", 86400, 86400), open_order, cancelled]
    assert rows(spark.read.parquet(warehouse.path("orders")), "edition", "web_order_ref") == [(1, "7"), (1, "8"), (1, "9"), (2, "7")]


def test_stock_differences_are_split_by_cause(spark):
    codes = spark.createDataFrame([("STORE", "101", "S01", "x", at(1)), ("SUPPLY", "L1", "S01", "x", at(1))], SCHEMAS["store_code_map"])
    listed = spark.createDataFrame([("P1", "x", at(1)), ("P2", "x", at(1))], SCHEMAS["item_allow_list"])
    latest = spark.createDataFrame([(5, at(5))], "sync_no long, run_at timestamp")
    snapshots = spark.createDataFrame([(1, "101", "P1", 9, 0), (4, "101", "P1", 30, 0), (6, "101", "P1", 1, 0), (1, "101", "P2", 0, 0), (1, "999", "P1", 4, 0),
                                       (1, "101", "P8", 4, 0)], SCHEMAS["stock_snapshots"])
    ledger = spark.createDataFrame([event("a", "supplier_delivery", 1, 20, 20), event("b", "store_sale", 4, 3, -3, arrived=at(6)),
                                    event("c", "store_sale", 6, 5, -5)], LEDGER)
    # Made-up rejected rows: odd spellings of the pair, no quantity, after the refresh, and another store.
    rejected = [("STORE", " 101", "p1 ", "store_sale", 2, at(2)), ("STORE", "101", "P1", "store_sale", None, at(2)), ("STORE", "101", "P1", "store_sale", 4, at(6)),
                ("STORE", "L1", "P1", "store_sale", 4, at(2)), ("STORE", "101", "P1", None, 4, at(2))]
    validated = spark.createDataFrame([(*r, r[-1], "reason") for r in rejected], "source_system string, store_source_code string, item_no string, "
                                      "event_type string, units int, event_ts timestamp, arrival_ts timestamp, reject_reason string")
    docket = ("L1", "s", "PO-1", dt.datetime(2026, 8, 2), "P1", 2, 6, at(2))
    deliveries = spark.createDataFrame([(1, 1, *docket), (2, 1, *docket), (2, 1, *docket)], SCHEMAS["delivery_lines"])
    out = followup.explain_stock_differences(latest, ledger, validated, deliveries, snapshots, codes, listed)
    assert [tuple(r) for r in out.collect()] == [("101", "P1", 30, 20, 10, -3, -2, 12, 3)]
    assert set(etl.EVENT_COLUMNS) >= {"source_system", "store_source_code", "item_no", "event_type", "units", "event_ts", "arrival_ts"}


def _replay(events: list[tuple[int, int]], interval: int, end: int) -> tuple[int, int, int, int]:
    """Go through the seconds one by one: (corrections, seconds too high, seconds too low, most too high)."""
    error = corrections = high = low = most = 0
    for second in range(end + 1):
        error -= sum(change for at_second, change in events if at_second == second)
        most = max(most, error)
        if second % interval == 0:
            corrections += error != 0
            error = 0
        if second < end:
            high, low = high + (error > 0), low + (error < 0)
    return corrections, high, low, most


def test_refresh_intervals_equal_a_replay_second_by_second(spark):
    rnd = random.Random(3)
    events = [(rnd.randint(1, 1000), rnd.choice([-3, -2, -1, 1, 2, 5])) for _ in range(60)] + [(600, -4), (600, 4), (1200, 1)]
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    ledger = spark.createDataFrame([("store_sale", item, start + dt.timedelta(seconds=s), c) for item in ("P1", "P9") for s, c in events] + [
        ("reservation", "P1", start + dt.timedelta(seconds=5), -9), ("reservation", "P2", start + dt.timedelta(seconds=5), -9)],
        "event_type string, product_code string, event_ts timestamp, quantity_change int")
    web = spark.createDataFrame([(i, "", Decimal(1), 0, None) for i in ("P1", "P2")], SCHEMAS["web_catalogue"])
    for end in (1100, 1200):
        out = followup.refresh_interval_trial(ledger, web, F.timestamp_seconds(F.lit(end)), (60, 300, 5000))
        assert rows(out, *out.columns) == [(n, "P1", *_replay(events, n, end)) for n in (60, 300, 5000)]


def test_forecast_knows_only_what_had_arrived(spark):
    ledger = spark.createDataFrame([
        event("a", "supplier_delivery", 1, 5, 5), event("b", "store_sale", 2, 4, -4), event("c", "store_sale", 9, 2, -2),
        event("d", "store_sale", 9, 7, -7, arrived=at(20)), event("e", "store_sale", 12, 3, -3), event("f", "store_sale", 12, 3, -3, store="S02")], LEDGER)
    out = followup.forecast_store_demand(ledger, instant("2026-08-09T14:00:00Z"), weeks=2)
    assert rows(out, *out.columns) == [("S01", "P1", 3.0, -1, True, 2, 3)]
