"""Stock over time and the basket log, on small tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.functions.timefns import instant
from shelfline.operators import baskets, refresh
from shelfline.plans import history
from shelfline.sources.schemas import SCHEMAS

UTC = dt.timezone.utc
LEDGER = ("source_ref string, event_type string, store_code string, product_code string, business_date date, event_ts timestamp, "
          "arrival_ts timestamp, units int, quantity_change int, reserved_change int")


def at(day: int, hour: int = 1) -> dt.datetime:
    """An hour (UTC) that is on the same date in Sydney."""
    return dt.datetime(2026, 8, day, hour, tzinfo=UTC)


def event(ref, kind, day, units, change, reserved=0, hour=1, arrived=None, store="S01", product="P1"):
    return ref, kind, store, product, dt.date(2026, 8, day), at(day, hour), arrived or at(day, hour), units, change, reserved


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame([
        event("a", "supplier_delivery", 1, 5, 5),
        event("b", "store_sale", 3, 2, -2),
        event("c", "store_sale", 3, 3, -3, hour=2, arrived=at(6)),
        event("d", "checkout_blocked", 4, 1, 0),
        event("e", "supplier_delivery", 5, 4, 4),
        event("f", "reservation", 5, 4, -4, 4, hour=1),
        event("g", "supplier_delivery", 7, 1, 1),
        event("h", "store_sale", 2, 1, -1, store="S02", product="P2"),
    ], LEDGER)


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_late_events_count_from_their_arrival(ledger):
    early = history.stock_at_instant(ledger, instant("2026-08-05T00:00:00Z"))
    assert rows(early, "store_code", "in_store_quantity") == [("S01", 3), ("S02", -1)]
    assert history.stock_at_instant(ledger, instant("2026-07-05T00:00:00Z")).count() == 0


def test_daily_stock_has_every_day_and_late_events_restate_theirs(spark, ledger, tmp_path):
    columns = ["snapshot_date", "opening_units", "units_in", "units_out", "closing_units", "closing_reserved"]
    last, folder = F.to_date(F.lit("2026-08-06")), str(tmp_path / "daily")
    whole = history.daily_stock(ledger, last)
    got = [(d.day, *rest) for d, *rest in rows(whole.filter("store_code = 'S01'"), *columns)]
    assert got == [(1, 0, 5, 0, 5, 0), (2, 5, 0, 0, 5, 0), (3, 5, 0, 5, 0, 0), (4, 0, 0, 0, 0, 0), (5, 0, 4, 4, 0, 4), (6, 0, 0, 0, 0, 4)]
    in_time = ledger.filter(F.col("arrival_ts") < at(6))
    history.write_daily_stock(history.daily_stock(in_time, last), folder, 1)
    history.restate_daily_stock(ledger, folder, 2, F.lit(at(5, 5)).cast("timestamp"), last)
    assert rows(history.read_daily_stock(spark, folder), *whole.columns) == rows(whole, *whole.columns)


def test_empty_shelves_from_the_sale_of_the_last_unit_to_the_next_delivery(ledger):
    spells = rows(history.stockout_spells(ledger, instant("2026-08-08T01:00:00Z")), "store_code", "seconds_empty", F.col("empty_to").isNull())
    # The delivery and the reservation of one instant leave the shelf empty, so they don't end the spell.
    assert spells == [("S01", 4 * 86400 - 3600, False), ("S02", 6 * 86400, True)]


def test_refresh_mismatches_follow_balances_and_events(spark, ledger):
    lines = spark.createDataFrame([(n, at(day, 5), "scheduled", status, "P1", 0, 0) for n, day, status in
                                   [(1, 1, "done"), (2, 2, "running"), (3, 3, "done"), (4, 4, "done"), (5, 6, "done")]],
                                  SCHEMAS["website_sync_lines"])
    snapshots = spark.createDataFrame([
        (1, "101", "P1", 5, 0), (2, "101", "P1", 3, 0), (5, "101", "P1", 0, 3), (3, "101", "P9", 1, 0), (4, "999", "P1", 1, 0)],
        SCHEMAS["stock_snapshots"])
    codes = spark.createDataFrame([("STORE", "101", "S01", "s", at(1)), ("STORE", "102", "S02", "s", at(1))], SCHEMAS["store_code_map"])
    listed = spark.createDataFrame([("P1", "s", at(1))], SCHEMAS["item_allow_list"])
    windows = refresh.done_refreshes(lines)
    out = history.refresh_mismatches(windows, refresh.assign_windows(ledger, windows), snapshots, codes, listed)
    assert rows(out, "sync_no", "pairs_compared", *history.OUTCOMES, "store_mismatches") == [
        (1, 1, 1, 0, 0, 0, 0), (3, 2, 1, 0, 1, 0, 1), (4, 3, 1, 0, 1, 1, 2), (5, 3, 0, 1, 1, 1, 3)]


def test_sales_that_arrive_late_complete_their_day(ledger):
    out = history.sales_completeness(ledger).filter("store_code = 'S01'")
    assert rows(out, "units_day_0", "units_day_1", "units_day_3", "units_day_7", "units_final") == [(2, 2, 5, 5, 5)]


def test_charged_value_beside_value_at_the_current_price(spark, ledger):
    sales = ledger.filter("event_type = 'store_sale'").withColumn("unit_price", F.lit("1.50").cast("decimal(10,2)"))
    products = spark.createDataFrame([("P1", None, Decimal("2.00")), ("P2", "Cat", Decimal("1.00"))],
                                     "product_code string, category string, unit_price decimal(10,2)")
    out = {r["category"]: tuple(r)[3:] for r in history.charged_sales(sales, products).collect()}
    assert out == {None: (5, Decimal("7.50"), Decimal("10.00"), Decimal("2.50")), "Cat": (1, Decimal("1.50"), Decimal("1.00"), Decimal("-0.50"))}


def test_search_takes_text_literally_and_in_any_case(spark, ledger):
    products = spark.createDataFrame([("P1", "Chew 100% beef", "Dog"), ("P2", "chew 1000", None)],
                                     "product_code string, product_name string, category string")
    assert history.event_search(ledger, products).count() == 8
    assert history.event_search(ledger, products, text="CHEW 100%").count() == 7
    assert rows(history.event_search(ledger, products, store="S01", category="Dog", types=["store_sale"], first_day="2026-08-03",
                                     last_day="2026-08-03"), "source_ref") == [("b",), ("c",)]


def test_basket_log_is_answered_in_order(spark):
    # Made-up commands of two baskets; the second one has an unknown postcode.
    log = [(1, 7, "add", at(1, 1), None, "P1", 1, 5), (2, 7, "create", at(1, 2), "2000", None, None, None),
           (3, 7, "add", at(1, 3), None, "P1", 2, 5), (3, 7, "add", at(1, 3), None, "P1", 2, 5), (4, 7, "add", at(1, 4), None, "P2", 9, 5),
           (5, 7, "add", at(1, 5), None, "P3", 1, None), (6, 7, "add", at(1, 6), None, "P2", 1, 5), (7, 7, "remove", at(1, 7), None, "P1", None, None),
           (8, 7, "remove", at(1, 8), None, "P1", None, None), (9, 7, "add", at(1, 9), None, "P2", None, 5), (10, 7, "add", at(2), None, "P1", 1, 5),
           (11, 8, "create", at(1), None, None, None, None), (12, 8, "remove", at(1), None, "P1", None, None)]
    commands = spark.createDataFrame(log, SCHEMAS["basket_commands"])
    paid = spark.createDataFrame([(1, 7, "2000", "CP-1", at(2), "paid", 1, "P2", 1, 5, "available", "CP-1")], SCHEMAS["checkout_lines"])
    areas = spark.createDataFrame([("2000", "Town", Decimal("1"), Decimal("1"))], SCHEMAS["postcode_areas"])
    answers = baskets.replay(commands, paid, areas)
    assert {r["command_no"]: (r["refusal_reason"], r["quantity_after"], r["basket_lines"]) for r in answers.collect()} == {
        1: ("Basket 7 is not open", None, 0), 2: (None, None, 0), 3: (None, 2, 1), 4: ("Website shows only 5 of P2 in stock", None, 1),
        5: ("Item P3 is not sold online", None, 1), 6: (None, 1, 2), 7: (None, None, 1), 8: (None, None, 1),
        9: ("Quantity must be positive", 1, 1), 10: ("Basket 7 is not open", None, 1), 11: ("Unknown postcode ", None, 0),
        12: ("Basket 8 is not open", None, 0)}
    assert [tuple(r) for r in baskets.contents(answers).collect()] == [(7, "P2", 1)]


def test_days_are_dealt_out_before_they_are_repeated(ledger):
    plan = history.daily_stock(ledger, F.lit(dt.date(2026, 8, 20)))._jdf.queryExecution().optimizedPlan().toString()
    days, shuffle = plan.index("Generate explode(sequence("), plan.index("RepartitionByExpression [week")
    assert days < shuffle  # a plan lists its last step first
