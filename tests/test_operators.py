"""Operator tests on small hand-built tables, including sequential models for the ordered folds."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfline.functions.codes import ean13_valid, haversine_km
from shelfline.functions.timefns import instant, local_date
from shelfline.operators import stock
from shelfline.plans.joins import number_rows

UTC = dt.timezone.utc


def ts(day: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 8, day, 9, minute, tzinfo=UTC)


# ---------------------------------------------------------------- codes and time


def test_ean13_examples(spark):
    df = spark.createDataFrame([("9300601001019",), ("9300601001010",), ("930060100101",), ("930060100101 ",),
                                (None,)], "b string")
    got = [r[0] for r in df.select(ean13_valid(F.col("b"))).collect()]
    assert got == [True, False, False, False, False]


def test_business_date_crosses_into_next_sydney_day_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Australia/Sydney"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = spark.range(1).select(local_date(instant("2026-10-05T15:30:00Z")).alias("d"),
                                        local_date(instant("2026-07-01T13:59:00Z")).alias("w")).first()
            assert row["d"] == dt.date(2026, 10, 6)
            assert row["w"] == dt.date(2026, 7, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_haversine_rounds_to_two_places(spark):
    row = spark.range(1).select(haversine_km(F.lit(-33.8688), F.lit(151.2093), F.lit(-33.8688), F.lit(151.2093))
                                .alias("zero"),
                                haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("deg")).first()
    assert row["zero"] == Decimal("0.00")
    assert row["deg"] == Decimal("111.19")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_dense_numbering_follows_the_order_for_any_partitioning(spark, parts):
    rows = [(i % 7, f"r{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "k int, ref string").repartition(parts)
    out = number_rows(df, [F.col("k"), F.col("ref")], "id", start=100, num_partitions=parts)
    got = [(r["k"], r["ref"], r["id"]) for r in out.orderBy("id").collect()]
    expected = sorted(rows)
    assert [(k, ref) for k, ref, _ in got] == expected
    assert [i for _, _, i in got] == list(range(101, 601))


# ---------------------------------------------------------------- receipts


STOCK_SCHEMA = "store_no string, item_no string, in_store_quantity int, reserved_quantity int, updated_at timestamp"


def _sequential_sales(stock_rows, receipts):
    left = {(s, i): q for s, i, q in stock_rows}
    out = {}
    for sale_no, store, _, lines in sorted(receipts, key=lambda r: (r[2], r[0])):
        demand = {}
        for item, q in lines:
            demand[item] = demand.get(item, 0) + q
        ok = all(left.get((store, i), 0) >= d for i, d in demand.items())
        if ok:
            for i, d in demand.items():
                left[(store, i)] = left.get((store, i), 0) - d
        out[sale_no] = ok
    return out


def test_apply_sales_equals_sequential_model_on_random_contended_input(spark):
    rnd = random.Random(7)
    stores, items = ["101", "102", "103"], ["P1", "P2", "P3", "P4"]
    stock_rows = [(s, i, rnd.randint(0, 8)) for s in stores for i in items if rnd.random() < 0.8]
    receipts = []
    for n in range(1, 120):
        lines = [(rnd.choice(items), rnd.randint(1, 3)) for _ in range(rnd.randint(1, 3))]
        receipts.append((n, rnd.choice(stores), ts(2, rnd.randint(0, 59)), lines))
    shelf = spark.createDataFrame([(s, i, q, 0, ts(1)) for s, i, q in stock_rows], STOCK_SCHEMA)
    line_df = spark.createDataFrame([(n, s, i, q, t) for n, s, t, ls in receipts for i, q in ls],
                                    "sale_no long, store_no string, item_no string, quantity int, sold_at timestamp")
    decisions = stock.decide_sales(shelf, line_df)
    got = {r["sale_no"]: r["accepted"] for r in decisions.collect()}
    assert got == _sequential_sales(stock_rows, receipts)


def test_price_receipts_refusals(spark):
    products = spark.createDataFrame([("P1", Decimal("2.50")), ("P2", Decimal("1.00"))],
                                     "item_no string, shelf_price decimal(10,2)")
    req = spark.createDataFrame(
        [(1, "101", ["P1", "P2"], [1, 2]), (2, "101", [], []), (3, "101", ["P1"], [1, 2]),
         (4, "101", ["P1", "X", "Y"], [1, 1, 1])],
        "sale_no long, store_no string, items array<string>, quantities array<int>")
    out = {(r["sale_no"], r["line_no"]): (r["item_no"], r["unit_price"], r["refusal_reason"])
           for r in stock.price_receipts(req, products).collect()}
    assert out == {(1, 1): ("P1", Decimal("2.50"), None), (1, 2): ("P2", Decimal("1.00"), None),
                   (2, None): (None, None, "empty receipt"), (3, None): (None, None, "unequal lists"),
                   (4, None): (None, None, "unknown item X")}


# ---------------------------------------------------------------- reservations and orders


RES_SCHEMA = ("reservation_no long, store_no string, pickup_store_no string, item_no string, quantity int, "
              "web_order_ref string, web_line_no int, status string, reserved_at timestamp, dispatched_at timestamp, "
              "arrived_at timestamp, closed_at timestamp, cancel_reason string")


def _reservations(spark):
    return spark.createDataFrame([
        (1, "102", "101", "P1", 1, "A", 1, "held", ts(1), None, None, None, None),
        (2, "101", "101", "P2", 2, "A", 2, "held", ts(1), None, None, None, None),
        (3, "102", "101", "P1", 1, "B", 1, "in_transit", ts(1), ts(2), None, None, None),
        (4, "102", "101", "P1", 3, "C", 1, "arrived", ts(1), ts(2), ts(3), None, None),
        (5, "101", "101", "P2", 1, "D", 1, "collected", ts(1), None, None, ts(2), None),
    ], RES_SCHEMA)


def test_collect_and_cancel_guard_whole_orders(spark):
    r = _reservations(spark)
    req = r.select("web_order_ref").distinct().withColumn("at", instant("2026-08-10T00:00:00Z"))
    col = {x["web_order_ref"]: (x["accepted"], x["refusal_reason"]) for x in stock.collect_orders(r, req).collect()}
    assert col == {"A": (False, "not ready"), "B": (False, "not ready"), "C": (True, None),
                   "D": (False, "nothing to collect")}
    can = {(x["web_order_ref"], x["reservation_no"]): (x["store_no"], x["quantity_change"], x["refusal_reason"])
           for x in stock.cancel_orders(r, req).collect()}
    assert can == {("A", 1): ("102", 1, None), ("A", 2): ("101", 2, None), ("B", None): (None, None, "in transit"),
                   ("C", 4): ("101", 3, None), ("D", None): (None, None, "nothing to cancel")}
    moves = {x["reservation_no"]: (x["store_no"], x["reserved_change"]) for x in
             stock.dispatch_transfers(r, req).collect()}
    assert moves == {1: ("102", -1)}


def test_overdue_is_strictly_more_than_three_days_after_the_last_line_is_ready(spark):
    r = spark.createDataFrame([
        (1, "101", "101", "P1", 1, "E", 1, "held", ts(1), None, None, None, None),
        (2, "102", "101", "P1", 1, "E", 2, "arrived", ts(1), ts(2), ts(4), None, None),
        (3, "101", "101", "P1", 1, "F", 1, "held", ts(4), None, None, None, None),
    ], RES_SCHEMA)
    exactly = stock.overdue_orders(r, F.lit(ts(7)).cast("timestamp"), 3)
    assert exactly.count() == 0
    later = {x["web_order_ref"]: x["lines"] for x in
             stock.overdue_orders(r, F.lit(ts(7, 1)).cast("timestamp"), 3).collect()}
    assert later == {"E": 2, "F": 1}
