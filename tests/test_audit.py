"""Every rule of the table audit, on tables that break it. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from shelfline.operators.quality import audit_constraints
from shelfline.sources.readers import Tables
from shelfline.sources.schemas import SCHEMAS

NOW = dt.datetime(2026, 8, 1, 9, tzinfo=dt.timezone.utc)
WALL = NOW.replace(tzinfo=None)


def till(line, store="101", at=NOW, item="P1", quantity=1):
    return (1, line, store, 1, at, item, quantity, None, NOW)


def delivery(line, place="LOC1", at=WALL, item="P1", cartons=1, pack=1):
    return (1, line, place, "SUP1", "PO-1", at, item, cartons, pack, NOW)


def held(number, status="held", store="101", pickup="102", closed=None, reason=None, quantity=1, item="P1"):
    return (number, store, pickup, item, quantity, "9001", number, status, NOW, None, None, closed, reason)


def checkout(item="P1", outcome="paid", result="available", place="CP-1", quantity=1):
    return (1, 1, "2000", place, NOW, outcome, None, item, quantity, 1, result, None)


ROWS = {
    "store_code_map": [("STORE", "101", "S01", "s", NOW), ("STORE", "102", "S02", "s", NOW), ("SUPPLY", "LOC1", "S01", "s", NOW), ("ONLINE", "CP-1", "S01", "s", NOW)],
    "shelf_products": [("P1", "1", "Food", "Dog", None), ("P2", "2", "Food", None, None)],
    "item_allow_list": [("P1", "s", NOW), ("P1", "s", NOW), ("P8", "s", NOW)],
    "web_catalogue": [("W1", "web only", None, 1, NOW)],
    "shelf_stock": [("101", "P1", 1, 0, NOW), ("999", "P9", 1, 0, NOW)],
    "till_lines": [till(1), till(2, at=None), till(3, quantity=None), till(4, quantity=0), till(5, store=" 101", item="p1"), till(6), till(6, quantity=-1), till(7, store=None)],
    "delivery_lines": [delivery(1), delivery(2, at=None), delivery(3, cartons=None), delivery(4, pack=0), delivery(5, place="101")],
    "checkout_lines": [checkout(), checkout("P2", outcome="lost"), checkout("P3", result="maybe", place="101"), checkout("P4", result=None, quantity=0)],
    "reservations": [held(1), held(2, "gone"), held(3, None), held(4, "collected"), held(5, "held", closed=NOW), held(6, "cancelled", closed=NOW), held(7, reason="late"),
                     held(8, "arrived", pickup="101"), held(9, store="LOC1", pickup="CP-1"), held(10, "cancelled", closed=NOW, reason="late")],
    "website_sync_lines": [(1, NOW, "manual", "done", "P1", 0, 1), (1, NOW, "manual", "stuck", "P2", 0, 1)],
}
EXPECTED = {
    ("item_allow_list", "P1", "duplicate_key"), ("item_allow_list", "P8", "unknown_item"), ("shelf_products", "P2", "null_required"),
    ("shelf_stock", "999|P9", "unknown_store"), ("shelf_stock", "999|P9", "unknown_item"),
    ("till_lines", "1|2", "null_required"), ("till_lines", "1|3", "null_required"), ("till_lines", "1|4", "quantity_not_positive"),
    ("till_lines", "1|5", "unknown_store"), ("till_lines", "1|5", "unknown_item"), ("till_lines", "1|6", "duplicate_key"), ("till_lines", "1|6", "quantity_not_positive"),
    ("till_lines", "1|7", "unknown_store"),
    ("delivery_lines", "1|2", "null_required"), ("delivery_lines", "1|3", "null_required"), ("delivery_lines", "1|4", "quantity_not_positive"), ("delivery_lines", "1|5", "unknown_store"),
    ("checkout_lines", "1|P2", "status_invalid"), ("checkout_lines", "1|P3", "status_invalid"), ("checkout_lines", "1|P3", "unknown_store"), ("checkout_lines", "1|P3", "unknown_item"),
    ("checkout_lines", "1|P4", "quantity_not_positive"), ("checkout_lines", "1|P4", "unknown_item"),
    ("reservations", "2", "status_invalid"), ("reservations", "3", "status_invalid"), ("reservations", "4", "closed_mismatch"), ("reservations", "5", "closed_mismatch"),
    ("reservations", "6", "reason_mismatch"), ("reservations", "7", "reason_mismatch"), ("reservations", "8", "transfer_same_store"), ("reservations", "9", "unknown_store"),
    ("website_sync_lines", "1|P2", "status_invalid"),
}


def test_audit_names_every_broken_rule(spark):
    tables = Tables(spark, "unused", overrides={n: spark.createDataFrame(ROWS.get(n, []), SCHEMAS[n]) for n in SCHEMAS})
    found = list(map(tuple, audit_constraints(tables).collect()))
    assert len(found) == len(set(found)) and set(found) == EXPECTED


def test_audit_reads_each_table_once(spark, sf_small):
    plan = audit_constraints(Tables(spark, sf_small))._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"Relation [{first}#") for first in ("sale_no", "delivery_no", "attempt_no", "reservation_no", "sync_no")] == [1] * 5
