"""Competing checkouts against a plain model that serves one attempt after the other."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from shelfline.jobs.operations import receipt_lines
from shelfline.sources.schemas import SCHEMAS

START = dt.datetime(2026, 8, 1, 9, tzinfo=dt.timezone.utc)
#: Stores on one meridian, so that their distances follow from the latitudes.
LATITUDES = {"101": 0, "102": 1, "103": 3, "104": 7}


def one_after_the_other(shelf: dict, attempts: list) -> dict:
    left, answers = dict(shelf), {}
    for _, number, pickup, wanted in sorted(attempts):
        near = sorted(LATITUDES, key=lambda s: (s != pickup, abs(LATITUDES[s] - LATITUDES[pickup]), s))
        sources = {i: next((s for s in near if left.get((s, i), -1) >= q), None) for i, q in wanted.items()}
        paid = None not in sources.values()
        for item, quantity in wanted.items():
            if paid:
                left[sources[item], item] -= quantity
            answers[number, item] = ("paid", sources[item]) if paid else ("blocked", None)
    return {"answers": answers, "left": left}


def test_receipts_are_dealt_out_once(spark):
    """Copies, the header and the sums by receipt all work on one shuffle of the till lines."""
    at = lambda minute: START + dt.timedelta(minutes=minute)
    rows = [(1, 1, "101", 1, at(5), "P1", 2, Decimal(1), at(9)), (1, 2, "101", 1, at(4), "P2", 3, Decimal(1), at(9)),
            (2, 1, "102", 1, None, "P1", 1, Decimal(1), at(9))]
    lines = receipt_lines(spark.createDataFrame([*rows, rows[0]], SCHEMAS["till_lines"]))
    assert sorted(map(tuple, lines.select("sale_no", "store_no", "item_no", "quantity").collect())) == [(1, "101", "P1", 2), (1, "101", "P2", 3)]
    assert lines.select("sold_at").distinct().count() == 1
    sums = lines.groupBy("sale_no", "store_no", "item_no", "sold_at").sum("quantity")
    assert sums._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
