"""The load pass on hand-built source tables: signs, rejects, idempotence, retry after approval, streams."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfline.jobs import continuous, loading
from shelfline.operators import dimensions as dims
from shelfline.operators import etl
from shelfline.plans import ledger as plan
from shelfline.plans.ledger import Warehouse, run_etl
from shelfline.sources.readers import Tables
from shelfline.sources.schemas import SCHEMAS

UTC = dt.timezone.utc


def t(day, hour=9):
    return dt.datetime(2026, 10, day, hour, 0, tzinfo=UTC)


def build_tables(spark) -> Tables:
    rows = {
        "store_master": [("101", "Store one", "Town", "2000", Decimal("-33.9"), Decimal("151.2")),
                         ("102", "Store two", "Town", "2001", Decimal("-33.8"), Decimal("151.1"))],
        "store_code_map": [("STORE", "101", "S01", "s", t(1)), ("STORE", "102", "S02", "s", t(1)),
                           ("SUPPLY", "LOC1", "S01", "s", t(1)), ("ONLINE", "CP-1", "S01", "s", t(1)),
                           ("STORE", "190", "S90", "s", t(1))],
        "postcode_areas": [("2000", "Town", Decimal("-33.9"), Decimal("151.2"))],
        "shelf_products": [("P1", "9300601001019", "Dog food", "Dog", Decimal("10.00")),
                           ("P2", "9300601001026", "Cat food", None, Decimal("5.50"))],
        "item_allow_list": [("P1", "s", t(1))],
        "web_catalogue": [("P1", "DOG FOOD", Decimal("10.00"), 7, t(2))],
        "shelf_stock": [("101", "P1", 18, 0, t(3)), ("101", "P2", 7, 0, t(3))],
        "till_lines": [
            (1, 1, "101", 1, t(3), "P1", 2, Decimal("10.00"), t(3, 10)),
            # A re-sent copy of the same line.
            (1, 1, "101", 1, t(3), "P1", 2, Decimal("10.00"), t(3, 10)),
            (2, 1, "101", 1, t(3), "P2", 1, Decimal("5.50"), t(3, 11)),
            (3, 1, "999", 1, t(3), "P1", 1, Decimal("10.00"), t(3, 11)),
            (4, 1, "101", 1, None, "P1", 1, Decimal("10.00"), t(3, 12)),
        ],
        "delivery_lines": [
            (10, 1, "LOC1", "SUP1", "PO-1", dt.datetime(2026, 10, 5, 15, 30), "P1", 5, 4, t(5, 16)),
            (11, 1, "LOC1", "SUP1", "PO-1", dt.datetime(2026, 10, 6, 1, 0), "P1", 1, 4, t(6, 2)),
            (12, 1, "LOC1", "SUP1", None, dt.datetime(2026, 10, 6, 1, 0), "P2", 2, 4, t(6, 2)),
        ],
        "checkout_lines": [
            (100, 50, "2000", "CP-1", t(7), "blocked", None, "P1", 3, 7, "unavailable", None),
            (100, 50, "2000", "CP-1", t(7), "blocked", None, "P2", 1, 7, "available", "CP-1"),
        ],
        "reservations": [],
        "website_sync_lines": [(1, t(4), "scheduled", "done", "P1", 5, 16)],
    }
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return Tables(spark, "unused", overrides=frames)


def test_pass_loads_signed_events_and_quarantines_rejects(spark):
    tables = build_tables(spark)
    wh = Warehouse.fresh(spark, "test")
    assert run_etl(spark, tables, wh) == 1
    ledger = {r["source_ref"]: r for r in wh.ledger().collect()}
    assert set(ledger) == {"STORE:receipt 1 line 1", "SUPPLY:supplier SUP1 order PO-1 line 1",
                           "ONLINE:checkout attempt 100 item P1"}
    sale = ledger["STORE:receipt 1 line 1"]
    assert (sale["quantity_change"], sale["reserved_change"], sale["store_code"]) == (-2, 0, "S01")
    delivery = ledger["SUPPLY:supplier SUP1 order PO-1 line 1"]
    assert (delivery["units"], delivery["quantity_change"]) == (20, 20)
    assert delivery["business_date"] == dt.date(2026, 10, 6)
    assert sorted(r["event_id"] for r in ledger.values()) == [1, 2, 3]
    notes = {r["source_ref"]: (r["load_status"], r["note"]) for r in wh.current_outcomes().collect()}
    assert notes["STORE:receipt 2 line 1"] == ("rejected", "Unknown item P2: not on the warehouse product list")
    assert notes["STORE:receipt 3 line 1"] == ("rejected", "No approved STORE store mapping for code 999")
    assert notes["STORE:receipt 4 line 1"] == ("rejected", "Missing event time")
    assert notes["ONLINE:checkout attempt 100 item P2"][0] == "skipped"
    assert "SUPPLY:supplier SUP1 order PO-1 line 1" in notes
    run = wh.runs().first()
    assert (run["rows_read"], run["rows_loaded"], run["rows_rejected"], run["rows_skipped"]) == (8, 3, 4, 1)


def test_second_pass_adds_nothing_and_approval_loads_retried_rows_once(spark):
    tables = build_tables(spark)
    wh = Warehouse.fresh(spark, "test")
    run_etl(spark, tables, wh)
    run_etl(spark, tables, wh)
    assert wh.ledger().count() == 3
    requests = spark.createDataFrame([("P2", "steward")], "item_no string, added_by string")
    _, new_list = dims.approve_items(requests, tables["shelf_products"], tables["item_allow_list"])
    approved = tables.replace(item_allow_list=new_list)
    third = run_etl(spark, approved, wh)
    loaded = {r["source_ref"]: r["event_id"] for r in wh.ledger().filter(F.col("etl_run_id") == third).collect()}
    assert set(loaded) == {"STORE:receipt 2 line 1", "SUPPLY:supplier SUP1 order PO-9012 line 1"}
    assert min(loaded.values()) == 4
    fourth = run_etl(spark, approved, wh)
    assert wh.ledger().filter(F.col("etl_run_id") == fourth).count() == 0
    assert wh.ledger().count() == 5
    keys = {r["product_code"]: r["product_key"] for r in wh.dimension("dim_product").collect()}
    assert set(keys) == {"P1", "P2"} and keys["P1"] == 1


def test_stream_load_equals_batch_load(spark, sf_small):
    batch = loading.ledger_load(spark, sf_small)
    streamed = continuous.stream_ledger_load(spark, sf_small)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, streamed.collect()))


def test_exported_report_reads_back_exactly(spark, sf_small):
    expected = sorted(map(tuple, continuous.export_stock_report(spark, sf_small, "parquet").collect()))
    for fmt in ("csv", "json"):
        got = sorted(map(tuple, continuous.export_stock_report(spark, sf_small, fmt).collect()))
        assert got == expected, fmt


def test_odd_tables_load_without_error(spark, data_root):
    out = loading.etl_run_audit(spark, os.path.join(data_root, "odd")).first()
    assert out["rows_read"] == out["rows_loaded"] + out["rows_rejected"] + out["rows_skipped"]


def load_in_parts(spark, tables, parts: list[dict[str, list]]) -> Warehouse:
    """One pass for each part of the feeds, each seeing only its own rows."""
    wh = Warehouse.fresh(spark, "test")
    for part in parts:
        feeds = {name: spark.createDataFrame(part.get(name, []), SCHEMAS[name]) for name in SCHEMAS if name.endswith("lines") or name == "reservations"}
        run_etl(spark, tables, wh, incoming=etl.normalise_events(etl.StagedFeeds.from_sources(tables.replace(**feeds))))
    return wh


def delivery(number: int, line: int, order: str | None, units: int, item: str = "P1") -> tuple:
    return (number, line, "LOC1", "SUP1", order, dt.datetime(2026, 10, 5, 15, number), item, units, 1, t(5, 16))


def test_supplier_order_belongs_to_the_first_delivery_in_any_order_of_loads(spark):
    lines = [delivery(20, 1, "PO-1", 5), delivery(20, 2, "PO-1", 6), delivery(21, 1, "PO-1", 7), delivery(21, 2, "PO-1", 8, "P2"),
             delivery(21, 3, "PO-1", 9), delivery(22, 1, None, 3), delivery(23, 1, "PO-9022", 4)]
    tables = build_tables(spark).replace(delivery_lines=spark.createDataFrame(lines, SCHEMAS["delivery_lines"]))
    whole = Warehouse.fresh(spark, "test")
    run_etl(spark, tables, whole)
    columns = etl.LEDGER_COLUMNS
    expected = sorted(map(tuple, whole.ledger().filter("source_system = 'SUPPLY'").select(columns).collect()))
    assert [row[8] for row in expected] == [5, 6, 3]
    # The later delivery comes first, is taken back, and is refused when the rest of it or a copy follows.
    wh = load_in_parts(spark, tables, [{"delivery_lines": x} for x in ([*lines[2:4], lines[6]], [lines[0], lines[5]], [lines[1], lines[2], lines[4]])])
    assert sorted(map(tuple, wh.ledger().select(columns).collect())) == expected
    assert {r.source_ref[-6:]: r.load_status for r in wh.current_outcomes().collect() if "PO-1 " in r.source_ref} == {"line 1": "loaded", "line 2": "loaded"}


def test_small_pass_reads_only_its_parts_and_writes_only_changes(spark, monkeypatch):
    monkeypatch.setattr(plan, "MERGED_RUNS", 2)
    tables = build_tables(spark)
    sale = lambda number: (number, 1, "101", 1, t(3), "P1", 1, Decimal("10.00"), t(3, 10))
    wh = load_in_parts(spark, tables, [{"till_lines": [sale(n * 1000 + 5) for n in range(30)]}, {"till_lines": [sale(7006), sale(7005)]}])
    assert wh.ledger().count() == wh.settled().count() == 31
    # Both passes are merged into one folder; the new receipt's part is a small share of it.
    assert list(wh.settled_folders().values()) == [1]
    parts = [r.part for r in spark.createDataFrame([("STORE:receipt 7006 line 1",)], "ref string").select(plan.part_of(F.col("ref")).alias("part")).collect()]
    assert {"STORE:receipt 7005 line 1", "STORE:receipt 7006 line 1"} <= {r.source_ref for r in wh.settled(parts).collect()}
    assert wh.settled(parts).count() < 10
    changes = spark.read.parquet(wh.path("dim_product"))
    assert changes.count() == wh.dimension("dim_product").count() == 1


def test_pass_stores_no_row_twice_on_the_way(spark, tmp_path, monkeypatch):
    """A load leaves only its tables behind: outcomes, ledger and quarantine, no uncompressed copies of all rows."""
    from pyspark.sql import DataFrame

    stored = []
    real = DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, eager=True: stored.append(df.columns) or real(df, eager))
    tables = build_tables(spark)
    wh = Warehouse.fresh(spark, "test")
    run_etl(spark, tables, wh)
    run_etl(spark, tables, wh)
    assert not [columns for columns in stored if "source_ref" in columns]


def test_event_ids_follow_load_order_over_passes_and_tasks(spark):
    tables = build_tables(spark)
    sale = lambda number, hour: (number, 1, "101", 1, t(3), "P1", 1, Decimal("10.00"), t(3, hour))
    first = [sale(n, n % 20) for n in range(1, 60)]
    wh = load_in_parts(spark, tables, [{"till_lines": [*first, *first]}, {"till_lines": [sale(100, 3), *first, sale(99, 2)]}])
    rows = wh.ledger().orderBy("etl_run_id", *etl.load_order()).collect()
    assert [r.event_id for r in rows] == list(range(1, 62))
    assert [r.source_ref for r in rows[-2:]] == ["STORE:receipt 99 line 1", "STORE:receipt 100 line 1"]


def test_columns_that_hardly_repeat_are_stored_without_dictionaries(spark):
    wh = Warehouse.fresh(spark, "test")
    run_etl(spark, build_tables(spark), wh)
    for table in ("settled", "ledger", "quarantine"):
        files = list(Path(wh.path(table).removeprefix("file:")).rglob("*.parquet"))
        groups = [meta.row_group(i) for meta in map(pq.read_metadata, files) for i in range(meta.num_row_groups)]
        columns = [group.column(i) for group in groups for i in range(group.num_columns)]
        unique = [c for c in columns if c.path_in_schema in ("source_ref", "event_ts", "arrival_ts", "event_id")]
        assert unique and not [c.path_in_schema for c in unique if c.has_dictionary_page], table


def test_references_keep_their_part(spark):
    """A standing warehouse finds a row again only in the part that it was stored in."""
    refs = [f"STORE:receipt {n} line 1" for n in (7, 999, -1234, 1000, 12345, 7000000001000, "null")] + [
        "STORE:order 1000000009000 line 2 held", "ONLINE:checkout attempt 3000000000040 item P1", "SUPPLY:supplier S line 1 order PO-1 line 2", "other"]
    rows = spark.createDataFrame([(r,) for r in refs], "ref string")
    by_pattern = F.regexp_replace(F.regexp_extract("ref", "^(.*?) (?:line|item) ", 1), r"\d{1,3}$", "")
    parts = rows.select(plan.part_of(F.col("ref")).alias("part"), F.pmod(F.xxhash64(by_pattern), F.lit(plan.PARTS)).alias("expected")).collect()
    assert [r.part for r in parts] == [r.expected for r in parts]


def test_sorts_stay_small_and_events_follow_no_item_lookup(spark, monkeypatch):
    """Many rows are split over more tasks, and a long item list doesn't make a pass shuffle all events by item."""
    monkeypatch.setattr(plan, "TASK_ROWS", 100)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    conformed = []
    real = etl.conform_events
    monkeypatch.setattr(etl, "conform_events", lambda *args, **kwargs: conformed.append(real(*args, **kwargs)) or conformed[-1])
    sale = lambda number: (number, 1, "101", 1, t(3), "P2" if number % 50 == 0 else "P1", 1, Decimal("10.00"), t(3, number % 20))
    sales = [sale(n * 701) for n in range(1, 1501)]
    tables = build_tables(spark).replace(till_lines=spark.createDataFrame(sales + sales[:200], SCHEMAS["till_lines"]))
    wh = Warehouse.fresh(spark, "test")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert run_etl(spark, tables, wh) == 1
        plan_text = conformed[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin [item_no" not in plan_text
    sold = wh.ledger().filter("event_type = 'store_sale'")
    assert sold.count() == sold.select("source_ref").distinct().count() == 1470
    assert wh.quarantine().filter("item_no = 'P2' and stg_table = 'stg_store_sale_line'").count() == 30
    for table in ("ledger", "settled"):
        files = spark.read.parquet(wh.path(table)).groupBy(F.input_file_name()).count()
        assert files.agg(F.max("count")).first()[0] <= 250, table
    assert sorted(r.event_id for r in wh.ledger().select("event_id").collect()) == list(range(1, wh.ledger().count() + 1))
